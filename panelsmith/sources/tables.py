"""Scans of the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelsmith.sources import schemas

_SCHEMAS = {
    "prices": schemas.PRICES,
    "tickers": schemas.TICKERS,
    "index_prices": schemas.INDEX_PRICES,
    "range_catalog": schemas.RANGE_CATALOG,
}


def table_location(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (never inferred)."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_location(data_dir, name))


def prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prices")


def tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tickers")


def index_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_prices")


def range_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "range_catalog")
