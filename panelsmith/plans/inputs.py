"""Shared inputs of the jobs: the curated panel, the usable panel, the market
factor and the sector stand-in grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelsmith.sources import tables
from panelsmith.sources.market import market_returns
from panelsmith.sources.prices import curated_panel, usable_panel


def curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_panel(tables.prices(spark, data_dir), tables.tickers(spark, data_dir))


def closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows with only their close and universe flag, so the scan and the
    shuffles leave the rest out."""
    p = tables.prices(spark, data_dir).select("ticker", "date", "close", "in_universe", "lastupdated")
    return curated_panel(p, tables.tickers(spark, data_dir))


def usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows (in universe, valid close); the input of the window jobs."""
    return usable_panel(closes(spark, data_dir))


def in_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows whose in_universe flag is true (NULL counts as false)."""
    return curated(spark, data_dir).filter(F.coalesce(F.col("in_universe"), F.lit(False)))


def market(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_returns(tables.index_prices(spark, data_dir))


def sector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ticker, cluster): 0-based rank of the ticker's sector among the distinct
    non-NULL sectors in binary order.  Tickers without a sector are dropped.
    The security master holds one row per ticker; the ranking runs over the
    handful of distinct sectors only."""
    t = tables.tickers(spark, data_dir).filter(F.col("sector").isNotNull())
    sectors = t.select("sector").distinct()
    ranked = sectors.select("sector", (F.dense_rank().over(Window.orderBy("sector")) - 1).cast("int").alias("cluster"))
    return t.join(ranked, "sector").select("ticker", "cluster")
