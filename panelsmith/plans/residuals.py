"""Jobs of the trailing-window market model: windows, fits and residuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelsmith.operators import sliding, windows
from panelsmith.plans import inputs

LOOKBACK = 60


def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliding.complete_windows(inputs.usable(spark, data_dir), LOOKBACK)


def sliding_model(spark: SparkSession, data_dir: str, lookback: int = LOOKBACK) -> DataFrame:
    return sliding.sliding_market_model(inputs.usable(spark, data_dir), inputs.market(spark, data_dir), lookback)


def market_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliding_model(spark, data_dir).select("as_of", "ticker", "alpha", "beta", "n_obs")


def in_sample_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliding.in_sample_residuals(inputs.usable(spark, data_dir), inputs.market(spark, data_dir), LOOKBACK)


def out_of_sample_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.residuals_from_model(sliding_model(spark, data_dir))
