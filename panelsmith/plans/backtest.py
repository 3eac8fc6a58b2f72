"""Backtest jobs over stand-in momentum forecasts of the sector clusters.

The forecasts are each cluster's own trailing returns ('mom5': the one-week
return, 'mom20': the one-month return), so the portfolio logic can be run and
checked without a trained model; :mod:`panelsmith.plans.forecast` feeds model
predictions through the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.operators import backtest as bt
from panelsmith.plans import features, inputs, store

MODELS = {"mom5": "1wk_ret", "mom20": "1m_ret"}


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = features.trailing_returns(spark, data_dir)
    parts = [t.select(F.lit(m).alias("model"), "date", "cluster", F.col(c).alias("prediction"))
             for m, c in MODELS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.quantile_buckets(predictions(spark, data_dir))


def approx_quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.quantile_buckets(predictions(spark, data_dir), approx=True).select("model", "date", "cluster", "bucket")


def quantile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.quantile_returns(bt.quantile_buckets(predictions(spark, data_dir)), features.series(spark, data_dir))


def strategy_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker weights of every quartile portfolio and the daily trades to hold them."""
    buckets = bt.quantile_buckets(predictions(spark, data_dir))
    return bt.trades(store.checkpointed(bt.ticker_positions(buckets, features.members(spark, data_dir)), "positions"))


def strategy_market_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta, yearly alpha and correlation of every quartile portfolio with the market index."""
    market = inputs.market(spark, data_dir).select("date", (F.exp("log_return") - 1).alias("m"))
    return bt.market_exposure(quantile_returns(spark, data_dir), market)


def _grid(spark, data_dir):
    rets = quantile_returns(spark, data_dir)
    return bt.strategy_grid(rets, features.series(spark, data_dir))


def equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.equity_curves(_grid(spark, data_dir))


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.performance(_grid(spark, data_dir))


def market_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.market_benchmark(equity_curves(spark, data_dir))


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.histogram(predictions(spark, data_dir))


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    names = [f"{m}_Q_{q}.0" for m in MODELS for q in (0, 3)]
    return bt.select_series(equity_curves(spark, data_dir), names)


def cluster_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual return, Sharpe and worst drawdown of each cluster's daily
    return series over every date any cluster has."""
    s = features.series(spark, data_dir)
    clusters = s.select("cluster").distinct()
    grid = clusters.crossJoin(s.select("date").distinct()).join(
        s.select("date", "cluster", F.col("1d_ret").alias("r")), ["date", "cluster"], "left")
    perf = bt.performance(grid, key="cluster", r="r")
    return perf.select("cluster", "Annual_Return", "Sharpe", "MDD")
