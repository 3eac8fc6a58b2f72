"""Forecasting jobs: the modelling table, walk-forward folds, scaling,
models, random search and the full backtest of the four model families."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.functions import clip
from panelsmith.operators import backtest as bt
from panelsmith.operators import folds as fo
from panelsmith.operators import models as mo
from panelsmith.operators import search, tuning
from panelsmith.operators.features import FEATURES, LAGS, feature_panel
from panelsmith.plans import features, results, store

FOLD_LENGTH = 250
ALPHA, L1_RATIO = 0.001, 0.5
MODELS = ["eNet", "eNetPCA", "RF", "RF_FS"]


def model_matrix_from(panel: DataFrame, use_lags: bool = True) -> DataFrame:
    """Rows where all features (and, with ``use_lags``, all lags) and the
    target are present and not NaN; the target clipped to +-10.  The lags
    decide which rows survive but are not returned."""
    need = FEATURES + (LAGS if use_lags else []) + ["target"]
    ok = F.lit(True)
    for c in need:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return panel.filter(ok).select("date", "cluster", *FEATURES, clip("target", -10.0, 10.0).alias("target"))


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_matrix_from(features.feature_panel_build(spark, data_dir))


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.expanding_folds(model_matrix(spark, data_dir), FOLD_LENGTH)


def _assigned(spark, data_dir):
    mm = model_matrix(spark, data_dir)
    return fo.fold_assignment(mm, fo.expanding_folds(mm, FOLD_LENGTH))


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assigned(spark, data_dir).select("fold", "date", "cluster", "role")


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return fo.train_validation_split(_assigned(spark, data_dir)).select("fold", "date", "cluster", "role")


def _scaled(spark, data_dir):
    return mo.robust_scale(_assigned(spark, data_dir), FEATURES)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _scaled(spark, data_dir)
    return s.select("fold", "date", "cluster", *FEATURES).unpivot(
        ["fold", "date", "cluster"], FEATURES, "feature", "scaled")


def pca_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.pca_scores(_scaled(spark, data_dir), FEATURES).select("fold", "date", "cluster", "scores")


def elastic_net_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.elastic_net_per_fold(_scaled(spark, data_dir), FEATURES, ALPHA, L1_RATIO)


def _pca_columns(scored: DataFrame) -> tuple[DataFrame, list[str]]:
    """One column per component; a fold with fewer components than another has 0 in the rest."""
    width = scored.agg(F.max(F.size("scores"))).first()[0] or 0
    cols = [f"pc_{i}" for i in range(width)]
    return scored.select("*", *[F.coalesce(F.get("scores", F.lit(i)), F.lit(0.0)).alias(c) for i, c in enumerate(cols)]), cols


def elastic_net_pca_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, cols = _pca_columns(mo.pca_scores(_scaled(spark, data_dir), FEATURES))
    return mo.elastic_net_per_fold(scored, cols, ALPHA, L1_RATIO)


def random_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.forest_per_fold(_scaled(spark, data_dir), FEATURES)


def importance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.importance_per_fold(_scaled(spark, data_dir), FEATURES)


def random_forest_selected_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.selected_forest_per_fold(_scaled(spark, data_dir), FEATURES)


def parameter_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.draw_candidates(expanding_folds(spark, data_dir), n=50)


def forecast_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _assigned(spark, data_dir).filter(F.col("role") == "test")
    p = a.select("fold", "target", F.col("feature_1wk_ra").alias("prediction"))
    return mo.mse(p, ["fold"])


# ---------------------------------------------------------------- walk-forward search

def tuned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(predictions, tuning log) of the four models over the sector clusters.

    The search runs once for the tables as they are now; later calls and other jobs read
    what it stored, and one that was interrupted goes on where it stopped.
    """
    path = f"{store.input_path(spark, data_dir, 'walk_forward')}/{features.input_tag(spark, data_dir)}"
    return tuning.walk_forward(model_matrix(spark, data_dir), FEATURES, path, partial(store.exists, spark), length=FOLD_LENGTH)


def walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuned(spark, data_dir)[0]


def cv_summary_from(log: DataFrame) -> DataFrame:
    """Per model: mean and sample deviation of the best validation MSE over
    folds, mean/std (the ratio a results view labels coefficient of variation) and
    the usual std/mean."""
    best = log.groupBy("model", "fold").agg(F.min("score").alias("best"))
    agg = best.groupBy("model").agg(F.avg("best").alias("mean_best_mse"), F.stddev_samp("best").alias("std_best_mse"),
                                    F.count("*").alias("n_folds"))
    return agg.select("*", F.try_divide(F.col("mean_best_mse"), F.col("std_best_mse")).alias("mean_over_std"),
                      F.try_divide(F.col("std_best_mse"), F.col("mean_best_mse")).alias("coef_of_variation"))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cv_summary_from(tuned(spark, data_dir)[1])


def portfolio_returns(pred: DataFrame, series: DataFrame) -> DataFrame:
    """(strategy, date, ret): clusters held by the bucket of their previous prediction."""
    return bt.quantile_returns(bt.quantile_buckets(pred.select("model", "date", "cluster", "prediction")), series)


def by_model(rows: DataFrame, value: str, prefix: str) -> DataFrame:
    """(date, quartile, a column per model) of rows (strategy, date, ``value``)."""
    model, quartile = (F.regexp_extract("strategy", r"^(.*)_Q_(\d+)\.0$", k) for k in (1, 2))
    return rows.groupBy("date", quartile.cast("int").alias("quartile")).agg(
        *[F.max(F.when(model == m, F.col(value))).alias(f"{prefix}{m}") for m in MODELS])


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight risk metrics of every model's quartile portfolios, from the newest stored run."""
    return results.latest(spark, data_dir, "forecast", _forecast_tables, "metrics")


def results_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth curves of every model's quartile portfolios and their benchmark, from the newest
    stored run; the backtest runs first if there is none for the tables as they are now."""
    return results.latest(spark, data_dir, "forecast", _forecast_tables, "curves")


def _forecast_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    pred, log = tuned(spark, data_dir)
    pred = pred.withColumn("prediction", F.round("prediction", 6))
    return backtest_tables(pred, features.series(spark, data_dir)) | {"tuning_log": log}


def backtest_tables(pred: DataFrame, series: DataFrame) -> dict[str, DataFrame]:
    """``returns`` and ``curves`` by date and quartile, and ``metrics`` by strategy."""
    dates = pred.select("date").distinct()
    returns = portfolio_returns(pred, series)
    grid = bt.strategy_grid(returns, dates)
    growth = bt.equity_curves(grid)
    market = bt.market_benchmark(growth).select("date", F.col("benchmark").alias("market"))
    cells = dates.withColumn("quartile", F.explode(F.array(*map(F.lit, range(4)))))
    curves = cells.join(by_model(growth, "growth", "growth_"), ["date", "quartile"], "left").join(market, "date", "left")
    return {"returns": by_model(returns, "ret", "preds_"), "curves": curves, "metrics": bt.performance(grid)}


# ---------------------------------------------------------------- the chain on signed-correlation clusters

def _signed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tag = features.input_tag(spark, data_dir, ("prices", "tickers", "index_prices"))
    root = f"{store.input_path(spark, data_dir, 'signed_walk_forward')}/{tag}"
    series = store.load_or_build(spark, f"{root}/series", lambda: features.signed_cluster_series(spark, data_dir))
    panel = store.load_or_build(spark, f"{root}/features", lambda: feature_panel(series))
    pred, log = tuning.walk_forward(model_matrix_from(panel), FEATURES, root, partial(store.exists, spark), length=FOLD_LENGTH)
    return backtest_tables(pred, series) | {"predictions": pred, "tuning_log": log}


def signed_cluster_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns of the quartile portfolios that four tuned models form of the
    signed-correlation clusters; predictions, log, curves and metrics are stored beside them."""
    return results.latest(spark, data_dir, "signed_clusters", _signed_tables, "returns")
