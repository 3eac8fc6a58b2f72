"""Jobs of the cluster feature chain.

The grouping here is the sector stand-in (each ticker's sector rank); the
stored residual panel carries the signed-correlation clusters and feeds the
same operators through :func:`signed_cluster_series`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.functions import clip
from panelsmith.operators import features as feat
from panelsmith.operators.returns import daily_returns
from panelsmith.operators.stats import describe
from panelsmith.plans import inputs, store
from panelsmith.sources import tables


def _universe_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    returns = daily_returns(inputs.closes(spark, data_dir), "in_universe")
    return returns.filter(F.coalesce(F.col("in_universe"), F.lit(False))).drop("in_universe")


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, cluster, 1d_ret, n) from in-universe curated returns and sectors."""
    return feat.cluster_returns(_universe_returns(spark, data_dir), inputs.sector_groups(spark, data_dir))


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, cluster, ticker, r): the tickers behind each row of :func:`series`."""
    return feat.member_returns(_universe_returns(spark, data_dir), inputs.sector_groups(spark, data_dir))


def _indexed(spark, data_dir):
    return feat.level_change(feat.cluster_index(series(spark, data_dir)))


def cluster_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return series(spark, data_dir)


def cluster_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.cluster_index(series(spark, data_dir)).select("date", "cluster", "ret")


def ewm_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.ewm_volatility(_indexed(spark, data_dir)).select("date", "cluster", "rVol")


def _trailing(spark, data_dir):
    return feat.trailing_returns(_indexed(spark, data_dir))


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _trailing(spark, data_dir)
    return t.select("date", "cluster", F.col("1d_ret_idx").alias("1d_ret"),
                    *[f"{h}_ret" for h, _ in feat.HORIZONS if h != "1d"])


def _with_vol(spark, data_dir):
    return feat.ewm_volatility(_trailing(spark, data_dir))


def risk_adjusted_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    r = feat.risk_adjusted(_with_vol(spark, data_dir))
    return r.select("date", "cluster", *[f"feature_{h}_ra" for h, _ in feat.HORIZONS])


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    m = feat.macd(feat.cluster_index(series(spark, data_dir)))
    return m.select("date", "cluster", *[f"feature_MACD_{n}" for n, _, _ in feat.MACD_SPANS])


def rolling_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    m = feat.rolling_moments(_indexed(spark, data_dir))
    return m.select("date", "cluster", "feature_skew6m", "feature_skew12m")


def rolling_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    m = feat.rolling_moments(_indexed(spark, data_dir))
    return m.select("date", "cluster", "feature_kurt6m", "feature_kurt12m")


def forward_target(spark: SparkSession, data_dir: str) -> DataFrame:
    t = feat.forward_target(feat.ewm_volatility(_indexed(spark, data_dir)))
    return t.select("date", "cluster", "fwd_ret1d", "target", "targetBin")


def _target_stages(spark, data_dir):
    t = forward_target(spark, data_dir).select("target").filter(F.col("target").isNotNull())
    return t.select(F.lit("raw").alias("stage"), F.col("target").alias("v")).unionByName(
        t.select(F.lit("clipped").alias("stage"), clip("target", -10.0, 10.0).alias("v")))


def describe_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe(_target_stages(spark, data_dir), "stage", "v", exact=True)


def approx_describe_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe(_target_stages(spark, data_dir), "stage", "v", exact=False)


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_panel(series(spark, data_dir))


def input_tag(spark: SparkSession, data_dir: str, names: tuple[str, ...] = ("prices", "tickers")) -> str:
    """A tag of the named tables as they are now."""
    return store.input_version(spark, [tables.table_location(data_dir, name) for name in names])


def feature_panel_path(spark: SparkSession, data_dir: str) -> str:
    """Where the panel of the tables as they are now is stored."""
    return f"{store.input_path(spark, data_dir, 'feature_panel')}/{input_tag(spark, data_dir)}"


def feature_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature panel once and store it; later runs read it back until
    the price feed or the security master changes."""
    return store.load_or_build(spark, feature_panel_path(spark, data_dir), lambda: feature_frame(spark, data_dir))


def signed_cluster_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, cluster, 1d_ret, n): the stored residual panel's own SPONGE labels group the
    tickers' raw returns."""
    from panelsmith.plans.residual_panel import residual_panel_build

    panel = residual_panel_build(spark, data_dir)
    return feat.cluster_returns(panel.select("ticker", "date", "cluster", F.col("raw_return").alias("simple_return")), None)


def signed_cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature panel over the signed-correlation clusters."""
    return feat.feature_panel(signed_cluster_series(spark, data_dir))
