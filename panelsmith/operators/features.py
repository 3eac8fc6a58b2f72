"""Cluster return series and the forecasting features built on them.

A cluster series has one row per (date, cluster): bounded by the calendar
times the number of clusters, whatever the number of tickers.  Per-cluster
windows are partitioned by cluster; the pooled features (volatility, skew,
kurtosis), which by default slide over all clusters' rows together in
(date, cluster) order, use the blocked scans of
:mod:`panelsmith.operators.scans` so no window holds the whole table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.functions import clip
from panelsmith.operators import scans

HORIZONS = [("1d", 1), ("1wk", 5), ("1m", 20), ("1Q", 60), ("6M", 124), ("12M", 252)]
MACD_SPANS = [("short", 8, 24), ("medium", 16, 48), ("long", 32, 96)]
FEATURES = ([f"feature_{h}_ra" for h, _ in HORIZONS]
            + [f"feature_MACD_{n}" for n, _, _ in MACD_SPANS]
            + ["feature_skew6m", "feature_skew12m", "feature_kurt6m", "feature_kurt12m"])
LAGS = [f"lag{n}_{f}" for n in range(1, 6) for f in FEATURES]


def _decay(span: int) -> float:
    return 1.0 - 2.0 / (span + 1.0)


def member_returns(returns: DataFrame, groups: DataFrame | None, clip_at: float = 0.35) -> DataFrame:
    """(date, cluster, ticker, r): the clipped simple returns that make up a cluster's."""
    r = returns if "cluster" in returns.columns else returns.join(groups, "ticker")
    r = r.select("date", "cluster", "ticker", clip("simple_return", -clip_at, clip_at).alias("r"))
    return r.filter(F.col("r").isNotNull())


def cluster_returns(returns: DataFrame, groups: DataFrame, clip_at: float = 0.35) -> DataFrame:
    """(date, cluster, 1d_ret, n): equal-weight mean of members' simple
    returns clipped to +-``clip_at``; NULLs skipped, no value no row.
    ``returns`` has (ticker, date, simple_return); ``groups`` (ticker, cluster)
    or the panel already carries ``cluster``."""
    r = returns if "cluster" in returns.columns else returns.join(groups, "ticker")
    c = clip("simple_return", -clip_at, clip_at)
    agg = r.groupBy("date", "cluster").agg(F.avg(c).alias("1d_ret"), F.count(c).cast("int").alias("n"))
    return agg.filter(F.col("n") > 0)


def cluster_index(series: DataFrame) -> DataFrame:
    """Adds ``ret``: the running product of (1 + 1d_ret) per cluster."""
    w = Window.partitionBy("cluster").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.withColumn("ret", F.product(F.lit(1.0) + F.col("1d_ret")).over(w))


def level_change(indexed: DataFrame) -> DataFrame:
    """Adds ``x`` = ret / the cluster's previous ret - 1 (NULL on its first row)."""
    w = Window.partitionBy("cluster").orderBy("date")
    return indexed.withColumn("x", F.col("ret") / F.lag("ret").over(w) - 1)


def trailing_returns(indexed: DataFrame) -> DataFrame:
    """Adds ``{h}_ret`` = ret / ret h rows earlier - 1 for each horizon; the
    one-row horizon is ``1d_ret_idx`` (NULL on a cluster's first row), as
    ``1d_ret`` already holds the series' own daily return."""
    w = Window.partitionBy("cluster").orderBy("date")
    return indexed.select("*", *[(F.col("ret") / F.lag("ret", n).over(w) - 1).alias(f"{h}_ret")
                                 for h, n in HORIZONS if h != "1d"]).withColumn(
        "1d_ret_idx", F.col("ret") / F.lag("ret", 1).over(w) - 1)


def ewm_volatility(changes: DataFrame, span: int = 60, scope: str = "pooled") -> DataFrame:
    """Adds ``rVol``: the bias-corrected exponentially weighted deviation of
    ``x``.  ``scope='pooled'`` (the default) weighs rows by their place in
    the (date, cluster) order over all clusters; ``scope='series'`` keeps
    each cluster separate."""
    if scope == "pooled":
        idx = scans.pooled_index(changes, out="_pi")
        keys: list[str] = []
    else:
        idx = scans.series_index(changes, ["cluster"], out="_pi")
        keys = ["cluster"]
    s = scans.ewm_sums(idx, keys, "x", _decay(span), idx="_pi", prefix="_v")
    out = s.withColumn("rVol", scans.ewm_std("_v"))
    return out.drop("_pi", "_vW", "_vW2", "_vS", "_vQ", "_vN")


def macd(indexed: DataFrame) -> DataFrame:
    """Adds the three MACD features: (E_fast - E_slow) of the level over its
    span-63 weighted deviation, per cluster.  The level is shifted by 1 before
    the sums; means and deviations are shift-invariant apart from the mean's
    offset, which cancels in the difference."""
    s = scans.series_index(indexed, ["cluster"], out="_si").withColumn("_lvl", F.col("ret") - 1.0)
    spans = sorted({sp for _, a, b in MACD_SPANS for sp in (a, b)} | {63})
    s = scans.ewm_sums_multi(s, ["cluster"], [("_lvl", _decay(sp), f"_e{sp}") for sp in spans], idx="_si")
    cols = []
    for name, fast, slow in MACD_SPANS:
        diff = scans.ewm_mean(f"_e{fast}") - scans.ewm_mean(f"_e{slow}")
        vol = scans.ewm_std("_e63")
        cols.append(F.when(vol != 0, diff / vol).alias(f"feature_MACD_{name}"))
    drop = [c for c in s.columns if c.startswith("_e")] + ["_si", "_lvl"]
    return s.select("*", *cols).drop(*drop)


def rolling_moments(changes: DataFrame, sizes=((124, "6m"), (252, "12m")), scope: str = "pooled") -> DataFrame:
    """Adds ``feature_skew{6m,12m}`` and ``feature_kurt{6m,12m}`` of ``x``
    over the last 124 / 252 rows (pooled order by default)."""
    if scope == "pooled":
        x = scans.pooled_index(changes, out="_ri")
        keys: list[str] = []
    else:
        x = scans.series_index(changes, ["cluster"], out="_ri")
        keys = ["cluster"]
    for n, tag in sizes:
        x = scans.rolling_moments(x, "x", n, idx="_ri", keys=keys)
        x = x.withColumnRenamed(f"_skew{n}", f"feature_skew{tag}").withColumnRenamed(f"_kurt{n}", f"feature_kurt{tag}")
    return x.drop("_ri")


def risk_adjusted(df: DataFrame) -> DataFrame:
    """Adds ``feature_{h}_ra`` = {h}_ret / (rVol * sqrt(n))."""
    def ret(h):
        return F.col("1d_ret_idx") if h == "1d" else F.col(f"{h}_ret")

    cols = [F.when(F.col("rVol") != 0, ret(h) / (F.col("rVol") * math.sqrt(n))).alias(f"feature_{h}_ra")
            for h, n in HORIZONS]
    return df.select("*", *cols)


def forward_target(df: DataFrame) -> DataFrame:
    """Adds fwd_ret1d (next row's 1d_ret), target = fwd_ret1d / rVol and
    targetBin = sign(fwd_ret1d)."""
    w = Window.partitionBy("cluster").orderBy("date")
    fwd = F.lead("1d_ret").over(w)
    return (df.withColumn("fwd_ret1d", fwd)
              .withColumn("target", F.when(F.col("rVol") != 0, F.col("fwd_ret1d") / F.col("rVol")))
              .withColumn("targetBin", F.signum("fwd_ret1d")))


def lagged_features(df: DataFrame) -> DataFrame:
    """Adds lag1..lag5 of the 13 features, named ``lag{n}_{feature}``."""
    w = Window.partitionBy("cluster").orderBy("date")
    return df.select("*", *[F.lag(f, n).over(w).alias(f"lag{n}_{f}") for n in range(1, 6) for f in FEATURES])


def feature_panel(series: DataFrame, scope: str = "pooled") -> DataFrame:
    """The 89-column (date, cluster) panel from a cluster return series."""
    idx = level_change(cluster_index(series))
    tr = trailing_returns(idx)
    vol = ewm_volatility(tr, scope=scope)
    mom = risk_adjusted(vol)
    mc = macd(mom)
    mo = rolling_moments(mc, scope=scope)
    tgt = forward_target(mo)
    lagged = lagged_features(tgt)
    base = ["date", "cluster", "ret", "rVol", "1d_ret", *[f"{h}_ret" for h, _ in HORIZONS if h != "1d"]]
    return lagged.select(*base, *FEATURES, *LAGS, "fwd_ret1d", "target", "targetBin")
