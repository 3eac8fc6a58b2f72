"""Feature operators against pandas primitives on the same cluster series."""

import numpy as np
import pandas as pd
import pytest

from panelsmith.plans import features as jobs


@pytest.fixture(scope="module")
def frames(spark, sf001):
    series = jobs.series(spark, sf001).toPandas().sort_values(["date", "cluster"]).reset_index(drop=True)
    return series


def _level(series):
    s = series.sort_values(["cluster", "date"]).copy()
    s["ret"] = s.groupby("cluster")["1d_ret"].transform(lambda r: (1 + r).cumprod())
    s["x"] = s.groupby("cluster")["ret"].pct_change()
    return s.sort_values(["date", "cluster"]).reset_index(drop=True)


def _cmp(got, want, cols, tol=1e-8):
    m = got.merge(want, on=["date", "cluster"], suffixes=("", "_w"))
    assert len(m) == len(want) == len(got)
    for c in cols:
        a, b = m[c].astype(float), m[c + "_w"].astype(float)
        assert ((a.isna() & b.isna()) | np.isclose(a, b, rtol=tol, atol=1e-10)).all(), c


def test_pooled_ewm_volatility(spark, sf001, frames):
    want = _level(frames)
    want["rVol"] = want["x"].ewm(span=60).std()
    got = jobs.ewm_volatility(spark, sf001).toPandas()
    _cmp(got, want[["date", "cluster", "rVol"]], ["rVol"])


def test_rolling_moments_pooled(spark, sf001, frames):
    want = _level(frames)
    for n, tag in [(124, "6m"), (252, "12m")]:
        want[f"feature_skew{tag}"] = want["x"].rolling(n).skew()
        want[f"feature_kurt{tag}"] = want["x"].rolling(n).kurt()
    got = jobs.rolling_skew(spark, sf001).toPandas().merge(
        jobs.rolling_kurtosis(spark, sf001).toPandas(), on=["date", "cluster"])
    cols = ["feature_skew6m", "feature_skew12m", "feature_kurt6m", "feature_kurt12m"]
    _cmp(got, want[["date", "cluster", *cols]], cols, tol=1e-7)


def test_macd_per_cluster(spark, sf001, frames):
    lv = _level(frames).sort_values(["cluster", "date"])
    g = lv.groupby("cluster")["ret"]
    vol = g.transform(lambda r: r.ewm(span=63).std())
    for name, fast, slow in [("short", 8, 24), ("medium", 16, 48), ("long", 32, 96)]:
        diff = g.transform(lambda r: r.ewm(span=fast).mean()) - g.transform(lambda r: r.ewm(span=slow).mean())
        lv[f"feature_MACD_{name}"] = diff / vol
    got = jobs.macd(spark, sf001).toPandas()
    cols = ["feature_MACD_short", "feature_MACD_medium", "feature_MACD_long"]
    _cmp(got, lv[["date", "cluster", *cols]], cols, tol=1e-6)


def test_cluster_series_read_only_closes(spark, sf0001):
    from panelsmith.plans import features

    plan = features.series(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "close" in plan and "marketcap" not in plan
    assert plan.count("prices.parquet") == 1
