"""Small hand-built inputs with known answers, including odd rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelsmith.functions import business_day_offset, clip, cluster_distance, parse_range_key, ticker_distance
from panelsmith.operators import folds as fo
from panelsmith.operators import graph, panel_tools, scans, turnover

D = dt.date


def test_business_day_offset(spark):
    df = spark.createDataFrame([(D(2023, 3, 14),), (D(2023, 3, 13),)], "d date")
    got = dict(df.select("d", business_day_offset("d", 60).alias("s")).collect())
    assert got[D(2023, 3, 14)] == D(2022, 12, 20)
    # A Monday going back 3 weekdays lands on the previous Wednesday.
    one = spark.createDataFrame([(D(2023, 3, 13),)], "d date").select(business_day_offset("d", 3)).first()[0]
    assert one == D(2023, 3, 8)


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-0.5,), (0.1,), (None,)], "x double")
    assert [r[0] for r in df.select(clip("x", -0.35, 0.35)).collect()] == [-0.35, 0.1, None]


def test_resample_carries_at_most_five_days(spark):
    rows = [("A", D(2023, 1, 2), 1.0), ("A", D(2023, 1, 10), 2.0), ("A", D(2023, 1, 18), 3.0)]
    cur = spark.createDataFrame(rows, "ticker string, date date, close double")
    got = panel_tools.resample_ffill(cur).collect()
    assert [(r.week_end, r.close) for r in got] == [(D(2023, 1, 15), 2.0)]


def test_turnover_half(spark):
    df = spark.createDataFrame([(["A", "B", "C"], ["B", "C", "D"]), ([], ["A"])], "a array<string>, b array<string>")
    got = [r[0] for r in df.select(turnover.turnover_pct("a", "b")).collect()]
    assert got == [50.0, None]


def test_distances(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-1.0,), (1.0000000002,)], "c double")
    got = df.select(ticker_distance("c"), cluster_distance("c")).collect()
    assert [round(r[0], 6) for r in got] == [0.0, 1.414214, 2.0, 0.0]
    assert [round(r[1], 6) for r in got] == [0.0, 0.707107, 1.0, 0.0]


def test_expanding_folds_skip_one_date(spark):
    dates = spark.createDataFrame([(D(2023, 1, 1) + dt.timedelta(days=i),) for i in range(19)], "date date")
    folds = fo.expanding_folds(dates, 5).orderBy("fold").collect()
    base = D(2023, 1, 1)
    spans = [((f.train_end - base).days, (f.test_end - base).days) for f in folds]
    assert spans == [(5, 10), (11, 15), (16, 18)]


def test_no_folds_when_too_short(spark):
    dates = spark.createDataFrame([(D(2023, 1, 1) + dt.timedelta(days=i),) for i in range(4)], "date date")
    assert fo.expanding_folds(dates, 5).count() == 0


def test_train_validation_split(spark):
    rows = [(0, D(2023, 1, 1) + dt.timedelta(days=d), c, "train") for d in range(15) for c in range(3)]
    df = spark.createDataFrame(rows, "fold int, date date, cluster int, role string")
    got = {r.role: r["count"] for r in fo.train_validation_split(df).groupBy("role").count().collect()}
    assert got == {"train": 40, "validate": 3}


def test_spanning_tree_worked_case(spark):
    corr = {(0, 1): 0.8, (0, 2): 0.2, (0, 3): -0.5, (1, 2): 0.6, (1, 3): 0.0, (2, 3): 0.4}
    rows = [("r", s, t, c) for (s, t), c in corr.items()] + [("r", 4, 5, None)]
    df = spark.createDataFrame(rows, "date_range string, source int, target int, corr double")
    tree = graph.spanning_forest(graph.distance_edges(df)).collect()
    assert sorted((r.source, r.target) for r in tree) == [(0, 1), (1, 2), (2, 3)]


def test_ewm_mean_and_deviation(spark):
    df = spark.createDataFrame([(0, 1.0), (1, 2.0), (2, 3.0)], "i long, x double")
    d = 1 - 2 / 4
    out = scans.ewm_sums(df, [], "x", d, idx="i", prefix="e").select(
        "i", scans.ewm_mean("e").alias("m"), scans.ewm_std("e").alias("s")).orderBy("i").collect()
    assert [round(r.m, 6) for r in out] == [1.0, 1.666667, 2.428571]
    assert out[0].s is None and round(out[1].s, 6) == 0.707107 and round(out[2].s, 6) == 0.963624


def test_ewm_blocks_match_direct_sum(spark):
    # Long enough to span many blocks of the scan; NULLs still age the weights.
    rng = np.random.default_rng(3)
    xs = rng.normal(size=3000)
    xs[::7] = np.nan
    rows = [(i, None if math.isnan(v) else float(v)) for i, v in enumerate(xs)]
    df = spark.createDataFrame(rows, "i long, x double")
    d = 1 - 2 / 9
    got = scans.ewm_sums(df, [], "x", d, idx="i", prefix="e").select("i", scans.ewm_mean("e").alias("m"))
    got = dict((r.i, r.m) for r in got.collect())
    w = d ** np.arange(len(xs))[::-1]
    for t in (1, 1500, 2999):
        ok = ~np.isnan(xs[: t + 1])
        ww = w[-(t + 1):][ok]
        assert got[t] == pytest.approx(float((ww * xs[: t + 1][ok]).sum() / ww.sum()), rel=1e-10)


def test_rolling_skew_kurt(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 10])], "i long, x double")
    out = scans.rolling_moments(df, "x", 5, idx="i").orderBy("i").collect()
    assert out[-1]["_skew5"] == pytest.approx(1.697056, abs=1e-6)
    assert out[-1]["_kurt5"] == pytest.approx(3.152, abs=1e-6)
    assert out[0]["_skew5"] is None
    const = spark.createDataFrame([(i, 2.0) for i in range(5)], "i long, x double")
    last = scans.rolling_moments(const, "x", 5, idx="i").orderBy("i").collect()[-1]
    assert last["_skew5"] == 0.0 and last["_kurt5"] == -3.0


def test_range_key_parse_odd_keys(spark):
    keys = ["20230101_to_20230105", "20230230_to_20230301", " 20230101_to_20230105", "2023010_to_20230105", None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [tuple(r[0]) if r[0] is not None else None for r in df.select(parse_range_key("k")).collect()]
    assert got[0] == (D(2023, 1, 1), D(2023, 1, 5))
    assert all(g == (None, None) for g in got[1:4])
