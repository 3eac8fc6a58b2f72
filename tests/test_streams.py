"""Upsert and stream laws on small made-up deliveries."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelsmith.operators import windows
from panelsmith.operators.calendar import trading_calendar
from panelsmith.plans import inputs
from panelsmith.sources.schemas import PRICES
from panelsmith.streaming import feeds, upsert

T0 = dt.datetime(2023, 1, 1, 12, 0, 0)


def _row(ticker, day, close, hours, universe=True):
    # Made-up vendor deliveries: one row per delivered version.
    return (ticker, dt.date(2023, 1, day), close, close, 100.0, 100.0 * (close or 1), 10.0, 10.0, 1e6, 10.0,
            universe, T0 + dt.timedelta(hours=hours))


def _feed(spark):
    rows = [
        _row("AAA", 2, 10.0, 24), _row("AAA", 2, 10.0, 24),      # exact copy
        _row("AAA", 2, 11.0, 200),                              # restated later
        _row("AAA", 3, 12.0, 48), _row("AAA", 3, None, 300),     # restated to a missing close: deleted
        _row("BBB", 2, float("nan"), 30), _row("BBB", 2, 5.0, 31),
        _row("N/A", 2, 1.0, 25),                                # unmapped symbol
        _row("BBB", 4, 6.0, 900),                               # very late first delivery
    ]
    return spark.createDataFrame(rows, PRICES)


def _tickers(spark):
    return spark.createDataFrame([("AAA",), ("BBB",)], "ticker string")


def _as_set(df):
    return {(r.ticker, r.date, r.close, r.lastupdated) for r in df.collect()}


def test_upsert_equals_curating_everything(spark):
    feed, tick = _feed(spark), _tickers(spark)
    once = tempfile.mkdtemp(prefix="upsert-a-")
    upsert.create(spark, once, feed, tick)
    want = _as_set(upsert.read(spark, once))
    assert want == {("AAA", dt.date(2023, 1, 2), 11.0, T0 + dt.timedelta(hours=200)),
                    ("BBB", dt.date(2023, 1, 2), 5.0, T0 + dt.timedelta(hours=31)),
                    ("BBB", dt.date(2023, 1, 4), 6.0, T0 + dt.timedelta(hours=900))}
    early = feed.filter(F.col("lastupdated") <= T0 + dt.timedelta(hours=100))
    late = feed.filter(F.col("lastupdated") > T0 + dt.timedelta(hours=100))
    for first, second in ((early, late), (late, early)):
        path = tempfile.mkdtemp(prefix="upsert-b-")
        upsert.merge(spark, path, first, tick)
        upsert.merge(spark, path, second, tick)
        upsert.merge(spark, path, second, tick)
        assert _as_set(upsert.read(spark, path)) == want


def test_stream_ingest_independent_of_batches_and_restarts(spark):
    feed, tick = _feed(spark), _tickers(spark)
    src = tempfile.mkdtemp(prefix="feed-")
    for i, day in enumerate(sorted({r.lastupdated for r in feed.collect()})):
        feed.filter(F.col("lastupdated") == day).write.mode("overwrite").parquet(os.path.join(src, f"part{i:02d}"))
    want_dir = tempfile.mkdtemp(prefix="want-")
    upsert.create(spark, want_dir, feed, tick)
    want = _as_set(upsert.read(spark, want_dir))
    base = tempfile.mkdtemp(prefix="stream-")
    stream = feeds.feed_stream(spark, src + "/*", file_glob="*.parquet", max_files=2)
    got = feeds.ingest(spark, stream, tick, f"{base}/t", f"{base}/ck")
    assert _as_set(got) == want
    again = feeds.ingest(spark, feeds.feed_stream(spark, src + "/*", file_glob="*.parquet"), tick,
                         f"{base}/t", f"{base}/ck")
    assert _as_set(again) == want


def test_restatement_report(spark):
    feed, tick = _feed(spark), _tickers(spark)
    base = tempfile.mkdtemp(prefix="mon-")
    src = os.path.join(base, "src")
    feed.write.parquet(src)
    d = feeds.record_deliveries(spark, feeds.feed_stream(spark, src, file_glob="*.parquet"), tick,
                                f"{base}/d", f"{base}/ck")
    rep = feeds.restatement_report(d)
    tot = rep.agg(F.sum("delivered"), F.sum("restated"), F.sum("late")).first()
    # Late: the AAA restatements (7 and 10 days) and the BBB first delivery (34 days).
    assert tuple(tot) == (7, 3, 3)


def test_residuals_of_some_dates_equal_those_of_all(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    panel, market = inputs.usable(spark, d), inputs.market(spark, d)
    calendar = trading_calendar(panel)
    some = calendar.filter("position in (60, 61, 130, 200)").select(F.col("date").alias("as_of"))
    want = windows.out_of_sample_residuals(panel, market).join(some.withColumnRenamed("as_of", "date"), "date")
    want = {(r.date, r.ticker): (r.residual_return, r.raw_return) for r in want.collect()}
    got = {(r.date, r.ticker): (r.residual_return, r.raw_return) for r in feeds.residuals_of(panel, market, calendar, some).collect()}
    assert want and set(got) == set(want)
    assert all(got[k] == pytest.approx(v, abs=1e-9) for k, v in want.items())
