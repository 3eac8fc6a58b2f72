"""Jobs that keep tables between runs: new input is noticed, restarts and batch
sizes change nothing, and a large year is written by several tasks."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from panelsmith.operators.calendar import trading_calendar, window_map
from panelsmith.plans import features, residuals, store, streams
from panelsmith.sources import tables


def _copy(spark, source, until=None):
    """The tables of ``source`` in a new folder, the feed as part files up to the share ``until`` of its dates."""
    out = tempfile.mkdtemp(prefix="tables-")
    for name in ("tickers", "index_prices", "range_catalog"):
        tables.read_table(spark, source, name).write.parquet(f"{out}/{name}.parquet")
    _deliver(spark, source, out, 0.0, until or 1.0)
    return out


def _deliver(spark, source, out, start, end):
    feed = tables.prices(spark, source)
    days = sorted(r.date for r in feed.select("date").distinct().collect())
    low, high = days[int(start * (len(days) - 1))], days[int(end * (len(days) - 1))]
    rows = feed.filter((F.col("date") > low if start else F.lit(True)) & (F.col("date") <= high))
    rows.repartition(3).write.mode("append").parquet(f"{out}/prices.parquet")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stored_features_follow_the_feed(spark, sf0001):
    data = _copy(spark, sf0001, until=0.5)
    before = features.feature_panel_build(spark, data).count()
    assert before == features.series(spark, data).count()
    _deliver(spark, sf0001, data, 0.5, 1.0)
    assert features.feature_panel_build(spark, data).count() == features.series(spark, data).count() > before


def test_streams_take_up_a_growing_folder(spark, sf0001):
    # The first deliveries hold no complete window.
    data = _copy(spark, sf0001, until=0.05)
    assert streams.incremental_residuals(spark, data).count() == 0
    streams.price_stream_ingest(spark, data)
    streams.late_restatement_monitor(spark, data)
    _deliver(spark, sf0001, data, 0.05, 1.0)
    columns = ["date", "ticker", "residual_return", "raw_return"]
    for _ in range(2):
        got = {(r[0], r[1]): r for r in streams.incremental_residuals(spark, data).select(columns).collect()}
        want = {(r[0], r[1]): r for r in residuals.out_of_sample_residuals(spark, data).select(columns).collect()}
        assert set(got) == set(want)
        assert all(got[k][2:] == pytest.approx(want[k][2:], abs=1e-9) for k in want)
    names = ["ticker", "date", "close", "lastupdated"]
    assert _rows(streams.price_stream_ingest(spark, data).select(names)) == _rows(
        streams.price_upsert_merge(spark, data).select(names))
    report = streams.late_restatement_monitor(spark, data)
    assert _rows(report) == _rows(streams.late_restatement_monitor(spark, sf0001).select(report.columns))


def test_a_large_year_is_split(spark):
    rows = spark.range(200_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit(2024).alias("year"))
    out = tempfile.mkdtemp(prefix="split-")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        store.write_partitioned(rows.repartition(8), out, ["year"])
    finally:
        spark.conf.set(size, before)
    assert len([f for f in os.listdir(f"{out}/year=2024") if f.endswith(".parquet")]) > 2
    assert spark.read.parquet(out).count() == 200_000


@pytest.mark.parametrize("lookback", [60, 63, 252])
def test_windows_start_at_the_weekday_offset(spark, lookback):
    days = spark.sql("SELECT explode(sequence(date'2020-01-01', date'2021-12-31')) AS date").filter(F.weekday("date") < 5)
    got = window_map(trading_calendar(days), lookback).groupBy("as_of").agg(F.count("*").alias("n")).select("n").distinct()
    assert [r.n for r in got.collect()] == [lookback + 1]
