"""Stream jobs over the price feed.

The feed is read with ``readStream`` and a declared schema; each micro-batch
is handled in ``foreachBatch`` and progress is checkpointed, so a restart
neither loses nor repeats a batch (replaying one is harmless: every step is
an idempotent upsert).  ``trigger(availableNow=True)`` drains what is there
and stops, which is how a scheduled job keeps the tables current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.operators import sliding, windows
from panelsmith.operators.calendar import trading_calendar, window_map
from panelsmith.plans import store
from panelsmith.sources import tables
from panelsmith.sources.market import market_returns
from panelsmith.sources.prices import known_tickers, usable_panel
from panelsmith.sources.schemas import PRICES
from panelsmith.streaming import upsert

LOOKBACK = 60
DELIVERIES = "ticker string, date date, lastupdated timestamp, delivery_day date"
RESIDUALS = "date date, ticker string, residual_return double, raw_return double, year int"


def table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stream of the ``prices`` table in ``data_dir``, one file or a folder of files."""
    # Only as a pattern may a stream's path be a single file.
    return feed_stream(spark, tables.table_location(data_dir, "price[s]"), "*")


def feed_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                max_files: int | None = None) -> DataFrame:
    """A stream of delivery rows from the parquet files matching ``file_glob``
    under ``source_dir`` (declared schema, never inferred)."""
    r = spark.readStream.schema(PRICES).option("pathGlobFilter", file_glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source_dir)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def ingest(spark: SparkSession, stream: DataFrame, tickers: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Keep the curated table at ``table`` current from ``stream``."""
    def handle(batch: DataFrame, _epoch: int) -> None:
        upsert.merge(spark, table, batch, tickers)

    _run(stream, handle, checkpoint)
    return upsert.read(spark, table)


def record_deliveries(spark: SparkSession, stream: DataFrame, tickers: DataFrame, table: str,
                      checkpoint: str) -> DataFrame:
    """Store every counted delivery (known ticker, copies once) keyed by
    (ticker, date, lastupdated): the per-key state of the monitor."""
    def handle(batch: DataFrame, _epoch: int) -> None:
        rows = known_tickers(batch, tickers).select("ticker", "date", "lastupdated").distinct()
        rows = rows.withColumn("delivery_day", F.to_date("lastupdated"))
        if store.exists(spark, f"{table}/_SUCCESS"):
            day = F.to_date("lastupdated")
            first, last = batch.agg(F.min(day), F.max(day)).first()
            stored = spark.read.schema(DELIVERIES).parquet(table).filter(F.col("delivery_day").between(first, last))
            rows = rows.join(stored, ["ticker", "date", "lastupdated"], "left_anti")
        store.write_partitioned(rows, table, ["delivery_day"], mode="append")

    _run(stream, handle, checkpoint)
    return spark.read.schema(DELIVERIES).parquet(table)


def restatement_report(deliveries: DataFrame, late_days: int = 2) -> DataFrame:
    """(delivery_day, delivered, late, restated, max_lag_days) per day."""
    from pyspark.sql import Window
    first = Window.partitionBy("ticker", "date")
    d = deliveries.withColumn("_first", F.min("lastupdated").over(first))
    d = d.withColumn("_lag", F.datediff("delivery_day", "date"))
    return d.groupBy("delivery_day").agg(
        F.count("*").alias("delivered"),
        F.count_if(F.col("_lag") > late_days).alias("late"),
        F.count_if(F.col("lastupdated") > F.col("_first")).alias("restated"),
        F.max("_lag").cast("int").alias("max_lag_days"))


def _curated_for_windows(spark: SparkSession, table: str) -> DataFrame:
    live = upsert.read(spark, table)
    return usable_panel(live)


def affected_as_of(calendar: DataFrame, batch_dates: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """As-of dates whose window may hold any of ``batch_dates``, under the
    current calendar: up to ``lookback`` weekdays and a weekend later."""
    span = 7 * (lookback // 5 + 1) + 2
    asof = calendar.filter(F.col("position") >= lookback).select(F.col("date").alias("as_of"))
    reach = batch_dates.select(F.explode(F.sequence("date", F.date_add("date", span))).alias("as_of")).distinct()
    return asof.join(reach, "as_of", "left_semi")


def residuals_of(panel: DataFrame, market: DataFrame, calendar: DataFrame, as_of_dates: DataFrame) -> DataFrame:
    """(date, ticker, residual_return, raw_return) of the given as-of dates, from the panel's
    rows in their windows only."""
    days = window_map(calendar, LOOKBACK).join(as_of_dates, "as_of", "left_semi").select("date").distinct()
    within = panel.join(F.broadcast(days), "date", "left_semi")
    model = sliding.sliding_market_model(within, market, LOOKBACK, calendar)
    return windows.residuals_from_model(model.join(F.broadcast(as_of_dates), "as_of", "left_semi"))


def incremental_residuals(spark: SparkSession, stream: DataFrame, tickers: DataFrame, market: DataFrame,
                          table: str, residual_table: str, checkpoint: str) -> DataFrame:
    """Keep the out-of-sample residual panel current: each micro-batch is
    upserted into the curated table, then every as-of date whose window holds
    a delivered date (or whose eligibility changed) is recomputed from the
    current table and replaces its stored rows."""
    def handle(batch: DataFrame, _epoch: int) -> None:
        dates_dir = store.job_folder(spark, "batch_dates")
        batch.select("date").distinct().write.mode("overwrite").parquet(dates_dir)
        upsert.merge(spark, table, batch, tickers)
        panel = _curated_for_windows(spark, table)
        cal = trading_calendar(panel)
        todo = affected_as_of(cal, spark.read.parquet(dates_dir))
        eligible = cal.filter(F.col("position") >= LOOKBACK).select(F.col("date").alias("as_of"))
        if store.exists(spark, f"{residual_table}/_SUCCESS"):
            stored = spark.read.schema(RESIDUALS).parquet(residual_table).select(F.col("date").alias("as_of")).distinct()
            todo = todo.unionByName(eligible.join(stored, "as_of", "left_anti")).distinct()
        todo_dir = store.job_folder(spark, "as_of_todo")
        todo.write.mode("overwrite").parquet(todo_dir)
        todo = spark.read.parquet(todo_dir)
        fresh = residuals_of(panel, market, cal, todo).withColumn("year", F.year("date"))
        _replace_dates(spark, residual_table, fresh, todo, eligible)

    _run(stream, handle, checkpoint)
    return spark.read.schema(RESIDUALS).parquet(residual_table).drop("year")


def _replace_dates(spark: SparkSession, path: str, fresh: DataFrame, todo: DataFrame, eligible: DataFrame) -> None:
    staged = store.job_folder(spark, "residual_staging")
    fresh.write.mode("overwrite").parquet(staged)
    fresh = spark.read.schema(RESIDUALS).parquet(staged)
    if not store.exists(spark, f"{path}/_SUCCESS"):
        store.write_partitioned(fresh, path, ["year"])
        return
    current = spark.read.schema(RESIDUALS).parquet(path)
    touched = todo.select(F.year("as_of").alias("year")).distinct().unionByName(
        current.select("year").distinct().join(
            current.select("year", F.col("date").alias("as_of")).join(eligible, "as_of", "left_anti")
            .select("year").distinct(), "year", "left_semi")).distinct()
    keep = (current.join(touched, "year", "left_semi")
            .join(todo.withColumnRenamed("as_of", "date"), "date", "left_anti")
            .join(eligible.withColumnRenamed("as_of", "date"), "date", "left_semi"))
    merged = keep.unionByName(fresh.select(*keep.columns))
    out = store.job_folder(spark, "residual_merged")
    merged.write.mode("overwrite").parquet(out)
    store.write_partitioned(spark.read.schema(RESIDUALS).parquet(out), path, ["year"], only_touched=True)


def market_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_returns(tables.index_prices(spark, data_dir))
