"""Jobs that maintain tables from the price feed incrementally.

The stream jobs keep their table and progress per input folder, so a later run
takes up new deliveries only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.plans import store
from panelsmith.sources import tables
from panelsmith.streaming import feeds, upsert


def upsert_cutoff(prices: DataFrame) -> DataFrame:
    """One row: T = greatest price date minus 30 days, at 00:00 UTC."""
    return prices.agg(F.to_timestamp(F.date_sub(F.max("date"), 30)).alias("_t"))


def price_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the curated base table of deliveries up to T, then merge the
    later deliveries into it as one upsert batch."""
    prices = tables.prices(spark, data_dir)
    tick = tables.tickers(spark, data_dir)
    cut = upsert_cutoff(prices)
    tagged = prices.join(F.broadcast(cut)).withColumn("_late", F.col("lastupdated") > F.col("_t")).drop("_t")
    path = store.job_folder(spark, "curated_upsert")
    upsert.create(spark, path, tagged.filter(~F.col("_late")).drop("_late"), tick)
    upsert.merge(spark, path, tagged.filter(F.col("_late")).drop("_late"), tick)
    return upsert.read(spark, path)


def price_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    base = store.input_path(spark, data_dir, "stream_ingest")
    stream = feeds.table_stream(spark, data_dir)
    return feeds.ingest(spark, stream, tables.tickers(spark, data_dir), f"{base}/curated", f"{base}/_checkpoint")


def late_restatement_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    base = store.input_path(spark, data_dir, "delivery_monitor")
    stream = feeds.table_stream(spark, data_dir)
    d = feeds.record_deliveries(spark, stream, tables.tickers(spark, data_dir), f"{base}/deliveries",
                                f"{base}/_checkpoint")
    return feeds.restatement_report(d)


def incremental_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    base = store.input_path(spark, data_dir, "incremental_residuals")
    stream = feeds.table_stream(spark, data_dir)
    return feeds.incremental_residuals(spark, stream, tables.tickers(spark, data_dir),
                                       feeds.market_table(spark, data_dir), f"{base}/curated",
                                       f"{base}/residuals", f"{base}/_checkpoint")
