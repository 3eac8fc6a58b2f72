"""Table access shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.session import scratch_path

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: A run of letters or digits.
TERM = r"[\p{L}\p{N}]+"

#: With this setting Spark removes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bits of a key filter: 1 MiB, whatever the number of keys.
FILTER_BITS = 1 << 23


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    The stored table is computed once, survives lost executors, and joins on it
    start from plain scans, so adaptive execution can split a skewed key on
    either side.  What was shuffled for it leaves the disk at once and not when the
    driver next collects garbage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def key_filter(keys: DataFrame, size: int = FILTER_BITS) -> DataFrame:
    """A bitmap over the hashes of the column ``key``.  Its ``size`` in bits is fixed, so
    it may be broadcast; keys that share a bit only let some extra rows through."""
    slot = F.pmod(F.xxhash64("key"), F.lit(size))
    return keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )


def mark_keys(rows: DataFrame, key: Column, bitmap: DataFrame, size: int = FILTER_BITS) -> DataFrame:
    """``rows`` with ``found``: false when ``key`` is surely not in the bitmap."""
    slot = F.pmod(F.xxhash64(key), F.lit(size))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    joined = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(slot) == F.col("bucket"), "left")
    return joined.select(*rows.columns, found.alias("found"))


def only_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``; most others leave before the shuffle."""
    near = mark_keys(docs, F.col("doc_id"), key_filter(ids.select(F.col("doc_id").alias("key"))))
    return near.filter("found").drop("found").join(ids.select("doc_id").distinct(), "doc_id", "left_semi")
