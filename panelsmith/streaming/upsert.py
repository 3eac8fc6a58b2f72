"""Upsert of price deliveries into a stored curated table.

The stored table keeps, per (ticker, date), the newest delivered version,
including versions whose close is unusable (``deleted`` true).  Keeping those
tombstones makes a merge commutative and idempotent: merging batches in any
order, or the same batch twice, leaves the same table, equal to curating all
rows at once.  Readers see the rows that are not deleted.

A merge rewrites only the year partitions the batch touches: the merged rows
of those partitions are staged in a fresh folder first (a path cannot be
overwritten while it is read), then swapped in with a dynamic partition
overwrite, which Spark commits at job end, so a failed merge leaves the
previous table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.functions import nan_to_null, valid_price
from panelsmith.plans import store
from panelsmith.sources.prices import known_tickers

COLUMNS = ["ticker", "date", "close", "closeunadj", "volume", "marketcap", "in_universe", "lastupdated"]
STORED = ("ticker string, date date, close double, closeunadj double, volume double, marketcap double, "
          "in_universe boolean, lastupdated timestamp, deleted boolean, year int")


def newest(rows: DataFrame) -> DataFrame:
    """Newest version per (ticker, date) of delivery rows (copies collapse),
    with the ``deleted`` flag and the ``year`` partition column."""
    payload = F.struct(*[F.col(c) for c in COLUMNS[2:]])
    agg = rows.groupBy("ticker", "date").agg(F.max_by(payload, F.col("lastupdated")).alias("r"))
    out = agg.select("ticker", "date", *[F.col(f"r.{c}").alias(c) for c in COLUMNS[2:]])
    for c in ("close", "closeunadj", "volume", "marketcap"):
        out = out.withColumn(c, nan_to_null(F.col(c).cast("double")))
    return out.withColumn("deleted", ~valid_price("close")).withColumn("year", F.year("date"))


def prepare_batch(batch: DataFrame, tickers: DataFrame) -> DataFrame:
    """Known-ticker rows of a delivery batch, reduced to their newest versions."""
    return newest(known_tickers(batch.select(*COLUMNS), tickers))


def create(spark: SparkSession, path: str, rows: DataFrame, tickers: DataFrame) -> None:
    """Store the curated table of ``rows`` at ``path`` (replacing it)."""
    store.write_partitioned(prepare_batch(rows, tickers), path, ["year"])


def merge(spark: SparkSession, path: str, batch: DataFrame, tickers: DataFrame) -> None:
    """Upsert ``batch`` into the stored table at ``path``."""
    fresh = prepare_batch(batch, tickers)
    staging = store.job_folder(spark, "upsert_staging")
    fresh.write.mode("overwrite").parquet(staging)
    fresh = spark.read.schema(STORED).parquet(staging)
    if not store.exists(spark, f"{path}/_SUCCESS"):
        store.write_partitioned(fresh, path, ["year"])
        return
    years = fresh.select("year").distinct()
    current = spark.read.schema(STORED).parquet(path).join(years, "year", "left_semi")
    both = current.select(*COLUMNS, "deleted", "year").unionByName(fresh.select(*COLUMNS, "deleted", "year"))
    payload = F.struct(*[F.col(c) for c in [*COLUMNS[2:], "deleted"]])
    merged = both.groupBy("ticker", "date", "year").agg(F.max_by(payload, F.col("lastupdated")).alias("r"))
    merged = merged.select("ticker", "date", *[F.col(f"r.{c}").alias(c) for c in [*COLUMNS[2:], "deleted"]], "year")
    merged_dir = store.job_folder(spark, "upsert_merged")
    merged.write.mode("overwrite").parquet(merged_dir)
    store.write_partitioned(spark.read.schema(STORED).parquet(merged_dir), path, ["year"], only_touched=True)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The live rows of the stored table."""
    return spark.read.schema(STORED).parquet(path).filter(~F.col("deleted")).select(*COLUMNS)
