"""Stored tables: job folders under the shared checkpoint root, partitioned
writes, key checks and the load-or-build pattern."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.session import checkpoint_root, scratch_path


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under ``spark.checkpoint.dir``."""
    return scratch_path(spark, name)


def input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A folder for what a job keeps about the tables in ``data_dir`` between runs:
    the same for every way to write the same location."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(data_dir)
    full = path.getFileSystem(conf).makeQualified(path).toString()
    return f"{checkpoint_root(spark)}/{name}/{hashlib.sha1(full.encode()).hexdigest()[:12]}"


def input_version(spark: SparkSession, paths: list[str]) -> str:
    """A tag that changes when any file under ``paths`` is added, removed or
    rewritten.  Only names, lengths and times are read, not contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    seen = F.xxhash64("path", "length", "modificationTime")
    tag = files.agg(F.count("*").alias("n"), F.bit_xor(seen).alias("h")).first()
    return f"{tag['n']}-{(tag['h'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "overwrite",
                      only_touched: bool = False) -> None:
    """Write ``df`` as parquet partitioned by ``by``.

    Rows of one partition value are brought together, but adaptive execution deals
    a large value to several tasks.  ``only_touched`` replaces the partitions that
    ``df`` has rows for and leaves the others.
    """
    out = df.hint("rebalance", *[F.col(c) for c in by]).write.mode(mode).partitionBy(*by)
    if only_touched:
        out = out.option("partitionOverwriteMode", "dynamic")
    out.parquet(path)


class DuplicateKeyError(ValueError):
    pass


def assert_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Fail when any key repeats; one aggregation that stops at the first repeat."""
    dup = df.groupBy(*keys).count().filter("count > 1").limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what}: key {dict((k, dup[0][k]) for k in keys)} repeats")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def checkpointed(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once for this run, so that several branches read it instead of computing it."""
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_or_build(spark: SparkSession, path: str, build) -> DataFrame:
    """Read the stored stage at ``path`` when its write completed (``_SUCCESS``);
    otherwise build it with ``build()``, store it and read it back."""
    if not exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
