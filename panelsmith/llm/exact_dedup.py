"""Exact duplicates by progressive refinement.

Texts are equal when they match after white space is removed.  Rows are first
grouped by normalised length and a hash of the first characters; only rows in
groups of two or more can have an equal, and only their whole text is hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.llm.tables import SPACE, key_filter, mark_keys, store, table

#: Code points of the normalised text that the second refinement looks at.
PREFIX = 256


def _rows(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = F.regexp_replace(text, SPACE, "")
    return docs.select("doc_id", F.length(text).alias("points"), plain.alias("plain"))


def _rough(plain: str = "plain") -> Column:
    """Length and prefix hash in one number."""
    return F.xxhash64(F.length(plain), F.xxhash64(F.substring(plain, 1, PREFIX)))


def exact_groups(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most code points stays, then the smallest
    doc_id.  NULL counts as the empty text, and all empty texts are equal.
    ``text_sha256`` is NULL for a text without an equal unless ``digest_all``.
    An empty table gives an empty result; other columns are ignored.
    """
    rows = _rows(docs)
    rough = rows.groupBy(F.length("plain").alias("size"), _rough().alias("key")).count()
    marked = mark_keys(rows, _rough(), key_filter(rough.filter("count > 1").select("key")))
    digest = F.sha2(F.col("plain"), 256)
    hashed = store(
        marked.select(
            "doc_id", "points", "found",
            digest.alias("text_sha256") if digest_all else F.when(F.col("found"), digest).alias("text_sha256"),
        ),
        "exact-hashes",
    )
    groups = (
        hashed.filter("found")
        .groupBy("text_sha256")
        .agg(
            F.count("*").alias("group_size"),
            F.max_by("doc_id", F.struct("points", (-F.col("doc_id")).alias("first"))).alias("keep_id"),
        )
        .filter("group_size > 1")
    )
    # Rows without an equal join on their own id, so that they don't meet in one task.
    key = F.coalesce("text_sha256", F.col("doc_id").cast("string"))
    return (
        hashed.withColumn("key", key)
        .join(store(groups, "exact-groups").withColumnRenamed("text_sha256", "key"), "key", "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the copies that another row stands for."""
    copies = exact_groups(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stands for it and its text's digest."""
    return exact_groups(table(spark, data_dir, "documents"), digest_all=True)
