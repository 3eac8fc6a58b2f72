"""Benchmark passages in training documents, found by spaced seeds.

A mask lays over a window of words and ignores some of them, so a window with
changed words still has the same hash under some mask.  Windows of documents
meet those of benchmark items by hash; every aligned passage that contains such a
window is then compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.llm.tables import TERM, only_ids, store, table

#: 1 marks a word that counts, 0 one that may differ.  Wherever two of ``OVERLAP`` words
#: are changed, one of these fits between them at some place.
MASKS = ("11101011001", "10011110101", "11010001111")
#: Aligned words that are compared around a hit, and how many of them must agree.
OVERLAP = 13
AGREE = 0.8
#: Items of fewer than ``OVERLAP`` words, but at least this many, are found whole and unchanged.
SHORTEST = 8
#: Benchmark passages joined at once.  They take well under 100 MB, so they can be
#: broadcast; a larger benchmark is joined in several parts.
PART = 500_000


def _words() -> Column:
    """A number for each word of a text."""
    terms = F.regexp_extract_all(F.lower(F.coalesce(F.col("text"), F.lit(""))), F.lit(TERM), F.lit(0))
    return F.transform(terms, lambda term: F.xxhash64(term))


def _windows(rows: DataFrame, masks: tuple[str, ...], columns: list[str]) -> DataFrame:
    """One row per window and mask: ``columns``, its first word's place and its
    masked hash.  Each row copies its columns, so documents' words stay out."""
    span = len(masks[0])
    count = F.size("words") - span + 1
    places = F.when(count > 0, F.sequence(F.lit(0), count - 1))

    def seeds(m: int, mask: str) -> Column:
        kept = [k for k, bit in enumerate(mask) if bit == "1"]
        return F.transform(places, lambda at: F.xxhash64(F.lit(m), *(F.get("words", at + k) for k in kept)))

    every = F.concat(*(seeds(m, mask) for m, mask in enumerate(masks)))
    # The outer form keeps Spark from deriving a filter that would do the hashing twice.
    return rows.withColumn("seeds", every).select(
        *columns, count.alias("count"), F.posexplode_outer("seeds").alias("nth", "seed")
    ).filter("seed is not null").withColumn("at", F.col("nth") % F.col("count")).drop("nth", "count")


def _passages(items: DataFrame, masks: tuple[str, ...], overlap: int) -> DataFrame:
    """(seed, shift, wanted, item_id, n_items): the passages around every seed of the
    items, equal ones of several items once, with the smallest item and their number.

    ``shift`` is the way from the seed's place to the passage's first word.
    """
    # The passages that contain a window start between these two places.
    first = F.greatest(F.lit(0), F.col("at") + len(masks[0]) - overlap)
    last = F.least("at", F.size("words") - overlap)
    each = _windows(items, masks, items.columns).withColumn("begin", F.explode(F.sequence(first, last)))
    return (
        each.groupBy("seed", (F.col("begin") - F.col("at")).alias("shift"), F.slice("words", F.col("begin") + 1, overlap).alias("wanted"))
        .agg(F.min("item_id").alias("item_id"), F.count_distinct("item_id").alias("n_items"))
    )


def _hits(texts: DataFrame, passages: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """Where a seed of ``texts`` (doc_id, words) says that a passage may stand."""
    parts = max(1, -(-passages.count() // PART))

    def joined(part: int) -> DataFrame:
        some = passages if parts == 1 else passages.filter(F.pmod("seed", F.lit(parts)) == part)
        found = _windows(texts, masks, ["doc_id"]).join(F.broadcast(some), "seed")
        return found.select("doc_id", "item_id", "n_items", (F.col("at") + F.col("shift")).alias("begin"), "wanted")

    return reduce(DataFrame.unionByName, map(joined, range(parts))).filter("begin >= 0")


def leaks(
    docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS, overlap: int = OVERLAP, agree: float = AGREE
) -> DataFrame:
    """The benchmark passages in each document: doc_id, item_id, n_items,
    first_word, n_words, agreement.

    A passage is ``overlap`` aligned words of which a share of ``agree`` are the
    same, case and punctuation aside.  Each place in a document counts for the item that
    agrees best, among equals the one with the smallest id, so a phrase common to a
    whole benchmark gives a document one row; ``n_items`` is the largest number of items that share one of the
    row's passages.  ``first_word`` and ``n_words`` bound the shared stretch in the
    document, ``agreement`` is its best passage's share.  Items of ``SHORTEST`` to
    ``overlap`` - 1 words match where they stand whole and unchanged; shorter ones can't
    be told from ordinary phrases and never match, nor do NULL or empty texts.  An
    empty table gives an empty result.
    """
    items = benchmark.select("item_id", _words().alias("words")).filter(F.size("words") >= SHORTEST)
    texts = docs.select("doc_id", _words().alias("words"))
    hits = _hits(texts, store(_passages(items.filter(F.size("words") >= overlap), masks, overlap), "leak-passages"), masks)
    lengths = items.select(F.size("words").alias("n")).filter(F.col("n") < overlap).distinct()
    for length in sorted(row["n"] for row in lengths.collect()):  # a few numbers at most
        whole = ("1" * length,)
        hits = hits.unionByName(_hits(texts, _passages(items.filter(F.size("words") == length), whole, length), whole))
    hits = store(hits.distinct(), "leak-hits")
    # Only documents with a hit are split into words again.
    with_hits = only_ids(docs.select("doc_id", "text"), hits)
    length = F.size("wanted")
    found = with_hits.select("doc_id", _words().alias("words")).join(hits, "doc_id").select(
        *hits.columns, F.slice("words", F.col("begin") + 1, length).alias("found")
    )
    same = F.size(F.filter(F.arrays_zip("found", "wanted"), lambda pair: pair["found"] == pair["wanted"])) / length
    alike = found.withColumn("same", same).filter(F.col("same") >= F.when(length < overlap, 1.0).otherwise(agree))
    # Smallest first: the fewest changed words, then the smallest item.
    best = F.min(F.struct((1 - F.col("same")).alias("changed"), "item_id", "n_items", length.alias("length")))
    places = alike.groupBy("doc_id", "begin").agg(best.alias("best")).select("doc_id", "begin", "best.*")
    return places.groupBy("doc_id", "item_id").agg(
        F.max("n_items").alias("n_items"),
        F.min("begin").alias("first_word"),
        (F.max(F.col("begin") + F.col("length")) - F.min("begin")).alias("n_words"),
        (1 - F.min("changed")).alias("agreement"),
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    found = leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the passage's place."""
    return leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
