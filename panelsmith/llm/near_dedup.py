"""Near duplicates by ProbMinHash.

Every distinct run of five words is an element with a weight.  Elements arrive at
the registers of a signature as Poisson processes whose rate is the weight, and a
register keeps the first to arrive; two texts agree in a register with the
probability Jaccard similarity of their weights (Ertl 2020).  All weights are one,
however often a text repeats a run, because texts that agree in a band of registers
are then compared by their distinct runs.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.llm.components import components
from panelsmith.llm.tables import only_ids, store, table

#: Words in a shingle and the share of common shingles that makes near duplicates.
SHINGLE = 5
SIMILAR = 0.8
#: At similarity 0.8 a pair shares no band once in 5,000 times.
BANDS = 16
BAND = 4
#: Buckets up to this size are compared pair by pair, larger ones first with one member.
SMALL = 12

_WORD = re.compile(r"\w+")


def _mixed(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Numbers(dict):
    """Numbers of words, kept for the words to come."""

    def __missing__(self, word: str) -> int:
        raw = word.encode("utf-8", "surrogatepass")
        number = zlib.crc32(raw) << 32 | zlib.crc32(raw, 0x9E3779B9)
        if len(self) < 500_000:
            self[word] = number
        return number


def word_numbers(text: str, numbers: _Numbers) -> np.ndarray:
    words = _WORD.findall(text.lower())
    return np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """One number per run of ``size`` words; a shorter text is one run."""
    size = min(size, len(words))
    if not size:
        return words
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = _mixed(runs + words[k : k + len(runs)] + np.uint64(k + 1))
    return runs


def signature(elements: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The element that arrives first at each register.

    An element stops as soon as its next arrival is later than ``limit``, by which
    time nearly always every register is taken; if one is not, the limit is doubled
    and the same processes run on.
    """
    limit = registers * (np.log(registers) + 3) / weights.sum()
    while True:
        times, places, who = [], [], []
        e, w, at, turn = elements, weights, np.zeros(len(elements)), 0
        while len(e):
            turn += 1
            draw = _mixed(e + np.uint64(turn * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
            at = at - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / w
            in_time = at < limit
            e, w, at = e[in_time], w[in_time], at[in_time]
            times.append(at)
            who.append(e)
            places.append(_mixed(draw[in_time]) % np.uint64(registers))
        order = np.argsort(-np.concatenate(times), kind="stable")
        places = np.concatenate(places)[order].astype(np.int64)
        if len(np.unique(places)) == registers:
            first = np.zeros(registers, np.uint64)
            first[places] = np.concatenate(who)[order]  # the earliest is written last
            return first
        limit *= 2


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    numbers = _Numbers()
    for batch in batches:
        digests, bands = [], []
        for text in batch["text"]:
            words = word_numbers(text or "", numbers)
            if not len(words):
                digests.append(None)
                bands.append(None)
                continue
            digests.append(hashlib.blake2b(words.tobytes(), digest_size=16).hexdigest())
            elements = np.unique(shingles(words))
            registers = signature(elements, np.ones(len(elements)), BANDS * BAND).reshape(BANDS, BAND)
            keys = np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND):
                keys = _mixed(keys + registers[:, k])
            bands.append(keys.view(np.int64))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": digests, "bands": bands})


def _shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    numbers = _Numbers()
    for batch in batches:
        sets = [np.unique(shingles(word_numbers(t or "", numbers)).astype(np.uint32)).view(np.int32) for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})


def _similar(pairs: DataFrame, texts: DataFrame, similar: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have a Jaccard similarity of ``similar``."""
    one = texts.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    both = F.size("of_a") + F.size("of_b") - common
    return pairs.join(one, "a").join(two, "b").filter(common >= similar * both).select("a", "b")


def _shared_sizes(texts: DataFrame) -> DataFrame:
    """(node, size, shared): a text's shingles and how many of them another text has too."""
    each = texts.select("doc_id", F.explode("shingles").alias("shingle"))
    single = each.groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).filter("n = 1")
    alone = single.groupBy("doc_id").agg(F.count("*").alias("alone"))
    size = F.size("shingles")
    return texts.join(alone, "doc_id", "left").select(
        F.col("doc_id").alias("node"), size.alias("size"), (size - F.coalesce("alone", F.lit(0))).alias("shared")
    )


def near_groups(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """One row per document: doc_id, class_id, class_size, kept.

    Near duplicates share at least ``similar`` of their distinct five-word
    shingles, case and punctuation aside; classes are the connected groups, named
    by their smallest doc_id, whose document is ``kept``.  A text without a word
    (NULL too) is a class of its own; a text under five words is one shingle.
    """
    signed = docs.select("doc_id", "text").mapInPandas(_signed, "doc_id long, digest string, bands array<long>")
    signed = store(signed.withColumn("digest", F.coalesce("digest", F.concat(F.lit("#"), "doc_id"))), "signatures")
    # Texts with the same words are one node from here on.
    nodes = signed.groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    nodes = store(nodes, "distinct-texts")
    members = nodes.select("node", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("a")).filter("n > 1")
    members = store(members.join(store(buckets, "buckets"), "band"), "bucket-members")

    other = members.select("band", F.col("node").alias("b"))
    small = members.filter(F.col("n") <= SMALL).select("band", F.col("node").alias("a")).join(other, "band")
    star = members.filter(F.col("n") > SMALL).select("a", F.col("node").alias("b"))
    pairs = store(small.select("a", "b").unionByName(star).filter("a < b").distinct(), "pairs")
    texts = only_ids(docs.select("doc_id", "text"), members.select(F.col("node").alias("doc_id")))
    texts = store(texts.mapInPandas(_shingled, "doc_id long, shingles array<int>"), "shingles")
    links = store(_similar(pairs, texts, similar), "links")
    labels = components(links)

    # In a large bucket, whoever is not linked to its first member meets all others outside
    # its own component.  What two texts share is at most what either shares with any text,
    # so most of these pairs are ruled out by counts alone.
    large = members.filter(F.col("n") > SMALL)
    sizes = _shared_sizes(texts.join(large.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"))
    named = large.select("band", "a", "node").join(labels, "node", "left").join(sizes, "node")
    named = named.join(nodes.select("node", "bands"), "node")
    named = store(named.withColumn("label", F.coalesce("label", "node")), "large-buckets")
    first = named.filter("node = a").select("band", F.col("label").alias("main"))
    rest = named.filter(F.col("shared") >= similar * F.col("size")).join(first, "band").filter("label != main")
    rest = store(rest.select("band", *(F.col(c).alias(f"{c}_x") for c in ("node", "label", "size", "shared", "bands"))), "unlinked")
    if rest.limit(1).count():
        enough = F.least("shared", "shared_x") * (1 + similar) >= similar * (F.col("size") + F.col("size_x"))
        # A pair meets in its first common band only; in a small bucket it has met before.
        once = F.col("band") == F.array_min(F.array_intersect("bands", "bands_x"))
        met = rest.join(named, "band").filter((F.col("label_x") != F.col("label")) & enough & once)
        more = met.select(F.least("node", "node_x").alias("a"), F.greatest("node", "node_x").alias("b")).distinct()
        more = more.join(pairs, ["a", "b"], "left_anti")
        labels = components(links.unionByName(_similar(more, texts, similar)))

    named = nodes.select("digest", "node").join(labels, "node", "left")
    named = store(named.select("digest", F.coalesce("label", "node").alias("class_id")), "classes")
    classed = store(signed.select("doc_id", "digest").join(named, "digest").select("doc_id", "class_id"), "members")
    sizes = store(classed.groupBy("class_id").agg(F.count("*").alias("class_size")), "class-sizes")
    return classed.join(sizes, "class_id").select(
        "doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept")
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    copies = near_groups(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_groups(table(spark, data_dir, "documents"))
