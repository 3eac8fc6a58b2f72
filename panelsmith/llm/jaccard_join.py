"""Links all texts whose sets of five-word shingles are similar, by parity sketches.

A sketch is a row of 64-bit cells.  Every shingle is XORed into one cell, so two sketches
differ in no more cells than their sets differ in shingles.  How many that may be follows
from the sizes; a set has more cells in use than that, so similar sets have a used cell
in common, and still have one when each set leaves out as many of its most frequent cells
as it has to spare.  Sets of like size share a layout; those near the border of two size
bands take part in both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelsmith.llm.components import components
from panelsmith.llm.near_dedup import shingles
from panelsmith.llm.tables import key_filter, mark_keys, only_ids, store, table
from panelsmith.session import ship_code

#: Least share of common shingles, in percent.
SIMILAR = 80
#: Sets below this size have a cell per shingle.
PLAIN = 32
#: Sets that share a cell are compared pair by pair up to this number.
SMALL = 12
#: 16 MiB for the filter of cells that occur twice, whatever their number.
SHARED_BITS = 1 << 27
#: Bits that tell how far two sets are apart at least.
PARITY = 1024


class _Numbers(dict):
    """64-bit numbers of words, kept for the words to come."""

    def __missing__(self, word: bytes) -> int:
        number = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        if len(self) < 500_000:
            self[word] = number
        return number


def shingle_set(text: str | None, numbers: _Numbers) -> np.ndarray:
    """The distinct shingles of a text; only A to Z lose their case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.unique(shingles(np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def used_cells(elements: np.ndarray, layout: int, cells: int) -> np.ndarray:
    """What the cells in use hold, each mixed with its place.  Without ``cells`` every
    element has its own."""
    seed = np.uint64(layout % 2**64)
    values = _mixed(elements + seed)
    if not cells:
        return values
    place = _mixed(values ^ np.uint64(0x9E3779B97F4A7C15)) % np.uint64(cells)
    order = np.argsort(place)
    place = place[order]
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return _mixed(np.bitwise_xor.reduceat(values[order], starts) + _mixed(place[starts] + seed))


def sketches(elements: np.ndarray, similar: int = SIMILAR) -> list[tuple[int, np.ndarray, int]]:
    """(layout, used cells, cells that a similar set may have changed) in every layout
    that a set takes part in."""
    n = len(elements)

    def band(size: int) -> int:
        return (size // PLAIN).bit_length()

    def sketch(layout: int, largest_partner: int) -> tuple[int, np.ndarray, int]:
        changed = (n + largest_partner) * (100 - similar) // (100 + similar)
        cells = 2 * PLAIN * 2 ** (layout - 1) * (100 - similar) * 118 // (similar * 100) if layout else 0
        return layout, used_cells(elements, layout, cells), changed

    own = band(n)
    made = [sketch(own, n * 100 // similar)]
    border = PLAIN * 2 ** (own - 1) if own else 0
    if n * similar <= (border - 1) * 100:
        made.append(sketch(own - 1, border - 1))
    # A set whose shingles crowd into few cells finds others of that kind by its shingles.
    crowded = [(-layout, used_cells(elements, -layout, 0), changed) for layout, used, changed in made if len(used) <= changed]
    return made + crowded


def _sketched(similar: int) -> Callable:
    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = _Numbers()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                elements = shingle_set(text, numbers)
                digest = hashlib.blake2b(elements.tobytes(), digest_size=16).hexdigest()
                made = sketches(elements, similar) if len(elements) else [(None, elements, 0)]
                rows += [
                    (doc_id, len(elements), digest, k == 0, layout, changed, used.view(np.int64))
                    for k, (layout, used, changed) in enumerate(made)
                ]
            yield pd.DataFrame(rows, columns=["doc_id", "size", "digest", "own", "layout", "changed", "cells"])

    return over


def parity(elements: np.ndarray) -> np.ndarray:
    """``PARITY`` bits, each set when an odd number of ``elements`` falls on it.  Two sets
    differ in at least as many elements as bits."""
    places = (_mixed(elements) % np.uint64(PARITY)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=PARITY) & 1).astype(np.uint8)).view(np.int64)


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    numbers = _Numbers()
    for batch in batches:
        sets = [shingle_set(t, numbers) for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [s.view(np.int64) for s in sets], "parity": [parity(s) for s in sets]})


def _kept_cells(sketched: DataFrame, nodes: DataFrame) -> DataFrame:
    """(key, node, size, alone): the cells by which a set can meet a similar one.

    Of its used cells a set leaves out the most frequent, as many as it has to spare; those
    that no other set has can't meet anyone.  ``alone`` is their share in thousandths.
    """
    cells = F.explode("cells").alias("key")
    shared = store(sketched.select(cells).groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "shared-cells")
    placed = sketched.select("doc_id", "size", "layout", "changed", F.size("cells").alias("used"), cells)
    placed = mark_keys(placed, F.col("key"), key_filter(shared, SHARED_BITS), SHARED_BITS).filter("found").drop("found")
    placed = placed.join(shared, "key").join(nodes.select(F.col("node").alias("doc_id")), "doc_id")
    of_set = Window.partitionBy("doc_id", "layout")
    rank = F.row_number().over(of_set.orderBy(F.desc("n"), "key"))
    alone = ((F.col("used") - F.count("*").over(of_set)) * 1000 / F.col("used")).cast("int")
    placed = placed.withColumn("rank", rank).withColumn("alone", alone)
    return placed.filter("rank > used - changed - 1").select("key", F.col("doc_id").alias("node"), "size", "alone")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``common``, their common shingles."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(one, "a").join(two, "b")
    return both.select(
        "a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("common"), (F.size("of_a") + F.size("of_b")).alias("sizes")
    )


def _far_pairs(large: DataFrame, met: DataFrame, labels: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """Pairs of large buckets that may be similar though only one of them is linked to the head.

    Two texts differ at least in the shingles that only one text has, and in as many of the
    head's as one of them lacks more than the other.  Copies of one text with separate
    edits mostly differ too much by these counts alone, and the others by their parity bits,
    so hardly a pair is left that isn't similar.
    """
    named = large.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    main = named.filter("node = head").select("head", F.col("label").alias("main"))
    named = named.join(main, "head")
    heads = named.filter("label != main").select("head").distinct()
    named = store(named.join(heads, "head", "left_semi"), "large-labels")
    each = sets.join(named.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    once = each.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("node")).filter("n = 1")
    own = once.groupBy("node").agg(F.count("*").alias("own"))
    to_head = met.select(F.col("a").alias("head"), F.col("b").alias("node"), "common").unionByName(
        met.filter("a < b").select(F.col("b").alias("head"), F.col("a").alias("node"), "common"))
    named = named.join(own, "node", "left").join(to_head, ["head", "node"]).withColumn("own", F.coalesce("own", F.lit(0)))
    named = store(named.join(sets.select(F.col("doc_id").alias("node"), "parity"), "node"), "large-counts")
    rest = named.filter("label != main").select("head", *(F.col(c).alias(f"{c}_b") for c in ("node", "label", "size", "own", "common", "parity")))
    counted = F.col("own") + F.col("own_b") + F.abs(F.col("common") - F.col("common_b"))
    bits = sum(F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("parity_b", F.lit(i)))) for i in range(PARITY // 64))
    most = (F.col("size") + F.col("size_b")) * (100 - similar)
    near = (counted * (100 + similar) <= most) & (bits * (100 + similar) <= most)
    far = rest.join(named, (rest["head"] == named["head"]) & (F.col("label") != F.col("label_b")) & near)
    return far.select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()


def similar_texts(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two texts are linked when they have at least ``similar`` percent (above 50) of their
    distinct shingles in common; ``component_id`` is the smallest doc_id that links lead
    to.  Words stand between ASCII white space.  A text under five words is one shingle; one
    without words, NULL too, is linked with nothing.  doc_id is unique.  An empty table gives no rows.
    """
    ship_code()
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, size long, digest string, own boolean, layout int, changed int, cells array<long>"
    sketched = store(docs.mapInPandas(_sketched(similar), schema), "sketches")
    sized = sketched.filter("own").select("doc_id", F.col("size").alias("n_shingles"), "digest")
    # Texts with equal sets are one node from here on.
    nodes = store(sized.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node")), "distinct-sets")
    buckets = store(_kept_cells(sketched, nodes), "kept-cells")

    # The head of a bucket is the text with the least of its own, most often the original.
    heads = buckets.groupBy("key").agg(F.count("*").alias("members"), F.min(F.struct("alone", "node")).alias("head"))
    heads = heads.filter("members > 1").select("key", "members", F.col("head.node").alias("head"))
    shared = store(buckets.join(heads, "key"), "shared-buckets")
    small = shared.filter(F.col("members") <= SMALL).select("key", "node", "size")
    other = small.select("key", F.col("node").alias("b"), F.col("size").alias("size_b"))
    alike = F.least("size", "size_b") * 100 >= F.greatest("size", "size_b") * similar
    pairs = small.join(other, "key").filter((F.col("node") < F.col("b")) & alike).select(F.col("node").alias("a"), "b")
    # All members of large buckets with one head meet once, not once for each cell.
    large = store(shared.filter(F.col("members") > SMALL).select("head", "node", "size").distinct(), "large-buckets")
    star = large.select(F.least("head", "node").alias("a"), F.greatest("head", "node").alias("b"))
    pairs = pairs.unionByName(star).distinct()
    pairs = store(pairs, "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = store(only_ids(docs, ends).mapInPandas(_listed, "doc_id long, shingles array<long>, parity array<long>"), "sets")
    met = store(_verified(pairs, sets), "met")
    enough = F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * similar
    links = met.filter(enough & (F.col("a") < F.col("b"))).select("a", "b")
    labels = components(links)
    more = _far_pairs(large, met, labels, sets, similar).join(pairs, ["a", "b"], "left_anti")
    more = store(_verified(more, sets).filter(enough).select("a", "b"), "more-links")
    if more.limit(1).count():
        labels = components(links.unionByName(more))

    classes = nodes.join(labels, "node", "left").select("digest", F.coalesce("label", "node").alias("label"))
    return sized.join(classes, "digest", "left").select("doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"))


def text_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component of similar texts that it belongs to."""
    return similar_texts(table(spark, data_dir, "documents"))
