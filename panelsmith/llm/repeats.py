"""Repeated passages, byte by byte.

A byte goes when it lies in a string of ``length`` bytes that starts anywhere else
too.  Ranking every start by prefix doubling would sort the whole corpus several
times, so only starts that their own next bytes single out are ranked, about one in
``SPACING``: first by part of the length, and those that are not unique again by the
whole length.  Between two neighbours that repeat at full
length every byte goes.  Elsewhere, near the ends of a repeated passage, each start
is looked up by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelsmith.llm.tables import key_filter, mark_keys, store, table

#: Bytes that a passage needs to count as repeated.
LENGTH = 400
#: Bytes that decide whether a start is singled out, and how rarely they do.
CONTEXT = 16
SPACING = 48
#: A start looks this share of the length ahead for one singled out; the rest is ranked first.
REACH = 5 / 8

_ODD = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)


class Hashes:
    """Hashes of a text's substrings, from running sums of its bytes times powers of
    an odd number, modulo 2**64."""

    powers = np.ones(1, np.uint64)
    inverse = np.ones(1, np.uint64)

    def __init__(self, raw: bytes):
        n = len(raw)
        if len(Hashes.powers) < n + 1:
            size = max(2 * len(Hashes.powers), n + 1)
            for name, base in (("powers", _ODD), ("inverse", pow(_ODD, -1, 1 << 64))):
                row = np.full(size, base, np.uint64)
                row[0] = 1
                setattr(Hashes, name, np.cumprod(row, dtype=np.uint64))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[np.frombuffer(raw, np.uint8)] * Hashes.powers[:n], out=self.sums[1:])

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[starts + length] - self.sums[starts]) * Hashes.inverse[starts]

    def every(self, length: int) -> np.ndarray:
        n = max(0, len(self.sums) - length)
        return (self.sums[length : length + n] - self.sums[:n]) * Hashes.inverse[:n]


def marks(raw: bytes, length: int) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """The starts to rank, and (starts, hashes) of those far from any singled out.

    A rank row has its place ``at``, the bytes ``gap`` since the row before, the
    distance ``ahead`` to the next start singled out, that one's hash ``part`` and the
    hash ``full`` of the whole length.  The first and the last start are rows too;
    ``own`` is true for one row of each start singled out.
    """
    hashes, reach, end = Hashes(raw), int(length * REACH), len(raw) - length
    chosen = np.flatnonzero(hashes.every(CONTEXT) < np.uint64(2**64 // SPACING))
    at = np.unique(np.concatenate(([0, end], chosen[chosen <= end])))
    following = np.append(chosen, len(raw) + length)

    def distance(starts: np.ndarray) -> np.ndarray:
        return following[np.searchsorted(chosen, starts)] - starts

    ahead = distance(at)
    near = ahead <= reach
    parts = np.zeros(len(at), np.uint64)
    parts[near] = hashes.at(at[near] + ahead[near], length - reach)
    rows = {
        "at": at, "gap": np.diff(at, prepend=-1), "ahead": np.where(near, ahead, -1),
        "part": parts.view(np.int64), "full": hashes.at(at, length).view(np.int64),
        "own": (ahead == 0) | (at == end),
    }
    # Starts with none singled out within reach: they end up to ``gap`` before a row, which
    # itself can lie ``ahead`` before the next one singled out.
    wide = np.flatnonzero(rows["gap"] + ahead - 1 > reach)
    spans = [np.arange(at[i] - rows["gap"][i] + 1, at[i] + 1) for i in wide]
    far = np.concatenate([np.zeros(0, np.int64), *spans])
    far = far[distance(far) > reach]
    return rows, far, hashes.at(far, length).view(np.int64)


def repeats_within(starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first, alone, runs, lengths) of one text's rising ``starts``.

    ``first`` has an index for each distinct hash and ``alone`` tells whether the text
    holds it once.  All other starts repeat whatever other texts hold; they are given
    as ``runs`` of neighbours, so a text that repeats a short phrase has few rows.
    """
    _, first, which, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    known = starts[counts[which] > 1]
    edges = np.flatnonzero(np.diff(known, prepend=-2) > 1)
    return first, counts == 1, known[edges], np.diff(edges, append=len(known))


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


class _Run:
    """Rows gathered over several texts, given out as one frame."""

    def __init__(self, names: tuple[str, ...]):
        self.names, self.parts, self.size = names, [], 0

    def add(self, n: int, *values) -> None:
        self.parts.append([v if isinstance(v, np.ndarray) else np.full(n, v) for v in values])
        self.size += n

    def full(self, most: int = 200_000) -> Iterator[pd.DataFrame]:
        if self.size > most:
            yield pd.DataFrame({name: np.concatenate(column) for name, column in zip(self.names, zip(*self.parts))})
            self.parts, self.size = [], 0


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, at, run): runs of neighbouring starts of repeated strings, whose bytes
    together are all bytes of repeated strings.  ``doc_id`` must be unique."""

    names = ("at", "gap", "ahead", "part", "full", "own")

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            run = _Run(("doc_id", *names))
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                raw = _bytes(text)
                if len(raw) < length:
                    continue
                rows, far, hashes = marks(raw, length)
                run.add(len(rows["at"]), doc_id, *(rows[name] for name in names))
                first, alone, known, lengths = repeats_within(far, hashes)
                run.add(len(first), doc_id, far[first], 0, 0, 0, hashes[first], alone)
                run.add(len(known), doc_id, known, -lengths, 0, 0, 0, False)
                yield from run.full()
            yield from run.full(0)

    schema = "doc_id long, at int, gap int, ahead int, part long, full long, own boolean"
    rows = store(docs.select("doc_id", "text").mapInPandas(marked, schema), "passage-starts")
    ranked, far = rows.filter("gap > 0"), rows.filter("gap = 0")

    def again(among: DataFrame, name: str) -> DataFrame:
        """The values of ``name`` that occur more than once."""
        return store(among.groupBy(F.col(name).alias("key")).count().filter("count > 1").select("key"), "repeated")

    def having(rows: DataFrame, name: str, keys: DataFrame) -> DataFrame:
        likely = mark_keys(rows, F.col(name), key_filter(keys)).filter("found").drop("found")
        return likely.join(keys.withColumnRenamed("key", name), name, "left_semi")

    # Part of the length, then the whole length for the starts that are left.
    left = store(having(ranked.filter("ahead >= 0"), "part", again(ranked.filter("own and ahead >= 0"), "part")), "part-repeated")
    full = again(left, "full").withColumn("whole", F.lit(True)).withColumnRenamed("key", "full")
    left = left.join(full, "full", "left").withColumn("whole", F.coalesce("whole", F.lit(False)))
    in_text = Window.partitionBy("doc_id").orderBy("at")
    joined = (F.lag("whole").over(in_text)) & (F.lag("at").over(in_text) == F.col("at") - F.col("gap"))
    settled = F.col("whole") & ((F.col("at") == 0) | (F.coalesce(joined, F.lit(False)) & (F.col("gap") <= length)))
    left = store(left.withColumn("open", ~settled).withColumn("before", F.lag("full").over(in_text)).drop("own"), "ranked")

    # Single starts: all that an open stretch has, and those elsewhere that they could equal.
    wanted = store(left.filter("open").select(F.col("part").alias("key")).distinct(), "open")
    stretches = having(left, "part", wanted)
    # Of settled stretches with the same bytes, one stands for all.
    place = F.struct("doc_id", "at", "gap", "ahead", "open")
    settled = stretches.filter("not open").groupBy("full", "before", "gap").agg(F.min(place).alias("place"))
    stretches = stretches.filter("open").select("doc_id", "at", "gap", "ahead", "open").unionByName(settled.select("place.*"))
    stretches = stretches.groupBy("doc_id").agg(F.collect_list(F.struct("at", "gap", "ahead", "open")).alias("stretches"))

    def looked_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            run = _Run(("doc_id", "at", "full", "open"))
            for doc_id, text, own in zip(batch["doc_id"], batch["text"], batch["stretches"]):
                hashes = Hashes(_bytes(text))
                first = [max(s["at"] - s["gap"] + 1, s["at"] + s["ahead"] - int(length * REACH)) for s in own]
                starts = np.concatenate([np.arange(a, s["at"] + 1) for a, s in zip(first, own)])
                asks = np.concatenate([np.full(max(0, s["at"] + 1 - a), s["open"]) for a, s in zip(first, own)])
                run.add(len(starts), doc_id, starts, hashes.at(starts, length).view(np.int64), asks)
                yield from run.full()
            yield from run.full(0)

    near = having(docs.select("doc_id", "text"), "doc_id", stretches.select(F.col("doc_id").alias("key")))
    single = near.join(stretches, "doc_id").mapInPandas(looked_up, "doc_id long, at int, full long, open boolean")
    single = store(single.unionByName(far.select("doc_id", "at", "full", F.col("own").alias("open"))), "single-starts")
    same = single.groupBy("full").agg(F.count("*").alias("n"), F.max("open").alias("open")).filter("n > 1 and open")
    found = single.filter("open").join(store(same.select("full"), "repeated"), "full", "left_semi")
    alone = left.filter("whole").select("doc_id", "at").unionByName(found.select("doc_id", "at"))
    known = rows.filter("gap < 0").select("doc_id", "at", (-F.col("gap")).alias("run"))
    return alone.withColumn("run", F.lit(1)).unionByName(known)


def cut(raw: bytes, starts: np.ndarray, runs: np.ndarray, length: int = LENGTH) -> tuple[bytes, int, int]:
    """(what is left, removed bytes, removed runs) without the strings that begin at
    ``starts`` and, for each, at as many places in a row as ``runs`` says."""
    edges = np.zeros(len(raw) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + runs - 1 + length, -1)
    gone = np.cumsum(edges[:-1]) > 0
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
    return np.frombuffer(raw, np.uint8)[~gone].tobytes(), int(gone.sum()), spans


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, kept (binary), n_bytes, n_removed, n_spans.

    ``kept`` is the text's UTF-8 without every byte that lies in a string of
    ``length`` bytes which also starts elsewhere, in the same document or another;
    matches are judged on the input and never cross documents.  ``n_spans`` counts
    the removed runs.  NULL is the empty text; texts under ``length`` bytes stay whole.
    """
    starts = store(repeated_starts(docs, length), "removed-starts")
    per = starts.groupBy("doc_id").agg(F.collect_list(F.struct("at", "run")).alias("own"))
    per = per.select("doc_id", F.col("own.at").alias("starts"), F.col("own.run").alias("runs"))

    def removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, *own in zip(batch["doc_id"], batch["text"], batch["starts"], batch["runs"]):
                raw = _bytes(text)
                rows.append((doc_id, *cut(raw, *(np.asarray(o, np.int64) for o in own), length), len(raw)))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_removed", "n_spans", "n_bytes"])

    texts = docs.select("doc_id", "text")
    marked = mark_keys(texts, F.col("doc_id"), key_filter(starts.select(F.col("doc_id").alias("key"))))
    changed = marked.filter("found").drop("found").join(per, "doc_id", "left")
    none = F.array().cast("array<int>")
    changed = changed.withColumns({name: F.coalesce(name, none) for name in ("starts", "runs")})
    changed = changed.mapInPandas(removed, "doc_id long, kept binary, n_removed long, n_spans long, n_bytes long")
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    same = marked.filter(~F.col("found")).select(
        "doc_id", raw.alias("kept"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        F.length(raw).cast("long").alias("n_bytes"),
    )
    return changed.unionByName(same)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages takes from every document and leaves of it."""
    cleaned = without_repeats(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
