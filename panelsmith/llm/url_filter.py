"""URL verdicts from rules, host word segmentation and naive Bayes.

Rules decide first.  For all other URLs, names run together in the host are split
into words by a unigram Viterbi search, and a multinomial naive Bayes model scores
these words and those of the path.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.llm.tables import table

#: (verdict, host, path start).  A rule holds for its host and all hosts below it.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: A host with one of these words is an example of what to block.
UNWANTED = (
    "ads", "adult", "bet", "betting", "bonus", "casino", "cheap", "escort", "farm", "gambling", "jackpot", "loan",
    "loans", "pharmacy", "pills", "poker", "porn", "replica", "sex", "slots", "spam", "track", "tracker", "viagra",
    "warez", "win", "xxx",
)
#: The dictionary's most frequent words, and the slots of the model's word counts.
DICTIONARY = 50_000
SLOTS = 1 << 18
LONGEST = 24

_WORDS = re.compile(r"[^\W\d_]+")


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path); both empty when the URL is NULL or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.regexp_extract(F.coalesce(url, F.lit("")), pattern, n) for n in (1, 2))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of verdict and rule, or NULL."""
    fits = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        under = (host == name) | host.endswith(f".{name}")
        here = F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule"))
        fits = F.when(under & path.startswith(start), here).otherwise(fits)
    return fits


def word_costs(texts: DataFrame, size: int = DICTIONARY) -> dict[str, float]:
    """Minus the log share of each of the ``size`` most frequent words of two
    letters or more in the column ``text``, with the unwanted words added."""
    words = F.explode(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"\p{L}{2,24}"), F.lit(0)))
    counts = texts.select(words.alias("word")).groupBy("word").count()
    top = {r["word"]: r["count"] for r in counts.orderBy(F.desc("count"), "word").limit(size).collect()}
    total = sum(top.values()) + 1
    top = {w: max(top.get(w, 0), total * 1e-5) for w in {*top, *UNWANTED}}
    return {w: -math.log(n / (2 * total)) for w, n in top.items()}


def split_words(name: str, costs: dict[str, float]) -> list[str]:
    """The likeliest split of ``name`` into words.  Letters outside the dictionary
    cost more each than any word, and neighbours of them stay together."""
    unknown = 25.0
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1] + unknown, end - 1)]
        for start in range(max(0, end - LONGEST), end):
            if (cost := costs.get(name[start:end])) is not None:
                options.append((best[start] + cost, start))
        cost, start = min(options)
        best.append(cost)
        back.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[back[end] : end])
        end = back[end]
    joined: list[str] = []
    loose = False
    for word in reversed(words):
        known = word in costs
        if not known and loose:
            joined[-1] += word
        else:
            joined.append(word)
        loose = not known
    return joined


class _Reader:
    """Words of hosts and paths; hosts met before are not split again."""

    def __init__(self, costs: dict[str, float]):
        self.costs, self.hosts = costs, {}

    def words(self, host: str, path: str) -> tuple[list[str], list[str]]:
        if (known := self.hosts.get(host)) is None:
            if len(self.hosts) > 200_000:
                self.hosts.clear()
            names = _WORDS.findall(host.rpartition(".")[0])
            known = self.hosts[host] = [w for name in names for w in split_words(name, self.costs)]
        return known, _WORDS.findall(path.lower())


def _slot(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % SLOTS


def judge(pages: DataFrame, costs: dict[str, float], rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """One row per page (page_id, url): page_id, host, path, rule, verdict, score.

    ``rule`` is NULL where the model decides; ``score`` is the model's log odds that
    the URL is unwanted and blocks above 0.  The model counts the words of all URLs
    in a fixed number of slots, with the hosts that hold an unwanted word as its
    examples.  A NULL url has an empty host and path.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    context = pages.sparkSession.sparkContext
    shared, unwanted = context.broadcast(costs), frozenset(UNWANTED)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = _Reader(shared.value)
        counts = np.zeros((2, SLOTS + 1), np.int64)  # the last slot counts URLs
        for batch in batches:
            for name, rest in zip(batch["host"], batch["path"]):
                words, more = reader.words(name, rest)
                bad = int(not unwanted.isdisjoint(words))
                counts[bad, -1] += 1
                for word in (*words, *more):
                    counts[bad, _slot(word)] += 1
        slots = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"slot": slots, "good": counts[0, slots], "bad": counts[1, slots]})

    sums = parts.select("host", "path").mapInPandas(counted, "slot long, good long, bad long")
    sums = sums.groupBy("slot").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).collect()
    counts = np.zeros((2, SLOTS + 1))
    for row in sums:
        counts[:, row["slot"]] = row["good"], row["bad"]
    used = max(1, np.count_nonzero(counts[:, :-1].any(axis=0)))
    chance = np.log((counts[:, :-1] + 0.1) / (counts[:, :-1].sum(axis=1, keepdims=True) + 0.1 * used))
    prior = math.log((counts[1, -1] + 1) / (counts[0, -1] + 1))
    odds = context.broadcast((prior, (chance[1] - chance[0]).astype(np.float32)))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = _Reader(shared.value)
        start, by_slot = odds.value
        for batch in batches:
            scores = []
            for name, rest in zip(batch["host"], batch["path"]):
                words, more = reader.words(name, rest)
                scores.append(start + float(sum(by_slot[_slot(w)] for w in (*words, *more))))
            yield batch.assign(score=np.array(scores, float))

    rows = parts.mapInPandas(scored, "page_id long, host string, path string, score double")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(rule["verdict"], F.when(F.col("score") > 0, "block").otherwise("allow"))
    return rows.select("page_id", "host", "path", rule["rule"].alias("rule"), verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL is allowed, with the words of all pages as dictionary."""
    pages = table(spark, data_dir, "pages")
    text = F.regexp_replace("html", r"(?s)<(script|style).*?</\1>|<[^>]*>", " ")
    return judge(pages, word_costs(pages.select(text.alias("text"))))
