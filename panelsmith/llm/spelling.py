"""Groups spelling variants: words one letter apart, led by the most frequent.

Two words that differ by one letter have one half in common.  Spark brings together the
words that share a half; there an FM-index finds the common half exactly and goes on
across the other half with one letter wrong, missing or too many.  Words that share
their ends are searched in the text of all words, words that share their beginnings in
the same text read backwards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.llm.tables import store
from panelsmith.session import ship_code

#: Letters from A to Z with and without accents, as Latin-1 has them.
LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
#: A form is at least so many times as frequent as its variant.
LEAD = 2
#: Words in one index, about.
INDEXED = 16_000


def vocabulary(docs: DataFrame) -> DataFrame:
    """(word, n): every run of letters in the whole texts, A to Z in lower case, and how
    often it occurs, if it is long and frequent enough."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    counts = runs.groupBy("run").agg(F.count("*").alias("n")).filter(F.length("run") >= MIN_LENGTH)
    word = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return counts.groupBy(word.alias("word")).agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


class LetterIndex:
    """An FM-index over words between delimiters, searched for many patterns at once."""

    def __init__(self, words: list[str], alphabet: np.ndarray):
        text = np.searchsorted(alphabet, _codes("\n" + "\n".join(words) + "\n"))[:-1]
        n = len(text)
        rank, width = text.astype(np.int64), 1
        while True:
            _, rank = np.unique(rank * (n + len(alphabet)) + np.roll(rank, -width), return_inverse=True)
            width *= 2
            if rank.max() == n - 1 or width > n:
                break
        order = np.empty(n, np.int64)
        order[rank] = np.arange(n)
        before = text[order - 1]
        self.seen = np.zeros((len(alphabet), n + 1), np.int32)
        for letter in range(len(alphabet)):
            np.cumsum(before == letter, out=self.seen[letter, 1:])
        self.first = np.concatenate([[0], np.cumsum(self.seen[:, -1])])
        # The number of the word that begins after each delimiter, by rank.
        self.word = np.cumsum(text == 0)[order] - 1

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes that begin with ``letter`` and go on as those given."""
        return self.first[letter] + self.seen[letter, low], self.first[letter] + self.seen[letter, high]


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def one_letter_apart(patterns: list[str], exact: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(pattern numbers, word numbers) one letter apart whose last ``exact`` letters agree.

    ``words`` are distinct; a word is not paired with itself.
    """
    flat = _codes("\n" + "\n".join(patterns + words))
    alphabet = np.unique(flat)
    index = LetterIndex(words, alphabet)
    flat = np.searchsorted(alphabet, flat)
    length = np.fromiter(map(len, patterns), np.int64, len(patterns))
    start = np.cumsum(length + 1) - length

    who = np.arange(len(patterns))
    low, high = (np.full(len(patterns), index.first[at]) for at in (0, 1))
    left = length.copy()  # letters of the pattern still to match, from its end
    while len(todo := np.flatnonzero((length - left < exact) & (low < high))):
        low[todo], high[todo] = index.extend(flat[start[todo] + left[todo] - 1], low[todo], high[todo])
        left[todo] -= 1

    found = []
    letters = np.arange(1, len(alphabet))
    live = low < high
    who, low, high, left = who[live], low[live], high[live], left[live]
    while len(who):
        each, letter = np.repeat(np.arange(len(who)), len(letters)), np.tile(letters, len(who))
        new_low, new_high = index.extend(letter, low[each], high[each])
        live = new_low < new_high
        each, letter, new_low, new_high = each[live], letter[live], new_low[live], new_high[live]
        due = np.where(left > 0, flat[start[who] + left - 1], 0)
        same, more = letter == due[each], left > 0
        other = ~same & more[each]
        found.append(_finish(
            index, flat, start,
            np.concatenate([who[each], who[each[other]], who[more]]),
            np.concatenate([new_low, new_low[other], low[more]]),
            np.concatenate([new_high, new_high[other], high[more]]),
            np.concatenate([left[each], left[each[other]] - 1, left[more] - 1]),
        ))
        who, low, high, left = who[each[same]], new_low[same], new_high[same], left[each[same]] - 1
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = np.unique(np.concatenate(found))
    return pairs // len(words), pairs % len(words)


def _finish(index: LetterIndex, flat: np.ndarray, start: np.ndarray, who: np.ndarray, low: np.ndarray,
            high: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Matches what is ``left`` of the patterns exactly, up to the delimiter before it."""
    hits = []
    while len(who):
        letter = np.where(left > 0, flat[start[who] + left - 1], 0)
        low, high = index.extend(letter, low, high)
        live = low < high
        whole = live & (left == 0)
        hits.append(who[whole] * np.int64(index.first[1]) + index.word[low[whole]])
        live &= left > 0
        who, low, high, left = who[live], low[live], high[live], left[live] - 1
    return np.concatenate(hits) if hits else np.zeros(0, np.int64)


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    turned = -1 if rows["side"].iloc[0] == "start" else 1
    words = sorted(set(rows["word"][rows["indexed"]]))
    if not words:
        return pd.DataFrame({"word": [], "near": []}, dtype=object)
    patterns = rows["word"].to_numpy()
    who, which = one_letter_apart(
        [w[::turned] for w in patterns], rows["exact"].to_numpy(np.int64), [w[::turned] for w in words]
    )
    return pd.DataFrame({"word": patterns[who], "near": np.array(words, dtype=object)[which]})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): all ordered pairs of distinct ``words`` that differ by exactly one
    inserted, deleted or replaced code point.

    A half that very many words share is dealt to several indexes, each searched for all
    of those words.
    """
    ship_code()
    length = F.length("word")

    def halves(shorter: Column) -> list[Column]:
        """What a word shares with a partner, if the shorter of them has so many letters."""
        start = F.floor(shorter / 2).cast("int")
        return [
            F.struct(F.lit("start").alias("side"), start.alias("exact"), F.left("word", start).alias("half")),
            F.struct(F.lit("end").alias("side"), (shorter - start).alias("exact"), F.right("word", shorter - start).alias("half")),
        ]

    parts = words.select("word", F.explode(F.array_distinct(F.array(*halves(length), *halves(length - 1)))).alias("part"))
    parts = store(parts.select("word", "part.*").filter("exact > 0"), "word-halves")
    indexes = max(1, -(-parts.count() // INDEXED))
    shares = parts.groupBy("side", "half").agg(F.ceil(F.count("*") / INDEXED).cast("int").alias("shares"))
    dealt = parts.join(shares, ["side", "half"]).withColumn("share", F.explode(F.sequence(F.lit(1), "shares")))
    dealt = dealt.select(
        "side", "word", "exact", F.pmod(F.xxhash64("half", "share"), F.lit(indexes)).alias("index"),
        (F.pmod(F.xxhash64("word"), "shares") + 1 == F.col("share")).alias("indexed"),
    )
    return dealt.groupBy("side", "index").applyInPandas(_search, "word string, near string").distinct()


def spelling_forms(docs: DataFrame) -> DataFrame:
    """One row per word: word, n, n_near, form, form_n, root.

    ``n_near`` counts the words one letter away.  ``form`` is the most frequent of them
    (of equal ones the first in code-point order) if it is at least twice as frequent;
    ``root`` is where the forms end.  Words are runs of letters of at least five letters and
    three occurrences in all texts; NULL and empty texts have none, and an empty table
    gives no rows.
    """
    words = store(vocabulary(docs), "vocabulary")
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")
    )
    leads = -F.col("best.minus") >= LEAD * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.near")).alias("form"),
        F.when(leads, -F.col("best.minus")).alias("form_n"),
    )
    formed = store(formed, "spelling-forms")
    return formed.join(_roots(formed.select("word", F.coalesce("form", "word").alias("root"))), "word")


def _roots(steps: DataFrame) -> DataFrame:
    """Follows ``root`` to the end; each round doubles the steps taken.  Counts double
    with every form, so the rounds are few."""
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = store(steps.join(ahead, "root").select("word", F.col("further").alias("root"), (F.col("root") != F.col("further")).alias("moved")), "spelling-roots")
        steps = moved.select("word", "root")
        if not moved.filter("moved").limit(1).count():
            return steps
