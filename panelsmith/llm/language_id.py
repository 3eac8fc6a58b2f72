"""Language identification with a linear-chain conditional random field.

Every word gets a language.  A word's affixes, letter n-grams and the word itself
score the languages, learned transitions tie neighbours together, and forward-
backward turns both into chances per word, so a text may switch languages.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.llm.tables import table

#: Labelled documents per language that the model is fitted on, about.
SAMPLE = 300
#: Hashed features, and passes of the optimiser over the sample.
FEATURES = 1 << 18
PASSES = 40
#: A longer run of words without a full stop or line end is labelled in pieces.
LONGEST = 64
#: Share of training sentences that go on in another document's language.
SWITCHED = 0.2
NONE = "und"

_TOKEN = re.compile(r"[^\W\d_]+|[.!?\n]")
_BREAKS = (".", "!", "?", "\n")


def word_features(word: str) -> list[int]:
    """Affixes of one to three letters, two- and three-letter runs, and the word."""
    edged = f"^{word}$"
    found = {f"={word}"}
    for n in (1, 2, 3):
        found.update((f"<{word[:n]}", f">{word[-n:]}"))
    for n in (2, 3):
        found.update(edged[i : i + n] for i in range(len(edged) - n + 1))
    return [zlib.crc32(f.encode("utf-8", "surrogatepass")) % FEATURES for f in found]


class _Vocabulary(dict):
    """Numbers words as they come; 0 ends a sentence."""

    def __init__(self):
        super().__init__({b: 0 for b in _BREAKS})
        self.words: list[str] = [""]

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number


def _flat(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all words in one run, and where each word's begin."""
    each = [word_features(w) for w in words]
    starts = np.cumsum([0, *map(len, each)])[:-1]
    return np.fromiter((f for fs in each for f in fs), np.int64), starts


def _sentences(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, lengths) of the runs without a 0, in pieces of up to ``LONGEST``."""
    edges = np.flatnonzero(np.concatenate(([True], ids == 0, [True])))
    starts, lengths = edges[:-1], np.diff(edges) - 1
    pieces = -(-lengths // LONGEST)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, lengths = np.repeat(starts, pieces) + nth * LONGEST, np.repeat(lengths, pieces) - nth * LONGEST
    return starts, np.minimum(lengths, LONGEST)


def forward_backward(scores: np.ndarray, moves: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
    """Chances of every label at every word, and expected moves between labels.

    ``scores`` has a row per word, sentences are the given runs of rows.  All
    sentences step along together, the longest first, so those that have ended drop
    off the end.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(moves)
    ahead, back = np.zeros_like(emit), np.ones_like(emit)
    steps = int(lengths[0]) if len(lengths) else 0
    alive = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(steps)]  # length > t
    for t, n in enumerate(alive):
        at = starts[:n] + t
        now = emit[at] if t == 0 else emit[at] * (ahead[at - 1] @ step)
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros_like(step, dtype=np.float64)
    for t in range(steps - 2, -1, -1):
        at = starts[: alive[t + 1]] + t
        onward = emit[at + 1] * back[at + 1]
        onward /= (ahead[at] @ step * onward).sum(axis=1, keepdims=True)
        back[at] = onward @ step.T
        expected += step * (ahead[at].T @ onward)
    chances = ahead * back
    total = chances.sum(axis=1, keepdims=True)
    return chances / np.where(total > 0, total, 1), expected


def fit(texts: list[str], langs: list[str], passes: int = PASSES, seed: int = 0) -> dict:
    """Learn feature weights and transitions by full-batch Adam on the likelihood."""
    labels = sorted(set(langs))
    vocabulary, rng = _Vocabulary(), np.random.default_rng(seed)
    sentences = []
    for text, lang in zip(texts, langs):
        ids = np.fromiter(map(vocabulary.__getitem__, _TOKEN.findall(text.lower())), np.int64)
        if len(ids):
            starts, lengths = _sentences(ids)
            sentences += [(ids[s : s + n], labels.index(lang)) for s, n in zip(starts, lengths)]
    if not sentences:
        return {"labels": [], "weights": np.zeros((FEATURES, 0), np.float32), "moves": np.zeros((0, 0))}
    # Some sentences run on into another one, mostly of another language, as code-switched text does.
    order = rng.permutation(len(sentences))
    words, truth, lengths = [], [], []
    joined = rng.random(len(order)) < SWITCHED
    for i, s in enumerate(order):
        ids, label = sentences[s]
        words.append(ids)
        truth.append(np.full(len(ids), label))
        if i and joined[i]:
            lengths[-1] += len(ids)
        else:
            lengths.append(len(ids))
    word, gold, lengths = np.concatenate(words), np.concatenate(truth), np.array(lengths)
    starts = np.cumsum(lengths) - lengths
    features, begin = _flat(vocabulary.words)
    owner = np.repeat(np.arange(len(begin)), np.diff([*begin, len(features)]))
    k, n = len(labels), len(word)
    inner = np.ones(n, bool)
    inner[starts] = False
    later = np.flatnonzero(inner)
    seen = np.zeros((k, k))
    np.add.at(seen, (gold[later - 1], gold[later]), 1)
    weights, moves = np.zeros((FEATURES, k)), np.zeros((k, k))
    state = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(moves), np.zeros_like(moves)]
    wanted = np.eye(k)[gold]
    for turn in range(1, passes + 1):
        scores = np.add.reduceat(weights[features], begin)
        chances, expected = forward_backward(scores[word], moves, starts, lengths)
        missing = wanted - chances
        by_word = np.stack([np.bincount(word, missing[:, j], len(begin)) for j in range(k)], axis=1)
        by_feature = np.stack([np.bincount(features, by_word[owner, j], FEATURES) for j in range(k)], axis=1)
        for value, slope, i in ((weights, by_feature / n - 1e-6 * weights, 0), (moves, (seen - expected) / n - 1e-4 * moves, 2)):
            state[i] = 0.9 * state[i] + 0.1 * slope
            state[i + 1] = 0.99 * state[i + 1] + 0.01 * slope**2
            value += 0.1 * (state[i] / (1 - 0.9**turn)) / (np.sqrt(state[i + 1] / (1 - 0.99**turn)) + 1e-8)
    return {"labels": labels, "weights": weights.astype(np.float32), "moves": moves.astype(np.float32)}


class Tagger:
    """A fitted model with the scores of the words met so far."""

    def __init__(self, model: dict):
        self.labels, self.weights, self.moves = model["labels"], model["weights"], model["moves"]
        self._forget()

    def _forget(self) -> None:
        self.vocabulary = _Vocabulary()
        self.scores = np.zeros((1, len(self.labels)), np.float32)

    def chances(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Chances per word and language for all texts in one run (rows of line ends
        are 0), and where each text begins."""
        if len(self.vocabulary.words) > 300_000:
            self._forget()
        find, number = _TOKEN.findall, self.vocabulary.__getitem__
        each = [np.fromiter(map(number, [*find((text or "").lower()), "\n"]), np.int64) for text in texts]
        if fresh := self.vocabulary.words[len(self.scores) :]:
            features, begin = _flat(fresh)
            self.scores = np.concatenate((self.scores, np.add.reduceat(self.weights[features], begin)))
        ids = np.concatenate(each)
        chances, _ = forward_backward(self.scores[ids], self.moves, *_sentences(ids))
        chances[ids == 0] = 0
        return chances, np.cumsum([0, *map(len, each)])[:-1]

    def languages(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language with most words in each text, and its share of them."""
        if not self.labels or not len(texts):
            return [NONE] * len(texts), np.zeros(len(texts))
        chances, begin = self.chances(texts)
        shares = np.add.reduceat(chances.astype(np.float64), begin)
        total = shares.sum(axis=1)
        best = shares.argmax(axis=1)
        score = shares.max(axis=1) / np.where(total > 0, total, 1)
        return [self.labels[b] if t > 0 else NONE for b, t in zip(best, total)], np.clip(score, 0, 1)


def held_out() -> Column:
    """True for the quarter of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fit_on(docs: DataFrame, sample: int = SAMPLE) -> dict:
    """Fit on about ``sample`` labelled documents per language, drawn by hash from
    those that are not held out."""
    known = docs.select("doc_id", "text", "lang").filter(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return fit([], [])
    rate = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    rows = known.filter(draw < rate[F.col("lang")]).select("text", "lang").collect()
    rows = sorted((r["text"], r["lang"]) for r in rows)  # the same model, whatever order the rows come in
    return fit([t for t, _ in rows], [lang for _, lang in rows])


def languages(docs: DataFrame, model: dict) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score.

    ``lang_pred`` is the language of most words by their chances and ``score`` its
    share; texts that are NULL or have no letter get ``und`` and 0, as do all texts
    when no labelled text was there to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tagger = Tagger(shared.value)
        for batch in batches:
            # Number signs such as a half or a circled one are word characters but no letters.
            texts = [t if t and any(map(str.isalpha, t)) else None for t in batch["text"]]
            for i in range(0, len(texts), 500):
                lang, score = tagger.languages(texts[i : i + 500])
                part = batch.iloc[i : i + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"], "held_out": part["held_out"], "lang_pred": lang, "score": score})

    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return rows.mapInPandas(tag, "doc_id long, held_out boolean, lang_pred string, score double")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that have no recognisable language: texts that are NULL
    or have no letter.  A table without labelled texts keeps all others."""
    model = fit_on(docs)
    if not model["labels"]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    unknown = languages(docs, model).filter(F.col("lang_pred") == NONE).select("doc_id")
    return docs.join(unknown, "doc_id", "left_anti").select(docs.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return languages(docs, fit_on(docs))
