"""Token counts that follow edits.

A document is cut where a word ends before a blank, which always lies between two
of the tokenizer's pre-tokens.  The pieces are the leaves of a tree of sums.  An
edit re-encodes only the pieces it touches and adjusts the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from panelsmith.llm.tables import table

#: Characters in a piece, at least.
PIECE = 400
#: The pre-tokens of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"

#: Personal data that gets masked: pattern and what takes its place.
MASKS = (
    (re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"), "<email>"),
    (re.compile(r"(?<!\w)\d{13,19}(?!\w)"), "<number>"),
    (re.compile(r"\b[0-9a-f]{32,}\b"), "<secret>"),
)

#: (start, end, replacement) in code points of the text as it was.
Edit = tuple[int, int, str]


def piece_ends(text: str, piece: int) -> list[int]:
    """Where the pieces of ``text`` end: after a letter or digit and before a blank,
    ``piece`` characters or more apart; the last ends with the text."""
    ends, at = [], piece
    while 0 <= (at := text.find(" ", at)):
        if text[at - 1].isalnum():
            ends.append(at)
            at += piece
        else:
            at += 1
    return [*ends, len(text)]


class TokenTree:
    """The token count of one text, kept current under any number of rounds of edits."""

    def __init__(self, text: str, count: Callable[[str], int], piece: int = PIECE):
        self.count, self.piece = count, piece
        self.cuts = [0, *piece_ends(text, piece)]
        self.text = text
        self.width = 1 << (len(self.cuts) - 2).bit_length()
        self.sums = [0] * (2 * self.width)
        for i, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            self.sums[self.width + i] = count(text[a:b])
        for i in range(self.width - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]
        self.encoded = 0

    @property
    def total(self) -> int:
        return self.sums[1]

    def _put(self, leaf: int, value: int) -> None:
        i = self.width + leaf
        change = value - self.sums[i]
        while i:
            self.sums[i] += change
            i //= 2

    def edit(self, edits: list[Edit]) -> int:
        """Apply ``edits`` (ordered, apart from each other) and return the new count.

        Pieces that an edit touches are joined, changed and cut again into at most as
        many pieces; leaves left over stay empty.
        """
        groups: list[tuple[int, int, list[Edit]]] = []
        leaf = 0
        for start, end, new in edits:
            while leaf + 2 < len(self.cuts) and self.cuts[leaf + 1] < start:
                leaf += 1
            # A cut stays one only while the letter before it and its blank are left alone.
            last = leaf
            while last + 2 < len(self.cuts) and self.cuts[last + 1] <= end:
                last += 1
            if groups and leaf <= groups[-1][1]:
                first, _, before = groups.pop()
                groups.append((first, last, [*before, (start, end, new)]))
            else:
                groups.append((leaf, last, [(start, end, new)]))
        texts, cuts, done = [], [0], 0
        moved = 0  # how far the edits so far shift what follows them
        for first, last, own in groups:
            cuts += (cut + moved for cut in self.cuts[len(cuts) : first + 1])
            begin, end = self.cuts[first], self.cuts[last + 1]
            at, parts = begin, []
            for start, stop, new in own:
                parts += (self.text[at:start], new)
                at = stop
            changed = "".join([*parts, self.text[at:end]])
            leaves = last - first + 1
            ends = piece_ends(changed, max(self.piece, -(-len(changed) // leaves)))
            ends += [len(changed)] * (leaves - len(ends))
            for i, (a, b) in enumerate(zip([0, *ends], ends)):
                self._put(first + i, self.count(changed[a:b]) if a < b else 0)
                cuts.append(begin + moved + b)
            texts += (self.text[done:begin], changed)
            done = end
            moved += len(changed) - (end - begin)
            self.encoded += leaves
        self.cuts = cuts + [cut + moved for cut in self.cuts[len(cuts) :]]
        self.text = "".join([*texts, self.text[done:]])
        return self.total


def personal_data(text: str) -> list[Edit]:
    """Edits that mask e-mail addresses, long numbers and keys; the first of two that overlap holds."""
    found = sorted((m.start(), m.end(), new) for pattern, new in MASKS for m in pattern.finditer(text))
    apart: list[Edit] = []
    for edit in found:
        if not apart or edit[0] >= apart[-1][1]:
            apart.append(edit)
    return apart


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    import tiktoken

    encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: len(encode(text))


def edited_counts(docs: DataFrame, ranks: dict[bytes, int], edits: Callable[[str], list[Edit]] = personal_data) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_edits, n_tokens_edited, n_pieces, n_encoded.

    ``n_tokens_edited`` counts the text after ``edits``; only ``n_encoded`` of its
    ``n_pieces`` pieces were encoded again for it.  NULL and empty texts have no
    tokens and one piece.  An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                tree, found = TokenTree(text or "", count), edits(text or "")
                before = tree.total
                rows.append((doc_id, before, len(found), tree.edit(found), len(tree.cuts) - 1, tree.encoded))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "n_edits", "n_tokens_edited", "n_pieces", "n_encoded"])

    schema = "doc_id long, n_tokens long, n_edits long, n_tokens_edited long, n_pieces long, n_encoded long"
    return docs.select("doc_id", "text").mapInPandas(counted, schema)


def masked_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document before and after its personal data is masked.

    ``tokenizers`` is the folder with the vocabulary; by default the environment
    variable TOKENIZER_DIR names it.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return edited_counts(table(spark, data_dir, "documents"), ranks)
