"""Similar texts, spelling variants and repaired conversations against brute force.

All texts, words and chat turns are made up for the tests.
"""

import itertools
import random
import re

import numpy as np
import pytest

from panelsmith.llm import jaccard_join
from panelsmith.llm.jaccard_join import similar_texts
from panelsmith.llm.spelling import near_words, one_letter_apart, spelling_forms
from panelsmith.llm.turn_repair import lightest_repair, repair_turns

TEXTS = "doc_id long, text string, size string, label string, key string"


def words(rng, n):
    return ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n)]


def edited(rng, text, n):
    text = list(text)
    for at in rng.sample(range(len(text)), n):
        text[at] = "Zz" + str(rng.random())
    return text


def shingle_sets(texts):
    out = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        out[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    return out


def linked(sets):
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in sets}


def test_texts_with_edits_in_different_places_are_no_candidates(spark):
    # Each text lacks another quarter of the head's 100 shingles and has none of its own.
    whole = np.arange(100, dtype=np.uint64)
    texts = {0: whole} | {k + 1: np.delete(whole, slice(25 * k, 25 * k + 25)) for k in range(4)} | {5: whole[24:]}
    rows = [(i, s.astype(int).tolist(), jaccard_join.parity(s).tolist()) for i, s in texts.items()]
    sets = spark.createDataFrame(rows, "doc_id long, shingles array<long>, parity array<long>")
    large = spark.createDataFrame([(0, i, len(s)) for i, s in texts.items()], "head long, node long, size long")
    met = spark.createDataFrame([(0, i, len(s), 100 + len(s)) for i, s in texts.items()], "a long, b long, common int, sizes int")
    labels = spark.createDataFrame([], "node long, label long")
    pairs = jaccard_join._far_pairs(large, met, labels, sets, 80)
    assert {(r.a, r.b) for r in pairs.collect() if r.a} == {(1, 5)}


def test_similar_texts_equal_brute_force(spark):
    rng = random.Random(3)
    texts = {0: None, 1: "", 2: " \t\n", 3: "One two", 4: "one  TWO", 5: "two one", 6: "É a b c d", 7: "é a b c d"}
    for size in (6, 20, 33, 60, 70, 130, 400, 1500):
        base = words(rng, size)
        for changes in (0, 0, 1, 1, 2, 3, size // 50, size // 45, size // 40, size // 30):
            texts[len(texts)] = " ".join(edited(rng, base, min(changes, size)))
        for cut in (0.79, 0.81, 0.9):
            texts[len(texts)] = " ".join(base[: int(size * cut)])
    # Many copies of one text with edits of their own, and many texts around one passage.
    base, passage = words(rng, 200), words(rng, 120)
    for k in range(40):
        texts[len(texts)] = " ".join(edited(rng, base, k % 9))
        texts[len(texts)] = " ".join(words(rng, 60) + passage)
    rows = [(i, t, "x", "x", "x") for i, t in texts.items()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(spark.createDataFrame(rows, TEXTS)).collect()}
    sets = shingle_sets(texts)
    roots = linked(sets)
    assert got == {i: (len(sets[i]), roots[i]) for i in texts}


def test_similar_texts_of_an_empty_table(spark):
    assert similar_texts(spark.createDataFrame([], TEXTS)).count() == 0


def differ_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_index_finds_words_one_letter_apart():
    rng = random.Random(5)
    listed = sorted({"".join(rng.choices("abÿ", k=rng.randint(1, 7))) for _ in range(300)} | {"a" * 300, "a" * 301})
    exact = np.array([rng.randint(0, len(w)) for w in listed])
    who, which = one_letter_apart(listed, exact, listed)
    want = {
        (i, j) for (i, a), (j, b) in itertools.product(enumerate(listed), repeat=2) for k in [int(exact[i])]
        if len(b) >= k and a[len(a) - k:] == b[len(b) - k:] and differ_by_one(a[:len(a) - k], b[:len(b) - k])
    }
    assert set(zip(who.tolist(), which.tolist())) == want


def test_near_words_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("panelsmith.llm.spelling.INDEXED", 40)  # deals common halves to several indexes
    rng = random.Random(7)
    listed = sorted({"".join(rng.choices("abcß", k=rng.randint(2, 6))) for _ in range(250)})
    got = near_words(spark.createDataFrame([(w,) for w in listed], "word string")).collect()
    assert {tuple(r) for r in got} == {(a, b) for a in listed for b in listed if differ_by_one(a, b)}
    assert len(got) == len(set(map(tuple, got)))


def test_spelling_forms_lead_to_the_most_frequent_word(spark):
    texts = ["House " * 12 + "hause " * 6 + "hauze " * 3, "mouse mouse mouse, tree", None, "", "mouse-trap"]
    docs = spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(texts)], TEXTS)
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_forms(docs).collect()}
    assert got == {
        "house": (12, 2, None, None, "house"), "hause": (6, 2, "house", 12, "house"),
        "hauze": (3, 1, "hause", 6, "house"), "mouse": (4, 1, "house", 12, "house"),
    }
    assert spelling_forms(docs.limit(0)).count() == 0


def repairs(tape, most):
    """(cost, letters) of all repairs with at most ``most`` turns put in."""
    roles = {"u", "a"}

    def go(i, out, put_in):
        if i == len(tape) and re.fullmatch("(s?(ua)+)?", out):
            yield 0, ""
        if put_in < most:
            for r in roles:
                for cost, rest in go(i, out + r, put_in + 1):
                    yield cost + 3, "I" + rest
        if i < len(tape):
            for cost, rest in go(i + 1, out, put_in):
                yield cost + 4, "D" + rest
            if tape[i] != "x":
                extra = 3 if tape[i].isupper() else 0
                for cost, rest in go(i + 1, out + tape[i].lower(), put_in):
                    yield cost + extra, "K" + rest
                for r in roles:
                    for cost, rest in go(i + 1, out + r, put_in):
                        yield cost + 3 + extra, "R" + rest

    return go(0, "", 0)


@pytest.mark.parametrize("n", range(4))
def test_lightest_repair_equals_the_best_of_all(n):
    for tape in map("".join, itertools.product("suaoxU", repeat=n)):
        cost, edits = lightest_repair(tape)
        assert (cost, "".join(e[0] for e in edits)) == min(repairs(tape, 3)), tape


def test_repaired_conversations(spark):
    turns = [
        (1, None, "user", "Hi.", "x"), (1, 0, "user", "Hi.", "x"), (1, 3, "assistant", "Hello!", "x"),
        (2, 0, "system", "Be kind.", "x"), (2, 1, "assistant", "Yes.", "x"),
        (3, 5, None, None, "x"), (4, 0, "user", "and then", "x"), (4, 1, "assistant", "What?", "x"),
    ]
    schema = "conv_id long, turn long, role string, text string, rows string"
    got = {r.conv_id: r for r in repair_turns(spark.createDataFrame(turns, schema)).collect()}
    assert [(r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for _, r in sorted(got.items())] == [
        (2, 0, 1, 0, 1, 4, "KDK"), (0, 0, 0, 0, 1, 3, "KIK"), (0, 1, 0, 0, 0, 4, "D"), (0, 0, 0, 1, 0, 3, "KK"),
    ]
    assert [tuple(t) for t in got[2].repaired] == [("system", "Be kind."), ("user", ""), ("assistant", "Yes.")]
    assert got[3].repaired == []
    assert repair_turns(spark.createDataFrame([], schema)).count() == 0
