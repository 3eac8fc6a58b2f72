"""Each corpus operator against a brute-force version on small made-up rows."""

import hashlib
import random
import time
from collections import Counter

import numpy as np
import pytest

from panelsmith.llm import decontamination, exact_dedup, language_id, licenses, mixing, near_dedup, repeats
from panelsmith.llm import token_counts, url_filter
from panelsmith.llm.chat_windows import chat_windows, window_digests
from panelsmith.llm.tables import SHUFFLE_CLEANUP, store

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, size int"


def made_text(rng, n):
    """Invented words, so that equal runs come only from copying."""
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base, passage = made_text(rng, 200), made_text(rng, 90)
    near = base.split()
    near[50] = "changed"
    rows = [None, "", " \t\n", "one", "one", base, base.replace(" ", "\n "), " ".join(near), passage * 3]
    rows += [made_text(rng, 40) + " " + passage + " " + made_text(rng, 60), made_text(rng, 30) + " é " + passage, "a" * 900]
    # Short phrases said over and over, and texts that hold 400 bytes of them just once.
    rows += ["a" * 400, "ab " * 300, ("b a" * 134)[:400], made_text(rng, 20) + " xyzw" * 250]
    return rows + [made_text(rng, 80) for _ in range(20)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows, and columns named like the operators' own."""
    rows = [(i, t, None, ["b", None, "a"][i % 3], None, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sha(text):
    return hashlib.sha256(text).hexdigest()


def test_exact_groups(docs, texts):
    plain = ["".join(c for c in t or "" if c not in " \t\n\v\f\r") for t in texts]
    got = {r.doc_id: r for r in exact_dedup.exact_groups(docs, digest_all=True).collect()}
    for i, t in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == t]
        keep = max(same, key=lambda j: (len(texts[j] or ""), -j))
        assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == (keep, len(same), keep == i, sha(t.encode()))


def check_repeats(docs, texts):
    raw = [(t or "").encode() for t in texts]
    count = Counter(b[i : i + 400] for b in raw for i in range(len(b) - 399))
    got = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    for i, b in enumerate(raw):
        starts = np.array([k for k in range(len(b) - 399) if count[b[k : k + 400]] > 1], np.int64)
        kept, removed, runs = repeats.cut(b, starts, np.ones_like(starts))
        assert (bytes(got[i].kept), got[i].n_removed, got[i].n_spans, got[i].n_bytes) == (kept, removed, runs, len(b))


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {path for path in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in path}

    before = shuffled()
    rows = store(spark.range(1000).repartition(3).groupBy("id").count(), "counts")
    for _ in range(50):  # files are removed in the background
        left = shuffled() - before
        if left:
            time.sleep(0.1)
    assert not left and rows.count() == 1000
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"


def test_repeats_match_brute_force(docs, texts):
    check_repeats(docs, texts)


def test_repeats_that_end_near_a_texts_end(spark):
    """No start is singled out in the 300 bytes around the last full-length start."""
    rng = random.Random(9)

    def quiet(n):
        text = made_text(rng, 4)[:16]
        while len(text) < n:
            more = text + rng.choice("abcdefghij")
            if repeats.Hashes(more[-16:].encode()).every(16)[0] >= 2**64 // repeats.SPACING:
                text = more
        return text

    texts = []
    for tail in (150, 175, 200, 225, 249):
        passage = made_text(rng, 120)[:500] + quiet(300) + made_text(rng, 80)[: 300 - tail]
        texts += [made_text(rng, 30) + passage + made_text(rng, 80)[:tail], made_text(rng, 40) + passage + made_text(rng, 150)]
    check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)


def test_near_groups_match_brute_force(docs, texts):
    numbers = near_dedup._Numbers()
    sets = [set(near_dedup.shingles(near_dedup.word_numbers(t or "", numbers)).tolist()) for t in texts]
    got = {r.doc_id: r.class_id for r in near_dedup.near_groups(docs).collect()}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            alike = bool(a and b) and len(a & b) / len(a | b) >= 0.8
            assert (got[i] == got[j]) == (alike or i == j)


def test_near_copies_with_repeated_passages(spark):
    """One text of each pair says half of its words 50 times, the other once."""
    rng = random.Random(12)
    rows = []
    for i in range(0, 200, 2):
        often, once, more = made_text(rng, 50), made_text(rng, 50), made_text(rng, 16)
        rows += [(i, f"{' '.join([often] * 50)} {once}"), (i + 1, f"{often} {once} {more}")]
    got = {r.doc_id: r.class_id for r in near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == got[i + 1] for i in range(0, 200, 2))


def test_signature_estimates_similarity():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(1, 2**62, 400).astype(np.uint64) for _ in range(2))
    b[:300] = a[:300]
    one = near_dedup.signature(a, np.ones(400), 2048)
    two = near_dedup.signature(b, np.ones(400), 2048)
    assert abs((one == two).mean() - 0.6) < 0.05


def test_leaks_bear_changed_words(spark, docs):
    rng = random.Random(5)
    item, clean = made_text(rng, 30), made_text(rng, 300)
    changed = item.split()
    changed[4] = changed[19] = "other"
    rows = [(1, clean), (2, f"{clean} {item.upper()}! {clean}"), (3, f"{clean} {' '.join(changed)}"), (4, None), (5, "")]
    found = decontamination.leaks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(7, item), (8, item), (9, None), (10, "too short")], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id, r.n_items) for r in found} == {(2, 7, 2), (3, 7, 2)}


def test_short_items_and_common_phrases(spark):
    """Short questions are found whole; a phrase of many items gives a text one row."""
    rng = random.Random(21)
    short, phrase = [made_text(rng, n) for n in (7, 8, 12)], made_text(rng, 15)
    changed = " ".join(["other", *short[2].split()[1:]])
    texts = [f"{made_text(rng, 9)} {t} {made_text(rng, 9)}" for t in (*short, changed, phrase, phrase)] + [short[1]]
    items = [*enumerate(short), *((10 + i, f"{made_text(rng, 20)} {phrase} {made_text(rng, 20)}") for i in range(30))]
    found = decontamination.leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    got = {(r.doc_id, r.item_id, r.n_items, r.first_word, r.n_words) for r in found}
    # With two changed words allowed, the phrase reaches two words further on either side.
    assert got == {(1, 1, 1, 9, 8), (2, 2, 1, 9, 12), (4, 10, 30, 7, 19), (5, 10, 30, 7, 19), (6, 1, 1, 0, 8)}
    assert len(found) == 5 and all(r.agreement == 1 for r in found)


def test_leaks_with_any_two_changed_words(spark):
    rng = random.Random(11)
    item = made_text(rng, 40).split()
    passages, want = {}, set()
    for a in range(13):
        for b in range(a):
            changed = item[14:27]
            changed[a] = changed[b] = "other"
            words = made_text(rng, 20).split() + changed + made_text(rng, 20).split()
            # Word 14 of the item is word 20 here.
            same = [i >= 6 and i - 6 < len(item) and w == item[i - 6] for i, w in enumerate(words)]
            begins = [i for i in range(6, 34) if sum(same[i : i + 13]) >= 11]
            want.add((len(passages), begins[0], begins[-1] + 13 - begins[0]))
            passages[len(passages)] = " ".join(words)
    found = decontamination.leaks(
        spark.createDataFrame(list(passages.items()), "doc_id long, text string"),
        spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.first_word, r.n_words) for r in found} == want


def test_mix_meets_targets(spark, docs):
    rng = random.Random(2)
    rows = [(i, made_text(rng, rng.randint(50, 400)), rng.choice(["x", "x", "x", "y", None])) for i in range(300)]
    mix = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    first = mix.collect()
    assert sorted(map(str, first)) == sorted(map(str, mix.collect()))
    for source in ("x", "y", None):
        own = [r for r in first if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= mixing.BLOCK
        assert all(r.taken <= 3 * r.size for r in own)
    assert sum({r.source: r.target for r in first}.values()) == pytest.approx(sum(r.size for r in first))
    assert mixing.mix_documents(docs).count() == docs.count()


def test_mix_of_small_sources(spark):
    """Sources below the size of a block give what is due, and slots are never broadcast."""
    rng = random.Random(22)
    rows = [(i, made_text(rng, n), f"s{i:02}") for i, n in enumerate([22, 1, 60, 127, 128, 129, 5, 900, 3000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for r in mixing.mix_documents(docs).collect():
        assert abs(r.taken - r.target) < (1 if r.size <= mixing.BLOCK else mixing.BLOCK) and r.taken <= 3 * r.size
    spans = mixing.mixed_spans(docs)[0]
    spans.collect()
    plan = spans._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key" in plan.split("== Initial Plan ==")[0]


def test_block_order_is_a_permutation(spark):
    from pyspark.sql import functions as F

    place = mixing.permuted(F.col("id"), F.lit(1001), F.lit(5))
    assert sorted(r[0] for r in spark.range(1001).select(place).collect()) == list(range(1001))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    letters = {"en": "theraonis", "xx": "ukwzyvoqe"}  # invented languages
    rows = []
    for i in range(400):
        lang = rng.choice(["en", "xx"])
        rows.append((i, ". ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(20)), lang))
    rows += [(1000, None, "en"), (1001, "12 34!", None), (1002, "", "xx")]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.languages(data, language_id.fit_on(data)).collect()}
    held = [i for i, _, _ in rows[:400] if got[i].held_out]
    assert len(held) > 50 and np.mean([got[i].lang_pred == rows[i][2] for i in held]) > 0.98
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3


def test_forward_backward_matches_all_paths():
    import itertools

    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(4, 3)), rng.normal(size=(3, 3))
    want = np.zeros((4, 3))
    for path in itertools.product(range(3), repeat=4):
        weight = np.exp(sum(scores[i, k] for i, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for i, k in enumerate(path):
            want[i, k] += weight
    got, _ = language_id.forward_backward(scores, moves, np.array([0]), np.array([4]))
    assert np.allclose(got, want / want.sum(axis=1, keepdims=True))


def test_edited_counts_equal_fresh_counts():
    import re

    def count(text):  # stands in for a tokenizer with the same pre-tokens
        return sum(1 + len(t) // 4 for t in re.findall(r" ?\w+| ?[^\s\w]+|\s+(?!\S)|\s+", text))

    rng = random.Random(6)
    for _ in range(200):
        text = " ".join("".join(rng.choices("ab  .é1", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 200)))
        marks = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 2 * rng.randint(0, 6)) // 2 * 2))
        edits = [(a, b, rng.choice(["", " ", "x y", "."])) for a, b in zip(marks[::2], marks[1::2])]
        new, at = [], 0
        for a, b, put in edits:
            new += (text[at:a], put)
            at = b
        assert token_counts.TokenTree(text, count, piece=20).edit(edits) == count("".join(new) + text[at:])


def changed(text, edits):
    parts, at = [], 0
    for a, b, put in edits:
        parts += (text[at:a], put)
        at = b
    return "".join(parts) + text[at:]


def test_counts_after_many_rounds_of_edits():
    count = token_counts.counter({bytes([i]): i for i in range(256)} | {b"ab": 256, b" a": 257, b"abab": 258, b"  ": 259})
    rng = random.Random(16)
    for _ in range(40):
        text = " ".join("".join(rng.choices("ab  .\u00e91", k=rng.randint(1, 9))) for _ in range(rng.randint(0, 200)))
        tree = token_counts.TokenTree(text, count, piece=20)
        for _ in range(12):
            marks = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 2 * rng.randint(0, 4)) // 2 * 2))
            edits = [(a, b, rng.choice(["", " ", "x y", ".", "ab ab " * 20])) for a, b in zip(marks[::2], marks[1::2])]
            text = changed(text, edits)
            assert tree.edit(edits) == count(text) and tree.text == text
            pieces = [text[a:b] for a, b in zip(tree.cuts, tree.cuts[1:])]
            assert "".join(pieces) == text and sum(map(count, pieces)) == tree.total


def test_masked_texts_are_counted_afresh(spark):
    """Made-up addresses and numbers, and a made-up vocabulary of single bytes and a few pairs."""
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256, b" a": 257}
    texts = [None, "", "ab ab", "write to ab.c@example.org or 1234567890123456 " * 40, "x" * 5000 + " ab@example.org"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    got = {r.doc_id: r for r in token_counts.edited_counts(docs, ranks).collect()}
    count = token_counts.counter(ranks)
    for i, text in enumerate(texts):
        edits = token_counts.personal_data(text or "")
        assert (got[i].n_tokens, got[i].n_edits) == (count(text or ""), len(edits))
        assert got[i].n_tokens_edited == count(changed(text or "", edits))


def test_url_rules_and_words(spark):
    costs = {w: 5.0 for w in ("best", "casino", "win", "news", "daily")}
    assert url_filter.split_words("bestcasinowin", costs) == ["best", "casino", "win"]
    rows = [(1, "http://A.Example.org/es/1?x"), (2, "https://x.org/en/2"), (3, "https://dailynews.net/a"), (4, None), (5, "no url")]
    rows += [(6, "http://bestcasino.net/a"), (7, "http://x.com/de/1"), (8, "http://example.org/en/12")]
    got = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string"), costs).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert (got[2].rule, got[7].rule, got[8].rule) == ("org/", "com/de/", "example.org/en/1")
    assert [got[i].verdict for i in (3, 6)] == ["allow", "block"] and (got[4].host, got[5].path) == ("", "")


def test_licences(spark):
    rows = [(1, "Text.\nReleased under the MIT licence.\nReleased under the MIT License!"), (2, None), (3, "MIT is a school.")]
    found = licenses.notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.n_lines, r.line) for r in found] == [(1, "MIT", 1, 2)]


def test_licences_across_and_inside_lines(spark):
    """Notices are made up around the licences' own words."""
    full = dict(licenses.TEMPLATES[16:])
    rng = random.Random(13)
    rows = [(1, "Copyright 2020 Jane Roe. Licensed under the Apache License, Version 2.0.", "Apache-2.0", 0)]
    rows += [(2, "Some words.\nMore words. Released under\nthe MIT License. And more.", "MIT", 1)]
    rows += [(3, f"{made_text(rng, 30)}\n{full['MIT']}", "MIT", 1), (4, " ".join(full["MIT"].split()), "MIT", 0)]
    for i, (name, text) in enumerate(full.items()):
        rows.append((10 + i, f"{made_text(rng, 30)}\n{text}\n{made_text(rng, 30)}", name, 1))
    found = licenses.notices(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.n_lines, r.line) for r in found} == {(i, name, 1, line) for i, _, name, line in rows}


def test_chats_read_back(spark):
    """The chats are made up; some imitate the template's marks."""
    rng = random.Random(8)
    bits = ["</s>", "<\\/s>", "[INST]", "[/INST]", "\\", "<s>", "[\\\\/INST]", "word " * 90, "é", "\n"]
    chats = {c: [("system" if t == 0 and c % 2 else "user" if t % 2 else "assistant", "".join(rng.choices(bits, k=6))) for t in range(12)] for c in range(8)}
    rows = [(c, t, role, text) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    windows = chat_windows(spark.createDataFrame([*rows, (99, None, None, None)], "conv_id long, turn long, role string, text string"))
    assert windows.filter("n_repeated > 0").count() > 0
    got = {r.conv_id: r for r in window_digests(windows).collect()}
    for c, turns in chats.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (got[c].n_turns, got[c].loss_chars, got[c].loss_sha256) == (12, len(loss), sha(loss.encode()))
        assert got[c].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in turns).encode())
    assert got[99].n_turns == 1


def test_chat_windows_keep_to_the_budget(spark):
    """Made-up chats: only a turn that doesn't fit beside the system turn passes the budget."""
    import re

    rng = random.Random(23)
    rows = [
        (c, t, "system" if t == 0 and c % 2 else rng.choice(["user", "assistant"]), "w " * rng.choice([0, 3, 30, 60, 90, 600 if c > 5 else 9]))
        for c in range(12) for t in range(30)
    ]
    windows = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sum(r.n_repeated > 1 for r in windows) > 20
    for r in windows:
        turns = re.findall(r"<s>(.*?)\[INST\]", r.formatted)
        fresh = len(turns) - r.n_repeated - (r.n_repeated == 0 and turns[0] == "system")
        assert fresh and (len(re.findall(r"\w+|[^\s\w]", r.formatted)) <= 512 or (fresh == 1 and len(turns) <= 2))


def test_empty_tables(docs):
    none = docs.limit(0)
    for job in (exact_dedup.exact_groups, near_dedup.near_groups, repeats.without_repeats, mixing.mix_documents, licenses.notices):
        assert job(none).count() == 0
    assert language_id.languages(none, language_id.fit_on(none)).count() == 0
