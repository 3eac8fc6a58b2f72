"""The corpus pipeline on small tables; all texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

#: Columns named like the operators' own come along.
SCHEMA = "doc_id long, text string, lang string, source string, size int, kept boolean, key string, class_id long"


def made_text(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(31)
    base, item = made_text(rng, 300), made_text(rng, 30)
    near = base.split()
    near[150] = "changed"
    clean = [made_text(rng, 150) for _ in range(12)]
    odd = [None, "", " \n\t", "12 34 !", "½ ²"]
    leaks = [f"{made_text(rng, 40)} {item} {made_text(rng, 40)}"]
    return item, odd, [base, base.replace(" ", "\n"), " ".join(near)], leaks, [*clean, made_text(rng, 20_000)]


def rows(texts, label):
    _, *groups = texts
    return [
        (i, t, label if i % 3 else None, ["a", None, "b"][i % 3], None, None, None, None)
        for i, t in enumerate(t for group in groups for t in group)
    ]


def write(spark, folder, docs, item):
    docs.write.parquet(f"{folder}/documents.parquet")
    items = [(1, item), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.mark.parametrize("label", ["en", None])
def test_the_pipeline_drops_copies_and_leaks_alone(spark, tmp_path, texts, label):
    """With and without labels, clean texts and one of the three copies stay."""
    docs = spark.createDataFrame(rows(texts, label), SCHEMA)
    left = {r.doc_id: r for r in corpus_pipeline.run(spark, write(spark, tmp_path, docs, texts[0])).collect()}
    odd, copies, leaks, clean = (len(group) for group in texts[1:])
    first_clean = odd + copies + leaks
    assert {i for i in left if i >= odd + copies} == set(range(first_clean, first_clean + clean))
    assert len([i for i in left if odd <= i < odd + copies]) == 1 and min(left) >= odd
    for source in {r.source for r in left.values()}:
        own = [r for r in left.values() if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 128


def test_stages_keep_the_columns_of_documents(spark, tmp_path, texts):
    docs = spark.createDataFrame(rows(texts, "en"), SCHEMA)
    folder = write(spark, tmp_path, docs, texts[0])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.subtract(docs).count() == 0


def test_an_empty_table_gives_an_empty_mix(spark, tmp_path, texts):
    docs = spark.createDataFrame([], SCHEMA)
    assert corpus_pipeline.run(spark, write(spark, tmp_path, docs, texts[0])).count() == 0
