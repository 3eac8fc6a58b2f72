"""Texts without letters or labels in language identification; all made up for the tests."""

from panelsmith.llm import language_id

SCHEMA = "doc_id long, text string, lang string, score string"
ROWS = [(0, "the house", "en"), (1, "das haus", "de"), (3, "\u00bd \u00b2 \u2460", None), (4, None, "en"), (5, "12 _ !", None), (6, "", "de"), (7, "x\u00b2", None)]


def test_texts_without_a_letter_have_no_language(spark):
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], SCHEMA)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.languages(docs, language_id.fit(["the house", "das haus"], ["en", "de"])).collect()}
    assert {i for i, (lang, _) in got.items() if lang == "und"} == {3, 4, 5, 6}
    assert all(got[i] == ("und", 0.0) for i in (3, 4, 5, 6)) and len(got) == len(ROWS)


def test_a_table_without_labels_keeps_its_texts(spark):
    docs = spark.createDataFrame([(i, text, None, "x") for i, text, _ in ROWS], SCHEMA)
    kept = language_id.keep_known_languages(docs)
    assert {r.doc_id for r in kept.collect()} == {0, 1, 7} and kept.columns == docs.columns
