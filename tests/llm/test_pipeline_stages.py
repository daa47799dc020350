"""Single stages of the pipeline on small tables made up for the tests."""

from __future__ import annotations

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string"


def test_documents_without_any_language_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None)], DOCUMENTS)
    assert [tuple(r) for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [(1, "some words", None)]


def test_texts_that_fit_no_language_are_dropped(spark):
    rows = [(1, "kato mire toka mika " * 5, "aa"), (2, "schein ung sching ein " * 5, "bb"), (3, "mika toka kato", None), (4, "ждвл", None), (5, "ждвл", "cc")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows[:4], DOCUMENTS), "").collect()
    assert {r.doc_id: r.lang for r in kept} == {1: "aa", 2: "bb", 3: "aa"}
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows[:2] + rows[4:], DOCUMENTS), "").collect()
    assert {r.doc_id: r.lang for r in kept} == {1: "aa", 2: "bb", 5: "cc"}


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c + " end"), (3, d), (None, a), (4, None), (4, None)]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in rows], DOCUMENTS)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in kept) == sorted(
        (str(i), str(t)) for i, t in [(1, a), (None, b), (2, c), (3, d), (4, None), (4, None)])


def test_columns_of_any_name_stay_as_they_are(spark, tmp_path):
    """Columns named like those that the operators add and use."""
    extra = ["score", "n_words", "items", "private_spans", "text_", "row_", "row", "document", "ambiguous", "lang_pred", "n_hit", "component_id", "a.b"]
    texts = ["kato mire toka mika " * 5, "schein ung sching ein " * 5, "write to kato@mire.example soon " * 5, "one two three four five six seven eight nine ten"]
    rows = [(i, t, "aa", 0, *(f"{c}{i}" for c in extra)) for i, t in enumerate(texts)]
    columns = ["doc_id", "text", "lang", "n_chars", *extra]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"`{c}` string" for c in extra))
    spark.createDataFrame([(1, "Ten, nine: one two three four five six seven eight nine ten")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == columns
        kept[name] = {r[0]: tuple(r) for r in found.collect()}
        assert all(r[4:] == rows[i][4:] for i, r in kept[name].items()), name
    assert set(kept["language"]) == set(kept["near_duplicates"]) == {0, 1, 2, 3}
    assert set(kept["benchmark"]) == {0, 1, 2}
    assert kept["personal_data"][2][1] == "write to [email] soon " * 5 and kept["personal_data"][2][3] == 22 * 5
    assert [kept["personal_data"][i][1] for i in (0, 1, 3)] == [texts[i] for i in (0, 1, 3)]
