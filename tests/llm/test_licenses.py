from __future__ import annotations

from collections import Counter

from strata.llm.licenses import NOTICES, PHRASES, find_licenses
from tests.llm.rows import ALPHANUMERIC, documents, lower


def brute_force(text):
    words = ALPHANUMERIC.findall(lower(text))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def test_names_equal_brute_force(spark):
    docs = documents(spark, 200)
    got = find_licenses(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_phrases, r.first_word, r.last_word, r.phrase_labels) for r in got) == Counter(
        (d.doc_id, *brute_force(d.text)) for d in docs.collect())
    assert any(r.n_phrases for r in got) and all(0 <= r.score <= 1 for r in got)


def test_notice_with_changed_words(spark):
    notice = next(n for n, label in NOTICES.items() if label == "bsd").split()
    edited = " ".join(["See:", *notice[:12], "also", *notice[12:]]).upper()
    rows = spark.createDataFrame([(1, edited), (2, "without modification are permitted"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in find_licenses(rows).collect()}
    assert got[1]["labels"] == "bsd" and got[1].n_phrases == 0 and got[1].spans[0].begin == 1
    assert got[2]["labels"] == got[3]["labels"] == "" and got[3].score == 0


def test_repeated_part_of_a_notice_is_no_license(spark):
    rows = [(1, "released into the public " * 5), (2, "in source and binary forms with or without " * 30), (3, " ".join([*NOTICES][-1:] * 3))]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1]["labels"] == got[2]["labels"] == "" and got[1].score == 0
    assert got[3]["labels"] == "unlicense" and got[3].score == 1


def test_no_documents(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
