from __future__ import annotations

import random

from strata.llm.language import codewords, fit, identify

SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ein"], "cc": ["éau", "ois", "que"], "dd": ["ción", "ado", "ñe"],
             "ee": ["ый", "ово", "ст"], "ff": ["wło", "czy", "ię"]}


def made_up(lang, draw):
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randint(1, 3))) for _ in range(draw.randint(3, 40)))


def test_held_out_accuracy(spark):
    draw = random.Random(1)
    rows = [(lang, made_up(lang, draw)) for _ in range(60) for lang in SYLLABLES]
    train = spark.createDataFrame(rows[:240] + [(None, "x y z"), ("aa", None)], "lang string, text string")
    got = identify(spark.createDataFrame(rows[240:], "lang string, text string"), fit(train)).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_texts_without_letters_and_clashing_columns(spark):
    train = spark.createDataFrame([("aa", "kato mire kato"), ("bb", "schein ung")], "lang string, text string")
    rows = [(None, 7), ("", 7), ("12 ... 34", 7), ("kato", 7)]
    got = identify(spark.createDataFrame(rows, "text string, score int"), fit(train)).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "aa"] and got[0].score == 0


def test_one_language_and_none(spark):
    texts = spark.createDataFrame([("kato",), (None,)], "text string")
    one = fit(spark.createDataFrame([("aa", "mire")], "lang string, text string"))
    assert [r.lang_pred for r in identify(texts, one).collect()] == ["aa", "und"]
    none = fit(spark.createDataFrame([], "lang string, text string"))
    assert [r.lang_pred for r in identify(texts, none).collect()] == ["und", "und"]


def test_codewords_differ():
    for n in (2, 3, 5, 9, 40):
        codes = codewords(n)
        assert min((codes[i] != codes[j]).sum() for i in range(n) for j in range(i)) >= max(1, codes.shape[1] // 4)
