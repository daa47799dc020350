from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from strata.llm import ngram_model
from strata.llm.ngram_model import discounts, score, train
from tests.llm.rows import SPACED, documents, lower


def tokens(text):
    return [*SPACED.findall(lower(text)), "<end>"]


def by_hand(training, texts):
    """The same model with dictionaries."""
    pairs = Counter((a, b) for t in training for a, b in zip(["<start>", *tokens(t)], tokens(t)))
    single = Counter(w for t in training for w in tokens(t))
    kinds = Counter(b for _, b in pairs)
    of = lambda counts: discounts(np.array([sum(v == i for v in counts.values()) for i in (1, 2, 3, 4)]))
    d2, d1 = of(pairs), of(kinds)
    context, after = Counter(), Counter()
    for (a, _), n in pairs.items():
        context[a] += n
        after[a] += d2[min(n, 3)]
    spare = sum(d1[min(k, 3)] for k in kinds.values())

    def chance(a, b):
        alone = (max(kinds[b] - d1[min(kinds[b], 3)], 0) + spare / (len(single) + 1)) / sum(kinds.values())
        return (max(pairs[a, b] - d2[min(pairs[a, b], 3)], 0) + after[a] * alone) / context[a] if context[a] else alone

    assert abs(sum(chance("the", w) for w in single) + chance("the", "unseen") - 1) < 1e-9
    total = sum(single.values())
    for t in texts:
        w = tokens(t)
        yield (len(w), sum(x in single for x in w), sum(math.log10((single[x] + 0.5) / (total + 0.5 * (len(single) + 1))) for x in w),
               sum(math.log10(chance(a, b)) for a, b in zip(["<start>", *w], w)))


@pytest.mark.parametrize("range_bytes", [1 << 24, 20_000])
def test_equals_dictionaries(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(ngram_model, "HELD_PAIRS", 2000)
    training, texts = documents(spark, 150), documents(spark, 60, seed=9)
    model = train(training.repartition(3), range_bytes)
    want = sorted(by_hand([r.text for r in training.collect()], [r.text for r in texts.collect()]))
    got = sorted((r.n_tokens, r.n_known, r.base_score, r.score) for r in score(texts, model).collect())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == pytest.approx(b, rel=1e-9)


def test_no_training_text(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    got = score(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), train(empty)).collect()
    assert [r.n_tokens for r in got] == [3, 1] and all(r.n_known == 0 and r.score == 0 for r in got)
    assert score(empty, train(empty)).count() == 0


def test_tells_very_many_words_apart(spark):
    words = 300_000  # all of them begin a text
    texts = spark.range(words).selectExpr("id AS doc_id", "concat('w', id) AS text")
    model = train(texts)
    assert (model.vocabulary, model.tokens) == (words + 1, 2 * words)
    assert score(texts, model).where("n_known <> 2").count() == 0
