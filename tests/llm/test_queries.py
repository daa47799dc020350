"""The queries over a folder of tables, and the pipeline made of the operators."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import queries
from tests.conftest import data_dir
from tests.llm import test_lexical_search, test_licenses, test_whitening
from tests.llm.rows import ALPHANUMERIC, SPACED, lower
from tests.llm.test_private_data import brute_force

COLUMNS = {
    "near_duplicate_documents": "doc_id n_shingles component_id n_links",
    "page_verdicts": "page_id host path rule verdict",
    "benchmark_overlap": "doc_id n_words n_hit n_items items_sha256 contaminated",
    "text_scores": "doc_id held_out n_tokens n_known train_tokens base_score score",
    "near_duplicate_embeddings": "vec_id n_links component_id kept",
    "license_mentions": "doc_id n_words n_base first_word last_word base_labels labels score",
    "packed_sequences": "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    "document_languages": "doc_id held_out lang_pred score",
    "personal_data": "doc_id n_email n_ip n_card n_phone base_sha256 spans",
}
TABLES = {"page_verdicts": "pages", "near_duplicate_embeddings": "embeddings"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", COLUMNS)
def test_one_row_for_each_input_row(spark, name, folder):
    got = getattr(queries, name)(spark, data_dir(folder))
    assert " ".join(got.columns).startswith(COLUMNS[name])
    rows, given = got.collect(), spark.read.parquet(f"{data_dir(folder)}/{TABLES.get(name, 'documents')}.parquet").count()
    assert len(rows) == given if name != "packed_sequences" else len(rows) >= given


def usable_embeddings(spark, folder, scale):
    """Ids and entries, rounded down to whole numbers, of the vectors without a gap."""
    rows = spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet").collect()
    held = [r for r in rows if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()]
    return [r.vec_id for r in held], np.floor(np.array([r.embedding for r in held]) * scale).astype(int)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nearest_embeddings_equal_brute_force(spark, folder):
    ids, x = usable_embeddings(spark, folder, 1024)
    want = []
    for q, v in zip(ids, x):
        if q % 100 == 0:
            scores = sorted((-int(s), i) for s, i in zip(x @ v, ids) if i != q)[:10]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    got = queries.nearest_embeddings(spark, data_dir(folder))
    assert got.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want) != []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whitened_embeddings_equal_those_of_the_covariance_matrix(spark, folder):
    ids, x = usable_embeddings(spark, folder, 64)
    test_whitening.check(queries.whitened_embeddings(spark, data_dir(folder)).collect(), ids, x + 1_000_000, 16, x + 1_000_000)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranked_documents_equal_brute_force(spark, folder):
    docs, items = ([tuple(r)[:2] for r in spark.read.parquet(f"{data_dir(folder)}/{t}.parquet").collect()] for t in ("documents", "benchmark"))
    got = sorted(tuple(r) for r in queries.ranked_documents(spark, data_dir(folder)).collect())
    assert got == sorted(test_lexical_search.by_hand(docs, items, 20)) != []


def texts_of(spark, folder, table="documents"):
    """(id, text) of a table's rows."""
    return [tuple(r)[:2] for r in spark.read.parquet(f"{data_dir(folder)}/{table}.parquet").collect()]


FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
def test_near_duplicates_equal_brute_force(spark, folder):
    rows, sets = texts_of(spark, folder), []
    for _, text in rows:
        w = SPACED.findall(lower(text))
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    linked = [[j for j in range(len(rows)) if i != j and sets[i] and min(len(sets[i]), len(sets[j])) * 10 >= 9 * max(len(sets[i]), len(sets[j]))
               and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j])] for i in range(len(rows))]
    least = [i for i, _ in rows]
    while (lower_ids := [min([least[i], *(least[j] for j in linked[i])]) for i in range(len(rows))]) != least:
        least = lower_ids
    got = queries.near_duplicate_documents(spark, data_dir(folder)).collect()
    assert Counter(tuple(r) for r in got) == Counter((i, len(s), c, len(x)) for (i, _), s, c, x in zip(rows, sets, least, linked))


@FOLDERS
def test_page_addresses_equal_brute_force(spark, folder):
    urls = dict(texts_of(spark, folder, "pages"))
    for r in queries.page_verdicts(spark, data_dir(folder)).collect():
        found = re.search(r"://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (lower(found[1]), found[2]) if found else ("", "")
        fits = [(len(rule), rule, verdict) for verdict, rule in queries.ADDRESS_RULES
                if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])]
        assert (r.host, r.path, r.rule) == (host, path, max(fits)[1] if fits else None)
        assert r.verdict == max(fits)[2] if fits else r.verdict in ("allow", "block")


@FOLDERS
def test_benchmark_overlap_equals_brute_force(spark, folder):
    windows = {}
    for item, text in texts_of(spark, folder, "benchmark"):
        w = ALPHANUMERIC.findall(lower(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    want = {}
    for doc, text in texts_of(spark, folder):
        w, hit, items = ALPHANUMERIC.findall(lower(text)), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if found := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        want[doc] = (len(w), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    got = queries.benchmark_overlap(spark, data_dir(folder)).collect()
    assert {r[0]: tuple(r)[1:6] for r in got} == want and any(r.contaminated for r in got)


@FOLDERS
def test_base_scores_equal_brute_force(spark, folder):
    words = {i: [*SPACED.findall(lower(t)), None] for i, t in texts_of(spark, folder)}  # None stands for the end
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in words}
    count = Counter(w for i, x in words.items() if not held_out[i] for w in x)
    total, below = count.total(), math.log10(count.total() + 0.5 * (len(count) + 1))
    for r in queries.text_scores(spark, data_dir(folder)).collect():
        x = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(x), sum(w in count for w in x), total)
        assert r.base_score == pytest.approx(sum(math.log10(count[w] + 0.5) - below for w in x), rel=1e-9)


@FOLDERS
def test_near_embeddings_equal_brute_force(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet").collect()
    usable = [r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding) and r.label is not None for r in rows]
    x = np.array([np.array(r.embedding, float) / np.linalg.norm(r.embedding) if ok else np.zeros(64) for r, ok in zip(rows, usable)])
    label = np.array([-1 if r.label is None else r.label for r in rows])
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    least = np.array([r.vec_id for r in rows])
    while (lower_ids := np.minimum(least, np.where(near, least, least.max()).min(axis=1))).tolist() != least.tolist():
        least = lower_ids
    want = {r.vec_id: (int(n), int(c), r.vec_id == c) for r, n, c in zip(rows, near.sum(axis=1), least)}
    assert {r.vec_id: tuple(r)[1:] for r in queries.near_duplicate_embeddings(spark, data_dir(folder)).collect()} == want


@FOLDERS
def test_license_names_equal_brute_force(spark, folder):
    want = {i: test_licenses.brute_force(t) for i, t in texts_of(spark, folder)}
    got = queries.license_mentions(spark, data_dir(folder)).collect()
    assert {r[0]: tuple(r)[1:6] for r in got} == want and all(set(r.base_labels.split(",")) <= {"", *r["labels"].split(",")} for r in got)


@FOLDERS
def test_packed_ids_equal_the_tokenizer(spark, folder):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*whole.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in texts_of(spark, folder)}
    left = {i: len(x) for i, x in ids.items()}
    for r in queries.packed_sequences(spark, data_dir(folder)).collect():
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(piece.tobytes()), len(ids[r.doc_id]))
        left[r.doc_id] -= r.length
    assert not any(left.values())


def test_personal_data_of_every_document(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").collect()}
    for r in queries.personal_data(spark, data_dir("sf0.01")).collect():
        found = brute_force(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in found).encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(x[3] == k for x in found) for k in ("email", "ip", "card", "phone"))


def test_languages_and_scores_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = [r for r in queries.document_languages(spark, folder).collect() if r.held_out]
    assert {r.doc_id for r in held} == {i for i in lang if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) >= 0.97 * len(held)
    scores = [r for r in queries.text_scores(spark, folder).collect() if r.held_out]
    assert sum(r.score for r in scores) > sum(r.base_score for r in scores)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline(spark, folder):
    docs = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir(folder))
        assert kept.columns == docs.columns and 0.5 * docs.count() < kept.count() <= docs.count(), name
    assert corpus_pipeline.run(spark, data_dir(folder)).count() > 0
