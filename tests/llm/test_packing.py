from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.packing import pack_documents
from tests.llm.rows import documents


@pytest.mark.parametrize("n", [3, 150])
def test_round_trip_and_windows(spark, n):
    folder = os.environ["TOKENIZER_DIR"]
    docs = documents(spark, n).repartition(3)
    got = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).toPandas()
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    want = sorted(np.array([*whole.encode(d.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for d in docs.collect())
    places = got.sort_values(["sequence_id", "offset"])
    assert (places.offset == places.groupby("sequence_id").length.cumsum() - places.length).all()
    used = got.groupby("sequence_id").agg(n=("length", "sum"), size=("context", "max"))
    assert (used.n <= 2048).all() and ((used.n == used["size"]) | (used["size"] == 2048)).all()
    assert (used["size"] - used.n).sum() <= 3 * 2048
    if n == 3:  # ids are unique here but for one repeated group
        return
    single = got[got.doc_id.notna()].groupby("doc_id").filter(lambda g: g.length.sum() == g.doc_tokens.iloc[0])
    joined = [b"".join(g.sort_values("start").token_ids) for _, g in single.groupby("doc_id")]
    assert len(joined) >= n - 5 and not set(joined) - set(want)
    assert got.length.sum() * 4 == sum(map(len, want))


def test_end_of_text_mark_is_one_token(spark):
    mark = "<|endoftext|>"
    texts = [mark, f"a{mark}b", f"one  {mark}  two", f" {mark} x {mark}{mark}", f"x\n {mark}\n", "<|endoftext", "|>", f"{mark[:-1]} {mark}", f"über  {mark} 中"]
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: bytes(r.token_ids) for r in pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect() if r.length == r.doc_tokens}
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    want = {i: np.array([*whole.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes() for i, t in enumerate(texts)}
    assert len(got) >= 7 and all(want[i] == ids for i, ids in got.items())


def test_no_documents_and_wrong_sizes(spark):
    empty, path = spark.createDataFrame([], "doc_id long, text string"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert pack_documents(empty, path).count() == 0
    with pytest.raises(ValueError):
        pack_documents(empty, path, tiers=(1000,))
