"""Pack tokenised documents into training sequences of several context sizes.

Documents are routed to context tiers by length. Each tier opens windows of its
size, fills what a document leaves free with the longest pieces of shorter tiers
that fit, and cuts a piece only where none fits, so windows come out exactly full.
Steps group sequences of one context size with the same number of tokens.

Every task packs the documents it reads, so nothing is shuffled; only the last few
windows of a task may need padding.
"""

from __future__ import annotations

import base64
from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import chunks, distinct, span_hash, text_bytes

_WIDTH = 4  # bytes of a token id
# Bytes that are white space or may begin a white-space character; a word is not cut before these.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_MARK = b"<|endoftext|>"  # one token wherever it stands in a text; its id follows the last of the vocabulary
# The pattern that the byte-level vocabulary's tokenizer splits texts with.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of whole texts.

    Byte-level BPE never joins characters across a space that starts a word, so a
    text is encoded word by word, each with the space before it. Words are looked up
    by hash in a table of those seen before, and new ones are encoded in one call.
    ``ranks_path`` holds the vocabulary as lines of a base64 token and its id.
    """

    def __init__(self, ranks_path: str, kept_words: int = 1_500_000):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(n) for token, n in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.mark = max(ranks.values()) + 1
        self.starts_word = np.zeros(max(ranks.values()) + 1, bool)
        self.starts_word[[n for token, n in ranks.items() if token[:1] == b" "]] = True
        self.kept_words = kept_words
        self._forget()

    def _forget(self) -> None:
        """``hash`` is sorted; the ids of word i are ``ids[at[i] : at[i] + n[i]]``."""
        self.hash, self.at, self.n = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, "<u4")

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        plain = np.array([w[:1] == b" " and w.count(b" ") == 1 for w in words])
        parts = [np.array([self.mark] if w == _MARK else self.bpe.encode_ordinary(w.decode()), "<u4") for w, p in zip(words, plain) if not p]
        ids = np.array(self.bpe.encode_ordinary(b"".join([w for w, p in zip(words, plain) if p]).decode()), "<u4")
        n = np.zeros(len(words), np.int64)
        n[~plain] = [len(x) for x in parts]
        n[plain] = np.diff(np.append(np.flatnonzero(self.starts_word[ids]), len(ids)))
        order = np.argsort(~plain, kind="stable")  # as the ids lie: plain words first
        n_laid = n[order]
        at = np.empty(len(words), np.int64)
        at[order] = np.cumsum(n_laid) - n_laid
        return np.concatenate([ids, *parts]), np.stack([at, n])

    def _marks(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[int]:
        """Where marks stand that lie within one text."""
        raw, at = data.tobytes(), -1
        while (at := raw.find(_MARK, at + 1)) >= 0:
            if at + len(_MARK) <= offsets[np.searchsorted(offsets, at, side="right")]:
                yield at

    def __call__(self, texts: pa.Array) -> list[bytes]:
        data, offsets = text_bytes(texts)
        if not len(data):
            return [b""] * len(texts)
        begins = np.zeros(len(data), bool)
        space = np.flatnonzero(data[:-1] == 32)
        begins[space] = ~_MAY_BE_SPACE[data[space + 1]]
        held = offsets[:-1][offsets[1:] > offsets[:-1]]
        for mark in self._marks(data, offsets):
            begins[mark - 1 : mark] = False  # the text before a mark is split as if it ended there
            begins[mark] = True
            begins[mark + len(_MARK) : mark + len(_MARK) + 1] = True
        begins[held] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))
        hashes, first, word = distinct(span_hash(data, start, end))
        if len(self.hash) > self.kept_words:
            self._forget()
        at = np.searchsorted(self.hash, hashes)
        new = np.flatnonzero(self.hash[np.minimum(at, len(self.hash) - 1)] != hashes) if len(self.hash) else np.arange(len(hashes))
        if len(new):
            raw, spans = data.tobytes(), zip(start[first[new]].tolist(), end[first[new]].tolist())
            ids, (place, n) = self._encode([raw[a:b] for a, b in spans])
            self.at = np.insert(self.at, at[new], place + len(self.ids))
            self.n = np.insert(self.n, at[new], n)
            self.hash = np.insert(self.hash, at[new], hashes[new])
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.hash, hashes)
        n = self.n[at][word]
        before = np.cumsum(n) - n
        ids = self.ids[np.repeat(self.at[at][word] - before, n) + np.arange(n.sum())].tobytes()
        cut = np.append(before, n.sum())[np.searchsorted(start, offsets)] * _WIDTH
        return [ids[a:b] for a, b in zip(cut.tolist(), cut[1:].tolist())]


@cache
def encoder(ranks_path: str) -> Encoder:
    """One encoder for all tasks of a worker process."""
    return Encoder(ranks_path)


class Packer:
    """Packs pieces into windows; ``rows`` holds the finished pieces until they are taken."""

    def __init__(self, tiers: Sequence[int], step_tokens: int, first_id: int):
        self.tiers, self.step_tokens = sorted(tiers), step_tokens
        self.waiting: list[tuple[int, int, int]] = []  # (length, document, start), by length
        self.documents: dict[int, tuple[object, bytes]] = {}
        self.next_document, self.next_sequence, self.next_step = 0, first_id, first_id
        self.steps: dict[int, tuple[int, int]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: object, ids: bytes) -> None:
        n, at, longest = len(ids) // _WIDTH, 0, self.tiers[-1]
        key, self.next_document = self.next_document, self.next_document + 1
        self.documents[key] = (doc_id, ids)
        for at in range(0, n - n % longest, longest):
            self._close([(longest, key, at)], longest)
        if n % longest:
            insort(self.waiting, (n % longest, key, n - n % longest))

    def pack(self, last: bool) -> None:
        """Fill windows, longest pieces first. Without ``last``, pieces that cannot fill a window wait."""
        free = sum(x[0] for x in self.waiting)
        while self.waiting:
            longest = self.waiting[-1][0]
            tier = next(t for t in self.tiers if t >= longest)
            if free < tier:
                if not last:
                    return
                tier = self.tiers[-1] if free & (free - 1) else free
            window, gap = [], tier
            while gap and self.waiting:
                k = bisect_right(self.waiting, (gap, float("inf"), 0)) - 1
                if k >= 0:
                    piece = self.waiting.pop(k)
                else:  # none fits: cut the longest and leave its rest for another window
                    length, key, start = self.waiting.pop()
                    piece = (gap, key, start)
                    insort(self.waiting, (length - gap, key, start + gap))
                window.append(piece)
                gap -= piece[0]
            free -= tier - gap
            self._close(window, tier)

    def _close(self, window: list[tuple[int, int, int]], tier: int) -> None:
        step, room = self.steps.get(tier, (0, 0))
        if room < tier:
            step, room, self.next_step = self.next_step, max(self.step_tokens, tier), self.next_step + 1
        self.steps[tier] = (step, room - tier)
        offset = 0
        for length, key, start in window:
            doc_id, ids = self.documents[key]
            self.rows.append((doc_id, start, length, ids[start * _WIDTH : (start + length) * _WIDTH],
                              len(ids) // _WIDTH, self.next_sequence, offset, tier, step))
            offset += length
        self.next_sequence += 1

    def taken(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        kept = {x[1] for x in self.waiting}
        self.documents = {k: v for k, v in self.documents.items() if k in kept}
        return rows


def pack_documents(documents: DataFrame, ranks_path: str, end_id: int = 1,
                   tiers: Sequence[int] = (256, 512, 1024, 2048), step_tokens: int = 65_536) -> DataFrame:
    """Tokenise ``text`` and pack all documents into sequences.

    ``tiers`` are the context sizes, powers of two. Returns one row per piece:
    ``doc_id``, ``start`` (ids of its document before it), ``length``, ``token_ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, ``context`` (the size the sequence is padded to) and ``step_group``.
    ``step_tokens`` is the size of a full step.

    A null or empty text is the end id alone. Repeated rows are packed each for itself,
    an empty table gives no rows, and other columns are ignored. The vocabulary's
    file must lie at the same path on every executor.
    """
    if any(t <= 0 or t & (t - 1) for t in tiers):
        raise ValueError("context sizes must be powers of two")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, start long, length long, token_ids binary, doc_tokens long, "
              "sequence_id long, offset long, context long, step_group long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(ranks_path), np.array([end_id], "<u4").tobytes()
        packer, kind = Packer(tiers, step_tokens, TaskContext.get().partitionId() << 36), None

        def rows() -> Iterator[pa.RecordBatch]:
            if found := packer.taken():
                types = [kind, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 5]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=[
                    "doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset", "context",
                    "step_group"])

        for part in chunks(batches):
            kind = part.column("doc_id").type
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text"))):
                packer.add(doc_id, ids + end)
            packer.pack(last=False)
            yield from rows()
        packer.pack(last=True)
        yield from rows()

    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(pack, schema)
