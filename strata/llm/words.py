"""Words of whole texts as numpy arrays, for operators that run inside Arrow batches.

A batch is cut into chunks of about ``CHUNK_BYTES`` of text (a longer text is a
chunk of its own), so a task's memory does not grow with the batch. All work on a
chunk is vectorised: bytes are lower-cased, split at separators and hashed with
one prefix sum, and hashes of word runs come from the word hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _separators(*ranges: tuple[int, int]) -> bytes:
    """A byte table: 0 for separators, 1 for the rest."""
    return bytes(not any(low <= b <= high for low, high in ranges) for b in range(256))


def translated(data: np.ndarray, table: bytes) -> np.ndarray:
    """Every byte replaced by its entry in a table of 256."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


# Words that end at white space, and words of letters, digits and non-ASCII characters.
SPACED = _separators((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = _separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64; kept for chunks of the usual size."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span, the same wherever the span lies."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * _powers_of(_INVERSE, len(data) + 1)[start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins (one more entry for the end); null is empty."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.empty(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes of text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


class Words:
    """The words of a chunk: ``hash`` has one 64-bit value per word, ``row`` its text,
    and ``first[r] : first[r + 1]`` are the words of text r."""

    def __init__(self, texts: pa.Array, separators: bytes):
        data, offsets = text_bytes(texts)
        data = translated(data, LOWER)
        inside = translated(data, separators).view(bool)
        held = offsets[:-1][offsets[1:] > offsets[:-1]]
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        before[held] = False
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        after[held[held > 0] - 1] = False
        start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
        self.hash = span_hash(data, start, end + 1)
        self.first = np.searchsorted(start, offsets)
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(len(texts)), self.count)

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words that lie within a text, and the word each begins at."""
        n = len(self.hash) - k + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        begin = np.flatnonzero(self.row[:n] == self.row[k - 1 :])
        return run_hash([self.hash[begin + j] for j in range(k)]), begin


def run_hash(words: list[np.ndarray]) -> np.ndarray:
    """One hash for a sequence of word hashes, given as one array for each place."""
    h = np.full(len(words[0]), len(words), np.uint64)
    for w in words:
        h = h * np.uint64(_BASE) + w
    return mix(h)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct values, an index of each, and every value's place among them."""
    order = np.argsort(values)
    laid = values[order]
    new = np.ones(len(values), bool)
    new[1:] = laid[1:] != laid[:-1]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return laid[new], order[new], place


def found_in(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the values that a sorted table has, and their places in it."""
    if not len(table) or not len(values):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    bits = max(10, int(len(table)).bit_length() + 4)
    shift = np.uint64(64 - bits)
    seen = np.zeros(1 << bits, bool)
    seen[table >> shift] = True
    likely = np.flatnonzero(seen[values >> shift])
    at = np.minimum(np.searchsorted(table, values[likely]), len(table) - 1)
    right = table[at] == values[likely]
    return likely[right], at[right]
