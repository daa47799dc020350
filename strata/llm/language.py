"""Language identification with error-correcting output codes.

Each language has a codeword of plus and minus ones. For every bit, a linear
classifier over hashed byte trigrams tells the languages with a plus from those
with a minus. A text's bits are decoded to the codeword with the least loss, where
a bit counts by how well it separates the training languages.

Trigram counts come from all labelled texts; only the table of languages by
features (``FEATURES`` columns) reaches the driver and the workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import ALPHANUMERIC, LOWER, chunks, text_bytes, translated

UNDETERMINED = "und"
FEATURES = 1 << 15

# Lower-cased bytes, with a space for everything that is no letter; digits say nothing about a language.
_FOLDED = bytes(b if ALPHANUMERIC[b] and not 48 <= b <= 57 else 32 for b in LOWER)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A feature for each byte and where each text begins. Feature 0 stands for no trigram."""
    data, offsets = text_bytes(texts)
    x = translated(data, _FOLDED).astype(np.uint32)
    key = np.zeros(len(x), np.uint32)
    if len(x) > 2:
        joined = (x[:-2] << np.uint32(16)) | (x[1:-1] << np.uint32(8)) | x[2:]
        key[:-2] = (joined * np.uint32(0x9E3779B1)) >> np.uint32(17)
        key[:-2][joined == 0x202020] = 0
    for back in (1, 2):  # a trigram never reaches into the next text
        last = offsets[1:] - back
        key[last[last >= offsets[:-1]]] = 0
    return key, offsets


def _padded(text: str = "text") -> F.Column:
    return F.concat(F.lit("  "), F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit("  ")).alias("text")


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of plus and minus ones. Up to five languages use every way of
    splitting them; more use random columns that no other column repeats."""
    if n <= 5:
        splits = [[1 if i == 0 or k >> (i - 1) & 1 else -1 for i in range(n)] for k in range(2 ** (n - 1) - 1)] if n > 1 else []
        return np.array(splits, np.float64).reshape(len(splits), n).T
    draw, columns, wanted = np.random.RandomState(11), {}, int(np.ceil(10 * np.log2(n)))
    while len(columns) < wanted:
        c = draw.choice([-1.0, 1.0], n)
        if abs(c.sum()) < n:
            columns[tuple(c * c[0])] = c * c[0]
    return np.stack(list(columns.values()), axis=1)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # bits x features
    typical: np.ndarray  # languages x bits: the mean margin of a language's own trigrams


def fit(labelled: DataFrame) -> LanguageModel:
    """Train on the rows of ``labelled`` (``text``, ``lang``); rows without a language are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in chunks(batches):
            key, offsets = _features(part.column("text"))
            names, code = np.unique(np.array(part.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            of = np.repeat(code, np.diff(offsets))
            both = np.bincount(of * FEATURES + key, minlength=len(names) * FEATURES).reshape(len(names), FEATURES)
            for name, row in zip(names, both):
                sums[name] = sums.get(name, 0) + row
        for name, row in sums.items():
            row[0] = 0
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([str(name)] * len(at), pa.string()), pa.array(at, pa.int32()),
                                              pa.array(row[at], pa.int64())], names=["lang", "feature", "n"])

    counted = (labelled.where(F.col("lang").isNotNull()).select(_padded(), F.col("lang").cast("string"))
               .mapInArrow(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")))
    table = counted.toArrow()
    languages, code = np.unique(np.array(table["lang"].to_pylist(), object).astype(str), return_inverse=True)
    counts = np.zeros((len(languages), FEATURES))
    counts[code, table["feature"].to_numpy()] = table["n"].to_numpy()
    share = counts + 0.01
    share /= share.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    plus, minus = np.maximum(codes, 0), np.maximum(-codes, 0)
    weights = (np.log((plus / np.maximum(plus.sum(0), 1)).T @ share + 1e-12)
               - np.log((minus / np.maximum(minus.sum(0), 1)).T @ share + 1e-12)) if codes.size else np.zeros((0, FEATURES))
    weights[:, 0] = 0
    return LanguageModel([str(x) for x in languages], codes, weights.astype(np.float32), share @ weights.T)


def identify(documents: DataFrame, model: LanguageModel, ambiguous_below: float = 0.1) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to ``documents``.

    A null text, or one without a letter, gets ``und`` and score 0. ``ambiguous`` marks
    texts whose two nearest codewords differ by less than ``ambiguous_below`` in the
    share of the loss. Columns of these names are replaced; all others stay. With no
    training text, every text is ``und``.
    """
    documents = documents.drop("lang_pred", "score", "ambiguous")
    languages, codes, weights = model.languages, model.codes, model.weights
    trust = np.abs(model.typical).min(axis=0) if codes.size else np.zeros(0)
    trust = trust / max(trust.sum(), 1e-9)
    scale = np.maximum(np.abs(model.typical).mean(axis=0), 1e-9) if codes.size else np.ones(0)
    schema = "lang_pred string, score double, ambiguous boolean"

    def predict(texts: pa.Array, letters: np.ndarray) -> list[np.ndarray]:
        n = len(texts)
        if not languages:
            return [np.full(n, UNDETERMINED, object), np.zeros(n), np.zeros(n, bool)]
        key, offsets = _features(texts)
        known = np.maximum(np.add.reduceat(key > 0, offsets[:-1], dtype=np.int64), 1)
        margin = np.stack([np.add.reduceat(w[key], offsets[:-1], dtype=np.float64) / known for w in weights], axis=1) \
            if len(weights) else np.zeros((n, 0))
        loss = np.logaddexp(0, -3 * (margin / scale)[:, None, :] * codes[None]) @ trust
        nearness = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
        nearness /= nearness.sum(axis=1, keepdims=True)
        best = nearness.argmax(axis=1)
        order = np.sort(nearness, axis=1)
        gap = order[:, -1] - order[:, -2] if len(languages) > 1 else np.ones(n)
        names = np.array(languages, object)[best]
        names[~letters] = UNDETERMINED
        return [names, np.where(letters, order[:, -1], 0.0), letters & (gap < ambiguous_below)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text_"):
            letters = part.column("letters_").to_numpy(zero_copy_only=False).astype(bool)
            names, score, ambiguous = predict(part.column("text_"), letters)
            own = [c for c in part.schema.names if c not in ("text_", "letters_")]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in own), pa.array(names, pa.string()), pa.array(score), pa.array(ambiguous)],
                names=[*own, "lang_pred", "score", "ambiguous"])

    out = documents.schema
    for field in schema.split(", "):
        name, kind = field.split(" ")
        out = out.add(name, kind)
    return (documents.withColumn("text_", _padded())
            .withColumn("letters_", F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False)))
            .mapInArrow(run, out))
