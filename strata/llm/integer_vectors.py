"""Vectors rounded to whole numbers, on which sums and products are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LIMIT = 1 << 25  # a product of two vectors of up to 8192 entries below it fits a 64-bit integer


def rounded_down(vector: str, scale: int, offset: int = 0) -> Column:
    """``floor(scale * c) + offset`` for each entry ``c``, taken as a double.

    Null for a vector that is null or empty, or has an entry that is null, not finite or
    of ``LIMIT`` or more in size once scaled.
    """
    scaled = F.transform(vector, lambda c: c.cast("double") * scale)
    usable = (F.size(vector) > 0) & F.forall(scaled, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LIMIT))
    return F.when(usable, F.transform(scaled, lambda c: F.floor(c) + offset))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row for each vector, shorter ones filled up with zeros."""
    begin = vectors.offsets.to_numpy()
    size, entries = np.diff(begin), vectors.flatten().to_numpy()
    if len(entries) == len(size) * width and (size == width).all():
        return entries.reshape(-1, width)
    out = np.zeros((len(size), width), entries.dtype)
    out[np.repeat(np.arange(len(size)), size), np.arange(size.sum()) - np.repeat(begin[:-1] - begin[0], size)] = entries
    return out
