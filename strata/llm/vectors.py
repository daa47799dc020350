"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its hash is the axis
it then lies closest to, with the sign. Each table joins two such hashes, and a vector
also goes to the buckets of its next-closest axes. Vectors that share a bucket are
compared exactly, and a pair counts only in the first bucket that both are in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from strata.llm.groups import Forest, by_cell, cells, components, pairs, stored, whole_cells


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of every row; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(n, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(n, width) / np.sqrt(width)


def buckets(vectors: np.ndarray, tables: int, probes: int, seed: int = 0) -> np.ndarray:
    """Bucket numbers of unit vectors, ``tables * probes`` for each, without repeats within a table."""
    n, d = vectors.shape
    width = 1 << max(1, int(d - 1).bit_length())
    x = np.zeros((n, width))
    x[:, :d] = vectors
    draw, out = np.random.RandomState(seed), []
    for table in range(tables):
        closest = []
        for _ in range(2):
            y = x
            for _ in range(3):
                y = _hadamard(y * draw.choice([-1.0, 1.0], width))
            top = np.argpartition(-np.abs(y), min(1, width - 1), axis=1)[:, :2]
            size = np.take_along_axis(y, top, 1)
            order = np.argsort(-np.abs(size), axis=1)
            top, size = np.take_along_axis(top, order, 1), np.take_along_axis(size, order, 1)
            closest.append((top * 2 + (size < 0), np.abs(size)))
        (a, sa), (b, sb) = closest
        lost = np.stack([np.zeros(n), sa[:, 0] - sa[:, 1], sb[:, 0] - sb[:, 1], sa[:, 0] - sa[:, 1] + sb[:, 0] - sb[:, 1]], 1)
        code = np.stack([a[:, 0] * 2 * width + b[:, 0], a[:, 1] * 2 * width + b[:, 0], a[:, 0] * 2 * width + b[:, 1],
                         a[:, 1] * 2 * width + b[:, 1]], 1)
        best = np.argsort(lost, axis=1, kind="stable")[:, :probes]
        out.append(np.take_along_axis(code, best, 1) + table * 4 * width * width)
    return np.concatenate(out, axis=1)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, tables: int = 6, probes: int = 2,
                           block: int = 2000) -> DataFrame:
    """Links between vectors of one label with a cosine of ``threshold`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per row of the
    input: ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable) and ``kept``.
    Equal vectors are joined first and compared once. A vector that is null, empty, zero
    or has a null or non-finite component, and one without a label, links with nothing;
    so do vectors of different lengths. Other columns are ignored. Rows that repeat an id
    count as vectors of their own but share its component.

    Each of ``tables`` hash tables puts a vector in ``probes`` (up to 4) buckets; a pair at
    the threshold is missed with a chance far below one in a thousand by default. A bucket
    is compared in blocks of about ``block`` vectors.
    """
    good = (F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("embedding", lambda x: x != 0))
    kind = vectors.schema["embedding"].dataType.elementType
    rows = vectors.select("vec_id", "label", "embedding")
    rows = rows.withColumn("class_", F.when(F.coalesce(good, F.lit(False)), F.xxhash64("label", F.transform("embedding", lambda x: x + F.lit(0).cast(kind)))))
    classes = stored(rows.where("class_ is not null").groupBy("class_").agg(
        F.count("*").alias("n"), F.min("vec_id").alias("least_id"), F.first("label").alias("label"), F.first("embedding").alias("embedding")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            sizes, codes = np.diff(lists.offsets.to_numpy()), [None] * batch.num_rows
            for d in np.unique(sizes):
                at = np.flatnonzero(sizes == d)
                x = lists.take(pa.array(at)).flatten().to_numpy().astype(np.float64).reshape(len(at), d)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                for i, code in zip(at, buckets(x / np.linalg.norm(x, axis=1, keepdims=True), tables, probes)):
                    codes[i] = code
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int32()))], names=[*batch.schema.names, "codes"])

    spread = (classes.mapInArrow(hashed, StructType([*classes.schema.fields, StructField("codes", ArrayType(IntegerType()))]))
              .withColumn("code", F.explode("codes"))
              .withColumn("bucket", F.xxhash64("label", F.size("embedding"), "code")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of each class, and links between classes that join all that are linked."""
        for table in whole_cells(batches):
            name, n, code = (table[c].to_numpy() for c in ("class_", "n", "code"))
            lists = table["embedding"].combine_chunks()
            codes = table["codes"].combine_chunks().flatten().to_numpy().reshape(len(name), -1)
            begin, size = lists.offsets.to_numpy(), np.diff(lists.offsets.to_numpy())
            x = np.zeros((len(name), size.max()))
            x[np.repeat(np.arange(len(size)), size), np.arange(size.sum()) - np.repeat(begin[:-1] - begin[0], size)] = lists.flatten().to_numpy()
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            links, forest = np.zeros(len(name), np.int64), Forest(len(name))
            for a, b in pairs(table, 50_000):
                near = np.einsum("ij,ij->i", x[a], x[b]) >= threshold
                a, b = a[near], b[near]
                shared = (codes[a][:, :, None] == codes[b][:, None, :]).any(axis=2)
                once = np.where(shared, codes[a], np.iinfo(codes.dtype).max).min(axis=1) == code[a]
                links += np.bincount(a[once], n[b[once]], len(name)).astype(np.int64)
                links += np.bincount(b[once], n[a[once]], len(name)).astype(np.int64)
                forest.join(a, b)
            some = np.flatnonzero(links)
            edges = forest.edges(name)
            count = len(some)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(name[some]), edges.column("a")]),
                 pa.concat_arrays([pa.nulls(count, pa.int64()), edges.column("b")]),
                 pa.concat_arrays([pa.array(links[some]), pa.array(np.zeros(edges.num_rows, np.int64))])], names=["a", "b", "links"])

    dealt = by_cell(cells(spread.select("bucket", "class_", "n", "embedding", "codes", "code"), "bucket", "class_", F.lit(1), block))
    found = stored(dealt.mapInArrow(compared, "a long, b long, links long"))
    linked = found.groupBy(F.col("a").alias("class_")).agg(F.sum("links").alias("links"))
    joined = components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "class_")
    per_class = (classes.select("class_", "n", "least_id").join(linked, "class_", "left").join(joined, "class_", "left")
                 .withColumn("component", F.coalesce("component", "class_")))
    smallest = per_class.groupBy("component").agg(F.min("least_id").alias("component_id"))
    facts = stored(per_class.join(smallest, "component").select(
        "class_", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id"))
    return (rows.select("vec_id", "class_").join(facts, "class_", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
