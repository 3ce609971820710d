"""Clusters integer vectors by Lloyd's method with the dimensions dealt into column blocks.

The vectors are stored as one row per chunk of vectors and block of columns. In every round, each such row
yields its part of the squared distances to all centroids from its slice of their columns alone. Adding up a
chunk's blocks gives whole distances and the nearest centroid, and each block then sums its own columns per
cluster. No task sees more columns than a block has, and a chunk is as large as ``CHUNK`` vectors at most.

All arithmetic is exact, so results depend neither on the order of rows nor on how they are partitioned.
The driver holds the centroids and nothing that grows with the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.session import materialize

BLOCK_COLUMNS = 32
CHUNK = 1024


def packed(values: np.ndarray) -> bytes:
    """Integers in the narrowest of 2, 4 or 8 bytes that holds them all; :func:`unpacked` tells which from the length."""
    most = max(-int(values.min(initial=0)), int(values.max(initial=0)))
    return values.astype("<i2" if most < 1 << 15 else "<i4" if most < 1 << 31 else "<i8").tobytes()


def unpacked(data: bytes, rows: int, columns: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{len(data) // (rows * columns)}").reshape(rows, columns).astype(np.int64)


def column_blocks(vectors: DataFrame, id_col: str, vector_col: str, columns: int, block_columns: int = BLOCK_COLUMNS) -> DataFrame:
    """``(chunk, block, n, ids, data)``: the columns of one block for up to ``CHUNK`` vectors; ``ids`` only in block 0.

    Raises an error if distances between such vectors might not fit into 64 bits.
    """
    schema = "chunk long, block int, n int, ids array<long>, data binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in (batch.slice(at, CHUNK) for at in range(0, batch.num_rows, CHUNK)):
                values = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(part.num_rows, columns)
                reach = 2 * max(abs(int(values.min())), abs(int(values.max())))
                if columns * reach * reach >= 1 << 63:
                    raise ValueError("vector components are too large for exact distances")
                rows = [{"chunk": chunk, "block": b, "n": part.num_rows, "ids": None if b else part.column(0).to_pylist(),
                         "data": packed(values[:, at:at + block_columns])}
                        for b, at in enumerate(range(0, columns, block_columns))]
                chunk += 1
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("chunk", pa.int64()), ("block", pa.int32()), ("n", pa.int32()), ("ids", pa.list_(pa.int64())), ("data", pa.binary())]))

    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).mapInArrow(cut, schema)


def partial_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of ``x`` to the centroids over their common columns, exactly."""
    reach = max(int(np.abs(x).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    # Doubles multiply matrices much faster than integers, and are exact up to 2**53.
    kind = np.float64 if 4 * x.shape[1] * reach * reach < 1 << 53 else np.int64
    a, c = x.astype(kind), centroids.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ c.T) + (c * c).sum(1)).astype(np.int64)


def assign(blocks: DataFrame, centroids: np.ndarray, block_columns: int = BLOCK_COLUMNS) -> DataFrame:
    """``(chunk, cluster, distance)``: each vector's nearest centroid, the first of equally near ones, and its distance."""
    k = len(centroids)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, block, n, data in zip(*(batch.column(i).to_pylist() for i in range(4))):
                at = centroids[:, block * block_columns:(block + 1) * block_columns]
                part = partial_distances(unpacked(data, n, at.shape[1]), at)
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([n], pa.int32()), pa.array([packed(part)])],
                                                 names=["chunk", "n", "part"])

    def nearest(table: pa.Table) -> pa.Table:
        n = table.column("n")[0].as_py()
        whole = sum(unpacked(part, n, k) for part in table.column("part").to_pylist())
        cluster = whole.argmin(1)
        return pa.table({"chunk": table.column("chunk").slice(0, 1), "cluster": pa.array([cluster], pa.list_(pa.int32())),
                         "distance": pa.array([whole[np.arange(n), cluster]], pa.list_(pa.int64()))})

    parts = blocks.select("chunk", "block", "n", "data").mapInArrow(partial, "chunk long, n int, part binary")
    return parts.groupBy("chunk").applyInArrow(nearest, "chunk long, cluster array<int>, distance array<long>")


def moved(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray, block_columns: int = BLOCK_COLUMNS) -> np.ndarray:
    """The centroids after each went to the floor of its vectors' mean; one without vectors stays."""
    k, columns = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, columns), np.int64), np.zeros((k, columns), np.int64)
        for batch in batches:
            for block, n, data, cluster in zip(*(batch.column(i).to_pylist() for i in range(4))):
                own = slice(block * block_columns, min((block + 1) * block_columns, columns))
                np.add.at(sums[:, own], cluster, unpacked(data, n, own.stop - own.start))
                counts[:, own] += np.bincount(cluster, minlength=k)[:, None]
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums.ravel()[seen]), pa.array(counts.ravel()[seen])],
                                         names=["cell", "total", "n"])

    joined = blocks.select("chunk", "block", "n", "data").join(assigned.select("chunk", "cluster"), "chunk")
    cells = joined.select("block", "n", "data", "cluster").mapInArrow(add, "cell long, total long, n long")
    out = centroids.copy()
    for cell, total, n in cells.groupBy("cell").agg(F.sum("total"), F.sum("n")).collect():
        out[cell // columns, cell % columns] = total // n
    return out


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int, id_col: str = "vec_id", vector_col: str = "vector",
                    block_columns: int = BLOCK_COLUMNS) -> tuple[DataFrame, np.ndarray]:
    """``(id, cluster, distance)`` per row of ``vectors`` after ``rounds`` moves of the centroids, and where these ended.

    ``vector_col`` holds integer arrays as long as the centroids, without nulls. Equal rows get equal results, and rows
    may share an id or have none. ``centroids`` has one row or more, unless there are no vectors.
    """
    blocks = materialize(column_blocks(vectors, id_col, vector_col, centroids.shape[1], block_columns), "vector-blocks")
    for _ in range(rounds):
        assigned = materialize(assign(blocks, centroids, block_columns), "assigned-vectors")
        centroids = moved(blocks, assigned, centroids, block_columns)
    assigned = materialize(assign(blocks, centroids, block_columns), "assigned-vectors")
    rows = blocks.where("block = 0").select("chunk", "ids").join(assigned, "chunk")
    return rows.select(F.inline(F.arrays_zip(F.col("ids").alias("id"), "cluster", "distance"))).toDF("id", "cluster", "distance"), centroids
