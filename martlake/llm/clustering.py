"""Exact k-means over integer vectors, with a vector-approximation file.

Each vector is stored twice: whole, and as cells of a few bits per dimension.
In a round, lookup tables state for every cell and centroid what the dimension
adds to their product at least and at most.  With the vector's own length, which
is stored too, the sums give an interval that holds its squared distance to each
centroid.  Most centroids lie farther than another surely does; the whole vector
is taken up only to compare those whose intervals overlap.  The result is that
of a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.joins import broadcast_if_small
from martlake.session import staged

#: Bits of a cell. With fewer, more intervals overlap; with more, the tables grow.
CELL_BITS = 6
#: Components are clipped here, so that every squared distance fits 64 bits.
LARGEST = 1 << 26
#: Vectors handled at a time.
BLOCK = 2048


@dataclass(frozen=True)
class Grid:
    """Equal cells between the smallest and the largest value of each dimension."""

    low: np.ndarray
    width: np.ndarray
    bits: int = CELL_BITS

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        """The cells of each vector, ``bits`` for each dimension, as rows of bytes."""
        cells = ((vectors - self.low) // self.width).astype(np.uint8)
        bits = np.unpackbits(cells[:, :, None], axis=2)[:, :, 8 - self.bits:]
        return np.packbits(bits.reshape(len(cells), -1), axis=1)

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(packed, axis=1, count=len(self.low) * self.bits).reshape(len(packed), -1, self.bits)
        return np.packbits(bits, axis=2)[:, :, 0] >> (8 - self.bits)

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By dimension, cell and centroid: the least and the greatest product of their components."""
        first = self.low[:, None] + np.arange(1 << self.bits) * self.width[:, None]
        ends = np.stack([first, first + self.width[:, None] - 1])[..., None] * centroids.T[:, None, :]
        return ends.min(0), ends.max(0)


def nearest(packed: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, centroids: np.ndarray, grid: Grid,
            tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (of equal ones the first), its squared distance, and how many pairs were compared."""
    cells = grid.unpack(packed)
    least, most = (np.zeros((len(cells), len(centroids)), np.int64) for _ in range(2))
    for d in range(cells.shape[1]):
        least += tables[0][d][cells[:, d]]
        most += tables[1][d][cells[:, d]]
    own = (centroids ** 2).sum(1)
    # Squared distance, less the vector's squared length: |c|^2 - 2 v.c
    row, centroid = np.nonzero(own - 2 * most <= (own - 2 * least).min(1)[:, None])
    exact = own[centroid] - 2 * np.einsum("ij,ij->i", vectors[row], centroids[centroid])
    order = np.lexsort((centroid, exact, row))
    first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    return centroid[first], exact[first] + lengths, len(row)


def _matrix(column: pa.Array, kind: str, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), size)


def whole_vectors(rows: DataFrame, column: str, size: int, scale: int) -> DataFrame:
    """``vec_id, vector, length``: the integer parts of scaled components, as packed 32-bit integers.

    Vectors that are null, of another size, or hold a null or a value that is not finite are left out.
    """
    x = F.col(column)
    sound = (F.size(x) == size) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = np.asarray(b.column("x").flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, size)
            v = np.clip(np.floor(scale * values), -LARGEST, LARGEST).astype("<i4")
            length = (v.astype(np.int64) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [b.column("vec_id"), pa.array([r.tobytes() for r in v], pa.binary()), pa.array(length)],
                ["vec_id", "vector", "length"])

    return rows.where(x.isNotNull() & sound).select(F.col("vec_id").cast("bigint"), x.cast("array<double>").alias("x")) \
        .mapInArrow(run, "vec_id bigint, vector binary, length bigint")


def _grid(vectors: DataFrame, size: int, bits: int) -> Grid:
    """The range of each dimension over all vectors; each task returns one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full(size, LARGEST), np.full(size, -LARGEST)
        for b in batches:
            if b.num_rows:
                v = _matrix(b.column("vector"), "<i4", size)
                low, high = np.minimum(low, v.min(0)), np.maximum(high, v.max(0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(low), pa.array(high)], ["d", "low", "high"])

    found = vectors.select("vector").mapInArrow(run, "d bigint, low bigint, high bigint") \
        .groupBy("d").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("d").collect()
    low, high = (np.array([r[c] for r in found] or [0] * size, np.int64) for c in ("low", "high"))
    return Grid(low, np.maximum(1, -(-(high - low + 1) // (1 << bits))), bits)


def cluster_vectors(rows: DataFrame, k: int, rounds: int, column: str = "embedding", size: int = 64, scale: int = 256,
                    seed: str = "2", bits: int = CELL_BITS) -> DataFrame:
    """Assign each vector of ``vec_id, column`` to one of ``k`` clusters.

    Components are scaled and rounded down to integers.  The first centroids are
    the vectors whose seeded id has the smallest SHA-256; each round assigns all
    vectors to their nearest centroid and moves every centroid that has some to
    their mean, rounded down.  Returns ``vec_id, cluster, distance`` (squared),
    ``cluster_inertia, inertia, centroid_sha256``.  Vectors that are null, of another
    size or not finite have no row.  Repeated rows count each time; null ids are
    first centroids only if there are too few others.  With fewer vectors than
    ``k`` there are as few clusters.  Other columns are ignored.
    """
    spark = rows.sparkSession
    vectors = staged(whole_vectors(rows, column, size, scale), "vectors")
    grid = _grid(vectors, size, bits)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            packed = grid.pack(_matrix(b.column("vector"), "<i4", size)) if b.num_rows else []
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array([r.tobytes() for r in packed], pa.binary())],
                                             [*b.schema.names, "cells"])

    vectors = staged(vectors.mapInArrow(approximate, "vec_id bigint, vector binary, length bigint, cells binary"), "vectors")
    chosen = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "vector") \
        .limit(k).select("vector").collect()
    centroids = np.array([np.frombuffer(r.vector, "<i4") for r in chosen], np.int64).reshape(-1, size)
    cell_bytes = (size * bits + 7) // 8

    def assigned(batches: Iterator[pa.RecordBatch], shared) -> Iterator[tuple]:
        centroids = shared.value
        tables = grid.tables(centroids)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                b = batch.slice(at, BLOCK)
                v = _matrix(b.column("vector"), "<i4", size).astype(np.int64)
                cluster, distance, _ = nearest(_matrix(b.column("cells"), "u1", cell_bytes), v,
                                               b.column("length").to_numpy(), centroids, grid, tables)
                yield b, v, cluster, distance

    for _ in range(rounds if len(centroids) else 0):
        shared = spark.sparkContext.broadcast(centroids)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros((len(centroids), size), np.int64), np.zeros(len(centroids), np.int64)
            for _, v, cluster, _ in assigned(batches, shared):
                order = np.argsort(cluster, kind="stable")
                first = np.flatnonzero(np.diff(cluster[order], prepend=-1))
                total[cluster[order][first]] += np.add.reduceat(v[order], first)
                count += np.bincount(cluster, minlength=len(count))
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))], ["cluster", "n", "total"])

        # One row for each task and cluster; Spark adds them up, and k rows come back for each dimension.
        sums = vectors.mapInArrow(add, "cluster bigint, n bigint, total array<bigint>") \
            .select("cluster", "n", F.posexplode("total").alias("d", "x")).groupBy("cluster", "d") \
            .agg(F.sum("x").alias("x"), F.sum("n").alias("n"))
        centroids = centroids.copy()
        for r in sums.collect():
            centroids[r.cluster, r.d] = r.x // r.n
    shared = spark.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, _, cluster, distance in assigned(batches, shared):
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    found = staged(vectors.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "clusters")
    digests = [(i, sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    names = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = inertia.agg(F.sum("cluster_inertia")).first()[0]
    clusters = inertia.join(names, "cluster").withColumn("inertia", F.lit(whole).cast("bigint"))
    return found.join(broadcast_if_small(clusters), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the embeddings after five rounds."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), k=40, rounds=5)
