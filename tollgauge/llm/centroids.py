"""Clusters of vectors around centroids, found through a vector approximation file (VA-file).

Each vector is stored twice: whole, and as one cell of a few bits for each
dimension.  For each centroid, a lookup table tells how near to it and how far
from it a vector in a given cell can lie.  Added up over the dimensions, that
gives an interval for each distance.  Where one interval ends before all others
begin, the nearest centroid is known from the cells; only for the other vectors
are the whole components looked at.

A centroid moves by the vectors that enter or leave its cluster, so a round
looks at whole vectors only where a cluster changes or intervals overlap.
Spark reads both columns in each round; what the cells spare is the work on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tollgauge.llm.components import stored
from tollgauge.sources.warehouse import settled

BITS = 6  # of a cell, for each dimension
LARGEST = 1 << 27  # components are held within it, so that squared distances fit into a long


@dataclass(frozen=True)
class Grid:
    """Cells of equal width in each dimension: low is where the first one begins."""

    low: np.ndarray
    width: np.ndarray

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.low) // self.width).astype(np.uint8)

    def tables(self, centroids: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest squared distance to each centroid, by dimension and cell."""
        first = self.low[:, None] + np.arange(1 << bits) * self.width[:, None]
        last = first + self.width[:, None] - 1
        below, above = first[:, :, None] - centroids.T[:, None, :], centroids.T[:, None, :] - last[:, :, None]
        least = np.maximum(np.maximum(below, above), 0)
        most = np.maximum(np.abs(below), np.abs(above))
        return least**2, most**2


class Nearest:
    """The nearest of some centroids, from cells where they suffice and from whole vectors elsewhere."""

    def __init__(self, grid: Grid, centroids: np.ndarray, bits: int):
        self.centroids, (self.least, self.most) = centroids, grid.tables(centroids, bits)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([((vectors - centroid) ** 2).sum(axis=1) for centroid in self.centroids], axis=1)

    def __call__(self, cells: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid; of equally near ones, the smallest."""
        least, most = (sum(table[cells[:, i]] for i, table in enumerate(tables)) for tables in (self.least, self.most))
        possible = least <= most.min(axis=1, keepdims=True)
        nearest = possible.argmax(axis=1)
        open_ = np.flatnonzero(possible.sum(axis=1) > 1)
        nearest[open_] = self.distances(vectors[open_].astype(np.int64)).argmin(axis=1)
        return nearest


def _matrix(batch: pa.RecordBatch, name: str, size: int) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _totals(parts: dict[tuple[int, int], int]) -> pa.RecordBatch:
    names = ["cluster", "part", "value"]
    rows = [(cluster, part, int(value)) for (cluster, part), value in parts.items()]
    return pa.record_batch([pa.array([row[i] for row in rows], t) for i, t in enumerate([pa.int32(), pa.int32(), pa.int64()])], names)


def _added(vectors: DataFrame, sums: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> dict[tuple[int, int], int]:
    """What sums gives for each partition, added up; its size depends on the centroids and dimensions only."""
    parts = vectors.mapInArrow(sums, "cluster int, part int, value long")
    total = parts.groupBy("cluster", "part").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    return {(row["cluster"], row["part"]): int(row["value"]) for row in total.collect()}


def _grid(vectors: DataFrame, size: int, bits: int) -> Grid:
    """Cells that cover all components of each dimension."""

    def extremes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _matrix(batch, "vector", size)
                yield pa.record_batch([pa.array(range(size), pa.int32()), pa.array(found.min(axis=0), pa.int64()), pa.array(found.max(axis=0), pa.int64())], ["part", "low", "high"])

    found = vectors.select("vector").mapInArrow(extremes, "part int, low long, high long")
    rows = found.groupBy("part").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("part").collect()
    low, high = (np.array([row[name] for row in rows], np.int64) for name in ("low", "high"))
    return Grid(low, (high - low >> bits) + 1)


def cluster(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", size: int = 64, scale: int = 1024, clusters: int = 8, rounds: int = 10, seed: int = 3, bits: int = BITS) -> tuple[DataFrame, DataFrame]:
    """Lloyd's clusters in whole numbers: (id, cluster, distance) of each vector, and (cluster, centroid, inertia).

    Vectors of exactly size components, none null or infinite or not a number,
    take part, with each component x as floor(scale * x), held within LARGEST.
    All others are left out.  The first centroids are the vectors with the
    smallest SHA-256 of "seed:id"; vectors with a null id come last, and equal
    ids are ordered by their vectors.  Repeated rows count as often as they
    stand there.  With fewer vectors than clusters there are fewer centroids,
    and an empty table has no clusters.

    Each round assigns every vector to its nearest centroid by squared
    distance, the smaller number winning a tie, and moves each centroid to the
    rounded-down mean of its vectors; one without vectors stays.  distance is
    the squared distance to the last centroid, inertia its sum over a cluster.
    The lookup tables have size * 2**bits * clusters entries and are sent to
    each task.
    """
    components = F.col(vector_column).cast("array<double>")
    whole = (F.size(components) == size) & F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(components, lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    vectors = settled(table.where(F.coalesce(whole, F.lit(False))).select(F.col(id_column).alias("id"), scaled.alias("vector")), "scaled_vectors")

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = np.array([row["vector"] for row in vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()], np.int64).reshape(-1, size)
    known = StructType([vectors.schema["id"], StructField("cluster", IntegerType()), StructField("distance", LongType())])
    if not len(centroids):
        none = table.sparkSession.createDataFrame([], known).withColumnRenamed("id", id_column)
        return none, table.sparkSession.createDataFrame([], "cluster int, centroid array<long>, inertia long")

    grid = _grid(vectors, size, bits)

    def approximated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = grid.cells(_matrix(batch, "vector", size))
            yield pa.record_batch([*batch.columns, pa.array([row.tobytes() for row in cells], pa.binary())], ["id", "vector", "cells"])

    vectors = settled(vectors.mapInArrow(approximated, StructType([*vectors.schema.fields, StructField("cells", BinaryType())])), "approximated_vectors")

    def placed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(-1, size), _matrix(batch, "vector", size)

    def moves(before: Nearest | None, now: Nearest) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """For each cluster the sums of the vectors that enter it less those that leave it, and their number as the last part."""

        def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            change = np.zeros((len(now.centroids), size + 1), np.int64)
            for batch in batches:
                cells, whole = placed(batch)
                new = now(cells, whole)
                old = before(cells, whole) if before else np.full(len(new), -1)
                moved = np.flatnonzero(new != old)
                entries = np.c_[whole[moved].astype(np.int64), np.ones(len(moved), np.int64)]
                np.add.at(change, new[moved], entries)
                if before:
                    np.subtract.at(change, old[moved], entries)
            yield _totals({(int(c), int(p)): change[c, p] for c, p in zip(*np.nonzero(change))})

        return found

    before, sums = None, np.zeros((len(centroids), size + 1), object)
    for _ in range(rounds):
        now = Nearest(grid, centroids, bits)
        change = _added(vectors.select("cells", "vector"), moves(before, now))
        if not change:
            break  # no vector moved, so no centroid will
        for place, value in change.items():
            sums[place] += value
        centroids = np.array([[total // row[-1] for total in row[:-1]] if row[-1] else old for row, old in zip(sums.tolist(), centroids.tolist())], np.int64)
        before = now

    last = Nearest(grid, centroids, bits)

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, whole = placed(batch)
            nearest = last(cells, whole)
            distance = ((whole - last.centroids[nearest]) ** 2).sum(axis=1)
            yield pa.record_batch([batch.column("id"), pa.array(nearest, pa.int32()), pa.array(distance, pa.int64())], ["id", "cluster", "distance"])

    members = stored(vectors.mapInArrow(assigned, known))
    inertia = {row["cluster"]: int(row["inertia"]) for row in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    centres = table.sparkSession.createDataFrame([(i, c, inertia.get(i, 0)) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>, inertia long")
    return members.withColumnRenamed("id", id_column), centres
