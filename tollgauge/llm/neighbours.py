"""Nearest neighbours by counting collisions in sorted projections.

Every vector is projected on a few dozen random directions, and each direction
keeps its projections as a sorted array.  Around a query's own projection a
window is opened in each array; its width stands for a distance.  Vectors that
lie in enough of the windows are held against the query exactly.  The windows
widen step by step, which acts like hashing anew with larger buckets, until
enough vectors are found within the distance that they stand for.

The vectors are dealt into blocks, each with arrays of its own.  Queries pass by
every block one after the other, so a task never holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.llm.components import stored

DIRECTIONS = 32
COLLISIONS = 22  # windows that a vector must lie in
REACH = 1.5  # half a window's width, in the distance that it stands for; a vector at that distance lies in it with a chance of 0.87
WIDEN = 1.15  # factor between two distances, once a vector has been found
BLOCK = 16_000_000  # components of the vectors in a block, on average


class Block:
    """The vectors of one length in a block, with their sorted projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        draw = np.random.default_rng(vectors.shape[1])
        self.directions = draw.normal(size=(vectors.shape[1], DIRECTIONS))
        projected = vectors @ self.directions
        self.order = projected.argsort(axis=0, kind="stable").T.astype(np.int32)
        self.sorted = np.ascontiguousarray(np.take_along_axis(projected, self.order.T, axis=0).T)

    def nearest(self, query: np.ndarray, own: object, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of the k nearest vectors found whose id isn't own; equally far ones by id."""
        total = len(self.ids)
        at = query @ self.directions
        begin = np.array([row.searchsorted(x) for row, x in zip(self.sorted, at)])
        end, lines = begin.copy(), np.arange(DIRECTIONS)
        # the first windows hold about k vectors in half of the arrays
        sides = [np.abs(self.sorted[lines, np.clip(begin + step, 0, total - 1)] - at) for step in (-k, k)]
        radius = max(np.median(np.minimum(*sides)) / REACH, 1e-12 * (1 + np.abs(at).max()))

        counts, found = np.zeros(total, np.int64), np.zeros(total, bool)
        places, distances = np.empty(0, np.int64), np.empty(0)
        while True:
            entered = []
            for i, (row, order, x) in enumerate(zip(self.sorted, self.order, at)):
                low, high = row.searchsorted((x - REACH * radius, x + REACH * radius))
                entered += [order[low : begin[i]], order[end[i] : high]]
                begin[i], end[i] = min(low, begin[i]), max(high, end[i])
            counts += np.bincount(np.concatenate(entered), minlength=total)
            all_seen = (begin == 0).all() and (end == total).all()
            new = np.flatnonzero((counts >= COLLISIONS) & ~found)
            found[new] = True
            new = new[self.ids[new] != own]
            apart = self.vectors[new] - query
            places = np.concatenate([places, new])
            distances = np.concatenate([distances, np.sqrt(np.einsum("ij,ij->i", apart, apart))])
            if all_seen or np.count_nonzero(distances <= radius) >= k:
                break
            radius *= WIDEN if len(places) else 2
        if len(places) > k:
            close = distances <= np.partition(distances, k - 1)[k - 1]
            places, distances = places[close], distances[close]
        first = np.lexsort((self.ids[places], distances))[:k]
        return places[first], distances[first]


def _searched(frames: Iterable[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The nearest vectors of each query in each block; rows come by block, its vectors before the queries."""
    at, waiting, blocks = None, [], {}
    for frame in frames:
        for block, rows in frame.groupby("block", sort=False):
            if block != at:
                at, waiting, blocks = block, [], {}
            new = rows[~rows["query"]]
            if len(new):
                waiting.append(new)
            if waiting and rows["query"].any():
                members = pd.concat(waiting, ignore_index=True)
                for length, same in members.groupby(members["vector"].map(len)):
                    blocks[length] = Block(same["id"].to_numpy(), np.stack(same["vector"].to_list()).astype(np.float64))
                waiting = []
            found = []
            for own, vector in rows.loc[rows["query"], ["id", "vector"]].itertuples(index=False):
                if len(vector) in blocks:
                    others = blocks[len(vector)]
                    places, distances = others.nearest(np.asarray(vector, np.float64), own, k)
                    found.append(pd.DataFrame({"query_id": own, "id": others.ids[places], "score": distances}))
            if found:
                yield pd.concat(found, ignore_index=True)


def nearest(table: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for each query its k nearest rows of table by Euclidean distance, from rank 1.

    queries has the same two columns as table; rows of table with the query's
    own id aren't among its neighbours.  Equally far ones are ranked by id.
    A query with fewer than k rows to choose from gets them all.  Rows without
    an id take no part, nor do vectors that are null, empty or zero or that hold
    a null or a number that isn't finite.  Only vectors of equal length are
    compared.  Rows that repeat an id and its vector count once; a query whose
    id has several vectors is searched by the smallest.  An empty table or no
    queries give no rows.

    The search can miss a neighbour: one at the distance reached lies in enough
    windows with a chance of over 0.99.  Each distance that is returned is exact.
    Every query is sent to every block of about BLOCK components.
    """
    ids = table.schema[id_column].dataType.simpleString()

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_column)
        whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
        return rows.where(F.col(id_column).isNotNull() & F.coalesce(whole, F.lit(False))).select(F.col(id_column).alias("id"), vector.alias("vector"))

    vectors = stored(usable(table).distinct())
    size = vectors.agg(F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()[0]
    blocks = max(table.sparkSession.sparkContext.defaultParallelism, -(-size // BLOCK))
    dealt = vectors.select(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("query"), "id", "vector")
    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("query"), "id", "vector")
    rows = dealt.union(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "query")

    found = rows.mapInPandas(lambda frames: _searched(frames, k), f"query_id {ids}, id {ids}, score double")
    best = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_column), "score")
