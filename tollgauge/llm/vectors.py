"""Near-duplicate vectors by a forest of random-projection trees.

Each tree halves the vectors again and again at the median of their product
with a random direction.  Vectors close to a cut go to both sides.  Close
vectors share a leaf in most trees, so that only the members of a leaf are
compared, by their exact cosine.

A cut through a large group of near copies would part many of them.  Such
groups are therefore found first.  The vectors around a group's centre stay
out of the trees and are compared, once, with everything that can be close to
them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.llm.components import connected_components, stored
from tollgauge.llm.groups import cells, whole_cells

TREES = 10
LEAF = 200  # vectors that a leaf should hold
SPILL = 0.5  # width of the overlap at a cut to either side, in standard deviations of what parts two vectors at the least cosine
SAMPLE = 20_000  # vectors that the cuts are fitted on, about
BLOCK = 1000  # vectors of an overfull leaf that a task compares at once


@dataclass(frozen=True)
class Tree:
    """Directions, cuts and overlaps of the inner nodes, numbered as in a heap from 1."""

    directions: np.ndarray
    cuts: np.ndarray
    spills: np.ndarray

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of vectors and the leaves that they fall in, one entry for each."""
        at, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
        for _ in range(int(np.log2(len(self.cuts)))):
            side = np.einsum("ij,ij->i", vectors[at], self.directions[node]) - self.cuts[node]
            left, right = side <= self.spills[node], side > -self.spills[node]
            at, node = np.concatenate([at[left], at[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        return at, node


def grow(sample: np.ndarray, depth: int, seed: int, least: float) -> Tree:
    """A tree whose cuts halve the sample; directions are drawn at random.

    The overlap at a cut follows from how far two vectors at a cosine of least
    lie apart.  Where most of a node's vectors would go to both sides, all stay
    on one.
    """
    draw = np.random.default_rng(seed)
    directions = draw.normal(size=(1 << depth, sample.shape[1])).astype(np.float32)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    cuts, spills = np.zeros(1 << depth), np.zeros(1 << depth)
    spill = SPILL * np.sqrt(max(2 - 2 * least, 0) / sample.shape[1])
    members = {1: sample}
    for node in range(1, 1 << depth):
        mine = members.pop(node)
        side = mine @ directions[node]
        if len(side):
            cuts[node], spills[node] = np.median(side), spill
            if (np.abs(side - cuts[node]) <= spill).mean() > 0.5:
                cuts[node] = np.inf
        members[2 * node], members[2 * node + 1] = mine[side <= cuts[node]], mine[side > cuts[node]]
    return Tree(directions, cuts.astype(np.float32), spills.astype(np.float32))


def centres(sample: np.ndarray, least: float, size: int) -> np.ndarray:
    """Centres of the groups with size or more of the sample's vectors at a cosine of least or more to the centre."""
    # members of a group lie farther from each other than from its centre: in many dimensions, the root of two as far
    near, found = 2 * least - 1, []
    counts = np.concatenate([(sample[i : i + 500] @ sample.T >= near).sum(axis=1) for i in range(0, len(sample), 500)])
    free = np.ones(len(sample), bool)
    for seed in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts >= size)]:
        if free[seed]:
            around = free & (sample @ sample[seed] >= near)
            free[seed] = False
            centre = sample[around].sum(axis=0)
            centre /= np.linalg.norm(centre) or 1
            core = free & (sample @ centre >= least)
            if np.count_nonzero(core) >= size:
                found.append(centre)
                free &= ~core
    return np.array(found, np.float32).reshape(-1, sample.shape[1])


@dataclass(frozen=True)
class Places:
    """Where vectors of one length are compared.

    Groups around the centres in hubs have numbers below 0, leaves of trees count
    from 0; other lengths have used up groups_before and leaves_before of them.
    """

    hubs: np.ndarray
    trees: list[Tree]
    depth: int
    reach: float
    least: float
    groups_before: int
    leaves_before: int

    def place(self, units: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        """The group whose centre is close to each vector, or else 0, and the groups and leaves that the vector is compared in."""
        home, found = np.zeros(len(units), np.int32), [[] for _ in units]
        if len(self.hubs):
            cosines = units @ self.hubs.T
            home = np.where(cosines.max(axis=1) >= self.least, -1 - self.groups_before - cosines.argmax(axis=1), 0).astype(np.int32)
            for at, hub in zip(*np.nonzero(cosines >= self.reach)):
                found[at].append(-1 - self.groups_before - int(hub))
        free = np.flatnonzero(home == 0)
        for i, tree in enumerate(self.trees):
            for at, node in zip(*tree.leaves(units[free])):
                found[free[at]].append(self.leaves_before + (i << self.depth) + int(node) - (1 << self.depth))
        return home, found


def plant(sample: np.ndarray, count: int, least: float, trees: int, leaf: int, groups_before: int, leaves_before: int) -> Places:
    """Groups and trees for count vectors, fitted on a sample of them; without a sample, all are compared in one leaf."""
    hubs = centres(sample, least, max(8, int(leaf * len(sample) / count))) if len(sample) else sample
    others = sample[(sample @ hubs.T).max(axis=1, initial=-1) < least]
    depth = max(0, int(np.ceil(np.log2(max(count * len(others) / max(len(sample), 1), 1) / leaf))))
    depth = min(depth, int(np.log2(max(len(others), 8) / 8)))
    forest = [grow(others, depth, seed, least) for seed in range(trees if depth else 1)]
    # what is linked to a vector around a centre is at most twice the angle of a link away from the centre
    reach = 2 * least**2 - 1 - 1e-4 if least > 0 else -2.0
    return Places(hubs, forest, depth, reach, least, groups_before, leaves_before)


def _units(vectors: pd.Series) -> np.ndarray:
    found = np.stack([np.asarray(v, np.float64) for v in vectors])
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def compare(frame: pd.DataFrame, least: float) -> pd.DataFrame:
    """What one cell shows: n, the links of each vector that no other cell counts, and pairs (node, other) that connect what is linked."""
    units = _units(frame["vector"])
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    nodes = frame["node"].to_numpy()
    if not linked.any():
        return pd.DataFrame({"node": [], "other": [], "n": []})

    # a vector with a home counts its links there, and so do vectors without one their links to it; other pairs count
    # in the first leaf that both are in; each time in the cell of their two blocks
    leaf, cell, block = frame["leaf"].iloc[0], frame["cell"].iloc[0], frame["block"].to_numpy()
    earlier = [[x for x in leaves if x < leaf] for leaves in frame["leaves"]]
    names = {x: i for i, x in enumerate(sorted({x for leaves in earlier for x in leaves}))}
    member = np.zeros((len(frame), len(names)), np.float32)
    for i, leaves in enumerate(earlier):
        member[i, [names[x] for x in leaves]] = 1
    home = frame["home"].to_numpy()
    place = np.where(home[:, None] != 0, home[:, None], home[None, :])
    counted = linked & np.where(place != 0, place == leaf, member @ member.T == 0)
    if cell >> 31 != cell & ((1 << 31) - 1):
        counted &= block[:, None] != block[None, :]
    links = counted @ frame["copies"].to_numpy(np.int64)

    pairs, unseen = [], linked.any(axis=1)
    while unseen.any():
        reached = [int(unseen.argmax())]
        unseen[reached[0]] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(linked[at] & unseen)
            unseen[new] = False
            pairs += [(nodes[at], nodes[i], 0) for i in new]
            reached.extend(new.tolist())
    counts = pd.DataFrame({"node": nodes[links > 0], "other": nodes[links > 0], "n": links[links > 0]})
    return pd.concat([counts, pd.DataFrame(pairs, columns=["node", "other", "n"])], ignore_index=True)


def near_duplicates(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least: float = 0.95, trees: int = TREES, leaf: int = LEAF, sample: int = SAMPLE) -> DataFrame:
    """(id, n_links, component_id, kept) of every row.

    n_links counts the other rows at a cosine of least or more, component_id is
    the smallest id that can be reached over such links, and kept tells whether
    that is the row's own.  Vectors that are null, empty or zero, or that hold
    a null or a number that isn't finite, link with nothing.  Vectors of different
    lengths don't link, and each length has trees of its own.  Rows with the same
    vector link with each other.  Other columns are ignored.

    Centres of large groups and trees are fitted on about sample different
    vectors, and every row is held against them.  Links of the vectors around a
    centre are all found; of the others, a few can be missed.  A leaf or group
    that holds more than expected is compared in blocks.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = table.select(F.col(id_column).alias("id"), F.when(usable, F.col(vector_column)).alias("vector")).withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = stored(rows.where("vector is not null").groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("first")))

    sizes = {row["size"]: row["count"] for row in distinct.groupBy(F.size("vector").alias("size")).count().collect()}
    part = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < min(1.0, sample / max(sum(sizes.values()), 1)) * (1 << 30)
    drawn = distinct.where(part).select("vector").toPandas()["vector"]
    places, groups_before, leaves_before = {}, 0, 0
    for size, count in sorted(sizes.items()):
        mine = drawn[drawn.map(len) == size]
        units = _units(mine).astype(np.float32) if len(mine) else np.empty((0, size), np.float32)
        places[size] = plant(units, count, least, trees, leaf, groups_before, leaves_before)
        groups_before, leaves_before = groups_before + len(places[size].hubs), leaves_before + (len(places[size].trees) << places[size].depth)

    @F.pandas_udf("home int, leaves array<int>")
    def leaves(vectors: pd.Series) -> pd.DataFrame:
        home, found = np.zeros(len(vectors), np.int32), np.empty(len(vectors), object)
        lengths = vectors.map(len).to_numpy()
        for size in np.unique(lengths):
            at = np.flatnonzero(lengths == size)
            home[at], numbers = places[size].place(_units(vectors.iloc[at]).astype(np.float32))
            for i, mine in zip(at, numbers):
                found[i] = mine
        return pd.DataFrame({"home": home, "leaves": pd.Series(found, dtype=object)})

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, begins in whole_cells(frames, "leaf"):
            for begin, end in zip(begins, [*begins[1:], len(frame)]):
                yield compare(frame.iloc[begin:end], least)

    placed = distinct.select("node", "vector", "copies", leaves("vector").alias("placed")).select("node", "vector", "copies", "placed.*")
    members = cells(placed.withColumn("leaf", F.explode("leaves")), "leaf", "node", BLOCK)
    found = stored(members.mapInPandas(compared, "node long, other long, n long"))

    linked = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    groups = distinct.select("node", "copies", "first").join(linked, "node", "left").join(counts, "node", "left")
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("smallest"))
    known = groups.join(smallest, "component").select("node", "smallest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = stored(known)  # so that the join deals both sides anew and can split the rows of a very common vector
    result = rows.select("id", "node").join(known, "node", "left")
    component = F.coalesce("smallest", "id")
    return result.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
