"""Comparison of all members of a group with each other, however large the group is.

A group of more than a set number of members is dealt into blocks, and each
pair of blocks becomes a cell of its own.  Every two members of a group thus
meet in at least one cell, while no task holds more than two blocks at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cells(members: DataFrame, group: str, member: str, block: int) -> DataFrame:
    """members of the groups with more than one, with the columns block and cell, sorted by group and cell in each partition.

    group and member name the columns of the group's key and of the member's
    identity; block is the size that blocks have on average.  A cell's upper
    and lower 31 bits name its two blocks; the cell of a block with itself has
    only that one.
    """
    counts = members.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block).cast("int")
    own = F.col("block")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.least(i, own) * F.lit(1 << 31) + F.greatest(i, own))
    dealt = members.join(counts, group).withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
    dealt = dealt.withColumn("cell", F.explode(pairs)).drop("_n")
    return dealt.repartition(group, "cell").sortWithinPartitions(group, "cell")


def whole_cells(frames: Iterable[pd.DataFrame], group: str) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The sorted rows of a partition, cut only between cells, each time with the positions where cells begin."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        begins = _begins(frame, group)
        if rest and tuple(rest[0][[group, "cell"]].iloc[0]) == tuple(frame[[group, "cell"]].iloc[0]):
            if len(begins) == 1:
                rest.append(frame)
                continue
        cut = begins[-1]
        if rest or cut:
            whole = pd.concat([*rest, frame.iloc[:cut]], ignore_index=True)
            yield whole, _begins(whole, group)
        rest = [frame.iloc[cut:]]
    if rest:
        whole = pd.concat(rest, ignore_index=True)
        yield whole, _begins(whole, group)


def _begins(frame: pd.DataFrame, group: str) -> np.ndarray:
    keys, cell = frame[group].to_numpy(), frame["cell"].to_numpy()
    return np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (cell[1:] != cell[:-1])])
