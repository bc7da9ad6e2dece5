"""Connected components of a graph that is too large for one machine, and settings that long jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.sources.warehouse import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """df computed once and kept in the shared checkpoint folder, so a lost executor loses none of it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_batches(spark: SparkSession, size: str = "4m") -> None:
    """From now on Python gets rows in batches of up to about size, so that long texts don't fill a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that links to another one; component is its smallest node.

    links has the columns a and b, of any type that Spark can order.  Links
    with a null end and links from a node to itself are ignored; direction
    and repeats don't matter.

    Two steps alternate until nothing changes.  The first ties the larger
    neighbours of each node to its smallest neighbour, the second does so with
    the smaller ones.  Every step only replaces links, so the graph never
    grows, and the number of rounds grows with the logarithm of its size.  The
    smallest neighbours are stored before they are joined: the join then deals
    both sides anew and can split the links of a node that has very many.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    now = stored(ordered.distinct())
    before = None
    while (state := _state(now)) != before:
        before = state
        now = stored(_tie_smaller(_tie_larger(now)))
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(now.select("low", "low").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _tie_larger(edges: DataFrame) -> DataFrame:
    ends = F.expr("array(struct(high as node, low as other), struct(low as node, high as other))")
    both = edges.select(F.inline(ends))
    smallest = stored(both.groupBy("node").agg(F.min("other").alias("least")))
    tied = both.where("other > node").join(smallest, "node")
    return tied.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()


def _tie_smaller(edges: DataFrame) -> DataFrame:
    smallest = stored(edges.groupBy("high").agg(F.min("low").alias("least")))
    tied = edges.join(smallest, "high").select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"), F.col("least").alias("low"))
    return tied.distinct()
