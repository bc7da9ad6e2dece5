"""Small tables beside large ones: the file of each year, totals of all rows, and ranks among all rows."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.columns import ratio

RANGES = 64  # parts that ranks are counted in


def per_year(df: DataFrame) -> DataFrame:
    """df, which has one row per year, resolved once into memory.

    The file selection covers the years 2016 to 2099, so such a table has at
    most 84 rows however much traffic there is.  Resolving it once spares every
    plan that reads it from selecting and checking the files again, and it can
    be broadcast.
    """
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def with_shares(df: DataFrame, shares: dict[str, str]) -> DataFrame:
    """df with each column of shares as the part that the column named there has in its sum over all rows.

    The sums are one row, which is broadcast, so the rows stay where they are.
    """
    sums = df.agg(*[F.sum(value).alias(f"_{name}") for name, value in shares.items()])
    parts = {name: ratio(F.col(value), F.col(f"_{name}")) for name, value in shares.items()}
    return df.join(F.broadcast(sums)).select(*df.columns, *[part.alias(name) for name, part in parts.items()])


def with_rank(df: DataFrame, name: str, value: str) -> DataFrame:
    """df with the column name as each row's rank by value, the largest first, equal ones alike and nulls last.

    The different values are cut into ranges at their quantiles.  A value's rank
    follows from the rows in the ranges above its own and those above it in its
    range, so that no task handles all rows.  df is read several times.
    """
    values = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("_value")).agg(F.count("*").alias("_rows"))
    cuts = values.agg(F.percentile_approx("_value", [i / RANGES for i in range(1, RANGES)])).first()[0] or []
    above = [F.when(F.col("_value") < F.lit(cut), 1).otherwise(0) for cut in sorted(set(cuts))]
    ranged = values.withColumn("_range", sum(above, F.lit(0)))
    rows = {row["_range"]: row["n"] for row in ranged.groupBy("_range").agg(F.sum("_rows").alias("n")).collect()}
    before = list(accumulate((rows.get(i, 0) for i in range(len(above) + 1)), initial=0))

    larger = Window.partitionBy("_range").orderBy(F.desc("_value")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.element_at(F.array(*map(F.lit, before)), F.col("_range") + 1)
    ranks = ranged.select("_value", (start + F.coalesce(F.sum("_rows").over(larger), F.lit(0)) + 1).alias("_rank"))
    ranked = df.join(ranks, F.col(value) == F.col("_value"), "left")
    return ranked.select(*df.columns, F.coalesce("_rank", F.lit(before[-1] + 1)).cast("int").alias(name))
