"""Training shards of nearly equal size by sampled splitters.

Records get a place on a line: mainly the hash of their text, so that equal
texts are neighbours, and below that the hash of their id, so that a text with
very many copies can still be cut.  Keys drawn with a chance in proportion to
their size give quantiles of the bytes; these split the line into ranges.
Ranges that turn out overfull are sampled and split again.  The exact totals of
the ranges then tell each record how many bytes lie before it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.llm.components import stored

DRAWS = 40  # keys drawn for each range
OVERFULL = 2.0  # times the mean range
FEW = 10_000  # records that one task sorts in no time


def _range_of(cuts: np.ndarray) -> Column:
    """How many of the sorted cuts are no larger than the column place, by binary search."""
    table = F.split(F.lit(",".join(map(str, cuts.tolist()))), ",").cast("array<long>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))]).cast("array<int>")
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= F.col("place"), at + step).otherwise(at))


def _drawn(records: DataFrame, target: float) -> np.ndarray:
    """Places of records at quantiles of the bytes, about target apart, from keys drawn in proportion to their size."""
    chance = F.pmod(F.xxhash64("place", F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    drawn = records.where(chance < F.col("size") * (DRAWS / target)).select("place").toPandas()["place"]
    return np.sort(drawn.to_numpy(np.int64))[DRAWS::DRAWS]


def splitters(records: DataFrame, ranges: int) -> tuple[np.ndarray, pd.DataFrame]:
    """Places that cut records (place, size) into about ranges parts of like size, and each part's rows and bytes.

    The drawn keys go to the driver: about DRAWS longs a range.  A part of few
    records is left as it is even if they are large.
    """
    target = max((records.agg(F.sum("size")).first()[0] or 0) / ranges, 1)
    cuts = np.unique(_drawn(records, target))
    while True:
        parts = records.groupBy(_range_of(cuts).alias("range")).agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"), F.min("place").alias("low"), F.max("place").alias("high"))
        parts = parts.toPandas().sort_values("range", ignore_index=True)
        overfull = parts[(parts["bytes"] > OVERFULL * target) & (parts["rows"] > FEW) & (parts["low"] < parts["high"])]
        if overfull.empty:
            return cuts, parts
        halves = overfull["low"] + (overfull["high"] - overfull["low"]) // 2 + 1
        inside = _drawn(records.where(_range_of(cuts).isin(overfull["range"].tolist())), target)
        cuts = np.unique(np.concatenate([cuts, inside, halves.to_numpy(np.int64)]))


def balanced_shards(documents: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text", overhead: int = 8, rows_per_range: int = 1_000_000) -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every row: shards whose bytes differ by about one record at most.

    size is the text's UTF-8 bytes plus overhead; a null text has none and the
    checksum 0.  Shards run from 0, and slot counts a shard's records from 0
    without gaps.  Copies of a text are neighbours, in one shard unless a shard
    ends among them.  Null ids and repeated rows are placed like any others;
    an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    place = F.xxhash64(text).bitwiseAND(F.lit(~0xFFFFFF)).bitwiseOR(F.xxhash64(id_column).bitwiseAND(F.lit(0xFFFFFF)))
    size = (F.octet_length(text) + overhead).cast("long").alias("size")
    records = stored(documents.select(F.col(id_column).alias("id"), size, F.crc32(text.cast("binary")).alias("text_crc32"), place.alias("place")))
    ranges = max(8 * shards, records.count() // rows_per_range)
    cuts, parts = splitters(records, ranges)
    if parts.empty:
        return records.select(F.col("id").alias(id_column), "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))

    before = parts.assign(rows_before=parts["rows"].cumsum() - parts["rows"], bytes_before=parts["bytes"].cumsum() - parts["bytes"])
    before = documents.sparkSession.createDataFrame(before[["range", "rows_before", "bytes_before"]])
    in_range = Window.partitionBy("range").orderBy("place", "id", "size", "text_crc32")
    so_far = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = records.withColumn("range", _range_of(cuts)).withColumns({"row": F.row_number().over(in_range), "end": F.sum("size").over(so_far)})
    middle = F.col("bytes_before") + F.col("end") - F.col("size") / 2
    shard = F.least(F.floor(middle * shards / int(parts["bytes"].sum())), F.lit(shards - 1)).cast("int")
    placed = stored(ordered.join(F.broadcast(before), "range").select("id", "size", "text_crc32", shard.alias("shard"), (F.col("rows_before") + F.col("row")).alias("row")))
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
