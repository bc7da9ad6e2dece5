"""What each collection of the catalog would have given: its own files, and their traffic by month.

Collections often choose the same files, and most files are chosen again and
again.  So each line is parsed once, each file is consolidated by itself, and
only these volumes are put together for every different choice of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.columns import SILVER_KEY, date_key
from tollgauge.operators.bronze import header_free_rows
from tollgauge.operators.silver import standardize, valid_volume
from tollgauge.sources.catalog import chosen_files, flatten_resources
from tollgauge.sources.landing import loadable


def collections(catalog: DataFrame) -> DataFrame:
    """(snapshot_id, collected_at, seq): the collections, numbered in the order in which they were made."""
    order = Window.orderBy("collected_at", "snapshot_id")
    return catalog.select("snapshot_id", F.col("collected_at").cast("timestamp_ntz").alias("collected_at")).withColumn("seq", F.row_number().over(order))


def files_by_collection(catalog: DataFrame, landed: DataFrame, lines: DataFrame) -> DataFrame:
    """(snapshot_id, seq, ano, file_name): the files that each collection chose, if they had landed by then and can be loaded."""
    chosen = chosen_files(flatten_resources(catalog), "snapshot_id").select("snapshot_id", "ano", F.col("arquivo_origem").alias("file_name"))
    arrivals = landed.groupBy("file_name").agg(F.min(F.col("landed_at").cast("timestamp_ntz")).alias("landed_at"))
    there = chosen.join(collections(catalog), "snapshot_id").join(arrivals, "file_name").where("landed_at <= collected_at")
    return loadable(lines, there).select("snapshot_id", "seq", "ano", "file_name")


def file_volumes(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The Silver rows of each file by itself, with the file as arquivo_origem; files has file_name and ano."""
    named = files.groupBy("file_name").agg(F.min("ano").alias("ano")).withColumn("arquivo_original", F.lit(None).cast("string"))
    typed = standardize(header_free_rows(lines, named), keep=["arquivo_origem"])
    best = typed.groupBy("arquivo_origem", *SILVER_KEY).agg(F.max(valid_volume()).alias("volume_total"))
    return best.where(F.col("volume_total").isNotNull())


def monthly_history(files: DataFrame, volumes: DataFrame) -> DataFrame:
    """Per collection and month: Silver rows, their volume, and the volume that the collection before it gave.

    files is what files_by_collection returns and volumes what file_volumes
    does.  volume_anterior is null for the first collection, and where the one
    before has no rows of the month.
    """
    choices = files.groupBy("snapshot_id", "seq").agg(F.sort_array(F.collect_set("file_name")).alias("files"))
    # collections with the same files share the run of the first of them
    runs = choices.withColumn("run", F.min("seq").over(Window.partitionBy("files")))
    members = runs.where("run = seq").select("run", F.explode("files").alias("arquivo_origem"))
    silver = volumes.join(members, "arquivo_origem").groupBy("run", *SILVER_KEY).agg(F.max("volume_total").alias("volume_total"))
    months = silver.groupBy("run", "mes_ano").agg(F.count("*").alias("chaves"), F.sum("volume_total").cast("decimal(38,2)").alias("volume_total"))

    found = runs.select("snapshot_id", "seq", "run").join(months, "run")
    before = Window.partitionBy("mes_ano").orderBy("seq")
    previous = F.when(F.lag("seq").over(before) == F.col("seq") - 1, F.lag("volume_total").over(before))
    return found.select("snapshot_id", date_key(F.col("mes_ano")).alias("id_tempo"), "chaves", "volume_total", previous.alias("volume_anterior"))
