"""Bronze and Silver that follow the portal when it replaces, adds or withdraws files.

What each file delivered is kept by load: its distinct rows, and its largest
volume for each Silver key.  When the choice of files changes, only the new
files' lines are parsed, and only rows and keys that a changed file holds are
worked out anew, from the loads that remain.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.functions.columns import RAW_FIELDS, SILVER_KEY
from tollgauge.operators import bronze as bronze_ops
from tollgauge.operators import silver as silver_ops
from tollgauge.plans.layers import TrafficSources
from tollgauge.sources.landing import data_lines, parse_lines
from tollgauge.sources.warehouse import read_back, table_exists, table_path, write_table

FILE = "ano int, file_name string, arquivo_original string, landed_at timestamp_ntz"


def _append(rows: DataFrame, root: str, name: str) -> DataFrame:
    """Add rows to a table with a folder for each load; returns the whole table."""
    path = table_path(root, name)
    rows.write.mode("append").partitionBy("carga").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _of(table: DataFrame, loads: list[str]) -> DataFrame:
    """The rows of these loads; other loads' folders aren't read."""
    return table.where(F.col("carga").isin(loads))


def _sharing(rows: DataFrame, touched: DataFrame, key: list[str], how: str) -> DataFrame:
    """The rows whose key is among those touched ("left_semi"), or is not ("left_anti"); null equals null."""
    return rows.alias("a").join(touched.alias("b"), bronze_ops.null_safe_equal("a", "b", key), how)


def follow_files(spark: SparkSession, src: TrafficSources, root: str) -> tuple[DataFrame, DataFrame]:
    """Bring the Bronze and Silver stored below root in line with the files that are chosen now; returns both.

    They equal a full load of these files.  A row that only withdrawn files held
    disappears, one that a remaining file holds too takes that file's lineage,
    and a Silver key falls back to the largest volume that remains.  A file that
    landed anew counts as replaced.  With the same files nothing is written.

    current_run names the run whose tables are valid.  It is stored last, so a
    run that stops half-way changes nothing.
    """
    arrivals = src.landed.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    chosen = src.accepted().join(arrivals, "file_name").select("ano", "file_name", "arquivo_original", "landed_at")
    last, held = None, {}
    if table_exists(spark, root, "current_run"):
        last = read_back(spark, root, "current_run").first()["run"]
        held = {tuple(row)[:-1]: row["carga"] for row in read_back(spark, root, f"{last}/files").collect()}
    # at most one file for each year from 2016 to 2099
    files = {tuple(row): held.get(tuple(row), uuid.uuid4().hex) for row in chosen.collect()}
    added = {file: load for file, load in files.items() if file not in held}
    withdrawn = [load for file, load in held.items() if file not in files]
    remaining = {file: load for file, load in files.items() if file in held}
    changed = [*added.values(), *withdrawn]
    if last and not changed:
        return read_back(spark, root, f"{last}/bronze"), read_back(spark, root, f"{last}/silver")

    def table(of: dict[tuple, str]) -> DataFrame:
        return spark.createDataFrame([(*file, load) for file, load in of.items()], f"{FILE}, carga string")

    rows = parse_lines(data_lines(src.lines), table(added).drop("landed_at"), ["carga"]).select("carga", "ano", *RAW_FIELDS).distinct()
    delivered = _append(rows, root, "delivered_rows")
    typed = silver_ops.standardize(_of(delivered, list(added.values())), keep=["carga"])
    largest = typed.groupBy("carga", *SILVER_KEY).agg(F.max(silver_ops.valid_volume()).alias("volume_total"))
    volumes = _append(largest.where(F.col("volume_total").isNotNull()), root, "delivered_volumes")

    silver = _of(volumes, list(files.values()))
    if last:
        # rows that came from a withdrawn file leave with it, unless a remaining file holds them too
        kept = read_back(spark, root, f"{last}/bronze").where(F.col("arquivo_origem").isin([name for _, name, *_ in remaining]))
        held_too = _of(delivered, list(remaining.values()))
        held_too = _sharing(held_too, _of(delivered, withdrawn), RAW_FIELDS, "left_semi") if withdrawn else held_too.limit(0)
        bronze = bronze_ops.merge_new_rows(kept, _of(delivered, list(added.values())).unionByName(held_too), table(files))
        touched = _of(volumes, changed)
        silver = _sharing(silver, touched, SILVER_KEY, "left_semi")
        untouched = _sharing(read_back(spark, root, f"{last}/silver"), touched, SILVER_KEY, "left_anti")
        silver = untouched.unionByName(silver_ops.consolidate(silver))
    else:
        bronze, silver = bronze_ops.deduplicate(_of(delivered, list(files.values())), table(files)), silver_ops.consolidate(silver)

    run = f"run-{uuid.uuid4().hex}"
    for name, content in {"bronze": bronze, "silver": silver, "files": table(files)}.items():
        write_table(content, root, f"{run}/{name}")
    write_table(spark.createDataFrame([(run,)], "run string"), root, "current_run")
    return read_back(spark, root, f"{run}/bronze"), read_back(spark, root, f"{run}/silver")
