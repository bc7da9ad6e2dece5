"""Where the layers are written and how they are read back.

A job writes every table below one output root.  The root comes from the
caller; ``default_root`` derives one from the session's checkpoint folder
(``spark.checkpoint.dir``), the shared location a cluster names for
lineage-cutting writes.  Each call of ``default_root`` returns a fresh
sub-folder, so a run never overwrites or deletes another run's tables.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local one is set only in local mode."""
    context = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not current:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="tollgauge-ckpt-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(current)
    return current


def default_root(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of job below the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "tollgauge", f"{job}-{uuid.uuid4().hex[:12]}")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _versions(spark: SparkSession, root: str, name: str) -> dict[int, bool]:
    """The versions of a table that are there, each with whether its write came to an end."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return {}
    paths = [found.getPath() for found in store.listStatus(folder)]
    return {int(p.getName()): store.exists(p.suffix("/_SUCCESS")) for p in paths if p.getName().isdigit()}


def _next_version(spark: SparkSession, root: str, name: str) -> str:
    return f"{table_path(root, name)}/{1 + max(_versions(spark, root, name), default=0):06d}"


def write_table(df: DataFrame, root: str, name: str) -> None:
    """Store df as the newest version of a Parquet table.

    Earlier versions stay, so df may read the table that it replaces, and a
    write that stops half-way leaves the last whole version in use.
    """
    df.write.parquet(_next_version(df.sparkSession, root, name))


def write_report(df: DataFrame, root: str, name: str) -> None:
    """Store df as the newest version of a small report: comma-separated text with a header line."""
    df.write.option("header", True).csv(_next_version(df.sparkSession, root, name))


def stored_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of the newest whole version of a table or report; None if there is none."""
    whole = [version for version, done in _versions(spark, root, name).items() if done]
    return f"{table_path(root, name)}/{max(whole):06d}" if whole else None


def read_back(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest whole version of a table."""
    path = stored_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no whole table {table_path(root, name)}")
    return spark.read.parquet(path)


def settled(df: DataFrame, job: str) -> DataFrame:
    """df written to a new folder and read back, for results that are read several times."""
    spark = df.sparkSession
    root = default_root(spark, job)
    write_table(df, root, job)
    return read_back(spark, root, job)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when a table is stored under root/name and its write came to an end."""
    return stored_path(spark, root, name) is not None
