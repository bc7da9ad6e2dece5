"""Landed files and their raw lines.

The landing folder is described by two tables: ``landed_files`` (one row per
file on disk) and ``traffic_lines`` (one row per text line, with its file and
position).  This module reads them, judges which chosen files are loadable and
splits lines into the eight positional fields.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.functions.columns import RAW_FIELDS, field_count, first_field, raw_field, split_fields, unquoted_fields

HEADER_TOKEN = "concessionaria"
MIN_FIELDS = len(RAW_FIELDS)

# Lines without data.
BLANK, HEADER = "vazia", "cabecalho"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table (a Parquet file or folder) below root."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def landed_in(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, landed_at) of the files in folder; Spark's readers pass over empty ones, so the folder itself is listed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    found = [(file.getPath().getName(), file.getModificationTime()) for file in listed if file.isFile()]
    return spark.createDataFrame(found, "file_name string, ms long").select("file_name", F.timestamp_millis("ms").cast("timestamp_ntz").alias("landed_at"))


def read_landed_files(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """(file_name, line_no, line) of the named files in folder, which are Latin-1 text.

    line_no rises along each file, with gaps, because Spark numbers the parts of a file in their order.
    """
    if not names:
        return spark.createDataFrame([], "file_name string, line_no long, line string")
    paths = [f"{folder.rstrip('/')}/" + re.sub(r"([\\{}\[\]*?])", r"\\\1", name) for name in names]
    line = F.decode(F.col("value").cast("binary"), "ISO-8859-1")
    return spark.read.text(paths).select(F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("line_no"), line.alias("line"))


def first_lines(lines: DataFrame) -> DataFrame:
    """(file_name, first_line): the lowest-line_no line of each file.

    The smallest numbers are found first and joined back, one for each file, so that no text is sorted or shuffled.
    """
    first = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    found = lines.join(F.broadcast(first), ["file_name", "line_no"])
    return found.select("file_name", F.col("line").alias("first_line")).dropDuplicates(["file_name"])


def loadable(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of files (file_name, ...) whose file has lines, the first one with all eight fields."""
    wanted = F.broadcast(files.select("file_name").distinct())
    firsts = first_lines(lines.join(wanted, "file_name", "left_semi"))
    return files.join(firsts.where(field_count(F.col("first_line")) >= MIN_FIELDS), "file_name", "left_semi")


def file_verdicts(manifest: DataFrame, landed: DataFrame, lines: DataFrame) -> DataFrame:
    """Per manifest file: accepted or the first reason it cannot be loaded.

    motivo: 'ausente' (not landed), 'vazio' (no lines), 'colunas' (the first
    line has fewer than eight fields); null for an accepted file.
    """
    m = manifest.select("ano", "pos", "nome_original", "arquivo_origem")
    wanted = F.broadcast(m.select(F.col("arquivo_origem").alias("file_name")))
    firsts = first_lines(lines.join(wanted, "file_name", "left_semi"))
    present = landed.select(F.col("file_name").alias("arquivo_origem"), F.lit(True).alias("landed"))
    v = (
        m.join(present, "arquivo_origem", "left")
        .join(firsts.withColumnRenamed("file_name", "arquivo_origem"), "arquivo_origem", "left")
        .withColumn("n_campos", field_count(F.col("first_line")))
    )
    motivo = (
        F.when(F.col("landed").isNull(), "ausente")
        .when(F.col("first_line").isNull(), "vazio")
        .when(F.col("n_campos") < MIN_FIELDS, "colunas")
    )
    return v.select(
        "ano",
        "pos",
        "nome_original",
        "arquivo_origem",
        motivo.alias("motivo"),
        F.when(motivo == "colunas", F.col("n_campos")).cast("int").alias("n_campos"),
    )


def rejected(verdicts: DataFrame) -> DataFrame:
    """The chosen files that cannot be loaded, with the reason, from file_verdicts."""
    return verdicts.where(F.col("motivo").isNotNull()).select("ano", "arquivo_origem", "motivo", "n_campos")


def accepted(verdicts: DataFrame) -> DataFrame:
    """The loadable chosen files with their year and catalog title, from file_verdicts."""
    return verdicts.where(F.col("motivo").isNull()).select("ano", F.col("arquivo_origem").alias("file_name"), F.col("nome_original").alias("arquivo_original"))


def parse_lines(lines: DataFrame, accepted: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Lines of accepted files split into the eight raw fields; a null line has null fields.

    Keeps ano, file_name, arquivo_original and line_no for lineage, and the
    columns in keep.  fields names the files' fields in their order; raw fields
    that they lack are null.  The accepted-file table has one row per year, so
    it is broadcast; the traffic lines are never shuffled here.
    """
    # The split is projected once and the fields are read from the array in
    # a second projection, so the split regex runs once per line.
    split = lines.join(F.broadcast(accepted), "file_name").select(
        "file_name", "arquivo_original", "ano", "line_no", unquoted_fields(F.col("line")).alias("_parts"), *keep
    )
    found = {name: raw_field(F.col("_parts"), i) for i, name in enumerate(fields)}
    return split.select(
        *[found.get(name, F.lit(None).cast("string")).alias(name) for name in RAW_FIELDS],
        F.col("file_name").alias("arquivo_origem"),
        "arquivo_original",
        "ano",
        "line_no",
        *keep,
    )


def not_data(line: Column, token: str = HEADER_TOKEN) -> Column:
    """BLANK for an empty line, HEADER for one whose first field contains token in lower case, else null.

    The field is taken straight from the line, which is not split for that.
    """
    header = F.coalesce(F.lower(first_field(line)).contains(token), F.lit(False))
    return F.when(line == "", BLANK).when(header, HEADER)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor headers, filtered where they are read."""
    return lines.where(not_data(F.col("line")).isNull())


def landed_file_profile(landed: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landed file: lines, blank lines, header lines and field-count spread."""
    first = F.get(split_fields(F.col("line")), 0)
    nonblank = F.col("line") != ""
    n = field_count(F.col("line"))
    stats = lines.groupBy("file_name").agg(
        F.count("*").alias("linhas"),
        F.count_if(~nonblank).alias("vazias"),
        F.count_if(F.lower(first).contains(HEADER_TOKEN)).alias("cabecalhos"),
        F.min(F.when(nonblank, n)).cast("int").alias("min_campos"),
        F.max(F.when(nonblank, n)).cast("int").alias("max_campos"),
    )
    return landed.select("file_name").join(stats, "file_name", "left").select(
        "file_name",
        F.coalesce("linhas", F.lit(0)).cast("long").alias("linhas"),
        F.coalesce("vazias", F.lit(0)).cast("long").alias("vazias"),
        F.coalesce("cabecalhos", F.lit(0)).cast("long").alias("cabecalhos"),
        "min_campos",
        "max_campos",
    )
