"""Traffic of years whose files lack the payment type, which Bronze can't take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.columns import RAW_FIELDS, SILVER_KEY, fold_ascii, split_fields, unquote
from tollgauge.operators.bronze import null_safe_equal
from tollgauge.operators.silver import silver
from tollgauge.sources.landing import data_lines, first_lines, parse_lines

OLDER_FIELDS = [name for name in RAW_FIELDS if name != "tipo_cobranca"]


def older_files(manifest: DataFrame, rejected: DataFrame, lines: DataFrame) -> DataFrame:
    """The chosen files that were rejected for too few fields and whose first line names the seven older ones."""
    short = rejected.where("motivo = 'colunas'").select(F.col("arquivo_origem").alias("file_name"))
    # one file for each year at most
    firsts = first_lines(lines.join(F.broadcast(short), "file_name", "left_semi"))
    names = F.transform(split_fields(F.col("first_line")), lambda field: fold_ascii(unquote(field)))
    older = firsts.where(names == F.array(*map(F.lit, OLDER_FIELDS))).select("file_name")
    files = manifest.select("ano", F.col("arquivo_origem").alias("file_name"), F.col("nome_original").alias("arquivo_original"))
    return files.join(older, "file_name", "left_semi")


def recovered(lines: DataFrame, files: DataFrame, known: DataFrame) -> DataFrame:
    """Silver rows of older files, without payment type, but for traffic that the Silver table known has already.

    A row is known if all other key columns are equal; null equals null.
    """
    found = silver(parse_lines(data_lines(lines), files, fields=OLDER_FIELDS))
    shared = [name for name in SILVER_KEY if name != "tipo_cobranca"]
    return found.alias("a").join(known.alias("b"), null_safe_equal("a", "b", shared), "left_anti")
