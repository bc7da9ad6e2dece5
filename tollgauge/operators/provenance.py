"""Where Silver's values come from: the line behind each volume, and spellings that a newer file brought in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.columns import SILVER_KEY
from tollgauge.operators.bronze import line_place, with_place
from tollgauge.operators.silver import SILVER_COLUMNS, standardize, valid_volume

# The fields that Silver reads as dates and numbers.
TYPED_FIELDS = ["mes_ano", "categoria_eixo", "volume_total"]


def source_trace(rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Silver from header-free rows, each volume with the line that it was first stated in.

    arquivo_origem and linha are the lowest line of the lowest year that states
    the volume, linhas_iguais counts all lines that do, repeats included, and
    linhas_divergentes those that state another volume for the same key.  Lines
    are added up by key and volume first, so a line repeated millions of times
    is one row after the first step.
    """
    typed = standardize(rows, keep=["ano", "line_no"])
    stated = typed.groupBy(*SILVER_KEY, valid_volume().alias("_volume")).agg(F.min(line_place()).alias("_place"), F.count("*").alias("_lines"))
    # a null volume is never the largest; filtering it here would parse each raw line twice
    keys = stated.groupBy(*SILVER_KEY).agg(
        F.max("_volume").alias("volume_total"),
        F.max_by("_place", "_volume").alias("_place"),
        F.max_by("_lines", "_volume").alias("linhas_iguais"),
        F.sum(F.when(F.col("_volume").isNotNull(), F.col("_lines"))).alias("_all"),
    )
    found = with_place(keys.where(F.col("volume_total").isNotNull()), accepted)
    other = (F.col("_all") - F.col("linhas_iguais")).alias("linhas_divergentes")
    return found.select(*SILVER_COLUMNS, "arquivo_origem", F.col("linha_origem").alias("linha"), "linhas_iguais", other)


def value_format(value: Column) -> Column:
    """A text's pattern: each run of letters as A, each digit as 9, and more than five digits in a row as 99999."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "A"), "[0-9]", "9"), "9{6,}", "99999")


def format_drift(rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Formats of dates, axle categories and volumes that no earlier year's file has, with the rows that have them.

    rows are header-free, repeats included.  perdidas counts the rows whose
    value Silver can't read.  The earliest file has nothing to differ from.
    """
    formats = {name: f"_formato_{name}" for name in TYPED_FIELDS}
    marked = rows.withColumns({column: value_format(F.col(name)) for name, column in formats.items()})
    typed = standardize(marked, keep=["arquivo_origem", "ano", *formats.values()])
    fields = [F.struct(F.lit(name).alias("coluna"), F.col(column).alias("formato"), F.col(name).isNull().alias("perdida")) for name, column in formats.items()]
    values = typed.select("arquivo_origem", "ano", F.inline(F.array(*fields)))
    counted = values.groupBy("arquivo_origem", "coluna", "formato", "ano").agg(F.count("*").alias("linhas"), F.count_if("perdida").alias("perdidas"))
    # one row for each year at most
    first_seen = F.min("ano").over(Window.partitionBy("coluna", "formato"))
    new = counted.where(F.col("formato").isNotNull()).withColumn("_first", first_seen).where("ano = _first").drop("_first")
    earliest = F.broadcast(accepted.agg(F.min("ano").alias("_earliest")))
    return new.join(earliest, F.col("ano") > F.col("_earliest")).drop("_earliest")
