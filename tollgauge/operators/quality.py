"""Data-quality reports over the layers.

Each report is one aggregation pass over the table it describes.  Reports
that list values (samples, copies) keep the work distributed: per-column
top-k uses a window limit that Spark applies inside each task before the
shuffle, so a column with millions of distinct values never reaches a single
task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.columns import LABEL_FIELDS, fold_ascii
from tollgauge.sources.warehouse import settled

# A plain number as written by a machine: optional sign, digits, optional
# '.' and digits, no spaces.  A comma makes the value text.
PLAIN_NUMBER = r"^[+-]?\d+(\.\d+)?$"

SAMPLED_COLUMNS = ["categoria_eixo", "volume_total", "tipo_de_veiculo"]
PROFILED_COLUMNS = ["categoria_eixo", "volume_total"]


def _unpivot(df: DataFrame, cols: list[str], name: str, value: str) -> DataFrame:
    return df.unpivot([], cols, name, value)


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: null count and percentage of rows (0 to 100), in column order."""
    cols = df.columns
    counts = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("coluna"))
    return (
        counts.unpivot(["_rows"], cols, "coluna", "qtd_nulos")
        .select(
            "coluna",
            F.col("qtd_nulos").cast("long").alias("qtd_nulos"),
            F.try_divide(F.col("qtd_nulos") * 100.0, F.col("_rows").cast("double")).alias("percentual"),
            order.alias("_ord"),
        )
        .orderBy("_ord")
        .drop("_ord")
    )


def mixed_type_profile(bronze: DataFrame, cols: list[str] = PROFILED_COLUMNS) -> DataFrame:
    """Per column: non-null values that read as plain numbers, and the other non-null values."""
    aggs = []
    for c in cols:
        numeric = F.col(c).rlike(PLAIN_NUMBER)
        aggs += [F.count_if(numeric).alias(f"{c}__n"), F.count_if(~numeric).alias(f"{c}__t")]
    row = bronze.agg(*aggs)
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("coluna"),
                        F.col(f"{c}__n").cast("long").alias("qtd_numericos"),
                        F.col(f"{c}__t").cast("long").alias("qtd_texto"),
                    )
                    for c in cols
                ]
            )
        ).alias("r")
    ).select("r.*")


def value_sample(bronze: DataFrame, cols: list[str] = SAMPLED_COLUMNS, n: int = 20) -> DataFrame:
    """Per column, its n smallest distinct non-null values in binary string order."""
    values = _unpivot(bronze.select(*cols), cols, "coluna", "valor").where(F.col("valor").isNotNull()).distinct()
    first = Window.partitionBy("coluna").orderBy("valor")
    return (
        values.withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= n)
        .select("coluna", "valor")
    )


def raw_value_cardinality(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per column: approximate number of distinct non-null values (HyperLogLog++)."""
    cols = df.columns
    row = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
    return row.unpivot([], cols, "coluna", "distintos").select(
        "coluna", F.col("distintos").cast("long").alias("distintos")
    )


def stage_audit(counts: DataFrame) -> DataFrame:
    """Row counts around each step from raw lines to Silver, in order.

    counts has ordem, etapa, rows_in and rows_out.  Where rows_in is null it is
    the previous step's rows_out, so the removed counts reconcile from the first
    line read to the last Silver row.
    """
    # Six rows: the window over all of them is trivially small.
    rows_in = F.coalesce(F.col("rows_in"), F.lag("rows_out").over(Window.orderBy("ordem")))
    steps = counts.withColumn("rows_in", rows_in)
    return steps.select("ordem", "etapa", "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("removed")).orderBy("ordem")


def orphan_keys(gold: dict[str, DataFrame], fact_keys: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """Per fact and key column: fact rows whose key has no row in its dimension."""
    parts = []
    for fact, keys in fact_keys.items():
        for key, dim in keys:
            missing = gold[fact].join(gold[dim].select(key), key, "left_anti")
            parts.append(
                missing.agg(F.count("*").cast("long").alias("orfaos")).select(
                    F.lit(fact).alias("fato"), F.lit(key).alias("chave"), "orfaos"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_spelling_groups(silver: DataFrame) -> DataFrame:
    """Labels of a column that are equal but for accents, spaces and punctuation, with their rows and volume.

    forma is what they have in common: the letters a to z and digits.  Rows are
    added up by label and stored before anything is folded: Spark would move a
    condition on forma below the sums, and fold the labels of every row.
    """
    labels = silver.unpivot(["volume_total"], LABEL_FIELDS, "coluna", "rotulo").where("rotulo is not null")
    totals = labels.groupBy("coluna", "rotulo").agg(F.count("*").alias("linhas"), F.sum("volume_total").cast("decimal(38,2)").alias("volume_total"))
    forma = F.regexp_replace(fold_ascii("rotulo"), "[^a-z0-9]", "")
    folded = settled(totals.withColumn("forma", forma), "label_totals").where("forma <> ''")
    shared = folded.groupBy("coluna", "forma").agg(F.count("*").alias("_labels")).where("_labels > 1")
    return folded.join(shared, ["coluna", "forma"]).select("coluna", "forma", "rotulo", "linhas", "volume_total")


def first_rows(df: DataFrame, order: list[Column | str], n: int = 1000) -> DataFrame:
    """The first n rows by an explicit order (a top-k, planned without a full sort)."""
    return df.orderBy(*order).limit(n)
