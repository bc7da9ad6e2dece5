"""Silver: typed, standardised traffic rows, one per seven-column key.

Standardisation is a chain of projections of built-in expressions.  The key
consolidation keeps the largest volume with a grouped ``max``, which Spark
pre-aggregates map-side; it is the only shuffle of the layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.columns import (
    LABEL_FIELDS,
    PASSENGER_SYNONYMS,
    SILVER_KEY,
    br_number_text,
    date_from_iso,
    day_iso_text,
    first_digits,
    int_from_digits,
    map_synonyms,
    month_from_iso,
    month_iso_text,
    number_from_text,
    standardize_label,
    strip_edges,
)

SILVER_COLUMNS = SILVER_KEY + ["volume_total"]


def standardize(bronze: DataFrame, keep_unknown_axles: bool = False, keep: list[str] | None = None, days: bool = False) -> DataFrame:
    """Labels trimmed and upper-cased, synonyms mapped, numbers and months typed.

    With keep_unknown_axles an axle category without digits becomes 0 instead
    of null.  Columns in keep are carried along unchanged.  With days, mes_ano
    is the date itself, and null where the text states no day.

    The work is split into three projections, each reading the previous
    one's columns: trimmed texts first, then rewritten texts, then typed
    values.  A text used several times is computed once, and each generated
    method stays small.
    """
    carried = [c for c in (keep or []) if c not in SILVER_COLUMNS]
    trimmed = bronze.select(
        *[standardize_label(F.col(c)).alias(c) for c in LABEL_FIELDS],
        strip_edges(F.col("mes_ano")).alias("_month"),
        first_digits(F.col("categoria_eixo")).alias("_axles"),
        br_number_text(F.col("volume_total")).alias("_volume"),
        *carried,
    )
    rewritten = trimmed.select(
        *[c for c in LABEL_FIELDS if c != "tipo_de_veiculo"],
        map_synonyms(F.col("tipo_de_veiculo"), PASSENGER_SYNONYMS).alias("tipo_de_veiculo"),
        (day_iso_text if days else month_iso_text)(F.col("_month")).alias("_month"),
        "_axles",
        "_volume",
        *carried,
    )
    axles = int_from_digits(F.col("_axles"))
    if keep_unknown_axles:
        axles = F.coalesce(axles, F.lit(0))
    typed = {
        **{c: F.col(c) for c in LABEL_FIELDS},
        "mes_ano": (date_from_iso if days else month_from_iso)(F.col("_month")),
        "categoria_eixo": axles,
        "volume_total": number_from_text(F.col("_volume")),
    }
    return rewritten.select(*[typed[c].alias(c) for c in SILVER_COLUMNS], *carried)


def with_valid_keys(std: DataFrame) -> DataFrame:
    """Rows whose month and axle category were understood."""
    return std.where(F.col("mes_ano").isNotNull() & F.col("categoria_eixo").isNotNull())


def valid_volume() -> Column:
    """volume_total where month and axle category were understood, else null.

    Aggregates skip nulls, so grouping by it drops the other rows.  A filter on
    the key would be moved to the raw lines, where it parses each once more and
    makes the plan too large to be compiled.
    """
    return F.when(F.col("mes_ano").isNotNull() & F.col("categoria_eixo").isNotNull(), F.col("volume_total"))


def consolidate(std: DataFrame) -> DataFrame:
    """One row per valid seven-column key with its largest non-null volume."""
    return (
        std.groupBy(*SILVER_KEY)
        .agg(F.max(valid_volume()).alias("volume_total"))
        .where(F.col("volume_total").isNotNull())
    )


def silver(bronze: DataFrame, keep_unknown_axles: bool = False) -> DataFrame:
    """The Silver table from Bronze."""
    return consolidate(standardize(bronze, keep_unknown_axles))


def conformed(table: DataFrame) -> DataFrame:
    """A Silver table made elsewhere, brought to this library's columns and types.

    Further columns, such as a stray row index, are dropped, and a missing axle
    category is read as 0.  A volume or month that can't be read as such is an
    error, as is a missing column.
    """
    lacking = [name for name in SILVER_COLUMNS if name not in table.columns]
    if lacking:
        raise ValueError(f"the Silver table lacks {', '.join(lacking)}")
    types = {"mes_ano": "date", "categoria_eixo": "int", "volume_total": "decimal(18,2)"}
    typed = table.select(*[F.col(name).cast(types.get(name, "string")).alias(name) for name in SILVER_COLUMNS])
    return typed.fillna(0, ["categoria_eixo"])


def stated_keys(std: DataFrame) -> DataFrame:
    """What the rows state about each seven-column key: its distinct volumes, counted, with the smallest and the largest.

    linhas counts a key's valid rows; keys without any are kept, to be counted.
    """
    valid = F.col("mes_ano").isNotNull() & F.col("categoria_eixo").isNotNull()
    return std.groupBy(*SILVER_KEY).agg(
        F.count_distinct(valid_volume()).alias("qtd_valores"),
        F.min(valid_volume()).alias("volume_min"),
        F.max(valid_volume()).alias("volume_total"),
        F.count_if(valid).alias("linhas"),
    )


def conflicts(keys: DataFrame) -> DataFrame:
    """Those of stated_keys that have more than one distinct volume."""
    return keys.where("qtd_valores > 1").select(*SILVER_KEY, "qtd_valores", "volume_min", F.col("volume_total").alias("volume_max"))


def conflict_groups(bronze: DataFrame, keep_unknown_axles: bool = False) -> DataFrame:
    """Keys whose rows carry more than one distinct non-null volume."""
    return conflicts(stated_keys(standardize(bronze, keep_unknown_axles)))


def key_check(silver_df: DataFrame) -> DataFrame:
    """Rows, distinct keys and their difference; the difference must be 0."""
    per_key = silver_df.groupBy(*SILVER_KEY).agg(F.count("*").alias("n"))
    return per_key.agg(
        F.sum("n").cast("long").alias("linhas"),
        F.count("*").cast("long").alias("chaves"),
    ).select(
        F.coalesce("linhas", F.lit(0)).alias("linhas"),
        "chaves",
        (F.coalesce("linhas", F.lit(0)) - F.col("chaves")).alias("duplicados"),
    )


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows that cannot reach Silver, with the first failing reason."""
    std = standardize(bronze.withColumn("_raw", F.struct(*bronze.columns)), keep=["_raw"])
    motivo = (
        F.when(F.col("mes_ano").isNull(), "data_invalida")
        .when(F.col("categoria_eixo").isNull(), "eixo_desconhecido")
        .when(F.col("volume_total").isNull(), "volume_invalido")
    )
    return std.where(motivo.isNotNull()).select("_raw.*", motivo.alias("motivo"))


def late_restatements(bronze: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per file, rows about earlier years and how many revise an earlier file's volume.

    Volumes are first reduced to their range per key and file year; a window
    over the few file years of each key then gives the range stated by
    earlier files, and a late row is a revision when that range holds a value
    other than its own.
    """
    years = F.broadcast(manifest.select("arquivo_origem", F.col("ano").alias("ano_arquivo")))
    std = (
        standardize(bronze, keep=["arquivo_origem"])
        .where(F.col("mes_ano").isNotNull())
        .join(years, "arquivo_origem")
    )
    earlier = Window.partitionBy(*SILVER_KEY).orderBy("ano_arquivo").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        std.where(F.col("volume_total").isNotNull())
        .groupBy(*SILVER_KEY, "ano_arquivo")
        .agg(F.min("volume_total").alias("vmin"), F.max("volume_total").alias("vmax"))
        .select(
            *SILVER_KEY,
            "ano_arquivo",
            F.min("vmin").over(earlier).alias("antes_min"),
            F.max("vmax").over(earlier).alias("antes_max"),
        )
    )
    late = std.where(F.year("mes_ano") < F.col("ano_arquivo"))
    a, b = late.alias("a"), ranges.alias("b")
    cond = F.col("a.ano_arquivo") == F.col("b.ano_arquivo")
    for c in SILVER_KEY:
        cond = cond & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    v = F.col("a.volume_total")
    revised = v.isNotNull() & ((F.col("b.antes_min") != v) | (F.col("b.antes_max") != v))
    return (
        late.alias("a")
        .join(b, cond, "left")
        .groupBy(
            F.col("a.arquivo_origem").alias("arquivo_origem"),
            F.col("a.ano_arquivo").alias("ano_arquivo"),
            F.year(F.col("a.mes_ano")).alias("ano_dado"),
        )
        .agg(
            F.count("*").cast("long").alias("linhas"),
            F.count_if(F.coalesce(revised, F.lit(False))).cast("long").alias("revisadas"),
        )
    )


def upsert(existing: DataFrame, new_bronze: DataFrame, keep_unknown_axles: bool = False) -> DataFrame:
    """A stored Silver with new Bronze rows merged in by the seven-column key.

    The new rows are standardised and consolidated on their own, then each
    key keeps the larger of its stored and new volumes; keys seen only in the
    new rows are inserted.  Because the largest volume per key does not
    depend on how the rows are split, the result equals Silver rebuilt from
    the whole Bronze.
    """
    incoming = silver(new_bronze, keep_unknown_axles)
    return consolidate(existing.select(*SILVER_COLUMNS).unionByName(incoming))
