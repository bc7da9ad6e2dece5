"""Gold: the star schema built from Silver.

Two facts and six dimensions.  Both facts are grouped aggregates of Silver,
which Spark pre-aggregates map-side.  The dimensions are distinct values of
the facts rather than of Silver: every Silver row lands in both facts, so the
values are the same, and the facts are far smaller to scan.

Each table can be built for many marts in one pass: the columns named by within
say which mart a row belongs to, and every mart gets what it would have alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.columns import (
    LABEL_FIELDS,
    SILVER_KEY,
    date_key,
    days_in_month,
    month_name_pt,
    ratio,
    vehicle_key,
    wear_factor,
    weight_class,
)

NOT_INFORMED = "NAO_INF"

TRAFFIC_FACT_COLUMNS = [
    "id_tempo", "id_praca", "id_concessionaria", "id_veiculo", "volume_total",
    "dias_mes", "vmd", "categoria_eixo", "fator_desgaste", "participacao_praca",
]
OPERATIONAL_FACT_COLUMNS = ["id_tempo", "id_praca", "id_cobranca", "id_sentido", "volume_total"]

# Fact key columns and the dimension (table, key) each one refers to.
FACT_KEYS = {
    "fato_trafego": [
        ("id_tempo", "dim_tempo"),
        ("id_praca", "dim_praca"),
        ("id_concessionaria", "dim_concessionaria"),
        ("id_veiculo", "dim_veiculo"),
    ],
    "fato_operacional": [
        ("id_tempo", "dim_tempo"),
        ("id_praca", "dim_praca"),
        ("id_cobranca", "dim_cobranca"),
        ("id_sentido", "dim_sentido"),
    ],
}

GOLD_TABLES = [
    "fato_trafego", "fato_operacional", "dim_tempo", "dim_praca",
    "dim_concessionaria", "dim_veiculo", "dim_cobranca", "dim_sentido",
]


# What tells whether a month's Silver rows have changed.
MONTH_STATE = ["mes_ano", "linhas", "soma"]


def month_states(silver: DataFrame) -> DataFrame:
    """Per month the number of Silver rows and a sum of their hashes, which don't depend on the rows' order."""
    row = F.xxhash64(*SILVER_KEY, "volume_total").cast("decimal(20,0)")
    return silver.groupBy("mes_ano").agg(F.count("*").alias("linhas"), F.sum(row).alias("soma"))


def fill_labels(silver: DataFrame, label: str = NOT_INFORMED) -> DataFrame:
    """Null labels replaced by NAO_INF."""
    return silver.na.fill(label, subset=LABEL_FIELDS)


def monthly_traffic(silver: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Volume per month, plaza, operator, vehicle type and axle category."""
    return (
        fill_labels(silver)
        .groupBy(*within, "mes_ano", "praca", "concessionaria", "tipo_de_veiculo", "categoria_eixo")
        .agg(F.sum("volume_total").cast("decimal(18,2)").alias("volume_total"))
    )


def traffic_fact(silver: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """fato_trafego: monthly volume with daily average, wear factor and plaza-month share.

    The share is the row's volume over its plaza-month total.  A plaza-month
    has at most one row per operator, vehicle type and axle category, so the
    window partitions are small even for the busiest plaza.
    """
    agg = monthly_traffic(silver, within)
    days = days_in_month(F.col("mes_ano"))
    plaza_month = Window.partitionBy(*within, "mes_ano", "praca")
    return agg.select(
        *within,
        date_key(F.col("mes_ano")).alias("id_tempo"),
        F.col("praca").alias("id_praca"),
        F.col("concessionaria").alias("id_concessionaria"),
        vehicle_key(F.col("tipo_de_veiculo"), F.col("categoria_eixo")).alias("id_veiculo"),
        "volume_total",
        days.cast("int").alias("dias_mes"),
        ratio(F.col("volume_total"), days).alias("vmd"),
        "categoria_eixo",
        wear_factor(F.col("categoria_eixo")).alias("fator_desgaste"),
        ratio(F.col("volume_total"), F.sum("volume_total").over(plaza_month)).alias("participacao_praca"),
    )


def operational_fact(silver: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """fato_operacional: monthly volume per plaza, payment type and direction.

    Plazas are identified by name alone, so same-named plazas of different
    operators add up here.
    """
    return (
        fill_labels(silver)
        .groupBy(*within, "mes_ano", "praca", "tipo_cobranca", "sentido")
        .agg(F.sum("volume_total").cast("decimal(18,2)").alias("volume_total"))
        .select(
            *within,
            date_key(F.col("mes_ano")).alias("id_tempo"),
            F.col("praca").alias("id_praca"),
            F.col("tipo_cobranca").alias("id_cobranca"),
            F.col("sentido").alias("id_sentido"),
            "volume_total",
        )
    )


def time_dimension(operational: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """dim_tempo: the months present, with calendar parts and sort key."""
    month = F.to_date("id_tempo")
    return (
        operational.select(*within, "id_tempo")
        .distinct()
        .select(
            *within,
            month.alias("mes_ano"),
            "id_tempo",
            F.year(month).alias("ano"),
            F.month(month).alias("mes"),
            month_name_pt(month).alias("mes_nome"),
            F.quarter(month).alias("trimestre"),
            (F.year(month) * 100 + F.month(month)).alias("mes_ano_ordem"),
        )
    )


def label_dimension(fact: DataFrame, key: str, name: str, within: Sequence[str] = ()) -> DataFrame:
    """A dimension of distinct label values keyed by the value itself."""
    return fact.select(*within, F.col(key).alias(name)).distinct().select(*within, name, F.col(name).alias(key))


def vehicle_dimension(traffic: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """dim_veiculo: distinct (vehicle type, axle category) with key and weight class.

    The vehicle type is recovered from the key by cutting the final
    '_<axles>' suffix, which the key always ends with.
    """
    suffix = F.length(F.col("categoria_eixo").cast("string")) + 1
    kind = F.left(F.col("id_veiculo"), F.length("id_veiculo") - suffix)
    return (
        traffic.select(*within, "id_veiculo", "categoria_eixo")
        .distinct()
        .select(
            *within,
            kind.alias("tipo_de_veiculo"),
            "categoria_eixo",
            "id_veiculo",
            weight_class(kind).alias("tipo_peso"),
        )
    )


def dimensions(traffic: DataFrame, operational: DataFrame, within: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The six dimensions, derived from the two facts."""
    return {
        "dim_tempo": time_dimension(operational, within),
        "dim_praca": label_dimension(operational, "id_praca", "praca", within),
        "dim_concessionaria": label_dimension(traffic, "id_concessionaria", "concessionaria", within),
        "dim_veiculo": vehicle_dimension(traffic, within),
        "dim_cobranca": label_dimension(operational, "id_cobranca", "tipo_cobranca", within),
        "dim_sentido": label_dimension(operational, "id_sentido", "sentido", within),
    }


def gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """All eight Gold tables as lazy DataFrames (facts computed from Silver)."""
    traffic = traffic_fact(silver)
    operational = operational_fact(silver)
    return {"fato_trafego": traffic, "fato_operacional": operational, **dimensions(traffic, operational)}


def plaza_share_of_month(traffic: DataFrame) -> DataFrame:
    """Each plaza's volume in a month over that month's total of all plazas."""
    month = Window.partitionBy("id_tempo")
    return (
        traffic.groupBy("id_tempo", "id_praca")
        .agg(F.sum("volume_total").cast("decimal(18,2)").alias("volume_total"))
        .select(
            "id_tempo",
            "id_praca",
            "volume_total",
            ratio(F.col("volume_total"), F.sum("volume_total").over(month)).alias("participacao"),
        )
    )
