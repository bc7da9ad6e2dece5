"""A Gold of its own for every operator, all written in one pass.

The eight tables are divided by operator into folders, so that reading some
operators' marts leaves the other files alone.  Each run adds folders of its
own.  The table marts says which run each operator's mart is to be read from, and
is written last: a refresh of some operators leaves the others as they are, and
one that stops half-way changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.functions.columns import fold_ascii, ratio
from tollgauge.operators import gold
from tollgauge.sources.warehouse import read_back, table_exists, table_path, write_table

MART = "mart"


def mart_name(operator: Column) -> Column:
    """A folder name for an operator: its name in plain letters, and a checksum so that no two share one."""
    plain = F.left(F.regexp_replace(fold_ascii(operator), "[^a-z0-9]+", "_"), F.lit(40))
    return F.concat(F.lit("op_"), plain, F.lit("_"), F.lower(F.hex(F.xxhash64(operator))))


def _path(root: str, name: str) -> str:
    return table_path(root, f"marts_{name}")


def write_marts(silver: DataFrame, root: str) -> None:
    """Build the eight Gold tables of every operator that silver has rows of; marts of other operators stay."""
    spark, run = silver.sparkSession, f"run_{uuid.uuid4().hex}"
    rows = gold.fill_labels(silver).withColumn("_operator", F.col("concessionaria"))

    def store(table: DataFrame, name: str) -> DataFrame:
        # dealt by operator, but a large operator's rows are still split
        dealt = table.withColumn("run", F.lit(run)).hint("rebalance", MART)
        dealt.write.mode("append").partitionBy("run", MART).parquet(_path(root, name))
        return spark.read.schema(dealt.schema).parquet(_path(root, name)).where(F.col("run") == run).drop("run")

    def named(fact: DataFrame) -> DataFrame:
        # names are folded for a fact's rows, of which there are fewer than of Silver's
        return fact.select(mart_name(F.col("_operator")).alias(MART), "*").drop("_operator")

    traffic = store(named(gold.traffic_fact(rows, ["_operator"])), "fato_trafego")
    operational = store(named(gold.operational_fact(rows, ["_operator"])), "fato_operacional")
    for name, table in gold.dimensions(traffic, operational, [MART]).items():
        store(table, name)

    built = traffic.select(MART, "id_concessionaria").distinct().withColumn("run", F.lit(run))
    if table_exists(spark, root, "marts"):
        built = built.union(read_back(spark, root, "marts").join(built, MART, "left_anti"))
    write_table(built, root, "marts")


def read_marts(spark: SparkSession, root: str, name: str, selection: Column | None = None) -> DataFrame:
    """A Gold table of all operators, or of those that selection (a condition on id_concessionaria) holds for.

    The column mart tells their rows apart.  Only the folders of selected marts are read.
    """
    current = read_back(spark, root, "marts")
    if selection is not None:
        current = current.where(selection)
    stored = spark.read.parquet(_path(root, name))
    return stored.join(current.select("run", MART), ["run", MART], "left_semi").drop("run")


def operator_payments(spark: SparkSession, root: str, selection: Column | None = None) -> DataFrame:
    """The operational facts of every operator with year and quarter, and each row's share of the operator's year."""
    operators = read_back(spark, root, "marts").select(MART, "id_concessionaria")
    months = read_marts(spark, root, "dim_tempo", selection).select(MART, "id_tempo", "ano", "trimestre")
    facts = read_marts(spark, root, "fato_operacional", selection).join(months, [MART, "id_tempo"]).join(operators, MART)
    years = facts.groupBy("id_concessionaria", "ano").agg(F.sum("volume_total").alias("_year"))
    return facts.join(years, ["id_concessionaria", "ano"]).select(
        "id_concessionaria", "id_tempo", "id_praca", "id_cobranca", "id_sentido", "ano", "trimestre",
        F.col("volume_total").cast("decimal(38,2)").alias("volume_total"),
        ratio(F.col("volume_total"), F.col("_year")).alias("participacao_ano"),
    )
