"""Bronze, Silver and Gold over the small and the odd input tables.

Each layer is checked against what it promises: Bronze holds each raw tuple
once, Silver one row per seven-column key with the largest volume, and the
Gold facts add up to Silver.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.traffic import found, line, sources
from tollgauge.functions.columns import RAW_FIELDS, SILVER_KEY
from tollgauge.operators import gold as gold_ops
from tollgauge.operators import silver as silver_ops
from tollgauge.plans import layers
from tollgauge.plans.layers import TrafficSources
from tollgauge.sources.warehouse import default_root, read_back


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def src(request, spark):
    return TrafficSources.load(spark, request.getfixturevalue(request.param))


def test_bronze_holds_each_raw_tuple_once(src):
    bronze = src.bronze()
    assert bronze.count() == bronze.select(*RAW_FIELDS).distinct().count()
    assert bronze.count() == src.header_free().select(*RAW_FIELDS).distinct().count()


def test_bronze_lineage_is_the_lowest_year_file(src):
    rows = src.header_free()
    lowest = rows.groupBy(*RAW_FIELDS).agg(F.min("ano").alias("ano"))
    years = src.accepted().select(F.col("file_name").alias("arquivo_origem"), "ano")
    tagged = src.bronze().join(years, "arquivo_origem")
    assert tagged.select(*RAW_FIELDS, "ano").exceptAll(lowest).count() == 0


def test_silver_key_is_unique_and_keeps_the_largest_volume(src):
    silver = silver_ops.silver(src.bronze())
    assert silver.count() == silver.select(*SILVER_KEY).distinct().count()
    std = silver_ops.with_valid_keys(silver_ops.standardize(src.bronze()))
    largest = std.groupBy(*SILVER_KEY).agg(F.max("volume_total").alias("volume_total")).dropna(subset=["volume_total"])
    assert silver.exceptAll(largest.select(*silver.columns)).count() == 0
    assert largest.select(*silver.columns).exceptAll(silver).count() == 0


def test_traffic_fact_adds_up_to_silver(src):
    silver = silver_ops.silver(src.bronze())
    fact = gold_ops.traffic_fact(silver)
    total_fact = fact.agg(F.sum("volume_total")).first()[0]
    total_silver = silver.agg(F.sum("volume_total")).first()[0]
    assert total_fact == total_silver


def test_silver_and_its_conflicts_come_from_one_table_of_keys(spark):
    src = sources(spark, [(1, 1, ["Praças 2021"])], {"pracas_2021.csv": (1, [line(), line(volume="7"), line(plaza="P2")])})
    root = default_root(spark, "one_pass")
    layers.silver_layer(spark, src.bronze(), root)
    keys = read_back(spark, root, "silver_chaves").select("praca", "qtd_valores", F.col("volume_min").cast("int"), F.col("volume_total").cast("int"))
    assert found(keys) == [("P1", 2, 5, 7), ("P2", 1, 5, 5)]
    assert [row["volume_max"] for row in read_back(spark, root, "silver_conflitos").collect()] == [7]
