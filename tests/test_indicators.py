"""Gold tables and indicators of six Silver rows, against values worked out by hand.

In all: volume 1000, wear 40650, and the months February 2020 (29 days), April
2020 (30) and March 2021 (31).  Plaza C has no traffic; one row has no labels.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tollgauge.functions.joins import with_rank
from tollgauge.operators import analytics, gold, measures, quality

FEB, APR, MAR = "2020-02-01", "2020-04-01", "2021-03-01"
SILVER = "concessionaria string, mes_ano date, praca string, tipo_de_veiculo string, categoria_eixo int, sentido string, tipo_cobranca string, volume_total decimal(18,2)"
ROWS = [
    ("R", FEB, "A", "PASSEIO", 2, "NORTE", "MANUAL", 290),
    ("R", FEB, "A", "COMERCIAL", 3, "SUL", "AUTOMATICA", 10),
    ("R", MAR, "A", "PASSEIO", 2, "NORTE", "MANUAL", 310),
    ("S", FEB, "B", "COMERCIAL", 4, "NORTE", "MANUAL", 100),
    ("S", FEB, "C", "MOTO", 1, "NORTE", "MANUAL", 0),
    ("S", APR, "B", "PASSEIO", 2, None, None, 290),
]
A_PRESSURE = 6350.1 / 11793.6

INDICATORS = {
    "total_volume": {("R", 2020, 300), ("R", 2021, 310), ("S", 2020, 390)},
    "volume_share_by_vehicle": {("PASSEIO", 890, 0.89), ("COMERCIAL", 110, 0.11), ("MOTO", 0, 0)},
    "plaza_flow_share": {("A", 610, 0.61), ("B", 390, 0.39), ("C", 0, 0)},
    "payment_share": {("MANUAL", 700, 0.7), ("AUTOMATICA", 10, 0.01), ("NAO_INF", 290, 0.29)},
    "average_daily_volume": {("A", 610, 60, 610 / 60), ("B", 390, 59, 390 / 59), ("C", 0, 29, 0)},
    "heavy_volume": {("R", 10), ("S", 100)},
    "heavy_share": {("R", 610, 10, 10 / 610), ("S", 390, 100, 100 / 390)},
    "commercial_share": {("R", 10 / 610), ("S", 100 / 390)},
    "total_wear": {("A", 10410), ("B", 30240), ("C", 0)},
    "heavy_wear": {("R", 10410, 810, 810 / 10410), ("S", 30240, 25600, 25600 / 30240)},
    "wear_share_by_vehicle": {("PASSEIO", 14240, 14240 / 40650), ("COMERCIAL", 26410, 26410 / 40650), ("MOTO", 0, 0)},
    "plaza_wear_share": {("A", 10410, 10410 / 40650), ("B", 30240, 30240 / 40650), ("C", 0, 0)},
    "weighted_mean_axles": {("A", 1230 / 610), ("B", 980 / 390), ("C", None)},
    "volume_vs_wear": {("PASSEIO", 0.89, 14240 / 40650), ("COMERCIAL", 0.11, 26410 / 40650), ("MOTO", 0, 0)},
    "wear_by_axle_category": {(1, 1, 0, 0, 0, 0), (2, 16, 890, 14240, 0.89, 14240 / 40650), (3, 81, 10, 810, 0.01, 810 / 40650), (4, 256, 100, 25600, 0.1, 25600 / 40650)},
    "bottleneck_index": {("A", 6350.1), ("B", 11793.6), ("C", None)},
    "bottleneck_normalized": {("A", 6350.1, A_PRESSURE), ("B", 11793.6, 1), ("C", None, None)},
    "bottleneck_category": {("A", A_PRESSURE, "Atenção"), ("B", 1, "Alta Pressão"), ("C", None, None)},
    "bottleneck_order": {("A", "Atenção", 2), ("B", "Alta Pressão", 1), ("C", None, None)},
    "hidden_bottlenecks": {("B", 2, 1, 1)},
    "criticality_by_operator_year": {("R", 2020, "A", 5450, 1, "Alta Pressão"), ("R", 2021, "A", 4960, 1, "Alta Pressão"), ("S", 2020, "B", 30240, 1, "Alta Pressão"), ("S", 2020, "C", None, None, None)},
    "commercial_insight": {(0.11, 26410 / 40650, "Veículos comerciais respondem por 11.00% do volume e por 64.97% do desgaste do pavimento.")},
    "kpi_summary": {(1000, 1000 / 90, 0.11, 26410 / 40650)},
    "vmd_series_by_plaza": {("A", FEB, 202002, 300, 300 / 29), ("A", MAR, 202103, 310, 10), ("B", FEB, 202002, 100, 100 / 29), ("B", APR, 202004, 290, 290 / 30), ("C", FEB, 202002, 0, 0)},
    "operator_scorecard": {
        ("R", 2020, 300, 300 / 29, 10 / 300, 5450, 810 / 5450, 610 / 300),
        ("R", 2021, 310, 10, 0, 4960, 0, 2),
        ("S", 2020, 390, 390 / 59, 100 / 390, 30240, 25600 / 30240, 980 / 390),
    },
    "vehicle_mix_by_plaza": {("A", "PASSEIO", 600, 600 / 610), ("A", "COMERCIAL", 10, 10 / 610), ("B", "COMERCIAL", 100, 100 / 390), ("B", "PASSEIO", 290, 290 / 390), ("C", "MOTO", 0, None)},
    "payment_mix_by_month": {(FEB, "MANUAL", 390, 0.975), (FEB, "AUTOMATICA", 10, 0.025), (APR, "NAO_INF", 290, 1), (MAR, "MANUAL", 310, 1)},
    "direction_share_by_plaza": {("A", "NORTE", 600, 600 / 610), ("A", "SUL", 10, 10 / 610), ("B", "NORTE", 100, 100 / 390), ("B", "NAO_INF", 290, 290 / 390), ("C", "NORTE", 0, None)},
    "yearly_growth_by_operator": {("R", 2020, 300, None, None), ("R", 2021, 310, 300, 1 / 30), ("S", 2020, 390, None, None)},
}
ORDERED = {
    "criticality_table": [("B", 390, 11793.6, 1, "Alta Pressão", 1, 2, 1), ("A", 610, 6350.1, A_PRESSURE, "Atenção", 2, 1, 2), ("C", 0, None, None, None, None, 3, 3)],
    "vmd_series": [(FEB, 202002, 400, 400 / 29), (APR, 202004, 290, 290 / 30), (MAR, 202103, 310, 10)],
    "volume_by_plaza": [("A", 610), ("B", 390), ("C", 0)],
    "top_wear_plazas": [(1, "B", 30240, 30240 / 40650), (2, "A", 10410, 10410 / 40650), (3, "C", 0, 0)],
}
TABLES = {
    "dim_tempo": {(date(2020, 2, 1), FEB, 2020, 2, "Fev", 1, 202002), (date(2020, 4, 1), APR, 2020, 4, "Abr", 2, 202004), (date(2021, 3, 1), MAR, 2021, 3, "Mar", 1, 202103)},
    "dim_praca": {("A", "A"), ("B", "B"), ("C", "C")},
    "dim_concessionaria": {("R", "R"), ("S", "S")},
    "dim_cobranca": {("MANUAL", "MANUAL"), ("AUTOMATICA", "AUTOMATICA"), ("NAO_INF", "NAO_INF")},
    "dim_sentido": {("NORTE", "NORTE"), ("SUL", "SUL"), ("NAO_INF", "NAO_INF")},
    "dim_veiculo": {("PASSEIO", 2, "PASSEIO_2", "LEVE"), ("COMERCIAL", 3, "COMERCIAL_3", "PESADO"), ("COMERCIAL", 4, "COMERCIAL_4", "PESADO"), ("MOTO", 1, "MOTO_1", "LEVE")},
    "fato_operacional": {(FEB, "A", "MANUAL", "NORTE", 290), (FEB, "A", "AUTOMATICA", "SUL", 10), (MAR, "A", "MANUAL", "NORTE", 310), (FEB, "B", "MANUAL", "NORTE", 100), (FEB, "C", "MANUAL", "NORTE", 0), (APR, "B", "NAO_INF", "NAO_INF", 290)},
    "fato_trafego": {
        (FEB, "A", "R", "PASSEIO_2", 290, 29, 10, 2, 16, 290 / 300),
        (FEB, "A", "R", "COMERCIAL_3", 10, 29, 10 / 29, 3, 81, 10 / 300),
        (MAR, "A", "R", "PASSEIO_2", 310, 31, 10, 2, 16, 1),
        (FEB, "B", "S", "COMERCIAL_4", 100, 29, 100 / 29, 4, 256, 1),
        (FEB, "C", "S", "MOTO_1", 0, 29, 0, 1, 1, None),
        (APR, "B", "S", "PASSEIO_2", 290, 30, 290 / 30, 2, 16, 1),
    },
}


def plain(rows):
    """Rows as tuples in which equal numbers of any type are equal."""
    return [tuple(round(float(x), 9) if isinstance(x, (int, float, Decimal)) else x for x in row) for row in rows]


def values(df):
    found = plain(df.collect())
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def silver(spark):
    return spark.createDataFrame([(r[0], date.fromisoformat(r[1]), *r[2:7], Decimal(r[7])) for r in ROWS], SILVER)


@pytest.fixture(scope="module")
def star(silver):
    return {name: table.cache() for name, table in gold.gold_tables(silver).items()}


@pytest.mark.parametrize("name", TABLES)
def test_gold_table(star, name):
    assert values(star[name]) == set(plain(TABLES[name]))


@pytest.mark.parametrize("name", INDICATORS)
def test_indicator(star, name):
    assert values(getattr(measures, name)(star)) == set(plain(INDICATORS[name]))


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_indicator(star, name):
    assert plain(getattr(measures, name)(star).collect()) == plain(ORDERED[name])


def test_selection_decides_what_shares_refer_to(star):
    assert values(measures.plaza_flow_share(star, {"ano": 2020, "id_concessionaria": ["R", "S"]})) == set(plain([("A", 300, 300 / 690), ("B", 390, 390 / 690), ("C", 0, 0)]))
    assert measures.plaza_flow_share(star, {"ano": 1999}).count() == measures.criticality_table(star, {"ano": 1999}).count() == 0


def test_analyses(star, silver):
    fact = star["fato_trafego"]
    assert values(gold.plaza_share_of_month(fact)) == set(plain([(FEB, "A", 300, 0.75), (FEB, "B", 100, 0.25), (FEB, "C", 0, 0), (APR, "B", 290, 1), (MAR, "A", 310, 1)]))
    gaps = {("B", "2020-03-01")} | {("A", f"2020-{m:02d}-01") for m in range(3, 13)} | {("A", "2021-01-01"), ("A", "2021-02-01")}
    assert values(analytics.month_coverage_gaps(fact)) == gaps
    assert values(analytics.plaza_volume_quantiles(fact)) == set(plain([("R", 300, 300, 310, 310), ("S", 0, 100, 290, 290)]))
    assert values(analytics.criticality_clusters(measures.bottleneck_normalized(star))) == set(plain([("A", A_PRESSURE, 2, A_PRESSURE), ("B", 1, 1, 1)]))
    sold = silver.withColumn("concessionaria", F.when(F.year("mes_ano") == 2021, "S").otherwise(F.col("concessionaria")))
    assert [(r.praca, r.operadores, r.n_operadores) for r in analytics.operator_plaza_collisions(sold).collect()] == [("A", ["R", "S"], 2)]

    slope = {"A": (10 - 300 / 29) / 13, "B": (290 / 30 - 100 / 29) / 2, "C": 0}
    last = {"A": (10, 2, "2021-0{}-01", 3), "B": (290 / 30, 2, "2020-0{}-01", 4), "C": (0, 1, "2020-0{}-01", 2)}
    wanted = [(p, last[p][2].format(last[p][3] + h), h, last[p][0] + slope[p] * h, last[p][1]) for p in "ABC" for h in (1, 2, 3)]
    assert {(r[:3], round(r[3], 6), r[4]) for r in values(analytics.vmd_forecast(fact))} == {(r[:3], round(r[3], 6), r[4]) for r in plain(wanted)}


def test_anomalies_lie_far_from_the_median_month(spark):
    rows = [("A", f"2020-0{i}-01", v) for i, v in enumerate([10, 11, 9, 10, 100], start=1)] + [("B", f"2020-0{i}-01", 5) for i in range(1, 5)]
    found = analytics.monthly_volume_anomalies(spark.createDataFrame(rows, "id_praca string, id_tempo string, volume_total int"))
    assert values(found) == set(plain([("A", "2020-05-01", 100, 10, 90)]))


def test_keys_without_a_dimension_row_are_counted(star):
    short = star | {"dim_praca": star["dim_praca"].where("praca <> 'A'")}
    orphans = {tuple(r) for r in quality.orphan_keys(short, gold.FACT_KEYS).collect()} - {tuple(r) for r in quality.orphan_keys(star, gold.FACT_KEYS).collect()}
    assert {(r[0], r[1], r[-1]) for r in orphans} == {("fato_trafego", "id_praca", 3), ("fato_operacional", "id_praca", 3)}


def test_ranks_equal_a_sort_of_all_rows(spark):
    numbers = [None if i % 50 == 0 else i * i % 700 for i in range(3000)]
    table = spark.createDataFrame(list(enumerate(numbers)), "i int, v int").repartition(5)
    known = sorted((v for v in numbers if v is not None), reverse=True)
    wanted = {v: known.index(v) + 1 for v in set(known)} | {None: len(known) + 1}
    assert {r.i: r.r for r in with_rank(table, "r", "v").collect()} == {i: wanted[v] for i, v in enumerate(numbers)}
