"""Backfill, daily counts, marts by operator and moving shares against results worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.traffic import HEADER, found, line, silver, sources
from tollgauge.operators import backfill, daily, gold, measures
from tollgauge.operators.silver import conformed
from tollgauge.plans import layers, marts
from tollgauge.sources.warehouse import default_root


def test_history_of_collections(spark):
    src = sources(spark, [(5, 2, ["Praças 2021"]), (3, 9, ["Praças 2021", "Praças 2022"]), (8, 9, ["Praças 2021", "Praças 2022"]), (4, 20, ["Praças 2021 Consolidado", "Praças 2022"]), (1, 1, ["Praças 2021"])], {
        "pracas_2021.csv": (2, [HEADER, line("01/03/2021", "5"), line("01/03/2021", "5"), line("01/04/2021", "6")]),
        "pracas_2022.csv": (9, [HEADER, line("01/03/2021", "9"), line("01/01/2022", "1"), line("01/01/2022", "2", plaza="P2")]),
        "pracas_2021_consolidado.csv": (12, [HEADER, line("03/2021", "7")]),
    })
    files = backfill.files_by_collection(src.catalog, src.landed, src.lines)
    rows = found(backfill.monthly_history(files, backfill.file_volumes(src.lines, files)))
    # collection 1 had no file yet; 3 and 8 have the same ones; in 4, April is gone
    number = lambda x: None if x is None else int(x)
    assert [(i, month, keys, int(now), number(before)) for i, month, keys, now, before in rows] == [
        (3, "2021-03-01", 1, 9, 5), (3, "2021-04-01", 1, 6, 6), (3, "2022-01-01", 2, 3, None),
        (4, "2021-03-01", 1, 9, 9), (4, "2022-01-01", 2, 3, 3),
        (5, "2021-03-01", 1, 5, None), (5, "2021-04-01", 1, 6, None),
        (8, "2021-03-01", 1, 9, 9), (8, "2021-04-01", 1, 6, 6), (8, "2022-01-01", 2, 3, 3),
    ]


def test_last_collection_equals_silver(spark, odd_dir):
    src = layers.TrafficSources.load(spark, odd_dir)
    files = backfill.files_by_collection(src.catalog, src.landed, src.lines)
    history = backfill.monthly_history(files, backfill.file_volumes(src.lines, files))
    last = backfill.collections(src.catalog).orderBy(F.desc("seq")).first()["snapshot_id"]
    months = layers.stored_silver(spark, src).groupBy(F.date_format("mes_ano", "yyyy-MM-dd").alias("id_tempo")).agg(F.count("*"), F.sum("volume_total").cast("decimal(38,2)"))
    assert found(history.where(F.col("snapshot_id") == last).select("id_tempo", "chaves", "volume_total")) == found(months)


def test_daily_counts_beside_monthly_ones(spark):
    src = sources(spark, [(1, 1, [])], {
        "diario_2021.csv": (1, [HEADER, line("01/03/2021", "5"), line("01/03/2021", "4"), line("02/03/2021", "6"), line("02/03/2021", "1", way="Sul"), line("03/2021", "99"), line("05/04/2021", "8", operator=" ")]),
        "diario_consolidado_2021.csv": (1, [HEADER, line("03/03/2021", "50")]),
        "diario_curto.csv": (1, ["a;b", line("04/03/2021", "60")]),
    })
    monthly = silver(spark, {"mes_ano": date(2021, 3, 1), "volume_total": 7}, {"mes_ano": date(2021, 3, 1), "volume_total": 8, "sentido": "SUL"})
    rows = found(daily.daily_monthly_reconciliation(daily.daily_volumes(src.landed, src.lines), monthly))
    assert [tuple(int(x) if isinstance(x, Decimal) else x for x in row) for row in rows] == [("", "P1", date(2021, 4, 1), 1, 8, None, None), ("ROTA", "P1", date(2021, 3, 1), 2, 12, 15, 3)]


def test_marts_are_named_after_silver_is_added_up(spark, monkeypatch):
    plans, fact = [], gold.operational_fact

    def noted(rows, within):
        plans.append(rows._jdf.queryExecution().analyzed().toString())
        return fact(rows, within)

    monkeypatch.setattr(gold, "operational_fact", noted)
    marts.write_marts(silver(spark, {"mes_ano": date(2021, 4, 1)}), default_root(spark, "named_marts"))
    assert plans and "xxhash64" not in plans[0]


def test_marts_keep_operators_apart(spark):
    march, april = {"mes_ano": date(2021, 3, 1)}, {"mes_ano": date(2021, 4, 1)}
    rows = silver(
        spark, march | {"volume_total": 30}, april | {"volume_total": 10, "tipo_cobranca": None}, march | {"concessionaria": "VIA/Ç", "volume_total": 5},
        march | {"concessionaria": None, "volume_total": 2}, march | {"concessionaria": "", "volume_total": 0},
    )
    root = default_root(spark, "marts")
    marts.write_marts(rows, root)
    payments = {(r.id_concessionaria, r.id_tempo, r.id_cobranca): (r.ano, r.trimestre, int(r.volume_total), r.participacao_ano) for r in marts.operator_payments(spark, root).collect()}
    assert payments == {
        ("ROTA", "2021-03-01", "MANUAL"): (2021, 1, 30, 0.75), ("ROTA", "2021-04-01", "NAO_INF"): (2021, 2, 10, 0.25),
        ("VIA/Ç", "2021-03-01", "MANUAL"): (2021, 1, 5, 1.0), ("NAO_INF", "2021-03-01", "MANUAL"): (2021, 1, 2, 1.0), ("", "2021-03-01", "MANUAL"): (2021, 1, 0, None),
    }
    # each mart holds what its operator alone would give
    rota = F.col("id_concessionaria") == "ROTA"
    alone = gold.gold_tables(rows.where("concessionaria = 'ROTA'"))
    for name in gold.GOLD_TABLES:
        assert found(marts.read_marts(spark, root, name, rota).select(*alone[name].columns)) == found(alone[name])

    # a new run for one operator leaves the others alone
    marts.write_marts(silver(spark, april | {"concessionaria": "VIA/Ç", "volume_total": 6}), root)
    volumes = marts.operator_payments(spark, root).groupBy("id_concessionaria").agg(F.sum("volume_total").cast("int"))
    assert found(volumes) == [("", 0), ("NAO_INF", 2), ("ROTA", 40), ("VIA/Ç", 6)]
    plan = marts.read_marts(spark, root, "fato_trafego", rota)._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan


def test_gold_of_a_silver_from_elsewhere(spark):
    march = {"mes_ano": date(2021, 3, 1)}
    rows = silver(spark, march | {"categoria_eixo": None, "volume_total": 4}, march | {"categoria_eixo": 0, "volume_total": 3}, march | {"praca": None, "volume_total": 2})
    supplied = rows.select(F.lit(7).alias("index"), F.col("volume_total").cast("double"), *reversed(rows.columns[:-1]))
    facts = gold.traffic_fact(conformed(supplied)).collect()
    assert sorted((r.id_praca, r.id_veiculo, int(r.volume_total), r.fator_desgaste) for r in facts) == [("NAO_INF", "PASSEIO_2", 2, 16), ("P1", "PASSEIO_0", 7, 1)]
    with pytest.raises(ValueError, match="lacks praca, volume_total"):
        conformed(supplied.drop("praca", "volume_total"))


def months(spark, *rows):
    """Gold of one plaza from (year, month, vehicle type, volume)."""
    return gold.gold_tables(silver(spark, *[{"mes_ano": date(y, m, 1), "tipo_de_veiculo": kind, "volume_total": volume} for y, m, kind, volume in rows]))


def test_heavy_share_over_twelve_calendar_months(spark):
    rows = [(2020, 1, "COMERCIAL", 10), (2020, 2, "PASSEIO", 30), (2021, 1, "PASSEIO", 10), (2021, 12, "COMERCIAL", 30), (2022, 12, "PASSEIO", 0), (2024, 12, "PASSEIO", 1)]
    shares = {r.id_tempo[:7]: (int(r.volume_12m), int(r.volume_pesado_12m), r.pct_pesados_12m, r.pct_pesados_anterior) for r in measures.heavy_share_monitor(months(spark, *rows)).collect()}
    assert shares == {
        "2020-01": (10, 10, 1.0, None), "2020-02": (40, 10, 0.25, None), "2021-01": (40, 0, 0.0, 1.0), "2021-12": (40, 30, 0.75, 0.25),
        "2022-12": (0, 0, None, 0.75), "2024-12": (1, 0, 0.0, None),
    }


def test_emerging_bottlenecks_and_payment_gaps(spark):
    def row(year, plaza, axles, volume, payment="MANUAL"):
        return {"mes_ano": date(year, 1, 1), "praca": plaza, "categoria_eixo": axles, "volume_total": volume, "tipo_cobranca": payment}

    tables = gold.gold_tables(silver(
        spark, row(2020, "A", 2, 100), row(2020, "B", 2, 10, "AUTOMÁTICA"), row(2021, "A", 2, 10), row(2021, "B", 2, 100, "AUTOMATICA"), row(2021, "B", 2, 100),
        row(2023, "A", 2, 100), row(2023, "B", 2, 0),
    ))
    # indices are V * V * 16 over the year's volume: the smaller plaza has a hundredth or a 400th of the larger one's
    assert [(r.id_praca, r.ano, r.indice_anterior, r.indice_normalizado, r.categoria_anterior, r.categoria_gargalo) for r in measures.emerging_bottlenecks(tables).collect()] == [
        ("B", 2021, pytest.approx(0.01), 1.0, "Baixa Pressão", "Alta Pressão")
    ]
    gaps = {(r.ano, r.id_praca): (int(r.volume_automatico), r.pct_automatico, r.categoria_gargalo) for r in measures.automatic_payment_gaps(tables).collect()}
    assert gaps == {
        (2020, "A"): (0, 0.0, "Alta Pressão"), (2020, "B"): (10, 1.0, "Baixa Pressão"), (2021, "A"): (0, 0.0, "Baixa Pressão"), (2021, "B"): (100, 0.5, "Alta Pressão"),
        (2023, "A"): (0, 0.0, "Alta Pressão"), (2023, "B"): (0, None, None),
    }
