"""Refreshes over one folder, and fields and measures at their limits, on hand-made lines."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tollgauge.functions.columns import first_field, split_fields, wear_factor
from tollgauge.operators import measures
from tollgauge.plans import layers
from tollgauge.sources.warehouse import default_root, read_back, table_exists, write_table


def sources(spark, folder, until):
    """The inputs as they were when only files landed before until were there."""
    found = layers.TrafficSources.load(spark, folder)
    return layers.TrafficSources(found.catalog, found.landed.where(F.col("landed_at") < F.lit(until).cast("timestamp_ntz")), found.lines)


def tables(spark, root):
    return {name: sorted(map(str, read_back(spark, root, name).collect())) for name in ("bronze", "silver", "fato_trafego", "dim_praca", "stage_audit")}


def test_refresh_takes_up_new_files_and_finishes_a_stopped_run(spark, small_dir, monkeypatch):
    folder = small_dir
    again, fresh = default_root(spark, "again"), default_root(spark, "fresh")
    early, late = sources(spark, folder, "2025-06-01"), sources(spark, folder, "2099-01-01")
    first = {r["tabela"]: r["linhas"] for r in layers.full_refresh(spark, early, again).collect()}

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:  # the run ends after Bronze
        patch.setattr(layers, "silver_layer", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            layers.full_refresh(spark, late, again)
    second = {r["tabela"]: r["linhas"] for r in layers.full_refresh(spark, late, again).collect()}
    layers.full_refresh(spark, late, fresh)
    assert second["bronze"] > first["bronze"]
    assert tables(spark, again) == tables(spark, fresh)

    with monkeypatch.context() as patch:  # nothing is built twice from the same input
        for name in ("bronze_layer", "silver_layer", "gold_layer"):
            patch.setattr(layers, name, stop)
        assert {r["tabela"]: r["linhas"] for r in layers.full_refresh(spark, late, again).collect()} == second


def test_a_table_counts_as_stored_once_its_write_has_ended(spark):
    root = default_root(spark, "half")
    write_table(spark.range(3), root, "whole")
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/half/000001")
    assert [table_exists(spark, root, name) for name in ("whole", "half", "none")] == [True, False, False]


def test_only_a_quote_that_opens_a_field_protects_separators(spark):
    lines = ['a;b;c', '"a;b";c', 'a;Praca 5" sul;"x;y";', ';"";b', '"open;b', 'a;"say ""hi;"" now";', '']
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    found = {r.i: (r.parts, r.first) for r in rows.select("i", split_fields(F.col("line")).alias("parts"), first_field(F.col("line")).alias("first")).collect()}
    assert [found[i][0] for i in range(len(lines))] == [
        ["a", "b", "c"], ['"a;b"', "c"], ["a", 'Praca 5" sul', '"x;y"', ""], ["", '""', "b"], ['"open', "b"], ["a", '"say ""hi;"" now"', ""], [""],
    ]
    assert all(parts[0] == first for parts, first in found.values())


def test_wear_of_axle_numbers(spark):
    rows = spark.createDataFrame([(0,), (1,), (3,), (55_108,), (55_109,), (None,)], "a int").select(wear_factor(F.col("a")).alias("w"))
    assert [r.w for r in rows.collect()] == [1, 1, 81, 55_108**4, None, None]


def test_pressure_of_plazas_by_hand(spark):
    star = spark.createDataFrame([("A", 100, 1), ("A", 100, 16), ("B", 200, 1), ("C", 0, 81)], "id_praca string, volume_total int, fator_desgaste long")
    found = {r.id_praca: (r.indice_gargalo, r.indice_normalizado) for r in measures.plaza_pressure(star).collect()}
    # volume 400 in all; A: 1700 * 200 / 400, B: 200 * 200 / 400; C has no volume
    assert found == {"A": (850.0, 1.0), "B": (100.0, pytest.approx(2 / 17)), "C": (None, None)}


def test_insight_without_commercial_traffic(spark, monkeypatch):
    star = spark.createDataFrame([("PASSEIO", 10, 1)], "tipo_de_veiculo string, volume_total int, fator_desgaste long")
    monkeypatch.setattr(measures, "traffic_star", lambda gold, selection: star)
    row = measures.commercial_insight({}).first()
    assert (row.pct_volume, row.pct_desgaste) == (0.0, 0.0) and "0.00%" in row.texto


FIELDS = "concessionaria;mes_ano;sentido;praca;tipo_cobranca;categoria_eixo;tipo_de_veiculo;volume_total"


def traffic(month, plaza, volume, kind="Passeio"):
    """A line of traffic, made up for the test."""
    return f"Rota São João;{month};Norte;{plaza};Manual;2;{kind};{volume}"


def catalog(spark, *names):
    resources = [(name, "CSV", f"https://portal.example/{name}") for name in names]
    schema = "snapshot_id long, dataset string, collected_at timestamp_ntz, result struct<resources: array<struct<name: string, format: string, url: string>>>"
    return spark.createDataFrame([(1, "volume", datetime(2024, 1, 1), (resources,))], schema)


def landing_folder(tmp_path, files):
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode("latin-1"))
    return str(tmp_path)


def test_bronze_from_latin_1_files(spark, tmp_path):
    both = traffic("01/03/2021", '"Praça; 1"', "1.000,00")
    folder = landing_folder(tmp_path, {
        "volume_2021.csv": [FIELDS, both, both, "", traffic("01/04/2021", "P2", "7")],
        "volume_2022.csv": [FIELDS.replace("praca", "praça"), both, traffic("01/01/2022", "P2", "8")],
        "volume_2023.csv": [],
    })
    src = layers.TrafficSources.from_landing_folder(catalog(spark, "Volume 2021", "Volume 2022", "Volume 2023"), folder)
    assert [(r.arquivo_origem, r.motivo) for r in src.quarantine().collect()] == [("volume_2023.csv", "vazio")]
    root = default_root(spark, "latin")
    rows = {(r.concessionaria, r.praca, r.volume_total, r.arquivo_origem) for r in layers.bronze_layer(spark, src, root).collect()}
    assert rows == {
        ("Rota São João", "Praça; 1", "1.000,00", "volume_2021.csv"),
        ("Rota São João", "P2", "7", "volume_2021.csv"),
        ("Rota São João", "P2", "8", "volume_2022.csv"),
    }


def test_append_after_a_file_was_replaced_equals_a_full_load(spark, tmp_path):
    shared, gone = traffic("01/03/2021", "P1", "5"), traffic("01/03/2021", "P1", "6")
    folder = landing_folder(tmp_path, {
        "volume_2021.csv": [FIELDS, shared, gone],
        "volume_2022.csv": [FIELDS, shared],
        "volume_2021_consolidado.csv": [FIELDS, traffic("03/2021", "P1", "9")],
    })
    root = default_root(spark, "replaced")
    first = layers.TrafficSources.from_landing_folder(catalog(spark, "Volume 2021", "Volume 2022"), folder)
    assert {r.volume_total for r in layers.bronze_append(spark, first, root).collect()} == {"5", "6"}
    then = layers.TrafficSources.from_landing_folder(catalog(spark, "Volume 2021", "Volume 2021 Consolidado", "Volume 2022"), folder)
    found = {(r.volume_total, r.arquivo_origem) for r in layers.bronze_append(spark, then, root).collect()}
    assert found == {("5", "volume_2022.csv"), ("9", "volume_2021_consolidado.csv")}


def test_gold_refresh_computes_changed_months_only(spark):
    def silver(*rows):
        keyed = [("R", date(2021, month, 1), plaza, "PASSEIO", 2, "NORTE", "MANUAL", Decimal(volume)) for month, plaza, volume in rows]
        return spark.createDataFrame(keyed, "concessionaria string, mes_ano date, praca string, tipo_de_veiculo string, categoria_eixo int, sentido string, tipo_cobranca string, volume_total decimal(18,2)")

    def facts(found):
        return {(r.id_tempo[5:7], r.id_praca, int(r.volume_total), r.participacao_praca) for r in found["fato_trafego"].collect()}

    root = default_root(spark, "months")
    assert facts(layers.refresh_gold_months(spark, silver((1, "A", 10), (2, "A", 20), (3, "B", 30)), root)) == {("01", "A", 10, 1.0), ("02", "A", 20, 1.0), ("03", "B", 30, 1.0)}
    # February changes, March goes and April comes
    found = layers.refresh_gold_months(spark, silver((1, "A", 10), (2, "A", 25), (4, "C", 40)), root)
    assert facts(found) == {("01", "A", 10, 1.0), ("02", "A", 25, 1.0), ("04", "C", 40, 1.0)}
    assert {r.praca for r in found["dim_praca"].collect()} == {"A", "C"}
    runs = {r.mes_ano.month: r.run for r in read_back(spark, root, "gold_months").collect()}
    assert runs[2] == runs[4] != runs[1]
