"""Catalog, landing and quality reports against results worked out by hand."""

from __future__ import annotations

import csv
import json
import sys
import unicodedata
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.traffic import HEADER, found, line, silver, sources
from tollgauge.functions.columns import fold_ascii
from tollgauge.operators import quality
from tollgauge.operators import silver as silver_ops
from tollgauge.plans import layers, reports
from tollgauge.sources import catalog, landing
from tollgauge.sources.warehouse import default_root, stored_path, write_report

BRONZE = "categoria_eixo string, volume_total string, tipo_de_veiculo string"


@pytest.fixture(scope="module")
def src(spark):
    """Two collections; of the files that the later one chooses, one isn't there, one is empty and one has seven fields."""
    both, twice = line(volume="7"), line(volume="8")
    names = ["Praças 2015", "Praças 2020", "Diário 2021", "Praças 2021", "Praças 2021 Consolidado", "Praças 2022", "Praças 2023", "Praças 2024", "Sem ano"]
    return sources(spark, [(2, 20, names), (1, 10, ["Praças 2020", "Antigo 2020"])], {
        "pracas_2020.csv": (1, [HEADER, both, twice, twice, "", twice]),
        "pracas_2021_consolidado.csv": (2, [HEADER.replace("concessionaria", "Concessionaria"), both, twice, line(volume="9"), HEADER]),
        "pracas_2022.csv": (3, []),
        "pracas_2023.csv": (4, ["a;b;c;d;e;f;g", both]),
    })


def test_folding_equals_unicode_decomposition(spark):
    points = [chr(p) for p in range(1, sys.maxunicode + 1) if not 0xD800 <= p < 0xE000]
    texts = ["".join(points[i : i + 200]) for i in range(0, len(points), 200)] + ["São João ﬁm ½", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", fold_ascii("t").alias("folded")).collect()
    for row in rows:
        assert row.folded == (None if row.t is None else unicodedata.normalize("NFKD", row.t).encode("ascii", "ignore").decode().lower())


def test_catalog_reports(src):
    assert found(catalog.csv_candidates_by_year(src.catalog)) == [
        (2015, ["Praças 2015"], 1), (2020, ["Praças 2020"], 1), (2021, ["Diário 2021", "Praças 2021", "Praças 2021 Consolidado"], 3),
        (2022, ["Praças 2022"], 1), (2023, ["Praças 2023"], 1), (2024, ["Praças 2024"], 1),
    ]
    log = found(catalog.resource_log(src.catalog))
    assert len(log) == 11 and log[0] == (1, 0, "Praças 2020", "pracas 2020", "CSV", "https://portal.example/Praças 2020", datetime(2024, 1, 10))
    assert [(r.ano, r.tipo, r.arquivo_origem) for r in src.manifest().collect()][:2] == [(2020, "normal", "pracas_2020.csv"), (2021, "consolidado", "pracas_2021_consolidado.csv")]
    assert found(catalog.pending_files(src.manifest(), src.landed)) == [(2024, "pracas_2024.csv", "https://portal.example/Praças 2024")]


def test_reasons_to_reject_files(src):
    assert found(src.quarantine()) == [(2022, "pracas_2022.csv", "vazio", None), (2023, "pracas_2023.csv", "colunas", 7), (2024, "pracas_2024.csv", "ausente", None)]
    assert found(src.accepted()) == [(2020, "pracas_2020.csv", "Praças 2020"), (2021, "pracas_2021_consolidado.csv", "Praças 2021 Consolidado")]


def test_bronze_counts_its_steps_and_copies(spark, src):
    root = default_root(spark, "steps")
    bronze = layers.write_bronze(spark, src, root)
    assert found(bronze.select("volume_total", "arquivo_origem", "linha_origem", "copias")) == [("7", "pracas_2020.csv", 10, 2), ("8", "pracas_2020.csv", 20, 4), ("9", "pracas_2021_consolidado.csv", 30, 1)]
    copies = found(layers.duplicate_rows(src, bronze).select("volume_total", "arquivo_origem", "line_no"))
    assert copies == [("7", "pracas_2021_consolidado.csv", 10), ("8", "pracas_2020.csv", 30), ("8", "pracas_2020.csv", 50), ("8", "pracas_2021_consolidado.csv", 20)]
    layers.write_silver(bronze, root)
    assert found(layers.stage_audit(spark, root)) == [
        (1, "leitura", 11, 10, 1), (2, "cabecalhos", 10, 7, 3), (3, "deduplicacao", 7, 3, 4), (4, "chaves_nulas", 3, 3, 0), (5, "consolidacao", 3, 1, 2), (6, "invalidos", 1, 1, 0),
    ]


def test_copies_are_looked_up_only_where_bronze_does_not_tell_them(spark, src):
    bronze = layers.write_bronze(spark, src, default_root(spark, "copies"))
    copies = [("7", "pracas_2021_consolidado.csv", 10), ("8", "pracas_2020.csv", 30), ("8", "pracas_2020.csv", 50)]
    first = layers.duplicate_rows(src, bronze, 1)
    assert found(first.select("volume_total", "arquivo_origem", "line_no")) == copies  # not the one behind the first last copy
    only_headers = layers.TrafficSources(src.catalog, src.landed, src.lines.where("line_no = 0"))
    assert found(layers.duplicate_rows(only_headers, bronze).select("volume_total", "arquivo_origem", "line_no")) == copies[:1]


def test_steps_without_any_file(spark):
    root = default_root(spark, "nothing")
    layers.write_silver(layers.write_bronze(spark, sources(spark, [(1, 1, ["Praças 2020"])], {"other.csv": (1, [HEADER])}), root), root)
    assert [tuple(r)[2:] for r in layers.stage_audit(spark, root).collect()] == [(0, 0, 0)] * 6


def test_conflicts_and_keys(spark):
    bronze = spark.createDataFrame([tuple(line(**row).split(";")) for row in ({"volume": "5"}, {"volume": "7,50"}, {"volume": "x"}, {"plaza": "P2"}, {"plaza": "P2", "volume": "5,00"}, {"plaza": "P3", "month": "?"})], HEADER.replace(";", " string,") + " string")
    assert [(r.praca, r.qtd_valores, float(r.volume_min), float(r.volume_max)) for r in silver_ops.conflict_groups(bronze).collect()] == [("P1", 2, 5.0, 7.5)]
    march = date(2021, 3, 1)
    assert found(silver_ops.key_check(silver(spark, {"mes_ano": march}, {"mes_ano": march, "volume_total": 3}, {"praca": None}, {"praca": None}, {"praca": "P2"}))) == [(5, 3, 2)]


def test_keys_are_compared_only_if_checksums_repeat(spark, monkeypatch):
    march, checks, check = date(2021, 3, 1), [], silver_ops.key_check
    monkeypatch.setattr(silver_ops, "key_check", lambda df: checks.append(df) or check(df))
    bronze = spark.createDataFrame([tuple(line(plaza=plaza).split(";")) for plaza in "AB"], HEADER.replace(";", " string,") + " string")
    stored = layers.silver_layer(spark, bronze, default_root(spark, "unique"))
    assert stored.count() == 2 and not checks
    monkeypatch.setattr(layers, "write_silver", lambda *_: silver(spark, {"mes_ano": march}, {"mes_ano": march, "volume_total": 3}))
    with pytest.raises(ValueError, match="1 rows repeat"):
        layers.silver_layer(spark, bronze, default_root(spark, "repeated"))
    # two keys with one checksum, as a null adds nothing to it
    monkeypatch.setattr(layers, "write_silver", lambda *_: silver(spark, {"sentido": None, "tipo_cobranca": "X"}, {"sentido": "X", "tipo_cobranca": None}))
    assert layers.silver_layer(spark, bronze, default_root(spark, "alike")).count() == 2 and len(checks) == 2


def test_profiles_of_raw_values(spark):
    rows = spark.createDataFrame([("2", "1.5", "b"), ("Moto", "1,5", "a"), (None, None, "b"), ("-4", "", "c"), (" 2", "7", None)], BRONZE)
    assert [tuple(r) for r in quality.null_profile(rows).collect()] == [("categoria_eixo", 1, 20.0), ("volume_total", 1, 20.0), ("tipo_de_veiculo", 1, 20.0)]
    assert found(quality.mixed_type_profile(rows)) == [("categoria_eixo", 2, 2), ("volume_total", 2, 2)]
    assert found(quality.value_sample(rows, ["tipo_de_veiculo"], n=2)) == [("tipo_de_veiculo", "a"), ("tipo_de_veiculo", "b")]
    assert [r.tipo_de_veiculo for r in quality.first_rows(rows.dropna(), [F.desc("tipo_de_veiculo")], 2).collect()] == ["c", "b"]


def test_reports_are_text_with_a_header(spark):
    root = default_root(spark, "report")
    write_report(spark.createDataFrame([(1, 'a,"b"'), (2, None)], "n int, t string").coalesce(1), root, "small")
    text = "".join(p.read_text() for p in Path(stored_path(spark, root, "small").removeprefix("file:")).glob("*.csv"))
    assert list(csv.reader(text.splitlines(), escapechar="\\")) == [["n", "t"], ["1", 'a,"b"'], ["2", ""]]


def test_catalog_documents(spark, tmp_path):
    listed = [{"name": "Praças 2021", "format": "CSV", "url": "u", "size": 3}, {"name": "Praças 2021 Consolidado", "format": "csv", "url": None}, {"name": None}]
    whole = json.dumps({"success": True, "result": {"resources": listed}}, indent=1)
    texts = {"a.json": whole, "b.json": whole[:-1], "c.json": whole + "{}", "d.json": '{"result": {}}', "e.json": '{"result": {"resources": []}}', "f.json": "", "g.json": f"{whole},{whole}", "h.json": f"\n{whole}\n"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    rows = reports.catalog_document_intake(spark, str(tmp_path)).collect()
    assert sorted(r.documento for r in rows if not r.valido) == ["b.json", "c.json", "d.json", "f.json", "g.json"]
    assert all(tuple(r)[2:] == (None,) * 6 for r in rows if not r.valido)
    wanted = [(0, "Praças 2021", "pracas 2021", "CSV", "u", False), (1, "Praças 2021 Consolidado", "pracas 2021 consolidado", "csv", None, True), (2, None, None, None, None, False)]
    assert [sorted(tuple(r)[2:] for r in rows if r.valido and r.documento == name) for name in ("a.json", "h.json")] == [wanted] * 2


def test_labels_that_differ_in_spelling(spark):
    rows = silver(spark, {"praca": "PRAÇA 1"}, {"praca": "PRACA-1", "volume_total": 4}, {"praca": "PRACA-1"}, {"praca": "PRAÇA 2"}, {"praca": "--"}, {"praca": "!"}, {"praca": None})
    assert [(r.coluna, r.forma, r.rotulo, r.linhas, int(r.volume_total)) for r in quality.label_spelling_groups(rows).orderBy("rotulo").collect()] == [
        ("praca", "praca1", "PRACA-1", 2, 5), ("praca", "praca1", "PRAÇA 1", 1, 1)
    ]


def test_labels_are_folded_once_each(spark):
    rows = silver(spark, {"praca": "PRAÇA 1"}, {"praca": "PRACA-1"})
    plan = quality.label_spelling_groups(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "translate(" not in plan


def test_files_with_glob_characters(spark, tmp_path):
    (tmp_path / "a[1]{x}.csv").write_bytes("é\n".encode("latin-1"))
    (tmp_path / "a1x.csv").write_text("other")
    assert [r.line for r in landing.read_landed_files(spark, str(tmp_path), ["a[1]{x}.csv"]).collect()] == ["é"]
