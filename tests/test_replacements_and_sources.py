"""Replaced files, the sources of Silver's values, older layouts and daily reports; all lines are made up for the test."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.traffic import HEADER, found, line, sources
from tollgauge.functions.columns import RAW_FIELDS
from tollgauge.operators import bronze, daily, older_layout, provenance
from tollgauge.operators.silver import SILVER_COLUMNS, silver
from tollgauge.plans import layers, replacements
from tollgauge.sources.warehouse import default_root

FILES = {
    "pracas_2021.csv": (2, [HEADER, line(volume="5"), line(volume="9"), line(plaza="P2"), line(way="")]),
    "pracas_2021_consolidado.csv": (3, [HEADER, line(volume="5"), line(volume="7"), line(volume="7"), line(plaza="P3", way="")]),
    "pracas_2022.csv": (3, [HEADER, line(volume="9"), line("01/01/2022"), line(way="", volume="6")]),
    "pracas_2023.csv": (4, ["a;b"]),
}


def plain(rows):
    return [tuple(int(x) if isinstance(x, Decimal) else x for x in row) for row in rows]


def test_tables_follow_replaced_files(spark):
    root = default_root(spark, "replacements")
    steps = [["Praças 2021"], ["Praças 2021", "Praças 2022"], ["Praças 2021 Consolidado", "Praças 2022", "Praças 2023"], ["Praças 2022"], [], ["Praças 2021"]]
    for names in steps:
        src = sources(spark, [(1, 5, names)], FILES)
        stored = replacements.follow_files(spark, src, root)
        assert found(stored[0]) == found(src.bronze())
        assert found(stored[1].select(*SILVER_COLUMNS)) == found(silver(src.bronze()).select(*SILVER_COLUMNS))
        again = replacements.follow_files(spark, src, root)
        assert [table.inputFiles() for table in again] == [table.inputFiles() for table in stored]


def test_a_stopped_run_changes_nothing(spark, monkeypatch):
    root = default_root(spark, "replacements")
    replacements.follow_files(spark, sources(spark, [(1, 5, ["Praças 2021"])], FILES), root)
    store = replacements.write_table

    def stops(df, folder, name):
        if name.endswith("silver"):
            raise OSError("no space left")
        store(df, folder, name)

    monkeypatch.setattr(replacements, "write_table", stops)
    with pytest.raises(OSError):
        replacements.follow_files(spark, sources(spark, [(1, 5, ["Praças 2022"])], FILES), root)
    monkeypatch.undo()
    src = sources(spark, [(1, 5, ["Praças 2021 Consolidado"])], FILES)
    assert found(replacements.follow_files(spark, src, root)[0]) == found(src.bronze())


def test_each_volume_has_its_source(spark):
    src = sources(spark, [(1, 5, ["Praças 2021 Consolidado", "Praças 2022"])], {
        "pracas_2021_consolidado.csv": (2, [HEADER, line(volume="5"), "", line(volume="abc"), line(volume="1.234,00"), line(volume="1234"), line(plaza="P2", axles="?")]),
        "pracas_2022.csv": (3, [line(volume="1234"), line(way="", volume="3"), line(way="", volume="3"), line(way="N/A", volume="8")]),
    })
    rows = provenance.source_trace(src.header_free(), src.accepted())
    assert plain(found(rows.select("sentido", "volume_total", "arquivo_origem", "linha", "linhas_iguais", "linhas_divergentes"))) == [
        ("NORTE", 1234, "pracas_2021_consolidado.csv", 40, 3, 1), (None, 8, "pracas_2022.csv", 30, 1, 2),
    ]


def test_older_layout_is_recovered_once(spark):
    older = ";".join(name for name in RAW_FIELDS if name != "tipo_cobranca")
    src = sources(spark, [(1, 5, ["Praças 2021", "Praças 2022", "Praças 2023"])], {
        "pracas_2021.csv": (1, [older.upper().replace("PRACA", "Praça"), "Rota;01/03/2021;Norte;P1;2;Passeio;50", "Rota;01/02/2021;Norte;P1;2;Passeio;7", "Rota;01/02/2021;Norte;P1;2;Passeio;8;x", "", older]),
        "pracas_2022.csv": (1, [HEADER, line()]),
        "pracas_2023.csv": (1, ["a;b;c;d;e;f;g", "Rota;01/03/2023;Norte;P1;2;Passeio;50"]),
    })
    known = silver(src.bronze())
    files = older_layout.older_files(src.manifest(), src.quarantine(), src.lines)
    rows = older_layout.recovered(src.lines, files, known)
    assert plain(found(rows.select(*SILVER_COLUMNS))) == [("ROTA", date(2021, 2, 1), "P1", "PASSEIO", 2, "NORTE", None, 8)]


def test_new_formats_of_a_later_file(spark):
    src = sources(spark, [(1, 5, ["Praças 2021", "Praças 2022", "Praças 2023"])], {
        "pracas_2021.csv": (1, [HEADER, line(axles="Categoria 3", volume="1234567")]),
        "pracas_2022.csv": (1, [HEADER, line("03/2022", axles="CATEGORIA 4", volume="12345678"), line("2022-03-01"), line("2022-04-01", volume="N/A")]),
        "pracas_2023.csv": (1, [HEADER, line("04/2022", axles="Eixo é")]),
    })
    assert found(provenance.format_drift(src.header_free(), src.accepted()).select("ano", "coluna", "formato", "linhas", "perdidas")) == [
        (2022, "categoria_eixo", "9", 2, 0), (2022, "mes_ano", "99/9999", 1, 0), (2022, "mes_ano", "9999-99-99", 2, 2), (2022, "volume_total", "9", 1, 0),
        (2023, "categoria_eixo", "A A", 1, 1),
    ]


def test_weekdays_and_their_peaks(spark):
    src = sources(spark, [(1, 1, [])], {"diario_2021.csv": (1, [
        HEADER, line("01/03/2021", "6"), line("01/03/2021", "2", kind="Comercial"), line("08/03/2021", "8"), line("15/03/2021", "2"), line("02/03/2021", "2"), line("02/03/2021", "0", plaza="P2"),
    ])})
    rows = daily.weekday_peaks(daily.daily_volumes(src.landed, src.lines))
    assert plain(found(rows.drop("concessionaria"))) == [
        ("P1", 1, 3, 6.0, 1.2, pytest.approx(1 / 9), 8, date(2021, 3, 1)), ("P1", 2, 1, 2.0, 0.4, 0.0, 2, date(2021, 3, 2)), ("P2", 2, 1, 0.0, None, None, 0, date(2021, 3, 2)),
    ]


@pytest.mark.parametrize(("reports", "volume", "stated"), [
    ([("01/03/2021", 9), ("01/03/2021", 4)], 9, 9),  # a total
    ([("02/03/2021", 10), ("02/03/2021", 8), ("03/03/2021", 12)], 22, 12),
    ([("01/03/2021", 10), ("01/03/2021", 7), ("02/03/2021", 10), ("03/03/2021", 12)], 32, 12),  # the 1st is a day like the others
    ([("01/03/2021", 11), ("02/03/2021", 10), ("03/03/2021", 12)], 22, 12),  # half of the sum: a total, but a smaller one
    ([("01/03/2021", 90), ("01/03/2021", 3), ("02/03/2021", 10)], 90, 90),
    ([("03/2021", 5), ("02/03/2021", 10)], 10, 10),
])
def test_days_are_added_up(spark, reports, volume, stated):
    src = sources(spark, [(1, 5, ["Praças 2021"])], {"pracas_2021.csv": (1, [HEADER, *[line(month, str(count)) for month, count in reports]])})
    rows = daily.with_days_added_up(bronze.header_free_rows(src.lines, src.accepted()))
    assert plain(found(rows.select("volume_total", "volume_silver"))) == [(volume, stated)]


def test_real_tables(spark, odd_dir):
    src = layers.TrafficSources.load(spark, odd_dir)
    rows = silver(src.bronze())
    assert found(provenance.source_trace(src.header_free(), src.accepted()).select(*SILVER_COLUMNS)) == found(rows.select(*SILVER_COLUMNS))
    assert found(daily.with_days_added_up(src.header_free()).select(*SILVER_COLUMNS[:-1], "volume_silver")) == found(rows.select(*SILVER_COLUMNS))


def test_added_files_need_no_lookup_of_stored_rows(spark, monkeypatch):
    keys, sharing = [], replacements._sharing
    monkeypatch.setattr(replacements, "_sharing", lambda rows, touched, key, how: keys.append(key) or sharing(rows, touched, key, how))
    files = {"pracas_2021.csv": (1, [line(), line(volume="7")]), "pracas_2022.csv": (2, [line(), line(plaza="P2")])}
    root = default_root(spark, "added")
    replacements.follow_files(spark, sources(spark, [(1, 1, ["Praças 2021"])], files), root)
    bronze, _ = replacements.follow_files(spark, sources(spark, [(2, 2, ["Praças 2021", "Praças 2022"])], files), root)
    assert found(bronze.select("praca", "volume_total", "arquivo_origem")) == [("P1", "5", "pracas_2021.csv"), ("P1", "7", "pracas_2021.csv"), ("P2", "5", "pracas_2022.csv")]
    assert RAW_FIELDS not in keys
