"""Merging into a stored Bronze or Silver equals rebuilding it from all rows.

The rows below are made up for the test; they include repeated tuples, null
fields, a conflicting volume and a tuple that a later-loaded earlier-year
file shares with the stored rows.
"""

from __future__ import annotations

from tollgauge.functions.columns import RAW_FIELDS
from tollgauge.operators import bronze as bronze_ops
from tollgauge.operators import silver as silver_ops

RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_FIELDS)


def _raw(spark, rows):
    return spark.createDataFrame(rows, f"{RAW_SCHEMA}, arquivo_origem string, arquivo_original string, ano int, line_no bigint")


def _accepted(spark):
    return spark.createDataFrame(
        [(2020, "a_2020.csv", "A 2020"), (2021, "a_2021.csv", "A 2021"), (2022, "a_2022.csv", "A 2022")],
        "ano int, file_name string, arquivo_original string",
    )


ROW_A = ("Rota", "01/03/2021", "Norte", "P1", "Manual", "2", "Passeio", "1.000,00")
ROW_B = ("Rota", "01/03/2021", "Norte", "P1", "Manual", "2", "Passeio", "1.200,00")
ROW_C = ("Rota", "01/04/2021", None, "P2", "AUTOMATICA", "Categoria 3", "Comercial", "50")
ROW_D = ("Rota", "sem data", "Sul", "P2", "Manual", "2", "Passeio", "7")


def _rows(spark):
    old = _raw(
        spark,
        [
            (*ROW_A, "a_2021.csv", "A 2021", 2021, 1),
            (*ROW_A, "a_2021.csv", "A 2021", 2021, 2),
            (*ROW_C, "a_2021.csv", "A 2021", 2021, 3),
            (*ROW_D, "a_2022.csv", "A 2022", 2022, 1),
        ],
    )
    new = _raw(
        spark,
        [
            (*ROW_A, "a_2020.csv", "A 2020", 2020, 5),
            (*ROW_B, "a_2020.csv", "A 2020", 2020, 6),
            (*ROW_C, "a_2020.csv", "A 2020", 2020, 7),
        ],
    )
    return old, new


def test_bronze_merge_equals_full_deduplication(spark):
    old, new = _rows(spark)
    accepted = _accepted(spark)
    stored = bronze_ops.deduplicate(old, accepted)
    merged = bronze_ops.merge_new_rows(stored, new, accepted)
    full = bronze_ops.deduplicate(old.unionByName(new), accepted)
    assert merged.count() == full.count() == 4
    assert merged.exceptAll(full).count() == 0
    lineage = {r["volume_total"]: r["arquivo_origem"] for r in merged.collect()}
    assert lineage["1.000,00"] == "a_2020.csv"


def test_bronze_loaded_files_lists_stored_files(spark):
    old, _ = _rows(spark)
    stored = bronze_ops.deduplicate(old, _accepted(spark))
    assert sorted(r[0] for r in bronze_ops.loaded_files(stored).collect()) == ["a_2021.csv", "a_2022.csv"]


def test_silver_upsert_equals_rebuild(spark):
    old, new = _rows(spark)
    accepted = _accepted(spark)
    old_bronze = bronze_ops.deduplicate(old, accepted)
    new_bronze = bronze_ops.deduplicate(new, accepted)
    stored = silver_ops.silver(old_bronze)
    merged = silver_ops.upsert(stored, new_bronze)
    full = silver_ops.silver(bronze_ops.deduplicate(old.unionByName(new), accepted))
    assert merged.count() == full.count() == 2
    assert merged.exceptAll(full).count() == 0
    assert full.exceptAll(merged).count() == 0
    volumes = sorted(float(r["volume_total"]) for r in merged.collect())
    assert volumes == [50.0, 1200.0]
