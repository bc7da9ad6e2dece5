"""Small inputs for tests: traffic lines and catalogs, all made up."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tollgauge.functions.columns import RAW_FIELDS
from tollgauge.operators.silver import SILVER_COLUMNS
from tollgauge.plans.layers import TrafficSources

HEADER = ";".join(RAW_FIELDS)
CATALOG = "snapshot_id long, dataset string, collected_at timestamp_ntz, result struct<resources: array<struct<name: string, format: string, url: string>>>"
SILVER = "concessionaria string, mes_ano date, praca string, tipo_de_veiculo string, categoria_eixo int, sentido string, tipo_cobranca string, volume_total decimal(18,2)"


def line(month="01/03/2021", volume="5", operator="Rota", plaza="P1", kind="Passeio", axles="2", way="Norte", payment="Manual"):
    return ";".join([operator, month, way, plaza, payment, axles, kind, volume])


def sources(spark, collections, files):
    """collections: (id, day of January 2024, resource names); files: name -> (day that it landed, lines)."""
    resources = [(i, "volume", datetime(2024, 1, day), ([(name, "CSV", f"https://portal.example/{name}") for name in names],)) for i, day, names in collections]
    landed = [(name, datetime(2024, 1, day)) for name, (day, _) in files.items()]
    lines = [(name, 10 * i, text) for name, (_, texts) in files.items() for i, text in enumerate(texts)]
    return TrafficSources(
        spark.createDataFrame(resources, CATALOG),
        spark.createDataFrame(landed, "file_name string, landed_at timestamp_ntz"),
        spark.createDataFrame(lines, "file_name string, line_no long, line string"),
    )


def silver(spark, *rows):
    """Rows given by what differs from a common one."""
    common = dict(zip(SILVER_COLUMNS, ["ROTA", None, "P1", "PASSEIO", 2, "NORTE", "MANUAL", Decimal(1)]))
    rows = [common | row for row in rows]
    return spark.createDataFrame([tuple((row | {"volume_total": Decimal(row["volume_total"])}).values()) for row in rows], SILVER)


def found(df):
    """The rows of df as a sorted list of tuples."""
    return sorted((tuple(row) for row in df.collect()), key=str)
