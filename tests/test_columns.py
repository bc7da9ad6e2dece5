"""Parsing of raw fields: numbers, months, axle categories and labels."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tollgauge.functions.columns import extract_int, parse_br_number, parse_month, standardize_label, strip_edges, wear_factor


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_brazilian_numbers(spark):
    values = ["1.234,00", " 12,5 ", "12.5", "-3", "0", "abc", "-", "N/A", "NaN", "1,2,3", "", None, "+7", "1.234.567,891"]
    expected = [
        Decimal("1234.00"),
        Decimal("12.50"),
        Decimal("125.00"),
        Decimal("-3.00"),
        Decimal("0.00"),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        Decimal("7.00"),
        Decimal("1234567.89"),
    ]
    assert _one_column(spark, values, parse_br_number) == expected


def test_months(spark):
    values = ["01/03/2021", "3/2021", "1/3/2021", "15/07/2019", "2021-03-01", "01/13/2021", "31/02/2020", "01/01/0202", "sem data", "", None, " 05/2024 ", "01/03/21"]
    expected = [
        dt.date(2021, 3, 1),
        dt.date(2021, 3, 1),
        dt.date(2021, 3, 1),
        dt.date(2019, 7, 1),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        dt.date(2024, 5, 1),
        None,
    ]
    assert _one_column(spark, values, parse_month) == expected


def test_axle_categories(spark):
    values = ["2", "Categoria 3", "Veículo Comercial 6 eixos", "Moto", "Outros", "2,5", "-4", "Categoria", "", None]
    assert _one_column(spark, values, extract_int) == [2, 3, 6, None, None, 2, 4, None, None, None]


def test_labels_trim_unicode_space_and_upper_case(spark):
    values = ["  Automática\t", " Rota Norte ", "norte sul", None]
    assert _one_column(spark, values, standardize_label) == ["AUTOMÁTICA", "ROTA NORTE", "NORTE SUL", None]


def test_outer_white_space_of_any_kind_is_removed(spark):
    points = [chr(p) for p in range(1, 0x3100)]
    texts = [text for p in points for text in (p, f"{p}a", f"a{p}", f"{p} a{p}b {p}")] + ["", None]
    assert _one_column(spark, texts, strip_edges) == [None if text is None else text.strip() for text in texts]
    plan = spark.createDataFrame([("a",)], "v string").select(strip_edges(F.col("v")))._jdf.queryExecution().analyzed().toString()
    assert "CASE WHEN" in plan  # clean texts aren't searched


def test_wear_factor_reads_zero_as_one(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (9,)], "a int")
    assert [r[0] for r in df.select(wear_factor(F.col("a"))).collect()] == [1, 1, 16, 6561]
