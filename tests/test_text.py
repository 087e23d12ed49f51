"""Text rules: white space, NA tokens, numbers, dates and number printing."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyline.functions.text import (
    ISO_DATE_SHAPE, decimal_text, null_if_na_token, percent_text, plain_number, strip_space,
)


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def test_strip_and_tokens(spark):
    vals = [" North ", "\tNorth ", "　", "", "NA", "n/a", "null", "None", "-", None]
    df = one_col(spark, vals, "string").select(
        strip_space(F.col("x")).alias("s"), null_if_na_token(F.col("x")).alias("t"))
    got = [(r.s, r.t) for r in df.collect()]
    assert [s for s, _ in got] == ["North", "North", "", "", "NA", "n/a", "null", "None", "-", None]
    assert [t for _, t in got] == [" North ", "\tNorth ", "　", None, None, None, None, None, "-", None]


def test_plain_numbers(spark):
    vals = ["1e3", " 42 ", "1,200", "inf", "0x10", "NaN", "-7", "+5", ".5", "5.", "abc",
            "١٢", "12d", "57.0", None]
    got = [r[0] for r in one_col(spark, vals, "string").select(plain_number(F.col("x"))).collect()]
    assert got == [1000.0, 42.0, None, None, None, None, -7.0, 5.0, 0.5, 5.0, None, None, None, 57.0, None]


def test_date_shape(spark):
    vals = ["2025-12-01", "2025-13-45", "2025-12-5", "01-12-2025", "2025-12-01\n", "2025-12-01 "]
    got = [r[0] for r in one_col(spark, vals, "string").select(F.col("x").rlike(ISO_DATE_SHAPE)).collect()]
    assert got == [True, True, False, False, False, False]


def test_number_printing(spark):
    vals = [500.0, 33.75, 1e7, 12.5, 46.0, 0.0713, None]
    df = one_col(spark, vals, "double").select(decimal_text(F.col("x")), percent_text(F.col("x")))
    got = [tuple(r) for r in df.collect()]
    assert got == [
        ("500.0", "50000.0%"), ("33.75", "3375.0%"), ("10000000.0", "1000000000.0%"),
        ("12.5", "1250.0%"), ("46.0", "4600.0%"), ("0.0713", "7.1%"), (None, "N/A"),
    ]


def test_doubles_print_with_all_digits(spark):
    from decimal import Decimal

    values = [0.0, 1.0, 46.0, 33.75, 1.123456789012, 1e30, 1.5e-7, 123456789.125, 1e7, 0.001, 2.5e20,
              1.7976931348623157e308, 2.2250738585072014e-308, -12.5, -1e-9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", decimal_text(F.col("x")).alias("t")).collect():
        assert float(r.t) == r.x and "E" not in r.t and "." in r.t
        assert Decimal(r.t) == Decimal(repr(r.x))


def test_percentages_round_half_up(spark):
    from decimal import ROUND_HALF_UP, Decimal

    df = spark.range(20_001).select((F.col("id") / 10_000).alias("p"))
    for r in df.select("p", percent_text(F.col("p")).alias("t")).collect():
        exact = (Decimal(repr(r.p)) * 100).quantize(Decimal("0.1"), ROUND_HALF_UP)
        assert r.t == f"{exact}%"
