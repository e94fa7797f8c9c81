"""Lenient typing of raw text: dates, amounts, rates, integer terms and GSTINs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from procurelens.functions import gstin_is_valid, normalize_gstin, parse_date, parse_decimal, parse_double, parse_int


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_dates_accept_only_real_iso_days(spark):
    values = ["2024-02-29", " 2024-01-05\t", "2024-02-30", "2024-4-5", "05/04/2024", "2024-01-05 00:00:00", "N/A", None, ""]
    got = _one_col(spark, values, parse_date)
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 1, 5), None, None, None, None, None, None, None]


def test_amounts_round_half_away_from_zero_and_reject_decorations(spark):
    values = ["85668", "6308.07", " 12.345 ", "-12.345", "+5", ".5", "₹ 997.32", "11,358", "NA", "", None,
              "1e3", "NaN", "Infinity", "12.", "99999999999999999.99", "-2112"]
    got = _one_col(spark, values, parse_decimal)
    assert got == [Decimal("85668.00"), Decimal("6308.07"), Decimal("12.35"), Decimal("-12.35"), Decimal("5.00"),
                   Decimal("0.50"), None, None, None, None, None, None, None, None, None, None, Decimal("-2112.00")]


def test_rates_as_double(spark):
    got = _one_col(spark, ["18", "18.0", "18%", " 5 ", "NaN", None], parse_double)
    assert got == [18.0, 18.0, None, 5.0, None, None]


def test_terms_as_int(spark):
    got = _one_col(spark, ["30", " 45 ", "30 days", "90", "-15", "99999999999", None, "30.0"], parse_int)
    assert got == [30, 45, None, 90, -15, None, None, None]


def test_gstin_normalised_and_checked(spark):
    # Made-up GSTINs in the 15-character layout, plus malformed variants.
    values = ["27ABCDE1234F1Z5", " 27abcde1234f1z5\t", "27ABCDE1234F1Z", "27ABCDE12X4F1Z5", "27ABCDE1234FAZ5", None,
              " 27ABCDE1234F1Z5 "]
    df = spark.createDataFrame([(v,) for v in values], "g string")
    norm = normalize_gstin("g")
    rows = df.select(norm.alias("n"), gstin_is_valid(norm).alias("ok")).collect()
    assert [r.n for r in rows] == ["27ABCDE1234F1Z5", "27ABCDE1234F1Z5", "27ABCDE1234F1Z", "27ABCDE12X4F1Z5",
                                   "27ABCDE1234FAZ5", None, "27ABCDE1234F1Z5"]
    assert [r.ok for r in rows] == [True, True, False, False, False, False, True]
