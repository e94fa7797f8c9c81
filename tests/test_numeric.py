"""Rounding helpers on values that sit on a tie after scaling."""

from __future__ import annotations

from procurelens.functions import round_half_even


def test_tenth_rounds_the_scaled_value_half_to_even(spark):
    df = spark.createDataFrame([(0.15,), (0.25,), (0.35,), (62.45,), (-0.25,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(df.x, 1)).collect()]
    assert got == [0.2, 0.2, 0.4, 62.4, -0.2, None]


def test_scaled_rounding_is_half_even_on_the_scaled_value(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (92.865,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(df.x, 2)).collect()]
    assert got == [0.12, 0.38, round(92.865 * 100) / 100, None]
