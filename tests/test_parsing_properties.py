"""Property checks of the lenient parsers against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from procurelens.functions import parse_date, parse_decimal, parse_int
from procurelens.functions.parsing import WHITESPACE_CHARS

PIECES = st.sampled_from(list("0123456789") + ["", ".", "+", "-", " ", "\t", " ", "　", "e", ",", "₹ ",
                                                 "NA", "%", "-0", "99999999999999999"])
TEXT = st.lists(PIECES, max_size=8).map("".join)
DATE_TEXT = st.builds(lambda y, m, d, pad: f"{pad}{y:04d}-{m:02d}-{d:02d}{pad}",
                      st.integers(1000, 2999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", " ", "\t"]))


def _strip(s: str) -> str:
    return s.strip(WHITESPACE_CHARS)


def want_decimal(s):
    t = _strip(s)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)", t):
        return None
    with localcontext() as ctx:
        ctx.prec = 400
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return v if abs(v) < Decimal(10) ** 16 else None


def want_int(s):
    t = _strip(s)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def want_date(s):
    t = _strip(s)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
    except ValueError:
        return None


def _apply(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr("s")).collect()]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=50, max_size=200))
def test_decimal_and_int_rules(spark, values):
    assert _apply(spark, values, parse_decimal) == [want_decimal(v) for v in values]
    assert _apply(spark, values, parse_int) == [want_int(v) for v in values]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(DATE_TEXT, TEXT), min_size=50, max_size=200))
def test_date_rule(spark, values):
    assert _apply(spark, values, parse_date) == [want_date(v) for v in values]
