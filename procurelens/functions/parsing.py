"""Column expressions that type raw text leniently: anything unreadable becomes NULL.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen,
and all use the ``try_`` forms so the result does not depend on ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from procurelens.config import GSTIN_PATTERN

# Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage return,
# space, next line, no-break space, ogham space mark, en quad through hair space (U+2000-U+200A),
# line separator, paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode white space included (no regex involved)."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` naming a real calendar day, after trimming; anything else is NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """A plain signed decimal numeral, rounded half away from zero to ``scale`` places.

    Thousands separators, currency signs, exponents, NaN and words give NULL, and so does
    a value that does not fit the target precision.
    """
    s = strip_ws(c)
    return F.when(s.rlike(_DECIMAL_TEXT), s.try_cast(f"decimal({precision},{scale})"))


def parse_double(c: Column | str) -> Column:
    """A plain signed decimal numeral as DOUBLE; NaN, Infinity and '18%' are NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(_DECIMAL_TEXT), s.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """An optional sign and digits only, as INT when it fits; '30 days' is NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(_INTEGER_TEXT), s.try_cast("int"))


def normalize_gstin(c: Column | str) -> Column:
    """GSTIN with surrounding white space removed and letters upper-cased; NULL stays NULL."""
    return F.upper(strip_ws(c))


def gstin_is_valid(normalized: Column | str) -> Column:
    """True exactly when a normalised GSTIN has the 15-character layout; never NULL."""
    return F.coalesce(_col(normalized).rlike(GSTIN_PATTERN), F.lit(False))


def null_if_missing_token(c: Column | str, tokens: list[str]) -> Column:
    """NULL for an empty field or one of the missing-value tokens; other text unchanged."""
    col = _col(c)
    return F.when((col == "") | col.isin(tokens), F.lit(None).cast("string")).otherwise(col)
