"""Landed CSV files, stored as one row per raw line: parsing by header name and header checks.

Each line is split by one regular expression, whatever its number of fields (comma-separated,
double-quote quoting, a doubled quote inside quotes is one quote). A record's fields are looked up by
the position of each required column in its file's header, so reordered headers, extra
columns and missing columns all resolve by name. The header of every file is one row, and
the record-to-header join is on file_name; adaptive execution broadcasts the header side
when it is measured small and splits a file that holds a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.config import MISSING_TOKENS, REQUIRED_COLUMNS
from procurelens.functions import null_if_missing_token

# A comma and the field behind it; possessive, so that long fields need no backtracking.
_FIELD = r''',(?:"(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'''

LANDING_ROOT = "landing"


def split_fields(line: Column) -> Column:
    """All CSV fields of one line as ARRAY<STRING>."""

    def content(found: Column) -> Column:
        quoted = found.rlike('(?s)^,".*"$') & (F.length(found) > 2)
        return F.when(quoted, F.replace(F.substr(found, F.lit(3), F.length(found) - 3), F.lit('""'), F.lit('"'))).otherwise(
            F.substr(found, F.lit(2))
        )

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(0)), content)


def kind_prefix(kind: str, root: str = LANDING_ROOT) -> str:
    return f"{root}/{kind}/"


def _headers(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") == 1).select("file_name", split_fields(F.col("line")).alias("_header"))


def field_by_name(header: Column, fields: Column, name: str) -> Column:
    pos = F.array_position(header, F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(fields, pos))


def csv_scan(lines: DataFrame, kind: str, root: str = LANDING_ROOT) -> DataFrame:
    """One row per record line of ``kind``'s files: file_name, line_no and its required columns as text.

    A required column absent from the header, or a field past the end of a short record,
    is NULL; other header columns and extra fields are dropped; empty fields and the
    missing-value tokens become NULL. Records of a file without a header line are held out.
    """
    files = lines.filter(F.col("file_name").startswith(kind_prefix(kind, root)))
    records = files.filter(F.col("line_no") > 1).select("file_name", "line_no", "line")
    joined = records.join(_headers(files), "file_name").withColumn("_fields", split_fields(F.col("line")))
    return joined.select(
        "file_name",
        "line_no",
        *[
            null_if_missing_token(field_by_name(F.col("_header"), F.col("_fields"), c), MISSING_TOKENS).alias(c)
            for c in REQUIRED_COLUMNS[kind]
        ],
    )


def _required_by_kind() -> Column:
    pairs = []
    for kind, cols in REQUIRED_COLUMNS.items():
        pairs += [F.lit(kind), F.array(*[F.lit(c) for c in cols])]
    return F.create_map(*pairs)


def table_kind(file_name: Column, root: str = LANDING_ROOT) -> Column:
    """The path segment after the landing root: vendors, invoices, gstr2a or deliveries."""
    return F.when(file_name.startswith(f"{root}/"), F.split(file_name, "/").getItem(root.count("/") + 1))


def schema_check(lines: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Per landed file: its table kind, whether its header has every required column, and which miss.

    ``missing`` lists absent required names in the table's column order; order and extra
    header columns do not matter, and names must match exactly.
    """
    files = lines.select("file_name").distinct()
    headers = _headers(lines)
    kind = table_kind(F.col("file_name"), root)
    required = F.element_at(_required_by_kind(), kind)
    header = F.coalesce(F.col("_header"), F.array().cast("array<string>"))
    missing = F.filter(required, lambda c: ~F.array_contains(header, c))
    return files.join(headers, "file_name", "left").select(
        "file_name",
        kind.alias("table_name"),
        (F.size(missing) == 0).alias("ok"),
        missing.alias("missing"),
    )
