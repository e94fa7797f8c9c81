"""Readers for the raw record tables and for written outputs.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``. Readers
are lazy; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurelens.config import RAW_TABLES, REQUIRED_COLUMNS

_PROVENANCE_DDL = "source_file string, source_line bigint, landed_at timestamp_ntz"

# Declared schemas of the raw tables: every business column is text as landed, plus provenance.
# Reading with a declared schema skips footer inference and fixes the types the jobs rely on.
RAW_SCHEMAS: dict[str, str] = {
    **{
        table: ", ".join([f"{c} string" for c in REQUIRED_COLUMNS[kind]] + [_PROVENANCE_DDL])
        for kind, table in RAW_TABLES.items()
    },
    "landing_lines": "file_name string, line_no bigint, landed_at timestamp_ntz, line string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, with its declared schema when it is a raw table."""
    reader = spark.read.schema(RAW_SCHEMAS[name]) if name in RAW_SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Raw records of a table kind (vendors, invoices, gstr2a, deliveries) from ``folder``."""
    return read_table(spark, folder, RAW_TABLES[kind])


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of landed CSV files: file_name, line_no, landed_at, line."""
    return read_table(spark, folder, "landing_lines")
