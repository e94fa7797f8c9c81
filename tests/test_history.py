"""The scorecard history against one scorecard per date, and tables by month against a plain Parquet reader."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from compare import normalized_rows
from procurelens.plans import batch, queries
from procurelens.plans.inputs import CleanInputs
from procurelens.session import new_work_folder

DATES = ["2023-06-30", "2024-03-31", "2024-12-31", "2025-06-30"]


def _rows(df):
    return normalized_rows(df.collect())


def test_monthly_tables_hold_the_current_rows(spark, sf0001):
    out = new_work_folder(spark, "monthly")
    for until in ("2024-06-30", None):
        ci = CleanInputs(spark, sf0001, "2025-06-30", shared=True, landed_until=until)
        tables = {"invoices": ci.invoices, "gstr2a": ci.gstr2a, "deliveries": ci.deliveries, "gst_recon": ci.recon}
        counts = batch.publish_monthly_tables(spark, tables, out).collect()
        for name, table in tables.items():
            columns = ", ".join(table.columns)
            path = f"{out.removeprefix('file:')}/{name}"
            read = duckdb.sql(f"SELECT {columns} FROM read_parquet('{path}/**/*.parquet')").fetchall()
            assert normalized_rows(read) == _rows(table), name
            assert sum(r.row_count for r in counts if r.table_name == name) == len(read)
    assert len({(r.table_name, r.month) for r in counts}) == len(counts)
    assert batch.publish_by_month(tables["invoices"], out, "invoices", "invoice_date") == []
    month = Path(out.removeprefix("file:"), "invoices", "month=2024-03-01")
    month.rename(month.parent.parent / "taken")  # as if an exchange had stopped between its two renames
    assert batch.publish_by_month(tables["invoices"], out, "invoices", "invoice_date") == [month.name]
    assert sum(r.row_count for r in batch.months(spark, out, "invoices").collect()) == tables["invoices"].count()
    changed = batch.publish_by_month(tables["invoices"].filter("invoice_id != 'none' OR invoice_id IS NULL").limit(0), out, "invoices", "invoice_date")
    assert len(changed) == len({r.month for r in counts if r.table_name == "invoices"})
    assert batch.months(spark, out, "invoices").collect() == []
