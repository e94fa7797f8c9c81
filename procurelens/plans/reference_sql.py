"""DuckDB reference SQL for the named queries, used to check the Spark jobs.

Each ``sql/<query>.sql`` holds a query's final SELECT over the CTEs of
``sql/cleaned_tables.sql``; the raw tables are expected as views named vendor_master,
invoices, gstr2a_lines, deliveries and landing_lines. A query whose result has no single
right answer (sketch estimates) or needs CSV parsing has no entry.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED_CTES = "cleaned_tables"

# Queries whose final result equals another query's, by definition.
SAME_RESULT_AS = {
    "upsert_vendor_master": "clean_vendors",
    "upsert_invoices": "clean_invoices",
    "upsert_filings": "clean_gstr2a",
    "stream_clean_invoices": "clean_invoices",
    "stream_gst_recon": "gst_recon",
    "stream_itc_summary": "itc_summary",
    "stream_scorecard": "scorecard",
}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for one query."""
    body = _read(SAME_RESULT_AS.get(name, name))
    ctes = "\n".join(line for line in _read(SHARED_CTES).splitlines() if not line.startswith("--"))
    return f"WITH\n{ctes}\n{body}"


def reference_queries() -> dict[str, str]:
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED_CTES)
    out = {n: reference_sql(n) for n in names}
    out.update({alias: reference_sql(alias) for alias in SAME_RESULT_AS})
    return out
