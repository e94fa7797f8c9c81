"""Cleaning, reconciliation, flags and KPIs over one small set of made-up records, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from procurelens.config import RAW_TABLES, REQUIRED_COLUMNS
from procurelens.plans import queries
from procurelens.session import new_work_folder

AS_OF = "2024-06-30"
RECORDS = {
    "vendors": [
        ("V1", "Acme", "Steel", " 29abcde1234f1z5", "Karnataka", "Pune", "2020-01-05", "30", "a@acme.test"),
        ("V2", "Beta", "Paper", "bad", "Kerala", None, "05/01/2020", "30 days", None),
        ("V1", "Acme", "Steel", "29ABCDE1234F1Z5", "Karnataka", "Moved", "2020-01-05", "60", None),
    ],
    "invoices": [
        ("I1", "V1", "2024-01-01", "2024-01-31", "10000", "10000", "18", "1800.00", "11800", "2024-02-10", "Paid", "P1"),
        ("I2", "V1", "2024-02-01", "2024-03-02", "5000", "5000", "18", "900", "5900", None, "Pending", "P1"),
        ("I3", "V2", "2024-03-01", "2024-07-01", "2500", "2500", "18%", "500.50", "3000", None, "Pending", None),
        ("I4", "V9", "2024-03-05", "31/03/2024", "1", "1", "5", "NA", "₹ 100", "2024-03-05", "Late", "P2"),
        ("I1", "V1", "2024-01-01", "2024-01-31", "10000", "10000", "18", "1", "1", None, "Pending", "P1"),
    ],
    "gstr2a": [
        ("G", "29ABCDE1234F1Z5", "I1", "2024-01-01", "10000", "1800", "11800", "Filed", "2024-02-11"),
        ("G", "29ABCDE1234F1Z5", "I2", "2024-02-01", "5000", "100", "5900", "Amended", "31-12-2024"),
        ("G", None, "I3", "2024-03-01", "NA", "500.50", "3000", "Filed", "2024-04-11"),
        ("G", None, "X9", "2024-03-01", "1", "2", "3", None, None),
    ],
    "deliveries": [
        ("D1", "V1", "P1", "2024-01-10", "2024-01-08", "100", "90", "5", "1"),
        ("D2", "V1", "P1", "2024-01-10", "2024-01-15", "0", "5", "4", "n/a"),
        ("D3", "V2", "P3", "2024-01-10", None, "", None, None, None),
    ],
}


@pytest.fixture(scope="module")
def folder(spark):
    path = new_work_folder(spark, "by-hand")
    for kind, rows in RECORDS.items():
        schema = ", ".join(f"{c} string" for c in REQUIRED_COLUMNS[kind]) + ", source_file string, source_line long, landed_at timestamp_ntz"
        placed = [(*row, f"{kind}/2024-06-01/a.csv", n + 2, dt.datetime(2024, 6, 1)) for n, row in enumerate(rows)]
        spark.createDataFrame(placed, schema).repartition(3).write.parquet(f"{path}/{RAW_TABLES[kind]}.parquet")
    return path


def _by(key, df, *columns):
    return {r[key]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_cleaned_records(spark, folder):
    vendors = _by("vendor_id", queries.clean_vendors(spark, folder), "city", "gstin", "gstin_valid", "payment_terms_days", "onboarded_date")
    assert vendors == {"V1": ("Pune", "29ABCDE1234F1Z5", True, 30, dt.date(2020, 1, 5)), "V2": (None, "BAD", False, None, None)}
    assert _by("vendor_id", queries.invalid_gstin_audit(spark, folder), "gstin") == {"V2": "BAD"}
    invoices = _by("invoice_id", queries.clean_invoices(spark, folder, AS_OF), "due_date", "gst_rate", "gst_amount", "total_amount")
    assert invoices["I1"] == (dt.date(2024, 1, 31), 18.0, Decimal("1800.00"), Decimal("11800.00"))
    assert invoices["I3"][1] is None and invoices["I4"] == (None, 5.0, None, None)
    filings = _by("invoice_number", queries.clean_gstr2a(spark, folder), "taxable_amount", "filing_date")
    assert filings["I2"] == (Decimal("5000.00"), None) and filings["I3"] == (None, dt.date(2024, 4, 11))


def test_payment_and_delivery_flags(spark, folder):
    assert _by("invoice_id", queries.days_to_payment(spark, folder), "days_to_payment") == {"I1": 40, "I2": None, "I3": None, "I4": 0}
    assert _by("invoice_id", queries.overdue_invoices(spark, folder, AS_OF), "is_overdue") == {"I1": False, "I2": True, "I3": False, "I4": False}
    assert _by("invoice_id", queries.late_payments(spark, folder), "is_late_payment") == {"I1": True, "I2": False, "I3": False, "I4": False}
    times = _by("delivery_id", queries.delivery_timeliness(spark, folder), "delivery_delay_days", "on_time")
    assert times == {"D1": (-2, True), "D2": (5, False), "D3": (None, False)}
    assert _by("delivery_id", queries.fill_rate(spark, folder), "fill_rate_pct") == {"D1": 90.0, "D2": None, "D3": None}
    delivered = _by("delivery_id", queries.clean_deliveries(spark, folder), "quality_score", "defect_rate_pct", "fill_rate_pct", "on_time")
    assert delivered == {"D1": (5.0, 1.0, 90.0, True), "D2": (4.0, None, None, False), "D3": (None, None, None, False)}
    metrics = {(r.table_name, r.metric): r.value for r in queries.ingest_metrics(spark, folder, AS_OF).collect()}
    assert metrics == {
        ("vendor_master", "rows_loaded"): 3, ("invoices", "rows_loaded"): 5, ("gstr2a_lines", "rows_loaded"): 4, ("deliveries", "rows_loaded"): 3,
        ("invoices", "overdue_count"): 1, ("deliveries", "on_time_rate"): pytest.approx(1 / 3),
    }


def test_reconciliation_and_credit(spark, folder):
    assert _by("invoice_id", queries.invoice_vendor(spark, folder), "vendor_name", "gstin_valid") == {
        "I1": ("Acme", True), "I2": ("Acme", True), "I3": ("Beta", False), "I4": (None, None)}
    assert _by("invoice_id", queries.invoice_filing_match(spark, folder), "gst_2a_amount", "filing_status") == {
        "I1": (Decimal("1800.00"), "Filed"), "I2": (Decimal("100.00"), "Amended"), "I3": (Decimal("500.50"), "Filed"), "I4": (None, None)}
    want = {"I1": ("Matched", Decimal(0)), "I2": ("Amount Mismatch", Decimal(900)), "I3": ("GSTIN Invalid", Decimal("500.50")),
            "I4": ("Missing in GSTR-2A", None)}
    assert _by("invoice_id", queries.gst_recon(spark, folder), "recon_status", "itc_risk_amount") == want
    assert _by("invoice_id", queries.recon_detail(spark, folder), "recon_status", "itc_risk_amount") == want
    columns = ("total_invoices", "itc_claimed", "itc_at_risk", "matched_count", "match_rate")
    assert _by("vendor_id", queries.itc_summary(spark, folder), *columns) == {
        "V1": (2, Decimal(2700), Decimal(900), 1, 50.0), "V2": (1, Decimal("500.50"), Decimal("500.50"), 0, 0.0), "V9": (1, None, None, 0, 0.0)}


def test_kpis_and_flags(spark, folder):
    """V1 scores 20, 66, 90 and 50, V2 scores 100, 40, 72 and 100: composites of 57.3 and 75.0."""
    kpis = queries.overview_kpis(spark, folder, AS_OF).first().asDict()
    assert kpis == {
        "vendor_count": 2, "avg_composite": pytest.approx(66.15), "gst_match_pct": 25.0, "total_spend": Decimal("20700.00"),
        "total_spend_crore": pytest.approx(0.00207), "on_time_pct": pytest.approx(100 / 3),
    }
    flags = [(r.severity, r.vendor_id, r.detail) for r in queries.risk_flags(spark, folder, AS_OF).collect()]
    assert flags == [
        ("High", "V1", "Score: 57.3"), ("High", "V2", "GSTIN BAD failed format check"), ("Medium", "V2", "Delivery score: 40.0"),
        ("Medium", "V1", "GST score: 50.0"), ("Medium", "V1, V2", "Top 2 vendors = 100.0% of total spend"),
    ]
