"""Payables controls on small rows whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from procurelens.operators import controls, risk

INVOICE = "invoice_id string, vendor_id string, invoice_date date, due_date date, payment_date date, total_amount decimal(18,2), po_number string"


def _day(n: int) -> dt.date:
    return dt.date(2025, 3, 1) + dt.timedelta(n)


def test_aging_puts_an_invoice_due_today_in_the_first_overdue_part(spark):
    rows = [("a", "V1", None, _day(0), None, D(10), None), ("b", "V1", None, _day(1), None, D(20), None),
            ("c", "V1", None, _day(-31), None, D(40), None), ("d", "V1", None, None, None, D(80), None),
            ("e", "V1", None, _day(-91), None, None, None), ("f", "V1", None, _day(-5), _day(0), D(999), None),
            ("g", None, None, _day(-91), None, D(5), None)]
    vendors = spark.createDataFrame([("V1", "One"), (None, "Nobody")], "vendor_id string, vendor_name string")
    got = {r.vendor_id: tuple(r)[1:] for r in controls.payables_aging(spark.createDataFrame(rows, INVOICE), vendors, _day(0)).collect()}
    assert got == {"V1": ("One", 5, D(150), D(20), D(10), D(40), D(0), D(0), D(80)),
                   None: (None, 1, D(5), D(0), D(0), D(0), D(0), D(5), D(0))}


def test_double_billing_is_not_passed_on_and_orders_same_day_by_id(spark):
    rows = [("a", "V1", _day(0), None, None, D(7), None), ("b", " v1 ", _day(5), None, None, D(7), None),
            ("c", "V1", _day(10), None, None, D(7), None), (None, "V1", _day(10), None, None, D(7), None),
            ("e", "V1", _day(10), None, None, D(8), None), ("f", None, _day(0), None, None, D(7), None),
            ("g", "V2", _day(0), None, None, D(0), None), ("h", "V2", _day(0), None, None, D(0), None)]
    got = {r.invoice_id: (r.alike, r.alike_earlier) for r in
           controls.possible_double_billing(spark.createDataFrame(rows, INVOICE)).collect()}
    assert got == {"a": (1, 0), "b": (3, 1), None: (2, 1), "c": (2, 2)}


def test_receipt_status_follows_the_order_and_counts_repeated_records_once(spark):
    rows = [(i, "V1", None, None, None, D(1), po) for i, po in (("a", "P1"), ("b", "P2"), ("c", "P3"), ("d", None))]
    records = [("f", 1, "P1", "10", "4"), ("f", 1, "P1", "10", "4"), ("f", 2, "P1", "5", "11"), ("f", 3, "P2", "10", "9"), ("f", 4, None, "1", "1")]
    deliveries = spark.createDataFrame(records, "source_file string, source_line long, po_number string, quantity_ordered string, quantity_delivered string")
    got = {r.invoice_id: (r.deliveries, r.quantity_delivered, r.receipt_status) for r in
           controls.invoice_receipt_check(spark.createDataFrame(rows, INVOICE), deliveries).collect()}
    assert got == {"a": (2, 15.0, "Received"), "b": (1, 9.0, "Short"), "c": (0, None, "Not Received"), "d": (0, None, "No Order")}


def test_column_quality_tells_missing_from_unreadable(spark):
    columns = controls.REQUIRED_COLUMNS["vendors"]
    values = ["2024-01-05", " n/a ", "soon", "later", None]
    rows = [("f", i, *[v if c == "onboarded_date" else "x" for c in columns]) for i, v in enumerate(values)]
    schema = "source_file string, source_line long, " + ", ".join(f"{c} string" for c in columns)
    got = {r.column_name: tuple(r)[2:] for r in controls.column_quality(spark.createDataFrame(rows + rows[:1], schema), "vendors").collect()}
    assert got["onboarded_date"] == (5, 2, 2, "later") and got["payment_terms_days"] == (5, 0, 5, "x")
    assert got["gstin"] == (5, 0, 0, None) and list(got) == columns
    assert controls.column_quality(spark.createDataFrame([], schema), "vendors").count() == len(columns)


def test_flag_changes_ignore_flags_held_on_both_dates(spark):
    schema = "vendor_id string, vendor_name string, flag string, severity string, detail string"
    before = spark.createDataFrame([("V1", "One", "F", "High", "1"), (None, "Null", "F", "High", "2")], schema)
    after = spark.createDataFrame([("V1", "One", "F", "High", "changed"), ("V2", "Two", "F", "High", "3")], schema)
    got = {(r.change, r.vendor_id, r.detail) for r in risk.flag_changes(before, after).collect()}
    assert got == {("Cleared", None, "2"), ("Raised", "V2", "3")}
