"""Mistyped filings, payment curves and spend subtotals against plain Python over whole tables and small made-up rows."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from procurelens.operators import analytics, controls
from procurelens.plans import queries

INVOICES = "invoice_id string, vendor_id string, gst_amount decimal(18,2), gstin string, recon_status string"
FILINGS = "invoice_number string, gst_amount decimal(18,2), supplier_gstin string"


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[same:] == b[same + 1 :] or (len(a) == len(b) and a[same + 1 :] == b[same + 1 :]))


def _pairs(invoices, filings):
    def bare(text):
        return re.sub("[^A-Za-z0-9]", "", text or "").upper()

    found = set()
    for i in invoices:
        for f in filings:
            if i.recon_status == "Missing in GSTR-2A" and bare(i.invoice_id) and bare(f.invoice_number) and _one_edit(bare(i.invoice_id), bare(f.invoice_number)):
                same = i.gstin is not None and f.supplier_gstin is not None and i.gstin == f.supplier_gstin.strip().upper()
                found.add((i.invoice_id, f.invoice_number, i.vendor_id, i.gst_amount, f.gst_amount, same))
    return found


def test_mistyped_numbers_equal_brute_force(spark):
    long = "".join(chr(65 + k % 23) for k in range(64))
    numbers = ["INV/1", "INV-12", "inv 2", "IN", "I", "7", "", "--", None, "AAB", "AB", "ABA", "BAA", long, long + "Z", long[:-1], "Q" + long[1:], long + "ZZ", long[1:] + "Y"]
    missing = [(n, "V1", Decimal(5), "G1", "Missing in GSTR-2A") for n in numbers]
    invoices = spark.createDataFrame([*missing, ("INV/3", "V2", None, None, "Matched")], INVOICES)
    filings = spark.createDataFrame([(n and n.lower(), Decimal(4), g) for n, g in zip(numbers, [" g1\t", None] * 10, strict=False)], FILINGS)
    got = [tuple(r) for r in controls.mistyped_filings(invoices, filings).collect()]
    assert len(got) == len(set(got)) and set(got) == _pairs(invoices.collect(), filings.collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_all_open_filings(spark, data_root, name):
    folder = f"{data_root}/{name}"
    got = {tuple(r) for r in queries.mistyped_filings(spark, folder).collect()}
    missing = [r for r in queries.gst_recon(spark, folder).collect() if r.recon_status == "Missing in GSTR-2A"]
    assert got == _pairs(missing, queries.unmatched_filings(spark, folder).collect())


def test_payment_curve_by_hand(spark):
    """Five invoices: paid after 10 days twice, after 20 once; open since 15 and 30 days. One is dated later, one has no date."""
    day = dt.date(2024, 1, 31)
    rows = [
        ("V", day - dt.timedelta(40), day - dt.timedelta(30)), ("V", day - dt.timedelta(10), day), ("V", day - dt.timedelta(25), day - dt.timedelta(5)),
        ("V", day - dt.timedelta(15), None), ("V", day - dt.timedelta(30), day + dt.timedelta(1)), ("V", day + dt.timedelta(1), None), ("V", None, day),
        (None, day, day - dt.timedelta(3)), ("W", day, None),
    ]
    table = spark.createDataFrame(rows, "vendor_id string, invoice_date date, payment_date date")
    got = {(r.vendor_id, r.days): (r.waiting, r.paid, r.share_unpaid) for r in analytics.payment_time_curve(table, day).collect()}
    assert got == {("V", 10): (5, 2, pytest.approx(0.6)), ("V", 20): (2, 1, pytest.approx(0.3)), (None, 0): (1, 1, 0.0)}


def test_subtotals_add_up(spark, sf0001):
    invoices = queries.clean_invoices(spark, sf0001).collect()
    suppliers = {r.vendor_id: r for r in queries.clean_vendors(spark, sf0001).collect() if r.vendor_id is not None}
    want = {}
    for i in invoices:
        v = suppliers.get(i.vendor_id)
        own = (v and v.category, v and v.state, i.invoice_date and i.invoice_date.replace(day=1))
        for way in range(8):
            all_of = tuple(bool(way >> k & 1) for k in range(3))
            n, spend, orders = want.get(key := (*(None if a else x for a, x in zip(all_of, own, strict=True)), *all_of), (0, None, frozenset()))
            spend = spend if i.total_amount is None else (spend or 0) + i.total_amount
            want[key] = n + 1, spend, orders | ({i.po_number} - {None})
    got = {tuple(r)[:6]: (r.invoices, r.spend, r.orders) for r in queries.spend_subtotals(spark, sf0001).collect()}
    assert got == {key: (n, spend, len(orders)) for key, (n, spend, orders) in want.items()}
