"""Reconciliation statuses and credit at risk on invoices built here, one per rule case."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from procurelens.operators import reconciliation

INV = "invoice_id string, vendor_id string, invoice_date date, gst_amount double, total_amount double, status string"


def _recon(spark, invoices, vendors, filings):
    inv = spark.createDataFrame(invoices, INV).withColumn("gst_amount", F.col("gst_amount").cast("decimal(18,2)"))
    ven = spark.createDataFrame(vendors, "vendor_id string, vendor_name string, gstin string, gstin_valid boolean")
    fil = spark.createDataFrame(
        filings, "invoice_number string, gst_amount double, filing_status string, filing_date date"
    ).withColumn("gst_amount", F.col("gst_amount").cast("decimal(18,2)"))
    rows = reconciliation.reconcile(inv, ven, fil).collect()
    return {r.invoice_id: (r.recon_status, r.itc_risk_amount) for r in rows}


def test_status_rules(spark):
    # Made-up suppliers and GSTINs.
    vendors = [("V1", "Good Co", "27ABCDE1234F1Z5", True), ("V2", "Bad Co", "XX", False)]
    invoices = [
        ("within1", "V1", None, 1000.0, 0.0, "Paid"),       # 1% off
        ("within5", "V1", None, 1000.0, 0.0, "Paid"),       # exactly 5% off -> still matched
        ("over5", "V1", None, 1000.0, 0.0, "Paid"),         # 5.1% off
        ("abs5000", "V1", None, 200000.0, 0.0, "Paid"),     # exactly 5000 off -> matched
        ("abs5001", "V1", None, 200000.0, 0.0, "Paid"),     # 5000.01 off, under 5% -> mismatch
        ("missing", "V1", None, 500.0, 0.0, "Paid"),        # no filing
        ("nullfiled", "V1", None, 500.0, 0.0, "Paid"),      # filing with NULL gst
        ("invalid", "V2", None, 500.0, 0.0, "Paid"),        # invalid GSTIN wins over everything
        ("unknown", "V9", None, 500.0, 0.0, "Paid"),        # vendor not in master: amounts alone
        ("zero", "V1", None, 0.0, 0.0, "Paid"),             # zero GST: only the absolute limit applies
        ("nullgst", "V1", None, None, 0.0, "Paid"),         # NULL GST with filing -> matched, risk 0
        ("nullgst_nofile", "V1", None, None, 0.0, "Paid"),  # NULL GST, no filing -> missing, risk NULL
        ("negative", "V1", None, -100.0, 0.0, "Paid"),      # negative GST: relative test never fires
    ]
    filings = [
        ("within1", 1010.0, "Filed", None), ("within5", 1050.0, "Filed", None), ("over5", 1051.0, "Filed", None),
        ("abs5000", 205000.0, "Filed", None), ("abs5001", 205000.01, "Filed", None), ("nullfiled", None, "Filed", None),
        ("invalid", 500.0, "Filed", None), ("unknown", 500.0, "Filed", None), ("zero", 4000.0, "Filed", None),
        ("nullgst", 10.0, "Filed", None), ("negative", 300.0, "Amended", None),
        ("no-invoice", 1.0, "Filed", None),
    ]
    got = _recon(spark, invoices, vendors, filings)
    assert got == {
        "within1": ("Matched", Decimal("0.00")),
        "within5": ("Matched", Decimal("0.00")),
        "over5": ("Amount Mismatch", Decimal("1000.00")),
        "abs5000": ("Matched", Decimal("0.00")),
        "abs5001": ("Amount Mismatch", Decimal("200000.00")),
        "missing": ("Missing in GSTR-2A", Decimal("500.00")),
        "nullfiled": ("Missing in GSTR-2A", Decimal("500.00")),
        "invalid": ("GSTIN Invalid", Decimal("500.00")),
        "unknown": ("Matched", Decimal("0.00")),
        "zero": ("Matched", Decimal("0.00")),
        "nullgst": ("Matched", Decimal("0.00")),
        "nullgst_nofile": ("Missing in GSTR-2A", None),
        "negative": ("Matched", Decimal("0.00")),
    }


def test_itc_summary_groups_nulls_and_rounds_half_up(spark):
    recon = spark.createDataFrame(
        [("a", "V1", "One", 100.0, 0.0, "Matched"), ("b", "V1", "One", 100.0, 100.0, "Amount Mismatch"),
         ("c", None, None, None, None, "Missing in GSTR-2A"), ("d", None, None, 50.0, 50.0, "Missing in GSTR-2A")]
        + [(f"e{i}", "V2", "Two", 10.0, 0.0, "Matched") for i in range(1)]
        + [(f"f{i}", "V2", "Two", 10.0, 10.0, "Amount Mismatch") for i in range(7)],
        "invoice_id string, vendor_id string, vendor_name string, gst_amount double, itc_risk_amount double, recon_status string",
    ).withColumn("gst_amount", F.col("gst_amount").cast("decimal(18,2)")).withColumn(
        "itc_risk_amount", F.col("itc_risk_amount").cast("decimal(18,2)"))
    rows = {r.vendor_id: r for r in reconciliation.itc_summary(recon).collect()}
    assert rows["V1"].total_invoices == 2 and rows["V1"].matched_count == 1 and rows["V1"].match_rate == 50.0
    assert rows[None].total_invoices == 2 and rows[None].itc_claimed == Decimal("50.00")
    assert rows["V2"].match_rate == 12.5
    assert sum(r.total_invoices for r in rows.values()) == recon.count()


def test_a_difference_of_exactly_five_percent_is_matched(spark):
    from procurelens.operators.reconciliation import recon_status_expr

    rows = [("1.40", "1.33", "Matched"), ("1.40", "1.32", "Amount Mismatch"), ("0.00", "0.50", "Matched"), ("-1.00", "-0.50", "Matched")]
    table = spark.createDataFrame(rows, "own string, filed string, status string").selectExpr(
        "cast(own as decimal(18,2)) gst_amount", "cast(filed as decimal(18,2)) gst_2a_amount", "true gstin_valid", "status")
    for row in table.withColumn("got", recon_status_expr()).collect():
        assert row.got == row.status
