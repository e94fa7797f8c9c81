"""Risk rules: each fires strictly past its threshold, with exact detail text."""

from __future__ import annotations

from pyspark.sql import functions as F

from procurelens.operators import risk

CARD = "vendor_id string, vendor_name string, composite_score double, delivery_score double, gst_score double"


def _card(spark, rows):
    return spark.createDataFrame(rows, CARD)


def test_score_rules_are_strict_and_format_scores(spark):
    card = _card(spark, [("V1", "One", 60.0, 65.0, 70.0), ("V2", "Two", 45.0, 40.0, 50.0), ("V3", "Three", 52.2, 64.9, 69.9)])
    low = {r.vendor_id: r.detail for r in risk.flag_low_score(card).collect()}
    assert low == {"V2": "Score: 45.0", "V3": "Score: 52.2"}
    poor = {r.vendor_id: r.detail for r in risk.flag_poor_delivery(card).collect()}
    assert poor == {"V2": "Delivery score: 40.0", "V3": "Delivery score: 64.9"}
    gst = {r.vendor_id: r.detail for r in risk.flag_gst_compliance(card).collect()}
    assert gst == {"V2": "GST score: 50.0", "V3": "GST score: 69.9"}
    fused = sorted((r.vendor_id, r.flag, r.severity, r.detail) for r in risk.scorecard_flags(card).collect())
    separate = sorted(
        (r.vendor_id, r.flag, r.severity, r.detail)
        for df in (risk.flag_low_score(card), risk.flag_poor_delivery(card), risk.flag_gst_compliance(card))
        for r in df.collect()
    )
    assert fused == separate


def test_invalid_gstin_detail_prints_null_as_empty(spark):
    # Made-up suppliers and GSTINs.
    vendors = spark.createDataFrame(
        [("V1", "One", "27ABCDE1234F1Z", False), ("V2", "Two", None, False), ("V3", "Three", "27ABCDE1234F1Z5", True)],
        "vendor_id string, vendor_name string, gstin string, gstin_valid boolean",
    )
    got = {r.vendor_id: r.detail for r in risk.flag_invalid_gstin(vendors).collect()}
    assert got == {"V1": "GSTIN 27ABCDE1234F1Z failed format check", "V2": "GSTIN  failed format check"}


def test_itc_at_risk_text_rounds_half_to_even_with_grouping(spark):
    summary = spark.createDataFrame(
        [("V1", "One", 36000.00), ("V2", "Two", 10000.00), ("V3", "Three", 1234567.50), ("V4", "Four", None),
         (None, None, 20000.49)],
        "vendor_id string, vendor_name string, itc_at_risk double",
    ).withColumn("itc_at_risk", F.col("itc_at_risk").cast("decimal(28,2)"))
    got = {r.vendor_id: r.detail for r in risk.flag_itc_at_risk(summary).collect()}
    assert got == {"V1": "₹36,000 ITC at risk", "V3": "₹1,234,568 ITC at risk", None: "₹20,000 ITC at risk"}


def _invoices(spark, rows):
    return spark.createDataFrame(rows, "vendor_id string, total_amount double").withColumn(
        "total_amount", F.col("total_amount").cast("decimal(18,2)"))


def test_spend_concentration_fires_above_threshold_with_tie_to_smaller_id(spark):
    inv = _invoices(spark, [("V3", 300.0), ("V2", 300.0), ("V1", 100.0), ("V4", 300.0), (None, 10000.0), ("V5", None)])
    rows = risk.flag_spend_concentration(risk.vendor_spend(inv), top_n=2, threshold_pct=35.0).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.vendor_id, r.vendor_name, r.flag, r.severity) == ("V2, V3", "Multiple", "Spend concentration risk", "Medium")
    assert r.detail == "Top 2 vendors = 60.0% of total spend"


def test_spend_concentration_quiet_at_threshold_and_on_zero_spend(spark):
    inv = _invoices(spark, [("V1", 35.0), ("V2", 65.0)])
    assert risk.flag_spend_concentration(risk.vendor_spend(inv), top_n=1, threshold_pct=65.0).count() == 0
    zero = _invoices(spark, [("V1", 0.0), ("V2", None)])
    assert risk.flag_spend_concentration(risk.vendor_spend(zero)).count() == 0


def test_spend_concentration_prints_top_n_even_with_fewer_vendors(spark):
    inv = _invoices(spark, [("V1", 10.0)])
    rows = risk.flag_spend_concentration(risk.vendor_spend(inv), top_n=3, threshold_pct=35.0).collect()
    assert [r.detail for r in rows] == ["Top 3 vendors = 100.0% of total spend"]
