"""Dimension scores, composite, tiers and ranks on small frames built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from procurelens.config import WEIGHTS
from procurelens.operators import scoring

INV_SCHEMA = ("invoice_id string, vendor_id string, status string, is_late_payment boolean, is_overdue boolean, "
              "gst_amount double, total_amount double")
DLV_SCHEMA = "delivery_id string, vendor_id string, on_time boolean, fill_rate_pct double, quality_score double, defect_rate_pct double"


def invoices(spark, late=(False, False), overdue=(False, False), status=("Paid", "Paid")):
    rows = [("I1", "V1", status[0], late[0], overdue[0], 1800.0, 10000.0),
            ("I2", "V1", status[1], late[1], overdue[1], 3600.0, 20000.0)]
    return spark.createDataFrame(rows, INV_SCHEMA)


def deliveries(spark, on_time=(True, True), fill=(100.0, 100.0), quality=(4.5, 4.8), defects=(0.5, 0.2)):
    rows = [("D1", "V1", on_time[0], fill[0], quality[0], defects[0]),
            ("D2", "V1", on_time[1], fill[1], quality[1], defects[1])]
    return spark.createDataFrame(rows, DLV_SCHEMA)


def only(df, col):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][col]


def test_payment_nothing_late(spark):
    assert only(scoring.payment_score(invoices(spark)), "payment_score") == pytest.approx(100.0)


def test_payment_all_late(spark):
    assert only(scoring.payment_score(invoices(spark, late=(True, True))), "payment_score") == pytest.approx(40.0)


def test_payment_all_late_and_overdue(spark):
    df = invoices(spark, late=(True, True), overdue=(True, True))
    assert only(scoring.payment_score(df), "payment_score") == pytest.approx(0.0)


def test_payment_late_rate_counts_only_exact_paid(spark):
    # 'Late' rows never enter the late rate; ' Paid' with a space is not 'Paid'.
    df = invoices(spark, late=(True, True), status=("Late", " Paid"))
    assert only(scoring.payment_score(df), "payment_score") == pytest.approx(100.0)


def test_delivery_on_time_and_full(spark):
    assert only(scoring.delivery_score(deliveries(spark)), "delivery_score") == pytest.approx(100.0)


def test_delivery_all_late(spark):
    df = deliveries(spark, on_time=(False, False))
    assert only(scoring.delivery_score(df), "delivery_score") == pytest.approx(40.0)


def test_delivery_eighty_percent_fill(spark):
    df = deliveries(spark, fill=(80.0, 80.0))
    assert only(scoring.delivery_score(df), "delivery_score") == pytest.approx(92.0)


def test_delivery_fill_defaults_to_100_and_over_delivery_clips(spark):
    assert only(scoring.delivery_score(deliveries(spark, fill=(None, None))), "delivery_score") == pytest.approx(100.0)
    assert only(scoring.delivery_score(deliveries(spark, fill=(150.0, 150.0))), "delivery_score") == pytest.approx(100.0)


def test_quality_perfect(spark):
    df = deliveries(spark, quality=(5.0, 5.0), defects=(0.0, 0.0))
    assert only(scoring.quality_score(df), "quality_score") == pytest.approx(100.0)


def test_quality_with_high_defects(spark):
    df = deliveries(spark, defects=(8.0, 9.0))
    assert only(scoring.quality_score(df), "quality_score") == pytest.approx(69.6)


def test_quality_defaults_when_all_missing(spark):
    df = deliveries(spark, quality=(None, None), defects=(None, None))
    assert only(scoring.quality_score(df), "quality_score") == pytest.approx(3.0 / 5 * 70 + 30)


def test_weights_sum_to_one():
    assert sum(w for _, w in WEIGHTS) == pytest.approx(1.0)


def test_gst_score_uses_relative_tolerance_and_signed_divisor(spark):
    inv = spark.createDataFrame(
        [("A", "V1", 100.0), ("B", "V1", 100.0), ("C", "V1", 0.0), ("D", "V1", -50.0), ("E", "V1", None), ("F", "V1", 100.0)],
        "invoice_id string, vendor_id string, gst_amount double",
    ).withColumn("gst_amount", F.col("gst_amount").cast("decimal(18,2)"))
    fil = spark.createDataFrame(
        [("A", 101.0), ("B", 101.5), ("C", 0.0), ("D", 9999.0), ("E", 10.0)],
        "invoice_number string, gst_amount double",
    ).withColumn("gst_amount", F.col("gst_amount").cast("decimal(18,2)"))
    # A within 1%; B outside; C zero GST never matches; D negative always matches; E null; F no filing.
    assert only(scoring.gst_score(inv, fil), "gst_score") == pytest.approx(2 / 6 * 100)


def _dims(spark, rows):
    return spark.createDataFrame(
        rows, "vendor_id string, payment_score double, delivery_score double, quality_score double, gst_score double"
    )


def test_composite_tiers_at_boundaries(spark):
    df = _dims(spark, [("A", 90.0, 90.0, 90.0, 90.0), ("B", 75.0, 75.0, 75.0, 75.0), ("C", 60.0, 60.0, 60.0, 60.0),
                       ("D", 59.9, 59.9, 59.9, 59.9)])
    out = {r.vendor_id: (r.composite_score, r.tier) for r in
           df.select("vendor_id", scoring.composite_expr().alias("composite_score")).withColumn("tier", scoring.tier_expr()).collect()}
    assert out == {"A": (90.0, "Excellent"), "B": (75.0, "Good"), "C": (60.0, "Average"), "D": (59.9, "Poor")}


def test_composite_rounds_half_to_even_on_scaled_value(spark):
    # 100*.25 + 100*.3 + 97.3*.25 + 0*.2 = 79.325 -> scaled 793.25 -> 793 -> 79.3
    df = _dims(spark, [("A", 100.0, 100.0, 97.3, 0.0)])
    assert only(df.select(scoring.composite_expr().alias("c")), "c") == pytest.approx(79.3)


def test_scorecard_defaults_inactive_vendor_and_ranks_ties_by_id(spark):
    vendors = spark.createDataFrame(
        [("V2", "Two", "Logistics", "KA"), ("V1", "One", None, "MH"), (None, "Nameless", "IT", "TN"), ("V3", "Three", "IT", "DL")],
        "vendor_id string, vendor_name string, category string, state string",
    )
    inv = spark.createDataFrame([], "invoice_id string, vendor_id string, status string, is_late_payment boolean, "
                                    "is_overdue boolean, gst_amount decimal(18,2)")
    dlv = spark.createDataFrame([], DLV_SCHEMA)
    fil = spark.createDataFrame([], "invoice_number string, gst_amount decimal(18,2)")
    card = scoring.scorecard(vendors, inv, dlv, fil).orderBy("rank").collect()
    assert [r.vendor_id for r in card] == ["V1", "V2", "V3", None]
    assert [r.rank for r in card] == [1, 2, 3, 4]
    assert all(r.composite_score == 50.0 and r.tier == "Poor" for r in card)
    assert all(r.payment_score == r.delivery_score == r.quality_score == r.gst_score == 50.0 for r in card)


@pytest.mark.parametrize(("ratings", "score"), [((4.0, 1e27), 100.0), ((9e25, 9e25), 100.0), ((1e308, 1e308), 100.0), ((4.0, 5.0), 93.0)])
def test_very_large_ratings_count_and_stop_nothing(spark, ratings, score):
    rated = deliveries(spark, quality=ratings, defects=(0.0, 0.0))
    assert only(scoring.quality_score(rated), "quality_score") == pytest.approx(score)
    assert only(scoring.quality_score(rated.repartition(2)), "quality_score") == pytest.approx(score)
