"""Reports against values worked out by hand, row order included. All suppliers and invoices are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from procurelens.operators import analytics, reports

CARD = ("rank long, vendor_id string, vendor_name string, category string, state string, payment_score double, "
        "delivery_score double, quality_score double, gst_score double, composite_score double, tier string")


@pytest.fixture(scope="module")
def card(spark):
    return spark.createDataFrame(
        [
            (3, "V3", "Three", "IT", "KA", 70.0, 71.0, 72.0, 73.0, 75.0, "Good"),
            (1, "V1", "One", "IT", "MH", 95.0, 96.0, 97.0, 98.0, 96.0, "Excellent"),
            (5, None, "Nameless", None, None, 50.0, 50.0, 50.0, 50.0, 50.0, "Poor"),
            (2, "V2", "Two", "Logistics", "MH", 80.0, 81.0, 82.0, 83.0, 85.5, "Good"),
            (4, "V4", "Four", "it", "DL", 70.0, 71.0, 72.0, 73.0, 75.0, "Good"),
        ],
        CARD,
    ).repartition(3)


def test_tiers_are_all_listed_in_order(spark, card):
    got = [tuple(r) for r in reports.tier_distribution(spark, card).collect()]
    assert got == [("Excellent", 1), ("Good", 3), ("Average", None), ("Poor", 1)]


def test_categories_are_told_apart_by_case_and_ordered_by_mean(card):
    assert [tuple(r) for r in reports.category_scores(card).collect()] == [("IT", 85.5), ("Logistics", 85.5), ("it", 75.0)]
    assert [r.category for r in reports.category_list(card).collect()] == ["IT", "Logistics", "it"]


@pytest.mark.parametrize("options, ranks", [
    ({}, [1, 2, 3, 4, 5]),
    ({"category": "IT"}, [1, 3]),
    ({"tier": "Good"}, [2, 3, 4]),
    ({"min_score": 75.0}, [1, 2, 3, 4]),
    ({"category": "IT", "tier": "Good", "min_score": 75.1}, []),
])
def test_scorecard_filter_combines_its_options(card, options, ranks):
    assert [r["rank"] for r in reports.scorecard_filter(card, **options).collect()] == ranks


def test_top_vendors_numbers_the_best_with_ties_by_id(card):
    unranked = card.drop("rank")
    assert [tuple(r)[:3] for r in reports.top_vendors(unranked, 4).collect()] == [
        (1, "One", 95.0), (2, "Two", 80.0), (3, "Three", 70.0), (4, "Four", 70.0)]
    assert [r.vendor_name for r in reports.top_vendors(unranked, 9).collect()][-1] == "Nameless"


def test_reconciliation_reports(spark):
    recon = spark.createDataFrame(
        [("Matched", None), ("Matched", Decimal("0.00")), ("Missing in GSTR-2A", Decimal("18.00")),
         ("GSTIN Invalid", Decimal("9.50")), ("Amount Mismatch", Decimal("2.25")), ("Amount Mismatch", None)],
        "recon_status string, itc_risk_amount decimal(28,2)",
    )
    assert [tuple(r) for r in reports.recon_status_counts(recon).collect()] == [
        ("Amount Mismatch", 2), ("Matched", 2), ("GSTIN Invalid", 1), ("Missing in GSTR-2A", 1)]
    assert tuple(reports.recon_kpis(recon).first()) == (2, 2, 1, Decimal("29.75"))
    assert tuple(reports.recon_kpis(recon.limit(0)).first()) == (0, 0, 0, Decimal("0.00"))


def test_flag_reports(spark):
    flags = spark.createDataFrame(
        [("High", "Low score", "One", "a"), ("Medium", "Poor delivery", "Two", "b"), ("High", "Invalid GSTIN", None, "c")],
        "severity string, flag string, vendor_name string, detail string",
    )
    assert tuple(reports.flag_counts(flags).first()) == (2, 1, 3)
    assert tuple(reports.flag_counts(flags.limit(0)).first()) == (0, 0, 0)
    assert sorted(r.detail for r in reports.flag_listing(flags, "High").collect()) == ["a", "c"]
    assert reports.flag_listing(flags).count() == 3


def test_itc_report_formats_rate_and_rupees(spark):
    summary = spark.createDataFrame(
        [("One", 4, 2, 50.0, Decimal("1234567.00"), Decimal("999.40"))],
        "vendor_name string, total_invoices long, matched_count long, match_rate double, itc_claimed decimal(28,2), "
        "itc_at_risk decimal(28,2)",
    )
    assert tuple(reports.itc_report(summary).first()) == ("One", 4, 2, "50.0%", "₹1,234,567", "₹999")


def test_scorecard_by_quarter(spark):
    day = dt.date
    vendors = spark.createDataFrame([("V1",), ("V2",)], "vendor_id string")
    invoices = spark.createDataFrame(
        [
            ("A", "V1", day(2024, 1, 10), day(2024, 2, 9), day(2024, 2, 1), "Paid", False, Decimal("18.00")),
            ("B", "V1", day(2024, 5, 10), day(2024, 6, 9), None, "Pending", False, Decimal("18.00")),
            ("C", "V2", day(2024, 5, 20), day(2024, 7, 10), None, "Pending", False, Decimal("18.00")),
            ("D", "V2", None, day(2024, 7, 10), None, "Pending", False, Decimal("18.00")),
        ],
        "invoice_id string, vendor_id string, invoice_date date, due_date date, payment_date date, status string, "
        "is_late_payment boolean, gst_amount decimal(18,2)",
    )
    deliveries = spark.createDataFrame(
        [("V1", day(2024, 2, 1), True, 100.0, 5.0, 0.0), ("V2", day(2023, 2, 1), True, 100.0, 5.0, 0.0)],
        "vendor_id string, promised_date date, on_time boolean, fill_rate_pct double, quality_score double, defect_rate_pct double",
    )
    filings = spark.createDataFrame(
        [("A", Decimal("18.00")), ("C", Decimal("18.00"))], "invoice_number string, gst_amount decimal(18,2)")
    got = {(r.quarter_start, r["rank"]): (r.vendor_id, r.composite_score, r.tier)
           for r in analytics.scorecard_by_quarter(vendors, invoices, deliveries, filings).collect()}
    first, second = day(2024, 1, 1), day(2024, 4, 1)
    # V1 in the second quarter: its only invoice is overdue and unfiled, 60 x 0.25 + 50 x 0.3 + 50 x 0.25 + 0 x 0.2.
    # V2: its invoice is due only after the quarter, 100 x 0.25 + 50 x 0.3 + 50 x 0.25 + 100 x 0.2.
    assert got == {
        (first, 1): ("V1", 100.0, "Excellent"), (first, 2): ("V2", 50.0, "Poor"),
        (second, 1): ("V2", 72.5, "Average"), (second, 2): ("V1", 42.5, "Poor"),
    }
