"""Report tables for dashboards: KPIs, breakdowns and display listings.

Single-row KPIs combine independent global aggregates through scalar subqueries, which
Spark evaluates once and inlines; nothing is cross-joined or collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.config import AMOUNT_MISMATCH, CRORE, MATCHED, MISSING_IN_2A, TIER_ORDER
from procurelens.functions import exact_mean, percent_text, ratio, rupees
from procurelens.operators.scoring import rank_order


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def overview_kpis(scorecard: DataFrame, itc_summary: DataFrame, totals: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Vendor count, mean composite, matched %, total spend (also in crore) and on-time %.

    ``totals`` and ``deliveries`` are the totals per supplier id, NULL included.
    """
    match_pct = itc_summary.agg(
        (ratio(F.sum("matched_count"), F.sum("total_invoices")) * F.lit(100.0)).alias("v")
    ).scalar()
    spend = totals.agg(F.sum("spend").cast("decimal(28,2)").alias("v")).scalar()
    on_time = deliveries.agg((ratio(F.sum("_on_time"), F.sum("_n")) * F.lit(100.0)).alias("v")).scalar()
    base = scorecard.agg(
        F.count(F.lit(1)).alias("vendor_count"),
        exact_mean(F.col("composite_score")).alias("avg_composite"),
    )
    return base.select(
        "vendor_count",
        "avg_composite",
        match_pct.alias("gst_match_pct"),
        spend.alias("total_spend"),
        (spend.cast("double") / F.lit(float(CRORE))).alias("total_spend_crore"),
        on_time.alias("on_time_pct"),
    )


def tier_distribution(spark: SparkSession, scorecard: DataFrame) -> DataFrame:
    """Vendors per tier, always four rows in the order Excellent, Good, Average, Poor.

    An empty tier keeps its row with a NULL count.
    """
    tiers = spark.createDataFrame([(t, i) for i, t in enumerate(TIER_ORDER)], "tier string, _pos int")
    counts = scorecard.groupBy("tier").agg(F.count(F.lit(1)).alias("vendor_count"))
    return tiers.join(counts, "tier", "left").orderBy("_pos").select("tier", "vendor_count")


def category_scores(scorecard: DataFrame) -> DataFrame:
    """Mean composite per non-NULL category (exact text), best first, ties by category."""
    return (
        scorecard.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(exact_mean(F.col("composite_score")).alias("avg_score"))
        .orderBy(F.col("avg_score").desc(), F.col("category").asc())
    )


def category_list(scorecard: DataFrame) -> DataFrame:
    """Distinct non-NULL categories in code-point order, for a selection menu."""
    return scorecard.select("category").filter(F.col("category").isNotNull()).distinct().orderBy("category")


def scorecard_filter(scorecard: DataFrame, category: str = "All", tier: str = "All", min_score: float = 0.0) -> DataFrame:
    """Scorecard rows passing optional category/tier equality and a composite floor, relabelled."""
    cond = F.col("composite_score") >= F.lit(float(min_score))
    if category != "All":
        cond = cond & F.coalesce(F.col("category") == F.lit(category), F.lit(False))
    if tier != "All":
        cond = cond & F.coalesce(F.col("tier") == F.lit(tier), F.lit(False))
    return scorecard.filter(cond).select(
        "rank",
        F.col("vendor_name").alias("Vendor"),
        F.col("category").alias("Category"),
        F.col("state").alias("State"),
        F.col("composite_score").alias("Score"),
        F.col("payment_score").alias("Payment"),
        F.col("delivery_score").alias("Delivery"),
        F.col("quality_score").alias("Quality"),
        F.col("gst_score").alias("GST"),
        F.col("tier").alias("Tier"),
    ).orderBy("rank")


def top_vendors(scored: DataFrame, n: int = 10) -> DataFrame:
    """The four dimension scores of the n best vendors; only these n rows are numbered, so no full ranking is made."""
    best = scored.orderBy(*rank_order()).limit(n)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*rank_order())).cast("long")).select(
        "rank", "vendor_name", "payment_score", "delivery_score", "quality_score", "gst_score"
    ).orderBy("rank")


def recon_status_counts(recon: DataFrame) -> DataFrame:
    """Invoices per reconciliation status present, most frequent first, ties by status."""
    return recon.groupBy("recon_status").agg(F.count(F.lit(1)).alias("invoices")).orderBy(
        F.col("invoices").desc(), F.col("recon_status").asc()
    )


def recon_kpis(recon: DataFrame) -> DataFrame:
    """Matched, mismatched and missing counts and total GST at risk (invalid-GSTIN rows included)."""
    return recon.agg(
        _count_if(F.col("recon_status") == MATCHED).alias("matched"),
        _count_if(F.col("recon_status") == AMOUNT_MISMATCH).alias("amount_mismatch"),
        _count_if(F.col("recon_status") == MISSING_IN_2A).alias("missing_in_gstr2a"),
        F.coalesce(F.sum("itc_risk_amount"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("itc_at_risk"),
    ).select(
        F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
        F.coalesce("amount_mismatch", F.lit(0)).cast("long").alias("amount_mismatch"),
        F.coalesce("missing_in_gstr2a", F.lit(0)).cast("long").alias("missing_in_gstr2a"),
        "itc_at_risk",
    )


def itc_report(itc_summary: DataFrame) -> DataFrame:
    """ITC summary for display: match rate as '50.0%', amounts as '₹1,234'."""
    return itc_summary.select(
        "vendor_name",
        "total_invoices",
        "matched_count",
        percent_text(F.col("match_rate"), 1).alias("match_rate"),
        rupees(F.col("itc_claimed")).alias("itc_claimed"),
        rupees(F.col("itc_at_risk")).alias("itc_at_risk"),
    )


def recon_detail(recon: DataFrame) -> DataFrame:
    """Per-invoice reconciliation columns for display, in reconciliation order."""
    return recon.select(
        "invoice_id", "vendor_name", "invoice_date", "gst_amount", "gst_2a_amount", "recon_status", "itc_risk_amount"
    )


def flag_counts(flags: DataFrame) -> DataFrame:
    """High, Medium and total flag counts."""
    return flags.agg(
        _count_if(F.col("severity") == "High").alias("high"),
        _count_if(F.col("severity") == "Medium").alias("medium"),
        F.count(F.lit(1)).alias("total"),
    ).select(
        F.coalesce("high", F.lit(0)).cast("long").alias("high"),
        F.coalesce("medium", F.lit(0)).cast("long").alias("medium"),
        "total",
    )


def flag_listing(flags: DataFrame, severity: str | None = None) -> DataFrame:
    """severity, flag, vendor_name, detail of every flag, or of one severity."""
    out = flags if severity is None else flags.filter(F.col("severity") == F.lit(severity))
    return out.select("severity", "flag", "vendor_name", "detail")


__all__ = [
    "overview_kpis", "tier_distribution", "category_scores", "category_list",
    "scorecard_filter", "top_vendors", "recon_status_counts", "recon_kpis", "itc_report",
    "recon_detail", "flag_counts", "flag_listing",
]
