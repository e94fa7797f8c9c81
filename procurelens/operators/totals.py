"""Per-supplier totals over invoices and their filings, from which scores, credit summary and flags follow.

Invoices meet their filings once and are summed per supplier before any supplier record is
joined. Partial sums leave each task as one row per supplier, so a supplier or a NULL id
that holds a large share of all invoices never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.config import MATCHED, RECON, SCORING, ReconRules, ScoringRules
from procurelens.functions import round_half_up
from procurelens.operators.reconciliation import ITC_SUMMARY_COLUMNS, itc_risk_expr, recon_status_expr
from procurelens.operators.scoring import delivery_sum_columns, invoice_sum_columns, with_gst_match


def supplier_totals(invoices: DataFrame, filings: DataFrame, scoring: ScoringRules = SCORING,
                    recon: ReconRules = RECON, keys: tuple[str, ...] = ("vendor_id",)) -> DataFrame:
    """One row per vendor_id (or ``keys``) among the invoices, NULL included: counts, tax and spend.

    ``itc_at_risk`` and ``matched_count`` are those of a supplier whose GSTIN is not invalid.
    """
    matched = with_gst_match(invoices, filings, scoring).withColumn("gstin_valid", F.lit(None).cast("boolean"))
    judged = matched.withColumn("recon_status", recon_status_expr(recon)).withColumn("itc_risk_amount", itc_risk_expr())
    return judged.groupBy(*keys).agg(
        *invoice_sum_columns(),
        F.sum("gst_amount").alias("itc_claimed"),
        F.sum("itc_risk_amount").alias("itc_at_risk"),
        F.count(F.when(F.col("recon_status") == MATCHED, 1)).alias("matched_count"),
        F.sum("total_amount").alias("spend"),
    )


def delivery_totals(deliveries: DataFrame) -> DataFrame:
    """One row per vendor_id among the deliveries, NULL included: the sums behind its scores."""
    return deliveries.groupBy("vendor_id").agg(*delivery_sum_columns())


def itc_summary(totals: DataFrame, vendors: DataFrame) -> DataFrame:
    """Invoices, tax credit claimed and at risk, matched count and match % per supplier (unordered).

    Nothing matches for a supplier whose GSTIN is invalid, and all of its credit is at risk.
    """
    invalid = F.coalesce(~F.col("gstin_valid"), F.lit(False))
    joined = totals.join(vendors.select("vendor_id", "vendor_name", "gstin_valid"), "vendor_id", "left")
    judged = joined.withColumns({
        "total_invoices": F.col("_n"),
        "itc_at_risk": F.when(invalid, F.col("itc_claimed")).otherwise(F.col("itc_at_risk")),
        "matched_count": F.when(invalid, F.lit(0).cast("long")).otherwise(F.col("matched_count")),
    })
    rate = F.col("matched_count").cast("double") / F.col("total_invoices").cast("double") * F.lit(100.0)
    return judged.withColumn("match_rate", round_half_up(rate, 1)).select(*ITC_SUMMARY_COLUMNS)
