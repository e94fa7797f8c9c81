"""Invoice-to-filing tax reconciliation and the per-vendor input-tax-credit summary.

Reconciliation is one-sided: it starts from cleaned invoices, matches a cleaned filing on
the invoice number alone (supplier GSTIN and filing status are carried, never compared),
and attaches the vendor by exact id. Both large inputs are unique on the join key after
cleaning, so the invoice-to-filing join cannot fan out; the vendor join is many-to-one and
is left to adaptive execution (broadcast when the vendor side is measured small). Figures per
supplier come from ``operators.totals``, which sums before it joins suppliers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.config import AMOUNT_MISMATCH, GSTIN_INVALID, MATCHED, MISSING_IN_2A, RECON, ReconRules
from procurelens.functions import round_half_up

RECON_COLUMNS = [
    "invoice_id", "vendor_id", "invoice_date", "gst_amount", "total_amount", "status",
    "vendor_name", "gstin", "gstin_valid", "gst_2a_amount", "filing_status", "supplier_filing_date",
    "recon_status", "itc_risk_amount",
]

def recon_order() -> list[Column]:
    """Risk descending, then invoice date, then invoice id; NULLs last throughout."""
    return [
        F.col("itc_risk_amount").desc_nulls_last(),
        F.col("invoice_date").asc_nulls_last(),
        F.col("invoice_id").asc_nulls_last(),
    ]


def invoice_vendor(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Every cleaned invoice with vendor_name, gstin and gstin_valid of the vendor with the same id."""
    v = vendors.select("vendor_id", "vendor_name", "gstin", "gstin_valid")
    return invoices.select("invoice_id", "vendor_id", "invoice_date", "gst_amount", "total_amount", "status").join(
        v, "vendor_id", "left"
    ).select("invoice_id", "vendor_id", "invoice_date", "gst_amount", "total_amount", "status",
             "vendor_name", "gstin", "gstin_valid")


def _filing_side(filings: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return filings.select(
        F.col("invoice_number").alias("_filing_key"),
        F.col("gst_amount").alias("gst_2a_amount"),
        "filing_status",
        F.col("filing_date").alias("supplier_filing_date"),
        *extra,
    )


def invoice_filing_match(invoices: DataFrame, filings: DataFrame) -> DataFrame:
    """Every cleaned invoice with the filed GST, status and date of the filing for its number."""
    f = _filing_side(filings)
    inv = invoices.select("invoice_id", "gst_amount")
    return inv.join(f, inv["invoice_id"] == f["_filing_key"], "left").select(
        "invoice_id", "gst_amount", "gst_2a_amount", "filing_status", "supplier_filing_date"
    )


def recon_status_expr(rules: ReconRules = RECON) -> Column:
    """First rule that holds: invalid GSTIN, missing filing, amount mismatch; else matched.

    An unknown vendor (NULL validity) is not invalid. The relative test holds only for a
    positive invoice GST and is exact in decimals; any other can only mismatch on the absolute
    limit. Both limits are strict.
    """
    diff = F.abs(F.col("gst_amount") - F.col("gst_2a_amount"))
    allowed = F.col("gst_amount") * F.lit(Decimal(str(rules.rel_tolerance)))
    mismatch = F.coalesce(diff > F.lit(rules.abs_tolerance), F.lit(False)) | F.coalesce(
        (F.col("gst_amount") > 0) & (diff > allowed), F.lit(False)
    )
    return (
        F.when(F.col("gstin_valid") == F.lit(False), F.lit(GSTIN_INVALID))
        .when(F.col("gst_2a_amount").isNull(), F.lit(MISSING_IN_2A))
        .when(mismatch, F.lit(AMOUNT_MISMATCH))
        .otherwise(F.lit(MATCHED))
    )


def itc_risk_expr() -> Column:
    """The invoice's whole GST unless matched (then 0); NULL GST stays NULL."""
    return F.when(F.col("recon_status") == MATCHED, F.lit(0).cast("decimal(18,2)")).otherwise(
        F.col("gst_amount")
    ).cast("decimal(18,2)")


def reconcile(
    invoices: DataFrame,
    vendors: DataFrame,
    filings: DataFrame,
    rules: ReconRules = RECON,
    keep_filing_columns: tuple[str, ...] = (),
) -> DataFrame:
    """One row per cleaned invoice with vendor, filing, recon_status and itc_risk_amount (unordered).

    The filing join runs first: cleaned invoices are already hash-partitioned on invoice_id
    by their de-duplication, so it needs no further exchange on the invoice side.
    """
    inv = invoices.select("invoice_id", "vendor_id", "invoice_date", "gst_amount", "total_amount", "status")
    f = _filing_side(filings, keep_filing_columns)
    with_filing = inv.join(f, inv["invoice_id"] == f["_filing_key"], "left").drop("_filing_key")
    v = vendors.select("vendor_id", "vendor_name", "gstin", "gstin_valid")
    joined = with_filing.join(v, "vendor_id", "left")
    classified = joined.withColumn("recon_status", recon_status_expr(rules)).withColumn(
        "itc_risk_amount", itc_risk_expr()
    )
    return classified.select(*RECON_COLUMNS, *keep_filing_columns)


def gst_recon(invoices: DataFrame, vendors: DataFrame, filings: DataFrame, rules: ReconRules = RECON) -> DataFrame:
    """The reconciliation table ordered by risk desc, invoice date, invoice id."""
    return reconcile(invoices, vendors, filings, rules).orderBy(*recon_order())


ITC_SUMMARY_COLUMNS = [
    "vendor_id", "vendor_name", "total_invoices", "itc_claimed", "itc_at_risk", "matched_count", "match_rate",
]

def itc_summary_order() -> list[Column]:
    """GST at risk descending (NULLs last), then vendor_id."""
    return [F.col("itc_at_risk").desc_nulls_last(), F.col("vendor_id").asc_nulls_last()]


def itc_summary_unordered(recon: DataFrame) -> DataFrame:
    """Per (vendor_id, vendor_name): invoices, GST claimed, GST at risk, matched count and match %."""
    agg = recon.groupBy("vendor_id", "vendor_name").agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.sum("gst_amount").alias("itc_claimed"),
        F.sum("itc_risk_amount").alias("itc_at_risk"),
        F.sum(F.when(F.col("recon_status") == MATCHED, 1).otherwise(0)).cast("long").alias("matched_count"),
    )
    rate = F.col("matched_count").cast("double") / F.col("total_invoices").cast("double") * F.lit(100.0)
    return agg.withColumn("match_rate", round_half_up(rate, 1)).select(*ITC_SUMMARY_COLUMNS)


def itc_summary(recon: DataFrame) -> DataFrame:
    """The ITC summary ordered by GST at risk descending (NULLs last), then vendor_id."""
    return itc_summary_unordered(recon).orderBy(*itc_summary_order())
