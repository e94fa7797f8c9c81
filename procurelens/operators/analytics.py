"""Analytic queries over the cleaned tables: sketches, trends, audits and per-quarter scorecards."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.config import SCORING, ScoringRules
from procurelens.functions import strip_ws
from procurelens.operators.cleaning import FILING_COLUMNS, as_of_date
from procurelens.operators.ranking import ordinal_rank
from procurelens.operators.reconciliation import reconcile
from procurelens.operators.scoring import (
    composite_expr,
    delivery_dimension_scores,
    invoice_dimension_scores,
    rank_order,
    tier_expr,
    with_gst_match,
    with_rounded_dimensions,
)

BUSINESS_INVOICE_COLUMNS = [
    "invoice_id", "vendor_id", "invoice_date", "due_date", "invoice_amount", "taxable_amount",
    "gst_rate", "gst_amount", "total_amount", "payment_date", "status", "po_number",
]


def _with_vendor_attrs(invoices: DataFrame, vendors: DataFrame, attrs: list[str]) -> DataFrame:
    return invoices.join(vendors.select("vendor_id", *attrs), "vendor_id", "left")


def approx_spend_percentiles(invoices: DataFrame, vendors: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 invoice total per vendor category (NULL category is a group).

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the work is a
    partial aggregate per partition plus a merge; rank error is at most 1/accuracy.
    """
    with_cat = _with_vendor_attrs(invoices.select("vendor_id", "total_amount"), vendors, ["category"])
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = with_cat.filter(F.col("total_amount").isNotNull()).groupBy("category").agg(
        F.count("total_amount").alias("invoices"), q.alias("_q")
    )
    return agg.select(
        "category", "invoices",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_distinct_pos_per_vendor(invoices: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Invoices and an estimate of distinct PO numbers per non-NULL vendor.

    A theta sketch per vendor is exact while the vendor has fewer distinct values than its
    nominal size (2^lg_nom_entries) and has relative standard error 2^(-lg/2) beyond it
    (0.8% at the default). Sketches merge map-side, so a dominant vendor costs one sketch
    per partition in the shuffle rather than all of its rows. Sketches skip empty text, so
    every value gets a character in front.
    """
    agg = invoices.filter(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.theta_sketch_agg(F.concat(F.lit("#"), "po_number"), lg_nom_entries).alias("_sk"),
    )
    return agg.select("vendor_id", "invoices", F.theta_sketch_estimate("_sk").cast("long").alias("distinct_pos"))


def heavy_hitter_vendors(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Vendor ids (NULL included) holding at least ``share`` of all invoice records, with counts.

    Per-vendor counts are a partially aggregated ``groupBy`` (cheap even for a dominant
    vendor), and the record total is a scalar subquery, so the counts reported are exact.
    """
    total = records.agg(F.count(F.lit(1)).alias("n")).scalar()
    counts = records.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("est_records"))
    return counts.filter(F.col("est_records") >= F.lit(share) * total)


def itc_at_risk_by_month(recon: DataFrame) -> DataFrame:
    """Invoices, GST claimed and GST at risk per (invoice month, reconciliation status)."""
    return recon.groupBy(F.trunc("invoice_date", "month").alias("month"), "recon_status").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("gst_amount").alias("itc_claimed"),
        F.sum("itc_risk_amount").alias("itc_at_risk"),
    )


def spend_by_category_state(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Invoices, active vendors and spend per vendor (category, state); unknown vendors give NULLs."""
    per_vendor = invoices.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_spend"))
    return _with_vendor_attrs(per_vendor, vendors, ["category", "state"]).groupBy("category", "state").agg(
        F.sum("_n").alias("invoices"),
        F.count("vendor_id").alias("vendors"),
        F.sum("_spend").cast("decimal(28,2)").alias("spend"),
    )


def unmatched_filings(filings: DataFrame, invoices: DataFrame) -> DataFrame:
    """Cleaned filings whose invoice number matches no cleaned invoice id (NULL matches nothing)."""
    ids = invoices.select(F.col("invoice_id"))
    return filings.join(ids, filings["invoice_number"] == ids["invoice_id"], "left_anti").select(*FILING_COLUMNS)


def duplicate_invoice_audit(records: DataFrame) -> DataFrame:
    """Invoice ids held by two or more distinct records: count, vendors, disagreement, kept record.

    Records are distinct (source_file, source_line) pairs; exact copies collapse first. The
    copies disagree when the minimum and maximum of the twelve business columns (as one
    struct, NULL equal to NULL) differ. The kept record is the first in file order.
    """
    distinct = records.select(*BUSINESS_INVOICE_COLUMNS, "source_file", "source_line").distinct()
    body = F.struct(*BUSINESS_INVOICE_COLUMNS[1:])
    agg = distinct.filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("vendor_id").alias("vendors"),
        F.min(body).alias("_lo"),
        F.max(body).alias("_hi"),
        F.min(F.struct("source_file", "source_line")).alias("_first"),
    )
    return agg.filter(F.col("records") >= 2).select(
        "invoice_id", "records", "vendors",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differing"),
        F.col("_first.source_file").alias("first_file"),
        F.col("_first.source_line").alias("first_line"),
    )


def supplier_gstin_mismatch(invoices: DataFrame, vendors: DataFrame, filings: DataFrame) -> DataFrame:
    """Reconciled invoices whose filing was made under a GSTIN other than the vendor's own.

    Both GSTINs are compared trimmed and upper-cased, so case and padding alone never count.
    """
    recon = reconcile(invoices, vendors, filings, keep_filing_columns=("invoice_number", "supplier_gstin"))
    norm_v = F.upper(strip_ws(F.col("gstin")))
    norm_f = F.upper(strip_ws(F.col("supplier_gstin")))
    return recon.filter(
        F.col("invoice_number").isNotNull() & F.col("gstin").isNotNull() & F.col("supplier_gstin").isNotNull()
        & (norm_v != norm_f)
    ).select(
        "invoice_id", "vendor_id", F.col("gstin").alias("vendor_gstin"),
        F.col("supplier_gstin").alias("filed_gstin"), "recon_status",
    )


def scorecard_by_quarter(
    vendors: DataFrame,
    invoices: DataFrame,
    deliveries: DataFrame,
    filings: DataFrame,
    rules: ScoringRules = SCORING,
) -> DataFrame:
    """The scorecard recomputed per calendar quarter that has invoices, ranked within each quarter.

    A quarter's scores use its invoices (by invoice date, overdue as of the quarter's last
    day) and its deliveries (by promised date), with all filings and vendors. Every cleaned
    vendor gets a row per quarter; the quarter list is a small scalar array (four per year).
    """
    q_inv = invoices.withColumn("quarter_start", F.trunc("invoice_date", "quarter")).filter(
        F.col("quarter_start").isNotNull()
    )
    quarter_end = F.date_sub(F.add_months(F.col("quarter_start"), 3), 1)
    q_inv = q_inv.withColumn(
        "is_overdue",
        F.coalesce(F.col("payment_date").isNull() & (F.col("due_date") <= quarter_end), F.lit(False)),
    )
    inv_dims = invoice_dimension_scores(with_gst_match(q_inv, filings, rules), rules, ("quarter_start", "vendor_id"))
    q_dlv = deliveries.withColumn("quarter_start", F.trunc("promised_date", "quarter")).filter(
        F.col("quarter_start").isNotNull()
    )
    dlv_dims = delivery_dimension_scores(q_dlv, rules, ("quarter_start", "vendor_id"))
    quarters = q_inv.agg(F.sort_array(F.collect_set("quarter_start")).alias("q")).scalar()
    base = vendors.select("vendor_id", F.explode(quarters).alias("quarter_start"))
    keys = ["quarter_start", "vendor_id"]
    joined = base.join(inv_dims, keys, "left").join(dlv_dims, keys, "left")
    scored = with_rounded_dimensions(joined, rules).withColumn("composite_score", composite_expr()).withColumn(
        "tier", tier_expr()
    )
    ranked = ordinal_rank(scored, rank_order(), within=["quarter_start"])
    return ranked.select("quarter_start", "vendor_id", "composite_score", "tier", "rank")


def payment_terms_breaches(invoices: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per supplier with known payment terms: paid invoices, those paid later than the terms allow.

    The late-payment flag uses a fixed 30 days; this measures each supplier against its own
    terms instead. Invoices are joined to their supplier by exact id (unknown ids drop out);
    only invoices with a payment delay count. ``avg_days_over_terms`` is the exact mean of
    (delay - terms) over the breaching invoices, NULL when there are none.
    """
    terms = vendors.filter(F.col("vendor_id").isNotNull() & F.col("payment_terms_days").isNotNull()).select(
        "vendor_id", "vendor_name", "payment_terms_days"
    )
    paid = invoices.filter(F.col("days_to_payment").isNotNull()).groupBy("vendor_id", "days_to_payment").agg(
        F.count(F.lit(1)).alias("_n")
    )
    over = F.col("days_to_payment") - F.col("payment_terms_days")
    agg = paid.join(terms, "vendor_id").groupBy("vendor_id", "vendor_name", "payment_terms_days").agg(
        F.sum("_n").alias("paid_invoices"),
        F.sum(F.when(over > 0, F.col("_n")).otherwise(0)).alias("breaches"),
        F.sum(F.when(over > 0, over * F.col("_n"))).alias("_over_sum"),
    )
    return agg.select(
        "vendor_id", "vendor_name", "payment_terms_days", "paid_invoices", "breaches",
        (F.col("breaches").cast("double") / F.col("paid_invoices").cast("double") * F.lit(100.0)).alias("breach_pct"),
        F.try_divide(F.col("_over_sum").cast("double"), F.col("breaches").cast("double")).alias("avg_days_over_terms"),
    )


def payment_time_curve(invoices: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Per supplier, the share of invoices still unpaid after each number of days (the Kaplan-Meier estimate).

    Invoices not yet paid by ``as_of`` count as waiting for as long as they have been open. They are counted per supplier and
    day first, so a supplier's curve is made from as many rows as it has days.
    """
    day = as_of_date(as_of)
    dated = invoices.filter(F.col("invoice_date") <= day)
    is_paid = F.coalesce(F.col("payment_date") <= day, F.lit(False))
    days = F.when(is_paid, F.greatest(F.datediff("payment_date", "invoice_date"), F.lit(0))).otherwise(F.datediff(day, F.col("invoice_date")))
    counts = dated.groupBy("vendor_id", days.alias("days")).agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(is_paid, 1)).alias("paid"))
    later = Window.partitionBy("vendor_id").orderBy(F.desc("days"))
    earlier = Window.partitionBy("vendor_id").orderBy("days")
    steps = counts.withColumn("waiting", F.sum("_n").over(later)).filter("paid > 0")
    left = F.product(F.lit(1.0) - F.col("paid") / F.col("waiting")).over(earlier)
    return steps.select("vendor_id", "days", "waiting", "paid", left.alias("share_unpaid"))


def spend_subtotals(invoices: DataFrame, vendors: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Spend, invoices and distinct purchase orders by category, state and month, with all subtotals.

    Invoices are summed per supplier and month, with a sketch of their order numbers, before suppliers are joined; subtotals
    merge these sums and sketches. all_categories, all_states and all_months tell a subtotal from a null category, state or
    month. Sketches are exact for fewer than 2^lg_nom_entries orders and within about 2% beyond.
    """
    monthly = invoices.groupBy("vendor_id", F.trunc("invoice_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_spend"),
        F.theta_sketch_agg(F.concat(F.lit("#"), "po_number"), lg_nom_entries).alias("_orders"))
    placed = monthly.join(vendors.select("vendor_id", "category", "state"), "vendor_id", "left")
    finest = placed.groupBy("category", "state", "month").agg(
        F.sum("_n").alias("_n"), F.sum("_spend").cast("decimal(28,2)").alias("_spend"),
        F.theta_union_agg("_orders", lg_nom_entries).alias("_orders"))
    return finest.cube("category", "state", "month").agg(
        *[(F.grouping(c) == 1).alias(f"all_{name}") for c, name in (("category", "categories"), ("state", "states"), ("month", "months"))],
        F.sum("_n").alias("invoices"), F.sum("_spend").cast("decimal(28,2)").alias("spend"),
        F.theta_sketch_estimate(F.theta_union_agg("_orders", lg_nom_entries)).cast("long").alias("orders"))
