"""Vendor scorecard: four 0-100 dimension scores, a weighted composite, a tier and a rank.

Plan shape: each input is aggregated to one row per vendor *before* any join, so the only
large joins are invoice-to-filing (both sides unique per invoice, already partitioned on the
key by their de-duplication) and the per-vendor joins, which are vendor-sized. Payment and
tax-filing scores share one aggregate over invoices, delivery and quality share one over
deliveries; partial aggregation absorbs a vendor holding a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.config import DIMENSIONS, SCORING, TIERS, WEIGHTS, ScoringRules
from procurelens.functions import clip, exact_sum_parts, ratio, round_half_even, whole_sum
from procurelens.operators.ranking import ordinal_rank

# --- per-invoice and per-delivery indicators -----------------------------------------------

def gst_match_expr(rules: ScoringRules = SCORING) -> Column:
    """Whether gst_2a_amount is within the relative tolerance of gst_amount; never NULL."""
    diff = F.abs(F.col("gst_amount") - F.col("gst_2a_amount")).cast("double")
    near = ratio(diff, F.col("gst_amount")) <= F.lit(rules.gst_match_tolerance)
    return F.coalesce((F.col("gst_amount") != 0) & near, F.lit(False))


def with_gst_match(invoices: DataFrame, filings: DataFrame, rules: ScoringRules = SCORING) -> DataFrame:
    """Invoices with ``gst_2a_amount`` and ``gst_matched``: a filing exists and its tax is within the relative tolerance.

    The invoice's own signed, non-zero GST is the divisor, so a negative invoice GST always
    matches. No absolute limit applies (that belongs to reconciliation, not to this score).
    """
    filed = filings.select(F.col("invoice_number"), F.col("gst_amount").alias("gst_2a_amount"))
    joined = invoices.join(filed, invoices["invoice_id"] == filed["invoice_number"], "left")
    return joined.withColumn("gst_matched", gst_match_expr(rules)).drop("invoice_number")


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


# --- dimension formulas ------------------------------------------------------------------

def _payment_formula(late_rate: Column, overdue_rate: Column, rules: ScoringRules) -> Column:
    return clip(F.lit(100.0) - late_rate * F.lit(rules.late_weight) - overdue_rate * F.lit(rules.overdue_weight), 0.0, 100.0)


def _delivery_formula(on_time_rate: Column, avg_fill: Column, rules: ScoringRules) -> Column:
    return clip(on_time_rate * F.lit(rules.on_time_weight) + (avg_fill / F.lit(100.0)) * F.lit(rules.fill_weight), 0.0, 100.0)


def _quality_formula(avg_quality: Column, avg_defect: Column, rules: ScoringRules) -> Column:
    return clip(
        (avg_quality / F.lit(rules.max_rating)) * F.lit(rules.quality_weight)
        + (F.lit(1.0) - avg_defect / F.lit(rules.defect_scale_pct)) * F.lit(rules.defect_weight),
        0.0, 100.0,
    )


INVOICE_SUMS = ["_n", "_paid", "_late_paid", "_overdue", "_matched"]
# Counted values, their sum, and the part of it that very large values make up.
DELIVERY_MEASURES = {"_fill": "fill_rate_pct", "_q": "quality_score", "_d": "defect_rate_pct"}
DELIVERY_SUMS = ["_n", "_on_time"] + [f"{m}_{part}" for m in DELIVERY_MEASURES for part in ("sum", "large", "n")]


def invoice_sum_columns(dimensions: tuple[str, ...] = ("payment_score", "gst_score")) -> list[Column]:
    """The counts behind the payment and compliance scores.

    Only the columns the requested dimensions need are read: payment needs status,
    is_late_payment and is_overdue; gst needs gst_matched.
    """
    paid = F.coalesce(F.col("status") == "Paid", F.lit(False))
    aggs = [F.count(F.lit(1)).alias("_n")]
    if "payment_score" in dimensions:
        aggs += [
            _count_if(paid).alias("_paid"),
            _count_if(paid & F.col("is_late_payment")).alias("_late_paid"),
            _count_if(F.col("is_overdue")).alias("_overdue"),
        ]
    if "gst_score" in dimensions:
        aggs.append(_count_if(F.col("gst_matched")).alias("_matched"))
    return aggs


def invoice_score_sums(invoices_matched: DataFrame, keys: tuple[str, ...] = ("vendor_id",),
                       dimensions: tuple[str, ...] = ("payment_score", "gst_score")) -> DataFrame:
    """Additive per-vendor counts behind the payment and compliance scores (non-NULL vendor_id).

    The counts can be added and subtracted, so a stream can retract and re-add invoices.
    """
    known = invoices_matched.filter(F.col("vendor_id").isNotNull())
    return known.groupBy(*keys).agg(*invoice_sum_columns(dimensions))


def invoice_scores_from_sums(sums: DataFrame, rules: ScoringRules = SCORING, keys: tuple[str, ...] = ("vendor_id",),
                             dimensions: tuple[str, ...] = ("payment_score", "gst_score")) -> DataFrame:
    out = [F.col(k) for k in keys]
    if "payment_score" in dimensions:
        late_rate = F.coalesce(ratio(F.col("_late_paid"), F.col("_paid")), F.lit(0.0))
        overdue_rate = ratio(F.col("_overdue"), F.col("_n"))
        out.append(_payment_formula(late_rate, overdue_rate, rules).alias("payment_score"))
    if "gst_score" in dimensions:
        out.append((ratio(F.col("_matched"), F.col("_n")) * F.lit(100.0)).alias("gst_score"))
    return sums.select(*out)


def invoice_dimension_scores(
    invoices_matched: DataFrame,
    rules: ScoringRules = SCORING,
    keys: tuple[str, ...] = ("vendor_id",),
    dimensions: tuple[str, ...] = ("payment_score", "gst_score"),
) -> DataFrame:
    """payment_score and/or gst_score per non-NULL vendor_id (and any extra ``keys``) in one aggregate."""
    return invoice_scores_from_sums(invoice_score_sums(invoices_matched, keys, dimensions), rules, keys, dimensions)


def delivery_sum_columns() -> list[Column]:
    """The counts and sums behind the delivery and quality scores."""
    columns = [F.count(F.lit(1)).alias("_n"), _count_if(F.col("on_time")).alias("_on_time")]
    for measure, source in DELIVERY_MEASURES.items():
        exact, large = exact_sum_parts(F.col(source))
        columns += [exact.alias(f"{measure}_sum"), large.alias(f"{measure}_large"), F.count(source).alias(f"{measure}_n")]
    return columns


def delivery_score_sums(deliveries: DataFrame, keys: tuple[str, ...] = ("vendor_id",)) -> DataFrame:
    """Additive per-vendor counts and sums behind the delivery and quality scores (non-NULL vendor_id)."""
    return deliveries.filter(F.col("vendor_id").isNotNull()).groupBy(*keys).agg(*delivery_sum_columns())


def _mean(measure: str, default: float) -> Column:
    """A measure's sum / count as DOUBLE (one division), ``default`` when nothing is counted."""
    total, count = whole_sum(F.col(f"{measure}_sum"), F.col(f"{measure}_large")), F.col(f"{measure}_n")
    return F.coalesce(F.when(count > 0, total / count.cast("double")), F.lit(default))


def delivery_scores_from_sums(sums: DataFrame, rules: ScoringRules = SCORING,
                              keys: tuple[str, ...] = ("vendor_id",)) -> DataFrame:
    on_time_rate = ratio(F.col("_on_time"), F.col("_n"))
    return sums.select(
        *keys,
        _delivery_formula(on_time_rate, _mean("_fill", rules.default_fill_pct), rules).alias("delivery_score"),
        _quality_formula(_mean("_q", rules.default_quality),
                         _mean("_d", rules.default_defect_pct), rules).alias("quality_score"),
    )


def delivery_dimension_scores(
    deliveries: DataFrame, rules: ScoringRules = SCORING, keys: tuple[str, ...] = ("vendor_id",)
) -> DataFrame:
    """delivery_score and quality_score per non-NULL vendor_id (and any extra ``keys``) in one aggregate."""
    return delivery_scores_from_sums(delivery_score_sums(deliveries, keys), rules, keys)


def payment_score(invoices: DataFrame, rules: ScoringRules = SCORING) -> DataFrame:
    """100 - late_rate x 60 - overdue_rate x 40 per vendor, clipped to [0, 100], unrounded.

    The late rate is over invoices whose status is exactly 'Paid'; the overdue rate is over all.
    """
    return invoice_dimension_scores(invoices, rules, dimensions=("payment_score",))


def delivery_score(deliveries: DataFrame, rules: ScoringRules = SCORING) -> DataFrame:
    """on_time_rate x 60 + (avg_fill / 100) x 40 per vendor, clipped to [0, 100], unrounded."""
    return delivery_dimension_scores(deliveries, rules).select("vendor_id", "delivery_score")


def quality_score(deliveries: DataFrame, rules: ScoringRules = SCORING) -> DataFrame:
    """(avg_quality / 5) x 70 + (1 - avg_defect / 10) x 30 per vendor, clipped as a whole."""
    return delivery_dimension_scores(deliveries, rules).select("vendor_id", "quality_score")


def gst_score(invoices: DataFrame, filings: DataFrame, rules: ScoringRules = SCORING) -> DataFrame:
    """Percentage of a vendor's invoices whose filed GST agrees within 1%, unrounded."""
    return invoice_dimension_scores(with_gst_match(invoices, filings, rules), rules, dimensions=("gst_score",))


# --- scorecard -------------------------------------------------------------------------

def _dimension_sources(
    vendors: DataFrame, invoices: DataFrame, deliveries: DataFrame, filings: DataFrame, rules: ScoringRules
) -> DataFrame:
    inv = invoice_dimension_scores(with_gst_match(invoices, filings, rules), rules)
    dlv = delivery_dimension_scores(deliveries, rules)
    return attach_dimensions(vendors, inv, dlv)


def attach_dimensions(vendors: DataFrame, invoice_scores: DataFrame, delivery_scores: DataFrame) -> DataFrame:
    """Every cleaned vendor with its unrounded dimension scores (NULL where it has none)."""
    base = vendors.select("vendor_id", "vendor_name", "category", "state")
    return base.join(invoice_scores, "vendor_id", "left").join(delivery_scores, "vendor_id", "left")


def score_attached(attached: DataFrame, rules: ScoringRules = SCORING) -> DataFrame:
    """Round the attached dimensions, then add the composite and the tier."""
    dims = with_rounded_dimensions(attached, rules)
    return dims.withColumn("composite_score", composite_expr()).withColumn("tier", tier_expr())


def rounded_dimensions(rules: ScoringRules = SCORING) -> dict[str, Column]:
    """Each dimension defaulted to 50 when missing and rounded to the nearest 0.1, ties to even."""
    return {d: round_half_even(F.coalesce(F.col(d), F.lit(rules.missing_dimension)), 1) for d in DIMENSIONS}


def score_dimensions(
    vendors: DataFrame,
    invoices: DataFrame,
    deliveries: DataFrame,
    filings: DataFrame,
    rules: ScoringRules = SCORING,
) -> DataFrame:
    """Every cleaned vendor row with its four dimension scores, 50 when missing, rounded to 0.1.

    Vendors found only in invoices or deliveries are dropped; the NULL vendor_id row (if any)
    matches no score and gets 50 on all four.
    """
    return with_rounded_dimensions(_dimension_sources(vendors, invoices, deliveries, filings, rules), rules)


def with_rounded_dimensions(df: DataFrame, rules: ScoringRules = SCORING) -> DataFrame:
    """Missing dimension scores default to 50; all four are rounded to the nearest 0.1, ties to even."""
    return df.withColumns(rounded_dimensions(rules))


def composite_expr() -> Column:
    """Weighted sum of the rounded dimension columns in fixed order, rounded to the nearest 0.1 (ties to even)."""
    total = None
    for name, weight in WEIGHTS:
        term = F.col(name) * F.lit(weight)
        total = term if total is None else total + term
    return round_half_even(total, 1)


def tier_expr(score: Column | None = None) -> Column:
    """Excellent >= 90, Good >= 75, Average >= 60, else Poor; a boundary belongs to the higher tier."""
    score = F.col("composite_score") if score is None else score
    expr = None
    for name, floor in TIERS:
        expr = F.when(score >= F.lit(floor), F.lit(name)) if expr is None else expr.when(score >= F.lit(floor), F.lit(name))
    return expr.otherwise(F.lit("Poor"))


def rank_order() -> list[Column]:
    """Composite descending, ties by vendor_id ascending with NULL last."""
    return [F.col("composite_score").desc(), F.col("vendor_id").asc_nulls_last()]

SCORECARD_COLUMNS = [
    "rank", "vendor_id", "vendor_name", "category", "state",
    "payment_score", "delivery_score", "quality_score", "gst_score", "composite_score", "tier",
]


def scored_vendors(
    vendors: DataFrame,
    invoices: DataFrame,
    deliveries: DataFrame,
    filings: DataFrame,
    rules: ScoringRules = SCORING,
) -> DataFrame:
    """Every cleaned vendor with its four rounded dimensions, composite and tier (no rank)."""
    # Separate projections keep each rounding over a column: inlining the rounded dimensions
    # into the composite would copy every dimension's rounding into each use of the sum.
    return score_attached(_dimension_sources(vendors, invoices, deliveries, filings, rules), rules)


def rank_scorecard(scored: DataFrame) -> DataFrame:
    """Rank scored vendors 1..n by composite descending, then vendor_id (NULL last)."""
    return ordinal_rank(scored, rank_order()).select(*SCORECARD_COLUMNS)


def scorecard(
    vendors: DataFrame,
    invoices: DataFrame,
    deliveries: DataFrame,
    filings: DataFrame,
    rules: ScoringRules = SCORING,
) -> DataFrame:
    """Score, tier and rank every cleaned vendor; rank 1..n by composite desc, then vendor_id."""
    return rank_scorecard(scored_vendors(vendors, invoices, deliveries, filings, rules))
