"""Rule-based vendor risk flags.

Each rule returns ``(vendor_id, vendor_name, flag, severity, detail)``; all thresholds are
strict. The three scorecard rules are evaluated in one pass over the scorecard (an array of
optional flags, exploded), so the scorecard is read once rather than three times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.config import FLAGS, SEVERITY_ORDER, FlagRules
from procurelens.functions import rupees, score_text

FLAG_COLUMNS = ["vendor_id", "vendor_name", "flag", "severity", "detail"]

LOW_SCORE = "Low composite score"
INVALID_GSTIN = "Invalid GSTIN"
ITC_AT_RISK = "ITC at risk"
POOR_DELIVERY = "Poor delivery performance"
LOW_GST_COMPLIANCE = "Low GST compliance"
SPEND_CONCENTRATION = "Spend concentration risk"

# Rule order used to sort flags within a severity.
RULE_ORDER = [LOW_SCORE, INVALID_GSTIN, ITC_AT_RISK, POOR_DELIVERY, LOW_GST_COMPLIANCE, SPEND_CONCENTRATION]


def _flag(df: DataFrame, cond: Column, flag: str, severity: str, detail: Column) -> DataFrame:
    return df.filter(cond).select(
        "vendor_id", "vendor_name", F.lit(flag).alias("flag"), F.lit(severity).alias("severity"), detail.alias("detail")
    )


def flag_low_score(scorecard: DataFrame, threshold: float = FLAGS.low_score) -> DataFrame:
    """composite_score < threshold -> 'Low composite score', High, 'Score: 45.0'."""
    c = F.col("composite_score")
    return _flag(scorecard, c < F.lit(threshold), LOW_SCORE, "High", F.concat(F.lit("Score: "), score_text(c)))


def flag_invalid_gstin(vendors: DataFrame) -> DataFrame:
    """gstin_valid false -> 'Invalid GSTIN', High, 'GSTIN <gstin> failed format check' (NULL as '')."""
    detail = F.concat(F.lit("GSTIN "), F.coalesce(F.col("gstin"), F.lit("")), F.lit(" failed format check"))
    return _flag(vendors, ~F.col("gstin_valid"), INVALID_GSTIN, "High", detail)


def flag_itc_at_risk(itc_summary: DataFrame, threshold: float = FLAGS.itc_at_risk) -> DataFrame:
    """itc_at_risk > threshold -> 'ITC at risk', High, '₹36,000 ITC at risk'."""
    c = F.col("itc_at_risk")
    return _flag(itc_summary, c > F.lit(threshold), ITC_AT_RISK, "High", F.concat(rupees(c), F.lit(" ITC at risk")))


def flag_poor_delivery(scorecard: DataFrame, threshold: float = FLAGS.poor_delivery) -> DataFrame:
    """delivery_score < threshold -> 'Poor delivery performance', Medium, 'Delivery score: 40.0'."""
    c = F.col("delivery_score")
    return _flag(scorecard, c < F.lit(threshold), POOR_DELIVERY, "Medium",
                 F.concat(F.lit("Delivery score: "), score_text(c)))


def flag_gst_compliance(scorecard: DataFrame, threshold: float = FLAGS.gst_compliance) -> DataFrame:
    """gst_score < threshold -> 'Low GST compliance', Medium, 'GST score: 50.0'."""
    c = F.col("gst_score")
    return _flag(scorecard, c < F.lit(threshold), LOW_GST_COMPLIANCE, "Medium",
                 F.concat(F.lit("GST score: "), score_text(c)))


def scorecard_flags(scorecard: DataFrame, rules: FlagRules = FLAGS) -> DataFrame:
    """Low-score, poor-delivery and low-compliance flags in a single pass over the scorecard."""
    candidates = F.array(
        F.when(F.col("composite_score") < F.lit(rules.low_score), F.struct(
            F.lit(LOW_SCORE).alias("flag"), F.lit("High").alias("severity"),
            F.concat(F.lit("Score: "), score_text(F.col("composite_score"))).alias("detail"))),
        F.when(F.col("delivery_score") < F.lit(rules.poor_delivery), F.struct(
            F.lit(POOR_DELIVERY).alias("flag"), F.lit("Medium").alias("severity"),
            F.concat(F.lit("Delivery score: "), score_text(F.col("delivery_score"))).alias("detail"))),
        F.when(F.col("gst_score") < F.lit(rules.gst_compliance), F.struct(
            F.lit(LOW_GST_COMPLIANCE).alias("flag"), F.lit("Medium").alias("severity"),
            F.concat(F.lit("GST score: "), score_text(F.col("gst_score"))).alias("detail"))),
    )
    exploded = scorecard.select("vendor_id", "vendor_name", F.explode(F.filter(candidates, lambda x: x.isNotNull())).alias("_f"))
    return exploded.select("vendor_id", "vendor_name", "_f.flag", "_f.severity", "_f.detail")


def vendor_spend(invoices: DataFrame) -> DataFrame:
    """Spend per non-NULL vendor_id: sum of total_amount, NULLs skipped, 0 when all are NULL."""
    return invoices.filter(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0).cast("decimal(28,2)")).alias("spend")
    )


def flag_spend_concentration(
    spend: DataFrame, top_n: int = FLAGS.top_n, threshold_pct: float = FLAGS.concentration_pct
) -> DataFrame:
    """One 'Spend concentration risk' row when the top-n vendors' share of spend exceeds the threshold.

    ``spend`` is the spend per vendor, as ``vendor_spend`` gives it; it is read twice. The top-n list is a ``TakeOrderedAndProject`` (n rows at most); the grand total is a scalar
    subquery over the per-vendor spends, so neither side is ever joined to the other.
    Ties in spend go to the smaller vendor_id; the unrounded share is compared.
    """
    total = spend.agg(F.sum("spend").alias("_total")).scalar()
    top = spend.orderBy(F.col("spend").desc(), F.col("vendor_id").asc()).limit(top_n)
    summary = top.agg(
        F.sum("spend").alias("_top"),
        F.sort_array(F.collect_list(F.struct((-F.col("spend")).alias("neg_spend"), F.col("vendor_id")))).alias("_ids"),
    )
    share = F.col("_top").cast("double") / F.col("_total").cast("double") * F.lit(100.0)
    result = summary.withColumn("_total", total).withColumn("_share", share).filter(
        (F.col("_total") != 0) & (F.col("_share") > F.lit(threshold_pct))
    )
    return result.select(
        F.array_join(F.transform("_ids", lambda s: s["vendor_id"]), ", ").alias("vendor_id"),
        F.lit("Multiple").alias("vendor_name"),
        F.lit(SPEND_CONCENTRATION).alias("flag"),
        F.lit("Medium").alias("severity"),
        F.concat(
            F.lit(f"Top {top_n} vendors = "), F.format_number(F.col("_share"), 1), F.lit("% of total spend")
        ).alias("detail"),
    )


def severity_rank() -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), F.col("severity"))


def rule_rank() -> Column:
    return F.array_position(F.array(*[F.lit(r) for r in RULE_ORDER]), F.col("flag"))


def risk_flag_order() -> list[Column]:
    """Severity High, Medium, Low, then rule order, then vendor_id."""
    return [severity_rank().asc(), rule_rank().asc(), F.col("vendor_id").asc_nulls_last()]


def flag_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Flags (rule and vendor_id) held in only one of two sets: 'Raised' if in the later, else 'Cleared'."""
    both = before.withColumn("change", F.lit("Cleared")).unionByName(after.withColumn("change", F.lit("Raised")))
    held = both.groupBy("flag", "vendor_id").agg(
        F.min("change").alias("change"), F.max("change").alias("_other"),
        F.min(F.struct("vendor_name", "severity", "detail")).alias("_row"),
    )
    return held.filter(F.col("change") == F.col("_other")).select("change", "vendor_id", "_row.vendor_name", "flag", "_row.severity", "_row.detail")


def all_flags(scorecard: DataFrame, vendors: DataFrame, itc_summary: DataFrame, spend: DataFrame,
              rules: FlagRules = FLAGS) -> DataFrame:
    """Union of every rule at the given thresholds, duplicates kept, unordered."""
    return (
        scorecard_flags(scorecard, rules)
        .unionByName(flag_invalid_gstin(vendors))
        .unionByName(flag_itc_at_risk(itc_summary, rules.itc_at_risk))
        .unionByName(flag_spend_concentration(spend, rules.top_n, rules.concentration_pct))
    )
