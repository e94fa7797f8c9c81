"""Named queries over a table folder: each takes ``(spark, folder, **params)`` and returns a DataFrame.

``folder`` holds the raw record tables (vendor_master, invoices, gstr2a_lines, deliveries,
landing_lines) as ``<name>.parquet``. ``as_of`` (a date or 'yyyy-MM-dd') defaults to today.
Queries that write tables take ``out_folder``; by default a fresh folder under the
session's shared checkpoint folder is used.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.config import FLAGS, RAW_TABLES, SCORING
from procurelens.operators import analytics, cleaning, controls, forecast, linking, reconciliation, reports, risk, scoring, suppliers
from procurelens.operators.dedup import keep_first
from procurelens.plans import batch
from procurelens.plans.inputs import CleanInputs
from procurelens.session import new_work_folder
from procurelens.sources import landing
from procurelens.sources.tables import read_landing_lines, read_raw

AsOf = _dt.date | str | None


def _inputs(spark: SparkSession, folder: str, as_of: AsOf = None) -> CleanInputs:
    return CleanInputs(spark, folder, as_of)


def _shared_inputs(spark: SparkSession, folder: str, as_of: AsOf = None) -> CleanInputs:
    """Inputs for queries that use the same cleaned tables in several branches."""
    return CleanInputs(spark, folder, as_of, shared=True)


def _spend_inputs(spark: SparkSession, folder: str, as_of: AsOf) -> CleanInputs:
    """Inputs whose spend per supplier is written, but not the invoices behind it, which nothing else reads."""
    ci = _shared_inputs(spark, folder, as_of)
    ci.invoices = cleaning.clean_invoices(ci.raw("invoices"), as_of)
    return ci


def _written(spark: SparkSession, df: DataFrame, name: str, out_folder: str | None) -> DataFrame:
    """Publish an output table, in its order if it has one, and return what was written."""
    return spark.read.parquet(batch.publish_table(spark, df, out_folder or new_work_folder(spark, "tables"), name))


# --- sources -------------------------------------------------------------------------------

def csv_scan(spark: SparkSession, folder: str, kind: str = "invoices") -> DataFrame:
    """Landed CSV records of one table kind, fields taken by header name, as text."""
    return landing.csv_scan(read_landing_lines(spark, folder), kind)


def schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: table kind, whether the header has every required column, and the missing ones."""
    return landing.schema_check(read_landing_lines(spark, folder))


# --- cleaning ------------------------------------------------------------------------------

def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first invoice record in file order per invoice_id, all columns unchanged."""
    return keep_first(read_raw(spark, folder, "invoices"), "invoice_id")


def coerce_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct invoice record with invoice, due and payment dates typed (unreadable dates NULL)."""
    return cleaning.invoice_dates_typed(read_raw(spark, folder, "invoices"))


def coerce_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct invoice record with its amounts as DECIMAL(18,2) and tax rate as DOUBLE."""
    return cleaning.invoice_numbers_typed(read_raw(spark, folder, "invoices"))


def gstin_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct supplier record with its GSTIN trimmed, upper-cased and format-checked."""
    return cleaning.gstin_checked(read_raw(spark, folder, "vendors"))


def clean_vendors(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """The cleaned supplier master: one row per vendor_id, typed, with GSTIN validity. Written; reports the invalid ones."""
    return _written(spark, _inputs(spark, folder).vendors, "vendors", out_folder)


def clean_invoices(spark: SparkSession, folder: str, as_of: AsOf = None, out_folder: str | None = None) -> DataFrame:
    """The cleaned invoices: one row per invoice_id, typed, with payment delay, overdue and late flags.
    Written; reports how many are overdue."""
    return _written(spark, _inputs(spark, folder, as_of).invoices, "invoices", out_folder)


def clean_gstr2a(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """The cleaned supplier filings: one row per invoice number, typed, GSTINs as filed. Written."""
    return _written(spark, _inputs(spark, folder).gstr2a, "gstr2a", out_folder)


def clean_deliveries(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Every delivery record, typed, with delay, on-time flag and fill rate. Written; reports the on-time rate."""
    return _written(spark, _inputs(spark, folder).deliveries, "deliveries", out_folder)


def invalid_gstin_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers whose GSTIN fails the format check (they stay in the supplier table)."""
    return cleaning.invalid_gstin_audit(_inputs(spark, folder).vendors)


def days_to_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Days from invoice date to payment date per cleaned invoice."""
    return _inputs(spark, folder).invoices.select("invoice_id", "days_to_payment")


def overdue_invoices(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Whether each cleaned invoice is unpaid and due on or before ``as_of``."""
    return _inputs(spark, folder, as_of).invoices.select("invoice_id", "is_overdue")


def late_payments(spark: SparkSession, folder: str, limit: int = SCORING.late_after_days) -> DataFrame:
    """Whether each cleaned invoice was paid more than ``limit`` days after its date."""
    inv = _inputs(spark, folder).invoices
    return inv.select("invoice_id", cleaning.late_expr(F.col("days_to_payment"), limit).alias("is_late_payment"))


def delivery_timeliness(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct delivery record's delay in days and on-time flag."""
    return cleaning.delivery_timeliness(read_raw(spark, folder, "deliveries"))


def fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct delivery record's fill rate percentage."""
    return cleaning.delivery_fill_rate(read_raw(spark, folder, "deliveries"))


def ingest_metrics(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Rows loaded per raw table, the overdue invoice count and the on-time delivery rate."""
    ci = _inputs(spark, folder, as_of)

    def loaded(kind: str, table: str) -> DataFrame:
        return ci.raw(kind).agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit(table).alias("table_name"), F.lit("rows_loaded").alias("metric"), "value"
        )

    overdue = ci.invoices.agg(F.sum(F.when(F.col("is_overdue"), 1).otherwise(0)).cast("double").alias("value"))
    on_time = ci.deliveries.agg(
        (F.sum(F.when(F.col("on_time"), 1).otherwise(0)).cast("double") / F.count(F.lit(1))).alias("value")
    )
    return (
        loaded("vendors", "vendor_master")
        .unionByName(loaded("invoices", "invoices"))
        .unionByName(loaded("gstr2a", "gstr2a_lines"))
        .unionByName(loaded("deliveries", "deliveries"))
        .unionByName(overdue.select(F.lit("invoices").alias("table_name"), F.lit("overdue_count").alias("metric"),
                                    F.coalesce("value", F.lit(0.0)).alias("value")))
        .unionByName(on_time.select(F.lit("deliveries").alias("table_name"), F.lit("on_time_rate").alias("metric"),
                                    "value"))
    )


# --- scoring -------------------------------------------------------------------------------

def payment_score(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Payment score per supplier from late paid and overdue invoices (unrounded)."""
    return scoring.payment_score(_inputs(spark, folder, as_of).invoices)


def delivery_score(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery score per supplier from the on-time rate and mean fill rate (unrounded)."""
    return scoring.delivery_score(_inputs(spark, folder).deliveries)


def quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score per supplier from mean rating and mean defect rate (unrounded)."""
    return scoring.quality_score(_inputs(spark, folder).deliveries)


def gst_score(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Share of each supplier's invoices whose filed tax agrees within 1% (unrounded)."""
    ci = _inputs(spark, folder, as_of)
    return scoring.gst_score(ci.invoices, ci.gstr2a)


def score_dimensions(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """The four dimension scores of every cleaned supplier, 50 when missing, rounded to 0.1."""
    ci = _inputs(spark, folder, as_of)
    dims = scoring.score_dimensions(ci.vendors, ci.invoices, ci.deliveries, ci.gstr2a)
    return dims.select("vendor_id", "payment_score", "delivery_score", "quality_score", "gst_score")


def composite_score(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Weighted composite of the rounded dimension scores per supplier."""
    return _inputs(spark, folder, as_of).scored.select("vendor_id", "composite_score")


def vendor_tier(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Composite score and tier per supplier."""
    return _inputs(spark, folder, as_of).scored.select("vendor_id", "composite_score", "tier")


def vendor_rank(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Composite score and distinct rank 1..n per supplier."""
    return _inputs(spark, folder, as_of).scorecard.select("vendor_id", "composite_score", "rank")


def scorecard(spark: SparkSession, folder: str, as_of: AsOf = None, out_folder: str | None = None) -> DataFrame:
    """The supplier scorecard: four scores, composite, tier and rank, written in rank order."""
    return _written(spark, _inputs(spark, folder, as_of).scorecard, "scorecard", out_folder)


# --- reconciliation ------------------------------------------------------------------------

def invoice_vendor(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Every cleaned invoice with its supplier's name, GSTIN and GSTIN validity."""
    ci = _inputs(spark, folder, as_of)
    return reconciliation.invoice_vendor(ci.invoices, ci.vendors)


def invoice_filing_match(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Every cleaned invoice with the filed tax, status and date of its filing."""
    ci = _inputs(spark, folder, as_of)
    return reconciliation.invoice_filing_match(ci.invoices, ci.gstr2a)


def recon_status(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """The reconciliation status of every cleaned invoice."""
    return _inputs(spark, folder, as_of).recon.select("invoice_id", "recon_status")


def itc_risk_amount(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """The reconciliation status and tax credit at risk of every cleaned invoice."""
    return _inputs(spark, folder, as_of).recon.select("invoice_id", "recon_status", "itc_risk_amount")


def gst_recon(spark: SparkSession, folder: str, as_of: AsOf = None, out_folder: str | None = None) -> DataFrame:
    """The reconciliation table, written by credit at risk descending, invoice date, invoice id."""
    return _written(spark, _inputs(spark, folder, as_of).recon, "gst_recon", out_folder)


def itc_summary(spark: SparkSession, folder: str, as_of: AsOf = None, out_folder: str | None = None) -> DataFrame:
    """Tax credit claimed and at risk, matched count and match rate per supplier, written by credit at risk descending."""
    return _written(spark, _inputs(spark, folder, as_of).itc_summary, "itc_summary", out_folder)


# --- risk flags ----------------------------------------------------------------------------

def flag_low_score(spark: SparkSession, folder: str, as_of: AsOf = None, threshold: float = FLAGS.low_score) -> DataFrame:
    """High-severity flags for suppliers whose composite is below ``threshold``."""
    return risk.flag_low_score(_inputs(spark, folder, as_of).scored, threshold)


def flag_invalid_gstin(spark: SparkSession, folder: str) -> DataFrame:
    """High-severity flags for suppliers whose GSTIN fails the format check."""
    return risk.flag_invalid_gstin(_inputs(spark, folder).vendors)


def flag_itc_at_risk(spark: SparkSession, folder: str, as_of: AsOf = None,
                     threshold: float = FLAGS.itc_at_risk) -> DataFrame:
    """High-severity flags for suppliers whose credit at risk exceeds ``threshold``."""
    return risk.flag_itc_at_risk(_inputs(spark, folder, as_of).itc_summary, threshold)


def flag_poor_delivery(spark: SparkSession, folder: str, as_of: AsOf = None,
                       threshold: float = FLAGS.poor_delivery) -> DataFrame:
    """Medium-severity flags for suppliers whose delivery score is below ``threshold``."""
    return risk.flag_poor_delivery(_inputs(spark, folder, as_of).scored, threshold)


def flag_gst_compliance(spark: SparkSession, folder: str, as_of: AsOf = None,
                        threshold: float = FLAGS.gst_compliance) -> DataFrame:
    """Medium-severity flags for suppliers whose compliance score is below ``threshold``."""
    return risk.flag_gst_compliance(_inputs(spark, folder, as_of).scored, threshold)


def flag_spend_concentration(spark: SparkSession, folder: str, as_of: AsOf = None, top_n: int = FLAGS.top_n,
                             threshold_pct: float = FLAGS.concentration_pct) -> DataFrame:
    """One medium-severity flag when the top suppliers' share of spend exceeds the threshold."""
    return risk.flag_spend_concentration(_spend_inputs(spark, folder, as_of).spend, top_n, threshold_pct)


def _flags(ci: CleanInputs) -> DataFrame:
    return risk.all_flags(ci.scored, ci.vendors, ci.itc_summary, ci.supplier_totals.filter("vendor_id is not null").select(
        "vendor_id", F.coalesce("spend", F.lit(0).cast("decimal(28,2)")).alias("spend")))


def risk_flags(spark: SparkSession, folder: str, as_of: AsOf = None, out_folder: str | None = None) -> DataFrame:
    """Every risk flag, written by severity, rule and supplier."""
    return _written(spark, _flags(_shared_inputs(spark, folder, as_of)), "risk_flags", out_folder)


# --- reports -------------------------------------------------------------------------------

def overview_kpis(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Headline KPIs: suppliers, mean composite, match %, spend and on-time %."""
    ci = _shared_inputs(spark, folder, as_of)
    return reports.overview_kpis(ci.scored, ci.itc_summary, ci.supplier_totals, ci.delivery_totals)


def tier_distribution(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Suppliers per tier, four rows in tier order."""
    return reports.tier_distribution(spark, _inputs(spark, folder, as_of).scored)


def category_scores(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Mean composite per supplier category, best first."""
    return reports.category_scores(_inputs(spark, folder, as_of).scored)


def category_list(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Distinct supplier categories, for a selection menu."""
    return reports.category_list(_inputs(spark, folder, as_of).vendors)


def scorecard_filter(spark: SparkSession, folder: str, as_of: AsOf = None, category: str = "All",
                     tier: str = "All", min_score: float = 0.0) -> DataFrame:
    """Scorecard rows filtered by category, tier and minimum composite, relabelled for display."""
    return reports.scorecard_filter(_inputs(spark, folder, as_of).scorecard, category, tier, min_score)


def top_vendors(spark: SparkSession, folder: str, as_of: AsOf = None, n: int = 10) -> DataFrame:
    """Dimension scores of the ``n`` best-ranked suppliers."""
    return reports.top_vendors(_inputs(spark, folder, as_of).scored, n)


def recon_status_counts(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Invoices per reconciliation status, most frequent first."""
    return reports.recon_status_counts(_inputs(spark, folder, as_of).recon)


def recon_kpis(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Matched, mismatched and missing counts and total credit at risk."""
    return reports.recon_kpis(_inputs(spark, folder, as_of).recon)


def itc_report(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """The ITC summary with formatted rate and rupee amounts, for display."""
    summary = _inputs(spark, folder, as_of).itc_summary.orderBy(*reconciliation.itc_summary_order())
    return reports.itc_report(summary)


def recon_detail(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Per-invoice reconciliation columns for display."""
    recon = _inputs(spark, folder, as_of).recon.orderBy(*reconciliation.recon_order())
    return reports.recon_detail(recon)


def flag_counts(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """High, Medium and total flag counts."""
    return reports.flag_counts(_flags(_shared_inputs(spark, folder, as_of)))


def flag_listing(spark: SparkSession, folder: str, as_of: AsOf = None, severity: str | None = None) -> DataFrame:
    """Risk flags for display, optionally of one severity."""
    flags = _flags(_shared_inputs(spark, folder, as_of)).orderBy(*risk.risk_flag_order())
    return reports.flag_listing(flags, severity)


# --- analytics -----------------------------------------------------------------------------

def approx_spend_percentiles(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Approximate p50, p90 and p99 invoice value per supplier category."""
    ci = _inputs(spark, folder, as_of)
    return analytics.approx_spend_percentiles(ci.invoices, ci.vendors)


def approx_distinct_pos_per_vendor(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Invoices and estimated distinct purchase orders per supplier."""
    return analytics.approx_distinct_pos_per_vendor(_inputs(spark, folder, as_of).invoices)


def heavy_hitter_vendors(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Suppliers holding at least ``share`` of all invoice records."""
    return analytics.heavy_hitter_vendors(read_raw(spark, folder, "invoices"), share)


def itc_at_risk_by_month(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Credit claimed and at risk by invoice month and reconciliation status."""
    return analytics.itc_at_risk_by_month(_inputs(spark, folder, as_of).recon)


def spend_by_category_state(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Spend, invoices and active suppliers per supplier category and state."""
    ci = _inputs(spark, folder, as_of)
    return analytics.spend_by_category_state(ci.invoices, ci.vendors)


def unmatched_filings(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Cleaned filings matching no cleaned invoice."""
    ci = _inputs(spark, folder, as_of)
    return analytics.unmatched_filings(ci.gstr2a, ci.invoices)


def duplicate_invoice_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice ids carried by several records, whether they disagree, and the kept one."""
    return analytics.duplicate_invoice_audit(read_raw(spark, folder, "invoices"))


def supplier_gstin_mismatch(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Invoices whose filing was made under another GSTIN than the supplier's."""
    ci = _inputs(spark, folder, as_of)
    return analytics.supplier_gstin_mismatch(ci.invoices, ci.vendors, ci.gstr2a)


def scorecard_by_quarter(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """The scorecard per calendar quarter, ranked within each quarter."""
    ci = _inputs(spark, folder, as_of)
    invoices = _shared_inputs(spark, folder, as_of).invoices  # read for the quarters and for the scores
    return analytics.scorecard_by_quarter(ci.vendors, invoices, ci.deliveries, ci.gstr2a)


def payment_terms_breaches(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Paid invoices settled later than the supplier's own terms, per supplier."""
    ci = _inputs(spark, folder, as_of)
    return analytics.payment_terms_breaches(ci.invoices, ci.vendors)


def related_vendor_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of supplier ids linked by a shared GSTIN or contact e-mail."""
    return linking.related_vendor_groups(_inputs(spark, folder).vendors)


# --- controls ------------------------------------------------------------------------------

def payables_aging(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """What is owed to each supplier, split by how long it is overdue."""
    ci = _inputs(spark, folder, as_of)
    return controls.payables_aging(ci.invoices, ci.vendors, as_of)


def filing_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Days from invoice to supplier filing, per supplier and month."""
    ci = _inputs(spark, folder)
    return controls.filing_delay_profile(ci.invoices, ci.gstr2a)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values, and those that cleaning cannot read, per column of the four raw tables."""
    found = None
    for kind in RAW_TABLES:
        rows = controls.column_quality(read_raw(spark, folder, kind), kind)
        found = rows if found is None else found.unionByName(rows)
    return found


def invoice_receipt_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned invoice against the goods received for its purchase order."""
    return controls.invoice_receipt_check(_inputs(spark, folder).invoices, read_raw(spark, folder, "deliveries"))


def possible_double_billing(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Invoices like others of the same supplier and total within ``days`` days."""
    return controls.possible_double_billing(_shared_inputs(spark, folder).invoices, days)


def filing_match_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched filings that probably belong to invoices reported as missing from the filings."""
    ci = _shared_inputs(spark, folder)
    return controls.filing_match_suggestions(ci.recon, analytics.unmatched_filings(ci.gstr2a, ci.invoices))


def risk_flag_alerts(spark: SparkSession, folder: str, since: _dt.date | str = "2024-12-31",
                     as_of: _dt.date | str = "2025-03-31") -> DataFrame:
    """Risk flags raised and cleared between two dates, each judged on the records landed by then."""
    before, after = (_flags(CleanInputs(spark, folder, day, shared=True, landed_until=day)) for day in (since, as_of))
    return risk.flag_changes(before, after)


def mistyped_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched filings whose number is one typing error away from an invoice reported as missing."""
    ci = _shared_inputs(spark, folder)
    return controls.mistyped_filings(ci.recon, analytics.unmatched_filings(ci.gstr2a, ci.invoices))


def payment_time_curve(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """The share of each supplier's invoices still unpaid after each number of days, open invoices counted fairly."""
    return analytics.payment_time_curve(_inputs(spark, folder, as_of).invoices, as_of)


def spend_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, invoices and estimated purchase orders by category, state and month, with all subtotals."""
    ci = _inputs(spark, folder)
    return analytics.spend_subtotals(ci.invoices, ci.vendors)


def late_delivery_forecast(spark: SparkSession, folder: str, cutoff: _dt.date | str = "2024-12-31") -> DataFrame:
    """How likely each delivery promised after ``cutoff`` is to arrive late, judged by records landed by then."""
    return forecast.late_delivery_forecast(read_raw(spark, folder, "deliveries"), cutoff)


# --- the supplier master -------------------------------------------------------------------------

def vendor_record_at_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice with the supplier record in force on its date, later corrections not yet counted."""
    return suppliers.vendor_record_at_invoice(_inputs(spark, folder).invoices, read_raw(spark, folder, "vendors"))


def gstin_check_character(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each supplier's GSTIN has the check character that its other characters demand."""
    return suppliers.gstin_check_character(_inputs(spark, folder).vendors)


def similar_vendor_names(spark: SparkSession, folder: str, threshold: float = 0.6) -> DataFrame:
    """Suppliers that may be registered more than once, under equal or similar names."""
    return suppliers.similar_vendor_names(_shared_inputs(spark, folder).vendors, threshold)


# --- jobs ------------------------------------------------------------------------------------

def ingest_job(spark: SparkSession, folder: str, out_folder: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Parse, check, clean and publish landed CSV files; one status row per table kind."""
    out = out_folder or new_work_folder(spark, "ingest")
    return batch.ingest_job(spark, read_landing_lines(spark, folder), out, as_of)


def full_refresh_run(spark: SparkSession, folder: str, out_folder: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Clean, score, reconcile and flag into eight published tables; rows per table."""
    out = out_folder or new_work_folder(spark, "refresh")
    return batch.full_refresh_run(spark, folder, out, as_of)


def load_or_build(spark: SparkSession, folder: str, out_folder: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Build the outputs when any is missing, else read them; rows per report table."""
    out = out_folder or new_work_folder(spark, "reports")
    return batch.load_or_build(spark, folder, out, as_of)[1]


def publish_monthly_tables(spark: SparkSession, folder: str, out_folder: str | None = None, as_of: AsOf = None) -> DataFrame:
    """Publish invoices, filings, deliveries and reconciliation as folders by month; rows per table and month."""
    ci = _shared_inputs(spark, folder, as_of)
    tables = {"invoices": ci.invoices, "gstr2a": ci.gstr2a, "deliveries": ci.deliveries, "gst_recon": ci.recon}
    return batch.publish_monthly_tables(spark, tables, out_folder or new_work_folder(spark, "monthly"))


def vendor_scorecard_history(spark: SparkSession, folder: str, out_folder: str | None = None,
                             dates: Sequence[_dt.date | str] | None = None) -> DataFrame:
    """Every supplier's scores and tier over time, one row per run of equal snapshots."""
    return batch.add_scorecard_snapshots(spark, folder, out_folder or new_work_folder(spark, "history"), dates)


def itc_claim_ledger(spark: SparkSession, folder: str, out_folder: str | None = None,
                     dates: Sequence[_dt.date | str] | None = None) -> DataFrame:
    """When each invoice's tax credit became claimable and when it stopped being so, by monthly closing."""
    return batch.close_credit_ledger(spark, folder, out_folder or new_work_folder(spark, "ledger"), dates)


def supplier_chase_files(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """A CSV file for each supplier of its invoices with tax credit at risk, to be sent to it; one row per file."""
    ci = _inputs(spark, folder)
    return batch.supplier_chase_files(spark, ci.recon, ci.vendors, out_folder or new_work_folder(spark, "letters"))
