"""Cleaning of the four procurement tables: typing, keep-first de-duplication and derived flags.

Input records carry every business column as text plus their provenance
(``source_file``, ``source_line``); file order is ``(source_file, source_line)``.
Each cleaner is a pure ``DataFrame -> DataFrame`` projection around one aggregate.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.config import SCORING
from procurelens.functions import (
    gstin_is_valid,
    normalize_gstin,
    parse_date,
    parse_decimal,
    parse_double,
    parse_int,
    ratio,
    round_half_even,
)
from procurelens.operators.dedup import first_records

INVOICE_DATES = ["invoice_date", "due_date", "payment_date"]
INVOICE_AMOUNTS = ["invoice_amount", "taxable_amount", "gst_amount", "total_amount"]
FILING_DATES = ["invoice_date", "filing_date"]
FILING_AMOUNTS = ["taxable_amount", "gst_amount", "total_amount"]
DELIVERY_DATES = ["promised_date", "actual_date"]
DELIVERY_MEASURES = ["quantity_ordered", "quantity_delivered", "quality_score", "defect_rate_pct"]

VENDOR_COLUMNS = [
    "vendor_id", "vendor_name", "category", "gstin", "state", "city",
    "onboarded_date", "payment_terms_days", "contact_email", "gstin_valid",
]
INVOICE_COLUMNS = [
    "invoice_id", "vendor_id", "invoice_date", "due_date", "invoice_amount", "taxable_amount",
    "gst_rate", "gst_amount", "total_amount", "payment_date", "status", "po_number",
    "days_to_payment", "is_overdue", "is_late_payment",
]
FILING_COLUMNS = [
    "gstin", "supplier_gstin", "invoice_number", "invoice_date", "taxable_amount",
    "gst_amount", "total_amount", "filing_status", "filing_date",
]
DELIVERY_COLUMNS = [
    "delivery_id", "vendor_id", "po_number", "promised_date", "actual_date",
    "quantity_ordered", "quantity_delivered", "quality_score", "defect_rate_pct",
    "delivery_delay_days", "on_time", "fill_rate_pct",
]


def as_of_date(as_of: _dt.date | str | None) -> Column:
    """The evaluation date: today when not given."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


# --- row-level derivations (on typed columns) ---------------------------------------------

Getter = Callable[[str], Column]


def days_to_payment_expr(invoice_date: Column, payment_date: Column) -> Column:
    """payment_date - invoice_date in days; NULL when either is NULL."""
    return F.datediff(payment_date, invoice_date)


def overdue_expr(payment_date: Column, due_date: Column, as_of: _dt.date | str | None) -> Column:
    """Unpaid and due on or before ``as_of``; never NULL. Status plays no part."""
    return F.coalesce(payment_date.isNull() & (due_date <= as_of_date(as_of)), F.lit(False))


def late_expr(days_to_payment: Column, limit_days: int = SCORING.late_after_days) -> Column:
    """Paid more than ``limit_days`` after the invoice date; NULL days give False."""
    return F.coalesce(days_to_payment > F.lit(limit_days), F.lit(False))


def delay_expr(promised_date: Column, actual_date: Column) -> Column:
    return F.datediff(actual_date, promised_date)


def on_time_expr(delay: Column) -> Column:
    """Delay <= 0; an undelivered order (NULL delay) is not on time."""
    return F.coalesce(delay <= 0, F.lit(False))


def fill_rate_expr(ordered: Column, delivered: Column) -> Column:
    """delivered / ordered x 100, two places, ties to even; NULL for 0 or missing quantities."""
    return round_half_even(ratio(delivered, ordered) * F.lit(100.0), 2)


# --- typed projections ------------------------------------------------------------------
# Each returns the cleaned output columns as expressions over raw text columns, read through
# ``get`` (a plain column, or a field of the kept record after de-duplication). Building the
# whole projection as one select keeps the plan small; Catalyst evaluates a repeated parse once.

def vendor_columns(get: Getter) -> list[Column]:
    gstin = normalize_gstin(get("gstin"))
    return [
        get("vendor_id").alias("vendor_id"), get("vendor_name").alias("vendor_name"),
        get("category").alias("category"), gstin.alias("gstin"), get("state").alias("state"),
        get("city").alias("city"), parse_date(get("onboarded_date")).alias("onboarded_date"),
        parse_int(get("payment_terms_days")).alias("payment_terms_days"),
        get("contact_email").alias("contact_email"), gstin_is_valid(gstin).alias("gstin_valid"),
    ]


def invoice_columns(get: Getter, as_of: _dt.date | str | None = None,
                    late_after_days: int = SCORING.late_after_days) -> list[Column]:
    dates = {c: parse_date(get(c)) for c in INVOICE_DATES}
    days = days_to_payment_expr(dates["invoice_date"], dates["payment_date"])
    typed = {**dates, **{c: parse_decimal(get(c)) for c in INVOICE_AMOUNTS}, "gst_rate": parse_double(get("gst_rate"))}
    derived = {
        "days_to_payment": days,
        "is_overdue": overdue_expr(dates["payment_date"], dates["due_date"], as_of),
        "is_late_payment": late_expr(days, late_after_days),
    }
    exprs = {**typed, **derived}
    return [exprs.get(c, get(c)).alias(c) for c in INVOICE_COLUMNS]


def filing_columns(get: Getter) -> list[Column]:
    typed = {**{c: parse_date(get(c)) for c in FILING_DATES}, **{c: parse_decimal(get(c)) for c in FILING_AMOUNTS}}
    return [typed.get(c, get(c)).alias(c) for c in FILING_COLUMNS]


def delivery_columns(get: Getter) -> list[Column]:
    typed = {**{c: parse_date(get(c)) for c in DELIVERY_DATES}, **{c: parse_double(get(c)) for c in DELIVERY_MEASURES}}
    delay = delay_expr(typed["promised_date"], typed["actual_date"])
    derived = {
        "delivery_delay_days": delay,
        "on_time": on_time_expr(delay),
        "fill_rate_pct": fill_rate_expr(typed["quantity_ordered"], typed["quantity_delivered"]),
    }
    exprs = {**typed, **derived}
    return [exprs.get(c, get(c)).alias(c) for c in DELIVERY_COLUMNS]


# --- cleaners ------------------------------------------------------------------------

def clean_vendors(records: DataFrame) -> DataFrame:
    """One row per vendor_id (first record in file order), typed, with a GSTIN validity flag."""
    first, get = first_records(records, "vendor_id", VENDOR_COLUMNS[:-1])
    return first.select(*vendor_columns(get))


def clean_invoices(
    records: DataFrame,
    as_of: _dt.date | str | None = None,
    late_after_days: int = SCORING.late_after_days,
) -> DataFrame:
    """One row per invoice_id (first in file order), typed, with payment delay and flags."""
    first, get = first_records(records, "invoice_id", INVOICE_COLUMNS[:12])
    return first.select(*invoice_columns(get, as_of, late_after_days))


def clean_gstr2a(records: DataFrame) -> DataFrame:
    """One row per invoice_number (first in file order), typed; GSTINs left as filed."""
    first, get = first_records(records, "invoice_number", FILING_COLUMNS)
    return first.select(*filing_columns(get))


def clean_deliveries(records: DataFrame) -> DataFrame:
    """Every delivery record kept (repeats included), typed, with delay, on-time flag and fill rate."""
    return records.select(*delivery_columns(F.col))


# --- per-step views ------------------------------------------------------------------

def invoice_dates_typed(records: DataFrame) -> DataFrame:
    """Each distinct invoice record with its three dates typed."""
    return records.select(
        "source_file", "source_line", *[parse_date(c).alias(c) for c in INVOICE_DATES]
    ).distinct()


def invoice_numbers_typed(records: DataFrame) -> DataFrame:
    """Each distinct invoice record with its amounts as DECIMAL(18,2) and tax rate as DOUBLE."""
    return records.select(
        "source_file", "source_line",
        *[parse_decimal(c).alias(c) for c in INVOICE_AMOUNTS],
        parse_double("gst_rate").alias("gst_rate"),
    ).distinct()


def gstin_checked(records: DataFrame) -> DataFrame:
    """Each distinct vendor record with its normalised GSTIN and validity flag."""
    g = normalize_gstin("gstin")
    return records.select(
        "source_file", "source_line", "vendor_id", g.alias("gstin"), gstin_is_valid(g).alias("gstin_valid")
    ).distinct()


def delivery_timeliness(records: DataFrame) -> DataFrame:
    """Each distinct delivery record with its delay in days and on-time flag."""
    delay = delay_expr(parse_date("promised_date"), parse_date("actual_date"))
    return records.select(
        "source_file", "source_line", "delivery_id", delay.alias("delivery_delay_days"),
        on_time_expr(delay).alias("on_time"),
    ).distinct()


def delivery_fill_rate(records: DataFrame) -> DataFrame:
    """Each distinct delivery record with its fill rate percentage."""
    fill = fill_rate_expr(parse_double("quantity_ordered"), parse_double("quantity_delivered"))
    return records.select("source_file", "source_line", "delivery_id", fill.alias("fill_rate_pct")).distinct()


def invalid_gstin_audit(vendors: DataFrame) -> DataFrame:
    """Cleaned vendors whose GSTIN fails the format check; they stay in the vendor table."""
    return vendors.filter(~F.col("gstin_valid")).select("vendor_id", "vendor_name", "gstin")
