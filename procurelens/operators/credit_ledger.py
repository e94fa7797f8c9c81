"""A ledger of tax credit: at which closing each invoice's credit became claimable, and when it stopped being so.

A closing sees the records that had landed by its date. Every record that a claim depends on is given the closings for which it
holds, so that an invoice costs one row for each time that something about it changed, not one for each closing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.config import MATCHED, RECON, ReconRules
from procurelens.functions import parse_decimal
from procurelens.operators.cleaning import gstin_is_valid, normalize_gstin
from procurelens.operators.history import first_record_versions
from procurelens.operators.reconciliation import recon_status_expr

LEDGER_SCHEMA = "closing_date date, invoice_id string, vendor_id string, recon_status string, credit_change decimal(19,2)"


def _overlap(left: str, right: str) -> Column:
    """Whether two rows hold at a common closing; each holds from ``since`` to before ``until``, or on if that is null."""
    def open_or_after(end: Column, start: Column) -> Column:
        return end.isNull() | (end > start)

    return open_or_after(F.col(f"{left}.until"), F.col(f"{right}.since")) & open_or_after(F.col(f"{right}.until"), F.col(f"{left}.since"))


def _common(left: str, right: str) -> list[Column]:
    return [F.greatest(f"{left}.since", f"{right}.since").alias("since"), F.least(f"{left}.until", f"{right}.until").alias("until")]


def _supplier_validity(vendors: DataFrame, dates: Sequence[_dt.date]) -> DataFrame:
    """Versions of each supplier's GSTIN validity that leave no gap: it is unknown until the first record lands."""
    valid = gstin_is_valid(normalize_gstin("gstin")).alias("gstin_valid")
    known = first_record_versions(vendors.filter(F.col("vendor_id").isNotNull()), "vendor_id", ["vendor_id", "gstin"], dates)
    before = known.groupBy("vendor_id").agg(F.min("since").alias("until")).filter(F.col("until") > F.lit(str(min(dates))).cast("date"))
    return known.select("vendor_id", valid, "since", "until").unionByName(before.select(
        "vendor_id", F.lit(None).cast("boolean").alias("gstin_valid"), F.lit(str(min(dates))).cast("date").alias("since"), "until"))


def credit_changes(vendors: DataFrame, invoices: DataFrame, filings: DataFrame, ledger: DataFrame, dates: Sequence[_dt.date],
                   rules: ReconRules = RECON) -> DataFrame:
    """Ledger rows for the closings ``dates``, all later than those in ``ledger``, from raw records.

    An invoice without a filing has no claimable credit and never had any, so only invoices that meet one are followed. Invoices
    and filings meet on their number, which few versions share; suppliers join last.
    """
    bought = first_record_versions(invoices, "invoice_id", ["invoice_id", "vendor_id", "gst_amount"], dates).withColumn(
        "gst_amount", parse_decimal("gst_amount"))
    filed = first_record_versions(filings, "invoice_number", ["invoice_number", "gst_amount"], dates).withColumn(
        "gst_amount", parse_decimal("gst_amount"))
    met = bought.alias("i").join(filed.alias("f"), (F.col("invoice_id") == F.col("invoice_number")) & _overlap("i", "f")).select(
        "invoice_id", "vendor_id", "i.gst_amount", F.col("f.gst_amount").alias("gst_2a_amount"), *_common("i", "f"))
    suppliers = _supplier_validity(vendors, dates)
    judged = met.alias("m").join(suppliers.alias("s"), (F.col("m.vendor_id") == F.col("s.vendor_id")) & _overlap("m", "s"), "left").select(
        "invoice_id", "m.vendor_id", "gst_amount", "gst_2a_amount", "gstin_valid", _common("m", "s")[0]).withColumn("recon_status", recon_status_expr(rules))
    nothing = F.lit(0).cast("decimal(18,2)")
    claimable = F.when(F.col("recon_status") == MATCHED, F.coalesce("gst_amount", nothing)).otherwise(nothing)
    booked = ledger.groupBy("invoice_id").agg(F.sum("credit_change").cast("decimal(18,2)").alias("_booked"))
    before = F.lag("_claimable").over(Window.partitionBy("invoice_id").orderBy("since"))
    changes = judged.withColumn("_claimable", claimable).join(booked, "invoice_id", "left").withColumn(
        "credit_change", (F.col("_claimable") - F.coalesce(before, "_booked", nothing)).cast("decimal(19,2)"))
    return changes.filter("credit_change != 0").select(F.col("since").alias("closing_date"), "invoice_id", "vendor_id", "recon_status", "credit_change")
