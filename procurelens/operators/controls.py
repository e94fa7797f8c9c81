"""Accounts-payable controls: what is owed, what was received, what may be billed twice or filed under another number."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.config import MISSING_IN_2A, MISSING_TOKENS, RAW_TABLES, REQUIRED_COLUMNS
from procurelens.functions import (
    exact_sum,
    null_if_missing_token,
    parse_date,
    parse_decimal,
    parse_double,
    parse_int,
    strip_ws,
)
from procurelens.operators.cleaning import (
    DELIVERY_DATES,
    DELIVERY_MEASURES,
    FILING_AMOUNTS,
    FILING_DATES,
    INVOICE_AMOUNTS,
    INVOICE_DATES,
    as_of_date,
)
from procurelens.operators.ranking import ordinal_rank

# How cleaning types each column; columns not listed stay text.
PARSERS = {
    "vendors": {"onboarded_date": parse_date, "payment_terms_days": parse_int},
    "invoices": {**dict.fromkeys(INVOICE_DATES, parse_date), **dict.fromkeys(INVOICE_AMOUNTS, parse_decimal),
                 "gst_rate": parse_double},
    "gstr2a": {**dict.fromkeys(FILING_DATES, parse_date), **dict.fromkeys(FILING_AMOUNTS, parse_decimal)},
    "deliveries": {**dict.fromkeys(DELIVERY_DATES, parse_date), **dict.fromkeys(DELIVERY_MEASURES, parse_double)},
}


def payables_aging(invoices: DataFrame, vendors: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """What each supplier is owed on invoices without a payment date, split by days since the due date.

    An invoice due on ``as_of`` counts as overdue. The NULL vendor_id is a supplier of its own.
    """
    late = F.datediff(as_of_date(as_of), F.col("due_date"))
    parts = {
        "open_amount": F.lit(True),
        "not_due": late < 0,
        "overdue_0_30": late.between(0, 30),
        "overdue_31_60": late.between(31, 60),
        "overdue_61_90": late.between(61, 90),
        "overdue_over_90": late > 90,
        "no_due_date": late.isNull(),
    }
    owed = invoices.filter(F.col("payment_date").isNull()).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("open_invoices"),
        *[F.coalesce(F.sum(F.when(cond, F.col("total_amount"))), F.lit(0)).cast("decimal(28,2)").alias(name)
          for name, cond in parts.items()],
    )
    return owed.join(vendors.select("vendor_id", "vendor_name"), "vendor_id", "left").select(
        "vendor_id", "vendor_name", "open_invoices", *parts
    )


def filing_delay_profile(invoices: DataFrame, filings: DataFrame) -> DataFrame:
    """Mean, median and longest delay from invoice to supplier filing, per supplier and invoice month.

    Every cleaned invoice counts in ``invoices``; those without a filing or a date have no delay.
    The median is exact: its state is one count per distinct delay, merged across tasks.
    """
    filed = filings.select(F.col("invoice_number").alias("invoice_id"), "filing_date")
    delay = F.datediff("filing_date", "invoice_date")
    timed = invoices.select("invoice_id", "vendor_id", "invoice_date").join(filed, "invoice_id", "left").select(
        "vendor_id", F.trunc("invoice_date", "month").alias("month"), delay.alias("_delay")
    )
    return timed.groupBy("vendor_id", "month").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count("_delay").alias("timed_invoices"),
        F.try_divide(F.sum("_delay").cast("double"), F.count("_delay").cast("double")).alias("mean_delay_days"),
        F.median("_delay").alias("median_delay_days"),
        F.max("_delay").alias("max_delay_days"),
    )


def column_quality(records: DataFrame, kind: str) -> DataFrame:
    """Missing and unreadable values of every business column of one raw table, with an unreadable example.

    A record counts once however often it was repeated. All columns are judged in one pass.
    """
    columns = REQUIRED_COLUMNS[kind]
    distinct = records.select("source_file", "source_line", *columns).dropDuplicates(["source_file", "source_line"])
    aggregates, rows = [F.count(F.lit(1)).alias("records")], []
    for name in columns:
        missing = null_if_missing_token(strip_ws(name), MISSING_TOKENS).isNull()
        parse = PARSERS[kind].get(name)
        unreadable = ~missing & parse(name).isNull() if parse else F.lit(False)
        aggregates += [
            F.count(F.when(missing, 1)).alias(f"{name}_missing"),
            F.count(F.when(unreadable, 1)).alias(f"{name}_unreadable"),
            F.min(F.when(unreadable, F.col(name))).alias(f"{name}_example"),
        ]
        rows.append(F.struct(
            F.lit(name).alias("column_name"), F.col("records"), F.col(f"{name}_missing").alias("missing"),
            F.col(f"{name}_unreadable").alias("unreadable"), F.col(f"{name}_example").alias("example"),
        ))
    counted = distinct.agg(*aggregates)
    return counted.select(F.lit(RAW_TABLES[kind]).alias("table_name"), F.inline(F.array(*rows)))


def invoice_receipt_check(invoices: DataFrame, delivery_records: DataFrame) -> DataFrame:
    """Every cleaned invoice against the goods received for its purchase order.

    Deliveries are summed per order before the join; a repeated record counts once.
    """
    received = delivery_records.filter(F.col("po_number").isNotNull()).select(
        "source_file", "source_line", "po_number",
        *[parse_double(c).alias(c) for c in ("quantity_ordered", "quantity_delivered")],
    ).distinct().groupBy("po_number").agg(
        F.count(F.lit(1)).alias("deliveries"),
        *[exact_sum(F.col(c)).alias(c) for c in ("quantity_ordered", "quantity_delivered")],
    )
    status = (
        F.when(F.col("po_number").isNull(), "No Order")
        .when(F.coalesce(F.col("quantity_delivered") <= 0, F.lit(True)), "Not Received")
        .when(F.col("quantity_delivered") < F.col("quantity_ordered"), "Short")
        .otherwise("Received")
    )
    return invoices.join(received, "po_number", "left").select(
        "invoice_id", "vendor_id", "po_number", "total_amount", F.col("payment_date").isNotNull().alias("is_paid"),
        F.coalesce("deliveries", F.lit(0).cast("long")).alias("deliveries"),
        "quantity_ordered", "quantity_delivered", status.alias("receipt_status"),
    )


def possible_double_billing(invoices: DataFrame, days: int = 7) -> DataFrame:
    """Invoices that share supplier and total with others dated at most ``days`` away, and how many those are.

    Supplier ids are compared trimmed and upper-cased. Invoices are counted per day first, so the
    sliding sums see one row per supplier, total and day, and no pairs are formed.
    """
    key = ["_vendor", "total_amount", "invoice_date"]
    rows = invoices.select(
        "invoice_id", "vendor_id", "invoice_date", "total_amount", F.upper(strip_ws("vendor_id")).alias("_vendor")
    ).filter(F.col("_vendor").isNotNull() & F.col("invoice_date").isNotNull() & (F.col("total_amount") > 0))
    per_day = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    by_day = Window.partitionBy("_vendor", "total_amount").orderBy(F.unix_date("invoice_date"))
    near = per_day.select(
        *key,
        (F.sum("_n").over(by_day.rangeBetween(-days, days)) - 1).alias("alike"),
        F.coalesce(F.sum("_n").over(by_day.rangeBetween(-days, -1)), F.lit(0)).alias("_before"),
    ).filter("alike > 0")
    ranked = ordinal_rank(rows.join(near, key), [F.col("invoice_id").asc_nulls_first()], within=key, rank_col="_place")
    return ranked.select(
        "invoice_id", "vendor_id", "invoice_date", "total_amount", "alike",
        (F.col("_before") + F.col("_place") - 1).alias("alike_earlier"),
    )


def _bare_number(c: str) -> Column:
    """ASCII letters and digits only, upper-cased; NULL when nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(c, "[^A-Za-z0-9]", "")), F.lit(""))


def filing_match_suggestions(recon: DataFrame, open_filings: DataFrame) -> DataFrame:
    """Unmatched filings that probably belong to invoices reported as missing from the filings.

    ``match_on`` is 'Number' when both numbers agree but for punctuation and case, else 'Details'
    when supplier GSTIN, date and tax agree. Each way is a join on equal values.
    """
    invoices = recon.filter(F.col("recon_status") == MISSING_IN_2A).select(
        "invoice_id", "vendor_id", "gst_amount", "gstin", "invoice_date", _bare_number("invoice_id").alias("_bare")
    )
    filings = open_filings.select(
        "invoice_number", F.col("gst_amount").alias("gst_2a_amount"), F.upper(strip_ws("supplier_gstin")).alias("_gstin"),
        F.col("invoice_date").alias("_date"), _bare_number("invoice_number").alias("_filed_bare"),
    )
    same_number = F.col("_bare") == F.col("_filed_bare")
    details = (
        (F.col("gstin") == F.col("_gstin")) & (F.col("invoice_date") == F.col("_date"))
        & (F.col("gst_amount") == F.col("gst_2a_amount")) & (F.col("gst_amount") != 0)
    )
    by_number = invoices.join(filings, same_number).withColumn("match_on", F.lit("Number"))
    by_details = invoices.join(filings, details).filter(~F.coalesce(same_number, F.lit(False))).withColumn(
        "match_on", F.lit("Details")
    )
    return by_number.unionByName(by_details).select(
        "invoice_id", "invoice_number", "vendor_id", "match_on", "gst_amount", "gst_2a_amount"
    )


LONG_NUMBER = 64


def _edit_keys(number: Column) -> Column:
    """Texts that two numbers share if they are one edit apart.

    These are the number and all it becomes by leaving out one character. A long number instead has its beginning and its end,
    one of which an edit leaves as it was, so that keys grow in proportion to the text.
    """
    length = F.length(number)
    shorter = F.transform(
        F.sequence(F.lit(1), length), lambda k: F.concat(F.lit("-"), F.substring(number, F.lit(1), k - 1), F.substring(number, k + 1, length)))
    ends = F.array(F.concat(F.lit("<"), F.left(number, F.lit(LONG_NUMBER // 2))), F.concat(F.lit(">"), F.right(number, F.lit(LONG_NUMBER // 2))))
    none = F.array().cast("array<string>")
    whole = F.array(F.concat(F.lit("-"), number))
    return F.array_distinct(F.concat(
        F.when(length <= LONG_NUMBER, F.concat(whole, shorter)).otherwise(none), F.when(length >= LONG_NUMBER, ends).otherwise(none)))


def mistyped_filings(recon: DataFrame, open_filings: DataFrame) -> DataFrame:
    """Pairs of an invoice reported as missing and an unmatched filing whose numbers are exactly one edit apart.

    Only letters and digits count, in either case. Candidates come from a join on ``_edit_keys``, so numbers are never compared
    all with all; the edit distance then confirms them.
    """
    invoices = recon.filter(F.col("recon_status") == MISSING_IN_2A).select(
        "invoice_id", "vendor_id", "gst_amount", "gstin", _bare_number("invoice_id").alias("_bare"))
    filings = open_filings.select(
        "invoice_number", F.col("gst_amount").alias("gst_2a_amount"), F.upper(strip_ws("supplier_gstin")).alias("_gstin"),
        _bare_number("invoice_number").alias("_filed"))
    left = invoices.filter(F.length("_bare") > 0).withColumn("_key", F.explode(_edit_keys(F.col("_bare"))))
    right = filings.filter(F.length("_filed") > 0).withColumn("_key", F.explode(_edit_keys(F.col("_filed"))))
    near = left.join(right, "_key").filter(F.levenshtein("_bare", "_filed", 1) == 1).dropDuplicates(["invoice_id", "invoice_number"])
    return near.select(
        "invoice_id", "invoice_number", "vendor_id", "gst_amount", "gst_2a_amount",
        F.coalesce(F.col("gstin") == F.col("_gstin"), F.lit(False)).alias("same_supplier"))
