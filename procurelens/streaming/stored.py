"""Cleaned tables kept in parts, and how one batch of newly landed records changes them.

Cleaned invoices, filings and the reconciliation are kept in parts by a hash of the invoice number,
so an invoice and its filing share a part. A batch rewrites the parts that its records fall into, and
those with invoices of suppliers it brings. Each part also has sums per supplier; from these the
scorecard, the credit summary and the flags follow without reading invoices again. One commit makes
a batch's changes to all tables visible together.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.config import FILE_ORDER, REQUIRED_COLUMNS
from procurelens.operators import cleaning, reconciliation, scoring, totals
from procurelens.operators.dedup import keep_first
from procurelens.sources.commits import PART, Tables

KEYS = {"vendors": "vendor_id", "invoices": "invoice_id", "gstr2a": "invoice_number"}
PARTS = 64


def _typed(kind: str, as_of: _dt.date | str | None) -> list[Column]:
    if kind == "invoices":
        return cleaning.invoice_columns(F.col, as_of)
    return {"vendors": cleaning.vendor_columns, "gstr2a": cleaning.filing_columns, "deliveries": cleaning.delivery_columns}[kind](F.col)


def _distinct_parts(rows: DataFrame) -> set[int]:
    return {r[0] for r in rows.select(PART).distinct().collect()}


class Batch:
    """One batch's changes to the tables."""

    def __init__(self, tables: Tables, as_of: _dt.date | str | None, parts: int):
        self.tables, self.as_of, self.parts = tables, as_of, parts

    def part_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(F.coalesce(F.col(key), F.lit(""))), F.lit(self.parts)).cast("int")

    def merge(self, kind: str, records: DataFrame) -> set[int]:
        """Keep the first record per key of the stored and the new ones; return the parts rewritten. ``records`` are read twice."""
        touched = _distinct_parts(records.select(self.part_of(KEYS[kind]).alias(PART)))
        if touched:
            new = records.select(*_typed(kind, self.as_of), *FILE_ORDER)
            merged = keep_first(self.tables.read(kind, touched).unionByName(new), KEYS[kind])
            self.tables.replace_parts(kind, merged.withColumn(PART, self.part_of(KEYS[kind])), touched)
        return touched

    def add_deliveries(self, records: DataFrame) -> None:
        """Add delivery records, all of which are kept, and their sums per supplier. ``records`` are read more than once."""
        if not records.isEmpty():
            new = records.select(*_typed("deliveries", self.as_of))
            self.tables.append("deliveries", new)
            both = self.tables.read("delivery_sums").unionByName(totals.delivery_totals(new))
            self.tables.replace("delivery_sums", both.groupBy("vendor_id").agg(*[F.sum(c).alias(c) for c in scoring.DELIVERY_SUMS]))

    def with_invoices_of(self, suppliers: DataFrame, touched: set[int]) -> set[int]:
        """``touched`` and the parts that hold invoices of ``suppliers``."""
        if len(touched) == self.parts:
            return touched
        owned = self.tables.read("invoices").select("invoice_id", "vendor_id").join(suppliers.select("vendor_id"), "vendor_id", "left_semi")
        return touched | _distinct_parts(owned.withColumn(PART, self.part_of("invoice_id")))

    def reconcile(self, touched: set[int]) -> tuple[DataFrame, DataFrame]:
        """Reconcile the invoices of the touched parts anew: a late filing or supplier record revises their status.

        Returns the rows that these parts had before and those they have now.
        """
        before = self.tables.read("gst_recon", touched)
        invoices, filings = (self.tables.read(kind, touched) for kind in ("invoices", "gstr2a"))
        recon = reconciliation.reconcile(invoices, self.tables.read("vendors"), filings)
        self.tables.replace_parts("gst_recon", recon.withColumn(PART, self.part_of("invoice_id")), touched)
        return before, self.tables.read("gst_recon", touched)

    def sum_up(self, touched: set[int]) -> None:
        """Sums per supplier over the invoices of each touched part, in place of those it had."""
        invoices, filings = (self.tables.read(kind, touched) for kind in ("invoices", "gstr2a"))
        sums = totals.supplier_totals(invoices.withColumn(PART, self.part_of("invoice_id")), filings, keys=(PART, "vendor_id"))
        self.tables.replace_parts("invoice_sums", sums, touched)

    def supplier_sums(self) -> DataFrame:
        """The sums of all parts, per supplier."""
        stored = self.tables.read("invoice_sums")
        return stored.groupBy("vendor_id").agg(
            *[F.sum(f.name).cast(f.dataType).alias(f.name) for f in stored.schema if f.name != "vendor_id"]
        )

    def rank_suppliers(self, sums: DataFrame) -> None:
        """The scorecard from the sums per supplier."""
        known, delivered = (df.filter("vendor_id IS NOT NULL") for df in (sums, self.tables.read("delivery_sums")))
        scored = scoring.score_attached(scoring.attach_dimensions(
            self.tables.read("vendors"), scoring.invoice_scores_from_sums(known), scoring.delivery_scores_from_sums(delivered)))
        self.tables.replace("scorecard", scoring.rank_scorecard(scored).orderBy("rank"))


def _declare(tables: Tables, as_of: _dt.date | str | None) -> None:
    """Empty tables with their columns, so that the first batch finds what it reads."""
    raw = {kind: tables.spark.createDataFrame([], ", ".join(f"{c} string" for c in [*columns, FILE_ORDER[0]]) + f", {FILE_ORDER[1]} long")
           for kind, columns in REQUIRED_COLUMNS.items()}
    clean = {kind: df.select(*_typed(kind, as_of), *(FILE_ORDER if kind in KEYS else ())) for kind, df in raw.items()}
    made = {
        **clean, "delivery_sums": totals.delivery_totals(clean["deliveries"]),
        "invoice_sums": totals.supplier_totals(clean["invoices"], clean["gstr2a"]),
        "gst_recon": reconciliation.reconcile(clean["invoices"], clean["vendors"], clean["gstr2a"]),
    }
    for name, df in made.items():
        tables.declare(name, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema))


def open_for_batch(spark: SparkSession, folder: str, stream: str, batch_id: int, as_of: _dt.date | str | None) -> Tables | None:
    """The tables that batch ``batch_id`` of a stream builds on, empty ones for its first; None once that batch is committed."""
    tables = Tables.open(spark, folder)
    if tables.notes.get("stream") != stream:
        tables = Tables.none(spark, folder, tables.number)
        _declare(tables, as_of)
    elif batch_id <= int(tables.notes["batch"]):
        return None
    return tables
