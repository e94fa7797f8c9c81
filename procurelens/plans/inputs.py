"""Lazily cleaned inputs of one table folder, shared by the jobs that build on them."""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.operators import cleaning, reconciliation, risk, scoring, totals
from procurelens.session import new_work_folder
from procurelens.sources.tables import read_raw


class CleanInputs:
    """Raw and cleaned tables of a folder; each property is a lazy DataFrame built once.

    With ``shared=True`` (for queries that use one cleaned table in several branches) a
    cleaned table is written once as Parquet under the session's shared checkpoint folder and
    read back: each branch then scans only its columns of the written table instead of
    repeating the scan and keep-first shuffle of the raw records.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: _dt.date | str | None = None,
                 shared: bool = False, landed_until: _dt.date | str | None = None):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self.shared = shared
        self.landed_until = landed_until
        self._work: str | None = None

    def raw(self, kind: str) -> DataFrame:
        """The raw records of a table, or those landed on or before ``landed_until``."""
        records = read_raw(self.spark, self.folder, kind)
        if self.landed_until is None:
            return records
        return records.filter(F.col("landed_at") < F.date_add(F.lit(str(self.landed_until)).cast("date"), 1))

    def _maybe_shared(self, name: str, df: DataFrame) -> DataFrame:
        if not self.shared:
            return df
        if self._work is None:
            self._work = new_work_folder(self.spark, "cleaned")
        path = f"{self._work}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def vendors(self) -> DataFrame:
        return self._maybe_shared("vendors", cleaning.clean_vendors(self.raw("vendors")))

    @cached_property
    def invoices(self) -> DataFrame:
        return self._maybe_shared("invoices", cleaning.clean_invoices(self.raw("invoices"), self.as_of))

    @cached_property
    def gstr2a(self) -> DataFrame:
        return self._maybe_shared("gstr2a", cleaning.clean_gstr2a(self.raw("gstr2a")))

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._maybe_shared("deliveries", cleaning.clean_deliveries(self.raw("deliveries")))

    @cached_property
    def supplier_totals(self) -> DataFrame:
        """Invoice counts, tax and spend per supplier id. Branches that need no single invoice share this small table."""
        cleaned = cleaning.clean_invoices(self.raw("invoices"), self.as_of)
        return self._maybe_shared("supplier_totals", totals.supplier_totals(cleaned, cleaning.clean_gstr2a(self.raw("gstr2a"))))

    @cached_property
    def delivery_totals(self) -> DataFrame:
        """Delivery counts and sums per supplier id."""
        cleaned = cleaning.clean_deliveries(self.raw("deliveries"))
        return self._maybe_shared("delivery_totals", totals.delivery_totals(cleaned))

    @cached_property
    def spend(self) -> DataFrame:
        """Spend per known supplier id."""
        return self._maybe_shared("spend", risk.vendor_spend(self.invoices))

    @cached_property
    def scored(self) -> DataFrame:
        """Scorecard rows without the rank (which costs a global ordering the flags do not need)."""
        sums = self.supplier_totals.filter("vendor_id is not null")
        dlv = self.delivery_totals.filter("vendor_id is not null")
        return scoring.score_attached(scoring.attach_dimensions(
            self.vendors, scoring.invoice_scores_from_sums(sums), scoring.delivery_scores_from_sums(dlv)))

    @cached_property
    def scorecard(self) -> DataFrame:
        return scoring.rank_scorecard(self.scored)

    @cached_property
    def recon(self) -> DataFrame:
        """Reconciliation rows, unordered (ordering is only for written output and display)."""
        return reconciliation.reconcile(self.invoices, self.vendors, self.gstr2a)

    @cached_property
    def itc_summary(self) -> DataFrame:
        return totals.itc_summary(self.supplier_totals, self.vendors)
