"""A refresh that never ends: landed CSV lines in, all eight result tables current after every batch.

The tables are kept in parts (``streaming.stored``), of which a batch rewrites those that its records
fall into. One commit makes a batch's changes to all tables visible together.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from procurelens.config import FILE_ORDER, OUTPUTS, REQUIRED_COLUMNS
from procurelens.operators import cleaning, reconciliation, risk, totals
from procurelens.sources import landing
from procurelens.sources.commits import Tables
from procurelens.sources.storage import first_tag
from procurelens.streaming.jobs import raw_stream
from procurelens.streaming.stored import KEYS, PARTS, Batch, open_for_batch

LINES = ["file_name", "line_no", "line"]
RESULT_COLUMNS = {
    "vendors": cleaning.VENDOR_COLUMNS, "invoices": cleaning.INVOICE_COLUMNS, "gstr2a": cleaning.FILING_COLUMNS,
    "deliveries": cleaning.DELIVERY_COLUMNS,
}


def current_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The eight result tables as one batch left them, also while the refresh is running."""
    tables = Tables.open(spark, folder)
    read = {name: tables.read(name) for name in OUTPUTS.all if name in tables}
    return {name: df.select(*RESULT_COLUMNS.get(name, df.columns)) for name, df in read.items()}


class _LinesBatch(Batch):
    """One batch of lines and its changes to the tables."""

    def take_lines(self, lines: DataFrame) -> DataFrame:
        """Records that can be read now, with their headers. Those whose header is still to come wait in a table."""
        waiting = self.tables.read("waiting")
        self.tables.append("headers", lines.filter("line_no = 1"))
        headers = self.tables.read("headers")
        records = lines.filter("line_no > 1").unionByName(waiting)
        self.tables.replace("waiting", records.join(headers.select("file_name"), "file_name", "left_anti").select(*LINES))
        accepted = headers.join(landing.schema_check(headers).filter("ok").select("file_name"), "file_name", "left_semi")
        return records.join(accepted.select("file_name"), "file_name", "left_semi").select(*LINES).unionByName(accepted.select(*LINES))

    def summarise(self) -> None:
        """Scorecard, credit summary and flags from the sums of all parts."""
        vendors, sums = self.tables.read("vendors"), self.supplier_sums()
        self.rank_suppliers(sums)
        self.tables.replace("itc_summary", totals.itc_summary(sums, vendors).orderBy(*reconciliation.itc_summary_order()))
        spend = sums.filter("vendor_id IS NOT NULL").select("vendor_id", F.coalesce("spend", F.lit(0).cast("decimal(28,2)")).alias("spend"))
        flags = risk.all_flags(self.tables.read("scorecard"), vendors, self.tables.read("itc_summary"), spend)
        self.tables.replace("risk_flags", flags.orderBy(*risk.risk_flag_order()))


def continuous_refresh(spark: SparkSession, lines_folder: str, out_folder: str, checkpoint: str,
                       as_of: _dt.date | str | None = None, parts: int = PARTS,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping the eight result tables in ``out_folder`` current; runs until the returned query is stopped.

    Lines may land in any order, a header also after its records. Started again with the same checkpoint, the refresh goes on
    where it stopped, and a batch that had been committed is not applied again. With a new checkpoint it builds the tables
    anew. ``as_of`` and ``parts`` are those of the first start; without a date, the day of that start.
    """
    stream = str(first_tag(spark, checkpoint))
    started = Tables.open(spark, out_folder)
    if started.notes.get("stream") == stream:
        as_of, parts = started.notes["as_of"], int(started.notes["parts"])
    as_of = str(as_of or _dt.date.today())

    def on_batch(lines: DataFrame, batch_id: int) -> None:
        tables = open_for_batch(spark, out_folder, stream, batch_id, as_of)
        if tables is None:
            return
        for name in ("waiting", "headers"):
            if name not in tables:
                tables.declare(name, "file_name string, line_no long, line string")
        lines = lines.select(*LINES).persist()
        batch = _LinesBatch(tables, as_of, parts)
        ready = batch.take_lines(lines).persist()

        records = {
            kind: landing.csv_scan(ready, kind).withColumnsRenamed({"file_name": FILE_ORDER[0], "line_no": FILE_ORDER[1]}).persist()
            for kind in REQUIRED_COLUMNS
        }
        merged = {kind: batch.merge(kind, records[kind]) for kind in KEYS}
        batch.add_deliveries(records["deliveries"])
        touched = batch.with_invoices_of(records["vendors"], merged["invoices"] | merged["gstr2a"])
        if touched:
            batch.reconcile(touched)
            batch.sum_up(touched)
        batch.summarise()
        tables.commit(stream=stream, batch=str(batch_id), as_of=as_of, parts=str(parts))
        for frame in (lines, ready, *records.values()):
            frame.unpersist()

    source = raw_stream(spark, lines_folder, "landing_lines", max_files_per_trigger)
    return source.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).start()
