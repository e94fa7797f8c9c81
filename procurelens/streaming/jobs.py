"""Structured Streaming jobs that keep the cleaned and derived tables current as records land.

Shape shared by the record-level jobs: the raw tables are read as file streams and unioned into
one. Each micro-batch merges its records into the stored cleaned tables (``streaming.stored``):
the first record per key in *file order* is kept, so a late record that sorts earlier replaces
the stored one and exact repeats change nothing. Then it refreshes what depends on them and
commits all changes at once, with its batch id, so a batch replayed after a stop is applied once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.config import RAW_TABLES, REQUIRED_COLUMNS
from procurelens.operators import cleaning, reconciliation, scoring
from procurelens.sources import landing
from procurelens.sources.commits import Tables
from procurelens.sources.storage import first_tag, path_exists
from procurelens.streaming.stored import KEYS, PARTS, Batch, open_for_batch

PROVENANCE = ["source_file", "source_line"]


# --- sources -------------------------------------------------------------------------------

def raw_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a raw table: the Parquet files landing in ``<folder>/<table>/``, or else the file
    ``<folder>/<table>.parquet``. Files are taken oldest first, ``max_files_per_trigger`` per batch.
    """
    directory = f"{folder.rstrip('/')}/{table}"
    if path_exists(spark, directory):
        reader, path = spark.readStream, directory
        schema = spark.read.parquet(directory).schema
    else:
        reader, path = spark.readStream.option("pathGlobFilter", f"{table}.parquet"), folder
        schema = spark.read.parquet(f"{directory}.parquet").schema
    reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(query_writer, trigger_available_now: bool = True):
    q = (query_writer.trigger(availableNow=True) if trigger_available_now else query_writer).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


# --- landed CSV lines ----------------------------------------------------------------------

def stream_csv_scan(spark: SparkSession, lines_folder: str, kind: str, checkpoint: str, out_path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse landed CSV lines of ``kind`` as they arrive; a record waits in state for its header.

    A stream-stream inner join on file_name pairs each record line with its file's header
    line whichever arrives first; the Parquet file sink commits each batch exactly once.
    Without a watermark the join state keeps every line; where landing guarantees a bound
    on how late a header can arrive, a watermark on landed_at would let state expire.
    """
    lines = raw_stream(spark, lines_folder, "landing_lines", max_files_per_trigger).filter(
        F.col("file_name").startswith(landing.kind_prefix(kind))
    )
    headers = lines.filter(F.col("line_no") == 1).select(
        F.col("file_name").alias("_hfile"), landing.split_fields(F.col("line")).alias("_header")
    )
    records = lines.filter(F.col("line_no") > 1).select(
        "file_name", "line_no", landing.split_fields(F.col("line")).alias("_fields")
    )
    joined = records.join(headers, records["file_name"] == headers["_hfile"])
    parsed = joined.select(
        "file_name", "line_no",
        *[
            landing.null_if_missing_token(
                landing.field_by_name(F.col("_header"), F.col("_fields"), c), landing.MISSING_TOKENS
            ).alias(c)
            for c in REQUIRED_COLUMNS[kind]
        ],
    )
    writer = parsed.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    _run(writer.option("path", out_path))
    return spark.read.parquet(out_path)


# --- tables kept in parts --------------------------------------------------------------------

def landed_records(spark: SparkSession, folder: str, kinds: Iterable[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of the records of several raw tables: ``kind``, provenance and the columns of all, NULL where a table has none."""
    streams = [
        raw_stream(spark, folder, RAW_TABLES[kind], max_files_per_trigger).select(F.lit(kind).alias("kind"), *PROVENANCE, *REQUIRED_COLUMNS[kind])
        for kind in kinds
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def _keep_current(spark: SparkSession, folder: str, kinds: Iterable[str], out_folder: str, checkpoint: str, as_of: _dt.date | str | None,
                  change: Callable[[Batch, Callable[[str], DataFrame]], None], max_files_per_trigger: int | None) -> Tables:
    """Let ``change`` bring every batch of landed records, by kind, into the tables; return them as the last batch left them.

    What was kept of earlier records is read from the tables themselves, so the stream holds no state in memory. A batch
    replayed after a stop is applied once.
    """
    stream = str(first_tag(spark, checkpoint))

    def on_batch(landed: DataFrame, batch_id: int) -> None:
        tables = open_for_batch(spark, out_folder, stream, batch_id, as_of)
        if tables is None:
            return
        landed = landed.persist(StorageLevel.DISK_ONLY)
        change(Batch(tables, as_of, PARTS), lambda kind: landed.filter(F.col("kind") == kind).select(*PROVENANCE, *REQUIRED_COLUMNS[kind]))
        tables.commit(stream=stream, batch=str(batch_id))
        landed.unpersist()

    records = landed_records(spark, folder, kinds, max_files_per_trigger)
    _run(records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch))
    return Tables.open(spark, out_folder)


def stream_clean_invoices(spark: SparkSession, folder: str, out_folder: str, checkpoint: str,
                          as_of: _dt.date | str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the cleaned invoice table current; the result equals the batch clean over all records."""

    def change(batch: Batch, records: Callable[[str], DataFrame]) -> None:
        batch.merge("invoices", records("invoices"))

    tables = _keep_current(spark, folder, ["invoices"], out_folder, checkpoint, as_of, change, max_files_per_trigger)
    return tables.read("invoices").select(*cleaning.INVOICE_COLUMNS)


def _reconcile_landed(batch: Batch, records: Callable[[str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Merge invoices, suppliers and filings, and reconcile the parts with invoices that any of them concerns.

    Returns the reconciliation rows of these parts before and after.
    """
    merged = {kind: batch.merge(kind, records(kind)) for kind in KEYS}
    touched = batch.with_invoices_of(records("vendors"), merged["invoices"] | merged["gstr2a"])
    return batch.reconcile(touched)


def stream_gst_recon(spark: SparkSession, folder: str, out_folder: str, checkpoint: str,
                     as_of: _dt.date | str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep reconciliation rows current; a late filing or vendor record revises affected invoices."""
    tables = _keep_current(spark, folder, KEYS, out_folder, checkpoint, as_of, _reconcile_landed, max_files_per_trigger)
    return tables.read("gst_recon").select(*reconciliation.RECON_COLUMNS)


# --- reconciliation and its summary ----------------------------------------------------------

SUMMARY_STATE = ["_n", "_claimed", "_n_claimed", "_risk", "_n_risk", "_matched"]


def _summary_deltas(rows: DataFrame, sign: int) -> DataFrame:
    s = F.lit(sign)
    return rows.select(
        "vendor_id", "vendor_name",
        s.cast("long").alias("_n"),
        (F.coalesce(F.col("gst_amount"), F.lit(0)) * s).cast("decimal(28,2)").alias("_claimed"),
        (F.col("gst_amount").isNotNull().cast("long") * s).alias("_n_claimed"),
        (F.coalesce(F.col("itc_risk_amount"), F.lit(0)) * s).cast("decimal(28,2)").alias("_risk"),
        (F.col("itc_risk_amount").isNotNull().cast("long") * s).alias("_n_risk"),
        ((F.col("recon_status") == "Matched").cast("long") * s).alias("_matched"),
    )


def summary_from_state(state: DataFrame) -> DataFrame:
    """The ITC summary columns from the additive per-vendor state."""
    rate = F.col("_matched").cast("double") / F.col("_n").cast("double") * F.lit(100.0)
    return state.select(
        "vendor_id", "vendor_name",
        F.col("_n").alias("total_invoices"),
        F.when(F.col("_n_claimed") > 0, F.col("_claimed")).cast("decimal(28,2)").alias("itc_claimed"),
        F.when(F.col("_n_risk") > 0, F.col("_risk")).cast("decimal(28,2)").alias("itc_at_risk"),
        F.col("_matched").alias("matched_count"),
        (F.round(rate * F.lit(10.0), 0) / F.lit(10.0)).alias("match_rate"),
    )


def stream_itc_summary(spark: SparkSession, folder: str, out_folder: str, checkpoint: str,
                       as_of: _dt.date | str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the per-vendor ITC summary current by retracting and re-adding the totals of revised reconciliation rows."""

    def change(batch: Batch, records: Callable[[str], DataFrame]) -> None:
        before, after = _reconcile_landed(batch, records)
        deltas = _summary_deltas(before, -1).unionByName(_summary_deltas(after, 1))
        if "itc_state" in batch.tables:
            deltas = deltas.unionByName(batch.tables.read("itc_state"))
        state = deltas.groupBy("vendor_id", "vendor_name").agg(*[F.sum(c).cast(deltas.schema[c].dataType).alias(c) for c in SUMMARY_STATE])
        batch.tables.replace("itc_state", state.filter(F.col("_n") > 0))

    tables = _keep_current(spark, folder, KEYS, out_folder, checkpoint, as_of, change, max_files_per_trigger)
    return summary_from_state(tables.read("itc_state"))


# --- scorecard -------------------------------------------------------------------------------

def stream_scorecard(spark: SparkSession, folder: str, out_folder: str, checkpoint: str,
                     as_of: _dt.date | str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the scorecard current from sums per supplier that each batch corrects.

    A batch merges its records, adds up its deliveries and sums the invoices of the parts it touched
    anew; scores, tiers and ranks follow from these sums.
    """

    def change(batch: Batch, records: Callable[[str], DataFrame]) -> None:
        merged = {kind: batch.merge(kind, records(kind)) for kind in KEYS}
        batch.add_deliveries(records("deliveries"))
        batch.sum_up(merged["invoices"] | merged["gstr2a"])
        batch.rank_suppliers(batch.supplier_sums())

    tables = _keep_current(spark, folder, [*KEYS, "deliveries"], out_folder, checkpoint, as_of, change, max_files_per_trigger)
    return tables.read("scorecard").select(*scoring.SCORECARD_COLUMNS)
