"""Batch jobs: landed CSV ingestion, the full refresh, resuming a stopped run, and report loading.

Every stage writes through ``sources.storage.publish`` (a new version folder per write,
complete only once Spark's committer marks it), and later stages read the published
versions back, so each stage can also run alone from the written tables.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from procurelens.config import OUTPUTS, RAW_TABLES, REQUIRED_COLUMNS
from procurelens.functions import ratio
from procurelens.operators import cleaning, credit_ledger, history, reconciliation, risk, scoring
from procurelens.session import new_work_folder
from procurelens.sources import landing
from procurelens.sources.commits import Tables
from procurelens.sources.monthly import months, publish_by_month
from procurelens.sources.storage import (
    is_published,
    latest_version,
    note,
    notes,
    path_exists,
    publish,
    read_published,
    table_root,
)
from procurelens.sources.supplier_files import FOLDER, folder_name, write_supplier_files
from procurelens.sources.tables import read_raw, table_path

logger = logging.getLogger(__name__)

RUNS = "_runs"

CLEANERS: dict[str, Callable[..., DataFrame]] = {
    "vendors": lambda df, as_of: cleaning.clean_vendors(df),
    "invoices": lambda df, as_of: cleaning.clean_invoices(df, as_of),
    "gstr2a": lambda df, as_of: cleaning.clean_gstr2a(df),
    "deliveries": lambda df, as_of: cleaning.clean_deliveries(df),
}

# Sort order of each written derived table.
WRITE_ORDER = {
    "gst_recon": reconciliation.recon_order,
    "itc_summary": reconciliation.itc_summary_order,
    "risk_flags": risk.risk_flag_order,
    "scorecard": lambda: [F.col("rank")],
}

# The figure reported when a table is written: its description and its aggregate.
FIGURES = {
    "vendors": ("invalid GSTINs:", lambda: F.count(F.when(~F.col("gstin_valid"), 1))),
    "invoices": ("overdue:", lambda: F.count(F.when(F.col("is_overdue"), 1))),
    "deliveries": ("on-time rate:", lambda: ratio(F.count(F.when(F.col("on_time"), 1)), F.count(F.lit(1)))),
}


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


# --- ingestion of landed CSV files ---------------------------------------------------------

def ingest_job(spark: SparkSession, lines: DataFrame, out_folder: str,
               as_of: _dt.date | str | None = None) -> DataFrame:
    """Parse, check, clean and publish each table kind from landed CSV lines.

    Files whose header lacks a required column are rejected; a kind with no accepted file
    is skipped (nothing written) while the other kinds still run. Returns one status row
    per kind: files_read, files_rejected, rows_read, rows_written, status.
    """
    checks = landing.schema_check(lines).cache()
    per_kind = {
        row["table_name"]: row
        for row in checks.groupBy("table_name").agg(
            F.count(F.lit(1)).alias("files"), F.sum(F.when(~F.col("ok"), 1).otherwise(0)).alias("rejected")
        ).collect()
    }
    statuses = []
    for kind in REQUIRED_COLUMNS:
        files = int(per_kind[kind]["files"]) if kind in per_kind else 0
        rejected = int(per_kind[kind]["rejected"]) if kind in per_kind else 0
        if files - rejected <= 0:
            statuses.append((kind, files, rejected, 0, 0, "skipped"))
            continue
        ok_files = checks.filter(F.col("ok") & (F.col("table_name") == kind)).select("file_name")
        records = (
            landing.csv_scan(lines, kind)
            .join(ok_files, "file_name", "left_semi")
            .withColumnRenamed("file_name", "source_file")
            .withColumnRenamed("line_no", "source_line")
        )
        path = publish_table(spark, CLEANERS[kind](records, as_of), out_folder, kind)
        rows_read = records.count()
        statuses.append((kind, files, rejected, rows_read, _count(spark, path), "ok"))
    checks.unpersist()
    return spark.createDataFrame(
        statuses,
        "table_name string, files_read bigint, files_rejected bigint, rows_read bigint, rows_written bigint, status string",
    )


# --- the full refresh ----------------------------------------------------------------------

def check_raw_inputs(spark: SparkSession, raw_folder: str) -> None:
    """Fail before any write when a raw input table is missing or lacks a required column."""
    for kind, table in RAW_TABLES.items():
        path = table_path(raw_folder, table)
        if not path_exists(spark, path):
            raise FileNotFoundError(f"input table {table!r} is missing at {path}")
        present = set(spark.read.parquet(path).columns)
        missing = [c for c in REQUIRED_COLUMNS[kind] + ["source_file", "source_line"] if c not in present]
        if missing:
            raise ValueError(f"input table {table!r} lacks required columns {missing}")


@dataclass(frozen=True)
class Run:
    """One full refresh: its inputs, its date, and the id that its published versions carry."""

    raw_folder: str
    out_folder: str
    as_of: _dt.date
    id: str


def _input_state(spark: SparkSession, raw_folder: str) -> str:
    """A fingerprint of the input files' paths, sizes and times of change; no content is read."""
    paths = [table_path(raw_folder, table) for table in RAW_TABLES.values()]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    one = F.xxhash64("path", "length", "modificationTime")
    row = files.agg(F.bit_xor(one).alias("all"), F.count(F.lit(1)).alias("n")).first()
    return f"{row['all'] % (1 << 64):016x}{row['n']:x}"


def _run_note(spark: SparkSession, raw_folder: str, as_of: _dt.date) -> str:
    return f"{as_of:%Y%m%d}-{_input_state(spark, raw_folder)}"


def start_run(spark: SparkSession, raw_folder: str, out_folder: str, as_of: _dt.date | str | None = None) -> Run:
    """Check the inputs and note a new run in the output folder, before it writes anything."""
    check_raw_inputs(spark, raw_folder)
    as_of = _as_date(as_of)
    run = Run(raw_folder, out_folder, as_of, uuid.uuid4().hex[:8])
    note(spark, table_root(out_folder, RUNS), f"{time.time_ns():020d}-{_run_note(spark, raw_folder, as_of)}-{run.id}")
    return run


def stopped_run(spark: SparkSession, raw_folder: str, out_folder: str, as_of: _dt.date | str | None = None) -> Run | None:
    """The folder's latest run, if it had the same inputs and date."""
    runs = notes(spark, table_root(out_folder, RUNS))
    as_of = _as_date(as_of)
    if not runs or f"-{_run_note(spark, raw_folder, as_of)}-" not in runs[-1]:
        return None
    return Run(raw_folder, out_folder, as_of, runs[-1].rsplit("-", 1)[1])


def _as_date(as_of: _dt.date | str | None) -> _dt.date:
    return _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of or _dt.date.today()


def build_stage(spark: SparkSession, run: Run, name: str) -> DataFrame:
    """The DataFrame of one output table, built from raw inputs or from the run's own upstream tables."""
    if name in OUTPUTS.cleaned:
        return CLEANERS[name](read_raw(spark, run.raw_folder, name), run.as_of)

    def up(t: str) -> DataFrame:
        return read_published(spark, run.out_folder, t, run.id)

    if name == "scorecard":
        return scoring.scorecard(up("vendors"), up("invoices"), up("deliveries"), up("gstr2a"))
    if name == "gst_recon":
        return reconciliation.reconcile(up("invoices"), up("vendors"), up("gstr2a"))
    if name == "itc_summary":
        return reconciliation.itc_summary_unordered(up("gst_recon"))
    if name == "risk_flags":
        return risk.all_flags(up("scorecard"), up("vendors"), up("itc_summary"), risk.vendor_spend(up("invoices")))
    raise KeyError(name)


def publish_table(spark: SparkSession, df: DataFrame, out_folder: str, name: str, run: str | None = None) -> str:
    """Write an output table in its order and report its figure, gathered while writing; return the version path."""
    if name in WRITE_ORDER:
        df = df.orderBy(*WRITE_ORDER[name]())
    if name not in FIGURES:
        return publish(df, out_folder, name, run=run)
    text, figure = FIGURES[name]
    seen = Observation()
    path = publish(df.observe(seen, figure().alias("figure")), out_folder, name, run=run)
    logger.info("%s: %s %s", name, text, seen.get.get("figure"))
    return path


def publish_stage(spark: SparkSession, run: Run, name: str) -> str:
    return publish_table(spark, build_stage(spark, run, name), run.out_folder, name, run.id)


def full_refresh_run(spark: SparkSession, raw_folder: str, out_folder: str,
                     as_of: _dt.date | str | None = None) -> DataFrame:
    """Raw records to the eight published tables; returns (table_name, rows_written) per table."""
    run = start_run(spark, raw_folder, out_folder, as_of)
    rows = [(name, _count(spark, publish_stage(spark, run, name))) for name in OUTPUTS.all]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def resume_after_stop(spark: SparkSession, raw_folder: str, out_folder: str,
                      as_of: _dt.date | str | None = None) -> DataFrame:
    """Finish a stopped full refresh: build every table that the run has not completed, in order.

    Only the latest run with the same input files and date is resumed; with others, all tables
    are built anew. A version left half-written by the stop has no commit marker and is ignored,
    so the final tables equal an uninterrupted run's. Returns (table_name, row_count, rewritten).
    """
    run = stopped_run(spark, raw_folder, out_folder, as_of) or start_run(spark, raw_folder, out_folder, as_of)
    rows = []
    for name in OUTPUTS.all:
        done = latest_version(spark, out_folder, name, run=run.id)
        rows.append((name, _count(spark, done or publish_stage(spark, run, name)), done is None))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, rewritten boolean")


def load_or_build(spark: SparkSession, raw_folder: str, out_folder: str,
                  as_of: _dt.date | str | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Report tables: rebuild everything when any of the eight outputs is missing, else read as is.

    Returns the seven report tables (all but gstr2a) and a status frame of
    (table_name, row_count, rebuilt).
    """
    rebuilt = not all(is_published(spark, out_folder, t) for t in OUTPUTS.all)
    if rebuilt:
        full_refresh_run(spark, raw_folder, out_folder, as_of)
    tables = {t: read_published(spark, out_folder, t) for t in OUTPUTS.report}
    status = spark.createDataFrame(
        [(t, df.count(), rebuilt) for t, df in tables.items()], "table_name string, row_count bigint, rebuilt boolean"
    )
    return tables, status


# --- tables that stay between runs -------------------------------------------------------------

# The date column by whose month each table is published.
MONTHLY = {"invoices": "invoice_date", "gstr2a": "invoice_date", "deliveries": "promised_date", "gst_recon": "invoice_date"}


def publish_monthly_tables(spark: SparkSession, tables: dict[str, DataFrame], out_folder: str) -> DataFrame:
    """Publish ``tables`` as folders by month, exchanging only months that changed; returns (table_name, month, row_count)."""
    counts = []
    for name, date_column in MONTHLY.items():
        changed = publish_by_month(tables[name], out_folder, name, date_column)
        logger.info("%s: %d months changed", name, len(changed))
        counts.append(months(spark, out_folder, name).select(F.lit(name).alias("table_name"), "month", "row_count"))
    return counts[0].union(counts[1]).union(counts[2]).union(counts[3])


def _new_dates(tables: Tables, note: str, days: Sequence[_dt.date]) -> tuple[list[_dt.date], str]:
    """Those of ``days`` that the tables' note doesn't list yet, and the note with them; they have to be later than the others."""
    added = [_dt.date.fromisoformat(d) for d in tables.notes.get(note, "").split(",") if d]
    new = sorted(set(days).difference(added))
    if new and added and new[0] < added[-1]:
        raise ValueError(f"the tables already go up to {added[-1]}; {new[0]} is earlier and not in them")
    return new, ",".join(map(str, added + new))


def add_scorecard_snapshots(spark: SparkSession, raw_folder: str, out_folder: str,
                            dates: Sequence[_dt.date | str] | None = None) -> DataFrame:
    """Add snapshots of the scorecard to the history kept in ``out_folder``; return the whole history.

    By default there is one for the last day of every month in which an invoice record landed. Dates that the history has are
    left out; others must be later than those. Closed rows are never written again: a run adds those it closes and replaces the
    open ones, both in one commit.
    """
    records = {kind: read_raw(spark, raw_folder, kind) for kind in RAW_TABLES}
    days = [_as_date(d) for d in dates] if dates is not None else history.month_ends(records["invoices"])
    tables = Tables.open(spark, out_folder)
    if "current" not in tables:
        columns = "vendor_id string, valid_from date, valid_to date, is_current boolean, " + ", ".join(
            f"{c} {'string' if c == 'tier' else 'double'}" for c in history.TRACKED) + ", previous_tier string"
        for name in ("current", "closed"):
            tables.declare(name, columns)
    new, noted = _new_dates(tables, "snapshots", days)
    if new:
        snapshots = history.scorecard_snapshots(records["vendors"], records["invoices"], records["deliveries"], records["gstr2a"], new)
        rows = history.extend_history(tables.read("current"), snapshots).persist()
        tables.append("closed", rows.filter(~F.col("is_current")))
        tables.replace("current", rows.filter("is_current"))
        tables.commit(snapshots=noted)
        rows.unpersist()
    return tables.read("closed").unionByName(tables.read("current"))


def close_credit_ledger(spark: SparkSession, raw_folder: str, out_folder: str, dates: Sequence[_dt.date | str] | None = None) -> DataFrame:
    """Add closings to the ledger of claimable tax credit kept in ``out_folder``; return the whole ledger.

    By default every month in which an invoice record landed is closed on its last day. Closings that the ledger has are left
    out; others must be later than those. Rows of earlier closings are never changed.
    """
    records = {kind: read_raw(spark, raw_folder, kind) for kind in RAW_TABLES}
    days = [_as_date(d) for d in dates] if dates is not None else history.month_ends(records["invoices"])
    tables = Tables.open(spark, out_folder)
    if "ledger" not in tables:
        tables.declare("ledger", credit_ledger.LEDGER_SCHEMA)
    new, noted = _new_dates(tables, "closings", days)
    if new:
        tables.append("ledger", credit_ledger.credit_changes(records["vendors"], records["invoices"], records["gstr2a"], tables.read("ledger"), new))
        tables.commit(closings=noted)
    return tables.read("ledger")


CHASE_COLUMNS = ["invoice_id", "invoice_date", "gst_amount", "gst_2a_amount", "recon_status", "itc_risk_amount"]


def supplier_chase_files(spark: SparkSession, recon: DataFrame, vendors: DataFrame, out_folder: str) -> DataFrame:
    """Write each known supplier a CSV file of its invoices with tax credit at risk, largest first; return one row per file.

    The files are below ``<out_folder>/supplier_chase_files``, where those of the run before are exchanged as a whole.
    """
    work = new_work_folder(spark, "at_risk")
    known = vendors.select("vendor_id").filter(F.col("vendor_id").isNotNull())
    recon.filter("itc_risk_amount > 0").select("vendor_id", *CHASE_COLUMNS).join(known, "vendor_id", "left_semi").write.parquet(work)
    at_risk = spark.read.parquet(work)
    files = write_supplier_files(at_risk, "vendor_id", CHASE_COLUMNS, reconciliation.recon_order(), out_folder, "supplier_chase_files")
    sums = at_risk.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("open_invoices"), F.sum("itc_risk_amount").alias("itc_at_risk"))
    return sums.join(vendors.select("vendor_id", "vendor_name", "contact_email"), "vendor_id").withColumn(FOLDER, folder_name(F.col("vendor_id"))).join(
        files, FOLDER).select("vendor_id", "vendor_name", "contact_email", "file_path", "open_invoices", "itc_at_risk")
