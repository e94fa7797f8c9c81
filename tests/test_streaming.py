"""Streaming jobs on records written here in several files, out of file order, with a restart."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import normalized_rows

from procurelens.config import RAW_TABLES, REQUIRED_COLUMNS
from procurelens.operators import cleaning
from procurelens.plans.inputs import CleanInputs
from procurelens.sources import landing
from procurelens.sources.tables import read_raw
from procurelens.streaming import jobs

AS_OF = "2025-06-30"
INVOICE_COLUMNS = ["invoice_id", "vendor_id", "invoice_date", "due_date", "invoice_amount", "taxable_amount",
                   "gst_rate", "gst_amount", "total_amount", "payment_date", "status", "po_number",
                   "source_file", "source_line"]


def _invoice(i, file, line, vendor="V1", gst="18.00", status="Paid"):
    return (i, vendor, "2024-01-05", "2024-02-04", "100", "100", "18", gst, "118", "2024-01-20", status, "PO1",
            file, line)


def _land(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}")


def test_stream_clean_invoices_keeps_file_order_across_late_arrivals_and_restart(spark):
    work = tempfile.mkdtemp(prefix="procurelens-stream-")
    stage, out, cp = f"{work}/stage", f"{work}/out", f"{work}/cp"
    schema = ", ".join(f"{c} string" if c != "source_line" else "source_line bigint" for c in INVOICE_COLUMNS)
    late_correction = [_invoice("I1", "invoices/2024-02-01/b.csv", 2, gst="99.00"), _invoice("I2", "invoices/2024-02-01/b.csv", 3)]
    first_records = [_invoice("I1", "invoices/2024-01-05/a.csv", 2), _invoice(None, "invoices/2024-01-05/a.csv", 3),
                     _invoice("I2", "invoices/2024-01-05/a.csv", 4, status="Late")]
    repeat = [_invoice("I1", "invoices/2024-01-05/a.csv", 2)]
    _land(spark, stage, "invoices", late_correction, schema)
    jobs.stream_clean_invoices(spark, stage, out, cp, AS_OF, 1)
    _land(spark, stage, "invoices", first_records, schema)
    _land(spark, stage, "invoices", repeat, schema)
    got = jobs.stream_clean_invoices(spark, stage, out, cp, AS_OF, 1)
    everything = spark.createDataFrame(late_correction + first_records + repeat, schema)
    want = cleaning.clean_invoices(everything, AS_OF)
    assert normalized_rows(got.collect()) == normalized_rows(want.collect())
    assert {r.invoice_id: r.status for r in got.collect()} == {"I1": "Paid", "I2": "Late", None: "Paid"}


def test_stream_csv_scan_holds_records_until_their_header_arrives(spark):
    work = tempfile.mkdtemp(prefix="procurelens-stream-csv-")
    stage, out, cp = f"{work}/stage", f"{work}/out", f"{work}/cp"
    schema = "file_name string, line_no bigint, landed_at timestamp, line string"
    f = "landing/vendors/2024-01-01/a.csv"
    # Made-up vendor lines; the header lands after its records.
    records = [(f, 2, None, "V1,Acme"), (f, 3, None, '"V2","Beta, ""B"""')]
    header = [(f, 1, None, "vendor_id,vendor_name,city")]
    _land(spark, stage, "landing_lines", records, schema)
    first = jobs.stream_csv_scan(spark, stage, "vendors", cp, out, 1)
    assert first.count() == 0
    _land(spark, stage, "landing_lines", header, schema)
    got = jobs.stream_csv_scan(spark, stage, "vendors", cp, out, 1)
    lines = spark.createDataFrame(records + header, schema)
    want = landing.csv_scan(lines, "vendors")
    assert normalized_rows(got.collect()) == normalized_rows(want.collect())
    assert {r.vendor_id: r.vendor_name for r in got.collect()} == {"V1": "Acme", "V2": 'Beta, "B"'}
    assert got.filter(F.col("city").isNotNull()).count() == 0


# Made-up records with repeated, missing and unknown ids: file order decides, whichever lands first.
RECORDS = {
    "vendors": [("V1", "Acme", "29AAFCN4821K1ZX"), ("V2", "Beta", "bad"), ("V1", "Acme again", "29AAFCN4821K1ZX"), (None, "No id", None), ("V3", "Idle", None)],
    "invoices": [("I1", "V1", "18", "Paid"), ("I2", "V1", "9", "Pending"), ("I3", "V2", "5", "Paid"), ("I1", "V1", "99", "Paid"), (None, "V1", "4", "Paid"),
                 ("I4", None, None, "Paid"), ("I5", "V9", "7", None), ("I6", "V1", "-3", "Paid")],
    "gstr2a": [("I1", "18"), ("I2", "5"), ("I3", "5"), ("I1", "1"), (None, "4"), ("I6", "-3"), ("none", "8")],
    "deliveries": [("D1", "V1", "10", "9"), ("D1", "V1", "10", "9"), ("D2", "V2", "4", None), (None, None, "3", "3")],
}
FIELDS = {"vendors": ["vendor_id", "vendor_name", "gstin"], "invoices": ["invoice_id", "vendor_id", "gst_amount", "status"],
          "gstr2a": ["invoice_number", "gst_amount"], "deliveries": ["delivery_id", "vendor_id", "quantity_ordered", "quantity_delivered"]}


@pytest.fixture(scope="module")
def folder(spark):
    """The four raw tables with RECORDS, each twice: every record is repeated as landed."""
    path = tempfile.mkdtemp(prefix="procurelens-raw-")
    for kind, rows in RECORDS.items():
        columns = REQUIRED_COLUMNS[kind]
        full = [(*[dict(zip(FIELDS[kind], r, strict=True)).get(c) for c in columns], f"{kind}/a.csv", n) for n, r in enumerate(rows)] * 2
        schema = ", ".join(f"{c} string" for c in columns) + ", source_file string, source_line bigint"
        spark.createDataFrame(full, schema).withColumn("landed_at", F.lit("2024-01-01").cast("timestamp_ntz")).write.parquet(f"{path}/{RAW_TABLES[kind]}.parquet")
    return path


def _in_two_landings(spark, folder, kinds, job):
    """The job's rows over the tables of ``folder``, stopped between two landings; the streams may keep no records in their state."""
    work = tempfile.mkdtemp(prefix="procurelens-stream-")
    for half in (1, 0):
        for kind in kinds:
            rows = read_raw(spark, folder, kind).filter(F.pmod(F.xxhash64("source_file", "source_line"), F.lit(2)) == half)
            rows.write.mode("append").parquet(f"{work}/stage/{RAW_TABLES[kind]}")
        got = job(spark, f"{work}/stage", f"{work}/out", f"{work}/cp", AS_OF)
    assert not Path(work, "cp", "state").exists()
    return normalized_rows(got.collect())


def test_reconciliation_is_kept_current_from_the_tables_alone(spark, folder):
    got = _in_two_landings(spark, folder, ["vendors", "invoices", "gstr2a"], jobs.stream_gst_recon)
    assert got == normalized_rows(CleanInputs(spark, folder, AS_OF).recon.collect())


def test_credit_summary_follows_revised_rows(spark, folder):
    got = _in_two_landings(spark, folder, ["vendors", "invoices", "gstr2a"], jobs.stream_itc_summary)
    assert got == normalized_rows(CleanInputs(spark, folder, AS_OF).itc_summary.collect())


def test_scorecard_is_kept_current_from_sums(spark, folder):
    got = _in_two_landings(spark, folder, ["vendors", "invoices", "gstr2a", "deliveries"], jobs.stream_scorecard)
    assert got == normalized_rows(CleanInputs(spark, folder, AS_OF).scorecard.collect())
