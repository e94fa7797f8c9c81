"""CSV files for suppliers, read back with Python's csv module. Supplier ids and texts are made up to be awkward."""

from __future__ import annotations

import csv
import datetime as dt
from decimal import Decimal as D
from pathlib import Path

from pyspark.sql import functions as F

from procurelens.plans import batch, queries
from procurelens.session import new_work_folder

RECON = "vendor_id string, invoice_id string, invoice_date date, gst_amount decimal(18,2), gst_2a_amount decimal(18,2), recon_status string, itc_risk_amount decimal(18,2)"


def _read(path):
    with open(path.removeprefix("file:"), newline="", encoding="utf-8") as f:
        return list(csv.reader(f))


def test_awkward_texts_survive_and_outdated_files_go(spark):
    day = dt.date(2024, 5, 1)
    ids = ["a/b", "a_b", "A/B", "", " ", "..", "V=1%", "वि", "x" * 300]
    vendors = spark.createDataFrame([(i, f"name {n}", None) for n, i in enumerate(ids)] + [(None, "none", None)], "vendor_id string, vendor_name string, contact_email string")
    texts = [' a,"b" ', "line\nbreak", "cr\rhere", "back\\slash", "\\", '"', "plain", None]
    rows = [("a/b", t, None if n == 1 else day, D(5), None, "Missing in GSTR-2A", D(5 + n % 2)) for n, t in enumerate(texts)]
    rows += [(i, "1", day, D(3), D(1), "Amount Mismatch", D(3)) for i in [*ids[1:], None, "unknown"]] + [("a_b", "2", day, D(0), None, "Matched", D(0))]
    out = new_work_folder(spark, "letters")
    files = {r.vendor_id: r for r in batch.supplier_chase_files(spark, spark.createDataFrame(rows, RECON), vendors, out).collect()}
    assert set(files) == set(ids) and len({r.file_path for r in files.values()}) == len(ids)
    header, *records = _read(files["a/b"].file_path)
    assert header == batch.CHASE_COLUMNS
    order = sorted(rows[: len(texts)], key=lambda r: (-r[6], r[2] is None, r[1] is None, (r[1] or "").encode()))
    assert records == [[r[1] or "", str(r[2] or ""), f"{r[3]:.2f}", "", r[5], f"{r[6]:.2f}"] for r in order]
    assert (files["a/b"].open_invoices, files["a/b"].itc_at_risk, files["a/b"].vendor_name) == (8, D(44), "name 0")
    assert _read(files["a_b"].file_path)[1:] == [["1", "2024-05-01", "3.00", "1.00", "Amount Mismatch", "3.00"]]

    again = batch.supplier_chase_files(spark, spark.createDataFrame(rows[-4:], RECON), vendors, out).collect()
    left = {str(p) for p in Path(out.removeprefix("file:"), "supplier_chase_files").rglob("*.csv")}
    assert left == {r.file_path.removeprefix("file:") for r in again} and len(left) < len(ids)
    assert batch.supplier_chase_files(spark, spark.createDataFrame([], RECON), vendors, out).collect() == []


def test_folders_do_not_grow_with_suppliers_and_files_span_batches(spark):
    vendors = spark.range(300).select(F.format_string("V%03d", "id").alias("vendor_id"), F.lit("n").alias("vendor_name"), F.lit(None).cast("string").alias("contact_email"))
    rows = [(f"V{n:03}", f"{k}", dt.date(2024, 5, 1), D(5), None, "Missing in GSTR-2A", D(5)) for n in range(300) for k in range(1 + n % 7)]
    out = f"{new_work_folder(spark, 'letters')}/für Lieferanten 100%"
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        files = batch.supplier_chase_files(spark, spark.createDataFrame(rows, RECON), vendors, out).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {f.vendor_id: [r[0] for r in _read(f.file_path)[1:]] for f in files} == {f"V{n:03}": [f"{k}" for k in range(1 + n % 7)] for n in range(300)}
    folders = [p for p in Path(out.removeprefix("file:"), "supplier_chase_files").rglob("*") if p.is_dir()]
    assert len(folders) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_every_supplier_with_credit_at_risk_gets_its_file(spark, sf0001):
    recon = queries.gst_recon(spark, sf0001).filter("itc_risk_amount > 0").collect()
    known = {r.vendor_id for r in queries.clean_vendors(spark, sf0001).collect()} - {None}
    files = queries.supplier_chase_files(spark, sf0001).collect()
    assert {r.vendor_id for r in files} == {r.vendor_id for r in recon} & known
    for f in files:
        own = [r for r in recon if r.vendor_id == f.vendor_id]
        own.sort(key=lambda r: (-r.itc_risk_amount, r.invoice_date or dt.date.max, r.invoice_id or ""))
        assert [r[0] for r in _read(f.file_path)[1:]] == [r.invoice_id or "" for r in own]
        assert (f.open_invoices, f.itc_at_risk) == (len(own), sum(r.itc_risk_amount for r in own))
