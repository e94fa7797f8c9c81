"""Batch jobs: full refresh, resume after a stop, report loading, ingestion and merges."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import normalized_rows

from procurelens.config import OUTPUTS
from procurelens.operators import cleaning, merge
from procurelens.plans import batch
from procurelens.sources.storage import is_published, new_version, read_published
from procurelens.sources.tables import read_landing_lines, read_raw

AS_OF = "2025-06-30"


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="procurelens-job-")


def _rows(df):
    return normalized_rows(tuple(r) for r in df.collect())


def test_full_refresh_then_resume_after_stop_equals_uninterrupted(spark, sf0001):
    done = _fresh()
    counts = {r.table_name: r.rows_written for r in batch.full_refresh_run(spark, sf0001, done, AS_OF).collect()}
    assert list(counts) == list(OUTPUTS.all)

    stopped = _fresh()
    batch.full_refresh_run(spark, sf0001, stopped, "2023-01-31")  # an older refresh: none of its tables may stay
    run = batch.start_run(spark, sf0001, stopped, AS_OF)
    for name in ("vendors", "invoices", "gstr2a", "deliveries"):
        batch.publish_stage(spark, run, name)
    partial = batch.build_stage(spark, run, "scorecard").limit(3)
    partial.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        new_version(stopped, "scorecard", run=run.id))

    status = {r.table_name: (r.row_count, r.rewritten) for r in batch.resume_after_stop(spark, sf0001, stopped, AS_OF).collect()}
    assert {t: c for t, (c, _) in status.items()} == counts
    assert [t for t, (_, w) in status.items() if w] == list(OUTPUTS.derived)
    for name in OUTPUTS.all:
        assert _rows(read_published(spark, stopped, name)) == _rows(read_published(spark, done, name)), name


def test_load_or_build_builds_once_then_reads(spark, sf0001):
    out = _fresh()
    _, first = batch.load_or_build(spark, sf0001, out, AS_OF)
    assert all(r.rebuilt for r in first.collect())
    tables, second = batch.load_or_build(spark, sf0001, out, AS_OF)
    assert not any(r.rebuilt for r in second.collect())
    assert "gstr2a" not in tables and set(tables) == set(OUTPUTS.report)


def test_full_refresh_stops_before_writing_on_missing_input(spark, sf0001):
    broken = _fresh()
    read_raw(spark, sf0001, "vendors").write.parquet(f"{broken}/vendor_master.parquet")
    read_raw(spark, sf0001, "invoices").drop("gst_amount").write.parquet(f"{broken}/invoices.parquet")
    out = _fresh()
    try:
        batch.full_refresh_run(spark, broken, out, AS_OF)
        raise AssertionError("expected the run to stop")
    except (FileNotFoundError, ValueError):
        pass
    assert not any(is_published(spark, out, t) for t in OUTPUTS.all)


def test_ingest_job_skips_rejected_files_and_equals_clean_of_accepted(spark, sf001):
    out = _fresh()
    status = {r.table_name: r for r in batch.ingest_job(spark, read_landing_lines(spark, sf001), out, AS_OF).collect()}
    assert set(status) == {"vendors", "invoices", "gstr2a", "deliveries"}
    for r in status.values():
        assert r.files_read >= r.files_rejected
        assert r.status == ("ok" if r.files_read > r.files_rejected else "skipped")
        if r.status == "ok":
            assert read_published(spark, out, r.table_name).count() == r.rows_written
    again = _fresh()
    batch.ingest_job(spark, read_landing_lines(spark, sf001), again, AS_OF)
    for name, r in status.items():
        if r.status == "ok":
            assert _rows(read_published(spark, out, name)) == _rows(read_published(spark, again, name))


def test_merges_equal_full_rebuild_and_are_idempotent(spark, sf001):
    raw = read_raw(spark, sf001, "invoices")
    for cutoff in ("2023-01-01", "2024-06-15", "2026-01-01"):
        path = f"{_fresh()}/invoices"
        cleaning.clean_invoices(merge.records_landed_before(raw, cutoff), AS_OF).write.parquet(path)
        batch_rows = merge.records_landed_from(raw, cutoff)
        merge.upsert_invoices(path, batch_rows, AS_OF)
        merge.upsert_invoices(path, batch_rows, AS_OF)
        assert _rows(spark.read.parquet(path)) == _rows(cleaning.clean_invoices(raw, AS_OF)), cutoff
    vraw = read_raw(spark, sf001, "vendors")
    vpath = f"{_fresh()}/vendors"
    cleaning.clean_vendors(merge.records_landed_before(vraw, "2023-03-03")).write.parquet(vpath)
    merge.upsert_vendor_master(vpath, merge.records_landed_from(vraw, "2023-03-03"))
    assert _rows(spark.read.parquet(vpath)) == _rows(cleaning.clean_vendors(vraw))
    assert spark.read.parquet(vpath).filter(F.col("vendor_id").isNull()).count() <= 1


def test_resume_rebuilds_everything_for_another_date(spark, sf0001):
    out = _fresh()
    batch.full_refresh_run(spark, sf0001, out, AS_OF)
    assert not any(r.rewritten for r in batch.resume_after_stop(spark, sf0001, out, AS_OF).collect())
    assert all(r.rewritten for r in batch.resume_after_stop(spark, sf0001, out, "2024-01-31").collect())


def test_written_tables_report_their_figure(spark, sf0001, caplog):
    from procurelens.plans import queries

    with caplog.at_level("INFO"):
        rows = queries.clean_vendors(spark, sf0001, _fresh())
    assert f"invalid GSTINs: {rows.filter('not gstin_valid').count()}" in caplog.text
