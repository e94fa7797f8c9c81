"""The continuous refresh over lines that land in any order, against the batch jobs over all of them."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import normalized_rows

from procurelens.config import OUTPUTS, REQUIRED_COLUMNS
from procurelens.plans import batch
from procurelens.session import new_work_folder
from procurelens.sources.storage import read_published
from procurelens.sources.tables import read_raw
from procurelens.streaming.refresh import continuous_refresh, current_tables

AS_OF = "2025-06-30"


def _expected(spark, lines):
    """Cleaned tables as the ingestion job writes them, and what the full refresh derives from such tables."""
    out = new_work_folder(spark, "batch")
    batch.ingest_job(spark, lines, out, AS_OF)
    v, i, f, d = (read_published(spark, out, t) for t in ("vendors", "invoices", "gstr2a", "deliveries"))
    recon = batch.reconciliation.reconcile(i, v, f)
    summary, card = batch.reconciliation.itc_summary_unordered(recon), batch.scoring.scorecard(v, i, d, f)
    flags = batch.risk.all_flags(card, v, summary, batch.risk.vendor_spend(i))
    return {"vendors": v, "invoices": i, "gstr2a": f, "deliveries": d, "scorecard": card, "gst_recon": recon, "itc_summary": summary,
            "risk_flags": flags}


def _supplier_lines(spark, folder):
    """The supplier master as one landed file, since the landed lines have none that is complete."""
    columns = REQUIRED_COLUMNS["vendors"]
    fields = [F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"')) for c in columns]
    records = read_raw(spark, folder, "vendors").select(
        (F.row_number().over(Window.orderBy("source_file", "source_line")) + 1).cast("long").alias("line_no"), F.concat_ws(",", *fields).alias("line"))
    header = spark.createDataFrame([(1, ",".join(columns))], records.schema)
    return records.unionByName(header).select(F.lit("landing/vendors/2024-01-01/all.csv").alias("file_name"), "line_no", "line")


def test_refresh_runs_until_stopped_and_resumes(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet").select("file_name", "line_no", "line").unionByName(_supplier_lines(spark, sf001))
    work = new_work_folder(spark, "refresh")
    stage, out, checkpoint = f"{work}/stage", f"{work}/out", f"{work}/checkpoint"

    def land(share: int) -> None:
        lines.filter(F.pmod(F.xxhash64("file_name", "line_no"), F.lit(3)) == share).coalesce(1).write.mode("append").parquet(f"{stage}/landing_lines")

    land(0)
    query = continuous_refresh(spark, stage, out, checkpoint, AS_OF, parts=4)
    query.processAllAvailable()
    before = current_tables(spark, out)
    counts = {name: df.count() for name, df in before.items()}
    assert set(counts) == set(OUTPUTS.all)
    assert query.isActive
    land(1)
    query.processAllAvailable()
    query.stop()
    assert {name: df.count() for name, df in before.items()} == counts  # what a reader has opened stays as it was
    land(2)
    query = continuous_refresh(spark, stage, out, checkpoint)
    query.processAllAvailable()
    query.stop()
    got = current_tables(spark, out)
    for name, want in _expected(spark, lines).items():
        assert got[name].columns == want.columns
        assert normalized_rows(got[name].collect()) == normalized_rows(want.collect()), name
