"""Plan properties: no Python UDFs, no unbounded global windows, filters and pruning reach the scan."""

from __future__ import annotations

import pytest

from procurelens.operators import analytics
from procurelens.plans import queries
from procurelens.plans.inputs import CleanInputs

# Tables that their queries write and read back: the plans that produce them.
WRITTEN = {
    "scorecard": lambda spark, folder: CleanInputs(spark, folder).scorecard,
    "gst_recon": lambda spark, folder: CleanInputs(spark, folder).recon,
    "itc_summary": lambda spark, folder: CleanInputs(spark, folder).itc_summary,
    "risk_flags": lambda spark, folder: queries._flags(CleanInputs(spark, folder)),
}
PLANNED = [*WRITTEN, "overview_kpis", "csv_scan", "scorecard_by_quarter", "duplicate_invoice_audit",
           "approx_spend_percentiles", "related_vendor_groups"]


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_global_window(spark, sf0001, name):
    plan = _executed_plan(WRITTEN.get(name, getattr(queries, name))(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            # The only window sums per-partition row counts: one row per shuffle partition.
            assert "_cnt" in line and "_pid" in line, line


def test_csv_scan_pushes_the_kind_filter_and_prunes_columns(spark, sf0001):
    plan = _executed_plan(queries.csv_scan(spark, sf0001, "gstr2a"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("StartsWith(file_name" in s for s in scans)
    assert all("landed_at" not in s for s in scans)


@pytest.mark.parametrize("build", [
    lambda ci: ci.itc_summary,
    lambda ci: analytics.spend_by_category_state(ci.invoices, ci.vendors),
    lambda ci: analytics.payment_terms_breaches(ci.invoices, ci.vendors),
], ids=["itc_summary", "spend_by_category_state", "payment_terms_breaches"])
def test_invoices_are_summed_per_supplier_before_suppliers_join(spark, sf0001, build):
    plan = build(CleanInputs(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(plan) if "Join" in line and "vendor_id" in line)
    below = [line for line in plan[join:] if "Aggregate [vendor_id" in line]
    assert below and any("count(1)" in line for line in below)
