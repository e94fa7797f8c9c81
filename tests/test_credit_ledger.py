"""The credit ledger against one reconciliation per closing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import normalized_rows

from procurelens.config import MATCHED
from procurelens.operators import credit_ledger
from procurelens.plans import batch, queries
from procurelens.plans.inputs import CleanInputs
from procurelens.session import new_work_folder

CLOSINGS = ["2023-08-31", "2024-03-31", "2024-12-31", "2025-09-30"]


def _recomputed(recon_of):
    """Ledger rows from the full reconciliation at every closing, compared invoice by invoice."""
    rows, before = [], {}
    for day in CLOSINGS:
        now = {r.invoice_id: r for r in recon_of(day)}
        credit = {i: r.gst_amount or Decimal(0) for i, r in now.items() if r.recon_status == MATCHED}
        for i in credit.keys() | before.keys():
            change = credit.get(i, Decimal(0)) - before.get(i, Decimal(0))
            if change:
                rows.append((dt.date.fromisoformat(day), i, now[i].vendor_id, now[i].recon_status, change))
        before = credit
    return rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ledger_is_the_same_in_one_go_and_month_by_month(spark, data_root, name):
    source, out = f"{data_root}/{name}", new_work_folder(spark, "ledger")
    earlier = []
    for dates in (CLOSINGS[:1], CLOSINGS[:3], CLOSINGS[1:2], CLOSINGS[3:]):
        stepwise = normalized_rows(batch.close_credit_ledger(spark, source, out, dates).collect())
        assert set(earlier) <= set(stepwise)
        earlier = stepwise
    want = _recomputed(lambda day: CleanInputs(spark, source, landed_until=day).recon.collect())
    assert want and stepwise == normalized_rows(want)
    assert normalized_rows(queries.itc_claim_ledger(spark, source, dates=CLOSINGS).collect()) == stepwise
    with pytest.raises(ValueError):
        batch.close_credit_ledger(spark, source, out, ["2024-01-31"])


def test_a_claim_is_reversed_when_its_supplier_turns_out_invalid(spark):
    """V1's record lands after its invoice was claimed and has a GSTIN that is none."""
    day = [dt.datetime(2024, m, 5) for m in (1, 2, 3)]
    at = "source_file string, source_line long, landed_at timestamp"
    vendors = spark.createDataFrame([("v", 1, day[1], "V1", "bad")], f"{at}, vendor_id string, gstin string")
    invoices = spark.createDataFrame(
        [("i", 1, day[0], "A", "V1", "18"), ("i", 2, day[0], "B", None, "9"), ("i", 3, day[0], "C", "V2", None), ("i", 4, day[0], None, "V2", "5")],
        f"{at}, invoice_id string, vendor_id string, gst_amount string")
    filings = spark.createDataFrame(
        [("f", 1, day[0], "A", "18"), ("f", 2, day[2], "B", "9"), ("f", 3, day[0], "C", "1"), ("f", 4, day[0], None, "5")],
        f"{at}, invoice_number string, gst_amount string")
    ledger = spark.createDataFrame([], credit_ledger.LEDGER_SCHEMA)
    ends = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    got = credit_ledger.credit_changes(vendors, invoices, filings, ledger, ends).orderBy("closing_date").collect()
    assert [tuple(r) for r in got] == [
        (ends[0], "A", "V1", "Matched", Decimal(18)), (ends[1], "A", "V1", "GSTIN Invalid", Decimal(-18)), (ends[2], "B", None, "Matched", Decimal(9))]
