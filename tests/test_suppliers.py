"""Supplier checks against plain Python over whole tables. Names and GSTINs written here are made up."""

from __future__ import annotations

import re
from itertools import combinations

import pytest

from procurelens.functions.parsing import WHITESPACE_CHARS
from procurelens.operators import suppliers
from procurelens.plans import queries


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_record_in_force_equals_brute_force(spark, data_root, name):
    folder = f"{data_root}/{name}"
    records = {}
    for r in spark.read.parquet(f"{folder}/vendor_master.parquet").collect():
        records.setdefault(r.vendor_id, []).append(r)
    rows = queries.vendor_record_at_invoice(spark, folder).collect()
    assert len(rows) == queries.clean_invoices(spark, folder).count()
    for row in rows:
        known = [] if row.vendor_id is None or row.invoice_date is None else records.get(row.vendor_id, [])
        known = [r for r in known if r.landed_at.date() <= row.invoice_date]
        held = max(known, key=lambda r: (r.landed_at, r.source_file, r.source_line), default=None)
        assert (row.vendor_name, row.city, row.state, row.record_landed_at) == (
            (held.vendor_name, held.city, held.state, held.landed_at) if held else (None,) * 4)
        assert (row.gstin_valid is None) == (held is None)


def test_check_character(spark):
    good = "27AAFCN4821K1ZA"
    changed = [good[:k] + c + good[k + 1 :] for k in range(15) for c in suppliers.GSTIN_CHARACTERS if c != good[k]]
    rows = [(g, g, bool(re.fullmatch(r"[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][0-9]Z[A-Z0-9]", g))) for g in [good, *changed]] + [("none", None, False)]
    got = {r.vendor_id: r for r in suppliers.gstin_check_character(spark.createDataFrame(rows, "vendor_id string, gstin string, gstin_valid boolean")).collect()}
    assert got[good].check_ok and got[good].expected_character == "A"
    assert not any(got[g].check_ok for g in changed)
    assert all((r.expected_character is not None) == r.gstin_valid for r in got.values())


def _similar(names: list[str | None], threshold: float) -> set[tuple]:
    def words(name):
        return set(re.split("[" + re.escape(WHITESPACE_CHARS + "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~") + "]+", name.lower())) - {""}

    count = {n: names.count(n) for n in names if n is not None}
    found = {(n, n, 1.0, c, c) for n, c in count.items() if c > 1}
    for a, b in combinations(sorted(count, key=lambda n: n.encode()), 2):
        one, other = words(a), words(b)
        if one and other and len(one & other) / len(one | other) >= threshold:
            found.add((a, b, len(one & other) / len(one | other), count[a], count[b]))
    return found


@pytest.mark.parametrize("threshold", [0.4, 0.6, 1.0])
def test_similar_names_equal_brute_force(spark, sf0001, threshold):
    names = ["Acme Steel Works Pune Ltd", "ACME steel-works", "Pune Acme, Steel (Works)", "Acme Steel Works", "Acme Steel Works", "é", "É!", "&&", "", None]
    names += ["a b c d e", "a b c", "Steel", "steel", "Ltd Pune"]
    table = spark.createDataFrame([(str(k), n) for k, n in enumerate(names)], "vendor_id string, vendor_name string")
    assert {tuple(r) for r in suppliers.similar_vendor_names(table, threshold).collect()} == _similar(names, threshold)
    rows = queries.similar_vendor_names(spark, sf0001, threshold).collect()
    own = [r.vendor_name for r in queries.clean_vendors(spark, sf0001).collect()]
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == _similar(own, threshold)
