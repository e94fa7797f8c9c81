"""Landed CSV lines: parsing by header name, missing tokens, short and long records, header checks."""

from __future__ import annotations

import csv

from procurelens.config import MISSING_TOKENS, REQUIRED_COLUMNS
from procurelens.sources import landing
from procurelens.sources.tables import read_landing_lines

LINES = "file_name string, line_no bigint, line string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_fields_by_header_name_with_quotes_and_tokens(spark):
    # Made-up vendor records: a reordered header with an extra column, quoted commas and quotes.
    rows = [
        ("landing/vendors/2024-01-01/a.csv", 1, "remarks,vendor_name,vendor_id,category,gstin,state,city,onboarded_date,payment_terms_days,contact_email"),
        ("landing/vendors/2024-01-01/a.csv", 2, 'x,"Acme, ""Best"" Ltd",V1,NA,27ABCDE1234F1Z5, Maharashtra ,,2024-01-05,30,a@b.in'),
        ("landing/vendors/2024-01-01/a.csv", 3, "y,Short Co,V2,IT"),
        ("landing/vendors/2024-01-01/a.csv", 4, "z,Long Co,V3,IT,G,S,C,D,T,E,extra1,extra2"),
        ("landing/vendors/2024-01-02/b.csv", 1, "vendor_id,vendor_name"),
        ("landing/vendors/2024-01-02/b.csv", 2, "V4,#N/A"),
        ("landing/invoices/2024-01-02/c.csv", 1, "invoice_id"),
        ("landing/invoices/2024-01-02/c.csv", 2, "I1"),
    ]
    got = {r.line_no if r.file_name.endswith("a.csv") else -r.line_no: r
           for r in landing.csv_scan(_lines(spark, rows), "vendors").collect()}
    assert set(got) == {2, 3, 4, -2}
    first = got[2]
    assert (first.vendor_id, first.vendor_name, first.category, first.state, first.city) == (
        "V1", 'Acme, "Best" Ltd', None, " Maharashtra ", None)
    assert (got[3].vendor_id, got[3].category, got[3].gstin, got[3].contact_email) == ("V2", "IT", None, None)
    assert (got[4].contact_email, got[4].payment_terms_days) == ("E", "T")
    assert (got[-2].vendor_id, got[-2].vendor_name, got[-2].gstin) == ("V4", None, None)


def test_schema_check_reports_missing_in_table_order(spark):
    rows = [
        ("landing/gstr2a/2024-01-01/a.csv", 1, "filing_date,gstin,remarks,supplier_gstin,invoice_number,invoice_date,taxable_amount,gst_amount,total_amount,filing_status"),
        ("landing/gstr2a/2024-01-02/b.csv", 1, "gstin,invoice_date,gst_amount,total_amount,filing_status,filing_date"),
        ("landing/gstr2a/2024-01-02/b.csv", 2, "x,y"),
    ]
    got = {r.file_name: (r.table_name, r.ok, list(r.missing)) for r in landing.schema_check(_lines(spark, rows)).collect()}
    assert got == {
        "landing/gstr2a/2024-01-01/a.csv": ("gstr2a", True, []),
        "landing/gstr2a/2024-01-02/b.csv": ("gstr2a", False, ["supplier_gstin", "invoice_number", "taxable_amount"]),
    }


def _brute_force(lines, kind):
    """csv_scan by Python's csv module over whole files, line by line."""
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_name, {})[r.line_no] = r.line
    out = {}
    for name, file_lines in by_file.items():
        if not name.startswith(f"landing/{kind}/") or 1 not in file_lines:
            continue
        header = next(csv.reader([file_lines[1]]))
        for no, text in file_lines.items():
            if no == 1:
                continue
            fields = next(csv.reader([text])) if text else []
            row = []
            for col in REQUIRED_COLUMNS[kind]:
                v = fields[header.index(col)] if col in header and header.index(col) < len(fields) else None
                row.append(None if v is None or v == "" or v in MISSING_TOKENS else v)
            out[(name, no)] = tuple(row)
    return out


def test_csv_scan_agrees_with_python_csv_on_landed_files(spark, sf001):
    lines = read_landing_lines(spark, sf001)
    collected = lines.collect()
    for kind in REQUIRED_COLUMNS:
        expected = _brute_force(collected, kind)
        got = {(r.file_name, r.line_no): tuple(r[c] for c in REQUIRED_COLUMNS[kind])
               for r in landing.csv_scan(lines, kind).collect()}
        assert got == expected, kind


def test_columns_far_to_the_right_are_read(spark):
    # Made-up file with seventy columns ahead of the required ones.
    ahead = ",".join(f"c{i}" for i in range(70))
    names = ",".join(REQUIRED_COLUMNS["vendors"])
    values = ",".join(f'"v, {i}"' for i in range(len(REQUIRED_COLUMNS["vendors"])))
    rows = [("landing/vendors/2024-01-01/w.csv", 1, f"{ahead},{names}"), ("landing/vendors/2024-01-01/w.csv", 2, f"{ahead},{values}")]
    lines = _lines(spark, rows)
    assert [tuple(r)[2:] for r in landing.csv_scan(lines, "vendors").collect()] == [tuple(f"v, {i}" for i in range(len(REQUIRED_COLUMNS["vendors"])))]
    assert landing.schema_check(lines).first().ok
