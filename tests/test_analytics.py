"""Sketch-based queries stay within their stated error against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from procurelens.plans import queries


def test_spend_percentiles_within_rank_tolerance(spark, sf001):
    got = {r.category: r for r in queries.approx_spend_percentiles(spark, sf001).collect()}
    inv = queries.clean_invoices(spark, sf001).select("vendor_id", F.col("total_amount").cast("double").alias("t"))
    ven = queries.clean_vendors(spark, sf001).select("vendor_id", "category")
    values = {}
    for r in inv.join(ven, "vendor_id", "left").filter(F.col("t").isNotNull()).collect():
        values.setdefault(r.category, []).append(r.t)
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].invoices == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            target = math.ceil(q * n)
            allowed = {vals[i - 1] for i in range(max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n)) + 1)}
            assert v in allowed, (cat, q)


def test_distinct_pos_exact_when_small(spark, sf001):
    got = {r.vendor_id: (r.invoices, r.distinct_pos) for r in queries.approx_distinct_pos_per_vendor(spark, sf001).collect()}
    exact = {r.vendor_id: (r.n, r.d) for r in queries.clean_invoices(spark, sf001).filter(F.col("vendor_id").isNotNull())
             .groupBy("vendor_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("po_number").alias("d")).collect()}
    assert got == exact


def test_heavy_hitters_cover_every_vendor_above_share(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/invoices.parquet")
    n = raw.count()
    exact = {r.vendor_id: r["count"] for r in raw.groupBy("vendor_id").count().collect()}
    got = {r.vendor_id: r.est_records for r in queries.heavy_hitter_vendors(spark, sf001).collect()}
    assert {v for v, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[v] >= 0.9 * 0.01 * n and abs(exact[v] - c) <= 0.001 * n for v, c in got.items())
