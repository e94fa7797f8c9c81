"""Keep-first, global ranking and vendor grouping against brute-force versions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from procurelens.operators.dedup import keep_first
from procurelens.operators.linking import related_vendor_groups
from procurelens.operators.ranking import ordinal_rank


def test_keep_first_ignores_partitioning_and_groups_null_keys(spark):
    rows = [("k1", "f2", 1, "late"), ("k1", "f1", 9, "first"), ("k1", "f1", 9, "first"), (None, "f3", 2, "n2"),
            (None, "f1", 5, "n1"), ("K1", "f0", 1, "case counts")]
    df = spark.createDataFrame(rows, "key string, source_file string, source_line bigint, payload string")
    for parts in (1, 3, 7):
        got = {r.key: r.payload for r in keep_first(df.repartition(parts), "key").collect()}
        assert got == {"k1": "first", None: "n1", "K1": "case counts"}


def test_ordinal_rank_matches_row_number_with_ties(spark):
    random.seed(7)
    rows = [(f"V{i:04d}" if i % 13 else None, float(random.choice([50.0, 61.5, 75.0, 90.0, 12.3])),
             random.choice(["2024-01-01", "2024-04-01", "2024-07-01"])) for i in range(300)]
    rows = [r for r in rows if r[0] is not None] + [(None, 50.0, "2024-01-01")]
    df = spark.createDataFrame(rows, "vendor_id string, score double, q string")
    order = [F.col("score").desc(), F.col("vendor_id").asc_nulls_last()]
    for parts in (1, 4, 9):
        got = {(r.vendor_id, r.q): r.rank for r in ordinal_rank(df, order, partitions=parts).collect()}
        want = {(r.vendor_id, r.q): r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
        assert got == want
        got_q = {(r.vendor_id, r.q): r.rank for r in ordinal_rank(df, order, within=["q"], partitions=parts).collect()}
        want_q = {(r.vendor_id, r.q): r.rn for r in
                  df.withColumn("rn", F.row_number().over(Window.partitionBy("q").orderBy(*order))).collect()}
        assert got_q == want_q


def test_group_starts_are_not_forced_through_the_driver(spark):
    df = spark.range(100).withColumn("g", F.col("id") % 50)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = ordinal_rank(df, [F.col("id")], within=["g"])._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("SortMergeJoin") == 1


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for vid, *_ in rows:
        parent[vid] = vid
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            same_gstin = a[2] and b[2] and a[1] is not None and a[1] == b[1]
            ea, eb = (a[3] or "").strip().lower(), (b[3] or "").strip().lower()
            same_mail = a[3] is not None and b[3] is not None and ea == eb
            if same_gstin or same_mail:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for vid, *_ in rows:
        groups.setdefault(find(vid), []).append(vid)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_related_vendor_groups_follow_chains(spark):
    # Made-up vendors: a chain V5-V4 (gstin) V4-V3 (mail) V3-V2 (gstin) V2-V1 (mail), an invalid shared gstin, a loner.
    rows = [
        ("V1", "G1", True, "one@x.in"), ("V2", "G2", True, " ONE@x.in "), ("V3", "G2", True, "three@x.in"),
        ("V4", "G4", True, "Three@X.in"), ("V5", "G4", True, None), ("V6", "BAD", False, None), ("V7", "BAD", False, None),
        ("V8", None, False, "solo@x.in"),
    ]
    df = spark.createDataFrame(rows, "vendor_id string, gstin string, gstin_valid boolean, contact_email string")
    got = {r.vendor_id: (r.group_id, r.group_size) for r in related_vendor_groups(df).collect()}
    assert got == _union_find(rows)
    assert got["V5"] == ("V1", 5) and got["V6"] == ("V6", 1)
