"""Written intermediate tables leave nothing in the catalog and keep their buckets."""

from __future__ import annotations

from procurelens.llm.staging import staged


def test_buckets_spare_a_shuffle_and_the_catalog_stays_clean(spark):
    before = {t.name for t in spark.catalog.listTables()}
    table = staged(spark.range(1000).selectExpr("id % 7 AS key", "id"), "numbers", bucket_by="key")
    assert {t.name for t in spark.catalog.listTables()} == before
    sums = table.groupBy("key").sum("id")
    assert "Exchange" not in sums._jdf.queryExecution().executedPlan().toString()
    assert dict(map(tuple, sums.collect())) == {k: sum(range(k, 1000, 7)) for k in range(7)}
