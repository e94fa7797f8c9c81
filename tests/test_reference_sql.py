"""Every query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from compare import diff_rows, duckdb_over
from procurelens.plans import queries
from procurelens.plans.reference_sql import reference_queries

BATCH_QUERIES = sorted(n for n in reference_queries() if hasattr(queries, n))


@pytest.mark.parametrize("name", BATCH_QUERIES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    df = getattr(queries, name)(spark, folder)
    rel = duckdb_over(folder).sql(reference_queries()[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert diff_rows([tuple(r) for r in df.collect()], rel.fetchall()) == []
