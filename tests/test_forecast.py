"""Forecasts of late deliveries on small rows worked out by hand, and their accuracy on later deliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from procurelens.functions import parse_date
from procurelens.operators.forecast import late_delivery_forecast
from procurelens.plans import queries
from procurelens.sources.tables import read_raw

SCHEMA = "source_file string, source_line long, landed_at timestamp, delivery_id string, vendor_id string, promised_date string, actual_date string"


def _records(spark, rows):
    return spark.createDataFrame([("f", n, landed, f"D{n}", *rest) for n, (landed, *rest) in enumerate(rows)], SCHEMA)


def test_shares_are_drawn_to_the_mean_of_suppliers(spark):
    early, late = dt.datetime(2024, 6, 1), dt.datetime(2025, 2, 1)
    past = [(early, "A", "2024-05-01", "2024-05-02")] * 4 + [(early, " b", "2024-05-01", "2024-05-01")] * 3 + [(early, "B", "2024-05-01", "2024-05-09")]
    unseen = [(late, "B", "2024-05-01", "2024-05-09"), (early, "B", "2024-05-01", None), (early, None, "2024-05-01", "2024-05-09")]
    asked = [(late, v, "2025-01-10", "2025-01-30") for v in ("A", "B ", "new", None)]
    records = _records(spark, past + unseen + asked)
    got = {r.vendor_id: r.late_probability for r in late_delivery_forecast(records.union(records), "2024-12-31").collect()}
    # Shares 1 and 1/4: mean 5/8. Products of two deliveries: 1 and 0, mean 1/2; variance 1/2 - 25/64 = 7/64.
    weight = 4 * 7 / 64 / (4 * 7 / 64 + 15 / 64 - 7 / 64)
    assert got == pytest.approx({"A": 5 / 8 + weight * 3 / 8, "B ": 5 / 8 - weight * 3 / 8, "new": 5 / 8, None: 5 / 8})


def test_without_history_or_with_equal_suppliers_all_chances_are_defined(spark):
    asked = (dt.datetime(2025, 2, 1), "A", "2025-01-10", None)
    assert [r.late_probability for r in late_delivery_forecast(_records(spark, [asked]), "2024-12-31").collect()] == [0.5]
    on_time = [(dt.datetime(2024, 6, 1), v, "2024-05-01", "2024-05-01") for v in "AABB"]
    assert [r.late_probability for r in late_delivery_forecast(_records(spark, [*on_time, asked]), "2024-12-31").collect()] == [0.0]


def test_forecasts_beat_the_common_late_share(spark, data_root):
    folder = f"{data_root}/sf0.1"
    cutoff = F.lit("2024-12-31").cast("date")
    outcome = F.datediff(parse_date("actual_date"), parse_date("promised_date")) > 0
    records = read_raw(spark, folder, "deliveries").select("source_file", "source_line", "landed_at", parse_date("promised_date").alias("due"), outcome.cast("int").alias("late")).distinct()
    share = records.filter((F.col("due") <= cutoff) & (F.to_date("landed_at") <= cutoff)).agg(F.avg("late")).first()[0]
    joined = queries.late_delivery_forecast(spark, folder).join(records, ["source_file", "source_line"]).filter("late IS NOT NULL")
    own, common, n = joined.agg(F.avg((F.col("late_probability") - F.col("late")) ** 2), F.avg((F.lit(share) - F.col("late")) ** 2), F.count("*")).first()
    assert n > 1000 and own < 0.9 * common
