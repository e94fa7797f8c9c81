"""Which promised deliveries will arrive late, judged by how often each supplier was late before."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions import parse_date, strip_ws


def late_shares(judged: DataFrame) -> DataFrame:
    """One row: how often suppliers are late on average, and by how much they truly differ (as a variance).

    Suppliers with few deliveries differ by chance alone. Chance drops out when the mean product of two different deliveries of
    one supplier is compared with the squared mean.
    """
    twice = F.when(F.col("n") > 1, F.col("late") * (F.col("late") - 1) / (F.col("n") * (F.col("n") - 1)))
    share = F.avg(F.when(F.col("n") > 1, F.col("late") / F.col("n")))
    mean = F.coalesce(share, F.try_divide(F.sum("late").cast("double"), F.sum("n").cast("double")), F.lit(0.5))
    return judged.agg(F.struct(mean.alias("mean"), F.greatest(F.avg(twice) - share * share, F.lit(0.0)).alias("variance")).alias("shares"))


def late_delivery_forecast(delivery_records: DataFrame, cutoff: _dt.date | str) -> DataFrame:
    """The chance that each delivery promised after ``cutoff`` arrives late, from records promised and landed by then.

    A supplier's own late share counts the more, the more deliveries it rests on and the more suppliers differ; the rest of the
    weight goes to the mean over suppliers, which is also what an unknown supplier gets. Supplier ids are compared trimmed and
    upper-cased. A repeated record counts once.
    """
    day = F.lit(str(cutoff)).cast("date")
    supplier = F.upper(strip_ws("vendor_id"))
    records = delivery_records.withColumn("promised_date", parse_date("promised_date"))
    late = F.datediff(parse_date("actual_date"), "promised_date") > 0
    known = records.filter((F.col("promised_date") <= day) & (F.to_date("landed_at") <= day) & late.isNotNull())
    known = known.select("source_file", "source_line", supplier.alias("_supplier"), late.cast("long").alias("late")).distinct()
    judged = known.groupBy("_supplier").agg(F.sum("late").alias("late"), F.count(F.lit(1)).alias("n"))
    asked = records.filter(F.col("promised_date") > day).select("source_file", "source_line", "delivery_id", "vendor_id", "promised_date").distinct()
    history = judged.filter(F.col("_supplier").isNotNull())
    mean, variance = F.col("shares.mean"), F.coalesce("shares.variance", F.lit(0.0))
    own = F.try_divide(F.col("n") * variance, F.col("n") * variance + mean * (1 - mean) - variance)
    chance = mean + F.coalesce(own * (F.col("late") / F.col("n") - mean), F.lit(0.0))
    joined = asked.withColumn("_supplier", supplier).join(history, "_supplier", "left").withColumn("shares", late_shares(history).scalar())
    return joined.select(*asked.columns, F.least(F.greatest(chance, F.lit(0.0)), F.lit(1.0)).alias("late_probability"))
