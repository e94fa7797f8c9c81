"""Groups of vendor ids that are probably one business: connected components over shared keys.

Two vendors are linked when they share a valid cleaned GSTIN or a normalised contact
e-mail. Instead of materialising all pairs inside a shared key (quadratic for a hot key),
every vendor carries a label, initially its own id, and each round lowers it to the
smallest label among vendors sharing either key (one aggregate per key, joined back on the
key), then shortcuts it to its label's label. Labels only decrease and stay inside the
component, so the fixpoint labels every vendor with its component's smallest id. Each
round's labels are checkpointed to the shared checkpoint folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions import strip_ws
from procurelens.session import checkpoint_root


def _lower_by_key(nodes: DataFrame, key: str) -> DataFrame:
    best = nodes.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("label").alias("_key_min"))
    joined = nodes.join(best, key, "left")
    return joined.withColumn("label", F.least("label", F.coalesce("_key_min", "label"))).drop("_key_min")


def _shortcut(nodes: DataFrame) -> DataFrame:
    parents = nodes.select(F.col("vendor_id").alias("_parent"), F.col("label").alias("_parent_label"))
    joined = nodes.join(parents, nodes["label"] == parents["_parent"], "left")
    return joined.withColumn("label", F.least("label", F.coalesce("_parent_label", "label"))).drop(
        "_parent", "_parent_label"
    )


def related_vendor_groups(vendors: DataFrame) -> DataFrame:
    """vendor_id, group_id (smallest id in its component) and group_size for every non-NULL id."""
    checkpoint_root(vendors.sparkSession)
    email = F.lower(strip_ws(F.col("contact_email")))
    nodes = vendors.filter(F.col("vendor_id").isNotNull()).select(
        "vendor_id",
        F.when(F.col("gstin_valid"), F.col("gstin")).alias("gstin_key"),
        email.alias("email_key"),
        F.col("vendor_id").alias("label"),
    ).checkpoint()
    while True:
        step = _shortcut(_lower_by_key(_lower_by_key(nodes, "gstin_key"), "email_key"))
        step = step.withColumnRenamed("label", "_new").join(
            nodes.select("vendor_id", F.col("label").alias("_old")), "vendor_id"
        )
        step = step.select("vendor_id", "gstin_key", "email_key", F.col("_new").alias("label"),
                           (F.col("_new") != F.col("_old")).alias("_changed")).checkpoint()
        nodes = step.drop("_changed")
        if step.filter("_changed").isEmpty():
            break
    sizes = nodes.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return nodes.join(sizes, "label").select("vendor_id", F.col("label").alias("group_id"), "group_size")
