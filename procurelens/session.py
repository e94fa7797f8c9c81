"""Session settings and the shared working folder for written intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution re-plans joins from
# measured sizes (broadcasting only a side measured under the threshold), splits skewed
# shuffle partitions and coalesces small ones; the session time zone pins date arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "procurelens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests); UI off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **(extra or {})}
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder on this machine is the shared folder
    and is registered as the checkpoint dir; on a cluster the setting is required, since a
    machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="procurelens-")
        sc.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one job run's outputs."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
