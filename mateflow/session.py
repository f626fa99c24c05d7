"""Session helpers: a SparkSession configured for the farm jobs, and the shared folders they write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and shuffle sizes at run time,
# splits skewed join partitions (one lot or one buyer can hold a large share of all rows) and turns a
# sort-merge join into a broadcast join only once the real size of a side is known to be small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "mateflow",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables: the cluster's ``spark.checkpoint.dir``.

    When the setting is absent in a local session, fall back to a stable folder inside its warehouse. On a
    cluster the setting is required, since the warehouse may be a folder of one machine. Unless a checkpoint
    folder is already registered, the root is registered for ``checkpoint()``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_mateflow_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def source_tag(tables_dir: str) -> str:
    """A short stable name for a folder of source tables, so outputs of different sources never mix."""
    path = tables_dir.rstrip("/")
    if "://" not in path:
        path = os.path.abspath(path)
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]
