"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution (runtime
# coalescing, skew splitting and broadcast conversion), ANSI semantics, and
# streaming state in RocksDB (off-heap, so de-duplication state can outgrow
# executor memory) with changelog checkpointing (a batch commit uploads the
# changed keys, not a snapshot of the whole state).
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # ask Parquet's Bloom filters about so many values at once
    "spark.sql.parquet.pushdown.inFilterThreshold": "1000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "boxpulse", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; `conf` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Lineage cuts and job scratch space live there, never on a machine-local
    disk, so a lost executor cannot take them along. Only a single-machine
    session (master local[...]) without the setting gets a fresh temporary
    folder instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="boxpulse-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() use spark.checkpoint.dir."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "boxpulse", *parts, uuid.uuid4().hex])
