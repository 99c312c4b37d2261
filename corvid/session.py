"""Session settings and per-run storage folders.

The library never owns the SparkSession; callers pass theirs in. ``build_session`` is a convenience
for scripts and tests that want the settings the jobs are tuned for. ``run_folder`` hands out a fresh
folder under the cluster's shared checkpoint location for tables a job writes.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and splits skewed shuffle
# partitions at run time, and coalesces the many small partitions a fixed shuffle count leaves.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "corvid", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: ``spark.checkpoint.dir`` or the context's
    checkpoint directory. Where neither is set, a session that runs on one machine gets a folder
    there; on a cluster this raises, because no other executor could read that folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corvid-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) "
                           "or pass an explicit output folder")
    return base.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name``; nothing is created yet."""
    return f"{shared_folder(spark)}/corvid/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read the Parquet table ``name`` from a folder of tables (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
