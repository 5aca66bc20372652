"""Session settings and the shared working folder of a job.

Jobs write tables (clean purchases, feature tables, bundles, reports) below a
*warehouse* folder.  On a cluster this must be shared storage, so the folder is
taken from the session: ``churnlens.warehouse`` when set, else a ``churnlens``
folder below ``spark.checkpoint.dir``.  Spark reads that setting when a session
starts, so ``build_session`` takes the folder.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "churnlens.warehouse"


def build_session(app_name: str = "churnlens", master: str | None = None,
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs assume.

    ``checkpoint_dir`` must be a folder that the driver and all executors share.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> None:
    """Pin the settings every job relies on.

    Dates of timestamps are UTC dates, and partition overwrites replace only
    the partitions a job writes.  A task that writes several partitions keeps a
    file open for each, up to so many, instead of sorting its rows by partition.
    A task reads few megabytes of files, since grouped rows take many times more in memory.
    """
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "100")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    ensure_checkpoint_dir(spark)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        raise RuntimeError("start the session with spark.checkpoint.dir set to a shared folder, "
                           "for example build_session(checkpoint_dir=...)")
    return current


def warehouse(spark: SparkSession, data_dir: str | None = None) -> str:
    """Folder for the tables a job writes, one sub-folder per input folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise RuntimeError(f"set {WAREHOUSE_CONF} or start the session with spark.checkpoint.dir set")
        root = base.rstrip("/") + "/churnlens"
        spark.conf.set(WAREHOUSE_CONF, root)
    if data_dir is None:
        return root
    tag = re.split(r"[/\\]", data_dir.rstrip("/"))[-1] or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:8]
    return f"{root.rstrip('/')}/{tag}-{digest}"
