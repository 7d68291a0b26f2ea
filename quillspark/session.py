"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "quillspark") -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def limit_batches(spark: SparkSession) -> None:
    """Sends texts to Python workers in batches of 4 MB, unless the session has a setting of its own.

    Spark counts rows only, so 10,000 long texts would be held at once by the executor and by the worker.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(4 << 20))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged tables and stream progress.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset and Spark runs in
    local mode does this create a private folder for the session; on a cluster an unset
    setting is an error, because a machine-local folder would not survive a lost executor.

    Jobs that need the folder run many actions. So that the shuffle files of finished actions do
    not pile up, Spark is told to delete them, unless the session has a setting of its own.
    """
    if spark.conf.get(SHUFFLE_CLEANUP, None) is None:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not conf_dir:
        conf_dir = sc.getCheckpointDir()
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        conf_dir = tempfile.mkdtemp(prefix="quillspark-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work folder, one per run of a job."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
