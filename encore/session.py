"""Spark session settings the operators are designed for."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: With these, the rows of one task stay few however large the tables are: their
#: number decides the memory of its sorts and hash tables. Stored sales lines take
#: few bytes each, so Spark's own sizes would put over ten million in a task.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}


def build_session(master: str = "local[*]", app_name: str = "encore", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution (runtime join selection, partition
    coalescing and skew-join splitting) and zone-less time handling."""
    b = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def bound_tasks(spark: SparkSession) -> None:
    """Set each of TASK_SIZES that the session has no value of its own for."""
    for key, size in TASK_SIZES.items():
        if not spark.conf.get(key, None):
            spark.conf.set(key, size)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for intermediate and job data that every executor reaches.

    It is the session's `spark.checkpoint.dir`, or else the directory already
    set on the SparkContext. If neither is set, a local session gets a fresh
    temporary folder, and on a cluster, where such a folder would scatter the
    files over the executors' own disks, a RuntimeError says what to set.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on storage that all executors share")
        root = tempfile.mkdtemp(prefix="encore-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root
