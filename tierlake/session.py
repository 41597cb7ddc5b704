"""Session helpers: where jobs may write, and a session builder for scripts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for the files a job writes (outputs, checkpoints, tables).

    The cluster names it in ``spark.checkpoint.dir`` (or through
    ``SparkContext.setCheckpointDir``). Every executor must reach it, so on a
    cluster a missing setting is an error. Only a ``local`` master, whose
    executors share the driver's file system, falls back to a fresh folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # Named in the settings but not yet given to the context: apply it so
        # that DataFrame.checkpoint() writes there too.
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="tierlake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_path(spark: SparkSession, label: str) -> str:
    """A path under the work root that does not exist yet."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def remove_path(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself through ``new_path``."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def build_session(
    app_name: str = "tierlake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    advisory_partition_bytes: str = "256m",
    scan_partition_bytes: str = "256m",
) -> SparkSession:
    """A session configured the way the jobs expect.

    UTC session time, adaptive execution with skew-join splitting and
    partition coalescing. ``shuffle_partitions`` is the starting partition
    count adaptive execution coalesces from: size it for the largest shuffle
    (about its bytes / ``advisory_partition_bytes``). Scans split files into
    ``scan_partition_bytes`` pieces.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions)).config(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(shuffle_partitions)
        )
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
        .config("spark.sql.files.maxPartitionBytes", scan_partition_bytes)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
