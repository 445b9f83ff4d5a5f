"""Session helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows of a large table that one task sorts or groups at most, on average.
ROWS_PER_TASK = 500_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "transitlake") -> SparkSession:
    """A session configured for the jobs in this library.

    On a cluster the session normally comes from ``spark-submit``; this is
    the convenience used by tests and local runs.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one if unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    always wins. Only a local session without one (a test, a laptop run) gets a
    fresh temporary folder: executors of a cluster would not see it.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        current = tempfile.mkdtemp(prefix="transitlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder, so that lost executors cost no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tasks_for(rows: DataFrame) -> int:
    """Number of partitions for a shuffle of ``rows``, so that a task's share doesn't grow with the table.

    Spark merges small partitions by their compressed size, and rows of schedules shrink so
    much that millions of them would meet in one task.
    """
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // ROWS_PER_TASK))


def fresh_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's outputs under the shared checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the session's shared checkpoint folder for job state."""
    return os.path.join(ensure_checkpoint_dir(spark), name)
