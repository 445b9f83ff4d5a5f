"""Feed tables on shared storage, replaced feed by feed.

A table is a folder with one folder per write, and a ledger beside it that names, for
each feed, the write that counts. A write becomes visible only when the ledger has it,
so readers never see half of it, and a feed that has no rows any more loses its old ones.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.session import ROWS_PER_TASK

NOTHING_STORED = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
#: Partition folders of one write. A feed lies in one of them, and each holds many feeds.
FEED_GROUPS = 16


def read_or_empty(spark: SparkSession, read: Callable[[], DataFrame], schema: str) -> DataFrame:
    """What ``read`` finds, or no rows of ``schema`` if nothing was written yet; other errors stay errors."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_STORED:
            raise
        return spark.createDataFrame([], schema)


def _with_group(df: DataFrame) -> DataFrame:
    return df.withColumn("feed_group", F.pmod("feed_id", F.lit(FEED_GROUPS)))


def distinct_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of a feed table, with their ``feed_group``, in the order in which :func:`write_feeds` stores them.

    Rows are dealt out in ranges of their values. So one shuffle serves both to find repeats
    and to write, a large feed is spread over many tasks, and no task's share grows with the table.
    """
    tasks = -(-df.count() // ROWS_PER_TASK) or 1
    return _with_group(df).repartitionByRange(tasks, "feed_group", *df.columns).distinct()


def write_feeds(df: DataFrame, path: str, feeds: DataFrame) -> None:
    """Replace what is stored of ``feeds`` (column feed_id) by the rows of ``df``; other feeds stay.

    Rows are partitioned by feed. Feeds share a bounded number of folders, and a feed's rows
    lie side by side in their files, so the number of files grows with the size of the
    rows and not with the number of feeds. Large feeds are dealt out over several tasks.
    Rows from :func:`distinct_rows` are so already.
    """
    run = time.time_ns()
    rows = df if "feed_group" in df.columns else _with_group(df).hint("rebalance", "feed_id")
    (rows.sortWithinPartitions("feed_group", "feed_id").write.partitionBy("feed_group").parquet(f"{path}/run={run}"))
    feeds.select("feed_id").distinct().withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{path}.feeds")


def _current(spark: SparkSession, path: str) -> DataFrame:
    """(feed_id, run): the write that counts for each feed."""
    ledger = read_or_empty(spark, lambda: spark.read.parquet(f"{path}.feeds"), "feed_id bigint, run bigint")
    return ledger.groupBy("feed_id").agg(F.max("run").alias("run"))


def read_feeds(spark: SparkSession, path: str, schema: str = "feed_id bigint") -> DataFrame:
    """The stored rows of all feeds; ``schema`` is for a table without any.

    The ledger is read first, and then only the writes that still count for some feed.
    """
    current = _current(spark, path)
    runs = [f"{path}/run={row.run}" for row in current.select("run").distinct().collect()]
    none = spark.createDataFrame([], f"{schema}, run bigint")
    rows = read_or_empty(spark, lambda: spark.read.option("basePath", path).parquet(*runs), f"{schema}, run bigint") if runs else none
    rows = rows.withColumn("feed_id", F.col("feed_id").cast("bigint")).withColumn("run", F.col("run").cast("bigint"))
    return rows.join(current, ["feed_id", "run"], "left_semi").drop("run", "feed_group")


def create_view(spark: SparkSession, name: str, path: str, columns: list[tuple[str, str]]) -> None:
    """A view in Spark's catalog that always shows what :func:`read_feeds` would; ``columns`` are for a table without rows."""
    if read_or_empty(spark, lambda: spark.read.parquet(path), "nothing int").columns == ["nothing"]:
        query = f"SELECT {', '.join(f'CAST(NULL AS {kind}) AS `{c}`' for c, kind in columns)} WHERE false"
    else:
        query = (f"SELECT * EXCEPT (run, feed_group) FROM parquet.`{path}` WHERE (CAST(feed_id AS BIGINT), CAST(run AS BIGINT)) IN "
                 f"(SELECT feed_id, MAX(run) FROM parquet.`{path}.feeds` GROUP BY feed_id)")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text documents under ``path``, with the keys in their folder names."""
    lines = read_or_empty(spark, lambda: spark.read.text(path), "value string, feed_id bigint, report string")
    return lines.withColumn("feed_id", F.col("feed_id").cast("bigint"))
