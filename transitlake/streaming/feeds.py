"""Continuous jobs over feed archives as they arrive.

New archive manifests (rows of the ``feeds`` table) land as files in a
folder. Structured Streaming picks them up in arrival order; each
micro-batch is handled by the batch operators through ``foreachBatch``.

Restarts are safe by construction:

* the stream's checkpoint records which files were consumed, so a restart
  continues with the next file and never loses or repeats an archive;
* every write of a batch replaces the stored rows of the feeds (or batch) it
  covers, so a batch that is run again after a failure changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators.versions import accepted_versions, feed_version_upsert
from transitlake.plans.feedset import FeedSet
from transitlake.plans.jobs import feed_ingest, restrict
from transitlake.plans.store import read_feeds, read_or_empty, write_feeds
from transitlake.session import stored
from transitlake.sources.manifest import require_tables

FEEDS_SCHEMA = ("feed_id bigint, source_id string, archive_name string, members array<string>, "
                "member_bytes array<bigint>, published_at timestamp, received_at timestamp")


def _feed_stream(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(FEEDS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def feed_ingest_stream(spark: SparkSession, landing: str, tables, out: str, checkpoint: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Run the load job on every archive that has arrived in ``landing``.

    Each micro-batch loads its accepted feeds into ``out/tables`` and records
    one status row per feed in ``out/status``. Returns the status table:
    (feed_id, accepted, tables_loaded, n_rows, n_bad_vertices).
    """
    status_path = os.path.join(out, "status")

    def handle(batch: DataFrame, batch_id: int) -> None:
        status = feed_ingest(spark, batch, _restricted(tables, batch), out)
        write_feeds(status, status_path, batch)

    _run(_feed_stream(spark, landing, files_per_batch), handle, checkpoint)
    return read_feeds(spark, status_path, "feed_id bigint, accepted boolean, tables_loaded array<string>, "
                                             "n_rows bigint, n_bad_vertices bigint").select(
        "feed_id", "accepted", "tables_loaded", "n_rows", "n_bad_vertices")


def _restricted(tables, batch: DataFrame):
    return restrict(tables, batch.select("feed_id").distinct())


def reports_incremental_stream(spark: SparkSession, landing: str, tables, out: str, checkpoint: str,
                               files_per_batch: int = 1) -> DataFrame:
    """Keep the stop-spacing report of each publisher's newest feed current.

    Each micro-batch adds its accepted archives to the stored versions and
    computes the report only for feeds that became current (newest
    ``published_at`` per source, ties to the larger feed_id). The report rows
    of the feeds they replace are dropped. A late archive of an older version
    never becomes current. Returns the report
    rows of the current feed of every source.
    """
    versions = os.path.join(out, "versions")
    report = os.path.join(out, "stop_spacing")

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = stored(current_versions(spark, versions, before=batch_id))
        (accepted_versions(batch, require_tables(batch)).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(versions))
        now = stored(current_versions(spark, versions, before=batch_id + 1))
        fresh = now.join(previous, "feed_id", "left_anti").select("source_id", "feed_id")
        replaced = previous.join(now, "feed_id", "left_anti").select("feed_id")
        spacing = FeedSet(spark, restrict(tables, fresh.select("feed_id"))).stop_spacing
        write_feeds(spacing.join(fresh, "feed_id"), report, fresh.select("feed_id").union(replaced))

    _run(_feed_stream(spark, landing, files_per_batch), handle, checkpoint)
    rows = read_feeds(spark, report, "feed_id bigint, source_id string, route_id string, type string, "
                                        "stopsNumber bigint, Length double, stopsByRouteLength double")
    return rows.select(
        "source_id", "feed_id", "route_id", "type", "stopsNumber",
        "Length", "stopsByRouteLength")


def current_versions(spark: SparkSession, versions: str, before: int) -> DataFrame:
    """The newest stored version of each source as it was before a batch: (source_id, feed_id, published_at, n_versions)."""
    arrived = read_or_empty(spark, lambda: spark.read.parquet(versions),
                            "source_id string, feed_id bigint, published_at timestamp, batch_id bigint")
    return feed_version_upsert(arrived.where(F.col("batch_id") < before))
