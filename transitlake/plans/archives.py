"""Whole jobs that start from the zip archives themselves.

An archive becomes one feed, with its archive_id as feed_id, in the tables of
``transitlake.plans.store``. Loading an archive again replaces what was stored for it,
so a job or a stream that stops half-way is simply run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators.reports import REPORT_ORDER_KEY
from transitlake.plans.feedset import FeedSet
from transitlake.plans.jobs import materialize_network, write_reports, write_route_documents, write_stop_documents
from transitlake.plans.store import read_feeds, write_feeds
from transitlake.session import fresh_run_dir, stored
from transitlake.sources.archives import archive_table, other_tables, table_schema, unpack_archives
from transitlake.tables import FEED_TABLES, FrameTables

MEMBER_SCHEMA = "feed_id bigint, status string, table_name string"


def load_archives(archives: DataFrame, out: str) -> DataFrame:
    """Store every table of the archives (archive_id, content); returns their feed_id.

    ``out/tables/<table>`` has the usual tables, ``out/tables/other`` all further ones and
    ``out/members`` the status of each archive with its tables. A refused archive keeps
    nothing but its status.
    """
    records = unpack_archives(archives, fresh_run_dir(archives.sparkSession, "unpacked"))
    members = stored(records.where("record IS NULL").select(F.col("archive_id").alias("feed_id"), "status", "table_name").distinct())
    feeds = members.select("feed_id").distinct()
    for name in FEED_TABLES:
        write_feeds(archive_table(records, name), f"{out}/tables/{name}", feeds)
    write_feeds(other_tables(records), f"{out}/tables/other", feeds)
    write_feeds(members, f"{out}/members", feeds)
    return feeds


def stored_archives(spark: SparkSession, out: str) -> DataFrame:
    """(archive_id, status, table_name, n_rows, n_filled), read back from storage.

    n_rows counts the stored records of a table and n_filled their fields that aren't
    empty. A refused archive has one row with nulls.
    """
    counts = []
    for name in [*FEED_TABLES, "other"]:
        schema = table_schema(name) if name != "other" else "feed_id bigint, table_name string, other_fields map<string,string>"
        rows = read_feeds(spark, f"{out}/tables/{name}", schema)
        columns = [c for c in rows.columns if c not in ("feed_id", "table_name", "other_fields")]
        filled = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("bigint") for c in columns], F.size("other_fields").cast("bigint"))
        table = F.col("table_name") if name == "other" else F.lit(name)
        counts.append(rows.select("feed_id", table.alias("table_name"), filled.alias("filled")).groupBy("feed_id", "table_name")
                      .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("filled").alias("n_filled")))
    members = read_feeds(spark, f"{out}/members", MEMBER_SCHEMA)
    known = F.col("table_name").isNotNull()
    return members.join(reduce(DataFrame.unionByName, counts), ["feed_id", "table_name"], "left").select(
        F.col("feed_id").alias("archive_id"), "status", "table_name",
        *[F.when(known, F.coalesce(c, F.lit(0))).alias(c) for c in ("n_rows", "n_filled")])


def archive_ingest(spark: SparkSession, archives: DataFrame, out: str) -> DataFrame:
    """Load the archives; return what is stored of them, a row for each table or refused archive."""
    feeds = load_archives(archives, out).withColumnRenamed("feed_id", "archive_id")
    return stored_archives(spark, out).join(feeds, "archive_id", "left_semi")


def archive_ingest_stream(arrivals: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Load archives from a stream until no more are there; return one row for each archive stored so far.

    The stream's checkpoint knows which archives were read. A batch that a stop cut short
    comes again and replaces its archives. Columns: archive_id, status, tables (sorted
    names) and n_rows.
    """
    def load(batch: DataFrame, _: int) -> None:
        load_archives(batch, out)

    (arrivals.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return stored_archives(arrivals.sparkSession, out).groupBy("archive_id", "status").agg(
        F.array_sort(F.collect_list("table_name")).alias("tables"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"))


def archive_reports(spark: SparkSession, archives: DataFrame, out: str) -> DataFrame:
    """From archives to map documents and the five reports of each; return the report rows.

    Columns: archive_id, report, group_key (what the row is about), n (its routes or stops)
    and amount (kilometres, or metres per stop, where the report has them).
    """
    feeds = stored(load_archives(archives, out))
    tables = FrameTables(spark, {
        name: read_feeds(spark, f"{out}/tables/{name}", table_schema(name)).join(feeds, "feed_id", "left_semi").drop("other_fields")
        for name in FEED_TABLES})
    fs = materialize_network(FeedSet(spark, tables))
    write_stop_documents(fs, out, feeds)
    write_route_documents(fs, out, feeds)
    write_reports(fs, out)
    rows = []
    for name, report in fs.reports().items():
        kept = read_feeds(spark, f"{out}/reports/tables/{name}", ", ".join(f"{c} {kind}" for c, kind in report.dtypes))
        count = "routesNumber" if "routesNumber" in report.columns else "stopsNumber"
        amount = next((F.col(c) for c in ("lenghtKm", "stopsByRouteLength") if c in report.columns), F.lit(None).cast("double"))
        rows.append(kept.join(feeds, "feed_id", "left_semi").select(
            F.col("feed_id").alias("archive_id"), F.lit(name).alias("report"), F.col(REPORT_ORDER_KEY[name]).alias("group_key"),
            F.col(count).cast("bigint").alias("n"), amount.alias("amount")))
    return reduce(DataFrame.unionByName, rows)
