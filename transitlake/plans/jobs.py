"""Whole jobs: load, store, build layers, export maps and write reports.

Tables go to ``transitlake.plans.store``, documents to one folder per feed. Writing a
feed again replaces exactly that feed's data, and a job that stops half-way is simply
run again. Jobs return what they read back from storage, not what they meant to write.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from transitlake.operators import network as N
from transitlake.operators import shapes as S
from transitlake.operators import travel as T
from transitlake.operators import walking as W
from transitlake.operators.audit import unserved_stops
from transitlake.operators.layers import stop_points, stops_layer
from transitlake.operators.reports import REPORTS
from transitlake.operators.routes import distinct_routes
from transitlake.operators.simplify import TOLERANCE
from transitlake.operators.simplify import simplified_routes as thinned
from transitlake.operators.track_load import load_features, track_load
from transitlake.operators.versions import feed_version_upsert
from transitlake.plans.feedset import FeedSet
from transitlake.plans.store import distinct_rows, read_documents, read_feeds, read_or_empty, write_feeds
from transitlake.session import fresh_run_dir, stored
from transitlake.sinks import maps, reports
from transitlake.sources.manifest import require_tables
from transitlake.sources.profile import typed_table
from transitlake.tables import FEED_TABLES, FrameTables


def restrict(tables, feed_ids: DataFrame) -> FrameTables:
    """The feed tables limited to the given feeds (a semi-join per table)."""
    frames = {n: tables.table(n).join(feed_ids, "feed_id", "left_semi") for n in FEED_TABLES}
    return FrameTables(tables.spark, frames)


def dealt_out(tables, groups: DataFrame, number: int, folder: str) -> Callable[[int], FrameTables]:
    """The feed tables of each of the ``number`` groups of feeds, as a function of the group.

    ``groups`` has feed_id and feed_batch. The tables are copied once into the new
    ``folder``, by group, so that a group's share is read without all the others.
    """
    if number > 1:
        for name in FEED_TABLES:
            tables.table(name).join(groups, "feed_id").hint("rebalance", "feed_batch").write.partitionBy("feed_batch").parquet(f"{folder}/{name}")

    def group(k: int) -> FrameTables:
        if number == 1:
            return restrict(tables, groups)
        read = lambda name: tables.spark.read.schema(StructType([*tables.table(name).schema, StructField("feed_batch", LongType())])).parquet(f"{folder}/{name}")
        return FrameTables(tables.spark, {name: read(name).where(F.col("feed_batch") == k).drop("feed_batch") for name in FEED_TABLES})
    return group


# --- load ---------------------------------------------------------------
def feed_ingest(spark: SparkSession, feeds: DataFrame, tables, out: str) -> DataFrame:
    """Check archives, store every table of the accepted feeds typed, quarantine bad vertices.

    Writes ``out/tables/<table>`` (typed columns cast, failures NULL, exact
    repeats once) and ``out/quarantine/bad_shape_vertices`` by feed. A feed that
    is refused now loses what was stored of it. Returns per feed: accepted, tables_loaded, n_rows (rows stored)
    and n_bad_vertices.
    """
    status = require_tables(feeds)
    accepted = status.where("accepted").select("feed_id")
    for name in FEED_TABLES:
        rows = distinct_rows(tables.table(name).join(accepted, "feed_id", "left_semi"))
        write_feeds(typed_table(rows, name), os.path.join(out, "tables", name), status)
    bad = S.bad_shape_vertices(tables.shapes)
    write_feeds(bad.join(accepted, "feed_id", "left_semi"), os.path.join(out, "quarantine", "bad_shape_vertices"), status)
    return ingest_status(spark, status, bad, out)


def stored_counts(spark: SparkSession, out: str, names: list[str], feeds: DataFrame) -> DataFrame:
    """(feed_id, table_name, n_rows) of ``feeds``, read back from ``out/tables``."""
    return reduce(DataFrame.unionByName, [
        read_feeds(spark, os.path.join(out, "tables", name)).join(feeds.select("feed_id"), "feed_id", "left_semi")
        .groupBy("feed_id").agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows")) for name in names])


def ingest_status(spark: SparkSession, status: DataFrame, bad: DataFrame, out: str) -> DataFrame:
    counts = stored_counts(spark, out, FEED_TABLES, status).groupBy("feed_id").agg(
        F.array_sort(F.collect_list("table_name")).alias("tables_loaded"),
        F.sum("n_rows").cast("bigint").alias("n_rows"))
    n_bad = bad.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_bad_vertices"))
    return (status.join(counts, "feed_id", "left").join(n_bad, "feed_id", "left")
            .select("feed_id", "accepted",
                    F.when(F.col("accepted"), F.coalesce("tables_loaded", F.array().cast("array<string>")))
                    .otherwise(F.array().cast("array<string>")).alias("tables_loaded"),
                    F.when(F.col("accepted"), F.coalesce("n_rows", F.lit(0))).otherwise(F.lit(0))
                    .cast("bigint").alias("n_rows"),
                    F.coalesce("n_bad_vertices", F.lit(0)).cast("bigint").alias("n_bad_vertices")))


# --- store --------------------------------------------------------------
def feed_tables_store(spark: SparkSession, tables, out: str) -> DataFrame:
    """Store the feed tables and both layers per feed; return the stored row counts."""
    feeds = stored(all_feeds(tables))
    for name in FEED_TABLES:
        write_feeds(distinct_rows(tables.table(name)), os.path.join(out, "tables", name), feeds)
    write_layers(materialize_network(FeedSet(spark, tables)), out, feeds)
    return stored_counts(spark, out, FEED_TABLES + ["routes_layer", "stops_layer"], feeds)


def all_feeds(tables) -> DataFrame:
    """feed_id of every feed with a row in some table."""
    return reduce(DataFrame.union, [tables.table(n).select("feed_id").distinct() for n in FEED_TABLES]).distinct()


def materialize_network(fs: FeedSet) -> FeedSet:
    """Checkpoint the merged network once; layers, lengths and maps all read it."""
    return fs.materialize("spatial_routes", "route_line_union", "route_geodesic_length", "as_multilinestring")


def routes_layer(fs: FeedSet) -> DataFrame:
    """Mapped routes with all their columns, merged multi-line geometry, length and number of pieces."""
    key = ["feed_id", "route_id"]
    more = [c for c in fs.tables.routes.columns if c not in fs.spatial_routes.columns]
    pieces = fs.route_line_union.groupBy(*key).agg(F.count(F.lit(1)).alias("n_pieces"))
    layer = fs.spatial_routes
    for part in (distinct_routes(fs.tables.routes).select(*key, *more), fs.route_geodesic_length, pieces, fs.as_multilinestring):
        layer = layer.join(part, key, "left")
    return layer.withColumn("n_pieces", F.coalesce("n_pieces", F.lit(0)).cast("bigint"))


def write_layers(fs: FeedSet, out: str, feeds: DataFrame) -> None:
    """Both map layers, with geometry in SRID 4326."""
    write_feeds(routes_layer(fs), os.path.join(out, "tables", "routes_layer"), feeds)
    write_feeds(stops_layer(fs.tables.stops), os.path.join(out, "tables", "stops_layer"), feeds)


def upsert_versions(spark: SparkSession, versions: DataFrame, out: str) -> DataFrame:
    """Add accepted archives to the stored ones and return each source's current one.

    What is current follows from all stored archives whenever they are read, so a late
    older archive never replaces a newer one, and adding an archive twice changes nothing.
    """
    path = os.path.join(out, "versions")
    known = lambda: read_or_empty(spark, lambda: spark.read.parquet(path), "source_id string, feed_id bigint, published_at timestamp")
    stored(versions.join(known(), ["source_id", "feed_id"], "left_anti")).write.mode("append").parquet(path)
    return feed_version_upsert(known().distinct())


# --- layers and maps ----------------------------------------------------
def route_layer_build(spark: SparkSession, tables, out: str) -> DataFrame:
    """Routes layer with merged geometry and length, stored and exported per feed."""
    fs = materialize_network(FeedSet(spark, tables))
    path = os.path.join(out, "tables", "routes_layer")
    write_feeds(routes_layer(fs), path, tables.routes)
    write_route_documents(fs, out, tables.routes)
    return read_feeds(spark, path).join(tables.routes.select("feed_id"), "feed_id", "left_semi").select(
        "feed_id", "route_id", "route_type", "route_short_name", "route_long_name", "length_m", "n_pieces",
        F.col("srid").cast("int").alias("srid"))


def write_route_documents(fs: FeedSet, out: str, feeds: DataFrame) -> None:
    """Route maps of all ``feeds``; one without routes gets an empty document."""
    geo = maps.routes_geojson(distinct_routes(fs.tables.routes), fs.as_multilinestring)
    maps.write_lines(maps.document_lines(geo, "route_id", "feature", maps.GEOJSON_HEAD, maps.GEOJSON_TAIL, ",", feeds),
                     os.path.join(out, "maps", "routes.geojson"))
    kml = maps.routes_kml(fs.spatial_routes, fs.as_multilinestring)
    maps.write_lines(maps.document_lines(kml, "route_id", "placemark", maps.KML_HEAD, maps.KML_TAIL, feeds=feeds),
                     os.path.join(out, "maps", "routes.kml"))


def write_stop_documents(fs: FeedSet, out: str, feeds: DataFrame) -> None:
    """Stop maps of all ``feeds``; one without stops gets an empty document."""
    geo = maps.stops_geojson(fs.tables.stops)
    maps.write_lines(maps.document_lines(geo, "stop_id", "feature", maps.GEOJSON_HEAD, maps.GEOJSON_TAIL, ",", feeds),
                     os.path.join(out, "maps", "stops.geojson"))
    kml = maps.stops_kml(fs.tables.stops, fs.stop_points)
    maps.write_lines(maps.document_lines(kml, "stop_id", "placemark", maps.KML_HEAD, maps.KML_TAIL, feeds=feeds),
                     os.path.join(out, "maps", "stops.kml"))


def _document_items(spark: SparkSession, path: str, marker: str) -> DataFrame:
    """Per feed: number of lines of a written document that hold an item."""
    return (read_documents(spark, path).where(F.col("value").contains(marker))
            .groupBy("feed_id").agg(F.count(F.lit(1)).alias("n")))


def stops_layer_build(spark: SparkSession, tables, out: str) -> DataFrame:
    """Stops point layer stored per feed and exported as GeoJSON and KML documents."""
    fs = FeedSet(spark, tables)
    path = os.path.join(out, "tables", "stops_layer")
    write_feeds(stops_layer(tables.stops), path, tables.stops)
    write_stop_documents(fs, out, tables.stops)
    layer = read_feeds(spark, path).join(tables.stops.select("feed_id"), "feed_id", "left_semi")
    dead = unserved_stops(tables.stops, tables.stop_times, fs.stop_points).groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_unserved"))
    return (layer.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_stops"), F.count_if("has_point").alias("n_points"))
        .join(dead, "feed_id", "left")
        .select("feed_id", "n_stops", F.col("n_points").cast("bigint").alias("n_points"),
                (F.col("n_stops") - F.col("n_points")).cast("bigint").alias("n_no_point"),
                F.coalesce("n_unserved", F.lit(0)).cast("bigint").alias("n_unserved")))


def map_exports(spark: SparkSession, tables, out: str) -> DataFrame:
    """Write stops and routes GeoJSON and KML per feed; count features read back."""
    fs = FeedSet(spark, tables).materialize("spatial_routes", "as_multilinestring")
    feeds = stored(fs.report_feeds.union(tables.stops.select("feed_id")).distinct())
    write_stop_documents(fs, out, feeds)
    write_route_documents(fs, out, feeds)
    m = os.path.join(out, "maps")
    stops = _document_items(spark, f"{m}/stops.geojson", '"type":"Feature"').withColumnRenamed("n", "n_stop_features")
    stop_pts = _document_items(spark, f"{m}/stops.geojson", '"type":"Point"').withColumnRenamed("n", "n_stop_points")
    routes = _document_items(spark, f"{m}/routes.geojson", '"type":"Feature"').withColumnRenamed("n", "n_route_features")
    lines = _document_items(spark, f"{m}/routes.geojson", '"type":"MultiLineString"').withColumnRenamed("n", "n_route_lines")
    feeds = stops.select("feed_id").unionByName(routes.select("feed_id")).distinct()
    out_df = feeds
    for df in (stops, stop_pts, routes, lines):
        out_df = out_df.join(df, "feed_id", "left")
    return out_df.select("feed_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                      ("n_stop_features", "n_stop_points", "n_route_features", "n_route_lines")])


def simplified_routes(spark: SparkSession, tables, out: str, tolerance: float = TOLERANCE) -> DataFrame:
    """Thin out the routes' merged lines, write them as one GeoJSON map per feed and return their segments."""
    fs = FeedSet(spark, tables).materialize("spatial_routes")
    segments = stored(thinned(fs.route_line_union, tolerance))
    features = maps.routes_geojson(distinct_routes(tables.routes), N.as_multilinestring(fs.spatial_routes, segments))
    maps.write_lines(maps.document_lines(features, "route_id", "feature", maps.GEOJSON_HEAD, maps.GEOJSON_TAIL, ",", fs.report_feeds),
                     os.path.join(out, "maps", "simplified_routes.geojson"))
    return segments


def track_load_map(spark: SparkSession, tables, running: DataFrame, out: str) -> DataFrame:
    """How many of the running trips pass over each piece of a feed's network, and a GeoJSON map of it."""
    fs = FeedSet(spark, tables)
    load = stored(track_load(running, fs.spatial_routes, fs.shape_segments))
    maps.write_lines(maps.document_lines(load_features(load), "place", "feature", maps.GEOJSON_HEAD, maps.GEOJSON_TAIL, ",", fs.report_feeds),
                     os.path.join(out, "maps", "track_load.geojson"))
    return load


def walking_transfers(spark: SparkSession, tables, out: str, limit_m: float = W.WALK_M) -> DataFrame:
    """Store the transfers table of every feed with stops, and return the pairs in it with their distance."""
    pairs = stored(W.walking_transfers(stop_points(tables.stops), limit_m))
    write_feeds(W.transfers_table(pairs), os.path.join(out, "tables", "transfers"), tables.stops)
    return pairs


def travel_time_map(spark: SparkSession, tables, running: DataFrame, out: str, start: DataFrame | None = None,
                    depart_s: int = T.DEPARTURE_S) -> DataFrame:
    """Earliest arrival at each stop reached from ``start``, one stop (feed_id, stop_id) for each feed, and a GeoJSON map of it.

    ``running`` has the trips of the day. Without ``start`` riders set out from each
    feed's stop with the most calls.
    """
    calls = T.timed_calls(running, tables.stop_times).persist(StorageLevel.DISK_ONLY)
    start = (T.busiest_stops(calls) if start is None else start).withColumn("arrival_s", F.lit(depart_s))
    points = stop_points(tables.stops)
    arrivals = T.earliest_arrivals(calls, start, W.both_ways(W.walking_transfers(points)), W.TRANSFER_SECONDS)
    calls.unpersist()
    maps.write_lines(maps.document_lines(T.arrival_features(arrivals, points), "stop_id", "feature", maps.GEOJSON_HEAD, maps.GEOJSON_TAIL, ","),
                     os.path.join(out, "maps", "travel_times.geojson"))
    return arrivals


# --- reports ------------------------------------------------------------
def write_reports(fs: FeedSet, out: str) -> None:
    """The five reports as tables, CSV and Markdown files, and the combined document.

    The shared intermediates are checkpointed first; each text output is one
    write partitioned by report and feed.
    """
    fs.materialize("route_geodesic_length", "routes_with_type", "stops_by_route", "report_feeds")
    reps = fs.reports()
    feeds = fs.report_feeds
    base = os.path.join(out, "reports")
    for name, df in reps.items():
        write_feeds(df, os.path.join(base, "tables", name), feeds)
    # Only this run's feeds: the documents of the others are written already.
    kept = {name: read_feeds(fs.spark, os.path.join(base, "tables", name), ", ".join(f"{c} {kind}" for c, kind in df.dtypes)).join(feeds, "feed_id", "left_semi") for name, df in reps.items()}
    maps.write_lines(reports.reports_csv(kept, feeds), os.path.join(base, "csv"), ("report", "feed_id"))
    md_lines = reports.report_markdown(kept, feeds)
    maps.write_lines(md_lines, os.path.join(base, "markdown"), ("report", "feed_id"))
    maps.write_lines(reports.feed_report_document(md_lines, feeds), os.path.join(base, "report.md"))


def network_reports(spark: SparkSession, tables, out: str) -> DataFrame:
    """Write the five reports per feed; return (feed_id, report, n_rows, csv_lines, md_lines) read back."""
    fs = FeedSet(spark, tables)
    write_reports(fs, out)
    base = os.path.join(out, "reports")
    csv = read_documents(spark, os.path.join(base, "csv")).groupBy("feed_id", "report").agg(
        F.count(F.lit(1)).alias("csv_lines"))
    md = read_documents(spark, os.path.join(base, "markdown")).groupBy("feed_id", "report").agg(
        F.count(F.lit(1)).alias("md_lines"))
    return csv.join(md, ["feed_id", "report"], "full").select(
        F.col("feed_id").cast("bigint").alias("feed_id"), "report",
        (F.col("csv_lines") - 1).cast("bigint").alias("n_rows"),
        F.col("csv_lines").cast("bigint").alias("csv_lines"), F.col("md_lines").cast("bigint").alias("md_lines"))


def export_reports(reps: dict[str, DataFrame], out: str) -> DataFrame:
    """Write any tables with feed_id as one CSV and one Markdown file per feed and report; return their lines."""
    lines = stored(reports.custom_report_lines(reps))
    for kind in ("csv", "md"):
        maps.write_lines(lines.where(F.col("format") == kind), os.path.join(out, "custom", kind), ("report", "feed_id"))
    return lines


# --- everything ---------------------------------------------------------
RUN_OUTPUTS = ["routes_layer", "stops_layer", "z_Transit_system_in_km", "z_RoutesNumber_by_types",
               "z_StopsNumber_by_Type", "z_StopsNumber_by_Route", "z_Stops_by_route_length", "report_lines"]


def feed_run(spark: SparkSession, feeds: DataFrame, tables, out: str, feeds_per_group: int = 500) -> DataFrame:
    """Archives to stored tables, layers, map documents and reports for every accepted feed.

    Feeds are processed in groups of about ``feeds_per_group``, and a group is recorded in
    ``out/done`` once all its outputs are written. After a stop only the other feeds are
    processed again. The tables are read once, however many groups there are.
    """
    done_path = os.path.join(out, "done")
    done = read_or_empty(spark, lambda: spark.read.parquet(done_path), "feed_id bigint")
    status = require_tables(feeds)
    pending = stored(status.where("accepted").select("feed_id").distinct().join(done.select("feed_id"), "feed_id", "left_anti"))
    groups = -(-pending.count() // feeds_per_group)
    numbered = pending.withColumn("feed_batch", F.pmod(F.xxhash64("feed_id"), F.lit(max(groups, 1))))
    tables_of = dealt_out(tables, numbered, groups, fresh_run_dir(spark, "feed_groups"))
    for number in range(groups):
        group = stored(numbered.where(F.col("feed_batch") == number).select("feed_id"))
        if not group.isEmpty():
            _run_group(spark, feeds.join(group, "feed_id", "left_semi"), tables_of(number), out, group)
            group.write.mode("append").parquet(done_path)
    return run_summary(spark, status, out)


def _run_group(spark: SparkSession, feeds: DataFrame, tables, out: str, group: DataFrame) -> None:
    feed_ingest(spark, feeds, tables, out)
    fs = materialize_network(FeedSet(spark, tables))
    write_layers(fs, out, group)
    write_stop_documents(fs, out, group)
    write_route_documents(fs, out, group)
    write_reports(fs, out)


def run_summary(spark: SparkSession, status: DataFrame, out: str) -> DataFrame:
    """(feed_id, output, n_rows) for every accepted feed, read back from storage."""
    accepted = status.where("accepted").select("feed_id")
    frames = []
    t = os.path.join(out, "tables")
    for name in ("routes_layer", "stops_layer"):
        frames.append(read_feeds(spark, os.path.join(t, name))
                      .groupBy("feed_id").agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("n_rows")))
    for name, _ in REPORTS:
        p = os.path.join(out, "reports", "tables", name)
        frames.append(read_feeds(spark, p)
                      .groupBy("feed_id").agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("n_rows")))
    doc = os.path.join(out, "reports", "report.md")
    frames.append(read_documents(spark, doc).groupBy("feed_id").agg(
        F.lit("report_lines").alias("output"), F.count(F.lit(1)).alias("n_rows")))
    counts = reduce(DataFrame.unionByName, frames)
    grid = accepted.select("feed_id", F.explode(F.array(*[F.lit(o) for o in RUN_OUTPUTS])).alias("output"))
    return grid.join(counts, ["feed_id", "output"], "left").select(
        "feed_id", "output", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
