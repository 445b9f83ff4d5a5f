"""Named queries over a folder of feed tables.

Each function takes a session and the folder holding ``<table>.parquet``
and returns the DataFrame of one named result, with its documented columns.
They are thin: the work is in :mod:`transitlake.operators` and wired by
:class:`~transitlake.plans.feedset.FeedSet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import calls as C
from transitlake.operators import shapes as S
from transitlake.operators.dims import route_type_dim
from transitlake.plans.feedset import FeedSet


def _fs(spark: SparkSession, root: str) -> FeedSet:
    return FeedSet.from_path(spark, root)


# --- shapes -------------------------------------------------------------
def shape_points(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).shape_points


def bad_shape_vertices(spark: SparkSession, root: str) -> DataFrame:
    return S.bad_shape_vertices(_fs(spark, root).tables.shapes)


def ordered_shape_points(spark: SparkSession, root: str) -> DataFrame:
    return S.ordered_shape_points(_fs(spark, root).shape_points)


def shape_lines(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).shape_lines


def shape_lengths(spark: SparkSession, root: str) -> DataFrame:
    return S.shape_lengths(_fs(spark, root).shape_points)


# --- routes -------------------------------------------------------------
def route_type_dim_query(spark: SparkSession, root: str) -> DataFrame:
    return route_type_dim(spark)


def route_shapes(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).route_shapes


def spatial_routes(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).spatial_routes


def routes_with_type(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).routes_with_type


def route_shape_lines(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).route_shape_lines


def known_route_lines(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).known_route_lines


# --- network ------------------------------------------------------------
def route_line_union(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).route_line_union


def route_geodesic_length(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).route_geodesic_length


def route_length_km(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.network import route_length_km as km
    return km(_fs(spark, root).route_geodesic_length)


def as_multilinestring(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).as_multilinestring


# --- calls --------------------------------------------------------------
def trip_calls(spark: SparkSession, root: str) -> DataFrame:
    fs = _fs(spark, root)
    return C.trip_calls(fs.tables.trips, fs.calls)


def trip_stop_counts(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).trip_stop_counts


def longest_trip(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).longest_trip


def longest_trip_ties(spark: SparkSession, root: str) -> DataFrame:
    return C.longest_trip_ties(_fs(spark, root).trip_stop_counts)


def representative_calls(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).representative_calls


def ordered_route_stops(spark: SparkSession, root: str) -> DataFrame:
    return C.ordered_route_stops(_fs(spark, root).representative_calls)


def route_distinct_stops(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).route_distinct_stops


def typed_route_stops(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).typed_route_stops


# --- reports ------------------------------------------------------------
def routes_by_type(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).routes_by_type


def network_km_by_type(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).network_km_by_type


def stops_by_route(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).stops_by_route


def stops_by_type(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).stops_by_type


def route_stops_with_length(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).route_stops_with_length


def stop_spacing(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).stop_spacing


# --- sources ------------------------------------------------------------
def _feeds(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/feeds.parquet")


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    from transitlake.tables import FEED_TABLES
    return {t: spark.read.parquet(f"{root}/{t}.parquet") for t in FEED_TABLES}


def unpack_feeds(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.sources.manifest import unpack_feeds as f
    return f(_feeds(spark, root))


def require_tables(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.sources.manifest import require_tables as f
    return f(_feeds(spark, root))


def read_feed_tables(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.sources.profile import table_row_counts
    return table_row_counts(_raw_tables(spark, root))


def infer_column_types(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.sources.profile import infer_column_types as f
    return f(_raw_tables(spark, root))


def typed_column_check(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.sources.profile import typed_column_check as f
    return f(_raw_tables(spark, root))


# --- layers and audits --------------------------------------------------
def stop_points(spark: SparkSession, root: str) -> DataFrame:
    return _fs(spark, root).stop_points


def check_geometry(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.layers import check_geometry as f
    fs = _fs(spark, root)
    return f(fs.spatial_routes, fs.stop_points)


def route_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.audit import route_coverage_audit as f
    fs = _fs(spark, root)
    return f(fs.tables.routes, fs.tables.trips, fs.spatial_routes, fs.routes_with_type)


def route_type_values(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.audit import route_type_values as f
    return f(_fs(spark, root).tables.routes, route_type_dim(spark))


def unserved_stops(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.audit import unserved_stops as f
    fs = _fs(spark, root)
    return f(fs.tables.stops, fs.tables.stop_times, fs.stop_points)


def feed_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.audit import feed_quality_audit as f
    fs = _fs(spark, root)
    return f(fs.tables, fs.stop_points, S.bad_shape_vertices(fs.tables.shapes),
             fs.spatial_routes, fs.routes_with_type)


# --- roll-ups -----------------------------------------------------------
def all_feeds_mode_totals(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.summary import all_feeds_mode_totals as f
    fs = _reporting(spark, root)
    return f(fs.network_km_by_type, fs.stops_by_type)


def route_summary(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.summary import route_summary as f
    fs = _fs(spark, root)
    return f(fs.stop_spacing, fs.tables.routes, fs.tables.trips, fs.spatial_routes)


def feed_summary(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.summary import feed_summary as f
    from transitlake.sources.manifest import require_tables as req
    fs = _reporting(spark, root)
    return f(req(_feeds(spark, root)), fs.spatial_routes, fs.stops_by_route,
             fs.network_km_by_type, fs.stops_by_type)


def longest_routes(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.summary import longest_routes as f
    fs = _fs(spark, root)
    return f(fs.route_geodesic_length, fs.spatial_routes)


def stop_spacing_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.summary import stop_spacing_quantiles as f
    return f(_fs(spark, root).stop_spacing)


def served_stops_approx(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.summary import served_stops_approx as f
    fs = _fs(spark, root)
    return f(fs.tables.stop_times, fs.tables.trips, fs.routes_with_type)


def mode_distinct_stops(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.summary import mode_distinct_stops as f
    fs = _fs(spark, root)
    return f(fs.typed_route_stops, fs.stops_by_type)


def shape_lengths_by_route(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.summary import shape_lengths_by_route as f
    fs = _fs(spark, root)
    return f(fs.mapped_pairs, S.shape_lengths(fs.shape_points), fs.spatial_routes, fs.route_geodesic_length)


def feed_calendar_span(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.calendar import feed_calendar_span as f
    t = _fs(spark, root).tables
    return f(t.calendar, t.calendar_dates)


def feed_track_km(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.summary import feed_track_km as f
    fs = _fs(spark, root)
    return f(fs.route_segments, fs.routes_with_type, fs.spatial_routes, fs.network_km_by_type)


def network_km_by_type_approx(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.reports import network_km_by_type as f
    fs = _fs(spark, root)
    return f(fs.routes_with_type, fs.route_geodesic_length_approx())


def network_km_by_custom_modes(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.dims import EXTENDED_ROUTE_TYPES
    fs = FeedSet(spark, _fs(spark, root).tables, route_type_dim(spark, EXTENDED_ROUTE_TYPES))
    return fs.network_km_by_type


# --- versions -----------------------------------------------------------
def _versions(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.versions import accepted_versions
    from transitlake.sources.manifest import require_tables as req
    feeds = _feeds(spark, root)
    return accepted_versions(feeds, req(feeds))


def feed_version_upsert(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.plans.jobs import upsert_versions as job
    return job(spark, _versions(spark, root), _run_dir(spark, "feed_versions"))


def _newest(spark: SparkSession, root: str) -> tuple[DataFrame, FeedSet]:
    """Each source's two newest feeds, and the tables of these feeds only."""
    from transitlake.operators.versions import newest_pairs
    from transitlake.plans.jobs import restrict
    pairs = newest_pairs(_versions(spark, root)).checkpoint()
    return pairs, FeedSet(spark, restrict(_fs(spark, root).tables, pairs.select(F.explode(F.array("feed_id", "previous_feed_id")).alias("feed_id"))))


def version_changes(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.versions import version_changes as f
    pairs, fs = _newest(spark, root)
    return f(pairs, fs.routes_with_type, fs.network_km_by_type)


def route_version_diff(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.versions import route_version_diff as f
    pairs, fs = _newest(spark, root)
    return f(pairs, fs.stop_spacing)


def renamed_routes(spark: SparkSession, root: str) -> DataFrame:
    """Matched by the stops of counted routes."""
    from transitlake.operators.versions import renamed_routes as f, route_version_diff as diff
    pairs, fs = _newest(spark, root)
    counted = fs.stops_by_route.select("feed_id", "route_id", "stopsNumber", F.lit(None).cast("double").alias("Length"))
    return f(diff(pairs, counted).checkpoint(), pairs, fs.route_distinct_stops)


# --- outputs as rows ----------------------------------------------------
def stops_geojson(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.sinks.maps import stops_geojson as f
    return f(_fs(spark, root).tables.stops)


def routes_geojson(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.routes import distinct_routes
    from transitlake.sinks.maps import routes_geojson as f
    fs = _fs(spark, root)
    return f(distinct_routes(fs.tables.routes), fs.as_multilinestring)


def stops_kml(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.sinks.maps import stops_kml as f
    fs = _fs(spark, root)
    return f(fs.tables.stops, fs.stop_points)


def routes_kml(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.sinks.maps import routes_kml as f
    fs = _fs(spark, root)
    return f(fs.spatial_routes, fs.as_multilinestring)


def _reporting(spark: SparkSession, root: str) -> FeedSet:
    """A FeedSet whose shared report inputs are checkpointed once."""
    return _fs(spark, root).materialize("route_geodesic_length", "routes_with_type", "stops_by_route",
                                        "report_feeds")


def ordered_report(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.reports import ordered_report as f
    return f(_reporting(spark, root).reports())


def reports_csv(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.sinks.reports import reports_csv as f
    fs = _reporting(spark, root)
    return f(fs.reports(), fs.report_feeds)


def report_markdown(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.sinks.reports import report_markdown as f
    fs = _reporting(spark, root)
    return f(fs.reports(), fs.report_feeds)


def feed_report_document(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.sinks.reports import feed_report_document as f, report_markdown as md
    fs = _reporting(spark, root)
    return f(md(fs.reports(), fs.report_feeds), fs.report_feeds)


# --- whole jobs (each writes to a fresh folder and returns what it stored) --
def _run_dir(spark: SparkSession, name: str) -> str:
    from transitlake.session import fresh_run_dir
    return fresh_run_dir(spark, name)


def feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.plans.jobs import feed_ingest as job
    return job(spark, _feeds(spark, root), _fs(spark, root).tables, _run_dir(spark, "feed_ingest"))


def feed_tables_store(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.plans.jobs import feed_tables_store as job
    return job(spark, _fs(spark, root).tables, _run_dir(spark, "feed_tables_store"))


def spatial_database(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.plans.database import spatial_database as job
    return job(spark, _feeds(spark, root), _fs(spark, root).tables, _run_dir(spark, "spatial_database"))


def merged_feed(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.plans.merge import merged_feed as job
    return job(spark, _feeds(spark, root), _fs(spark, root).tables, _run_dir(spark, "merged_feed"))


def route_layer_build(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.plans.jobs import route_layer_build as job
    return job(spark, _fs(spark, root).tables, _run_dir(spark, "route_layer_build"))


def stops_layer_build(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.plans.jobs import stops_layer_build as job
    return job(spark, _fs(spark, root).tables, _run_dir(spark, "stops_layer_build"))


def map_exports(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.plans.jobs import map_exports as job
    return job(spark, _fs(spark, root).tables, _run_dir(spark, "map_exports"))


def network_reports(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.plans.jobs import network_reports as job
    return job(spark, _fs(spark, root).tables, _run_dir(spark, "network_reports"))


def feed_run(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.plans.jobs import feed_run as job
    return job(spark, _feeds(spark, root), _fs(spark, root).tables, _run_dir(spark, "feed_run"))


def route_line_parts(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.components import route_line_parts as f
    fs = _fs(spark, root)
    return f(fs.route_line_union, fs.spatial_routes)


def custom_reports_export(spark: SparkSession, root: str) -> DataFrame:
    """Agencies, stop points and route type values, exported like any table that a user adds."""
    from transitlake.plans.jobs import export_reports
    reports = {"z_Agencies": _fs(spark, root).tables.agency, "z_Stop_points": stop_points(spark, root),
               "z_Route_type_values": route_type_values(spark, root)}
    return export_reports(reports, _run_dir(spark, "custom_reports"))


# --- jobs on the archives themselves --------------------------------------
def archive_ingest(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.plans.archives import archive_ingest as job
    return job(spark, spark.read.parquet(f"{root}/archives.parquet"), _run_dir(spark, "archive_ingest"))


def archive_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.plans.archives import archive_ingest_stream as job
    from transitlake.sources.archives import ARCHIVE_SCHEMA
    out = _run_dir(spark, "archive_stream")
    arrivals = spark.readStream.schema(ARCHIVE_SCHEMA).option("pathGlobFilter", "archives.parquet").parquet(root)
    return job(arrivals, out, f"{out}/stream-checkpoint")


def archive_reports(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.plans.archives import archive_reports as job
    return job(spark, spark.read.parquet(f"{root}/archives.parquet"), _run_dir(spark, "archive_reports"))


# --- service ----------------------------------------------------------------
def daily_service_km(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.service import daily_service_km as f, service_days
    fs = _fs(spark, root)
    t = fs.tables
    return f(t.trips, service_days(t.calendar, t.calendar_dates), fs.routes_with_type, S.shape_lengths(fs.shape_points))


def route_frequency(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.service import route_frequency as f, service_days
    fs = _fs(spark, root)
    t = fs.tables
    return f(t.trips, t.stop_times, service_days(t.calendar, t.calendar_dates), fs.routes_with_type)


def _running(fs: FeedSet) -> DataFrame:
    from transitlake.operators.service import running_trips, service_days
    return running_trips(fs.tables.trips, service_days(fs.tables.calendar, fs.tables.calendar_dates))


def vehicles_in_service(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.service import vehicles_in_service as f
    fs = _fs(spark, root)
    return f(_running(fs), fs.tables.stop_times, fs.routes_with_type)


def completed_stop_times(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.positions import completed_stop_times as f
    fs = _fs(spark, root)
    return f(fs.tables.trips, fs.tables.stop_times, fs.stop_points, fs.shape_lines)


def travel_time_map(spark: SparkSession, root: str) -> DataFrame:
    """Earliest arrivals from each feed's busiest stop at eight o'clock, also written as a map."""
    from transitlake.plans.jobs import travel_time_map as job
    return job(spark, _fs(spark, root).tables, _running(_fs(spark, root)), _run_dir(spark, "travel_time_map"))


# --- stops and lines in space -----------------------------------------------
def stop_line_distance(spark: SparkSession, root: str) -> DataFrame:
    from transitlake.operators.nearest import served_stops, stop_line_distance as f
    fs = _fs(spark, root)
    served = served_stops(fs.tables.trips, fs.tables.stop_times, fs.spatial_routes, fs.stop_points)
    return f(served, fs.route_segments)


def simplified_routes(spark: SparkSession, root: str) -> DataFrame:
    """Thinned route lines, also written as one map per feed."""
    from transitlake.plans.jobs import simplified_routes as job
    return job(spark, _fs(spark, root).tables, _run_dir(spark, "simplified_routes"))


def track_load_map(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles a day over each stretch of the network, also written as one map per feed."""
    from transitlake.plans.jobs import track_load_map as job
    fs = _fs(spark, root)
    return job(spark, fs.tables, _running(fs), _run_dir(spark, "track_load_map"))


def walking_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of stops within 200 metres, also stored as each feed's transfers table."""
    from transitlake.plans.jobs import walking_transfers as job
    return job(spark, _fs(spark, root).tables, _run_dir(spark, "walking_transfers"))
