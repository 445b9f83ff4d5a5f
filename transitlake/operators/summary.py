"""Overviews and roll-ups built on the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.operators import network as N

# Buckets per feed for the first stage of a per-feed top-k, so one very
# large feed never sorts all of its rows in a single task.
TOPK_BUCKETS = 64


def all_feeds_mode_totals(km_by_type: DataFrame, stops_type: DataFrame) -> DataFrame:
    """Per mode over all feeds: feeds, routes, km and stops (feeds never merge)."""
    km = km_by_type.groupBy("route_type_name").agg(
        F.count_distinct("feed_id").alias("n_feeds"),
        F.sum("routesNumber").cast("bigint").alias("routesNumber"),
        F.sum("lenghtKm").alias("lenghtKm"))
    st = stops_type.groupBy(F.col("type").alias("route_type_name")).agg(
        F.sum("stopsNumber").cast("bigint").alias("stopsNumber"))
    return km.join(st, "route_type_name", "left").select(
        "route_type_name", "n_feeds", "routesNumber", "lenghtKm", "stopsNumber")


def route_summary(spacing: DataFrame, routes: DataFrame, trips: DataFrame, layer: DataFrame) -> DataFrame:
    """One row per counted route: mode, trips, shapes, stops, length and spacing."""
    key = ["feed_id", "route_id"]
    n_trips = trips.select("feed_id", "route_id", "trip_id").distinct().groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_trips"))
    return (spacing
            .join(layer.select(*key, "route_short_name", "n_shapes"), key, "left")
            .join(n_trips, key, "left")
            .select("feed_id", "route_id", "route_short_name", "type",
                    F.coalesce("n_trips", F.lit(0)).cast("bigint").alias("n_trips"),
                    "n_shapes", "stopsNumber", "Length", "stopsByRouteLength"))


def feed_summary(status: DataFrame, layer: DataFrame, per_route: DataFrame,
                 km_by_type: DataFrame, stops_type: DataFrame) -> DataFrame:
    """One headline row per feed: accepted, routes mapped and reported, km, stops."""
    mapped = layer.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_mapped_routes"))
    reported = per_route.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_reported_routes"))
    km = km_by_type.groupBy("feed_id").agg(F.sum("lenghtKm").alias("network_km"))
    st = stops_type.groupBy("feed_id").agg(F.sum("stopsNumber").alias("total_stops"))
    out = status.select("feed_id", "accepted")
    for df in (mapped, reported, km, st):
        out = out.join(df, "feed_id", "left")
    return out.select(
        "feed_id", "accepted",
        F.coalesce("n_mapped_routes", F.lit(0)).cast("bigint").alias("n_mapped_routes"),
        F.coalesce("n_reported_routes", F.lit(0)).cast("bigint").alias("n_reported_routes"),
        "network_km",
        F.coalesce("total_stops", F.lit(0)).cast("bigint").alias("total_stops"))


def longest_routes(lengths: DataFrame, layer: DataFrame, k: int = 10) -> DataFrame:
    """The k longest mapped routes of each feed, ties by route_id.

    Two stages: the top k of each (feed, bucket) first, then the top k of
    those per feed, so a feed's final sort sees at most k * buckets rows.
    """
    order = [F.col("length_m").desc(), F.col("route_id").asc()]
    c = lengths.where(F.col("length_m").isNotNull()).withColumn(
        "_b", F.pmod(F.xxhash64("route_id"), F.lit(TOPK_BUCKETS)))
    c = c.withColumn("_r", F.row_number().over(Window.partitionBy("feed_id", "_b").orderBy(*order)))
    c = c.where(F.col("_r") <= k)
    c = c.withColumn("rank", F.row_number().over(Window.partitionBy("feed_id").orderBy(*order)).cast("int"))
    return (c.where(F.col("rank") <= k)
            .join(layer.select("feed_id", "route_id", "route_short_name"), ["feed_id", "route_id"], "left")
            .select("feed_id", "rank", "route_id", "route_short_name", "length_m"))


def stop_spacing_quantiles(spacing: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of metres per stop, per mode.

    ``percentile_approx`` keeps a mergeable sketch per partition, so no mode
    is ever gathered in one place; its rank error is 1/accuracy.
    """
    q = F.percentile_approx("stopsByRouteLength", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = (spacing.where(F.col("stopsByRouteLength").isNotNull())
           .groupBy("type").agg(F.count(F.lit(1)).alias("n_routes"), q.alias("_q")))
    return agg.select("type", "n_routes", *[F.col("_q")[i].alias(n) for i, n in
                                            enumerate(["p25", "p50", "p75", "p90"])])


def served_stops_approx(stop_times: DataFrame, trips: DataFrame, typed_routes: DataFrame,
                        rsd: float = 0.005) -> DataFrame:
    """Approximate distinct (feed, stop) pairs called at by any trip of each mode.

    A HyperLogLog sketch per mode (relative standard deviation ``rsd``)
    absorbs repeated calls, so the calls are never de-duplicated or shuffled
    by stop.
    """
    trip_mode = (trips.select("feed_id", "trip_id", "route_id").distinct()
                 .join(typed_routes.select("feed_id", "route_id", F.col("route_type_name").alias("type")),
                       ["feed_id", "route_id"], "inner")
                 .select("feed_id", "trip_id", "type"))
    calls = stop_times.select("feed_id", "trip_id", "stop_id")
    return (calls.join(trip_mode, ["feed_id", "trip_id"], "inner")
            .groupBy("type")
            .agg(F.approx_count_distinct(F.struct("feed_id", "stop_id"), rsd).cast("double").alias("n_stops")))


def mode_distinct_stops(typed_stops: DataFrame, stops_type: DataFrame) -> DataFrame:
    """Per feed and mode: distinct stops of the representative trips (NULL counts once)."""
    d = typed_stops.select("feed_id", "type", "stop_id").distinct().groupBy("feed_id", "type").agg(
        F.count(F.lit(1)).alias("n_distinct_stops"))
    return stops_type.join(d, ["feed_id", "type"], "left").select(
        "feed_id", "type", "stopsNumber",
        F.coalesce("n_distinct_stops", F.lit(0)).cast("bigint").alias("n_distinct_stops"))


def feed_track_km(route_segments: DataFrame, typed_routes: DataFrame, layer: DataFrame,
                  km_by_type: DataFrame) -> DataFrame:
    """Per feed and mode: length of the merged lines of all the mode's routes.

    The same merge as for one route, with (feed_id, mode) as the group, so
    track shared by several routes of a mode counts once.
    """
    key = ["feed_id", "route_type_name"]
    mode_of = typed_routes.select("feed_id", "route_id", "route_type_name")
    segs = route_segments.join(mode_of, ["feed_id", "route_id"], "inner").select(*key, *N.PIECE_COLS)
    # The merge reads its segments three times; they are stored once so the
    # trip and shape pipeline behind them runs once.
    stored = N.distinct_segments(segs, key).checkpoint(eager=True)
    lengths = N.piece_lengths(N.line_union(stored, key), key)
    has_line = (layer.select("feed_id", "route_id", "has_line").join(mode_of, ["feed_id", "route_id"])
                .groupBy(*key).agg(F.max("has_line").alias("_line")))
    return (km_by_type.select(*key, "routesNumber", F.col("lenghtKm").alias("summed_km"))
            .join(has_line, key, "left").join(lengths, key, "left")
            .select(*key, "routesNumber",
                    F.when(F.col("_line"), F.coalesce(F.col("length_m"), F.lit(0.0)) / 1000).alias("track_km"),
                    "summed_km"))


def shape_lengths_by_route(mapped_pairs: DataFrame, shape_lengths: DataFrame, layer: DataFrame,
                           merged: DataFrame) -> DataFrame:
    """Per mapped route with a line: its shapes' own lengths summed, beside its merged length.

    ``shared_m`` is what the merge removes: track drawn by several shapes of
    the route, or drawn there and back by one, counted once instead of each
    time. Cutting a segment into pieces can add a few micrometres, so it may
    be a hair below zero for a route whose shapes never overlap.
    """
    key = ["feed_id", "route_id"]
    summed = (mapped_pairs.select(*key, "shape_id")
              .join(shape_lengths, ["feed_id", "shape_id"], "inner")
              .groupBy(*key).agg(F.count(F.lit(1)).alias("n_shapes"),
                                 F.sum("length_m").alias("shapes_length_m")))
    return (layer.where(F.col("has_line")).select(*key)
            .join(summed, key, "inner").join(merged, key, "inner")
            .select(*key, "n_shapes", "shapes_length_m", "length_m",
                    (F.col("shapes_length_m") - F.col("length_m")).alias("shared_m")))
