"""Audits: why rows drop out of the layers and reports, and how dirty a feed is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.routes import basic_mode_code, distinct_routes
from transitlake.tables import ROW_KEYS


def route_coverage_audit(routes: DataFrame, trips: DataFrame, layer: DataFrame,
                         typed_routes: DataFrame) -> DataFrame:
    """For every route, whether and why it reaches the map layer and the reports."""
    key = ["feed_id", "route_id"]
    named = trips.select(*key).distinct().withColumn("_trip", F.lit(True))
    mapped = layer.select(*key).withColumn("_map", F.lit(True))
    typed = typed_routes.select(*key).withColumn("_typed", F.lit(True))
    r = (routes.select(*key).distinct()
         .join(named, key, "left").join(mapped, key, "left").join(typed, key, "left"))
    status = (F.when(F.col("_trip").isNull(), F.lit("no_trip"))
              .when(F.col("_map").isNull(), F.lit("no_shape"))
              .when(F.col("_typed").isNull(), F.lit("unknown_mode"))
              .otherwise(F.lit("reported")))
    return r.select(*key, status.alias("status"), F.col("_map").isNotNull().alias("in_map"))


def route_type_values(routes: DataFrame, modes: DataFrame) -> DataFrame:
    """Per feed and raw route_type text: distinct routes, the mode and usability."""
    counted = distinct_routes(routes).groupBy("feed_id", "route_type").agg(
        F.count(F.lit(1)).alias("n_routes"))
    dim = modes.select(F.col("route_type").alias("_code"), F.col("route_type_name").alias("mode"))
    return (counted.withColumn("_code", basic_mode_code("route_type"))
            .join(F.broadcast(dim), "_code", "left")
            .select("feed_id", "route_type", "n_routes", "mode", F.col("mode").isNotNull().alias("usable")))


def unserved_stops(stops: DataFrame, stop_times: DataFrame, points: DataFrame) -> DataFrame:
    """Stops that no call of the same feed names (any call, any trip)."""
    called = stop_times.select("feed_id", "stop_id")
    return (points.select("feed_id", "stop_id", "has_point")
            .join(stops.select("feed_id", "stop_id", "stop_name"), ["feed_id", "stop_id"], "inner")
            .dropDuplicates(["feed_id", "stop_id"])
            .join(called, ["feed_id", "stop_id"], "left_anti")
            .select("feed_id", "stop_id", "stop_name", "has_point"))


def _per_feed(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("feed_id").agg(F.count(F.lit(1)).alias(name))


def feed_quality_audit(tables, points: DataFrame, bad_vertices: DataFrame,
                       layer: DataFrame, typed_routes: DataFrame) -> DataFrame:
    """Per feed: repeated rows, unusable values and broken references."""
    routes, trips, stop_times = tables.routes, tables.trips, tables.stop_times
    stops, shapes = tables.stops, tables.shapes
    # Repeated rows: all rows minus distinct rows. Copies agree on the row
    # keys, so keyed tables are de-duplicated on their keys; shapes on all columns.
    frames = []
    for name, df in (("routes", routes), ("trips", trips), ("stop_times", stop_times), ("stops", stops)):
        k = ROW_KEYS[name]
        frames.append(df.groupBy(*k).agg(F.count(F.lit(1)).alias("_c"))
                      .select("feed_id", (F.col("_c") - 1).alias("_rep")))
    frames.append(shapes.groupBy(*shapes.columns).agg(F.count(F.lit(1)).alias("_c"))
                  .select("feed_id", (F.col("_c") - 1).alias("_rep")))
    repeated = reduce(DataFrame.unionByName, frames).groupBy("feed_id").agg(
        F.sum("_rep").cast("bigint").alias("n_repeated"))

    d_trips = trips.dropDuplicates(ROW_KEYS["trips"]).select("feed_id", "trip_id", "route_id")
    d_calls = stop_times.dropDuplicates(ROW_KEYS["stop_times"]).select("feed_id", "trip_id", "stop_id")
    route_ids = routes.select("feed_id", "route_id").distinct()
    counts = [
        repeated,
        _per_feed(bad_vertices, "n_bad_vertices"),
        _per_feed(points.where(~F.col("has_point")), "n_stops_no_point"),
        _per_feed(d_trips.join(route_ids, ["feed_id", "route_id"], "left_anti"), "n_trips_unknown_route"),
        _per_feed(d_calls.join(d_trips.select("feed_id", "trip_id"), ["feed_id", "trip_id"], "left_anti"),
                  "n_calls_unknown_trip"),
        _per_feed(d_calls.join(stops.select("feed_id", "stop_id"), ["feed_id", "stop_id"], "left_anti"),
                  "n_calls_unknown_stop"),
        _per_feed(route_ids.join(layer.select("feed_id", "route_id"), ["feed_id", "route_id"], "left_anti"),
                  "n_routes_unmapped"),
        _per_feed(layer.select("feed_id", "route_id")
                  .join(typed_routes.select("feed_id", "route_id"), ["feed_id", "route_id"], "left_anti"),
                  "n_routes_unknown_mode"),
    ]
    feeds = reduce(DataFrame.union, [t.select("feed_id") for t in (routes, trips, stop_times, stops, shapes)]
                   ).distinct()
    out = feeds
    for c in counts:
        out = out.join(c, "feed_id", "left")
    names = ["n_repeated", "n_bad_vertices", "n_stops_no_point", "n_trips_unknown_route",
             "n_calls_unknown_trip", "n_calls_unknown_stop", "n_routes_unmapped", "n_routes_unknown_mode"]
    return out.select("feed_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])
