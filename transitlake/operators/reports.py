"""The five per-feed reports and roll-ups built on them.

Report names and column headers follow the established report files,
including the historical spelling ``lenghtKm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MODE_KEY = ["feed_id", "route_type_name", "route_type_desc"]

# Report table names with their titles, in the order of the combined document.
REPORTS: list[tuple[str, str]] = [
    ("z_Transit_system_in_km", "Transit system length in km"),
    ("z_RoutesNumber_by_types", "Number of routes by types"),
    ("z_StopsNumber_by_Type", "Number of stops by type"),
    ("z_StopsNumber_by_Route", "Number of stops by route"),
    ("z_Stops_by_route_length", "Average distance between stops in m"),
]

# Report columns (without feed_id) and the column each report is ordered by.
REPORT_COLUMNS: dict[str, list[str]] = {
    "z_Transit_system_in_km": ["route_type_name", "route_type_desc", "routesNumber", "lenghtKm"],
    "z_RoutesNumber_by_types": ["route_type_name", "route_type_desc", "routesNumber"],
    "z_StopsNumber_by_Type": ["type", "stopsNumber"],
    "z_StopsNumber_by_Route": ["route_id", "type", "stopsNumber"],
    "z_Stops_by_route_length": ["route_id", "type", "stopsNumber", "Length", "stopsByRouteLength"],
}
REPORT_ORDER_KEY: dict[str, str] = {
    "z_Transit_system_in_km": "route_type_desc",
    "z_RoutesNumber_by_types": "route_type_desc",
    "z_StopsNumber_by_Type": "type",
    "z_StopsNumber_by_Route": "route_id",
    "z_Stops_by_route_length": "route_id",
}


def routes_by_type(typed_routes: DataFrame) -> DataFrame:
    """Number of mapped routes per mode in each feed."""
    return typed_routes.groupBy(*MODE_KEY).agg(F.count(F.lit(1)).alias("routesNumber"))


def network_km_by_type(typed_routes: DataFrame, lengths: DataFrame) -> DataFrame:
    """Routes and summed route length in km per mode in each feed.

    Lengths add up per route, so a street shared by three routes counts three
    times; NULL lengths add nothing.
    """
    return (typed_routes.join(lengths.select("feed_id", "route_id", "length_m"),
                              ["feed_id", "route_id"], "left")
            .groupBy(*MODE_KEY)
            .agg(F.count(F.lit(1)).alias("routesNumber"),
                 (F.sum("length_m") / 1000).alias("lenghtKm")))


def stops_by_route(typed_stops: DataFrame) -> DataFrame:
    """Distinct stops on each route's representative trips (a NULL stop counts)."""
    return typed_stops.groupBy("feed_id", "route_id", "type").agg(
        F.count(F.lit(1)).alias("stopsNumber"))


def stops_by_type(per_route: DataFrame) -> DataFrame:
    """Per mode, the sum of the per-route stop counts."""
    return per_route.groupBy("feed_id", "type").agg(
        F.sum("stopsNumber").cast("bigint").alias("stopsNumber"))


def route_stops_with_length(per_route: DataFrame, lengths: DataFrame) -> DataFrame:
    """Each counted route's stop count with its length in metres."""
    return per_route.join(lengths.select("feed_id", "route_id", F.col("length_m").alias("Length")),
                          ["feed_id", "route_id"], "left").select(
        "feed_id", "route_id", "type", "stopsNumber", "Length")


def stop_spacing(with_length: DataFrame) -> DataFrame:
    """Metres per stop: Length divided by the stop count (by n, not n - 1)."""
    return with_length.select(
        "*", (F.col("Length") / F.col("stopsNumber")).alias("stopsByRouteLength"))


def ordered_report(reports: dict[str, DataFrame]) -> DataFrame:
    """Display position of every report row within its feed and report.

    Rows are ordered by the report's group key in code-point order
    (``'812'`` before ``'84'``); ties keep a deterministic order by the
    remaining columns.
    """
    frames = []
    for name, df in reports.items():
        key = REPORT_ORDER_KEY[name]
        cols = REPORT_COLUMNS[name]
        w = Window.partitionBy("feed_id").orderBy(
            F.col(key).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in cols if c != key])
        frames.append(df.select(
            "feed_id", F.lit(name).alias("report"),
            F.row_number().over(w).cast("int").alias("position"),
            F.col(key).cast("string").alias("group_key")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
