"""Many publishers' feeds as one clean schedule feed.

Feeds refer to rows by ids that are unique within a feed only, and some references lead
nowhere. Here each row is judged by what it refers to, and ids get their publisher's mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.values import as_double, as_long, is_blank_id, valid_lat, valid_lon
from transitlake.session import stored
from transitlake.tables import FEED_TABLES

#: Columns that name a row, group or zone of the same feed.
ID_COLUMNS = ("agency_id", "route_id", "trip_id", "service_id", "shape_id", "stop_id", "parent_station", "zone_id", "block_id",
              "fare_id", "origin_id", "destination_id", "contains_id")


def _referring(rows: DataFrame, column: str, target: DataFrame, target_column: str | None = None) -> DataFrame:
    """``rows`` with a boolean ``_<column>``: whether ``target`` has the row that the column names. Blank ids name none."""
    id_ = target_column or column
    known = target.where(~is_blank_id(id_)).select("feed_id", F.col(id_).alias(column)).distinct().withColumn(f"_{column}", F.lit(True))
    return rows.join(known, ["feed_id", column], "left").withColumn(f"_{column}", F.coalesce(f"_{column}", F.lit(False)))


def _judged(rows: DataFrame, columns: list[str], reason: Column | None = None, emptied: Column | None = None) -> DataFrame:
    return rows.select(*columns, (F.lit(None) if reason is None else reason).cast("string").alias("reason"),
                       (F.lit(False) if emptied is None else emptied).alias("emptied"))


def _cleared(rows: DataFrame, column: str) -> tuple[DataFrame, Column]:
    """``rows`` with an unknown reference emptied, and whether that happened to a row."""
    lost = ~F.col(f"_{column}") & ~is_blank_id(column)
    return rows.withColumn("_lost", lost).withColumn(column, F.when(~F.col("_lost"), F.col(column))), F.col("_lost")


def judged_rows(tables) -> dict[str, DataFrame]:
    """Each table's distinct rows with ``reason``, the column for which a row can't stay (else NULL), and ``emptied``.

    Rows go that need a row the feed lacks: trips without their route or service, calls
    without their trip or stop, fare rules without their fare or route; so do shape rows that
    are no vertex. Other references that lead nowhere are emptied, and the row is marked so.
    Every agency has an id, and the routes of a feed with one agency belong to it.
    """
    rows = {name: tables.table(name).distinct() for name in FEED_TABLES}
    columns = {name: df.columns for name, df in rows.items()}
    out = {name: _judged(rows[name], columns[name]) for name in ("calendar", "calendar_dates", "fare_attributes")}

    made_up = F.concat(F.lit("agency-"), F.hex(F.xxhash64(*[c for c in columns["agency"] if c != "feed_id"])))
    agency = rows["agency"].withColumn("_id", F.when(is_blank_id("agency_id"), made_up).otherwise(F.col("agency_id")))
    out["agency"] = _judged(agency.withColumn("agency_id", F.col("_id")), columns["agency"])
    only = agency.groupBy("feed_id").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_only")).where("_n = 1").drop("_n")
    routes, lost = _cleared(_referring(rows["routes"], "agency_id", rows["agency"]).join(only, "feed_id", "left"), "agency_id")
    out["routes"] = _judged(routes.withColumn("agency_id", F.coalesce("_only", "agency_id")), columns["routes"],
                            emptied=lost & F.col("_only").isNull())

    vertex = valid_lon(as_double("shape_pt_lon")) & valid_lat(as_double("shape_pt_lat"))
    out["shapes"] = _judged(rows["shapes"], columns["shapes"], F.when(as_long("shape_pt_sequence").isNull(), "shape_pt_sequence")
                            .when(~F.coalesce(vertex, F.lit(False)), "coordinates"))
    stops, lost = _cleared(_referring(rows["stops"], "parent_station", rows["stops"], "stop_id"), "parent_station")
    out["stops"] = _judged(stops, columns["stops"], emptied=lost)

    services = rows["calendar"].select("feed_id", "service_id").unionByName(rows["calendar_dates"].select("feed_id", "service_id"))
    trips = _referring(_referring(rows["trips"], "route_id", rows["routes"]), "service_id", services)
    trips, lost = _cleared(_referring(trips, "shape_id", out["shapes"].where("reason IS NULL")), "shape_id")
    out["trips"] = stored(_judged(trips, columns["trips"], F.when(~F.col("_route_id"), "route_id").when(~F.col("_service_id"), "service_id"), lost))
    calls = _referring(_referring(rows["stop_times"], "trip_id", out["trips"].where("reason IS NULL")), "stop_id", rows["stops"])
    out["stop_times"] = _judged(calls, columns["stop_times"], F.when(~F.col("_trip_id"), "trip_id").when(~F.col("_stop_id"), "stop_id"))
    rules = _referring(_referring(rows["fare_rules"], "fare_id", rows["fare_attributes"]), "route_id", rows["routes"])
    out["fare_rules"] = _judged(rules, columns["fare_rules"], F.when(~F.col("_fare_id"), "fare_id")
                                .when(~F.col("_route_id") & ~is_blank_id("route_id"), "route_id"))
    return out


def with_publisher(rows: DataFrame) -> DataFrame:
    """``rows`` with every id as ``publisher:id``, where the publisher is ``source_id``; blank ids stay blank.

    Colons in a publisher's name are escaped, so no two publishers' ids are ever equal.
    """
    name = F.replace(F.replace(F.col("source_id"), F.lit("%"), F.lit("%25")), F.lit(":"), F.lit("%3A"))
    mark = F.concat(F.coalesce(name, F.lit("%")), F.lit(":"))
    return rows.withColumns({c: F.when(~is_blank_id(c), F.concat(mark, F.col(c))) for c in ID_COLUMNS if c in rows.columns})
