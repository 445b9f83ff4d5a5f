"""When trips run: days of service, vehicle kilometres and how often a route runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.values import as_date, as_int, as_long, stripped
from transitlake.operators.calendar import WEEKDAYS

CLOCK_TIME = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$"
SERVICE_KEY = ["feed_id", "service_id"]
DIRECTION_KEY = ["feed_id", "service_date", "route_id", "direction_id"]


def service_days(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """(feed_id, service_id, service_date) for each day on which a service runs.

    Weekly patterns and added days count, unless the day is removed. Rows with a date that
    isn't real say nothing.
    """
    runs = F.array(*[stripped(day) == "1" for day in WEEKDAYS])
    weekly = (calendar.select(*SERVICE_KEY, runs.alias("runs"), as_date("start_date").alias("first"), as_date("end_date").alias("last"))
              .where("first <= last").withColumn("service_date", F.explode(F.sequence("first", "last")))
              .where(F.col("runs")[F.weekday("service_date")]).select(*SERVICE_KEY, "service_date", F.lit(False).alias("removed")))
    kind = stripped("exception_type")
    single = (calendar_dates.where(kind.isin("1", "2"))
              .select(*SERVICE_KEY, as_date("date").alias("service_date"), (kind == "2").alias("removed")).where("service_date IS NOT NULL"))
    return (weekly.unionByName(single).groupBy(*SERVICE_KEY, "service_date").agg(F.max("removed").alias("removed"))
            .where("NOT removed").drop("removed"))


def daily_service_km(trips: DataFrame, days: DataFrame, typed_routes: DataFrame, lengths: DataFrame) -> DataFrame:
    """Trips and vehicle kilometres of each feed, day and transport mode.

    Trips are summed up by service before they meet the days, so a trip isn't repeated for
    each day it runs. ``lengths`` has the length of each shape's own line.
    """
    mode = typed_routes.select("feed_id", "route_id", F.col("route_type_name").alias("type"))
    per_service = (trips.select("feed_id", "trip_id", "route_id", "service_id", "shape_id").distinct()
                   .join(mode, ["feed_id", "route_id"]).join(lengths, ["feed_id", "shape_id"], "left")
                   .groupBy(*SERVICE_KEY, "type")
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("length_m").isNull()).alias("no_line"), F.sum("length_m").alias("m")))
    return days.join(per_service, SERVICE_KEY).groupBy("feed_id", "service_date", "type").agg(
        F.sum("n").alias("n_trips"), F.sum("no_line").alias("n_no_line"), (F.sum("m") / 1000).alias("vehicle_km"))


def seconds_of_day(time: str) -> Column:
    """``HH:MM:SS`` as seconds, also past 24 hours; NULL for anything else and for hours beyond 32 bits."""
    text = stripped(time)
    part = lambda k: F.substring(F.split_part(text, F.lit(":"), F.lit(k)), 1, 2).cast("bigint")
    return F.when(text.rlike(CLOCK_TIME), F.split_part(text, F.lit(":"), F.lit(1)).try_cast("int").cast("bigint") * 3600 + part(2) * 60 + part(3))


def busiest_days(trips: DataFrame, days: DataFrame) -> DataFrame:
    """(feed_id, service_date): the day on which most of a feed's trips run, the earliest of several."""
    per_service = trips.select("feed_id", "trip_id", "service_id").distinct().groupBy(*SERVICE_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_day = days.join(per_service, SERVICE_KEY).groupBy("feed_id", "service_date").agg(F.sum("n").alias("n"))
    return per_day.groupBy("feed_id").agg(F.min(F.struct(-F.col("n"), "service_date"))["service_date"].alias("service_date"))


def route_frequency(trips: DataFrame, stop_times: DataFrame, days: DataFrame, typed_routes: DataFrame) -> DataFrame:
    """How often each route direction runs on its feed's busiest day.

    A trip starts when it leaves its first stop. headway_s is the average and longest_gap_s
    the largest time between starts, both NULL with fewer than two starts.
    """
    running = days.join(busiest_days(trips, days), ["feed_id", "service_date"])
    chosen = (trips.select("feed_id", "trip_id", "route_id", "service_id", as_int("direction_id").alias("direction_id")).distinct()
              .join(running, SERVICE_KEY).join(typed_routes.select("feed_id", "route_id"), ["feed_id", "route_id"], "left_semi"))
    late = F.lit(2**62)
    call = F.struct(as_long("stop_sequence").alias("place"), F.coalesce(seconds_of_day("departure_time"), late).alias("start"))
    starts = (stop_times.select("feed_id", "trip_id", call.alias("call")).where("call.place IS NOT NULL")
              .join(chosen.select("feed_id", "trip_id"), ["feed_id", "trip_id"], "left_semi")
              .groupBy("feed_id", "trip_id").agg(F.min("call")["start"].alias("start")).where(F.col("start") < late))
    before = F.lag("start").over(Window.partitionBy(*DIRECTION_KEY).orderBy(F.col("start").asc_nulls_last()))
    first, last, n = F.min("start"), F.max("start"), F.count("start")
    return (chosen.join(starts, ["feed_id", "trip_id"], "left").withColumn("gap", F.col("start") - before)
            .groupBy(*DIRECTION_KEY)
            .agg(F.count(F.lit(1)).alias("n_trips"), first.alias("first_start"), last.alias("last_start"),
                 F.when(n > 1, (last - first) / (n - 1)).alias("headway_s"), F.max("gap").alias("longest_gap_s"))
            .select("feed_id", "service_date", "route_id", "direction_id", "n_trips", "first_start", "last_start", "headway_s", "longest_gap_s"))


def running_trips(trips: DataFrame, days: DataFrame) -> DataFrame:
    """(feed_id, service_date, trip_id, route_id, shape_id) of the trips on each feed's busiest day."""
    running = days.join(busiest_days(trips, days), ["feed_id", "service_date"])
    return (trips.select("feed_id", "trip_id", "route_id", "service_id", "shape_id").distinct().join(running, SERVICE_KEY)
            .select("feed_id", "service_date", "trip_id", "route_id", "shape_id"))


def vehicles_in_service(running: DataFrame, stop_times: DataFrame, typed_routes: DataFrame) -> DataFrame:
    """How many trips are under way from each second at which their number changes, by feed and mode.

    A trip is under way from leaving its first stop until it arrives at its last one. Trips
    without both times, or that don't end after they start, don't count. Starts and ends are
    summed up by second before they are added along the day, so a mode has no more rows to
    add up than a day has seconds, whatever its number of trips.
    """
    mode = typed_routes.select("feed_id", "route_id", F.col("route_type_name").alias("type"))
    chosen = running.join(mode, ["feed_id", "route_id"]).select("feed_id", "service_date", "trip_id", "type")
    call = lambda time: F.struct(as_long("stop_sequence").alias("place"), F.struct(seconds_of_day(time).alias("s")).alias("at"))
    spans = (stop_times.select("feed_id", "trip_id", call("departure_time").alias("leave"), call("arrival_time").alias("reach")).where("leave.place IS NOT NULL")
             .groupBy("feed_id", "trip_id").agg(F.min("leave")["at"]["s"].alias("start"), F.max("reach")["at"]["s"].alias("end")).where("start < end"))
    events = chosen.join(spans, ["feed_id", "trip_id"]).select(
        "feed_id", "service_date", "type", F.explode(F.array(F.struct(F.col("start").alias("from_s"), F.lit(1).alias("n")),
                                                             F.struct(F.col("end").alias("from_s"), F.lit(-1).alias("n")))).alias("e"))
    changes = events.groupBy("feed_id", "service_date", "type", "e.from_s").agg(F.sum("e.n").alias("n")).where("n <> 0")
    under_way = F.sum("n").over(Window.partitionBy("feed_id", "type").orderBy("from_s"))
    return changes.select("feed_id", "service_date", "type", "from_s", under_way.alias("n_vehicles"))
