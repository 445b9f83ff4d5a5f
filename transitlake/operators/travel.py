"""Earliest arrival at every stop that can be reached from one stop.

The search goes on in rounds. In each round riders set out from the stops whose arrival
has just become earlier: they walk to near stops, or board the trips that they can catch
and leave them anywhere behind. When a round brings nothing earlier, the search is over.
All feeds are searched together. The calls are dealt out by stop and by trip once, before
the first round, so a round only moves its arrivals and boardings.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.values import as_long, stripped
from transitlake.operators.service import seconds_of_day
from transitlake.session import stored, tasks_for

STOP_KEY = ["feed_id", "stop_id"]
TRIP_KEY = ["feed_id", "trip_id"]
DEPARTURE_S = 8 * 3600


def timed_calls(running: DataFrame, stop_times: DataFrame) -> DataFrame:
    """(feed_id, trip_id, stop_id, place, board_s, leave_s) of the running trips' calls.

    ``board_s`` and ``leave_s`` are when riders can get on and off, NULL if they can't or no time is known.
    """
    allowed = lambda rule, time: F.when(~F.coalesce(stripped(rule) == "1", F.lit(False)), seconds_of_day(time))
    calls = stop_times.select(*TRIP_KEY, "stop_id", as_long("stop_sequence").alias("place"), allowed("pickup_type", "departure_time").alias("board_s"),
                              allowed("drop_off_type", "arrival_time").alias("leave_s")).repartition(tasks_for(stop_times), *TRIP_KEY).distinct()
    return calls.join(running.select(*TRIP_KEY), TRIP_KEY, "left_semi")


def busiest_stops(calls: DataFrame) -> DataFrame:
    """(feed_id, stop_id) of each feed's stop with the most calls, the smallest id of several."""
    counts = calls.where("stop_id IS NOT NULL").groupBy(*STOP_KEY).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("feed_id").agg(F.min(F.struct(-F.col("n"), "stop_id"))["stop_id"].alias("stop_id"))


def _rides(by_stop: DataFrame, by_trip: DataFrame, fresh: DataFrame) -> DataFrame:
    """Arrivals by the trips that can be caught at the fresh stops.

    A call is reached if it is not before the earliest boarding ahead of it. Boardings that
    are no earlier than one ahead of them change nothing and are dropped, so a trip usually
    has a single one and its calls aren't paired.
    """
    boarded = by_stop.join(fresh, STOP_KEY).where("board_s >= arrival_s").select(*TRIP_KEY, "place", "board_s")
    ahead = Window.partitionBy(*TRIP_KEY).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    first = boarded.withColumn("before", F.min("board_s").over(ahead)).where("before IS NULL OR place IS NULL OR board_s < before")
    boardings = first.groupBy(*TRIP_KEY).agg(F.collect_list(F.struct("place", "board_s")).alias("boardings"))
    since = F.array_min(F.transform(F.filter("boardings", lambda b: b["place"].isNull() | (b["place"] < F.col("place"))), lambda b: b["board_s"]))
    return by_trip.join(boardings, TRIP_KEY).where(F.col("leave_s") >= since).groupBy(*STOP_KEY).agg(F.min("leave_s").alias("arrival_s"))


def earliest_arrivals(calls: DataFrame, start: DataFrame, walks: DataFrame, walk_s: int) -> DataFrame:
    """(feed_id, stop_id, arrival_s) of all stops that can be reached.

    ``start`` has feed_id, stop_id and arrival_s, ``walks`` the pairs from_stop_id and
    to_stop_id, in both directions, that are ``walk_s`` seconds apart on foot. Every round
    reads ``calls``, so they should be kept, dealt out by trip as :func:`timed_calls` does.
    """
    tasks = tasks_for(calls)
    by_stop = calls.where("board_s IS NOT NULL").drop("leave_s").repartition(tasks, *STOP_KEY).persist(StorageLevel.DISK_ONLY)
    by_trip = calls.where("leave_s IS NOT NULL AND stop_id IS NOT NULL").drop("board_s")
    walks = walks.select("feed_id", "from_stop_id", "to_stop_id").repartition(tasks, "feed_id", "from_stop_id").persist(StorageLevel.DISK_ONLY)
    known = stored(start.select(*STOP_KEY, F.col("arrival_s").cast("bigint"), F.lit(True).alias("fresh")))
    while not known.where("fresh").isEmpty():
        fresh = known.where("fresh").drop("fresh")
        walked = (fresh.withColumnRenamed("stop_id", "from_stop_id").join(walks, ["feed_id", "from_stop_id"])
                  .select("feed_id", F.col("to_stop_id").alias("stop_id"), (F.col("arrival_s") + walk_s).alias("arrival_s")))
        found = _rides(by_stop, by_trip, fresh).unionByName(walked).withColumn("before", F.lit(None).cast("bigint"))
        merged = (known.select(*STOP_KEY, "arrival_s", F.col("arrival_s").alias("before")).unionByName(found)
                  .groupBy(*STOP_KEY).agg(F.min("arrival_s").alias("arrival_s"), F.min("before").alias("before")))
        known = stored(merged.select(*STOP_KEY, "arrival_s", F.coalesce(F.col("arrival_s") < F.col("before"), F.lit(True)).alias("fresh")))
    for dealt in (by_stop, walks):
        dealt.unpersist()
    return known.drop("fresh")


def arrival_features(arrivals: DataFrame, points: DataFrame) -> DataFrame:
    """(feed_id, stop_id, feature): a GeoJSON point for each reached stop, with its arrival and travel time."""
    start = arrivals.groupBy("feed_id").agg(F.min("arrival_s").alias("start_s"))
    places = points.select(*STOP_KEY, "stop_name", F.when(F.col("has_point"), F.struct(F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates"))).alias("geometry")).distinct()
    told = F.struct("stop_id", "stop_name", "arrival_s", (F.col("arrival_s") - F.col("start_s")).alias("travel_s"))
    feature = F.struct(F.lit("Feature").alias("type"), "geometry", told.alias("properties"))
    return arrivals.join(start, "feed_id").join(places, STOP_KEY, "left").select(*STOP_KEY, F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))
