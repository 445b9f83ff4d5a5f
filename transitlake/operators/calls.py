"""Trips, their calls at stops and each route's representative trips.

A route direction is represented by its trip with the most calls; ties go
to the smallest ``trip_id`` in code-point order. A trip without calls counts
as one call, and if it wins it contributes one NULL stop -- the behaviour of
counting rows after an outer join, kept on purpose so the stop reports agree
with the established ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.values import as_int, as_long
from transitlake.session import tasks_for

TRIP_KEY = ["feed_id", "trip_id"]
GROUP_KEY = ["feed_id", "route_id", "direction_id"]


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Trips with copies removed and ``direction_id`` read as an int.

    Copies agree on every column, so a plain hash ``distinct`` over the
    columns used gives one row per trip without sorting.
    """
    return (trips.select("feed_id", "trip_id", "route_id", "direction_id").distinct()
            .select("feed_id", "trip_id", "route_id", as_int("direction_id").alias("direction_id")))


def distinct_calls(stop_times: DataFrame) -> DataFrame:
    """Calls with copies removed: (feed_id, trip_id, stop_id, stop_sequence text).

    Copies agree on feed_id, trip_id and stop_sequence, so only the columns
    the reports need are read and compared.
    """
    # Partitioned by trip once: the de-duplication, the per-trip counts and the
    # join to trips or representative trips all reuse this one shuffle of the
    # largest table. Copies are rare, so a map-side pre-aggregation would not
    # shrink it.
    return (stop_times.select("feed_id", "trip_id", "stop_id", "stop_sequence")
            .repartition(tasks_for(stop_times), *TRIP_KEY)
            .distinct())


def trip_calls(trips: DataFrame, calls: DataFrame) -> DataFrame:
    """Every trip paired with its calls; a trip without calls gives one NULL stop."""
    return distinct_trips(trips).join(calls.select(*TRIP_KEY, "stop_id"), TRIP_KEY, "left").select(
        "feed_id", "trip_id", "route_id", "direction_id", "stop_id")


def trip_stop_counts(trips: DataFrame, calls: DataFrame) -> DataFrame:
    """Calls per trip (``num``); a repeated stop counts each time, no call counts 1.

    Calls are counted per trip before the join, so the join is one row per
    trip on each side.
    """
    counts = calls.groupBy(*TRIP_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_trips(trips).join(counts, TRIP_KEY, "left").select(
        "feed_id", "trip_id", "route_id", "direction_id",
        F.coalesce(F.col("_n"), F.lit(1)).cast("bigint").alias("num"))


def longest_trip(counts: DataFrame) -> DataFrame:
    """The representative trip of each (feed, route, direction).

    One aggregation: the minimum of (-num, trip_id) picks the most calls and,
    among ties, the smallest trip_id. A NULL direction is a group of its own.
    """
    best = counts.groupBy(*GROUP_KEY).agg(
        F.min(F.struct((-F.col("num")).alias("k"), F.col("trip_id").alias("t"))).alias("_b"))
    return best.select(*GROUP_KEY, F.col("_b.t").alias("trip_id"), (-F.col("_b.k")).alias("num"))


def longest_trip_ties(counts: DataFrame) -> DataFrame:
    """Route directions where two or more trips share the largest call count."""
    per_count = counts.groupBy(*GROUP_KEY, "num").agg(
        F.count(F.lit(1)).alias("n"), F.min("trip_id").alias("w"))
    best = per_count.groupBy(*GROUP_KEY).agg(F.max(F.struct("num", "n", "w")).alias("_b"))
    return (best.where(F.col("_b.n") >= 2)
            .select(*GROUP_KEY, F.col("_b.num").alias("num"), F.col("_b.n").alias("n_tied"),
                    F.col("_b.w").alias("winner")))


def representative_calls(winners: DataFrame, calls: DataFrame) -> DataFrame:
    """Each representative trip expanded back into its calls.

    A winner without calls keeps one row with NULL stop and sequence.
    """
    return winners.join(calls, TRIP_KEY, "left").select(
        "feed_id", "route_id", "direction_id", "trip_id", "stop_id",
        as_long("stop_sequence").alias("stop_sequence"))


def ordered_route_stops(rep_calls: DataFrame) -> DataFrame:
    """Number the representative calls of each route for display."""
    w = Window.partitionBy("feed_id", "route_id").orderBy(
        F.col("direction_id").asc_nulls_first(), F.col("stop_sequence").asc_nulls_first(),
        F.col("stop_id").asc_nulls_first(), F.col("trip_id").asc_nulls_first())
    return rep_calls.select(
        "feed_id", "route_id", F.row_number().over(w).cast("int").alias("position"),
        "direction_id", "trip_id", "stop_id", "stop_sequence")


def route_distinct_stops(rep_calls: DataFrame) -> DataFrame:
    """Distinct stops of each route's representative trips, over all directions."""
    return rep_calls.select("feed_id", "route_id", "stop_id").distinct()


def typed_route_stops(route_stops: DataFrame, typed_routes: DataFrame) -> DataFrame:
    """Route stops of mapped routes with a known mode, labelled with the mode name."""
    return route_stops.join(
        typed_routes.select("feed_id", "route_id", F.col("route_type_name").alias("type")),
        ["feed_id", "route_id"], "inner",
    ).select("feed_id", "route_id", "type", "stop_id")
