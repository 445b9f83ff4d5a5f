"""When each feed runs: the span of its service calendar.

A report run is dated by the days its feed's timetable covers. The span of a
feed starts at the earliest and ends at the latest of

* the start and end dates of each weekly pattern in ``calendar`` that runs
  on at least one weekday and whose dates are real and in order, and
* each day ``calendar_dates`` adds (exception type 1).

Removed days (exception type 2) do not shorten the span: they cut holes into
a pattern, they do not move its ends. Every feed with a row in either table
gets one row; a feed without a usable entry has NULL dates and 0 services.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.values import as_date, stripped

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def feed_calendar_span(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """feed_id, first_service_date, last_service_date, n_services.

    ``n_services`` counts the distinct service ids with a usable pattern or
    an added day. One aggregation per feed, partial on the map side.
    """
    runs = F.greatest(*[(stripped(d) == "1").cast("int") for d in WEEKDAYS]) == 1
    dated = calendar.select("feed_id", "service_id", runs.alias("_runs"),
                            as_date("start_date").alias("_d1"), as_date("end_date").alias("_d2"))
    # A NULL date makes the test NULL, and F.when treats NULL as false.
    ok = F.col("_runs") & (F.col("_d1") <= F.col("_d2"))
    weekly = dated.select("feed_id", F.when(ok, F.col("service_id")).alias("_service"),
                          F.when(ok, F.col("_d1")).alias("_first"), F.when(ok, F.col("_d2")).alias("_last"))
    added = calendar_dates.select(
        "feed_id",
        F.when(stripped("exception_type") == "1", as_date("date")).alias("_day"),
        "service_id")
    added = added.select("feed_id", F.when(F.col("_day").isNotNull(), F.col("service_id")).alias("_service"),
                         F.col("_day").alias("_first"), F.col("_day").alias("_last"))
    return (weekly.unionByName(added)
            .groupBy("feed_id")
            .agg(F.min("_first").alias("first_service_date"), F.max("_last").alias("last_service_date"),
                 F.count_distinct("_service").cast("bigint").alias("n_services")))
