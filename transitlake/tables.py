"""The feed tables and how they are loaded.

A feed is one received archive of schedule tables. All feeds share one
DataFrame per table; every row carries the ``feed_id`` of its feed. Apart
from ``feed_id`` every column is text, exactly as written in the file, and
absent optional columns are NULL.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of each feed table, in the usual schedule-feed layout.
FEED_COLUMNS: dict[str, list[str]] = {
    "agency": ["agency_id", "agency_name", "agency_url", "agency_timezone", "agency_lang",
               "agency_phone", "agency_fare_url"],
    "routes": ["route_id", "agency_id", "route_short_name", "route_long_name", "route_desc",
               "route_type", "route_url", "route_color", "route_text_color"],
    "trips": ["trip_id", "route_id", "service_id", "trip_headsign", "direction_id", "block_id",
              "shape_id", "wheelchair_accessible"],
    "stop_times": ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence",
                   "stop_headsign", "pickup_type", "drop_off_type", "shape_dist_traveled",
                   "timepoint"],
    "stops": ["stop_id", "stop_code", "stop_name", "stop_desc", "stop_lat", "stop_lon", "zone_id",
              "location_type", "parent_station", "wheelchair_boarding"],
    "shapes": ["shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence",
               "shape_dist_traveled"],
    "calendar": ["service_id", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday",
                 "sunday", "start_date", "end_date"],
    "calendar_dates": ["service_id", "date", "exception_type"],
    "fare_attributes": ["fare_id", "price", "currency_type", "payment_method", "transfers",
                        "transfer_duration"],
    "fare_rules": ["fare_id", "route_id", "origin_id", "destination_id", "contains_id"],
}

FEED_TABLES: list[str] = list(FEED_COLUMNS)

# Columns whose copies are whole-row copies: two rows that agree on these
# columns agree everywhere, so de-duplicating on them is the same as
# de-duplicating on the full row while reading far fewer columns.
ROW_KEYS: dict[str, list[str]] = {
    "routes": ["feed_id", "route_id"],
    "trips": ["feed_id", "trip_id"],
    "stop_times": ["feed_id", "trip_id", "stop_sequence"],
    "stops": ["feed_id", "stop_id"],
    "calendar": ["feed_id", "service_id"],
    "fare_attributes": ["feed_id", "fare_id"],
    "agency": ["feed_id", "agency_id"],
}


def bind_columns(df: DataFrame, table: str) -> DataFrame:
    """Select a table's known columns by name, adding absent ones as NULL text.

    Unknown extra columns are kept after the known ones.
    """
    known = FEED_COLUMNS[table]
    present = set(df.columns)
    cols = [F.col("feed_id").cast("bigint").alias("feed_id")]
    for c in known:
        cols.append(F.col(c).cast("string").alias(c) if c in present
                    else F.lit(None).cast("string").alias(c))
    extra = [F.col(c) for c in df.columns if c not in known and c != "feed_id"]
    return df.select(*cols, *extra)


@dataclass
class FeedTables:
    """Lazily loaded feed tables of one storage folder.

    ``tables.routes`` and friends are plain DataFrames over
    ``<root>/<name>.parquet``; nothing is read before an action runs.
    """

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.spark.read.parquet(os.path.join(self.root, f"{name}.parquet"))
            if name in FEED_COLUMNS:
                df = bind_columns(df, name)
            self._cache[name] = df
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        return self.table(name)


def load_tables(spark: SparkSession, root: str) -> FeedTables:
    """Feed tables stored as ``<root>/<table>.parquet``."""
    return FeedTables(spark, root)


class FrameTables:
    """Feed tables held as given DataFrames, e.g. rows built in memory.

    Tables that are not given are empty, with every known column.
    """

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        self.spark = spark
        self._frames = {}
        for name, df in frames.items():
            self._frames[name] = bind_columns(df, name) if name in FEED_COLUMNS else df

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = ", ".join(["feed_id bigint"] + [f"{c} string" for c in FEED_COLUMNS[name]])
            self._frames[name] = self.spark.createDataFrame([], schema)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name == "spark":
            raise AttributeError(name)
        return self.table(name)
