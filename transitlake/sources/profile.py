"""Profiles of the loaded feed tables: row counts, inferred and checked types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.values import as_date, as_double, as_int, as_long, is_missing
from transitlake.tables import FEED_TABLES

# Typed columns of the feed tables and the Spark type each one is cast to.
TYPED_COLUMNS: list[tuple[str, str, str]] = [
    ("routes", "route_type", "int"),
    ("trips", "direction_id", "int"),
    ("calendar", "monday", "int"),
    ("calendar", "tuesday", "int"),
    ("calendar", "wednesday", "int"),
    ("calendar", "thursday", "int"),
    ("calendar", "friday", "int"),
    ("calendar", "saturday", "int"),
    ("calendar", "sunday", "int"),
    ("calendar_dates", "exception_type", "int"),
    ("fare_attributes", "payment_method", "int"),
    ("fare_attributes", "transfers", "int"),
    ("fare_attributes", "transfer_duration", "int"),
    ("stop_times", "stop_sequence", "bigint"),
    ("shapes", "shape_pt_sequence", "bigint"),
    ("stops", "stop_lat", "double"),
    ("stops", "stop_lon", "double"),
    ("shapes", "shape_pt_lat", "double"),
    ("shapes", "shape_pt_lon", "double"),
    ("fare_attributes", "price", "double"),
    ("calendar", "start_date", "date"),
    ("calendar", "end_date", "date"),
    ("calendar_dates", "date", "date"),
]

PARSERS = {"int": as_int, "bigint": as_long, "double": as_double, "date": as_date}


def typed_value(column: str, spark_type: str) -> Column:
    """The column cast to its type; values that fail become NULL."""
    return PARSERS[spark_type](column).alias(column)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per feed and table: all rows and distinct rows.

    One aggregation per table: rows are grouped by all columns (map-side
    combined), then the groups are counted per feed.
    """
    frames = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        frames.append(per_row.groupBy("feed_id").agg(
            F.lit(name).alias("table_name"),
            F.sum("_c").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct")))
    return _union(frames).select("feed_id", "table_name", "n_rows", "n_distinct")


def infer_column_types(tables: dict[str, DataFrame]) -> DataFrame:
    """Per feed, table and column: 'bigint', 'double' or 'string' from the values.

    Decided per feed in one aggregation per table: a column is bigint when
    every present value is a 64-bit whole number, double when every present
    value is a finite decimal, string otherwise or when it has no value.
    """
    frames = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c != "feed_id"]
        aggs = []
        for c in cols:
            present = ~is_missing(c)
            aggs += [
                F.count_if(present).alias(f"{c}__n"),
                F.bool_and(~present | as_long(c).isNotNull()).alias(f"{c}__l"),
                F.bool_and(~present | as_double(c).isNotNull()).alias(f"{c}__d"),
            ]
        agg = df.groupBy("feed_id").agg(*aggs)
        per_col = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.when(F.col(f"{c}__n") == 0, F.lit("string"))
                     .when(F.col(f"{c}__l"), F.lit("bigint"))
                     .when(F.col(f"{c}__d"), F.lit("double"))
                     .otherwise(F.lit("string")).alias("inferred_type"))
            for c in cols]))
        frames.append(agg.select("feed_id", F.lit(name).alias("table_name"), per_col.alias("x"))
                      .select("feed_id", "table_name", "x.column_name", "x.inferred_type"))
    return _union(frames)


def typed_column_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Per feed and typed column: values written and values failing the type."""
    frames = []
    for name in FEED_TABLES:
        spec = [(c, t) for (tb, c, t) in TYPED_COLUMNS if tb == name]
        if not spec or name not in tables:
            continue
        df = tables[name]
        aggs = []
        for c, t in spec:
            present = ~is_missing(c)
            aggs += [F.count_if(present).alias(f"{c}__n"),
                     F.count_if(present & PARSERS[t](c).isNull()).alias(f"{c}__bad")]
        agg = df.groupBy("feed_id").agg(*aggs)
        per_col = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("spark_type"),
                     F.col(f"{c}__n").alias("n_values"), F.col(f"{c}__bad").alias("n_invalid"))
            for c, t in spec]))
        frames.append(agg.select("feed_id", F.lit(name).alias("table_name"), per_col.alias("x"))
                      .select("feed_id", "table_name", "x.column_name", "x.spark_type",
                              F.col("x.n_values").cast("bigint").alias("n_values"),
                              F.col("x.n_invalid").cast("bigint").alias("n_invalid")))
    return _union(frames)


def typed_table(df: DataFrame, name: str) -> DataFrame:
    """A feed table with its typed columns cast; failed values become NULL."""
    spec = {c: t for (tb, c, t) in TYPED_COLUMNS if tb == name}
    return df.select(*[typed_value(c, spec[c]) if c in spec else F.col(c) for c in df.columns])
