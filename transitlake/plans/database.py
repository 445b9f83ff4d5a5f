"""All accepted feeds as tables for SQL users: feed tables, map layers, reports and modes."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators.dims import route_type_dim
from transitlake.operators.layers import SRID, point_columns
from transitlake.operators.routes import ROUTE_KEY, distinct_routes
from transitlake.plans.feedset import FeedSet
from transitlake.plans.jobs import restrict
from transitlake.plans.store import create_view, read_feeds, write_feeds
from transitlake.session import stored
from transitlake.sources.manifest import require_tables
from transitlake.tables import FEED_TABLES


def database_tables(fs: FeedSet) -> dict[str, DataFrame]:
    """Every table by name. Stops and mapped routes have all their columns and a geometry, whose ``srid`` is 4326."""
    lon, lat, has_point = point_columns()
    point = F.when(has_point, F.struct(F.lit(SRID).alias("srid"), lon.alias("lon"), lat.alias("lat")))
    lines = fs.as_multilinestring.select(*ROUTE_KEY, F.when(F.col("geometry").isNotNull(), F.struct("srid", F.col("geometry").alias("lines"))).alias("geometry"))
    tables = {name: fs.tables.table(name).distinct() for name in FEED_TABLES}
    tables["stops"] = tables["stops"].withColumn("geometry", point)
    tables["routes"] = distinct_routes(fs.tables.routes).join(lines, ROUTE_KEY)
    return tables | fs.reports()


def _filled(df: DataFrame, column: str) -> Column:
    value = F.col(column)
    return value.isNotNull() & (value != "") if dict(df.dtypes)[column] == "string" else value.isNotNull()


def table_columns(df: DataFrame, name: str) -> DataFrame:
    """(feed_id, table_name, column_name, n_rows, n_filled): how many of a feed's values are neither NULL nor empty."""
    columns = [c for c in df.columns if c != "feed_id"]
    counts = df.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_rows"), F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.count_if(F.coalesce(_filled(df, c), F.lit(False))).alias("n_filled")) for c in columns]).alias("c"))
    return counts.select("feed_id", F.lit(name).alias("table_name"), "n_rows", F.inline("c")).select("feed_id", "table_name", "column_name", "n_rows", "n_filled")


def spatial_database(spark: SparkSession, feeds: DataFrame, tables, out: str, database: str = "transit") -> DataFrame:
    """Store everything about the accepted feeds under ``out`` and list what is stored of them.

    ``database`` gets a view of each table, and ``route_type`` with the transport modes.
    A feed that is stored again, or refused now, loses all its earlier rows, also in
    tables where it has none any more; other feeds stay as they are.
    """
    status = stored(require_tables(feeds))
    accepted = status.where("accepted").select("feed_id")
    fs = FeedSet(spark, restrict(tables, accepted)).materialize("spatial_routes", "route_line_union", "route_geodesic_length", "as_multilinestring",
                                                                "routes_with_type", "stops_by_route")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    found = []
    for name, df in database_tables(fs).items():
        path = os.path.join(out, "database", name)
        write_feeds(df, path, status)
        create_view(spark, f"{database}.{name}", path, df.dtypes)
        rows = read_feeds(spark, path, ", ".join(f"`{c}` {kind}" for c, kind in df.dtypes))
        found.append(table_columns(rows.join(accepted, "feed_id", "left_semi"), name))
    modes = os.path.join(out, "database", "route_type")
    route_type_dim(spark).coalesce(1).write.mode("overwrite").parquet(modes)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.route_type AS SELECT * FROM parquet.`{modes}`")
    return reduce(DataFrame.unionByName, found)
