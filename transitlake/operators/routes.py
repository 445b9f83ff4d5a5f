"""Routes, the shapes their trips draw, and the routes layer.

A route is *mapped* when the routes table of its feed has it and at least
one trip of the same feed names it together with a shape that has a valid
vertex. Only mapped routes enter the routes layer, the lengths and the
reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.values import as_int, as_long, is_blank_id

ROUTE_KEY = ["feed_id", "route_id"]


def distinct_routes(routes: DataFrame) -> DataFrame:
    """Routes with exact copies removed: one row per (feed_id, route_id).

    Rows sharing feed_id and route_id are whole-row copies, so a hash
    ``distinct`` (no sort) over the columns a caller keeps is enough.
    """
    return routes.distinct()


def route_shapes(trips: DataFrame) -> DataFrame:
    """Distinct (feed_id, route_id, shape_id) pairs used by trips.

    Trip frequency carries no weight; trips without a shape give nothing.
    """
    return (trips.where(~is_blank_id("shape_id"))
            .select("feed_id", "route_id", "shape_id")
            .distinct())


def route_shape_lines(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Each shape's line for every route whose trips use it.

    ``lines`` is :func:`~transitlake.operators.shapes.shape_lines`; shapes
    no trip names, and trips naming shapes without a valid vertex, drop.
    """
    return pairs.join(lines, ["feed_id", "shape_id"], "inner").select(
        "feed_id", "route_id", "shape_id", "n_points", "line")


def known_route_lines(route_lines: DataFrame, routes: DataFrame) -> DataFrame:
    """Route lines whose route exists in the routes table of the same feed."""
    return route_lines.join(routes.select(*ROUTE_KEY), ROUTE_KEY, "left_semi")


def mapped_route_shapes(pairs: DataFrame, stats: DataFrame, routes: DataFrame) -> DataFrame:
    """Route-shape pairs of known routes whose shape exists, with its vertex count."""
    return (pairs.join(stats, ["feed_id", "shape_id"], "inner")
            .join(routes.select(*ROUTE_KEY), ROUTE_KEY, "left_semi"))


def spatial_routes(routes: DataFrame, mapped_pairs: DataFrame) -> DataFrame:
    """The routes layer rows: one per mapped route.

    ``n_shapes`` counts the distinct existing shapes of the route's trips and
    ``has_line`` says whether one of them has two or more vertices.
    """
    per_route = mapped_pairs.groupBy(*ROUTE_KEY).agg(
        F.count(F.lit(1)).alias("n_shapes"),
        F.max(F.col("n_points") >= 2).alias("has_line"),
    )
    cols = ["feed_id", "route_id", "route_type", "route_short_name", "route_long_name"]
    return (distinct_routes(routes.select(*cols))
            .join(per_route, ROUTE_KEY, "inner")
            .select("feed_id", "route_id", "route_type", "route_short_name", "route_long_name",
                    "n_shapes", "has_line"))


def routes_with_type(layer: DataFrame, modes: DataFrame) -> DataFrame:
    """Mapped routes labelled with their mode; unknown mode codes drop out.

    The trimmed ``route_type`` must be a whole number found in ``modes``
    (the eight basic modes unless the caller passes a larger table).
    """
    typed = layer.select("feed_id", "route_id", as_long("route_type").alias("_code"))
    dim = modes.select(F.col("route_type").cast("bigint").alias("_code"),
                       "route_type_name", "route_type_desc")
    return typed.join(F.broadcast(dim), "_code", "inner").select(
        "feed_id", "route_id", F.col("_code").cast("int").alias("route_type"),
        "route_type_name", "route_type_desc")


def basic_mode_code(route_type_col: str = "route_type"):
    """The trimmed code as an int when it is a basic mode 0..7, else NULL."""
    code = as_int(route_type_col)
    return F.when(code.between(0, 7), code)
