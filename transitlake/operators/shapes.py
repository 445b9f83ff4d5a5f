"""Shape vertices, shape lines and per-shape segments.

A shape is the drawn line of a route variant, one row per vertex. Vertices
are parsed and validated, repeated rows are dropped, and a shape's vertices
are ordered by their numeric sequence (ties broken by the coordinates, so the
result does not depend on input order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.geodesy import with_geodesic_m
from transitlake.functions.values import as_double, as_long, valid_lat, valid_lon

SHAPE_KEY = ["feed_id", "shape_id"]
POINT_TYPE = "struct<lon:double,lat:double>"
DRAWING_ORDER = ["feed_id", "shape_id", "seq", "lon", "lat"]
#: Sequence numbers in one slice of a shape.
SLICE = 4096


def _parsed(shapes: DataFrame) -> DataFrame:
    return shapes.select(
        "feed_id", "shape_id", "shape_pt_sequence", "shape_pt_lat", "shape_pt_lon",
        as_long("shape_pt_sequence").alias("seq"),
        as_double("shape_pt_lon").alias("lon"),
        as_double("shape_pt_lat").alias("lat"),
    )


def _is_valid_vertex(df: DataFrame):
    # Comparisons with NULL are not true, so the range checks also reject
    # unparsable coordinates; each parsed value is referenced once.
    return F.col("seq").isNotNull() & valid_lon(F.col("lon")) & valid_lat(F.col("lat"))


def shape_points(shapes: DataFrame) -> DataFrame:
    """Distinct valid vertices: (feed_id, shape_id, seq, lon, lat).

    A row is kept when its trimmed sequence is a whole number and both trimmed
    coordinates are finite numbers within the WGS84 range. Exact repeats
    collapse to one row; two vertices sharing a sequence number both stay.
    """
    p = _parsed(shapes)
    # De-duplicated on the whole vertex, not per shape, so one shape with
    # very many vertices is still spread over many tasks.
    return (p.where(_is_valid_vertex(p))
            .select("feed_id", "shape_id", "seq", "lon", "lat")
            .distinct())


def bad_shape_vertices(shapes: DataFrame) -> DataFrame:
    """Distinct raw shape rows that cannot become vertices, with the reason.

    ``reason`` is ``'sequence'`` when the sequence is not a whole number,
    otherwise ``'coordinate'``. Together with :func:`shape_points` every
    distinct input row is accounted for once.
    """
    p = _parsed(shapes)
    return (p.where(~F.coalesce(_is_valid_vertex(p), F.lit(False)))
            .select("feed_id", "shape_id", "shape_pt_sequence", "shape_pt_lat", "shape_pt_lon",
                    F.when(F.col("seq").isNull(), F.lit("sequence"))
                    .otherwise(F.lit("coordinate")).alias("reason"))
            .distinct())


def _sliced(points: DataFrame) -> tuple[DataFrame, Window]:
    """The vertices with a slice number, and the drawing order inside a slice.

    A slice is a stretch of sequence numbers, so a shape with very many vertices is
    numbered and paired in many tasks.
    """
    df = points.select(*DRAWING_ORDER, F.floor(F.col("seq") / SLICE).alias("slice"))
    return df, Window.partitionBy(*SHAPE_KEY, "slice").orderBy("seq", "lon", "lat")


def ordered_shape_points(points: DataFrame) -> DataFrame:
    """Number each shape's vertices 1, 2, 3... by sequence, then lon, then lat."""
    df, order = _sliced(points)
    earlier = Window.partitionBy(*SHAPE_KEY).orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = df.groupBy(*SHAPE_KEY, "slice").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("feed_id").alias("_feed"), F.col("shape_id").alias("_shape"), F.col("slice").alias("_slice"),
        (F.sum("n").over(earlier) - F.col("n")).alias("_before"))
    same = (F.col("feed_id") == F.col("_feed")) & F.col("shape_id").eqNullSafe(F.col("_shape")) & (F.col("slice") == F.col("_slice"))
    return df.withColumn("_place", F.row_number().over(order)).join(before, same).select(
        "feed_id", "shape_id", (F.col("_place") + F.col("_before")).cast("int").alias("position"), "seq", "lon", "lat")


def shape_lines(points: DataFrame) -> DataFrame:
    """One line per shape: its vertices as (lon, lat) in drawing order.

    ``line`` is NULL for a shape with a single vertex; ``n_points`` counts the
    distinct valid vertices either way. The vertices are sorted inside the
    array, after the shuffle, so input order never matters.
    """
    grouped = points.groupBy(*SHAPE_KEY).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.array_sort(F.collect_list(F.struct("seq", "lon", "lat"))).alias("_v"),
    )
    line = F.transform("_v", lambda v: F.struct(v["lon"].alias("lon"), v["lat"].alias("lat")))
    return grouped.select(
        "feed_id", "shape_id", "n_points",
        F.when(F.col("n_points") >= 2, line).alias("line"),
    )


def shape_segments(points: DataFrame) -> DataFrame:
    """Consecutive vertex pairs of every shape, one row per segment.

    Columns: feed_id, shape_id, lon1, lat1, lon2, lat2. Pairs inside a slice come from a
    window; a pair across slices joins one slice's last vertex to the next one's first.
    """
    df, order = _sliced(points)
    pair = ["feed_id", "shape_id", F.col("a.lon").alias("lon1"), F.col("a.lat").alias("lat1"),
            F.col("b.lon").alias("lon2"), F.col("b.lat").alias("lat2")]
    vertex = F.struct("seq", "lon", "lat")
    inside = df.select("feed_id", "shape_id", vertex.alias("a"), F.lead(vertex).over(order).alias("b"))
    ends = df.groupBy(*SHAPE_KEY, "slice").agg(F.min(vertex).alias("first"), F.max(vertex).alias("a"))
    across = ends.select("feed_id", "shape_id", "a", F.lead("first").over(Window.partitionBy(*SHAPE_KEY).orderBy("slice")).alias("b"))
    return inside.unionByName(across).where("b IS NOT NULL").select(*pair)


def shape_lengths(points: DataFrame) -> DataFrame:
    """Ellipsoidal length of each shape's own line, before any merging.

    One row per shape with a valid vertex; a line that doubles back counts
    both ways, and a one-vertex shape has a NULL length.
    """
    measured = with_geodesic_m(shape_segments(points), "lon1", "lat1", "lon2", "lat2", "d").select(*SHAPE_KEY, "d")
    shapes = points.select(*SHAPE_KEY).distinct().withColumn("d", F.lit(None).cast("double"))
    return measured.unionByName(shapes).groupBy(*SHAPE_KEY).agg(F.sum("d").alias("length_m"))


def shape_stats(points: DataFrame) -> DataFrame:
    """Per shape: the number of valid vertices (a shape 'exists' with one)."""
    return points.groupBy(*SHAPE_KEY).agg(F.count(F.lit(1)).alias("n_points"))
