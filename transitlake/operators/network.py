"""Merging a route's lines into one network and measuring it.

The lines of all shapes of a route are merged into the set of points they
cover, so track drawn by several shapes -- or by a return line over the same
coordinates -- counts once. Only exactly collinear overlaps merge.

The merge is relational:

1. every line becomes segments; each segment's ends are ordered so that the
   smaller (lon, lat) comes first, and copies per route are removed;
2. each segment is joined to the route's vertices that lie exactly on it,
   strictly between its ends. The test is exact: collinearity compares two
   decimal products. The join key is a grid cell, so a vertex only meets the
   segments passing through its cell -- not every segment of the route. Longer
   segments use larger cells, so none passes through many;
3. each segment is cut at those vertices and the resulting pieces are made
   distinct per route. Overlapping stretches now consist of identical
   pieces, so each counts once.

A route's length is the sum of the ellipsoidal lengths of its pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.geodesy import mid_latitude_m, with_geodesic_m
from transitlake.session import tasks_for

ROUTE_KEY = ["feed_id", "route_id"]
PIECE_COLS = ["lon1", "lat1", "lon2", "lat2"]

# Grid cells are counted in integers of 1e-7 degree.
SCALE = 10_000_000
# Grid cell edge for the vertex-on-segment join, in 1e-7 degree (0.005 deg,
# about 500 m): a typical segment crosses one or two cells.
CELL = 50_000
# Each level's cells are so many times as wide as the last one's. A segment
# uses the first level at which it spans no more cells than this.
WIDER = 16
# Enough levels for a segment around the globe.
LEVELS = 5
# Units by which a segment's path is widened, so that rounding loses no cell.
MARGIN = 2
# Coordinates with up to 14 decimals: products of their differences fit 38 digits.
EXACT = "decimal(17,14)"
# More than rounding can add to a product of two coordinate differences.
ROUNDING = 1e-9


def _cell_width(level: str) -> Column:
    """Edge of a level's grid cells in 1e-7 degree."""
    return F.element_at(F.array(*[F.lit(CELL * WIDER ** k) for k in range(LEVELS)]), F.col(level) + 1)


def _scaled(c: Column) -> Column:
    return F.round(c * SCALE).cast("bigint")


def distinct_segments(route_segments: DataFrame, group_key: list[str] = ROUTE_KEY) -> DataFrame:
    """Distinct segments of each group with the smaller (lon, lat) end first.

    Zero-length segments stay: their vertex still cuts other segments.
    """
    swap = F.struct("lon1", "lat1") > F.struct("lon2", "lat2")
    return route_segments.select(
        *group_key,
        F.when(swap, F.col("lon2")).otherwise(F.col("lon1")).alias("lon1"),
        F.when(swap, F.col("lat2")).otherwise(F.col("lat1")).alias("lat1"),
        F.when(swap, F.col("lon1")).otherwise(F.col("lon2")).alias("lon2"),
        F.when(swap, F.col("lat1")).otherwise(F.col("lat2")).alias("lat2"),
    ).distinct()


def _non_zero(seg: DataFrame) -> DataFrame:
    return seg.where((F.col("lon1") != F.col("lon2")) | (F.col("lat1") != F.col("lat2")))


def ordered_segments(route_segments: DataFrame, group_key: list[str] = ROUTE_KEY) -> DataFrame:
    """Distinct segments of each group with ordered ends, zero-length ones removed.

    ``route_segments`` has ``group_key`` plus lon1, lat1, lon2, lat2.
    """
    return _non_zero(distinct_segments(route_segments, group_key))


def segment_vertices(route_segments: DataFrame, group_key: list[str] = ROUTE_KEY) -> DataFrame:
    """Distinct vertices of each group's lines (both ends of every segment)."""
    ends = route_segments.select(
        *group_key,
        F.explode(F.array(F.struct(F.col("lon1").alias("lon"), F.col("lat1").alias("lat")),
                          F.struct(F.col("lon2").alias("lon"), F.col("lat2").alias("lat")))).alias("p"))
    return ends.select(*group_key, "p.lon", "p.lat").distinct()


def _segment_cells(seg: DataFrame, group_key: list[str]) -> DataFrame:
    """Every grid cell a segment passes through, one row per (segment, cell).

    Walks the segment column by column; within a column the rows run from
    the segment's lowest to highest point there, widened so that rounding can
    never lose a cell.
    """
    s = seg.select(*group_key, *PIECE_COLS,
                   _scaled(F.col("lon1")).alias("x1"), _scaled(F.col("lat1")).alias("y1"),
                   _scaled(F.col("lon2")).alias("x2"), _scaled(F.col("lat2")).alias("y2"))
    span = F.greatest(F.col("x2") - F.col("x1"), F.abs(F.col("y2") - F.col("y1")))
    level = sum((span > CELL * WIDER ** k).cast("int") for k in range(1, LEVELS))
    s = s.withColumn("level", level).withColumn("cell", _cell_width("level"))
    # x1 <= x2 because the ends are ordered by lon first.
    s = s.select("*", F.explode(F.sequence(F.floor((F.col("x1") - MARGIN) / F.col("cell")),
                                           F.floor((F.col("x2") + MARGIN) / F.col("cell")))).alias("cx"))
    within = lambda x: F.greatest(F.col("x1"), F.least(F.col("x2"), x))
    xa, xb = within(F.col("cx") * F.col("cell") - MARGIN), within((F.col("cx") + 1) * F.col("cell") + MARGIN)
    dx = (F.col("x2") - F.col("x1")).cast("double")
    slope = (F.col("y2") - F.col("y1")).cast("double") / dx

    def y_at(x: Column) -> Column:
        return F.col("y1") + (x - F.col("x1")) * slope

    ylo = F.when(dx == 0, F.least("y1", "y2")).otherwise(F.least(y_at(xa), y_at(xb)))
    yhi = F.when(dx == 0, F.greatest("y1", "y2")).otherwise(F.greatest(y_at(xa), y_at(xb)))
    s = s.select("*", F.floor((ylo - MARGIN) / F.col("cell")).alias("cy_lo"), F.floor((yhi + MARGIN) / F.col("cell")).alias("cy_hi"))
    return s.select(*group_key, *PIECE_COLS, "level", "cx", F.explode(F.sequence("cy_lo", "cy_hi")).alias("cy"))


def _vertex_cells(verts: DataFrame, seg_cells: DataFrame, group_key: list[str]) -> DataFrame:
    """The grid cell of each vertex, at every level that a segment of its group uses."""
    levels = seg_cells.where("level > 0").select(*group_key, "level").distinct()
    verts = verts.withColumn("level", F.lit(0)).unionByName(verts.join(levels, group_key))
    return verts.select("*", *[F.floor(_scaled(F.col(c)) / _cell_width("level")).alias(k) for c, k in (("lon", "cx"), ("lat", "cy"))])


def _on_segment() -> Column:
    """Whether (lon, lat) lies on a segment, strictly between its ends.

    The box and a rough product pass over nearly all pairs; decimals decide the rest.
    """
    def product(kind: str) -> tuple[Column, Column]:
        x, y, x1, y1, x2, y2 = (F.col(c).cast(kind) for c in ("lon", "lat", *PIECE_COLS))
        return (x - x1) * (y2 - y1), (y - y1) * (x2 - x1)

    rough, exact = product("double"), product(EXACT)
    return (F.col("lon").between(F.col("lon1"), F.col("lon2"))
            & F.col("lat").between(F.least("lat1", "lat2"), F.greatest("lat1", "lat2"))
            & (F.abs(rough[0] - rough[1]) < ROUNDING) & (exact[0] == exact[1])
            & ~((F.col("lon") == F.col("lon1")) & (F.col("lat") == F.col("lat1")))
            & ~((F.col("lon") == F.col("lon2")) & (F.col("lat") == F.col("lat2"))))


def route_line_union(route_segments: DataFrame, group_key: list[str] = ROUTE_KEY) -> DataFrame:
    """Elementary pieces of each group's merged network, each piece once.

    ``route_segments``: ``group_key`` plus lon1, lat1, lon2, lat2 for every
    consecutive vertex pair of every line (zero-length pairs included; their
    vertex still cuts other segments). Returns ``group_key`` plus the ordered
    piece ends lon1, lat1, lon2, lat2.
    """
    return line_union(distinct_segments(route_segments, group_key), group_key)


def line_union(all_seg: DataFrame, group_key: list[str] = ROUTE_KEY) -> DataFrame:
    """:func:`route_line_union` over the output of :func:`distinct_segments`.

    The segments are counted and then read three times (the cells they cross, their
    own ends and their vertices), so a caller with a large input passes them stored.
    """
    tasks = tasks_for(all_seg)
    pieces = _cut(all_seg, group_key, tasks).select(*group_key, *[F.col(f"piece_{c}").alias(c) for c in PIECE_COLS])
    return pieces.repartition(tasks, *pieces.columns).distinct()


def cut_segments(all_seg: DataFrame, group_key: list[str] = ROUTE_KEY) -> DataFrame:
    """Each segment with the pieces it is cut into: ``group_key``, its ends, and piece_lon1 to piece_lat2."""
    return _cut(all_seg, group_key, tasks_for(all_seg))


def _cut(all_seg: DataFrame, group_key: list[str], tasks: int) -> DataFrame:
    """:func:`cut_segments` in so many tasks, so that the share of one doesn't grow with the network."""
    seg = _non_zero(all_seg)
    cells = _segment_cells(seg, group_key)
    verts = _vertex_cells(segment_vertices(all_seg, group_key), cells, group_key)
    place = [*group_key, "level", "cx", "cy"]
    cuts = (cells.repartition(tasks, *place).join(verts, place, "inner")
            .where(_on_segment())
            .select(*group_key, *PIECE_COLS, F.col("lon").alias("plon"), F.col("lat").alias("plat")))
    ends = seg.select(*group_key, *PIECE_COLS,
                      F.explode(F.array(F.struct(F.col("lon1").alias("plon"), F.col("lat1").alias("plat")),
                                        F.struct(F.col("lon2").alias("plon"), F.col("lat2").alias("plat"))))
                      .alias("p")).select(*group_key, *PIECE_COLS, "p.plon", "p.plat")
    points = ends.unionByName(cuts).repartition(tasks, *group_key, *PIECE_COLS)
    # Collinear points in (lon, lat) order run along the segment from its
    # first end to its second, so consecutive points bound the pieces.
    w = Window.partitionBy(*group_key, *PIECE_COLS).orderBy("plon", "plat")
    return points.select(
        *group_key, *PIECE_COLS,
        F.col("plon").alias("piece_lon1"), F.col("plat").alias("piece_lat1"),
        F.lead("plon").over(w).alias("piece_lon2"), F.lead("plat").over(w).alias("piece_lat2"),
    ).where(F.col("piece_lon2").isNotNull())


def piece_lengths(pieces: DataFrame, group_key: list[str] = ROUTE_KEY, exact: bool = True) -> DataFrame:
    """Summed ellipsoidal length of each group's pieces: ``group_key`` + length_m.

    ``exact=False`` uses the one-expression mid-latitude distance instead of
    Vincenty's iteration.
    """
    if exact:
        measured = with_geodesic_m(pieces, "lon1", "lat1", "lon2", "lat2", "d")
    else:
        measured = pieces.select("*", mid_latitude_m(F.col("lon1"), F.col("lat1"),
                                                     F.col("lon2"), F.col("lat2")).alias("d"))
    return measured.groupBy(*group_key).agg(F.sum("d").alias("length_m"))


def route_geodesic_length(layer: DataFrame, lengths: DataFrame) -> DataFrame:
    """Merged length in metres of every mapped route; NULL without a line.

    A route whose lines all have zero length measures 0.
    """
    return layer.select(*ROUTE_KEY, "has_line").join(lengths, ROUTE_KEY, "left").select(
        *ROUTE_KEY,
        F.when(F.col("has_line"), F.coalesce(F.col("length_m"), F.lit(0.0))).alias("length_m"))


def route_length_km(lengths: DataFrame) -> DataFrame:
    """Merged length in metres and kilometres, unrounded."""
    return lengths.select(*ROUTE_KEY, "length_m", (F.col("length_m") / 1000).alias("length_km"))


def as_multilinestring(layer: DataFrame, pieces: DataFrame) -> DataFrame:
    """One multi-line geometry per mapped route covering its merged network once.

    Pieces are chained into parts: a piece continues the previous part when,
    in (lon, lat) order within the route, it starts where the previous piece
    ended. Each part is a list of two or more points; the geometry is NULL
    for a route without a line. SRID is 4326.
    """
    w = Window.partitionBy(*ROUTE_KEY).orderBy(*PIECE_COLS)
    flagged = pieces.select(
        *ROUTE_KEY, *PIECE_COLS,
        F.when((F.lag("lon2").over(w) == F.col("lon1")) & (F.lag("lat2").over(w) == F.col("lat1")),
               F.lit(0)).otherwise(F.lit(1)).alias("_new"),
        F.row_number().over(w).alias("_pos"),
    )
    w2 = Window.partitionBy(*ROUTE_KEY).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    parted = flagged.select("*", F.sum("_new").over(w2).alias("_part"))
    parts = parted.groupBy(*ROUTE_KEY, "_part").agg(
        F.array_sort(F.collect_list(F.struct("_pos", *PIECE_COLS))).alias("_p"))
    first = F.struct(F.col("_p")[0]["lon1"].alias("lon"), F.col("_p")[0]["lat1"].alias("lat"))
    rest = F.transform("_p", lambda p: F.struct(p["lon2"].alias("lon"), p["lat2"].alias("lat")))
    parts = parts.select(*ROUTE_KEY, "_part", F.concat(F.array(first), rest).alias("part"))
    geoms = parts.groupBy(*ROUTE_KEY).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_part", "part"))), lambda x: x["part"])
        .alias("geometry"))
    return layer.select(*ROUTE_KEY).join(geoms, ROUTE_KEY, "left").select(
        *ROUTE_KEY, F.lit(4326).alias("srid"), "geometry")
