"""Wiring of the operators over one set of feed tables.

:class:`FeedSet` builds each intermediate DataFrame once, on first use, so a
job that needs several reports plans them over shared sub-plans (Spark then
reuses the identical shuffles). Nothing is computed until an action runs.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import calls as C
from transitlake.operators import network as N
from transitlake.operators import reports as R
from transitlake.operators import routes as RT
from transitlake.operators import shapes as S
from transitlake.operators.dims import route_type_dim
from transitlake.operators.layers import stop_points
from transitlake.session import ensure_checkpoint_dir
from transitlake.tables import FeedTables, load_tables


class FeedSet:
    """All derived tables of a set of feeds.

    ``tables`` is anything with ``routes``, ``trips``, ``stop_times``,
    ``stops``, ``shapes`` ... attributes holding DataFrames, for example
    :class:`~transitlake.tables.FeedTables`.
    """

    def __init__(self, spark: SparkSession, tables: FeedTables, modes: DataFrame | None = None):
        self.spark = spark
        self.tables = tables
        self.modes = modes if modes is not None else route_type_dim(spark)

    @classmethod
    def from_path(cls, spark: SparkSession, root: str) -> "FeedSet":
        ensure_checkpoint_dir(spark)
        return cls(spark, load_tables(spark, root))

    # --- shapes ---------------------------------------------------------
    @cached_property
    def shape_points(self) -> DataFrame:
        return S.shape_points(self.tables.shapes)

    @cached_property
    def shape_stats(self) -> DataFrame:
        return S.shape_stats(self.shape_points)

    @cached_property
    def shape_lines(self) -> DataFrame:
        return S.shape_lines(self.shape_points)

    @cached_property
    def shape_segments(self) -> DataFrame:
        return S.shape_segments(self.shape_points)

    # --- routes ---------------------------------------------------------
    @cached_property
    def route_shapes(self) -> DataFrame:
        return RT.route_shapes(self.tables.trips)

    @cached_property
    def mapped_pairs(self) -> DataFrame:
        return RT.mapped_route_shapes(self.route_shapes, self.shape_stats, self.tables.routes)

    @cached_property
    def spatial_routes(self) -> DataFrame:
        return RT.spatial_routes(self.tables.routes, self.mapped_pairs)

    @cached_property
    def routes_with_type(self) -> DataFrame:
        return RT.routes_with_type(self.spatial_routes, self.modes)

    @cached_property
    def route_shape_lines(self) -> DataFrame:
        return RT.route_shape_lines(self.route_shapes, self.shape_lines)

    @cached_property
    def known_route_lines(self) -> DataFrame:
        return RT.known_route_lines(self.route_shape_lines, self.tables.routes)

    # --- network --------------------------------------------------------
    @cached_property
    def route_segments(self) -> DataFrame:
        """Segments of every line of every mapped route.

        A shape has a segment exactly when it has two or more valid vertices,
        so the known route-shape pairs join the segments directly, without
        the per-shape vertex counts.
        """
        pairs = self.route_shapes.join(self.tables.routes.select("feed_id", "route_id"),
                                       ["feed_id", "route_id"], "left_semi")
        return pairs.join(self.shape_segments, ["feed_id", "shape_id"], "inner").select(
            "feed_id", "route_id", *N.PIECE_COLS)

    @cached_property
    def route_segment_set(self) -> DataFrame:
        """Distinct ordered segments of every mapped route, stored once.

        The merge reads them three times; storing them in the checkpoint
        folder runs the shape and trip pipeline once instead of three times.
        """
        return N.distinct_segments(self.route_segments).checkpoint(eager=True)

    @cached_property
    def route_line_union(self) -> DataFrame:
        return N.line_union(self.route_segment_set)

    @cached_property
    def route_geodesic_length(self) -> DataFrame:
        return N.route_geodesic_length(self.spatial_routes, N.piece_lengths(self.route_line_union))

    def route_geodesic_length_approx(self) -> DataFrame:
        return N.route_geodesic_length(
            self.spatial_routes, N.piece_lengths(self.route_line_union, exact=False))

    @cached_property
    def as_multilinestring(self) -> DataFrame:
        return N.as_multilinestring(self.spatial_routes, self.route_line_union)

    @cached_property
    def stop_points(self) -> DataFrame:
        return stop_points(self.tables.stops)

    @cached_property
    def report_feeds(self) -> DataFrame:
        """Feeds that get report files: every feed present in the report inputs."""
        t = self.tables
        ids = [df.select("feed_id") for df in (t.routes, t.trips, t.stop_times, t.shapes)]
        return reduce(DataFrame.union, ids).distinct()

    # --- calls ----------------------------------------------------------
    @cached_property
    def calls(self) -> DataFrame:
        return C.distinct_calls(self.tables.stop_times)

    @cached_property
    def trip_stop_counts(self) -> DataFrame:
        return C.trip_stop_counts(self.tables.trips, self.calls)

    @cached_property
    def longest_trip(self) -> DataFrame:
        return C.longest_trip(self.trip_stop_counts)

    @cached_property
    def representative_calls(self) -> DataFrame:
        return C.representative_calls(self.longest_trip, self.calls)

    @cached_property
    def route_distinct_stops(self) -> DataFrame:
        return C.route_distinct_stops(self.representative_calls)

    @cached_property
    def typed_route_stops(self) -> DataFrame:
        return C.typed_route_stops(self.route_distinct_stops, self.routes_with_type)

    # --- reports --------------------------------------------------------
    @cached_property
    def routes_by_type(self) -> DataFrame:
        return R.routes_by_type(self.routes_with_type)

    @cached_property
    def network_km_by_type(self) -> DataFrame:
        return R.network_km_by_type(self.routes_with_type, self.route_geodesic_length)

    @cached_property
    def stops_by_route(self) -> DataFrame:
        return R.stops_by_route(self.typed_route_stops)

    @cached_property
    def stops_by_type(self) -> DataFrame:
        return R.stops_by_type(self.stops_by_route)

    @cached_property
    def route_stops_with_length(self) -> DataFrame:
        return R.route_stops_with_length(self.stops_by_route, self.route_geodesic_length)

    @cached_property
    def stop_spacing(self) -> DataFrame:
        return R.stop_spacing(self.route_stops_with_length)

    def materialize(self, *names: str) -> "FeedSet":
        """Compute the named intermediates once and keep them in the shared
        checkpoint folder, cutting their lineage.

        Jobs that write several outputs from the same intermediates call this
        first, so each output reads a small stored table instead of planning
        and recomputing the whole pipeline again. Checkpoint files live in
        ``spark.checkpoint.dir`` and survive the loss of executors.
        """
        for name in names:
            self.__dict__[name] = getattr(self, name).checkpoint(eager=True)
        return self

    def reports(self) -> dict[str, DataFrame]:
        """The five reports by table name, in the order of the combined document."""
        return {
            "z_Transit_system_in_km": self.network_km_by_type,
            "z_RoutesNumber_by_types": self.routes_by_type,
            "z_StopsNumber_by_Type": self.stops_by_type,
            "z_StopsNumber_by_Route": self.stops_by_route,
            "z_Stops_by_route_length": self.stop_spacing,
        }
