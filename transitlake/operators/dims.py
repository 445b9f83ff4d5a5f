"""The transport-mode dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eight basic GTFS route_type codes with the labels the reports print:
# (route_type, route_type_name, route_type_desc).
ROUTE_TYPES: list[tuple[int, str, str]] = [
    (0, "Tram, Streetcar, Light rail", "Any light rail or street level system within a metropolitan area"),
    (1, "Subway, Metro", "Any underground rail system within a metropolitan area"),
    (2, "Rail", "Used for intercity or long-distance travel"),
    (3, "Bus", "Used for short- and long-distance bus routes"),
    (4, "Ferry", "Used for short- and long-distance boat service"),
    (5, "Cable car", "Used for street-level cable cars where the cable runs beneath the car"),
    (6, "Gondola, Suspended cable car", "Typically used for aerial cable cars where the car is suspended from the cable"),
    (7, "Funicular", "Any rail system designed for steep inclines"),
]

MODE_SCHEMA = "route_type int, route_type_name string, route_type_desc string"


def route_type_dim(spark: SparkSession, extra: list[tuple[int, str, str]] | None = None) -> DataFrame:
    """Mode lookup table: (route_type, route_type_name, route_type_desc).

    ``extra`` adds codes such as 700 or 109 for callers that report extended
    route types. The table has a handful of rows, so joins broadcast it.
    """
    rows = list(ROUTE_TYPES) + list(extra or [])
    return spark.createDataFrame(rows, MODE_SCHEMA)


# Two codes of the extended route-type list, for reports that keep them:
# 700 is a bus service and 109 a suburban railway.
EXTENDED_ROUTE_TYPES: list[tuple[int, str, str]] = [
    (700, "Bus Service", "Extended bus code"),
    (109, "Suburban Railway", "Extended rail code"),
]
