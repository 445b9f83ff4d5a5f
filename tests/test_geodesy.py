import pytest
from pyspark.sql import functions as F

from transitlake.functions.geodesy import mid_latitude_m, with_geodesic_m

# Reference distances from Vincenty's inverse method on WGS84, in metres.
KNOWN = [
    (0.0, 0.0, 0.01, 0.0, 1113.194908),
    (0.0, 0.0, 1.0, 0.0, 111319.490793),
    (0.0, 0.0, 0.0, 1.0, 110574.388558),
    (13.36, 38.12, 13.37, 38.13, 1414.534572),
    (179.995, 0.0, -179.995, 0.0, 1113.194908),
]


def test_known_lengths(spark):
    df = spark.createDataFrame(KNOWN, "a double, b double, c double, d double, m double")
    rows = with_geodesic_m(df, "a", "b", "c", "d", "got").collect()
    for r in rows:
        assert r.got == pytest.approx(r.m, abs=1e-3)


def test_coincident_points_are_zero(spark):
    df = spark.createDataFrame([(5.0, 45.0, 5.0, 45.0)], "a double, b double, c double, d double")
    assert with_geodesic_m(df, "a", "b", "c", "d").first().length_m == 0.0


def test_mid_latitude_close_for_short_segments(spark):
    df = spark.createDataFrame(KNOWN[:1] + KNOWN[3:], "a double, b double, c double, d double, m double")
    rows = df.select("m", mid_latitude_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("x")).collect()
    for r in rows:
        assert r.x == pytest.approx(r.m, rel=1e-6)


def test_nearly_antipodal_points_stay_within_a_percent(spark):
    df = spark.createDataFrame([(0.0, 0.0, 179.7, 0.5), (0.0, 0.3, 179.9, -0.2)], "a double, b double, c double, d double")
    for r in with_geodesic_m(df, "a", "b", "c", "d").collect():
        assert r.length_m == pytest.approx(19_970_000, rel=0.01)
