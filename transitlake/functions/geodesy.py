"""Distances on the WGS84 ellipsoid as native Spark expressions.

Two measures are offered:

* :func:`with_geodesic_m` -- Vincenty's inverse method (Survey Review 23(176),
  1975) with a fixed number of iterations. Each iteration is its own
  projection, so the expressions stay small and run inside whole-stage code
  generation; no Python is involved.
* :func:`mid_latitude_m` -- a single-expression approximation that scales the
  coordinate differences by the ellipsoid's radii of curvature at the mean
  latitude. For segments of a few hundred metres its relative error is far
  below 1e-6, and it stays under 0.1 percent up to several degrees.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_B = WGS84_A * (1.0 - WGS84_F)
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)

# Vincenty converges linearly with a factor of about f, so five iterations
# leave an error far below a millimetre for any non-antipodal pair.
VINCENTY_ITERATIONS = 5
# Radians that one more iteration may still move the longitude, about a centimetre.
CONVERGED = 2e-9
MEAN_RADIUS = (2 * WGS84_A + WGS84_B) / 3


def _wrapped_delta_lon(lon1: Column, lon2: Column) -> Column:
    """lon2 - lon1 in radians, wrapped into [-pi, pi] across the antimeridian."""
    d = F.radians(lon2 - lon1)
    return F.when(d > math.pi, d - 2 * math.pi).when(d < -math.pi, d + 2 * math.pi).otherwise(d)


def with_geodesic_m(df: DataFrame, lon1: str, lat1: str, lon2: str, lat2: str,
                    out: str = "length_m") -> DataFrame:
    """Add ``out``: the geodesic distance in metres between two points.

    Coincident points give 0. Nearly antipodal points, where the method does
    not converge, get the distance on a sphere of the mean radius, which is
    right to 0.6 percent. Each iteration is two projections: the spherical terms
    of the current lambda, then the next lambda from them.
    """
    f = WGS84_F
    t = "__vx_"  # prefix of the working columns, dropped at the end
    cols = list(df.columns)

    def c(n: str) -> Column:
        return F.col(t + n)

    u1 = F.atan((1 - f) * F.tan(F.radians(F.col(lat1))))
    u2 = F.atan((1 - f) * F.tan(F.radians(F.col(lat2))))
    d = df.select(*cols, _wrapped_delta_lon(F.col(lon1), F.col(lon2)).alias(t + "L"),
                  F.sin(u1).alias(t + "sU1"), F.cos(u1).alias(t + "cU1"),
                  F.sin(u2).alias(t + "sU2"), F.cos(u2).alias(t + "cU2"))
    base = cols + [t + n for n in ("L", "sU1", "cU1", "sU2", "cU2")]
    lam = c("L")

    def terms(frame: DataFrame, lam_col: Column) -> DataFrame:
        """sin and cos of sigma, sigma, sin(alpha), cos^2(alpha), cos(2 sigma_m)."""
        sl, cl = F.sin(lam_col), F.cos(lam_col)
        frame = frame.select(
            *base,
            F.sqrt(F.pow(c("cU2") * sl, 2)
                   + F.pow(c("cU1") * c("sU2") - c("sU1") * c("cU2") * cl, 2)).alias(t + "sS"),
            (c("sU1") * c("sU2") + c("cU1") * c("cU2") * cl).alias(t + "cS"), lam_col.alias(t + "last"),
            (c("cU1") * c("cU2") * sl).alias(t + "num"))
        s_a = F.when(c("sS") == 0, F.lit(0.0)).otherwise(c("num") / c("sS"))
        return frame.select(
            *base, t + "last", t + "sS", t + "cS", F.atan2(c("sS"), c("cS")).alias(t + "S"), s_a.alias(t + "sA"),
            (1 - s_a * s_a).alias(t + "c2A"))

    def cos2m() -> Column:
        return F.when(c("c2A") == 0, F.lit(0.0)).otherwise(c("cS") - 2 * c("sU1") * c("sU2") / c("c2A"))

    def next_lam() -> Column:
        cc = (f / 16) * c("c2A") * (4 + f * (4 - 3 * c("c2A")))
        m = cos2m()
        return c("L") + (1 - cc) * f * c("sA") * (c("S") + cc * c("sS") * (m + cc * c("cS") * (-1 + 2 * m * m)))

    for _ in range(VINCENTY_ITERATIONS):
        d = terms(d, lam).select(*base, next_lam().alias(t + "lam"))
        lam = c("lam")

    d = terms(d, lam)
    angle = F.acos(F.greatest(F.lit(-1.0), c("sU1") * c("sU2") + c("cU1") * c("cU2") * F.cos(c("L"))))
    d = d.select(*cols, t + "S", t + "sS", t + "cS", cos2m().alias(t + "c2M"),
                 F.when(F.abs(next_lam() - c("last")) > CONVERGED, MEAN_RADIUS * angle).alias(t + "far"),
                 (c("c2A") * ((WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2)).alias(t + "u2"))
    u = c("u2")
    big_a = 1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))
    big_b = u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))
    m = c("c2M")
    delta_sigma = big_b * c("sS") * (
        m + big_b / 4 * (c("cS") * (-1 + 2 * m * m)
                         - big_b / 6 * m * (-3 + 4 * c("sS") * c("sS")) * (-3 + 4 * m * m)))
    dist = F.when(c("sS") == 0, F.lit(0.0)).otherwise(WGS84_B * big_a * (c("S") - delta_sigma))
    return d.select(*cols, F.coalesce(c("far"), dist).alias(out))


def mid_latitude_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Approximate ellipsoidal distance in metres, one expression.

    ``hypot(M * dphi, N * cos(phi) * dlambda)`` with M and N the meridional
    and prime-vertical radii of curvature at the mean latitude phi.
    """
    phi = F.radians((lat1 + lat2) / 2)
    w = 1 - WGS84_E2 * F.pow(F.sin(phi), 2)
    m = WGS84_A * (1 - WGS84_E2) / F.pow(w, 1.5)
    n = WGS84_A / F.sqrt(w)
    return F.hypot(m * F.radians(lat2 - lat1), n * F.cos(phi) * _wrapped_delta_lon(lon1, lon2))
