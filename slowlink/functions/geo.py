"""Geometry as plain columns.

A point is two double columns; a polyline is ``array<struct<x:double, y:double>>`` in vertex
order. All measures are planar, in the metres of the projected grid (EPSG:5179).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINT_TYPE = "struct<x:double,y:double>"

# WKT body of a 2-D LINESTRING, e.g. 'LINESTRING (951603.151 1944202.884, 951604.032 1944081.650)'
_LINESTRING = r"(?i)^\s*LINESTRING\s*\(\s*(.*?)\s*\)\s*$"


def parse_linestring(wkt: Column) -> Column:
    """Vertex array of a WKT LINESTRING; null for null, EMPTY, or any other geometry."""
    body = F.regexp_extract(wkt, _LINESTRING, 1)
    pairs = F.split(body, r"\s*,\s*")
    pts = F.transform(
        pairs,
        lambda p: F.struct(
            F.split(F.trim(p), r"\s+").getItem(0).try_cast("double").alias("x"),
            F.split(F.trim(p), r"\s+").getItem(1).try_cast("double").alias("y"),
        ),
    )
    ok = F.forall(pts, lambda q: q["x"].isNotNull() & q["y"].isNotNull())
    return F.when(wkt.isNotNull() & (body != "") & ok, pts)


def segments(pts: Column) -> Column:
    """Array of segments struct(ax, ay, bx, by) of a polyline; a one-vertex line is one
    zero-length segment."""
    n = F.size(pts)
    idx = F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0)))
    return F.transform(
        idx,
        lambda i: F.struct(
            pts[i]["x"].alias("ax"), pts[i]["y"].alias("ay"),
            pts[F.least(i + 1, n - 1)]["x"].alias("bx"),
            pts[F.least(i + 1, n - 1)]["y"].alias("by"),
        ),
    )


def point_segment_distance(px: Column, py: Column, ax: Column, ay: Column,
                           bx: Column, by: Column) -> Column:
    """Distance from a point to a segment clamped at its ends; a zero-length segment is its
    point."""
    dx = bx - ax
    dy = by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(
        F.lit(1.0), F.try_divide((px - ax) * dx + (py - ay) * dy, len2)))).otherwise(F.lit(0.0))
    qx = ax + t * dx
    qy = ay + t * dy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))


def point_distance(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    return F.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by))


def point_polyline_distance(px: Column, py: Column, pts: Column) -> Column:
    """Minimum distance from a point to any segment of a polyline."""
    return F.array_min(F.transform(
        segments(pts),
        lambda s: point_segment_distance(px, py, s["ax"], s["ay"], s["bx"], s["by"])))


def polyline_length(pts: Column) -> Column:
    return F.aggregate(
        segments(pts), F.lit(0.0),
        lambda acc, s: acc + point_distance(s["ax"], s["ay"], s["bx"], s["by"]))


def polyline_midpoint(pts: Column) -> Column:
    """struct(x, y) at half the length along the polyline, interpolated inside its segment."""
    half = polyline_length(pts) / 2.0
    first = pts[0]
    init = F.struct(F.lit(0.0).alias("cum"), first["x"].alias("x"), first["y"].alias("y"),
                    F.lit(False).alias("done"))

    def step(acc, s):
        seg = point_distance(s["ax"], s["ay"], s["bx"], s["by"])
        reach = (~acc["done"]) & (acc["cum"] + seg >= half)
        t = F.when(seg > 0, F.try_divide(half - acc["cum"], seg)).otherwise(F.lit(0.0))
        return F.struct(
            (acc["cum"] + seg).alias("cum"),
            F.when(reach, s["ax"] + t * (s["bx"] - s["ax"])).otherwise(acc["x"]).alias("x"),
            F.when(reach, s["ay"] + t * (s["by"] - s["ay"])).otherwise(acc["y"]).alias("y"),
            (acc["done"] | reach).alias("done"),
        )

    mid = F.aggregate(segments(pts), init, step)
    return F.struct(mid["x"].alias("x"), mid["y"].alias("y"))


def polyline_bbox(pts: Column, widen: float = 0.0) -> Column:
    """struct(min_x, min_y, max_x, max_y) of the vertices, widened by ``widen`` on every side."""
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(
        (F.array_min(xs) - widen).alias("min_x"), (F.array_min(ys) - widen).alias("min_y"),
        (F.array_max(xs) + widen).alias("max_x"), (F.array_max(ys) + widen).alias("max_y"))


# Transverse Mercator on the GRS80 ellipsoid, the Korean unified grid (EPSG:5179):
# origin latitude 38 N, central meridian 127.5 E, scale 0.9996,
# false easting 1,000,000 m, false northing 2,000,000 m.
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
TM_LAT0 = 38.0
TM_LON0 = 127.5
TM_K0 = 0.9996
TM_FE = 1_000_000.0
TM_FN = 2_000_000.0

_N = GRS80_F / (2 - GRS80_F)
_E = math.sqrt(GRS80_F * (2 - GRS80_F))
# rectifying radius and the Krueger series coefficients (6th order in the third flattening n)
_RECT = GRS80_A / (1 + _N) * (1 + _N ** 2 / 4 + _N ** 4 / 64 + _N ** 6 / 256)
_ALPHA = [
    _N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16 + 41 * _N ** 4 / 180 - 127 * _N ** 5 / 288
    + 7891 * _N ** 6 / 37800,
    13 * _N ** 2 / 48 - 3 * _N ** 3 / 5 + 557 * _N ** 4 / 1440 + 281 * _N ** 5 / 630
    - 1983433 * _N ** 6 / 1935360,
    61 * _N ** 3 / 240 - 103 * _N ** 4 / 140 + 15061 * _N ** 5 / 26880
    + 167603 * _N ** 6 / 181440,
    49561 * _N ** 4 / 161280 - 179 * _N ** 5 / 168 + 6601661 * _N ** 6 / 7257600,
    34729 * _N ** 5 / 80640 - 3418889 * _N ** 6 / 1995840,
    212378941 * _N ** 6 / 319334400,
]


def _xi0() -> float:
    phi = math.radians(TM_LAT0)
    s = math.sin(phi)
    t = math.sinh(math.atanh(s) - _E * math.atanh(_E * s))
    xi_p = math.atan2(t, 1.0)
    return xi_p + sum(a * math.sin(2 * (j + 1) * xi_p) for j, a in enumerate(_ALPHA))


_XI0 = _xi0()


def project_tm(lon: Column, lat: Column) -> Column:
    """struct(x, y) of WGS84 lon/lat on the Korean unified grid (metres).

    The Krueger sums run as one ``aggregate`` over the six series terms, so the angles appear
    once in the expression: filters that Spark pushes through it stay small.
    """
    lam = F.radians(lon) - math.radians(TM_LON0)
    s = F.sin(F.radians(lat))
    t = F.sinh(F.atanh(s) - F.atanh(s * _E) * _E)
    xi_p = F.atan2(t, F.cos(lam))
    eta_p = F.atanh(F.sin(lam) / F.sqrt(t * t + 1.0))
    alphas = F.array(*[F.lit(a) for a in _ALPHA])
    init = F.struct(xi_p.alias("xi0"), eta_p.alias("eta0"), xi_p.alias("xi"),
                    eta_p.alias("eta"))

    def term(acc, j):
        a = F.element_at(alphas, j)
        k = (j * 2).cast("double")
        return F.struct(
            acc["xi0"].alias("xi0"), acc["eta0"].alias("eta0"),
            (acc["xi"] + F.sin(acc["xi0"] * k) * F.cosh(acc["eta0"] * k) * a).alias("xi"),
            (acc["eta"] + F.cos(acc["xi0"] * k) * F.sinh(acc["eta0"] * k) * a).alias("eta"))

    sums = F.aggregate(F.sequence(F.lit(1), F.lit(len(_ALPHA))), init, term)
    return F.struct((sums["eta"] * (TM_K0 * _RECT) + TM_FE).alias("x"),
                    ((sums["xi"] - _XI0) * (TM_K0 * _RECT) + TM_FN).alias("y"))


def with_projection(df: DataFrame, lon: str = "lon", lat: str = "lat", x: str = "x",
                    y: str = "y") -> DataFrame:
    """Adds columns ``x, y``: ``lon``/``lat`` projected with :func:`project_tm`."""
    xy = project_tm(F.col(lon), F.col(lat))
    return df.withColumn("_tm_xy", xy).withColumn(x, F.col("_tm_xy.x")).withColumn(
        y, F.col("_tm_xy.y")).drop("_tm_xy")


def project_tm_sql(lon: str, lat: str) -> tuple[str, str]:
    """The same projection as SQL text (x, y) over two SQL expressions, for checking."""
    phi = f"radians({lat})"
    lam = f"(radians({lon}) - {math.radians(TM_LON0)!r})"
    s = f"sin({phi})"
    t = f"sinh(atanh({s}) - {_E!r} * atanh({s} * {_E!r}))"
    xi_p = f"atan2({t}, cos({lam}))"
    eta_p = f"atanh(sin({lam}) / sqrt(({t}) * ({t}) + 1.0))"
    xi_terms = " + ".join(f"sin(({xi_p}) * {2 * j}) * cosh(({eta_p}) * {2 * j}) * {a!r}"
                          for j, a in enumerate(_ALPHA, start=1))
    eta_terms = " + ".join(f"cos(({xi_p}) * {2 * j}) * sinh(({eta_p}) * {2 * j}) * {a!r}"
                           for j, a in enumerate(_ALPHA, start=1))
    x = f"(({eta_p}) + {eta_terms}) * {TM_K0 * _RECT!r} + {TM_FE!r}"
    y = f"(({xi_p}) + {xi_terms} - {_XI0!r}) * {TM_K0 * _RECT!r} + {TM_FN!r}"
    return x, y
