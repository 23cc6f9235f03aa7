"""Planar geometry as column expressions.

Polygons are held as ``array<array<struct<x:double,y:double>>>``: a list of
rings, each a list of vertices, x being longitude. A multipolygon is the list
of all rings of all its parts. Everything here is a native Spark expression
(higher-order functions over arrays), so it runs inside the JVM with no
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT_TYPE = "struct<x:double,y:double>"
RINGS_TYPE = f"array<array<{POINT_TYPE}>>"
MULTI_TYPE = f"array<array<array<{POINT_TYPE}>>>"
POINT_LIST_TYPE = f"array<{POINT_TYPE}>"

# A decimal or scientific-notation number, as Spark prints doubles.
_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --------------------------------------------------------------------------
# Building WKT from landed feature geometry
# --------------------------------------------------------------------------

def _ring_text(ring: Column) -> Column:
    return F.array_join(
        F.transform(ring, lambda p: F.concat(F.get(p, 0).cast("string"), F.lit(" "), F.get(p, 1).cast("string"))),
        ", ",
    )


def geometry_to_wkt(rings: str | Column, x: str | Column, y: str | Column) -> Column:
    """WKT of a landed geometry given as coordinate rings or an ``x``/``y`` point.

    One ring gives ``POLYGON``; several give ``MULTIPOLYGON`` with every ring
    its own polygon (so a hole becomes a filled shell); no rings but ``x`` and
    ``y`` give ``POINT``; anything else gives NULL. Rings are kept as given.
    """
    r, xc, yc = _c(rings), _c(x), _c(y)
    ring_texts = F.transform(r, lambda ring: F.concat(F.lit("(("), _ring_text(ring), F.lit("))")))
    polygon = F.concat(F.lit("POLYGON (("), _ring_text(F.get(r, 0)), F.lit("))"))
    multi = F.concat(F.lit("MULTIPOLYGON ("), F.array_join(ring_texts, ", "), F.lit(")"))
    point = F.concat(F.lit("POINT ("), xc.cast("string"), F.lit(" "), yc.cast("string"), F.lit(")"))
    n = F.size(r)
    return (
        F.when(r.isNotNull() & (n == 1), polygon)
        .when(r.isNotNull() & (n > 1), multi)
        .when(xc.isNotNull() & yc.isNotNull(), point)
    )


# --------------------------------------------------------------------------
# Parsing WKT back into rings
# --------------------------------------------------------------------------

def wkt_kind(wkt: str | Column) -> Column:
    """Upper-case geometry tag of a WKT text (POLYGON, MULTIPOLYGON, POINT); NULL for NULL."""
    k = F.upper(F.regexp_extract(_c(wkt), r"^\s*([A-Za-z]+)", 1))
    return F.when(_c(wkt).isNotNull(), k)


def _wkt_json(wkt: Column) -> Column:
    body = F.regexp_replace(wkt, r"^\s*[A-Za-z]+\s*", "")
    bracketed = F.translate(body, "()", "[]")
    return F.regexp_replace(bracketed, rf"({_NUM})\s+({_NUM})", '{"x":$1,"y":$2}')


def wkt_to_rings(wkt: str | Column) -> Column:
    """Rings of a POLYGON or MULTIPOLYGON WKT (all parts' rings in order); NULL otherwise."""
    w = _c(wkt)
    kind = wkt_kind(w)
    js = _wkt_json(w)
    return (
        F.when(kind == "POLYGON", F.from_json(js, RINGS_TYPE))
        .when(kind == "MULTIPOLYGON", F.flatten(F.from_json(js, MULTI_TYPE)))
    )


def wkt_to_point(wkt: str | Column) -> Column:
    """The point of a POINT WKT; NULL otherwise."""
    w = _c(wkt)
    return F.when(wkt_kind(w) == "POINT", F.get(F.from_json(_wkt_json(w), POINT_LIST_TYPE), 0))


def ring_vertex_count(rings: Column) -> Column:
    """Vertices over all rings, not counting a ring's closing repeat of its first vertex."""
    return F.aggregate(
        rings,
        F.lit(0),
        lambda acc, r: acc + F.size(r)
        - F.when((F.size(r) > 1) & (F.get(r, 0) == F.element_at(r, -1)), 1).otherwise(0),
    )


def summary_columns(wkt: str | Column) -> dict[str, Column]:
    """Kind, ring count, vertex count and bounds of a WKT geometry; all NULL for NULL."""
    w = _c(wkt)
    kind = wkt_kind(w)
    rings = wkt_to_rings(w)
    point = wkt_to_point(w)
    pts = F.flatten(rings)
    is_point = kind == "POINT"

    def bound(agg, field):
        over_rings = agg(F.transform(pts, lambda p: p[field]))
        return F.when(is_point, point[field]).otherwise(over_rings)

    known = kind.isin("POLYGON", "MULTIPOLYGON", "POINT")
    summary = {
        "geometry_kind": kind,
        "rings": F.when(is_point, F.lit(0)).otherwise(F.size(rings)).cast("int"),
        "vertices": F.when(is_point, F.lit(1)).otherwise(ring_vertex_count(rings)).cast("int"),
        "min_x": bound(F.array_min, "x"),
        "min_y": bound(F.array_min, "y"),
        "max_x": bound(F.array_max, "x"),
        "max_y": bound(F.array_max, "y"),
    }
    return {k: (v if k == "geometry_kind" else F.when(known, v)) for k, v in summary.items()}


# --------------------------------------------------------------------------
# Point in polygon
# --------------------------------------------------------------------------

def coordinate_rings(rings: str | Column) -> Column:
    """Rings given as coordinate pairs, as rings of points."""
    return F.transform(_c(rings), lambda ring: F.transform(ring, lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y"))))


def ring_slabs(rings: str | Column) -> Column:
    """Each ring as its bounding box and its edges, sorted into horizontal slabs; open rings are closed.

    ``array<struct<x0, x1, y0, y1, height, slabs: array<array<struct<ax, ay, bx,
    by, ...>>>>>``. An edge is in every slab that it touches, so a test of a point
    looks only at the edges near its latitude. The number of slabs is the root
    of the number of edges.
    """
    def boxed(r):
        x, y = F.transform(r, lambda p: p["x"]), F.transform(r, lambda p: p["y"])
        edges = F.zip_with(r, F.concat(F.slice(r, 2, F.size(r) - 1), F.array(F.get(r, 0))), lambda a, b: F.struct(
            a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")))
        return F.struct(F.array_min(x).alias("x0"), F.array_max(x).alias("x1"), F.array_min(y).alias("y0"),
                        F.array_max(y).alias("y1"), F.ceil(F.sqrt(F.size(r))).cast("int").alias("n"), edges.alias("edges"))

    def measured(g):
        height = (g["y1"] - g["y0"]) / g["n"]
        return F.struct(g.alias("g"), F.when(height > 0, height).otherwise(F.lit(1.0)).alias("height"))

    def numbered(m):
        g = m["g"]
        slab = lambda y: F.floor((y - g["y0"]) / m["height"]).cast("int")
        return F.struct(g.alias("g"), m["height"].alias("height"), F.transform(g["edges"], lambda e: F.struct(
            e["ax"].alias("ax"), e["ay"].alias("ay"), e["bx"].alias("bx"), e["by"].alias("by"),
            slab(F.least(e["ay"], e["by"])).alias("low"), slab(F.greatest(e["ay"], e["by"])).alias("high"))).alias("edges"))

    def sorted_in(m):
        g = m["g"]
        slabs = F.transform(F.sequence(F.lit(0), g["n"]),
                            lambda i: F.filter(m["edges"], lambda e: (e["low"] <= i) & (e["high"] >= i)))
        return F.struct(g["x0"].alias("x0"), g["x1"].alias("x1"), g["y0"].alias("y0"), g["y1"].alias("y1"),
                        m["height"].alias("height"), slabs.alias("slabs"))

    # One step after the other, so that what is known of a ring isn't computed again for each edge.
    made = F.filter(_c(rings), lambda r: F.size(r) > 0)
    for step in (boxed, measured, numbered, sorted_in):
        made = F.transform(made, step)
    return made


def _ring_state_sql(ring: str, px: str, py: str) -> str:
    """``struct(n, on)`` for one ring: edge crossings of a ray towards +x, and whether the point is on an edge.

    One pass over the edges in the point's slab with the half-open crossing
    rule, written without division; rings whose box excludes the point are
    skipped. The slab is found as for the edges, so rounding can't part them.
    """
    cross = f"((e.bx - e.ax) * ({py} - e.ay) - ({px} - e.ax) * (e.by - e.ay))"
    step = (f"struct(s.n + IF((e.ay > {py}) != (e.by > {py}) AND {cross} * (e.by - e.ay) > 0, 1, 0) AS n, "
            f"s.on OR ({px} BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx) "
            f"AND {py} BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by) AND {cross} = 0) AS on)")
    slab = f"get({ring}.slabs, CAST(floor(({py} - {ring}.y0) / {ring}.height) AS INT))"
    return (f"IF({px} BETWEEN {ring}.x0 AND {ring}.x1 AND {py} BETWEEN {ring}.y0 AND {ring}.y1, "
            f"aggregate({slab}, struct(0 AS n, false AS on), (s, e) -> {step}), struct(0 AS n, false AS on))")


def contains_sql(edges: str, px: str, py: str, rule: str = "shells") -> str:
    """SQL predicate: point ``(px, py)`` strictly inside the area whose rings are ``edges`` (see ``ring_slabs``).

    ``shells``: inside if strictly inside any ring (a nested ring does not cut
    a hole). ``even_odd``: inside if strictly inside an odd number of rings
    and on no ring's boundary. Edges and vertices are outside.
    """
    states = f"transform({edges}, ring -> {_ring_state_sql('ring', px, py)})"
    if rule == "shells":
        return f"exists({states}, r -> r.n % 2 = 1 AND NOT r.on)"
    if rule == "even_odd":
        return (f"aggregate({states}, struct(0 AS k, false AS on), "
                f"(a, r) -> struct(a.k + r.n % 2 AS k, a.on OR r.on AS on), a -> a.k % 2 = 1 AND NOT a.on)")
    raise ValueError(f"unknown containment rule {rule!r}")


def distance_to_rings(x: Column, y: Column, rings: str | Column) -> Column:
    """Shortest straight line from a point to any edge of any ring, on the plane."""
    def to_edge(a, b):
        dx, dy = b["x"] - a["x"], b["y"] - a["y"]
        length = dx * dx + dy * dy
        along = F.when(length > 0, ((x - a["x"]) * dx + (y - a["y"]) * dy) / length).otherwise(0.0)
        t = F.least(F.greatest(along, F.lit(0.0)), F.lit(1.0))
        return F.hypot(a["x"] + t * dx - x, a["y"] + t * dy - y)

    def to_ring(r):
        return F.array_min(F.zip_with(r, F.concat(F.slice(r, 2, F.size(r) - 1), F.array(F.get(r, 0))), to_edge))

    return F.array_min(F.transform(_c(rings), to_ring))
