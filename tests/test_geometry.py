"""Geometry expressions: WKT round trips, summaries and strict containment."""

import math
import random

import pytest

from searchlight.functions import geometry as G
from searchlight.operators.spatial import spatial_join

SQUARE = [[1, 1], [15, 1], [15, 15], [1, 15], [1, 1]]
DIAMOND = [[8, 1], [15, 8], [8, 15], [1, 8], [8, 1]]
CONCAVE_L = [[1, 1], [15, 1], [15, 8], [8, 8], [8, 15], [1, 15], [1, 1]]
INNER = [[5, 5], [5, 11], [11, 11], [11, 5], [5, 5]]
LEFT = [[1, 1], [7, 1], [7, 15], [1, 15], [1, 1]]
RIGHT = [[9, 1], [15, 1], [15, 15], [9, 15], [9, 1]]

SHAPES = {
    "square": [SQUARE],
    "diamond": [DIAMOND],
    "concave": [CONCAVE_L],
    "nested": [SQUARE, INNER],
    "parts": [LEFT, RIGHT],
}


def closed_form(shape, dx, dy, rule):
    """Independent predicates for the test shapes (strictly inside)."""
    sq = 1 < dx < 15 and 1 < dy < 15
    if shape == "square":
        return sq
    if shape == "diamond":
        return abs(dx - 8) + abs(dy - 8) < 7
    if shape == "concave":
        return sq and (dx < 8 or dy < 8)
    if shape == "nested":
        if rule == "shells":
            return sq
        in_hole_closure = 5 <= dx <= 11 and 5 <= dy <= 11
        return sq and not in_hole_closure
    if shape == "parts":
        return sq and (dx < 7 or dx > 9)
    raise ValueError(shape)


def areas_df(spark, offset=(0.0, 0.0)):
    rows = []
    for code, rings in SHAPES.items():
        rings_off = [[{"x": float(x + offset[0]), "y": float(y + offset[1])} for x, y in r] for r in rings]
        rows.append((code, rings_off))
    return spark.createDataFrame(rows, f"lsoa_code string, lsoa_polygon {G.RINGS_TYPE}")


def test_wkt_round_trip(spark):
    rows = [(1, [[[0.5, 1e-4], [2.0, -3.25], [1.0, 5.0], [0.5, 1e-4]]], None, None),
            (2, [[[float(v) for v in p] for p in ring] for ring in (SQUARE, INNER)], None, None),
            (3, None, -1.5, 52.25),
            (4, None, None, None)]
    df = spark.createDataFrame(rows, "id int, rings array<array<array<double>>>, x double, y double")
    wkt = df.select("id", G.geometry_to_wkt("rings", "x", "y").alias("w"))
    got = {r.id: r for r in wkt.select("id", "w", G.wkt_to_rings("w").alias("r"), G.wkt_to_point("w").alias("p"),
                                         *[v.alias(k) for k, v in G.summary_columns("w").items()]).collect()}
    assert got[1].w.startswith("POLYGON ((")
    assert [[(p.x, p.y) for p in ring] for ring in got[1].r] == [[tuple(v) for v in rows[0][1][0]]]
    assert got[2].w.startswith("MULTIPOLYGON (((")
    assert got[2].geometry_kind == "MULTIPOLYGON" and got[2].rings == 2 and got[2].vertices == 8
    assert (got[2].min_x, got[2].min_y, got[2].max_x, got[2].max_y) == (1, 1, 15, 15)
    assert got[3].w == "POINT (-1.5 52.25)" and got[3].rings == 0 and got[3].vertices == 1
    assert (got[3].p.x, got[3].p.y) == (-1.5, 52.25)
    assert got[4].w is None and got[4].geometry_kind is None and got[4].rings is None


@pytest.mark.parametrize("rule", ["shells", "even_odd"])
def test_contains_matches_closed_form_on_lattice(spark, rule):
    # Every lattice point of the 16 x 16 cell, many exactly on edges and vertices.
    pts = [(i, float(dx), float(dy)) for i, (dx, dy) in enumerate((a, b) for a in range(16) for b in range(16))]
    points = spark.createDataFrame(pts, "id int, lon double, lat double")
    got = spatial_join(points, "lon", "lat", areas_df(spark), "lsoa_code", "lsoa_polygon", how="inner", rule=rule)
    got_pairs = {(r.id, r.lsoa_code) for r in got.collect()}
    want = {(i, s) for i, dx, dy in pts for s in SHAPES if closed_form(s, dx, dy, rule)}
    assert got_pairs == want


def test_left_join_keeps_unmatched_and_null_points(spark):
    pts = [(1, 3.0, 3.0), (2, 100.0, 100.0), (3, None, 3.0), (4, 3.0, 3.0), (5, 8.0, 1.0)]
    points = spark.createDataFrame(pts, "id int, lon double, lat double")
    got = spatial_join(points, "lon", "lat", areas_df(spark), "lsoa_code", "lsoa_polygon", how="left")
    by_id = {}
    for r in got.collect():
        by_id.setdefault(r.id, set()).add(r.lsoa_code)
    assert by_id[2] == {None} and by_id[3] == {None}
    # Identical stops each keep their own rows; a vertex point is outside.
    assert by_id[1] == by_id[4] == {"square", "concave", "nested", "parts"}
    assert by_id[5] == {None}
    assert got.count() == 4 + 4 + 1 + 1 + 1


@pytest.mark.parametrize("cell", [0.5, 3.0, 40.0])
def test_grid_join_independent_of_cell_size(spark, cell):
    rnd = random.Random(7)
    # Shapes straddling longitude 0; random points including exact lattice points.
    pts = [(i, rnd.choice([rnd.uniform(-9, 9), float(rnd.randint(-9, 9))]),
            rnd.choice([rnd.uniform(-2, 18), float(rnd.randint(-2, 18))])) for i in range(600)]
    points = spark.createDataFrame(pts, "id int, lon double, lat double")
    areas = areas_df(spark, offset=(-8.0, 0.0))
    got = spatial_join(points, "lon", "lat", areas, "lsoa_code", "lsoa_polygon", how="inner", cell_size=cell)
    got_pairs = {(r.id, r.lsoa_code) for r in got.collect()}
    want = {(i, s) for i, x, y in pts for s in SHAPES if closed_form(s, x + 8.0, y, "shells")}
    assert got_pairs == want


def test_point_on_slanted_edge_is_outside(spark):
    # (4.5, 4.5) lies on the diamond's edge from (1, 8) to (8, 1).
    points = spark.createDataFrame([(1, 4.5, 4.5)], "id int, lon double, lat double")
    got = spatial_join(points, "lon", "lat", areas_df(spark), "lsoa_code", "lsoa_polygon", how="inner")
    assert "diamond" not in {r.lsoa_code for r in got.collect()}
    assert math.isclose(abs(4.5 - 8) + abs(4.5 - 8), 7.0)
