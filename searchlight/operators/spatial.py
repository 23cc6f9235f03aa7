"""Distributed point-in-polygon join.

Spark has no spatial join, and a theta join on a containment test plans as a
nested loop. This operator partitions space into a regular grid instead
(partition-based spatial merge join):

1. every area's bounding box is expanded to the grid cells it covers; an area
   much larger than the others uses a coarser grid, so it covers few cells too;
2. stop points are first reduced to their *distinct* coordinates (map-side
   partial aggregation, so a street point shared by millions of stops is one
   row before any shuffle) and given their single cell;
3. distinct points and area cells are equi-joined on the cell and filtered by
   the bounding box; only the pairs that are left meet the area's edges, for
   the exact containment test;
4. the small point-to-area table is joined back to the stops on the exact
   coordinates.

A point lies in exactly one cell, so each (point, area) pair is produced once
and no de-duplication is needed (which would wrongly merge identical stops).
The containment test runs once per distinct point and candidate area rather
than once per stop. Both joins broadcast their small side only after
counting it; beyond the limit they fall back to shuffled joins, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlight.functions import geometry as G
from searchlight.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small, broadcast_limit, cut_lineage

# An area covers at most about this many grid cells in each direction.
MAX_CELLS_ACROSS = 2


def area_index(areas: DataFrame, code_col: str, rings_col: str) -> DataFrame:
    """Areas with ring geometry as ``(code, edges, min_x, min_y, max_x, max_y)``."""
    with_rings = areas.where(F.col(rings_col).isNotNull() & (F.size(rings_col) > 0))
    bound = lambda agg, field: agg(F.transform("_edges", lambda ring: ring[field]))
    return with_rings.select(F.col(code_col).alias("_code"), G.ring_slabs(rings_col).alias("_edges")).select(
        "_code", "_edges", bound(F.array_min, "x0").alias("_min_x"), bound(F.array_min, "y0").alias("_min_y"),
        bound(F.array_max, "x1").alias("_max_x"), bound(F.array_max, "y1").alias("_max_y"))


def _cell(coord: str, size: float):
    """Grid cell of a coordinate; each ``_level`` doubles the cell size."""
    # floor, not a cast to int: a cast truncates towards zero and would merge
    # the cells either side of longitude 0.
    return F.floor(F.col(coord) / (F.lit(size) * F.pow(F.lit(2.0), F.col("_level"))))


def _level(extent, size: float):
    """The finest level at which an extent covers no more than ``MAX_CELLS_ACROSS`` cells."""
    return F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(extent, F.lit(size)) / (MAX_CELLS_ACROSS * size)))).cast("int")


def distinct_points(points: DataFrame, lon: str, lat: str) -> DataFrame:
    """Distinct usable coordinates ``(_lon, _lat)``; partial aggregation collapses repeats map-side."""
    return (
        points.select(F.col(lon).alias("_lon"), F.col(lat).alias("_lat"))
        .where(F.col("_lon").isNotNull() & F.col("_lat").isNotNull() & ~F.isnan("_lon") & ~F.isnan("_lat"))
        .distinct()
    )


def point_areas(
    points: DataFrame,
    lon: str,
    lat: str,
    index: DataFrame,
    rule: str = "shells",
    cell_size: float | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    distinct: DataFrame | None = None,
) -> DataFrame:
    """Distinct ``(lon, lat)`` points with each area strictly containing them: ``(_lon, _lat, _code)``.

    ``distinct`` may pass the distinct ``(_lon, _lat)`` already computed
    (for example in the same pass as other aggregates of the stops).
    """
    # Stored once, so that the row ids below stay the same for both uses.
    index = cut_lineage(index.withColumn("_area", F.monotonically_increasing_id()))
    extent = F.greatest(F.col("_max_x") - F.col("_min_x"), F.col("_max_y") - F.col("_min_y"))
    edges = F.aggregate("_edges", F.lit(0), lambda n, ring: n + F.aggregate(ring["slabs"], F.lit(0), lambda m, slab: m + F.size(slab)))
    # All that the plan depends on, in one pass over the areas.
    found = index.agg(F.percentile_approx(extent, 0.5).alias("typical"), F.max(extent).alias("largest"),
                      F.count(F.lit(1)).alias("areas"), F.sum(edges).alias("edges")).first()
    size = cell_size or found["typical"] or 0.01
    levels = range(max(0, math.ceil(math.log2(max(found["largest"] or size, size) / (MAX_CELLS_ACROSS * size)))) + 1)
    cells = (
        index.drop("_edges").withColumn("_level", _level(extent, size))
        .withColumn("_cx", F.explode(F.sequence(_cell("_min_x", size), _cell("_max_x", size))))
        .withColumn("_cy", F.explode(F.sequence(_cell("_min_y", size), _cell("_max_y", size))))
    )
    limit = broadcast_limit(index.sparkSession, broadcast_rows)
    if found["areas"] * (MAX_CELLS_ACROSS + 1) ** 2 <= limit:
        cells = F.broadcast(cells)
    # Edges are what takes the room: the limit applies to them, not to areas.
    edges = index.select("_area", "_edges")
    if (found["edges"] or 0) <= limit:
        edges = F.broadcast(edges)
    pts = distinct if distinct is not None else distinct_points(points, lon, lat)
    # The containment test is CPU-bound (a pass over every candidate ring's
    # edges) while distinct points are few bytes, so adaptive coalescing would
    # pack them into a handful of tasks; spread them over every core instead.
    spark = pts.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    distinct_pts = pts.repartition(tasks).withColumn("_level", F.explode(F.array(*map(F.lit, levels)))) \
        .withColumn("_cx", _cell("_lon", size)).withColumn("_cy", _cell("_lat", size))
    inside = F.expr(G.contains_sql("_edges", "_lon", "_lat", rule))
    in_box = F.col("_lon").between(F.col("_min_x"), F.col("_max_x")) & F.col("_lat").between(
        F.col("_min_y"), F.col("_max_y")
    )
    near = distinct_pts.join(cells, ["_level", "_cx", "_cy"]).where(in_box)
    return near.join(edges, "_area").where(inside).select("_lon", "_lat", "_code")


def spatial_join(
    points: DataFrame,
    lon: str,
    lat: str,
    areas: DataFrame,
    code_col: str,
    rings_col: str,
    how: str = "left",
    rule: str = "shells",
    out_col: str | None = None,
    cell_size: float | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    distinct: DataFrame | None = None,
) -> DataFrame:
    """Join each point row to every area strictly containing it.

    ``how='left'`` keeps points in no area (and points with NULL coordinates)
    once, with a NULL code; ``how='inner'`` drops them. One output row per
    (input row, containing area); identical input rows stay separate.
    ``rule`` is ``shells`` (inside any ring) or ``even_odd`` (nested rings
    are holes).
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    index = area_index(areas, code_col, rings_col)
    matches = point_areas(points, lon, lat, index, rule, cell_size, broadcast_rows, distinct)
    matches, small = broadcast_if_small(matches, broadcast_rows, materialize=True)
    cond = (F.col(lon) == F.col("_lon")) & (F.col(lat) == F.col("_lat"))
    if small or how == "inner":
        joined = points.join(matches, cond, how)
    else:
        # A shuffled join would send every point without a location to one task.
        located = F.col(lon).isNotNull() & F.col(lat).isNotNull()
        joined = points.where(located).join(matches, cond, how) \
            .unionByName(points.where(~located), allowMissingColumns=True)
    return joined.drop("_lon", "_lat").withColumnRenamed("_code", out_col or code_col)
