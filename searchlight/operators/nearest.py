"""The nearest area of each point, by straight-line distance to its edges.

A point looks at the areas in the grid cells around it. Each area's box gives a
least distance, and a distance within which the area has to have an edge: every
side of its box touches it. If the best such bound lies within the searched cells,
no area outside them can be closer, and only areas whose box is close enough
meet the exact test, edge by edge. The other points look again over cells eight
times as wide. A large area lies in cells of its own size, so it is in few of them.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlight.functions import geometry as G
from searchlight.session import DEFAULT_BROADCAST_ROWS, broadcast_limit, cut_lineage

DECIMALS = 9
WIDER = 3  # doublings of the cells from one search to the next


def box_distances() -> tuple[Column, Column]:
    """Least distance from a point to an area's box, and the distance within which the area has an edge."""
    x, y = F.col("_x"), F.col("_y")
    x0, y0, x1, y1 = (F.col(c) for c in ("_x0", "_y0", "_x1", "_y1"))
    least = F.hypot(F.greatest(x0 - x, x - x1, F.lit(0.0)), F.greatest(y0 - y, y - y1, F.lit(0.0)))
    far_x, far_y = F.greatest(F.abs(x - x0), F.abs(x - x1)), F.greatest(F.abs(y - y0), F.abs(y - y1))
    side_x, side_y = F.least(F.abs(x - x0), F.abs(x - x1)), F.least(F.abs(y - y0), F.abs(y - y1))
    return least, F.least(F.hypot(side_x, far_y), F.hypot(far_x, side_y))


def nearest_areas(points: DataFrame, x: str, y: str, areas: DataFrame, code_col: str, rings_col: str,
                  broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``points`` with ``nearest`` and ``distance``, rounded to nine decimals; ties go to the smallest code.

    ``points`` are distinct and have coordinates. Areas without rings take no part;
    if there is none, no point is returned.
    """
    corners = F.flatten(rings_col)
    bound = lambda agg, axis: agg(F.transform(corners, lambda p: p[axis]))
    stored = cut_lineage(areas.where(F.size(corners) > 0).select(
        F.monotonically_increasing_id().alias("_area"), F.col(code_col).alias("_code"), F.col(rings_col).alias("_rings"),
        bound(F.array_min, "x").alias("_x0"), bound(F.array_min, "y").alias("_y0"),
        bound(F.array_max, "x").alias("_x1"), bound(F.array_max, "y").alias("_y1")))
    extent = F.greatest(F.col("_x1") - F.col("_x0"), F.col("_y1") - F.col("_y0"))
    known = stored.agg(F.percentile_approx(extent, 0.5).alias("typical"), F.max(extent).alias("largest"),
                       F.count(F.lit(1)).alias("areas"), F.sum(F.size(F.flatten("_rings"))).alias("edges")).first()
    todo = cut_lineage(points.withColumns({"_x": F.col(x), "_y": F.col(y)}))
    size = known["typical"] or known["largest"] or 0.01
    if not known["areas"]:
        return todo.limit(0).select(*points.columns, F.lit("").alias("nearest"), F.lit(0.0).alias("distance"))
    limit = broadcast_limit(points.sparkSession, broadcast_rows)
    small = (lambda df, rows: F.broadcast(df) if rows <= limit else df)
    top = max(0, math.ceil(math.log2(max(known["largest"] / size, 1.0))))
    boxes = stored.drop("_rings", "_code")
    least, within = box_distances()
    slack = 10.0 ** -DECIMALS * 2  # distances that round to the same are ties
    level, found = 0, []
    while True:
        # An area is in the cells of the level that fits it, or of this search if those are wider.
        wide = F.greatest(F.lit(level), F.ceil(F.log2(F.greatest(extent / size, F.lit(1.0)))).cast("int"))
        cell = lambda c: F.floor(F.col(c) / (F.lit(size) * F.pow(F.lit(2.0), F.col("_level")))).cast("long")
        cells = boxes.withColumn("_level", wide).withColumn("_cx", F.explode(F.sequence(cell("_x0"), cell("_x1")))) \
            .withColumn("_cy", F.explode(F.sequence(cell("_y0"), cell("_y1"))))
        around = lambda c: F.explode(F.sequence(cell(c) - 1, cell(c) + 1))
        probes = todo.withColumn("_level", F.explode(F.array(*map(F.lit, range(level, max(level, top) + 1))))) \
            .withColumn("_cx", around("_x")).withColumn("_cy", around("_y"))
        pairs = probes.join(small(cells, 4 * known["areas"]), ["_level", "_cx", "_cy"]) \
            .select("_x", "_y", "_area", least.alias("_least"), within.alias("_within")).distinct()
        reach = pairs.groupBy("_x", "_y").agg((F.min("_within") + slack).alias("_reach")) \
            .where(F.col("_reach") <= size * 2.0 ** level)
        reach = cut_lineage(reach)
        near = pairs.join(reach, ["_x", "_y"]).where(F.col("_least") <= F.col("_reach")).select("_x", "_y", "_area")
        found.append(cut_lineage(near))
        todo = cut_lineage(todo.join(reach, ["_x", "_y"], "left_anti"))
        if todo.isEmpty():
            break
        level += WIDER
    candidates = reduce(DataFrame.unionByName, found)
    # The exact test goes along all edges of a few areas for each point: spread it over all cores.
    exact = F.round(G.distance_to_rings(F.col("_x"), F.col("_y"), "_rings"), DECIMALS)
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best = candidates.repartition(tasks).join(small(stored.select("_area", "_code", "_rings"), known["edges"]), "_area") \
        .select("_x", "_y", F.struct(exact.alias("distance"), F.col("_code").alias("nearest")).alias("_best")) \
        .groupBy("_x", "_y").agg(F.min("_best").alias("_best"))
    return points.join(best, (F.col(x) == F.col("_x")) & (F.col(y) == F.col("_y"))) \
        .select(*[points[c] for c in points.columns], "_best.nearest", "_best.distance")
