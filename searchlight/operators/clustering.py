"""Density-based clustering of weighted points (DBSCAN on a grid).

Points are distinct locations with a weight (the stops recorded there). A point is
a core point when the weight within ``eps`` (itself included) reaches
``min_weight``; clusters are the connected components of core points within
``eps`` of each other, and another point within ``eps`` of a core point joins the
cluster of its nearest one.

Cells are so small that all points of one are within ``eps`` of each other. A cell
that holds ``min_weight`` by itself is dense: all its points are core points of one
cluster, so it counts as a single node and its pairs are never listed. What other
cells hold is limited by that weight, and only their points are compared one by one.
Whether two dense cells touch is found by halving them again and again: boxes that
lie wholly within ``eps`` settle it, boxes further apart are dropped, and only the
others are halved once more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlight.operators.graph import connected_components
from searchlight.session import cut_lineage

REACH = 2  # cells within eps of a cell, in each direction


def sparse_neighbours(pts: DataFrame, eps: float) -> DataFrame:
    """``(id, nbr, dist, nbr_w, nbr_cell)``: points within ``eps`` of those outside dense cells; ``nbr_cell`` is NULL outside them."""
    around = F.explode(F.sequence(F.lit(-REACH), F.lit(REACH)))
    probe = pts.where("cell IS NULL").select("id", "x", "y", "cx", "cy", around.alias("dx")) \
        .select("id", "x", "y", (F.col("cx") + F.col("dx")).alias("ncx"), "cy", around.alias("dy")) \
        .select("id", "x", "y", "ncx", (F.col("cy") + F.col("dy")).alias("ncy"))
    other = pts.select(F.col("id").alias("nbr"), F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("w").alias("nbr_w"),
                       F.col("cell").alias("nbr_cell"), F.col("cx").alias("ncx"), F.col("cy").alias("ncy"))
    d = F.sqrt((F.col("x") - F.col("nx")) ** 2 + (F.col("y") - F.col("ny")) ** 2)
    return probe.join(other, ["ncx", "ncy"]).where((F.col("id") != F.col("nbr")) & (d <= eps)) \
        .select("id", "nbr", d.alias("dist"), "nbr_w", "nbr_cell")


def touching_cells(dense: DataFrame, eps: float, side: float) -> DataFrame:
    """``(src, dst)``: dense cells with points within ``eps`` of each other."""
    cells = dense.groupBy("cell").agg(F.first("cx").alias("cx"), F.first("cy").alias("cy"))
    around = F.explode(F.sequence(F.lit(-REACH), F.lit(REACH)))
    near = cells.select(F.col("cell").alias("a"), "cx", "cy", around.alias("dx")).select("a", "cx", "cy", "dx", around.alias("dy")) \
        .select("a", (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy")) \
        .join(cells.withColumnRenamed("cell", "b"), ["cx", "cy"]).where("a < b")
    place = lambda c, level: F.floor(F.col(c) / F.lit(side / 2 ** level)).cast("long")
    # The part of a cell that a pair is about, at the level before.
    todo = near.join(cells.select(F.col("cell").alias("a"), F.col("cx").alias("ax"), F.col("cy").alias("ay")), "a") \
        .select("a", "b", "ax", "ay", F.col("cx").alias("bx"), F.col("cy").alias("by"))
    found, level = [], 0
    while True:
        level += 1
        halves = dense.groupBy("cell", place("x", level).alias("hx"), place("y", level).alias("hy")).agg(
            F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
        halves = halves.withColumns({"px": F.floor(F.col("hx") / 2), "py": F.floor(F.col("hy") / 2)})
        of = lambda s: halves.select(F.col("cell").alias(s), F.col("px").alias(f"{s}x"), F.col("py").alias(f"{s}y"), F.struct(
            "hx", "hy", "x0", "x1", "y0", "y1").alias(f"{s}_half"))
        gap = lambda lo, hi: F.greatest(F.col(f"a_half.{lo}") - F.col(f"b_half.{hi}"), F.col(f"b_half.{lo}") - F.col(f"a_half.{hi}"))
        apart = lambda lo, hi: F.greatest(gap(lo, hi), F.lit(0.0))
        span = lambda lo, hi: F.greatest(F.col(f"a_half.{hi}") - F.col(f"b_half.{lo}"), F.col(f"b_half.{hi}") - F.col(f"a_half.{lo}"))
        pairs = cut_lineage(todo.join(of("a"), ["a", "ax", "ay"]).join(of("b"), ["b", "bx", "by"]).select(
            "a", "b", F.col("a_half.hx").alias("ax"), F.col("a_half.hy").alias("ay"), F.col("b_half.hx").alias("bx"),
            F.col("b_half.hy").alias("by"), F.sqrt(apart("x0", "x1") ** 2 + apart("y0", "y1") ** 2).alias("least"),
            F.sqrt(span("x0", "x1") ** 2 + span("y0", "y1") ** 2).alias("most")).where(F.col("least") <= eps))
        settled = cut_lineage(pairs.where(F.col("most") <= eps).select("a", "b").distinct())
        found.append(settled)
        todo = pairs.join(settled, ["a", "b"], "left_anti").drop("least", "most")
        if todo.isEmpty():
            return reduce(DataFrame.unionByName, found).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def dbscan(points: DataFrame, eps: float, min_weight: float) -> DataFrame:
    """``(id, cluster, core)`` for points in a cluster; ``cluster`` is its smallest core id. Noise is left out."""
    side = eps / 1.5  # its diagonal is shorter than eps, with room for rounding
    cells = points.select("id", "x", "y", "w").withColumns({"cx": F.floor(F.col("x") / side), "cy": F.floor(F.col("y") / side)})
    dense = cells.groupBy("cx", "cy").agg(F.sum("w").alias("_w"), F.min("id").alias("cell")).where(F.col("_w") >= min_weight).drop("_w")
    # A dense cell goes by the smallest id in it.
    pts = cut_lineage(cells.join(dense, ["cx", "cy"], "left"))
    near = sparse_neighbours(pts, eps)
    # Of a dense cell, a point needs only its weight within eps and the nearest point there.
    cell_near = cut_lineage(near.where("nbr_cell IS NOT NULL").groupBy("id", "nbr_cell").agg(
        F.sum("nbr_w").alias("nbr_w"), F.min(F.struct("dist", "nbr")).alias("nearest")))
    pairs = cut_lineage(near.where("nbr_cell IS NULL").drop("nbr_cell"))
    around = pairs.select("id", "nbr_w").unionByName(cell_near.select("id", "nbr_w")).groupBy("id").agg(F.sum("nbr_w").alias("_nw"))
    core = cut_lineage(pts.where("cell IS NULL").join(around, "id", "left")
                       .where(F.col("w") + F.coalesce("_nw", F.lit(0)) >= min_weight).select("id"))
    in_cells = pts.where("cell IS NOT NULL")
    edges = pairs.join(core, "id", "left_semi").join(core.withColumnRenamed("id", "nbr"), "nbr", "left_semi") \
        .select(F.col("id").alias("src"), F.col("nbr").alias("dst")) \
        .unionByName(cell_near.join(core, "id", "left_semi").select(F.col("id").alias("src"), F.col("nbr_cell").alias("dst"))) \
        .unionByName(touching_cells(in_cells, eps, side))
    nodes = in_cells.select(F.col("cell").alias("id")).distinct().unionByName(core)
    comp = cut_lineage(connected_components(nodes, edges))
    cluster = F.col("component").alias("cluster")
    members = in_cells.select("id", "cell").join(comp.withColumnRenamed("id", "cell"), "cell").select("id", cluster) \
        .unionByName(core.join(comp, "id").select("id", cluster))
    to_core = pairs.select("id", "dist", "nbr", F.col("nbr").alias("node")) \
        .unionByName(cell_near.select("id", "nearest.dist", "nearest.nbr", F.col("nbr_cell").alias("node")))
    border = to_core.join(core, "id", "left_anti").join(comp.withColumnRenamed("id", "node"), "node") \
        .withColumn("_r", F.row_number().over(Window.partitionBy("id").orderBy("dist", "nbr"))) \
        .where("_r = 1").select("id", cluster)
    return members.withColumn("core", F.lit(True)).unionByName(border.withColumn("core", F.lit(False)))
