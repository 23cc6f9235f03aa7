"""Graph and neighbourhood operators on DataFrames.

* ``connected_components``: minimum-label propagation with pointer jumping.
  Each round offers every vertex its neighbours' labels (one join and one
  aggregation over the edges), then lets each vertex adopt its label's own
  label, which halves label chains, so long paths need about log(length)
  rounds rather than length. Labels are checkpointed every round so the
  lineage stays one round long.
* ``k_nearest``: exact k nearest neighbours on the plane through a grid.
  Each point looks at the cells around its own; when the k-th candidate is
  not provably nearer than anything outside the searched block, the point
  is searched again over a block twice as wide, until every point is exact.
* ``nearest_in_space``: the same for any number of coordinates. Here the cells
  double in size, so a lonely point never looks at more than its neighbouring cells.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlight.session import cut_lineage


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """``(id, component)``: each vertex labelled with the smallest id of its component.

    ``vertices`` has ``id``; ``edges`` has ``src`` and ``dst`` (undirected).
    """
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .where(F.col("src") != F.col("dst")).distinct()
    und = cut_lineage(und)
    labels = cut_lineage(vertices.select("id", F.col("id").alias("component")).distinct())
    for _ in range(max_rounds):
        offered = und.join(labels, und["src"] == labels["id"]).select(F.col("dst").alias("id"), "component")
        hooked = labels.unionByName(offered).groupBy("id").agg(F.min("component").alias("component"))
        parent = hooked.select(F.col("id").alias("_pid"), F.col("component").alias("_pc"))
        jumped = hooked.join(parent, hooked["component"] == parent["_pid"], "left").select(
            "id", F.least("component", F.coalesce("_pc", "component")).alias("component"))
        new = cut_lineage(jumped)
        changed = new.join(labels.withColumnRenamed("component", "_old"), "id") \
            .where(F.col("component") < F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def _grid_size(points: DataFrame, k: int) -> tuple[float, float, float, float, float]:
    b = points.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"),
                   F.max("y").alias("y1"), F.count(F.lit(1)).alias("n")).first()
    extent = max(b["x1"] - b["x0"], b["y1"] - b["y0"], 1e-9)
    area = max((b["x1"] - b["x0"]) * (b["y1"] - b["y0"]), extent * extent * 1e-6)
    cell = max((area * max(k, 1) / max(b["n"], 1)) ** 0.5, extent * 1e-6)
    return cell, extent, b["x0"], b["y0"], b["n"]


def k_nearest(points: DataFrame, k: int) -> DataFrame:
    """Exact ``k`` nearest other points: ``(id, nbr, dist)``, ties broken by ``nbr`` ascending.

    ``points`` has ``id``, ``x`` and ``y``. Points with fewer than ``k``
    others get all of them.
    """
    cell, extent, _x0, _y0, _n = _grid_size(points, k)
    pts = cut_lineage(points.select("id", "x", "y")
                      .withColumn("cx", F.floor(F.col("x") / cell)).withColumn("cy", F.floor(F.col("y") / cell)))
    found = None
    todo = pts
    reach = 1
    while True:
        offsets = F.sequence(F.lit(-reach), F.lit(reach))
        probes = todo.select("id", "x", "y", "cx", "cy", F.explode(offsets).alias("dx")) \
            .select("id", "x", "y", (F.col("cx") + F.col("dx")).alias("ncx"), "cy", F.explode(offsets).alias("dy")) \
            .select("id", "x", "y", "ncx", (F.col("cy") + F.col("dy")).alias("ncy"))
        cand = probes.join(pts.select(F.col("id").alias("nbr"), F.col("x").alias("nx"), F.col("y").alias("ny"),
                                      F.col("cx").alias("ncx"), F.col("cy").alias("ncy")), ["ncx", "ncy"]) \
            .where(F.col("nbr") != F.col("id")) \
            .select("id", "nbr", F.sqrt((F.col("x") - F.col("nx")) ** 2 + (F.col("y") - F.col("ny")) ** 2).alias("dist"))
        order = Window.partitionBy("id").orderBy("dist", "nbr")
        top = cand.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k)
        per = top.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.max("dist").alias("_kth"))
        # Exact when k candidates were found strictly inside the searched radius,
        # or when the block already covers every point.
        covers_all = (reach - 1) * cell >= extent
        done_ids = per.where((F.col("_n") >= k) & (F.col("_kth") < reach * cell)) if not covers_all else per
        resolved = cut_lineage(top.join(done_ids.select("id"), "id", "left_semi").drop("_r"))
        found = resolved if found is None else found.unionByName(resolved)
        if covers_all:
            return found
        todo = cut_lineage(todo.join(done_ids.select("id"), "id", "left_anti"))
        if todo.isEmpty():
            return found
        reach *= 2


def nearest_in_space(points: DataFrame, coordinates: Sequence[str], k: int, decimals: int = 9) -> DataFrame:
    """Exact ``k`` nearest other points (all if fewer): ``(id, nbr, dist)``, ties broken by ``nbr`` ascending.

    Distances are rounded to ``decimals`` before they are compared.
    """
    size = points.agg(F.count(F.lit(1)).alias("n"), F.greatest(
        F.lit(0.0), *[F.max(c) - F.min(c) for c in coordinates]).alias("extent")).first()
    cell = max(size["extent"] / max(size["n"] / k, 1) ** (1 / len(coordinates)), 10.0 ** -decimals)
    todo, parts = points, []
    while True:
        at = [F.floor(F.col(c) / cell) for c in coordinates]
        cells = [f"_cell{i}" for i in range(len(at))]
        probes = reduce(lambda rows, c: rows.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1))),
                        cells, todo.withColumns(dict(zip(cells, at))))
        others = points.select(F.col("id").alias("nbr"), *[F.col(c).alias(f"_{c}") for c in coordinates],
                               *[a.alias(c) for a, c in zip(at, cells)])
        apart = F.sqrt(reduce(lambda a, b: a + b, [(F.col(c) - F.col(f"_{c}")) ** 2 for c in coordinates]))
        near = probes.join(others, cells).where("id <> nbr").select("id", "nbr", F.round(apart, decimals).alias("dist"))
        top = near.withColumn("_rank", F.row_number().over(Window.partitionBy("id").orderBy("dist", "nbr"))).where(F.col("_rank") <= k)
        if cell > size["extent"]:  # neighbouring cells now hold every point
            return reduce(DataFrame.unionByName, parts, top.drop("_rank"))
        # Points outside the neighbouring cells are at least a cell away.
        top = cut_lineage(top)
        sure = top.where((F.col("_rank") == k) & (F.col("dist") < cell - 10.0 ** -decimals)).select("id")
        parts.append(top.join(sure, "id", "left_semi").drop("_rank"))
        todo = cut_lineage(todo.join(sure, "id", "left_anti"))
        if todo.isEmpty():
            return reduce(DataFrame.unionByName, parts)
        cell *= 2
