"""Distributed ranks, k nearest neighbours, components and density clusters against brute force."""

import math
import random

import pandas as pd
from pyspark.sql import functions as F

from searchlight.operators.clustering import dbscan
from searchlight.operators.graph import connected_components, k_nearest
from searchlight.operators.ranking import average_rank, spearman


def test_average_rank_matches_pandas(spark):
    rnd = random.Random(3)
    vals = [(i, float(rnd.randint(0, 30))) for i in range(500)]
    df = spark.createDataFrame(vals, "id int, v double")
    got = {r.id: r.r for r in average_rank(df, "v", "r").collect()}
    want = pd.Series([v for _, v in vals]).rank(method="average")
    assert all(abs(got[i] - want[i]) < 1e-9 for i in range(len(vals)))


def test_spearman_matches_pandas(spark):
    rnd = random.Random(5)
    rows = [(f"k{i}", float(rnd.randint(0, 20)), float(i % 17)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    got = spearman(df, "k", "x", "y").first()
    pdf = pd.DataFrame(rows, columns=["k", "x", "y"])
    assert got.n == 300
    assert abs(got.spearman - pdf["x"].rank().corr(pdf["y"].rank())) < 1e-9
    const = spark.createDataFrame([("a", 1.0, 1.0), ("b", 1.0, 2.0), ("c", 1.0, 3.0)], "k string, x double, y double")
    assert spearman(const, "k", "x", "y").first().spearman is None


def test_k_nearest_matches_brute_force(spark):
    rnd = random.Random(11)
    # Clustered points plus far outliers force the widening search.
    pts = [(f"p{i:03d}", rnd.gauss(0, 0.01), rnd.gauss(0, 0.01)) for i in range(150)]
    pts += [(f"q{i}", 5.0 + i, -3.0) for i in range(3)] + [("dup", pts[0][1], pts[0][2])]
    df = spark.createDataFrame(pts, "id string, x double, y double")
    got = {}
    for r in k_nearest(df, 4).collect():
        got.setdefault(r.id, []).append(r.nbr)
    for pid, x, y in pts:
        others = sorted(((math.hypot(x - ox, y - oy), oid) for oid, ox, oy in pts if oid != pid))
        assert sorted(got[pid]) == sorted(o for _, o in others[:4]), pid


def test_connected_components(spark):
    v = spark.createDataFrame([(c,) for c in "abcdefg"], "id string")
    e = spark.createDataFrame([("b", "a"), ("c", "b"), ("e", "d"), ("g", "g")], "src string, dst string")
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f", "g": "g"}


def test_dbscan_core_border_noise(spark):
    pts = [("a", 0.0, 0.0, 5), ("b", 0.5, 0.0, 1), ("c", 1.4, 0.0, 1), ("d", 10.0, 0.0, 1), ("e", 2.5, 0.0, 9)]
    df = spark.createDataFrame(pts, "id string, x double, y double, w long")
    got = {r.id: (r.cluster, r.core) for r in dbscan(df, eps=1.0, min_weight=6).collect()}
    # a (5+1) and b (1+5+1) are core; c borders b; e is core on its own weight; d is noise.
    assert got == {"a": ("a", True), "b": ("a", True), "c": ("a", False), "e": ("e", True)}


def plain_clusters(pts, eps, least):
    """Clusters by comparing all points."""
    near = {p[0]: [q for q in pts if math.dist(p[1:3], q[1:3]) <= eps] for p in pts}
    core = {i for i, around in near.items() if sum(q[3] for q in around) >= least}
    cluster = {i: i for i in core}
    for _ in core:
        new = {i: min(cluster[q[0]] for q in near[i] if q[0] in core) for i in core}
        if new == cluster:
            break
        cluster = new
    found = {i: (c, True) for i, c in cluster.items()}
    for p in pts:
        to_core = [(math.dist(p[1:3], q[1:3]), q[0]) for q in near[p[0]] if q[0] in core]
        if p[0] not in core and to_core:
            found[p[0]] = (cluster[min(to_core)[1]], False)
    return found


def test_dbscan_matches_all_pairs(spark):
    rnd = random.Random(8)
    # Dense heaps next to each other, some exactly eps apart, and scattered points.
    pts = [(x + rnd.choice([0, 1, 2, 3]) / 8, y + rnd.choice([0, 1, 2, 3]) / 8) for x, y in
           [(0, 0), (1.25, 0), (2.75, 0.5), (5, 5), (6.5, 5)] for _ in range(40)]
    pts += [(rnd.uniform(-2, 9), rnd.uniform(-2, 9)) for _ in range(120)]
    pts = [(i, x, y, rnd.randint(1, 3)) for i, (x, y) in enumerate(dict.fromkeys(pts))]
    df = spark.createDataFrame([(i, float(x), float(y), w) for i, x, y, w in pts], "id int, x double, y double, w long")
    for eps, least in ((1.0, 12), (0.5, 6)):
        assert {r.id: (r.cluster, r.core) for r in dbscan(df, eps, least).collect()} == plain_clusters(pts, eps, least)


def test_dbscan_lists_no_pairs_of_a_dense_cell(spark):
    # 100,000 points in one cell would give 5 billion pairs.
    df = spark.range(100_000).select("id", (F.rand(1) / 4).alias("x"), (F.rand(2) / 4).alias("y"), F.lit(1).alias("w"))
    assert dbscan(df, 1.0, 50).groupBy("cluster", "core").count().collect() == [(0, True, 100_000)]


def test_connected_components_long_chain(spark):
    n = 64
    ids = [f"v{i:03d}" for i in range(n)]
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    # A path listed from its far end, the worst case for label propagation.
    e = spark.createDataFrame([(ids[i + 1], ids[i]) for i in reversed(range(n - 1))], "src string, dst string")
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    assert set(got.values()) == {"v000"} and len(got) == n
