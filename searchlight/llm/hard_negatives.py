"""Hard negatives for training an embedding: rows of another label that are nearly as close as a true match.

For each anchor the closest rows of its own label are its positives. A hard
negative of a positive is a row of another label whose score lies between
``MARGIN`` times the positive's score and that score itself. Scores are inner
products of integer vectors, so they are exact and ties can be told.

The rows are kept in a multiway tree (after the GNAT). Each node has a few split
points, and a row goes to the closest of them. The node remembers, for each split
point and each of its sibling subtrees, the range of distances from the point to
the rows there. A search for scores in a window is a search for rows whose
distance from the anchor lies in an annulus; a subtree is left out as soon as its
range around any split point cannot meet that annulus. What is left is compared
exactly. The tree is planned from a sample of at most ``SAMPLE_ROWS`` rows, but
holds all rows, and its ranges come from all of them.

Inner products have no metric of their own. Each row therefore gets one more
component that brings all rows to the same length; an anchor has 0 there. Then a
higher score is a smaller distance.

Rows without label or vector, or with a component that is missing or not
finite, take no part. Vectors of unequal length are filled up with zeros. Of rows
that share an id, the one with the smallest label and vector counts. Scores are
exact below 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlight.session import cut_lineage

MARGIN = (80, 100)        # a negative has at least this share of its positive's score
POSITIVES = 5
NEGATIVES = 5
SCALE = 256               # steps of a component for each unit
SAMPLE_ROWS = 10_000
SPLIT_POINTS = 8
LEAF_ROWS = 2_000
ANCHORS_AT_ONCE = 20_000  # anchors sent to all tasks in one pass over the rows
SCORES_AT_ONCE = 4_000_000

PLACED = ("leaf int, id long, label long, vector binary, node int, point int, child int, low double, high double")

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class SplitTree:
    """The split points of all nodes. A child is a node, or a leaf if its number is negative (``-1 - leaf``)."""

    def __init__(self, sample: np.ndarray, rows_each: float, longest: float, seed: int = 11):
        self.longest = longest
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self.ranges: dict[int, np.ndarray] = {}
        self.root = self.grow(self.lift(sample), rows_each, np.random.default_rng(seed))

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` with the component that makes them all equally long."""
        return np.hstack([vectors, np.sqrt(np.maximum(self.longest - (vectors ** 2).sum(axis=1), 0))[:, None]])

    def grow(self, sample: np.ndarray, rows_each: float, rng: np.random.Generator) -> int:
        if len(sample) * rows_each > LEAF_ROWS and len(sample) > 4 * SPLIT_POINTS:
            # Split points far from each other, out of a few random rows.
            offered = sample[rng.choice(len(sample), 3 * SPLIT_POINTS, replace=False)]
            chosen = [0]
            nearest = distances(offered, offered[:1])[:, 0]
            while len(chosen) < SPLIT_POINTS and nearest.max() > 0:
                chosen.append(int(nearest.argmax()))
                nearest = np.minimum(nearest, distances(offered, offered[chosen[-1:]])[:, 0])
            own = distances(sample, offered[chosen]).argmin(axis=1)
            if len(chosen) > 1 and np.bincount(own).max() < len(sample):
                node = len(self.points)
                self.points.append(offered[chosen])
                self.children.append([])
                self.children[node] = [self.grow(sample[own == n], rows_each, rng) for n in range(len(chosen))]
                return node
        self.leaves += 1
        return -self.leaves

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The leaf of each row, and by node the ``[point, child]`` ranges of distances that these rows add."""
        vectors = self.lift(vectors)
        at = np.full(len(vectors), self.root)
        ranges = {}
        for node, (points, children) in enumerate(zip(self.points, self.children)):  # parents come first
            rows = np.flatnonzero(at == node)
            if len(rows):
                far = distances(vectors[rows], points)
                own = far.argmin(axis=1)
                at[rows] = np.array(children)[own]
                ranges[node] = np.full((len(points), len(points), 2), [np.inf, -np.inf])
                for child in np.unique(own):
                    inside = far[own == child]
                    ranges[node][:, child] = np.stack([inside.min(axis=0), inside.max(axis=0)], axis=1)
        return -1 - at, ranges

    def visits(self, anchors: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Whether a leaf may hold rows at a distance from ``near`` to ``far`` of an anchor: ``[anchor, leaf]``."""
        slack = 1e-6 * np.sqrt(self.longest)  # for rounding
        reached = np.zeros((len(anchors), len(self.points) + 1), bool)
        found = np.zeros((len(anchors), self.leaves), bool)
        if self.root < 0:
            found[:] = True
            return found
        anchors = np.hstack([anchors, np.zeros((len(anchors), 1))])
        reached[:, self.root] = True
        for node, (points, children) in enumerate(zip(self.points, self.children)):
            rows = np.flatnonzero(reached[:, node])
            if not len(rows) or node not in self.ranges:
                continue
            to_point = distances(anchors[rows], points)[:, :, None]
            low, high = self.ranges[node][None, :, :, 0], self.ranges[node][None, :, :, 1]
            closest = np.maximum(np.maximum(to_point - high, low - to_point), 0).max(axis=1)
            furthest = (to_point + high).min(axis=1)
            open_ = (closest <= far[rows, None] + slack) & (furthest >= near[rows, None] - slack)
            for n, child in enumerate(children):
                (found if child < 0 else reached)[rows, -1 - child if child < 0 else child] = open_[:, n]
        return found

    def radius(self, anchors: np.ndarray, score: np.ndarray) -> np.ndarray:
        """The distance at which a row has this score."""
        return np.sqrt(np.maximum((anchors ** 2).sum(axis=1) + self.longest - 2 * score, 0))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T, 0))


def matrix(packed: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), "<i8").reshape(-1, width).astype(np.float64)


def integer_rows(rows: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``(id, label, vector)`` of the rows that take part, once for each id; components are whole numbers."""
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    found = rows.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & usable).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    repeated = cut_lineage(found.groupBy("id").count().where("count > 1").select("id"))
    if repeated.isEmpty():
        return found
    once = found.join(repeated, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r"))
    return found.join(repeated, "id", "left_anti").unionByName(once.select("id", "r.label", "r.vector"))


def packed_rows(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` with their vectors as bytes."""

    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda v: np.pad(np.asarray(v, "<i8"), (0, width - len(v))).tobytes())

    return rows.withColumn("vector", pack("vector"))


def place_rows(rows: DataFrame, tree: SplitTree, width: int, copies: int) -> DataFrame:
    """All rows with their leaves, and the ranges of distances (rows with a ``node``).

    Of rows alike in vector and label only the first few can ever be among the
    closest, since ties go to the smaller id. Further copies are left out here.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("id").groupby(["vector", "label"], sort=False).head(copies)
            leaf, ranges = tree.place(matrix(batch["vector"], width))
            yield batch.assign(leaf=leaf, node=None, point=None, child=None, low=None, high=None)[[c.split()[0] for c in PLACED.split(", ")]]
            measured = [(node, point, child, *found[point, child]) for node, found in ranges.items()
                        for point in range(len(found)) for child in range(len(found)) if found[point, child, 0] <= found[point, child, 1]]
            yield pd.DataFrame(measured, columns=["node", "point", "child", "low", "high"]).assign(
                leaf=None, id=None, label=None, vector=None)[[c.split()[0] for c in PLACED.split(", ")]]

    return rows.mapInPandas(place, PLACED)


def best_of(anchor: np.ndarray, row: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each anchor, ties by smaller id."""
    order = np.lexsort((ids[row], -score, anchor))
    starts = np.flatnonzero(np.diff(anchor[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[place < most]


def search(placed: DataFrame, tree: SplitTree, width: int, anchors: pd.DataFrame, same_label: bool, most: int) -> DataFrame:
    """``(anchor, goal, id, score)``: candidates for the ``most`` highest scores of each goal.

    A goal is a row of ``anchors`` (``id, label, vector, low, high``): the scores from
    ``low`` to ``high`` of rows that have the anchor's label, or another one. Each task
    gives its own best rows, so the highest of all are among them.
    """
    shared = placed.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        goals = shared.value
        vectors, own = matrix(goals["vector"], width), goals["id"].to_numpy()
        labels, low, high = (goals[c].to_numpy() for c in ("label", "low", "high"))
        visits = tree.visits(vectors, tree.radius(vectors, high), tree.radius(vectors, low))
        best = pd.DataFrame({"goal": [], "id": [], "score": []}, dtype="int64")
        for batch in batches:
            found = [best]
            for leaf, rows in batch.groupby("leaf"):
                visiting = np.flatnonzero(visits[:, leaf])
                step = max(1, SCORES_AT_ONCE // max(1, len(visiting)))
                for at in range(0, len(rows) if len(visiting) else 0, step):
                    part = rows.iloc[at:at + step]
                    ids = part["id"].to_numpy()
                    scores = vectors[visiting] @ matrix(part["vector"], width).T
                    alike = labels[visiting, None] == part["label"].to_numpy()
                    fits = (scores >= low[visiting, None]) & (scores <= high[visiting, None]) & (alike == same_label)
                    goal, row = np.nonzero(fits & (own[visiting, None] != ids))
                    score = scores[goal, row].astype(np.int64)
                    chosen = best_of(goal, row, score, ids, most)
                    found.append(pd.DataFrame({"goal": visiting[goal[chosen]], "id": ids[row[chosen]], "score": score[chosen]}))
            if len(found) > 1:
                best = pd.concat(found, ignore_index=True)
                best = best.iloc[best_of(best["goal"].to_numpy(), np.arange(len(best)), best["score"].to_numpy(), best["id"].to_numpy(), most)]
        yield best.assign(anchor=own[best["goal"].to_numpy()])[["anchor", "goal", "id", "score"]]

    return placed.where(F.col("leaf").isNotNull()).select("leaf", "id", "label", "vector") \
        .mapInPandas(scan, "anchor long, goal long, id long, score long")


def highest(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` highest scores of each goal, with their ``rank`` from 1."""
    order = Window.partitionBy("goal").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def lowest_needed(anchors: DataFrame, sample: pd.DataFrame, width: int, most: int) -> DataFrame:
    """``anchors`` with ``low``: a score that their ``most`` best rows reach, as the sample shows."""
    shared = anchors.sparkSession.sparkContext.broadcast(sample)

    @F.pandas_udf("double")
    def low(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        others = matrix(shared.value["vector"], width)
        for ids, labels, vectors in batches:
            result = np.full(len(ids), -np.inf)
            own = matrix(vectors, width)
            for at in range(0, len(ids), 200):
                here = slice(at, at + 200)
                fits = (labels.to_numpy()[here, None] == shared.value["label"].to_numpy()) & (ids.to_numpy()[here, None] != shared.value["id"].to_numpy())
                if len(others) >= most:
                    result[here] = np.partition(np.where(fits, own[here] @ others.T, -np.inf), -most, axis=1)[:, -most]
            yield pd.Series(result)

    return anchors.withColumn("low", low("id", "label", "vector"))


def mine(rows: DataFrame, anchors: Column, id_column: str = "vec_id", vector_column: str = "embedding",
         label_column: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows where ``anchors`` holds.

    ``rank`` numbers the negatives of a positive from the highest score down.
    """
    spark = rows.sparkSession
    usable = integer_rows(rows, id_column, vector_column, label_column)
    width = usable.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return spark.createDataFrame([], RESULT)
    usable = cut_lineage(packed_rows(usable, width))
    length = F.pandas_udf(lambda v: pd.Series((matrix(v, width) ** 2).sum(axis=1)), "double")
    size = usable.agg(F.count(F.lit(1)).alias("rows"), F.max(length("vector")).alias("longest")).first()
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()
    tree = SplitTree(matrix(sample["vector"], width), size["rows"] / max(1, len(sample)), size["longest"] or 0.0)
    placed = place_rows(usable, tree, width, max(positives, negatives) + 1)
    placed = cut_lineage(placed.repartitionByRange(F.coalesce("leaf", F.lit(-1)), F.xxhash64("id")).sortWithinPartitions("leaf"))
    ranges = placed.where(F.col("node").isNotNull()).groupBy("node", "point", "child").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    tree.ranges = {n: np.full((len(points), len(points), 2), [np.inf, -np.inf]) for n, points in enumerate(tree.points)}
    for r in ranges.collect():  # a few for each node of the tree
        tree.ranges[r["node"]][r["point"], r["child"]] = r["low"], r["high"]

    queries = rows.where(anchors).select(F.col(id_column).cast("long").alias("id")).distinct()
    queries = cut_lineage(lowest_needed(usable.join(queries, "id", "left_semi"), sample, width, positives))
    blocks = queries.count() // ANCHORS_AT_ONCE + 1
    results = []
    for block in range(blocks):
        goals = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas().assign(high=np.inf)
        close = cut_lineage(highest(search(placed, tree, width, goals, True, positives), positives))
        found = close.toPandas()
        windows = goals.drop(columns=["low", "high"]).iloc[found["goal"].to_numpy()].reset_index(drop=True)
        # A score below 0 gives an empty window, and no row.
        windows = windows.assign(positive=found["id"], high=found["score"], low=-(-found["score"] * MARGIN[0] // MARGIN[1]))
        hard = highest(search(placed, tree, width, windows, False, negatives), negatives)
        names = spark.createDataFrame(windows[["positive", "high"]].reset_index(names="goal"), "goal long, positive long, high long") \
            if len(windows) else spark.createDataFrame([], "goal long, positive long, high long")
        results.append(hard.join(F.broadcast(names), "goal").select(
            F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
            F.col("high").alias("positive_score"), F.col("score").alias("negative_score")))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
