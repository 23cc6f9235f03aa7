"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a side may hold and still be broadcast. Every broadcast in the package
# goes through `broadcast_if_small`, which counts the side first; beyond the
# limit the planner is left to choose a shuffled join. The session setting
# `searchlight.broadcast.maxRows` overrides it.
DEFAULT_BROADCAST_ROWS = 1_000_000
BROADCAST_ROWS_SETTING = "searchlight.broadcast.maxRows"


def broadcast_limit(spark: SparkSession, max_rows: int) -> int:
    value = spark.conf.get(BROADCAST_ROWS_SETTING, None)
    return int(value) if value else max_rows


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, S3,
    ...). A local session that names none gets a fresh local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        path = tempfile.mkdtemp(prefix="searchlight-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/searchlight/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Survives executor loss: the data is read back from the reliable folder
    instead of being recomputed from the sources.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_all_if_small(dfs: list[DataFrame], max_rows: int = DEFAULT_BROADCAST_ROWS) -> list[DataFrame]:
    """``broadcast_if_small`` for several sides at once, counted in a single job."""
    if not dfs:
        return []
    counts = None
    for i, df in enumerate(dfs):
        c = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        counts = c if counts is None else counts.unionByName(c)
    sizes = {r["i"]: r["n"] for r in counts.collect()}
    limit = broadcast_limit(dfs[0].sparkSession, max_rows)
    return [F.broadcast(df) if sizes[i] <= limit else df for i, df in enumerate(dfs)]


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       materialize: bool = False) -> tuple[DataFrame, bool]:
    """Return ``(broadcast(df), True)`` when ``df`` has at most ``max_rows`` rows.

    The size is counted, not guessed. With ``materialize`` the side is
    checkpointed first so the count and the join read the same rows (use it
    when the side is expensive to recompute). Larger sides are returned
    unchanged for a shuffled join, where adaptive execution can still split
    skewed partitions.
    """
    if materialize:
        df = cut_lineage(df)
    if df.count() <= broadcast_limit(df.sparkSession, max_rows):
        return F.broadcast(df), True
    return df, False
