"""Distributed ranking and correlation.

A window ordered over a whole table runs in a single task. ``average_rank``
ranks without that bottleneck: rows are range-partitioned on the value (equal
values land in one partition), ranked inside each partition, and shifted by
the row counts of the partitions before it, a table of one row per
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlight.session import cut_lineage


def average_rank(df: DataFrame, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based ascending rank of ``value``, ties getting the mean of their ranks.

    NULL values are not ranked (rows with NULL ``value`` are dropped).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = cut_lineage(
        df.where(F.col(value).isNotNull()).repartitionByRange(n, value)
        .withColumn("_part", F.spark_partition_id())
    )
    sizes = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    local = Window.partitionBy("_part").orderBy(value)
    ties = Window.partitionBy("_part", value)
    ranked = parted.withColumn("_rank", F.rank().over(local)).withColumn("_ties", F.count(F.lit(1)).over(ties))
    return (
        ranked.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_rank") + (F.col("_ties") - 1) / 2.0).cast("double"))
        .drop("_part", "_rank", "_ties", "_offset")
    )


def spearman(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Spearman rank correlation of ``x`` and ``y`` over rows with both present: ``(n, spearman)``.

    The Pearson correlation of the average ranks; NULL for fewer than three
    rows or when either list is constant.
    """
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(key, x, y)
    rx = average_rank(both.select(key, x), x, "_rx")
    ry = average_rank(both.select(key, y), y, "_ry")
    joined = rx.join(ry, key)
    agg = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("_rx", "_ry").alias("cov"),
        F.stddev_pop("_rx").alias("sx"),
        F.stddev_pop("_ry").alias("sy"),
    )
    # Pearson correlation, computed only when both spreads are positive (a
    # constant list has no correlation, and ANSI mode rejects a zero divisor).
    ok = (F.col("n") >= 3) & (F.col("sx") > 0) & (F.col("sy") > 0)
    return agg.select(F.col("n").cast("bigint").alias("n"),
                      F.when(ok, F.col("cov") / (F.col("sx") * F.col("sy"))).alias("spearman"))
