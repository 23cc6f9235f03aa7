"""Repair of the raw stop table and its load ledger after interrupted loads.

A batch that was loaded n times left n copies of each of its rows. The repair
keeps one copy of each n, so repeats within a batch stay, and gives every
force-month with rows exactly one ledger row. Force-months without rows lose
theirs and are pending again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlight.plans.reports import row_fingerprint
from searchlight.session import broadcast_if_small
from searchlight.sources.tables import table_path

COPIES_AT_ONCE = 10_000


def times_loaded(raw: DataFrame) -> DataFrame:
    """``(_force, _month, _times)`` of the force-months that were loaded more than once."""
    per_row = raw.select("force_name", "month", row_fingerprint(raw.columns).alias("_fp")) \
        .groupBy("force_name", "month", "_fp").count()
    return per_row.groupBy(F.col("force_name").alias("_force"), F.col("month").alias("_month")) \
        .agg(F.min("count").alias("_times")).where("_times > 1")


def without_repeated_loads(raw: DataFrame) -> DataFrame:
    """``raw`` with each batch once. Only rows of repeated batches are shuffled."""
    repeated, _ = broadcast_if_small(times_loaded(raw), materialize=True)
    same_pair = F.col("force_name").eqNullSafe(F.col("_force")) & F.col("month").eqNullSafe(F.col("_month"))
    kept = raw.join(repeated, same_pair).groupBy(*raw.columns, "_times").agg(F.count(F.lit(1)).alias("_copies")) \
        .withColumn("_kept", F.ceil(F.col("_copies") / F.col("_times")))
    # Copies are written out in two steps, so that no array grows with their number.
    last = F.least(F.col("_start") + COPIES_AT_ONCE - 1, F.col("_kept"))
    kept = kept.withColumn("_start", F.explode(F.sequence(F.lit(1).cast("long"), "_kept", F.lit(COPIES_AT_ONCE).cast("long")))) \
        .withColumn("_copy", F.explode(F.sequence("_start", last)))
    return raw.join(repeated, same_pair, "left_anti").unionByName(kept.select(raw.columns))


def repair_load_state(raw: DataFrame, ledger: DataFrame, endpoint: str, folder: str) -> DataFrame:
    """Write the repaired ``stop_records`` and ``load_ledger`` into the new ``folder``; report what changed.

    One row per force-month whose number of raw or ledger rows changes. A kept
    ledger row is the latest of its force-month; a missing one gets the time of
    the repair. Ledger rows of other endpoints stay.
    """
    spark = raw.sparkSession
    without_repeated_loads(raw).write.parquet(table_path(folder, "stop_records"))
    repaired = spark.read.parquet(table_path(folder, "stop_records"))
    own = F.col("endpoint").eqNullSafe(F.lit(endpoint))
    time = ledger.schema["timestamp"].dataType

    def counted(rows: DataFrame, force: str, name: str, latest=F.lit(None)) -> DataFrame:
        return rows.groupBy(F.col(force).alias("force"), "month").agg(
            F.count(F.lit(1)).alias(name), F.max(latest.cast(time)).alias("timestamp"))

    # Counts are stacked and summed, not joined, so a NULL force or month is a key like any other.
    parts = counted(raw, "force_name", "rows_before") \
        .unionByName(counted(repaired, "force_name", "rows_after"), allowMissingColumns=True) \
        .unionByName(counted(ledger.where(own), "force", "ledger_before", F.col("timestamp")), allowMissingColumns=True)
    number = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    state = parts.groupBy("force", "month").agg(
        *map(number, ("rows_before", "rows_after", "ledger_before")), F.max("timestamp").alias("timestamp"))
    entries = state.where("rows_after > 0").select(
        "month", "force", F.lit(endpoint).alias("endpoint"),
        F.coalesce("timestamp", F.current_timestamp().cast(time)).alias("timestamp"))
    ledger.where(~own).unionByName(entries, allowMissingColumns=True).write.parquet(table_path(folder, "load_ledger"))
    return state.select("force", "month", "rows_before", "rows_after", "ledger_before",
                        (F.col("rows_after") > 0).cast("bigint").alias("ledger_after")) \
        .where("rows_before != rows_after OR ledger_before != ledger_after")
