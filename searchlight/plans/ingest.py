"""Loading landed stop batches into the raw stop table.

The raw stop table is kept as a *base* (rows of earlier loads, never
rewritten) plus a *delta* folder this store owns, partitioned by
``force_name`` and ``month``. A load writes only the partitions of the pairs
it loads, with dynamic partition overwrite; a reader sees the base rows of
every pair the delta does not hold, plus the delta rows. A pair reloaded
with an empty batch is written as a single tombstone row, so one partition
write both replaces and empties it. Nothing already stored is copied, so a
load costs what it loads, not the size of the table.

``compact`` merges the files of all loads so far into one table, from which later
loads are again kept apart. Readers see the merged table once it is complete;
the files it was made of stay, for those still reading them.

The ledger works the same way: the base ledger plus appended rows.

One process at a time may load into a store or compact it.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlight.operators import incremental as inc
from searchlight.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small, cut_lineage
from searchlight.sources import landed
from searchlight.sources.versions import Warehouse

log = logging.getLogger(__name__)

TOMBSTONE = "_tombstone"
PAIR = ["force_name", "month"]


class RawStopStore:
    """The raw stop table and its load ledger."""

    def __init__(self, spark: SparkSession, base: DataFrame | None, base_ledger: DataFrame | None, path: str):
        self.spark = spark
        self.base = base
        self.base_ledger = base_ledger
        self.path = path.rstrip("/")
        self.ledger_path = f"{self.path}/ledger"
        self.tables = Warehouse(spark, self.path)
        current = self.tables.release()[1]
        self.merged_path = f"{self.path}/{current['merged'][0]}" if current else None
        self.delta_path = f"{self.path}/{current['delta'][0] if current else 'delta'}"

    # -- reading ------------------------------------------------------------

    def _exists(self, p: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jp = jvm.org.apache.hadoop.fs.Path(p)
        fs = jp.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jvm.org.apache.hadoop.fs.Path(p + "/_SUCCESS")) or (
            fs.exists(jp) and len(fs.listStatus(jp)) > 0)

    def delta(self) -> DataFrame | None:
        if not self._exists(self.delta_path):
            return None
        # With its own types given, Spark does not read a force id like 007 as a number.
        # Files of different loads can have different columns.
        found = self.spark.read.option("mergeSchema", "true").parquet(self.delta_path)
        types = ", ".join(f"`{c}` {'string' if c in PAIR else t}" for c, t in found.dtypes)
        return self.spark.read.schema(types).parquet(self.delta_path)

    def loaded(self, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame | None:
        """The rows of all loads with their tombstones: merged ones that no later load replaces, then the delta."""
        delta = self.delta()
        if self.merged_path is None:
            return delta
        merged = self.spark.read.parquet(self.merged_path)
        if delta is None:
            return merged
        replaced, _ = broadcast_if_small(delta.select(*PAIR).distinct(), broadcast_rows)
        return merged.join(replaced, PAIR, "left_anti").unionByName(delta, allowMissingColumns=True)

    def read(self, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
        """Current raw rows: base rows of pairs that no load replaces, then loaded rows."""
        delta = self.loaded(broadcast_rows)
        if delta is None:
            return self.base
        replaced, _ = broadcast_if_small(delta.select(*PAIR).distinct(), broadcast_rows)
        rows = delta.where(F.col(TOMBSTONE).isNull()).drop(TOMBSTONE)
        if self.base is None:
            return rows
        kept = self.base.join(replaced, PAIR, "left_anti")
        return kept.unionByName(rows, allowMissingColumns=True)

    def columns(self) -> list[str]:
        cols = list(self.base.columns) if self.base is not None else list(PAIR)
        delta = self.loaded()
        if delta is not None:
            cols += [c for c in delta.columns if c not in cols and c != TOMBSTONE]
        return cols

    def ledger(self, exclude_runs_like: str | None = None) -> DataFrame:
        """Base ledger plus appended rows; ``exclude_runs_like`` drops appended runs matching a LIKE pattern."""
        parts = [d for d in (self.base_ledger,) if d is not None]
        if self._exists(self.ledger_path):
            appended = self.spark.read.parquet(self.ledger_path)
            if exclude_runs_like:
                appended = appended.where(~F.col("run").cast("string").like(exclude_runs_like))
            parts.append(appended)
        if not parts:
            return self.spark.createDataFrame([], "month string, force string, endpoint string, timestamp timestamp_ntz")
        out = parts[0].select(*inc.LEDGER_COLUMNS)
        for p in parts[1:]:
            out = out.unionByName(p.select(*inc.LEDGER_COLUMNS))
        return out

    # -- writing ------------------------------------------------------------

    def write_pairs(self, rows: DataFrame, empty_pairs: DataFrame | None = None) -> None:
        """Replace the delta partitions of the pairs in ``rows`` (and empty ``empty_pairs``).

        Each pair's rows come from its one chosen file, which a single task
        parses, so pairs arrive clustered and no extra shuffle is needed.
        """
        data = rows.withColumn(TOMBSTONE, F.lit(None).cast("boolean"))
        if empty_pairs is not None:
            tomb = empty_pairs.select(*PAIR).withColumn(TOMBSTONE, F.lit(True))
            data = data.unionByName(tomb, allowMissingColumns=True)
        (data.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PAIR).parquet(self.delta_path))

    def compact(self) -> "RawStopStore":
        """Merge the files of all loads; returns the store as readers see it from then on.

        The base is not rewritten, so the cost is that of the loaded rows. A run
        that stops before the end changes nothing.
        """
        loaded = self.loaded()
        if loaded is None or not self._exists(self.delta_path):
            return self
        # Few files of a good size, each with neighbouring months, whatever the number of loads.
        folder, _ = self.tables.write("merged", loaded.hint("rebalance", "month").sortWithinPartitions("month", "force_name"))
        self.tables.publish({"merged": [folder], "delta": [self.tables.new_folder("delta")]})
        return RawStopStore(self.spark, self.base, self.base_ledger, self.path)

    def append_ledger(self, rows: DataFrame, run: str | None = None) -> None:
        """Append ledger rows as one run; rewriting the same ``run`` replaces it (idempotent replay)."""
        run = run or f"load-{uuid.uuid4().hex[:12]}"
        rows.select(*inc.LEDGER_COLUMNS).write.mode("overwrite").parquet(f"{self.ledger_path}/run={run}")


def column_mapping(keys: list[str], existing: list[str]) -> dict[str, str]:
    """Record key -> raw table column, matching existing columns ignoring case."""
    lower = {c.lower(): c for c in existing}
    out = {}
    for k in keys:
        out[k] = lower.get(k.lower(), k)
        lower.setdefault(k.lower(), k)
    return out


def records_to_rows(records: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Record maps as raw rows: one text column per target column, plus ``force_name`` and ``month``.

    Keys differing only in case land in the same column. The batch's own
    force and month take precedence over record keys of those names.
    """
    targets: dict[str, list[str]] = {}
    for k, col in mapping.items():
        if col not in PAIR:
            targets.setdefault(col, []).append(k)
    cols = [F.coalesce(*[F.col("record")[k] for k in ks]).alias(col) if len(ks) > 1
            else F.col("record")[ks[0]].alias(col) for col, ks in targets.items()]
    return records.select(F.col("force_id").alias("force_name"), "month", *cols)


def incremental_load(
    store: RawStopStore,
    forces: DataFrame,
    batches: DataFrame,
    start: str = "2024-01",
    as_of: str = "2026-11-15",
    endpoint: str = "stop_search",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Load every pending force-month batch; return one report row per loaded pair.

    Steps: pending pairs (grid minus ledger) -> each pair's chosen usable
    file -> records parsed once and materialised -> report -> data written
    to the pairs' partitions -> ledger rows, only after the data write.
    Empty or missing batches load nothing and stay pending. A second run
    finds nothing pending and returns no rows.
    """
    pending = cut_lineage(inc.pending_work(forces, store.ledger(), start, as_of, endpoint, broadcast_rows))
    chosen = cut_lineage(landed.chosen_files(batches, pending).where(F.col("records") > 0))
    records = cut_lineage(landed.parse_records(batches, only=chosen, broadcast_rows=broadcast_rows))
    report = cut_lineage(
        landed.profile(records, ["force_id", "month"]).withColumnRenamed("force_id", "force")
        .select("force", "month", "rows", "columns", "null_percentage")
    )
    keys = landed.record_keys(records)
    if keys:
        mapping = column_mapping(keys, store.columns())
        store.write_pairs(records_to_rows(records, mapping))
        store.append_ledger(inc.ledger_rows(report.select("force", "month"), endpoint))
    log.info("loaded %d batches", report.count())
    return report.orderBy("force", "month")


def batch_reload(
    store: RawStopStore,
    batches: DataFrame,
    endpoint: str = "stop_search",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Replace the rows of pairs already in the ledger with their latest usable batch.

    A partition upsert: only reloaded pairs' partitions are written (an
    empty batch empties its pair), every other pair is untouched, and a
    fresh ledger row is recorded per reloaded pair. Running it twice gives
    the same table. Returns ``(force_name, month, rows_before, rows_after)``.
    """
    done = inc.loaded_pairs(store.ledger(), endpoint)
    chosen = cut_lineage(landed.chosen_files(batches, done))
    pairs = chosen.select(F.col("force_id").alias("force_name"), "month", F.col("records").alias("rows_after"))
    pairs_b, _ = broadcast_if_small(pairs, broadcast_rows)
    before = store.read(broadcast_rows).join(pairs_b.select(*PAIR), PAIR, "left_semi") \
        .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("rows_before"))
    report = cut_lineage(
        pairs.join(before, PAIR, "left")
        .select(*PAIR, F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
                F.col("rows_after").cast("bigint"))
    )
    records = cut_lineage(landed.parse_records(batches, only=chosen, broadcast_rows=broadcast_rows))
    keys = landed.record_keys(records)
    mapping = column_mapping(keys, store.columns())
    rows = records_to_rows(records, mapping) if keys else None
    empty = report.where(F.col("rows_after") == 0).select(*PAIR)
    if rows is None:
        rows = empty.limit(0)
    store.write_pairs(rows, empty)
    store.append_ledger(inc.ledger_rows(report.select(F.col("force_name").alias("force"), "month"), endpoint))
    return report
