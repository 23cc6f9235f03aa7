"""Structured Streaming over the landing zone of stop batch files.

Landed files arrive as rows of ``(batch_id, force_id, month, fetched_at,
http_status, payload)`` in Parquet files of a landing folder. Each stream
keeps its progress in a checkpoint, so a file is processed once across
stops and restarts, and every sink write is idempotent per micro-batch (a
replayed batch rewrites the same output instead of appending it twice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlight.functions.casts import month_key, wallclock_timestamp
from searchlight.operators import incremental as inc
from searchlight.plans.ingest import PAIR, RawStopStore, column_mapping, records_to_rows
from searchlight.session import cut_lineage
from searchlight.sources import landed

BATCH_SCHEMA = "batch_id bigint, force_id string, month string, fetched_at timestamp, http_status int, payload string"

STREAM_RUN_PREFIX = "stream-"


def read_landing(spark: SparkSession, path: str, schema: str = BATCH_SCHEMA,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed file rows from a landing folder, or from a single Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isFile():
        # A single file is streamed through a one-file glob over its folder.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def _run(query, wait: bool = True):
    if wait:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Raw stop table loading
# ---------------------------------------------------------------------------

def load_micro_batch(store: RawStopStore, forces: DataFrame, files: DataFrame, epoch: int,
                     start: str, as_of: str, endpoint: str) -> None:
    """Load one micro-batch of landed files into the raw stop table.

    A pair is eligible when the ledger, apart from this stream's own rows,
    does not hold it. Per pair the newest usable file wins, also against a
    file this stream loaded earlier for it (a later refetch replaces it; an
    empty one takes the pair's rows and its ledger row away again).
    A replay after a crash rewrites the same outputs: the state of epoch
    ``n`` has a name derived from ``n``, and the stream's ledger rows are
    rewritten from the state as a whole.
    """
    spark = files.sparkSession
    state_path = f"{store.path}/stream_state"
    pending = inc.pending_work(forces, store.ledger(exclude_runs_like=f"{STREAM_RUN_PREFIX}%"),
                               start, as_of, endpoint)
    best = landed.chosen_files(files, pending)
    if store._exists(state_path):
        earlier = spark.read.parquet(state_path).where(F.col("epoch") != epoch) \
            .groupBy("force_id", "month").agg(F.max(F.struct("fetched_at", "batch_id")).alias("prev"))
        best = best.join(earlier, ["force_id", "month"], "left").where(
            F.col("prev").isNull() | (F.struct("fetched_at", "batch_id") > F.col("prev"))).drop("prev")
    best = cut_lineage(best)
    if best.isEmpty():
        return
    records = cut_lineage(landed.parse_records(files, only=best.where(F.col("records") > 0)))
    keys = landed.record_keys(records)
    empty = best.where(F.col("records") == 0).select(F.col("force_id").alias("force_name"), "month")
    rows = records_to_rows(records, column_mapping(keys, store.columns())) if keys else empty.limit(0)
    store.write_pairs(rows, empty)
    best.select("force_id", "month", "batch_id", "fetched_at", "records").write.mode("overwrite") \
        .parquet(f"{state_path}/epoch={epoch}")
    latest = spark.read.parquet(state_path).groupBy("force_id", "month").agg(
        F.max_by("records", F.struct("fetched_at", "batch_id")).alias("records"))
    loaded = latest.where(F.col("records") > 0).select(F.col("force_id").alias("force"), "month")
    store.append_ledger(inc.ledger_rows(loaded, endpoint), run=f"{STREAM_RUN_PREFIX}loaded")


def incremental_stream(store: RawStopStore, forces: DataFrame, landing: DataFrame, checkpoint: str,
                       start: str = "2024-01", as_of: str = "2026-11-15", endpoint: str = "stop_search",
                       wait: bool = True):
    """Start the landing-to-raw-table stream; with ``wait`` run until all landed files are loaded."""
    query = (landing.writeStream
             .foreachBatch(lambda df, epoch: load_micro_batch(store, forces, df, epoch, start, as_of, endpoint))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    return _run(query, wait)


def stream_loaded_rows(store: RawStopStore) -> DataFrame:
    """Raw rows written by the stream: the delta rows of pairs in its state."""
    state = store.spark.read.parquet(f"{store.path}/stream_state").select(
        F.col("force_id").alias("force_name"), "month").distinct()
    delta = store.delta()
    rows = delta.where(F.col("_tombstone").isNull()).drop("_tombstone")
    return rows.join(F.broadcast(state), PAIR, "left_semi")


# ---------------------------------------------------------------------------
# Running counts per force and stop month
# ---------------------------------------------------------------------------

def file_month_counts(files: DataFrame) -> DataFrame:
    """Per usable landed file: records per stop month (``yyyy-MM`` of the record's wall-clock time)."""
    idx = landed.file_index(files).where("usable").select("batch_id", "force_id", "month", "fetched_at")
    records = landed.parse_records(files)
    stop_month = month_key(wallclock_timestamp(F.col("record")["datetime"]))
    counts = (records.where(stop_month.isNotNull())
              .groupBy("batch_id", stop_month.alias("stop_month")).agg(F.count(F.lit(1)).alias("records")))
    # Files without dated records still take part in choosing a pair's file.
    return idx.join(counts, "batch_id", "left")


def monthly_counts_stream(landing: DataFrame, sink: str, checkpoint: str, wait: bool = True):
    """Stream landed files into a table of per-file stop-month counts (exactly once per file)."""
    def write(df: DataFrame, epoch: int) -> None:
        file_month_counts(df).write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")
    query = (landing.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _run(query, wait)


def current_monthly_counts(counts: DataFrame) -> DataFrame:
    """Running totals from per-file counts: each pair's newest file replaces earlier ones.

    Reads only the small per-file count table, never the payloads.
    """
    files = counts.select("batch_id", "force_id", "month", "fetched_at").distinct()
    best = files.groupBy("force_id", "month").agg(
        F.max_by("batch_id", F.struct("fetched_at", "batch_id")).alias("batch_id"))
    chosen = counts.join(best.select("batch_id"), "batch_id", "left_semi").where(F.col("stop_month").isNotNull())
    return chosen.groupBy("force_id", "stop_month").agg(F.sum("records").cast("bigint").alias("records"))


# ---------------------------------------------------------------------------
# Daily counts with a watermark
# ---------------------------------------------------------------------------

# Files hold a month each and may land in any order. The default lateness spans
# the months one landing round covers, so that only stops older than that are late.
LATENESS = "240 days"


def daily_counts(landing: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming daily stop counts per force; records later than ``lateness`` behind the newest are dropped.

    Refetched copies of a file repeat its records at the same positions and
    are dropped as duplicates within the watermark; the dedupe state keeps a
    hash of each record, not its text.
    """
    usable = landing.where((F.col("http_status") == 200) & F.json_array_length("payload").isNotNull())
    records = usable.select(
        "force_id", "month", F.posexplode(F.from_json("payload", landed.RECORDS_TYPE)).alias("record_no", "record"))
    wall = wallclock_timestamp(F.col("record")["datetime"])
    # Event time must be an instant: the wall-clock time read as UTC, so that
    # day windows fall on wall-clock midnights whatever the session zone.
    as_utc = F.to_timestamp(F.concat(F.date_format(wall, "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00")),
                            "yyyy-MM-dd HH:mm:ssXXX")
    stops = records.select(
        "force_id", "month", "record_no", F.sha2(F.to_json("record"), 256).alias("_text"),
        as_utc.alias("stop_time"), F.to_date(wall).alias("day"),
    ).where(F.col("stop_time").isNotNull())
    return (stops.withWatermark("stop_time", lateness)
            .dropDuplicatesWithinWatermark(["force_id", "month", "record_no", "_text"])
            .groupBy("force_id", "day", F.window("stop_time", "1 day").alias("_window"))
            .agg(F.count(F.lit(1)).alias("stops")))


def daily_counts_stream(landing: DataFrame, sink: str, checkpoint: str, lateness: str = LATENESS,
                        wait: bool = True):
    """Run ``daily_counts`` in update mode; each micro-batch's updated days go to ``sink/epoch=n``."""
    def write(df: DataFrame, epoch: int) -> None:
        # The folder name carries the epoch, read back as a partition column.
        df.select("force_id", "day", "stops").write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")
    query = (daily_counts(landing, lateness).writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query, wait)


def current_daily_counts(updates: DataFrame) -> DataFrame:
    """The latest count of each (force, day) from the update log."""
    return updates.groupBy("force_id", "day").agg(
        F.max_by("stops", "epoch").cast("bigint").alias("stops"))
