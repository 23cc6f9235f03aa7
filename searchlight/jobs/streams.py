"""Runnable streaming jobs over the landed stop batch files.

Each job streams the landed files once to completion (an available-now
trigger), with its checkpoint and outputs in a fresh folder under the
session's shared folder, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlight.jobs.ingest import AS_OF, ENDPOINT, START_MONTH
from searchlight.plans.ingest import RawStopStore
from searchlight.session import fresh_dir
from searchlight.sources.tables import RawTables, table_path
from searchlight.streaming import landing as L

STREAM_COLUMNS = [
    "force_name", "month", "age_range", "outcome", "involved_person", "self_defined_ethnicity",
    "officer_defined_ethnicity", "gender", "legislation", "outcome_linked_to_object_of_search",
    "removal_of_more_than_outer_clothing", "datetime", "location", "outcome_object", "operation", "type",
    "operation_name", "object_of_search", "search_grounds",
]


def stop_incremental_stream(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stream landed batch files into the raw stop table; return the rows the stream appended.

    On the same ``warehouse`` a later run resumes: files already loaded are not read again.
    """
    raw = RawTables(spark, source_dir)
    work = f"{warehouse.rstrip('/')}/stop_stream" if warehouse else fresh_dir(spark, "stream-load")
    store = RawStopStore(spark, raw.stop_records, raw.load_ledger, f"{work}/store")
    landing = L.read_landing(spark, table_path(source_dir, "stop_batches"))
    L.incremental_stream(store, raw.forces, landing, f"{work}/checkpoint", START_MONTH, AS_OF, ENDPOINT)
    rows = L.stream_loaded_rows(store)
    return rows.selectExpr(*[f"`{c}`" if c in rows.columns else f"CAST(NULL AS STRING) AS `{c}`"
                             for c in STREAM_COLUMNS])


def monthly_force_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running count of landed records per force and stop month, each pair counted from its newest file."""
    work = fresh_dir(spark, "stream-counts")
    landing = L.read_landing(spark, table_path(source_dir, "stop_batches"))
    L.monthly_counts_stream(landing, f"{work}/file_counts", f"{work}/checkpoint")
    return L.current_monthly_counts(spark.read.parquet(f"{work}/file_counts"))


def daily_stops_windowed_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily stop counts per force from landed files, dropping records later than the watermark allows."""
    work = fresh_dir(spark, "stream-daily")
    landing = L.read_landing(spark, table_path(source_dir, "stop_batches"))
    L.daily_counts_stream(landing, f"{work}/updates", f"{work}/checkpoint")
    return L.current_daily_counts(spark.read.parquet(f"{work}/updates"))
