"""Runnable jobs over landed inputs: batch records, profiles, loads and audits.

Load parameters default to the current load window: months from 2024-01
to the last full month before the as-of date, for the ``stop_search``
endpoint.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlight.operators import incremental as inc
from searchlight.plans import ingest, loads, repair, vetting
from searchlight.session import cut_lineage, fresh_dir
from searchlight.sources import boundary, landed
from searchlight.sources.files import read_csv_or_empty
from searchlight.sources.tables import RAW_TABLES, RawTables
from searchlight.sources.versions import Warehouse

log = logging.getLogger(__name__)

START_MONTH = "2024-01"
AS_OF = "2026-11-15"
ENDPOINT = "stop_search"


def landed_batch_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per record of every usable landed file, record keys as text columns.

    Unusable files are set aside with their reason under the shared folder.
    """
    batches = RawTables(spark, source_dir).stop_batches
    landed.unusable_files(batches).write.parquet(f"{fresh_dir(spark, 'set-aside')}/stop_batches")
    records = landed.parse_records(batches)
    cols = landed.key_columns(landed.record_keys(records))
    return landed.records_as_columns(records, cols).select(
        "batch_id", F.col("record_no").cast("int"), F.col("force_id").alias("force_name"), "month", *cols
    )


def batch_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per usable non-empty landed file: rows, sorted keys plus ``force_name``, null share."""
    records = landed.parse_records(RawTables(spark, source_dir).stop_batches)
    return landed.profile(records, ["batch_id", "force_id", "month"]).select(
        "batch_id", F.col("force_id").alias("force"), "month", "rows", "columns", "null_percentage"
    )


def pending_work(spark: SparkSession, source_dir: str) -> DataFrame:
    """Force-month pairs of the load window not yet loaded for the stop endpoint."""
    raw = RawTables(spark, source_dir)
    return inc.pending_work(raw.forces, raw.load_ledger, START_MONTH, AS_OF, ENDPOINT)


def pending_batch_vetting(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per pending batch, how many of its records can't be staged and how many of its labels are new.

    The records at fault and the new labels are stored as the tables
    ``bad_records`` and ``new_labels``. Nothing is loaded.
    """
    raw, store = RawTables(spark, source_dir), stop_store(spark, source_dir, warehouse)
    tables = Warehouse(spark, warehouse or fresh_dir(spark, "vetting"))
    pending = inc.pending_work(raw.forces, store.ledger(), START_MONTH, AS_OF, ENDPOINT)
    chosen = cut_lineage(landed.chosen_files(raw.stop_batches, pending).where(F.col("records") > 0))
    vetted = vetting.vetted_records(raw.stop_batches, chosen)
    bad, _ = tables.replace("bad_records", vetted.where("fault IS NOT NULL").select("batch_id", "record_no", "fault"))
    new, _ = tables.replace("new_labels", vetting.new_labels(vetted, store.read()))
    return vetting.vetting_report(chosen, bad, new)


def ledger_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Force-months where raw stop rows and the load ledger disagree."""
    raw = RawTables(spark, source_dir)
    return inc.ledger_audit(raw.stop_records, raw.load_ledger, ENDPOINT)


def load_state_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Undo repeated batch loads and make the ledger agree with the data; both tables are written to a fresh folder."""
    raw = RawTables(spark, source_dir)
    return repair.repair_load_state(raw.stop_records, raw.load_ledger, ENDPOINT, fresh_dir(spark, "repaired"))


def stop_store(spark: SparkSession, source_dir: str, warehouse: str | None = None,
               ledger_csv: str | None = None) -> ingest.RawStopStore:
    """The raw stop table: the stored rows of ``source_dir`` and what was loaded into ``warehouse`` since.

    Without ``warehouse`` a run starts from the stored rows alone, in a fresh
    folder. ``ledger_csv`` takes the place of the stored ledger; if there is no
    such file, nothing counts as loaded.
    """
    raw = RawTables(spark, source_dir)
    path = f"{warehouse.rstrip('/')}/raw_stops" if warehouse else fresh_dir(spark, "raw-stops")
    ledger = read_csv_or_empty(spark, ledger_csv) if ledger_csv else raw.load_ledger
    return ingest.RawStopStore(spark, raw.stop_records, ledger, path)


def raw_stop_compaction(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load what is pending, merge the files of all loads, and return the raw stop table as it is read from then on."""
    raw, store = RawTables(spark, source_dir), stop_store(spark, source_dir, warehouse)
    ingest.incremental_load(store, raw.forces, raw.stop_batches, START_MONTH, AS_OF, ENDPOINT)
    return store.compact().read()


def stop_incremental_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load every pending force-month batch into the raw stop table; report per loaded batch.

    On the same ``warehouse`` a second run finds nothing pending.
    """
    raw = RawTables(spark, source_dir)
    return ingest.incremental_load(stop_store(spark, source_dir, warehouse), raw.forces, raw.stop_batches,
                                   START_MONTH, AS_OF, ENDPOINT)


def stop_batch_reload(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace already-loaded force-months with their latest landed batch (partition upsert)."""
    return ingest.batch_reload(stop_store(spark, source_dir, warehouse), RawTables(spark, source_dir).stop_batches, ENDPOINT)


def boundary_page_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature offset ranges no accepted boundary page covers."""
    return boundary.coverage_gaps(RawTables(spark, source_dir).boundary_pages)


def boundary_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the area staging table from landed boundary pages.

    The landed pages are known to miss an offset range; the job reports the
    gaps and replaces the table anyway (explicitly allowed), since the
    areas it has are needed downstream.
    """
    return loads.replace_area_staging(RawTables(spark, source_dir).boundary_pages, warehouse or fresh_dir(spark, "warehouse"),
                                      allow_gaps=True)


def _replace(spark: SparkSession, warehouse: str | None, table: str, rows: DataFrame) -> DataFrame:
    return Warehouse(spark, warehouse or fresh_dir(spark, "warehouse")).replace(table, rows)[0]


def population_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the population staging table with worksheet rows summed over age bands."""
    return _replace(spark, warehouse, "population_staging", loads.population_load(RawTables(spark, source_dir).population_sheet))


def deprivation_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the deprivation staging table with normalised headers and inferred types."""
    return _replace(spark, warehouse, "deprivation_staging", loads.deprivation_load(RawTables(spark, source_dir).deprivation_sheet))


def area_lookup_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the old-to-new area code lookup staging table, unchanged."""
    return _replace(spark, warehouse, "area_lookup_staging", loads.area_lookup_load(RawTables(spark, source_dir).area_code_lookup))


def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, column count and column names of each raw input table."""
    raw = RawTables(spark, source_dir)
    parts = []
    for name in RAW_TABLES:
        df = getattr(raw, name)
        cols = df.columns
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint"),
            F.lit(len(cols)).cast("int").alias("columns"),
            F.array(*[F.lit(c) for c in cols]).alias("column_names"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Keep surrounding spaces: a label with a leading space is its own value.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_force_month(raw: DataFrame, force: str, month: str, path: str) -> DataFrame:
    """Write one force's stop records of one month as a CSV folder with a header; read it back.

    NULL is written as an unquoted empty field and empty text as ``""``;
    reading back restores both (the reader's NULL marker is a character that
    never occurs in the data, so only unquoted empty fields become NULL).
    Values with commas, quotes or line breaks are quoted. Every column is
    read back as text.
    """
    rows = raw.where((F.col("force_name") == force) & (F.col("month") == month))
    rows.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", '""').csv(path)
    schema = ", ".join(f"`{c}` string" for c in raw.columns)
    return (raw.sparkSession.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
            .option("nullValue", "\u0000").option("emptyValue", "").csv(path))


def force_month_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export metro-haven's stop records for 2026-03 as a CSV folder and return them read back."""
    raw = RawTables(spark, source_dir).stop_records
    return export_force_month(raw, "metro-haven", "2026-03", f"{fresh_dir(spark, 'exports')}/stop_search")
