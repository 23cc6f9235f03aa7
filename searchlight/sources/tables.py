"""Raw input tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of the stop-and-search workload.
RAW_TABLES = (
    "forces",
    "stop_records",
    "stop_batches",
    "load_ledger",
    "boundary_pages",
    "population_sheet",
    "deprivation_sheet",
    "area_code_lookup",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


class RawTables:
    """Lazy access to the raw tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.source_dir, name)
