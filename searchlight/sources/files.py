"""Small file-based sources and sinks of the loaders: force lists, ledger CSV files, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_CSV_SCHEMA = "month string, force string, endpoint string, timestamp timestamp_ntz"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def force_ids(spark: SparkSession, path: str) -> DataFrame:
    """The ``id`` of every element of a landed force-list JSON array (one file or a folder of them)."""
    return spark.read.option("multiLine", "true").json(path).select(F.col("id").cast("string").alias("id"))


def read_csv_or_empty(spark: SparkSession, path: str, schema: str = LEDGER_CSV_SCHEMA) -> DataFrame:
    """A headed CSV file or folder with a known schema; a missing path gives an empty frame."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("header", "true").csv(path)


def preview(df: DataFrame, key: str | list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key``: a deterministic head of a load."""
    keys = [key] if isinstance(key, str) else key
    return df.orderBy(*keys).limit(n)
