"""Runnable data-test jobs over the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlight.jobs.star import StarInputs
from searchlight.operators import quality as Q


def _marts(spark: SparkSession, source_dir: str, tests: list[Q.DataTest]) -> dict[str, DataFrame]:
    return StarInputs(spark, source_dir).marts(t.model for t in tests)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count of each of the 29 declared data tests; 0 is a pass."""
    return Q.run_suite(StarInputs(spark, source_dir).marts())


def _column_tests(kind: str) -> list[Q.DataTest]:
    return [t for t in Q.DECLARED_TESTS if t.test == kind]


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose tested column is NULL, per not-null test."""
    tests = _column_tests("not_null")
    marts = _marts(spark, source_dir, tests)
    return _union([Q.failures(t, marts).drop("test") for t in tests])


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values repeating in columns declared unique, with their counts."""
    tests = _column_tests("unique")
    marts = _marts(spark, source_dir, tests)
    return _union([
        Q.repeated_values(marts[t.model], F.col(t.column))
        .select(F.lit(t.model).alias("model"), F.lit(t.column).alias("column"), "value",
                F.col("occurrences").cast("bigint"))
        for t in tests
    ])


def check_unique_composite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated area-ethnicity combinations in the population fact."""
    fact = StarInputs(spark, source_dir).fact_demographics()
    return Q.repeated_values(fact, Q.composite_key(fact)).select(
        F.col("value").alias("combination"), F.col("occurrences").cast("bigint"))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child key values with no parent, for each declared relationship."""
    tests = _column_tests("relationships")
    marts = StarInputs(spark, source_dir).marts(name for t in tests for name in (t.model, t.parent))
    return _union([
        Q.orphan_values(marts[model], [t for t in tests if t.model == model], marts)
        .select(F.lit(model).alias("model"), "column", "value", F.col("child_rows").cast("bigint"))
        for model in dict.fromkeys(t.model for t in tests)
    ])
