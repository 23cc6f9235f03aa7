"""Runnable model jobs: hot-area clusters, street point clusters, arrest classifier, volume forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlight.jobs.star import StarInputs
from searchlight.plans import models, staging
from searchlight.sources.tables import RawTables


def hotspot_area_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hot areas (at least twice the mean eligible stops) grouped into clusters of 4-nearest neighbours."""
    s = StarInputs(spark, source_dir)
    return models.hotspot_area_clusters(s.stg_lsoa(), s.fact_stop_search())


def street_point_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Density-based clusters of stop locations and the number of areas each spans."""
    s = StarInputs(spark, source_dir)
    return models.street_point_clusters(s.stg_stop_search(), s.areas())


def arrest_outcome_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train an arrest classifier on months to 2025-12 and report its AUC on 2026-01 to 2026-06."""
    stg = staging.stg_stop_search(RawTables(spark, source_dir).stop_records, keep=("month",))
    return models.arrest_outcome_classifier(stg)


def monthly_stop_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast each force's landed monthly volumes from loaded history; compare with landed counts."""
    raw = RawTables(spark, source_dir)
    return models.monthly_stop_forecast(raw.stop_records, raw.forces, raw.stop_batches)
