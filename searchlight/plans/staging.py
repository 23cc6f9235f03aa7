"""Staging views: typed, renamed projections of the raw and loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlight.functions import geometry as G
from searchlight.functions import json_paths as J
from searchlight.functions.casts import text_to_bool, wallclock_timestamp

# The JSON fields read from a stop's location and outcome object, as text.
LOCATION_TYPE = "struct<latitude:string,longitude:string,street:struct<id:string,name:string>>"
OUTCOME_OBJECT_TYPE = "struct<name:string>"

STG_STOP_COLUMNS = [
    "age_range", "outcome", "involved_person", "sde", "ode", "gender", "legislation",
    "outcome_linked_to_object", "removal_clothing", "search_date", "lat", "lon", "street_id",
    "street_name", "search_outcome", "operation", "search_type", "operation_name", "search_object",
    "force_name",
]


def stg_stop_search(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw stop records typed and renamed to twenty columns; no row is dropped.

    Booleans come from ``true``/``false`` text in any case, ``search_date`` is
    the wall-clock time with any offset dropped, and location and outcome
    fields are read from their JSON text (parsed once per row). ``keep``
    names extra raw columns to carry along (for example the batch ``month``).
    """
    parsed = raw.select(
        *[F.col(c) for c in raw.columns if c not in ("location", "outcome_object")],
        J.parse(F.col("location"), LOCATION_TYPE).alias("_loc"),
        J.parse(F.col("outcome_object"), OUTCOME_OBJECT_TYPE).alias("_obj"),
    )
    return parsed.select(
        F.col("age_range").cast("string").alias("age_range"),
        F.col("outcome").cast("string").alias("outcome"),
        text_to_bool("involved_person").alias("involved_person"),
        F.col("self_defined_ethnicity").cast("string").alias("sde"),
        F.col("officer_defined_ethnicity").cast("string").alias("ode"),
        F.col("gender").cast("string").alias("gender"),
        F.col("legislation").cast("string").alias("legislation"),
        text_to_bool("outcome_linked_to_object_of_search").alias("outcome_linked_to_object"),
        text_to_bool("removal_of_more_than_outer_clothing").alias("removal_clothing"),
        wallclock_timestamp("datetime").alias("search_date"),
        J.path("_loc", "latitude", "double").alias("lat"),
        J.path("_loc", "longitude", "double").alias("lon"),
        J.path("_loc", "street.id", "bigint").alias("street_id"),
        J.path("_loc", "street.name", "string").alias("street_name"),
        J.path("_obj", "name", "string").alias("search_outcome"),
        F.col("operation").cast("string").alias("operation"),
        F.col("type").cast("string").alias("search_type"),
        F.col("operation_name").cast("string").alias("operation_name"),
        F.col("object_of_search").cast("string").alias("search_object"),
        F.col("force_name").cast("string").alias("force_name"),
        *[F.col(c) for c in keep],
    )


def stg_lsoa_geometry(area_staging: DataFrame) -> DataFrame:
    """Typed areas with their polygon rings: ``fid, lsoa_code, lsoa_name, lat, long, rings``."""
    return area_staging.select(
        F.col("FID").cast("bigint").alias("fid"),
        F.col("LSOA21CD").cast("string").alias("lsoa_code"),
        F.col("LSOA21NM").cast("string").alias("lsoa_name"),
        F.col("LAT").cast("double").alias("lat"),
        F.col("LONG").cast("double").alias("long"),
        G.wkt_to_rings(F.col("GEOMETRY_WKT")).alias("lsoa_polygon"),
    )


def stg_lsoa(area_staging: DataFrame) -> DataFrame:
    """Typed areas with the polygon summarised as kind, ring and vertex counts and bounds."""
    summary = G.summary_columns(F.col("GEOMETRY_WKT"))
    return area_staging.select(
        F.col("FID").cast("bigint").alias("fid"),
        F.col("LSOA21CD").cast("string").alias("lsoa_code"),
        F.col("LSOA21NM").cast("string").alias("lsoa_name"),
        F.col("LAT").cast("double").alias("lat"),
        F.col("LONG").cast("double").alias("long"),
        *[v.alias(k) for k, v in summary.items()],
    )


def stg_demographics(population_staging: DataFrame) -> DataFrame:
    """Area population counts by ethnic-group label: ``lsoa_code, eg, pop_count``."""
    return population_staging.select(
        F.col("LSOA21CD").cast("string").alias("lsoa_code"),
        F.col("ethnic_group").cast("string").alias("eg"),
        F.col("count").cast("bigint").alias("pop_count"),
    )


def stg_imd(deprivation_staging: DataFrame, code: str = "LSOA_CODE_2021", name: str = "LSOA_NAME_2021",
            rank: str = "IMD_RANK", decile: str = "IMD_DECILE") -> DataFrame:
    """Area code, name, deprivation rank and decile from the deprivation staging table."""
    return deprivation_staging.select(
        F.col(code).cast("string").alias("lsoa21cd"),
        F.col(name).cast("string").alias("lsoa21nm"),
        F.col(rank).cast("bigint").alias("imd_rank"),
        F.col(decile).cast("bigint").alias("imd_decile"),
    )
