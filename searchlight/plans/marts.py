"""The star schema: seven dimensions and four facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlight.functions.labels import (
    BROAD_GROUP_RANGES, CENSUS_LABEL_IDS, broad_group, census_label_id, vehicle_in_search,
)
from searchlight.operators.dimensions import lookup_keys, rank_labels, ranked_labels, tagged_labels
from searchlight.operators.spatial import spatial_join
from searchlight.session import DEFAULT_BROADCAST_ROWS, cut_lineage

# Dimensions of the stop fact: name -> (staged column, key, descending, keep NULL).
# Every dimension reads all staged stops, not only the eligible ones, so a
# label seen only on ineligible stops still takes an id.
STOP_DIMENSIONS: dict[str, tuple[str, str, bool, bool]] = {
    "forces_dim": ("force_name", "force_id", False, True),
    "legislation_dim": ("legislation", "leg_id", False, False),
    "ode_dim": ("ode", "ode_id", False, False),
    "outcome_dim": ("outcome", "outcome_id", False, False),
    "search_object_dim": ("search_object", "obj_id", False, False),
    "sde_dim_ss": ("sde", "sde_id", True, False),
}


def _keep(name: str):
    # Outcomes that are empty after trimming spaces are not labels; the
    # surviving labels stay untrimmed.
    if name == "outcome_dim":
        return F.trim(F.col("outcome")) != ""
    return None


def _finish(name: str, dim: DataFrame, ranges=BROAD_GROUP_RANGES) -> DataFrame:
    col, key, _desc, _null = STOP_DIMENSIONS[name]
    if name == "sde_dim_ss":
        return dim.select(col, key, broad_group(F.col(key), ranges).alias("broad_sde"))
    return dim.select(col, key)


def dimension(stg: DataFrame, name: str, ranges=BROAD_GROUP_RANGES) -> DataFrame:
    """One dimension of the stop fact built from the staged stops."""
    if name == "sde_dim_demo":
        name = "sde_dim_ss"
    col, key, desc, keep_null = STOP_DIMENSIONS[name]
    dim = ranked_labels(stg, col, key, descending=desc, keep_null=keep_null, keep=_keep(name))
    # Ordered by key, as the dimension is published; it holds labels only.
    return _finish(name, dim, ranges).orderBy(key)


POINT_TAG = "_point"


def _specs():
    return {name: (col, desc, keep_null, _keep(name))
            for name, (col, _key, desc, keep_null) in STOP_DIMENSIONS.items()}


def stop_summary(stg: DataFrame) -> DataFrame:
    """One pass over the staged stops: every dimension label and every distinct eligible point.

    Rows are ``(dim, label, lon, lat)``: a label of a dimension, or (with
    ``dim`` = ``_point``) a distinct location of an eligible stop. Both are
    deduplicated by one aggregation with map-side partial aggregation and
    materialised together, so the stop table is read once for both the
    dimensions and the spatial matching.
    """
    tagged = tagged_labels(_specs(), extra={"lon": "double", "lat": "double"})
    usable = (F.col("ode").isNotNull() & F.coalesce(F.col("involved_person"), F.lit(False))
              & F.col("lon").isNotNull() & F.col("lat").isNotNull() & ~F.isnan("lon") & ~F.isnan("lat"))
    point = F.when(usable, F.struct(F.lit(POINT_TAG).alias("dim"), F.lit(None).cast("string").alias("label"),
                                    F.col("lon").alias("lon"), F.col("lat").alias("lat")))
    rows = stg.select(F.explode(F.filter(F.array(*tagged, point), lambda t: t.isNotNull())).alias("t"))
    return cut_lineage(rows.select("t.*").distinct())


def summary_points(summary: DataFrame) -> DataFrame:
    """The distinct eligible stop locations of a stop summary, as ``(_lon, _lat)``."""
    return summary.where(F.col("dim") == POINT_TAG).select(F.col("lon").alias("_lon"), F.col("lat").alias("_lat"))


def dimensions(stg: DataFrame, ranges=BROAD_GROUP_RANGES, summary: DataFrame | None = None) -> dict[str, DataFrame]:
    """All seven dimensions from one scan of the staged stops.

    The labels of the six stop dimensions are deduplicated together (see
    ``stop_summary``) and numbered per dimension; ``sde_dim_demo`` is the
    self-defined ethnicity dimension under the name the population fact uses.
    """
    summary = summary if summary is not None else stop_summary(stg)
    labels = rank_labels(summary.where(F.col("dim") != POINT_TAG).select("dim", "label"), _specs())
    labels = cut_lineage(labels)
    out = {}
    for name, (col, key, _desc, _null) in STOP_DIMENSIONS.items():
        dim = labels.where(F.col("dim") == name).select(F.col("label").alias(col), F.col("id").alias(key))
        out[name] = _finish(name, dim, ranges)
    out["sde_dim_demo"] = out["sde_dim_ss"]
    return out


FACT_STOP_COLUMNS = [
    "age_range", "outcome_id", "sde_id", "ode_id", "gender", "leg_id", "outcome_linked_to_object",
    "removal_clothing", "search_date", "lon", "lat", "street_id", "street_name", "vehicle_in_search",
    "obj_id", "force_id", "lsoa_code",
]


def eligible_stops(stg: DataFrame) -> DataFrame:
    """Stops that may enter the fact: a recorded officer-defined ethnicity and a person involved."""
    return stg.where(F.col("ode").isNotNull() & F.col("involved_person"))


def fact_stop_search(
    stg: DataFrame,
    areas: DataFrame,
    dims: dict[str, DataFrame],
    cell_size: float | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    points: DataFrame | None = None,
) -> DataFrame:
    """One row per eligible stop and containing area, with six dimension keys.

    ``areas`` has ``lsoa_code`` and ``lsoa_polygon`` rings. Eligibility is
    applied before the spatial join; the join is inner, so a stop in no area
    is left out and a stop inside two areas gives two rows. Identical stops
    stay separate rows. ``points`` may pass the distinct eligible locations
    already computed (``summary_points``).
    """
    stops = eligible_stops(stg).select(
        "age_range", "outcome", "sde", "ode", "gender", "legislation", "outcome_linked_to_object",
        "removal_clothing", "search_date", "lon", "lat", "street_id", "street_name", "search_type",
        "search_object", "force_name",
    )
    located = spatial_join(stops, "lon", "lat", areas, "lsoa_code", "lsoa_polygon", how="inner",
                           cell_size=cell_size, broadcast_rows=broadcast_rows, distinct=points)
    keyed = lookup_keys(located, [
        (dims["outcome_dim"], "outcome", "outcome", "outcome_id"),
        (dims["sde_dim_ss"], "sde", "sde", "sde_id"),
        (dims["ode_dim"], "ode", "ode", "ode_id"),
        (dims["legislation_dim"], "legislation", "legislation", "leg_id"),
        (dims["search_object_dim"], "search_object", "search_object", "obj_id"),
        (dims["forces_dim"], "force_name", "force_name", "force_id"),
    ], broadcast_rows)
    return keyed.withColumn("vehicle_in_search", vehicle_in_search("search_type")).select(*FACT_STOP_COLUMNS)


def fact_lsoa(stg_lsoa: DataFrame) -> DataFrame:
    """Area code, name and polygon summary; areas without geometry are kept."""
    return stg_lsoa.select(
        "lsoa_code", "lsoa_name", "geometry_kind", "rings", "vertices", "min_x", "min_y", "max_x", "max_y"
    )


def fact_demographics(stg_demographics: DataFrame, crosswalk: dict[str, int] = CENSUS_LABEL_IDS) -> DataFrame:
    """Population by area and ethnicity id; labels outside the crosswalk keep a NULL id."""
    return stg_demographics.select(
        "lsoa_code", census_label_id(F.col("eg"), crosswalk).alias("sde_id"), "pop_count"
    )


def fact_imd(stg_imd: DataFrame) -> DataFrame:
    """Area deprivation rank and decile, unchanged."""
    return stg_imd.select("lsoa21cd", "lsoa21nm", "imd_rank", "imd_decile")


# SQL stating the expected result (DuckDB dialect, raw tables as views) for the dimensions and
# the population fact; the tests compare the Spark results with these.
_STAGED_STOPS_SQL = """
    SELECT force_name, legislation, officer_defined_ethnicity AS ode, outcome,
           object_of_search AS search_object, self_defined_ethnicity AS sde
    FROM stop_records
"""

FORCES_DIM_SQL = f"""
SELECT force_name, row_number() OVER (ORDER BY force_name ASC NULLS LAST) AS force_id
FROM (SELECT DISTINCT force_name FROM ({_STAGED_STOPS_SQL}))
"""

LEGISLATION_DIM_SQL = f"""
SELECT legislation, row_number() OVER (ORDER BY legislation) AS leg_id
FROM (SELECT DISTINCT legislation FROM ({_STAGED_STOPS_SQL}) WHERE legislation IS NOT NULL)
"""

ODE_DIM_SQL = f"""
SELECT ode, row_number() OVER (ORDER BY ode) AS ode_id
FROM (SELECT DISTINCT ode FROM ({_STAGED_STOPS_SQL}) WHERE ode IS NOT NULL)
"""

OUTCOME_DIM_SQL = f"""
SELECT outcome, row_number() OVER (ORDER BY outcome) AS outcome_id
FROM (SELECT DISTINCT outcome FROM ({_STAGED_STOPS_SQL})
      WHERE outcome IS NOT NULL AND trim(outcome, ' ') <> '')
"""

SEARCH_OBJECT_DIM_SQL = f"""
SELECT search_object, row_number() OVER (ORDER BY search_object) AS obj_id
FROM (SELECT DISTINCT search_object FROM ({_STAGED_STOPS_SQL}) WHERE search_object IS NOT NULL)
"""

SDE_DIM_SQL = f"""
WITH ranked AS (
    SELECT sde, row_number() OVER (ORDER BY sde DESC) AS sde_id
    FROM (SELECT DISTINCT sde FROM ({_STAGED_STOPS_SQL}) WHERE sde IS NOT NULL)
)
SELECT sde, sde_id,
       CASE WHEN sde_id BETWEEN 1 AND 4 THEN 'White'
            WHEN sde_id BETWEEN 5 AND 7 THEN 'Other'
            WHEN sde_id BETWEEN 8 AND 11 THEN 'Mixed'
            WHEN sde_id BETWEEN 12 AND 14 THEN 'Black'
            WHEN sde_id BETWEEN 15 AND 19 THEN 'Asian' END AS broad_sde
FROM ranked
"""

FACT_DEMOGRAPHICS_SQL = """
SELECT area_code AS lsoa_code,
       CASE ethnic_group
            WHEN 'White: Irish' THEN 1
            WHEN 'White: Gypsy or Irish Traveller, Roma or Other White' THEN 2
            WHEN 'White: English, Welsh, Scottish, Northern Irish or British' THEN 3
            WHEN 'Other ethnic groups: Arab, Other Asian, Other Black or any other ethnic group' THEN 7
            WHEN 'Mixed or Multiple ethnic groups: White and Asian, White and Black African, White and Black Caribbean or Other Mixed' THEN 11
            WHEN 'Black, Black British, Black Welsh, Caribbean or African: Caribbean' THEN 12
            WHEN 'Black, Black British, Black Welsh, Caribbean or African: African' THEN 14
            WHEN 'Asian, Asian British or Asian Welsh: Pakistani' THEN 15
            WHEN 'Asian, Asian British or Asian Welsh: Indian' THEN 16
            WHEN 'Asian, Asian British or Asian Welsh: Chinese' THEN 17
            WHEN 'Asian, Asian British or Asian Welsh: Bangladeshi' THEN 19
       END AS sde_id,
       CAST(coalesce(sum(residents), 0) AS BIGINT) AS pop_count
FROM population_sheet
WHERE area_code IS NOT NULL AND ethnic_group IS NOT NULL
GROUP BY area_code, ethnic_group
"""

FACT_IMD_SQL = """
SELECT lsoa_code_2021 AS lsoa21cd, lsoa_name_2021 AS lsoa21nm, imd_rank, imd_decile FROM deprivation_sheet
"""
