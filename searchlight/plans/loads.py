"""Loaders that turn landed inputs into the staging tables of the warehouse.

Each loader returns the rows it would store; jobs then store them as a new version
of their table (see ``sources.versions``), which counts and reports them as they
are written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, ShortType, ByteType

from searchlight.functions.names import header_name, rename_all
from searchlight.sources import boundary
from searchlight.sources.versions import Warehouse

log = logging.getLogger(__name__)


class CoverageGapError(RuntimeError):
    """Raised when the area staging table would be replaced from pages with gaps."""


# ---------------------------------------------------------------------------
# Boundary pages
# ---------------------------------------------------------------------------

def boundary_load(pages: DataFrame) -> DataFrame:
    """Area staging rows from landed boundary pages (see ``sources.boundary.area_staging``)."""
    return boundary.area_staging(pages)


def replace_area_staging(pages: DataFrame, warehouse: str, allow_gaps: bool = False) -> DataFrame:
    """Replace the table ``area_staging`` of a warehouse from landed pages.

    Refuses while the accepted pages leave offset gaps, unless
    ``allow_gaps``: a partial load would silently drop areas.
    """
    gaps = ", ".join(f"[{g['gap_start']}, {g['gap_end']})" for g in boundary.coverage_gaps(pages).collect())
    if gaps and not allow_gaps:
        raise CoverageGapError(f"boundary pages leave gaps: {gaps}")
    if gaps:
        log.warning("areas are missing at feature offsets %s", gaps)
    return Warehouse(pages.sparkSession, warehouse).replace("area_staging", boundary_load(pages))[0]


# ---------------------------------------------------------------------------
# Worksheets
# ---------------------------------------------------------------------------

def population_load(sheet: DataFrame, area: str = "area_code", group: str = "ethnic_group",
                    count: str = "residents") -> DataFrame:
    """Population rows summed over age bands per (area, ethnic group).

    Rows with a NULL area or group are dropped (this removes footer notes);
    labels are compared as exact text; a pair whose counts are all NULL gets
    0. Partial sums are combined map-side before the shuffle.
    """
    return (
        sheet.where(F.col(area).isNotNull() & F.col(group).isNotNull())
        .groupBy(F.col(area).alias("LSOA21CD"), F.col(group).alias("ethnic_group"))
        .agg(F.coalesce(F.sum(F.col(count)), F.lit(0)).cast("bigint").alias("count"))
    )


_INTEGRAL = (LongType, IntegerType, ShortType, ByteType)
_FRACTIONAL = (DoubleType, FloatType)


def infer_numeric_types(df: DataFrame) -> DataFrame:
    """Whole-number columns become bigint, fractional numbers double, all else text.

    A floating column whose values are all whole numbers is whole-number
    (as a spreadsheet reader would type it); one aggregate decides all
    columns at once.
    """
    fractional = [f.name for f in df.schema.fields if isinstance(f.dataType, _FRACTIONAL)]
    has_fraction = {}
    if fractional:
        row = df.agg(*[
            F.max(F.when(F.col(c) != F.floor(F.col(c)), 1).otherwise(0)).alias(c) for c in fractional
        ]).first()
        has_fraction = {c: (row[c] == 1) or row[c] is None for c in fractional}
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, _INTEGRAL):
            cols.append(c.cast("bigint").alias(f.name))
        elif isinstance(f.dataType, _FRACTIONAL):
            cols.append(c.cast("double" if has_fraction[f.name] else "bigint").alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def deprivation_load(sheet: DataFrame) -> DataFrame:
    """Deprivation rows with normalised headers and inferred types; values unchanged.

    Headers: strip, upper-case, space to ``_``, drop ``( ) ,``, ``%`` to
    ``PCT``; two headers normalising to one name is an error.
    """
    return infer_numeric_types(rename_all(sheet, header_name))


def area_lookup_load(lookup: DataFrame) -> DataFrame:
    """The old-to-new area code lookup, unchanged."""
    return lookup


# SQL stating the expected result (DuckDB dialect, raw tables as views) for the worksheet loads.
POPULATION_LOAD_SQL = """
SELECT area_code AS LSOA21CD, ethnic_group, CAST(coalesce(sum(residents), 0) AS BIGINT) AS count
FROM population_sheet
WHERE area_code IS NOT NULL AND ethnic_group IS NOT NULL
GROUP BY area_code, ethnic_group
"""

STG_DEMOGRAPHICS_SQL = """
SELECT area_code AS lsoa_code, ethnic_group AS eg, CAST(coalesce(sum(residents), 0) AS BIGINT) AS pop_count
FROM population_sheet
WHERE area_code IS NOT NULL AND ethnic_group IS NOT NULL
GROUP BY area_code, ethnic_group
"""

DEPRIVATION_LOAD_SQL = """
SELECT lsoa_code_2021 AS LSOA_CODE_2021, lsoa_name_2021 AS LSOA_NAME_2021, lad_code_2024 AS LAD_CODE_2024,
       lad_name_2024 AS LAD_NAME_2024, imd_score AS IMD_SCORE, imd_rank AS IMD_RANK, imd_decile AS IMD_DECILE,
       income_rate AS INCOME_RATE, employment_rate AS EMPLOYMENT_RATE
FROM deprivation_sheet
"""

AREA_LOOKUP_LOAD_SQL = """
SELECT * FROM area_code_lookup
"""
