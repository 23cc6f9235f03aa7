"""Fixed label mappings of the star schema."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Census ethnic-group labels and the self-defined ethnicity ids they stand for
# in the population fact. Matching is exact text.
CENSUS_LABEL_IDS: dict[str, int] = {
    "White: Irish": 1,
    "White: Gypsy or Irish Traveller, Roma or Other White": 2,
    "White: English, Welsh, Scottish, Northern Irish or British": 3,
    "Other ethnic groups: Arab, Other Asian, Other Black or any other ethnic group": 7,
    "Mixed or Multiple ethnic groups: White and Asian, White and Black African, White and Black Caribbean or Other Mixed": 11,
    "Black, Black British, Black Welsh, Caribbean or African: Caribbean": 12,
    "Black, Black British, Black Welsh, Caribbean or African: African": 14,
    "Asian, Asian British or Asian Welsh: Pakistani": 15,
    "Asian, Asian British or Asian Welsh: Indian": 16,
    "Asian, Asian British or Asian Welsh: Chinese": 17,
    "Asian, Asian British or Asian Welsh: Bangladeshi": 19,
}

# Broad ethnic group of a self-defined ethnicity id: inclusive id ranges.
BROAD_GROUP_RANGES: list[tuple[int, int, str]] = [
    (1, 4, "White"),
    (5, 7, "Other"),
    (8, 11, "Mixed"),
    (12, 14, "Black"),
    (15, 19, "Asian"),
]

# Search types that mark whether a vehicle was searched with the person.
VEHICLE_FLAGS: dict[str, bool] = {
    "Person search": False,
    "Person and Vehicle search": True,
}


def map_labels(col: str | Column, mapping: dict, value_type: str) -> Column:
    """Exact-text lookup of ``col`` in ``mapping``; unlisted or NULL gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    literal_map = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.try_element_at(literal_map, c).cast(value_type)


def census_label_id(col: str | Column, mapping: dict[str, int] = CENSUS_LABEL_IDS) -> Column:
    return map_labels(col, mapping, "bigint")


def broad_group(id_col: str | Column, ranges: list[tuple[int, int, str]] = BROAD_GROUP_RANGES) -> Column:
    """Broad group of an id by inclusive ranges; ids outside every range give NULL."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    out = None
    for lo, hi, name in ranges:
        cond = c.between(lo, hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def vehicle_in_search(col: str | Column) -> Column:
    """False for a person search, true for a person-and-vehicle search, otherwise NULL."""
    return map_labels(col, VEHICLE_FLAGS, "boolean")
