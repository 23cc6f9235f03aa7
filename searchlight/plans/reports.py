"""Analytical reports over the staged stops and the star schema.

Every report aggregates before it joins or ranks: counts per key are
combined map-side, so a hot force, area or street point never sends its
rows to one task; windows only ever run over aggregated rows (per force,
per decile, ...), never over stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlight.functions.labels import CENSUS_LABEL_IDS
from searchlight.operators.ranking import spearman
from searchlight.operators.nearest import nearest_areas
from searchlight.operators.spatial import area_index, point_areas
from searchlight.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small, cut_lineage


def strip_ws(col: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _count() -> Column:
    return F.count(F.lit(1))


def _with_force_name(df: DataFrame, forces_dim: DataFrame) -> DataFrame:
    dim, _ = broadcast_if_small(forces_dim.select("force_id", "force_name"))
    return df.join(dim, "force_id", "left")


def _area_counts(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys).agg(_count().alias("stops"))


# --- area and force coverage ------------------------------------------------

def force_area_coverage(fact: DataFrame, forces_dim: DataFrame) -> DataFrame:
    per_area = _area_counts(fact, "force_id", "lsoa_code")
    per_force = per_area.groupBy("force_id").agg(
        F.sum("stops").cast("bigint").alias("stops"),
        F.count(F.lit(1)).cast("bigint").alias("areas"),
        F.max("stops").alias("_top"),
    )
    return _with_force_name(per_force, forces_dim).select(
        "force_name", "stops", "areas", (F.col("_top") / F.col("stops")).alias("top_area_share"))


def hotspot_areas_top_k(fact: DataFrame, forces_dim: DataFrame, k: int = 10) -> DataFrame:
    per_area = _area_counts(fact, "force_id", "lsoa_code")
    order = Window.partitionBy("force_id").orderBy(F.col("stops").desc(), F.col("lsoa_code").asc())
    top = per_area.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return _with_force_name(top, forces_dim).select(
        "force_name", F.col("rank").cast("int"), "lsoa_code", F.col("stops").cast("bigint"))


def force_boundary_crossings(fact: DataFrame, forces_dim: DataFrame) -> DataFrame:
    """Stops in areas where another force makes the most stops; ties go to the first force name."""
    per_area = cut_lineage(_with_force_name(_area_counts(fact, "force_id", "lsoa_code"), forces_dim))
    most = Window.partitionBy("lsoa_code").orderBy(F.col("stops").desc(), "force_name")
    home = per_area.withColumn("_place", F.row_number().over(most)).where("_place = 1") \
        .select("lsoa_code", F.col("force_name").alias("home_force"))
    totals = per_area.groupBy("force_name").agg(F.sum("stops").alias("_all"))
    crossings = per_area.join(home, "lsoa_code").where(F.col("force_name") != F.col("home_force")) \
        .groupBy("force_name", "home_force").agg(F.sum("stops").cast("bigint").alias("stops"),
                                                 _count().cast("bigint").alias("areas"))
    return crossings.join(totals, "force_name").select(
        "force_name", "home_force", "stops", "areas", (F.col("stops") / F.col("_all")).alias("share"))


def ethnicity_agreement(fact: DataFrame, sde_dim_ss: DataFrame, ode_dim: DataFrame) -> DataFrame:
    """How officers recorded the people of each self-described broad group."""
    ss, _ = broadcast_if_small(sde_dim_ss.where(F.col("broad_sde").isNotNull()).select("sde_id", "broad_sde"))
    ode, _ = broadcast_if_small(ode_dim.select("ode_id", "ode"))
    counts = fact.groupBy("sde_id", "ode_id").agg(_count().alias("n")).join(ss, "sde_id").join(ode, "ode_id", "left") \
        .groupBy("broad_sde", "ode").agg(F.sum("n").cast("bigint").alias("stops"))
    return counts.withColumn("share", F.col("stops") / F.sum("stops").over(Window.partitionBy("broad_sde")))


DASHBOARD_ATTRIBUTES = ["force_name", "month", "broad_sde", "search_object"]


def dashboard_summary(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Stops, arrests and finds for every subset of the dashboard's attributes.

    Stops are first counted per key combination; labels and subtotals are
    made from those counts.
    """
    found = F.coalesce(F.col("outcome_linked_to_object"), F.lit(False))
    counts = fact.groupBy("force_id", F.date_format("search_date", "yyyy-MM").alias("month"), "sde_id", "obj_id",
                          "outcome_id").agg(_count().alias("n"), F.count_if(found).alias("f"))
    for name, key, label in (("forces_dim", "force_id", "force_name"), ("sde_dim_ss", "sde_id", "broad_sde"),
                             ("search_object_dim", "obj_id", "search_object"), ("outcome_dim", "outcome_id", "outcome")):
        dim, _ = broadcast_if_small(dims[name].select(key, label))
        counts = counts.join(dim, key, "left")
    arrests = F.when(F.trim("outcome") == "Arrest", F.col("n")).otherwise(0)
    # grouping_id has a bit for each attribute that a row sums over, the first attribute highest.
    kept = [F.when(F.grouping_id().bitwiseAND(F.lit(8 >> i)) == 0, F.lit(a)) for i, a in enumerate(DASHBOARD_ATTRIBUTES)]
    return counts.cube(*DASHBOARD_ATTRIBUTES).agg(
        F.concat_ws(",", *kept).alias("level"), F.sum("n").cast("bigint").alias("stops"),
        F.sum(arrests).cast("bigint").alias("arrests"), F.sum("f").cast("bigint").alias("finds"),
    ).select("level", *DASHBOARD_ATTRIBUTES, "stops", "arrests", "finds")


def approx_area_stop_quantiles(fact: DataFrame, forces_dim: DataFrame, accuracy: int = 10000) -> DataFrame:
    per_area = _area_counts(fact, "force_id", "lsoa_code")
    q = F.percentile_approx(F.col("stops").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per_force = per_area.groupBy("force_id").agg(_count().cast("bigint").alias("areas"), q.alias("q"))
    return _with_force_name(per_force, forces_dim).select(
        "force_name", "areas", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def stops_by_age_gender(fact: DataFrame, forces_dim: DataFrame) -> DataFrame:
    counts = fact.groupBy("force_id", "age_range", "gender").agg(_count().cast("bigint").alias("stops"))
    return _with_force_name(counts, forces_dim).select("force_name", "age_range", "gender", "stops")


def approx_distinct_street_points_by_force(stg: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (stg.where(F.col("street_id").isNotNull()).groupBy("force_name")
            .agg(F.approx_count_distinct("street_id", rsd).cast("double").alias("distinct_streets")))


def street_point_hotspots(stg: DataFrame, k: int = 20) -> DataFrame:
    per_point = stg.where(F.col("street_id").isNotNull()).groupBy("street_id").agg(
        _count().cast("bigint").alias("stops"),
        F.min("street_name").alias("street_name"), F.min("lat").alias("lat"), F.min("lon").alias("lon"),
    )
    # Top-k: each partition keeps its best k, then k x partitions rows are merged.
    top = per_point.orderBy(F.col("stops").desc(), F.col("street_id").asc()).limit(k)
    order = Window.orderBy(F.col("stops").desc(), F.col("street_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "street_id", "street_name", "lat", "lon", "stops")


# --- population and deprivation ---------------------------------------------

def stops_per_area_rate(fact_lsoa: DataFrame, fact: DataFrame, stg_demographics: DataFrame) -> DataFrame:
    stops = _area_counts(fact, "lsoa_code")
    pop = stg_demographics.groupBy("lsoa_code").agg(F.sum("pop_count").cast("bigint").alias("population"))
    out = fact_lsoa.select("lsoa_code", "lsoa_name").join(stops, "lsoa_code", "left").join(pop, "lsoa_code", "left")
    rate = F.when(F.col("population").isNotNull() & (F.col("population") != 0),
                  F.col("stops") * 1000.0 / F.col("population"))
    return out.select("lsoa_code", "lsoa_name", F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"),
                      "population").withColumn("stops_per_1000", rate)


def stop_rate_by_ethnicity(fact: DataFrame, sde_dim_ss: DataFrame, fact_demographics: DataFrame,
                           sde_dim_demo: DataFrame) -> DataFrame:
    ss, _ = broadcast_if_small(sde_dim_ss.select("sde_id", "broad_sde"))
    demo, _ = broadcast_if_small(sde_dim_demo.select("sde_id", "broad_sde"))
    stops = (fact.groupBy("sde_id").agg(_count().alias("n")).join(ss, "sde_id")
             .where(F.col("broad_sde").isNotNull()).groupBy("broad_sde").agg(F.sum("n").alias("stops")))
    pop = (fact_demographics.groupBy("sde_id").agg(F.sum("pop_count").alias("p")).join(demo, "sde_id")
           .where(F.col("broad_sde").isNotNull()).groupBy("broad_sde").agg(F.sum("p").alias("population")))
    both = stops.join(pop, "broad_sde", "full")
    rate = F.when(F.col("population").isNotNull() & (F.col("population") != 0),
                  F.coalesce("stops", F.lit(0)) * 1000.0 / F.col("population"))
    with_rate = both.select("broad_sde", F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"),
                            F.col("population").cast("bigint"), rate.alias("rate_per_1000"))
    # At most one row per broad group: the window over all rows is tiny.
    white = F.max(F.when(F.col("broad_sde") == "White", F.col("rate_per_1000"))).over(Window.partitionBy())
    return with_rate.withColumn("_white", white).withColumn(
        "ratio_to_white",
        F.when(F.col("_white").isNotNull() & (F.col("_white") != 0), F.col("rate_per_1000") / F.col("_white")),
    ).drop("_white")


def stops_by_deprivation_decile(fact_imd: DataFrame, fact: DataFrame) -> DataFrame:
    per_area = _area_counts(fact, "lsoa_code")
    imd = fact_imd.select(F.col("lsoa21cd").alias("lsoa_code"), "imd_decile")
    areas = imd.groupBy("imd_decile").agg(_count().cast("bigint").alias("areas"))
    stops = per_area.join(imd, "lsoa_code").groupBy("imd_decile").agg(F.sum("stops").alias("stops"))
    return areas.join(stops, "imd_decile", "left").select(
        "imd_decile", "areas", F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"),
    ).withColumn("stops_per_area", F.col("stops") / F.col("areas"))


def imd_population_profile(fact_demographics: DataFrame, fact_imd: DataFrame, sde_dim_demo: DataFrame) -> DataFrame:
    demo, _ = broadcast_if_small(sde_dim_demo.select("sde_id", "broad_sde"))
    imd = fact_imd.select(F.col("lsoa21cd").alias("lsoa_code"), "imd_decile")
    pop = (fact_demographics.where(F.col("sde_id").isNotNull())
           .join(imd, "lsoa_code").join(demo, "sde_id").where(F.col("broad_sde").isNotNull())
           .groupBy("imd_decile", "broad_sde").agg(F.sum("pop_count").cast("bigint").alias("population")))
    total = F.sum("population").over(Window.partitionBy("imd_decile"))
    return pop.withColumn("_total", total).withColumn(
        "decile_share", F.when(F.col("_total") != 0, F.col("population") / F.col("_total"))).drop("_total")


def stop_rate_deprivation_correlation(rates: DataFrame, fact_imd: DataFrame) -> DataFrame:
    imd = fact_imd.select(F.col("lsoa21cd").alias("lsoa_code"), "imd_rank")
    areas = rates.where(F.col("stops_per_1000").isNotNull()).select("lsoa_code", "stops_per_1000").join(imd, "lsoa_code")
    return spearman(areas, "lsoa_code", "stops_per_1000", "imd_rank").select(
        F.col("n").alias("areas"), "spearman")


def stops_by_old_area_code(fact: DataFrame, lookup: DataFrame) -> DataFrame:
    per_area = _area_counts(fact, "lsoa_code")
    links = lookup.select(F.col("LSOA11CD").alias("lsoa11cd"), F.col("LSOA21CD").alias("lsoa_code")).distinct()
    return per_area.join(links, "lsoa_code").groupBy("lsoa11cd").agg(F.sum("stops").cast("bigint").alias("stops"))


# --- stop-level profiles ------------------------------------------------------

def monthly_force_trend(stg: DataFrame) -> DataFrame:
    counts = (stg.where(F.col("search_date").isNotNull())
              .groupBy("force_name", F.date_format("search_date", "yyyy-MM").alias("month"))
              .agg(_count().cast("bigint").alias("stops")))
    prev = counts.select("force_name", F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1),
                                                     "yyyy-MM").alias("month"), F.col("stops").alias("prev_stops"))
    first = F.min("month").over(Window.partitionBy("force_name"))
    joined = counts.join(prev, ["force_name", "month"], "left").withColumn("_first", first)
    return joined.select(
        "force_name", "month", "stops",
        F.when(F.col("month") == F.col("_first"), F.lit(None))
        .otherwise(F.coalesce("prev_stops", F.lit(0))).cast("bigint").alias("prev_stops"),
    )


def outcome_rates_by_object(stg: DataFrame) -> DataFrame:
    people = stg.where(F.col("involved_person"))
    agg = people.groupBy("search_object").agg(
        _count().cast("bigint").alias("stops"),
        F.count(F.when(F.trim("outcome") == "Arrest", 1)).cast("bigint").alias("arrests"),
        F.count(F.when(F.col("outcome_linked_to_object"), 1)).cast("bigint").alias("finds"),
        F.count("outcome_linked_to_object").alias("_known"),
    )
    return agg.select(
        "search_object", "stops", "arrests", (F.col("arrests") / F.col("stops")).alias("arrest_rate"), "finds",
        F.when(F.col("_known") > 0, F.col("finds") / F.col("_known")).alias("find_rate"),
    )


def hour_of_week_profile(stg: DataFrame) -> DataFrame:
    counts = (stg.where(F.col("search_date").isNotNull())
              .groupBy((F.weekday("search_date") + 1).cast("int").alias("day_of_week"),
                       F.hour("search_date").cast("int").alias("hour"))
              .agg(_count().cast("bigint").alias("stops")))
    # 168 rows at most: the global total is a window over the aggregate.
    return counts.withColumn("share", F.col("stops") / F.sum("stops").over(Window.partitionBy()))


def strip_search_share(stg: DataFrame) -> DataFrame:
    agg = stg.where(F.col("involved_person")).groupBy("ode", "age_range").agg(
        _count().cast("bigint").alias("searches"),
        F.count("removal_clothing").cast("bigint").alias("known"),
        F.count(F.when(F.col("removal_clothing"), 1)).cast("bigint").alias("removals"),
    )
    return agg.withColumn("share", F.when(F.col("known") > 0, F.col("removals") / F.col("known")))


def find_rate_by_ode_and_force(stg: DataFrame) -> DataFrame:
    agg = stg.where(F.col("involved_person") & F.col("ode").isNotNull()).groupBy("force_name", "ode").agg(
        _count().cast("bigint").alias("searches"),
        F.count("outcome_linked_to_object").cast("bigint").alias("known"),
        F.count(F.when(F.col("outcome_linked_to_object"), 1)).cast("bigint").alias("finds"),
    )
    return agg.withColumn("find_rate", F.when(F.col("known") > 0, F.col("finds") / F.col("known")))


def legislation_share_by_force(stg: DataFrame) -> DataFrame:
    counts = stg.groupBy("force_name", strip_ws("legislation").alias("legislation")).agg(
        _count().cast("bigint").alias("stops"))
    return counts.withColumn("share", F.col("stops") / F.sum("stops").over(Window.partitionBy("force_name")))


def outcome_mismatch_report(stg: DataFrame) -> DataFrame:
    a, b = F.col("outcome"), F.col("search_outcome")
    blank_a = a.isNull() | (strip_ws(a) == "")
    blank_b = b.isNull() | (strip_ws(b) == "")
    mismatch = (a.isNotNull() & b.isNotNull() & (strip_ws(a) != strip_ws(b))) | (blank_a != blank_b)
    return stg.where(mismatch).groupBy("force_name", "outcome", "search_outcome").agg(
        _count().cast("bigint").alias("rows"))


LABEL_COLUMNS = ["outcome", "legislation", "sde", "ode", "search_object", "force_name"]


def fold_case(text: Column) -> Column:
    """Unicode simple case folding: letters such as the long s and the micro sign meet their plain forms."""
    def fold(c: Column) -> Column:
        # Spark takes lower(upper(c)) for lower(c). Reversing one character changes nothing but keeps both steps.
        folded = F.lower(F.reverse(F.upper(c)))
        return F.when((F.length(folded) == 1) & (c != "\u0131"), folded).when(F.length(F.lower(c)) == 1, F.lower(c)).otherwise(c)
    return F.array_join(F.transform(F.split(text, ""), fold), "")


def label_variants(stg: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    tagged = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("variant")) for c in columns]))
    counts = (stg.select(tagged.alias("t")).select("t.*").where(F.col("variant").isNotNull())
              .groupBy("column_name", "variant").agg(_count().cast("bigint").alias("rows"))
              .withColumn("normalized", fold_case(strip_ws("variant"))))
    # A join of the groups would make Spark fold the label of every stop, to drop NULL keys early.
    group = Window.partitionBy("column_name", "normalized")
    return counts.withColumn("_n", _count().over(group)).where(F.col("_n") >= 2) \
        .select("column_name", "normalized", "variant", "rows")


# --- raw-table audits -----------------------------------------------------------

def row_fingerprint(cols: list[str]) -> Column:
    """A hash equal for rows equal in every column (NULL equal to NULL) and different otherwise."""
    return F.sha2(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), 256)


def duplicate_stop_report(raw: DataFrame) -> DataFrame:
    """Rows occurring more than once, grouped on a 256-bit fingerprint of the whole row.

    Only the fingerprint and the four reported columns are shuffled, not the
    full text of every row; equal rows have equal fingerprints and the reported
    columns are equal within a group.
    """
    keyed = raw.select(row_fingerprint(raw.columns).alias("row_fingerprint"),
                       "force_name", "month", "datetime", "location")
    return keyed.groupBy("row_fingerprint").agg(
        F.first("force_name").alias("force_name"), F.first("month").alias("month"),
        F.first("datetime").alias("datetime"), F.first("location").alias("location"),
        _count().cast("bigint").alias("copies"),
    ).where(F.col("copies") > 1)


def double_loaded_batches(raw: DataFrame) -> DataFrame:
    """Force-months in which every distinct row occurs at least twice (rows compared by fingerprint)."""
    per_row = raw.select("force_name", "month", row_fingerprint(raw.columns).alias("_fp")) \
        .groupBy("force_name", "month", "_fp").agg(_count().alias("_copies"))
    per_pair = per_row.groupBy("force_name", "month").agg(
        F.sum("_copies").cast("bigint").alias("rows"), _count().cast("bigint").alias("distinct_rows"),
        F.min("_copies").alias("_min"))
    return per_pair.where(F.col("_min") >= 2).select("force_name", "month", "rows", "distinct_rows")


def late_reported_stops(raw: DataFrame, search_date: Column) -> DataFrame:
    batch_start = F.concat(F.col("month"), F.lit("-01")).cast("timestamp_ntz")
    late = search_date.isNotNull() & (search_date < batch_start)
    agg = raw.groupBy("force_name", "month").agg(
        _count().cast("bigint").alias("rows"), F.count(F.when(late, 1)).cast("bigint").alias("late_rows"))
    return agg.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def location_quality_by_force(stg: DataFrame, areas: DataFrame,
                              broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per force: stops without a location, in no area, or in several areas.

    Area counts are computed per distinct point and joined back, so stops
    are never multiplied by their areas.
    """
    index = area_index(areas, "lsoa_code", "lsoa_polygon")
    per_point = point_areas(stg, "lon", "lat", index, "shells", None, broadcast_rows) \
        .groupBy("_lon", "_lat").agg(_count().alias("_areas"))
    per_point, _ = broadcast_if_small(per_point, broadcast_rows, materialize=True)
    located = stg.select("force_name", "lon", "lat").join(
        per_point, (F.col("lon") == F.col("_lon")) & (F.col("lat") == F.col("_lat")), "left")
    no_loc = F.col("lon").isNull() | F.col("lat").isNull()
    agg = located.groupBy("force_name").agg(
        _count().cast("bigint").alias("stops"),
        F.count(F.when(no_loc, 1)).cast("bigint").alias("no_location"),
        F.count(F.when(~no_loc & F.col("_areas").isNull(), 1)).cast("bigint").alias("no_area"),
        F.count(F.when(F.col("_areas") >= 2, 1)).cast("bigint").alias("multi_area"),
    )
    return agg.withColumn("matched_share",
                          (F.col("stops") - F.col("no_location") - F.col("no_area")) / F.col("stops"))


def unmatched_stop_nearest_area(stg: DataFrame, areas: DataFrame,
                                broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Locations in no area with their stops, and the area whose edge is nearest: ``lon, lat, stops, lsoa_code, distance``."""
    points = cut_lineage(stg.where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & ~F.isnan("lon") & ~F.isnan("lat"))
                         .groupBy("lon", "lat").agg(_count().cast("bigint").alias("stops")))
    distinct = points.select(F.col("lon").alias("_lon"), F.col("lat").alias("_lat"))
    inside = point_areas(points, "lon", "lat", area_index(areas, "lsoa_code", "lsoa_polygon"), "shells", None, broadcast_rows, distinct)
    outside = points.join(inside, (F.col("lon") == F.col("_lon")) & (F.col("lat") == F.col("_lat")), "left_anti")
    return nearest_areas(outside, "lon", "lat", areas, "lsoa_code", "lsoa_polygon", broadcast_rows) \
        .select("lon", "lat", "stops", F.col("nearest").alias("lsoa_code"), "distance")


# SQL stating the expected result (DuckDB dialect, raw tables as views) for the reports that
# read the staged stops only; the tests compare the Spark results with these.
_STAGED_SQL = r"""
    SELECT force_name, month, age_range, outcome,
           lower(involved_person) = 'true' AS involved_person,
           officer_defined_ethnicity AS ode, self_defined_ethnicity AS sde, legislation,
           lower(outcome_linked_to_object_of_search) = 'true' AS outcome_linked_to_object,
           lower(removal_of_more_than_outer_clothing) = 'true' AS removal_clothing,
           strptime(left(datetime, 19), '%Y-%m-%dT%H:%M:%S') AS search_date,
           CAST(json_extract_string(location, '$.latitude') AS DOUBLE) AS lat,
           CAST(json_extract_string(location, '$.longitude') AS DOUBLE) AS lon,
           CAST(json_extract_string(location, '$.street.id') AS BIGINT) AS street_id,
           json_extract_string(location, '$.street.name') AS street_name,
           json_extract_string(outcome_object, '$.name') AS search_outcome,
           object_of_search AS search_object
    FROM stop_records
"""

MONTHLY_FORCE_TREND_SQL = f"""
WITH c AS (
    SELECT force_name, strftime(search_date, '%Y-%m') AS month, count(*) AS stops
    FROM ({_STAGED_SQL}) WHERE search_date IS NOT NULL GROUP BY ALL
)
SELECT c.force_name, c.month, c.stops,
       CASE WHEN c.month = min(c.month) OVER (PARTITION BY c.force_name) THEN NULL
            ELSE coalesce(p.stops, 0) END AS prev_stops
FROM c LEFT JOIN c p
  ON p.force_name = c.force_name
 AND strftime(strptime(p.month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m') = c.month
"""

OUTCOME_RATES_BY_OBJECT_SQL = f"""
SELECT search_object, count(*) AS stops,
       count(*) FILTER (WHERE trim(outcome, ' ') = 'Arrest') AS arrests,
       count(*) FILTER (WHERE trim(outcome, ' ') = 'Arrest') / count(*) AS arrest_rate,
       count(*) FILTER (WHERE outcome_linked_to_object) AS finds,
       CASE WHEN count(outcome_linked_to_object) > 0
            THEN count(*) FILTER (WHERE outcome_linked_to_object) / count(outcome_linked_to_object) END AS find_rate
FROM ({_STAGED_SQL}) WHERE involved_person GROUP BY search_object
"""

HOUR_OF_WEEK_PROFILE_SQL = f"""
SELECT CAST(isodow(search_date) AS INTEGER) AS day_of_week, CAST(hour(search_date) AS INTEGER) AS hour,
       count(*) AS stops, count(*) / sum(count(*)) OVER () AS share
FROM ({_STAGED_SQL}) WHERE search_date IS NOT NULL GROUP BY ALL
"""

STRIP_SEARCH_SHARE_SQL = f"""
SELECT ode, age_range, count(*) AS searches, count(removal_clothing) AS known,
       count(*) FILTER (WHERE removal_clothing) AS removals,
       CASE WHEN count(removal_clothing) > 0
            THEN count(*) FILTER (WHERE removal_clothing) / count(removal_clothing) END AS share
FROM ({_STAGED_SQL}) WHERE involved_person GROUP BY ode, age_range
"""

FIND_RATE_BY_ODE_AND_FORCE_SQL = f"""
SELECT force_name, ode, count(*) AS searches, count(outcome_linked_to_object) AS known,
       count(*) FILTER (WHERE outcome_linked_to_object) AS finds,
       CASE WHEN count(outcome_linked_to_object) > 0
            THEN count(*) FILTER (WHERE outcome_linked_to_object) / count(outcome_linked_to_object) END AS find_rate
FROM ({_STAGED_SQL}) WHERE involved_person AND ode IS NOT NULL GROUP BY force_name, ode
"""

LEGISLATION_SHARE_BY_FORCE_SQL = rf"""
WITH c AS (
    SELECT force_name, regexp_replace(legislation, '^\s+|\s+$', '', 'g') AS legislation, count(*) AS stops
    FROM stop_records GROUP BY 1, 2
)
SELECT force_name, legislation, stops, stops / sum(stops) OVER (PARTITION BY force_name) AS share FROM c
"""

OUTCOME_MISMATCH_REPORT_SQL = rf"""
WITH s AS (
    SELECT force_name, outcome, search_outcome,
           regexp_replace(outcome, '^\s+|\s+$', '', 'g') AS a,
           regexp_replace(search_outcome, '^\s+|\s+$', '', 'g') AS b
    FROM ({_STAGED_SQL})
)
SELECT force_name, outcome, search_outcome, count(*) AS rows
FROM s
WHERE (outcome IS NOT NULL AND search_outcome IS NOT NULL AND a <> b)
   OR ((outcome IS NULL OR a = '') <> (search_outcome IS NULL OR b = ''))
GROUP BY ALL
"""

STREET_POINT_HOTSPOTS_SQL = f"""
WITH p AS (
    SELECT street_id, count(*) AS stops, min(street_name) AS street_name, min(lat) AS lat, min(lon) AS lon
    FROM ({_STAGED_SQL}) WHERE street_id IS NOT NULL GROUP BY street_id
)
SELECT CAST(row_number() OVER (ORDER BY stops DESC, street_id) AS INTEGER) AS rank,
       street_id, street_name, lat, lon, stops
FROM p ORDER BY stops DESC, street_id LIMIT 20
"""

DOUBLE_LOADED_BATCHES_SQL = """
WITH r AS (
    SELECT force_name, month, count(*) AS copies
    FROM stop_records
    GROUP BY force_name, month, age_range, outcome, involved_person, self_defined_ethnicity,
             officer_defined_ethnicity, gender, legislation, outcome_linked_to_object_of_search,
             removal_of_more_than_outer_clothing, datetime, location, outcome_object, operation, type,
             operation_name, object_of_search
)
SELECT force_name, month, sum(copies) AS rows, count(*) AS distinct_rows
FROM r GROUP BY force_name, month HAVING min(copies) >= 2
"""

LATE_REPORTED_STOPS_SQL = f"""
SELECT force_name, month, count(*) AS rows,
       count(*) FILTER (WHERE search_date < strptime(month || '-01', '%Y-%m-%d')) AS late_rows,
       count(*) FILTER (WHERE search_date < strptime(month || '-01', '%Y-%m-%d')) / count(*) AS late_share
FROM ({_STAGED_SQL}) GROUP BY force_name, month
"""

LABEL_VARIANTS_SQL = rf"""
WITH v AS (
    SELECT 'outcome' AS column_name, outcome AS variant FROM stop_records
    UNION ALL SELECT 'legislation', legislation FROM stop_records
    UNION ALL SELECT 'sde', self_defined_ethnicity FROM stop_records
    UNION ALL SELECT 'ode', officer_defined_ethnicity FROM stop_records
    UNION ALL SELECT 'search_object', object_of_search FROM stop_records
    UNION ALL SELECT 'force_name', force_name FROM stop_records
), c AS (
    SELECT column_name, variant, count(*) AS rows,
           lower(regexp_replace(variant, '^\s+|\s+$', '', 'g')) AS normalized
    FROM v WHERE variant IS NOT NULL GROUP BY column_name, variant
)
SELECT column_name, normalized, variant, rows FROM c
WHERE (column_name, normalized) IN (
    SELECT (column_name, normalized) FROM c GROUP BY column_name, normalized HAVING count(*) >= 2)
"""


# --- reports added beyond the star schema ---------------------------------------

def arrest_rate_by_ethnicity(stg: DataFrame) -> DataFrame:
    """Arrest rate of searches of people by officer-defined ethnicity, and its ratio to the White group's.

    Over searches of people with a non-blank outcome; an arrest is a trimmed
    outcome of ``Arrest``. NULL ethnicity forms its own group.
    """
    people = stg.where(F.col("involved_person") & F.col("outcome").isNotNull() & (F.trim("outcome") != ""))
    agg = people.groupBy("ode").agg(
        _count().cast("bigint").alias("searches"),
        F.count(F.when(F.trim("outcome") == "Arrest", 1)).cast("bigint").alias("arrests"),
    ).withColumn("arrest_rate", F.col("arrests") / F.col("searches"))
    # One row per ethnicity label: the window over all rows is tiny.
    white = F.max(F.when(F.col("ode") == "White", F.col("arrest_rate"))).over(Window.partitionBy())
    return agg.withColumn("_white", white).withColumn(
        "ratio_to_white", F.when(F.col("_white") > 0, F.col("arrest_rate") / F.col("_white"))).drop("_white")


def deprivation_stop_trend(fact: DataFrame, fact_imd: DataFrame) -> DataFrame:
    """Eligible stops per deprivation decile and calendar month of the stop.

    Stops are counted per (area, month) first, then joined to the deciles,
    so only area-month counts meet the deprivation table.
    """
    per_area_month = fact.where(F.col("search_date").isNotNull()).groupBy(
        "lsoa_code", F.date_format("search_date", "yyyy-MM").alias("month")).agg(_count().alias("stops"))
    imd = fact_imd.select(F.col("lsoa21cd").alias("lsoa_code"), "imd_decile")
    return per_area_month.join(imd, "lsoa_code").groupBy("imd_decile", "month").agg(
        F.sum("stops").cast("bigint").alias("stops"))


def area_adjusted_disparity(fact: DataFrame, sde_dim_ss: DataFrame, fact_demographics: DataFrame,
                            sde_dim_demo: DataFrame) -> DataFrame:
    """Stops of each broad ethnic group against those expected if all residents of an area were stopped alike.

    A group's expected stops in an area are the area's stops times the group's
    share of its residents. Areas without residents take no part.
    """
    def per_area(rows: DataFrame, dim: DataFrame, **sums: Column) -> DataFrame:
        groups, _ = broadcast_if_small(dim.where(F.col("broad_sde").isNotNull()).select("sde_id", "broad_sde"))
        return rows.join(groups, "sde_id").select("lsoa_code", "broad_sde", *[c.alias(n) for n, c in sums.items()])

    stops = per_area(fact.groupBy("lsoa_code", "sde_id").agg(_count().alias("n")), sde_dim_ss, stops=F.col("n"), residents=F.lit(0))
    people = per_area(fact_demographics, sde_dim_demo, stops=F.lit(0), residents=F.coalesce("pop_count", F.lit(0)))
    both = stops.unionByName(people).groupBy("lsoa_code", "broad_sde").agg(
        F.sum("stops").alias("stops"), F.sum("residents").alias("residents"))
    area = Window.partitionBy("lsoa_code")  # one row per broad group
    shared = both.withColumns({"_stops": F.sum("stops").over(area), "_residents": F.sum("residents").over(area)}) \
        .where("_residents > 0")
    return shared.groupBy("broad_sde").agg(
        F.sum("stops").cast("bigint").alias("stops"),
        F.sum(F.col("_stops") * F.col("residents") / F.col("_residents")).alias("expected_stops"),
    ).withColumn("ratio", F.when(F.col("expected_stops") != 0, F.col("stops") / F.col("expected_stops")))


def district_profile(fact_lsoa: DataFrame, fact: DataFrame, stg_demographics: DataFrame, fact_imd: DataFrame,
                     lookup: DataFrame) -> DataFrame:
    """Stops, residents and deprivation of local authority districts, summed over their areas.

    Stops and residents count only in areas with a boundary, since no stop can
    be placed in the others.
    """
    links = lookup.where(F.col("LAD22CD").isNotNull()).select(
        F.col("LAD22CD").alias("lad_code"), F.col("LAD22NM").alias("lad_name"), F.col("LSOA21CD").alias("lsoa_code"))
    names = links.groupBy("lad_code").agg(F.min("lad_name").alias("lad_name"))
    mapped = fact_lsoa.where("rings > 0").select("lsoa_code").distinct()
    people = stg_demographics.groupBy("lsoa_code").agg(F.sum("pop_count").alias("people"))
    counted = mapped.join(_area_counts(fact, "lsoa_code"), "lsoa_code", "left").join(people, "lsoa_code", "left") \
        .withColumn("mapped", F.lit(1))
    deprived = fact_imd.groupBy(F.col("lsoa21cd").alias("lsoa_code")).agg(
        F.max(F.when(F.col("imd_decile") == 1, 1.0).otherwise(0.0)).alias("deprived"))
    return links.select("lad_code", "lsoa_code").distinct() \
        .join(counted, "lsoa_code", "left").join(deprived, "lsoa_code", "left").groupBy("lad_code").agg(
            F.count("lsoa_code").cast("bigint").alias("areas"), F.count("mapped").cast("bigint").alias("mapped_areas"),
            F.coalesce(F.sum("stops"), F.lit(0)).cast("bigint").alias("stops"),
            F.sum("people").cast("bigint").alias("population"), F.avg("deprived").alias("most_deprived_share"),
        ).join(names, "lad_code").select(
            "lad_code", "lad_name", "areas", "mapped_areas", "stops", "population",
            F.when(F.col("population") != 0, F.col("stops") * 1000.0 / F.col("population")).alias("stops_per_1000"),
            "most_deprived_share")


def ethnicity_crosswalk_check(sde_dim_demo: DataFrame, crosswalk: dict[str, int] = CENSUS_LABEL_IDS) -> DataFrame:
    """Whether each ethnicity id means the same group in the stops, the broad groups and the census labels.

    Ids follow the order of the labels found in the stops, so one new label
    shifts them all. The group that a text names is its leading run of letters.
    """
    census = sde_dim_demo.sparkSession.createDataFrame(
        [(number, label) for label, number in crosswalk.items()], "sde_id bigint, census_label string")
    ids = sde_dim_demo.select(F.col("sde_id").cast("bigint"), "sde", "broad_sde")
    group = lambda text: F.lower(F.regexp_extract(text, r"^\p{L}*", 0))
    same = (group("sde") == group("broad_sde")) & F.coalesce(group("census_label") == group("broad_sde"), F.lit(True))
    return ids.join(census, "sde_id", "full").withColumn("aligned", F.coalesce(same, F.lit(False))).select(
        "sde_id", "sde", "broad_sde", "census_label", "aligned")


ARREST_RATE_BY_ETHNICITY_SQL = f"""
WITH a AS (
    SELECT ode, count(*) AS searches, count(*) FILTER (WHERE trim(outcome, ' ') = 'Arrest') AS arrests,
           count(*) FILTER (WHERE trim(outcome, ' ') = 'Arrest') / count(*) AS arrest_rate
    FROM ({_STAGED_SQL}) WHERE involved_person AND outcome IS NOT NULL AND trim(outcome, ' ') <> ''
    GROUP BY ode
)
SELECT ode, searches, arrests, arrest_rate,
       CASE WHEN max(CASE WHEN ode = 'White' THEN arrest_rate END) OVER () > 0
            THEN arrest_rate / max(CASE WHEN ode = 'White' THEN arrest_rate END) OVER () END AS ratio_to_white
FROM a
"""
