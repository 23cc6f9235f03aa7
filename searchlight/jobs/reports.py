"""Runnable analytical reports.

Reports on the star schema read the marts of ``warehouse``, if it is given and
holds them, instead of building them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlight.functions.casts import wallclock_timestamp
from searchlight.jobs.star import StarInputs
from searchlight.plans import peers, repair, staging, stop_patterns
from searchlight.plans import reports as R
from searchlight.session import fresh_dir
from searchlight.sources.tables import RawTables
from searchlight.sources.versions import Warehouse


def _in(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> StarInputs:
    return StarInputs(spark, source_dir, warehouse=warehouse)


def force_area_coverage(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per force: eligible stops, areas reached, and the busiest area's share."""
    s = _in(spark, source_dir, warehouse)
    return R.force_area_coverage(s.fact_stop_search(), s.dimensions()["forces_dim"])


def hotspot_areas_top_k(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each force's ten areas with the most eligible stops."""
    s = _in(spark, source_dir, warehouse)
    return R.hotspot_areas_top_k(s.fact_stop_search(), s.dimensions()["forces_dim"])


def force_boundary_crossings(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stops that a force made where another force makes most of them."""
    s = _in(spark, source_dir, warehouse)
    return R.force_boundary_crossings(s.fact_stop_search(), s.dimensions()["forces_dim"])


def ethnicity_agreement(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Officer-recorded ethnicity within each self-described broad group."""
    s = _in(spark, source_dir, warehouse)
    return R.ethnicity_agreement(s.fact_stop_search(), s.dimensions()["sde_dim_ss"], s.dimensions()["ode_dim"])


def dashboard_summary(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stops, arrests and finds with every subtotal, stored as a table that replaces the last one."""
    s = _in(spark, source_dir, warehouse)
    summary = R.dashboard_summary(s.fact_stop_search(), s.dimensions())
    return Warehouse(spark, warehouse or fresh_dir(spark, "warehouse")).replace("dashboard_summary", summary)[0]


def approx_area_stop_quantiles(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of eligible stops per area, per force."""
    s = _in(spark, source_dir, warehouse)
    return R.approx_area_stop_quantiles(s.fact_stop_search(), s.dimensions()["forces_dim"])


def stops_by_age_gender(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Eligible stops by force, age range and gender."""
    s = _in(spark, source_dir, warehouse)
    return R.stops_by_age_gender(s.fact_stop_search(), s.dimensions()["forces_dim"])


def approx_distinct_street_points_by_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct street points with stops, per force (HyperLogLog++)."""
    return R.approx_distinct_street_points_by_force(_in(spark, source_dir).stg_stop_search())


def street_point_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty street points with the most recorded stops."""
    return R.street_point_hotspots(_in(spark, source_dir).stg_stop_search())


def stops_per_area_rate(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Eligible stops per 1,000 residents for every area."""
    s = _in(spark, source_dir, warehouse)
    return R.stops_per_area_rate(s.fact_lsoa(), s.fact_stop_search(), s.stg_demographics())


def stop_rate_by_ethnicity(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stop rate per 1,000 residents by broad ethnic group and its ratio to the White group's."""
    s = _in(spark, source_dir, warehouse)
    d = s.dimensions()
    return R.stop_rate_by_ethnicity(s.fact_stop_search(), d["sde_dim_ss"], s.fact_demographics(), d["sde_dim_demo"])


def stops_by_deprivation_decile(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Eligible stops, areas and stops per area by deprivation decile."""
    s = _in(spark, source_dir, warehouse)
    return R.stops_by_deprivation_decile(s.fact_imd(), s.fact_stop_search())


def imd_population_profile(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Population by deprivation decile and broad ethnic group, with shares of the decile."""
    s = _in(spark, source_dir, warehouse)
    return R.imd_population_profile(s.fact_demographics(), s.fact_imd(), s.dimensions()["sde_dim_demo"])


def stop_rate_deprivation_correlation(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Spearman correlation between area stop rate and deprivation rank."""
    s = _in(spark, source_dir, warehouse)
    rates = R.stops_per_area_rate(s.fact_lsoa(), s.fact_stop_search(), s.stg_demographics())
    return R.stop_rate_deprivation_correlation(rates, s.fact_imd())


def stops_by_old_area_code(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Eligible stop counts re-keyed to the earlier area codes."""
    s = _in(spark, source_dir, warehouse)
    return R.stops_by_old_area_code(s.fact_stop_search(), s.raw.area_code_lookup)


def monthly_force_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stops per force and calendar month of the stop, with the previous month's count."""
    return R.monthly_force_trend(_in(spark, source_dir).stg_stop_search())


def outcome_rates_by_object(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrest and find rates by object of search, for searches of people."""
    return R.outcome_rates_by_object(_in(spark, source_dir).stg_stop_search())


def hour_of_week_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop counts by day of week and local hour."""
    return R.hour_of_week_profile(_in(spark, source_dir).stg_stop_search())


def strip_search_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of searches with removal of more than outer clothing, by ethnicity and age."""
    return R.strip_search_share(_in(spark, source_dir).stg_stop_search())


def find_rate_by_ode_and_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find rate of searches by force and officer-defined ethnicity."""
    return R.find_rate_by_ode_and_force(_in(spark, source_dir).stg_stop_search())


def legislation_share_by_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each force's mix of legal powers, as counts and shares."""
    return R.legislation_share_by_force(_in(spark, source_dir).stg_stop_search())


def outcome_mismatch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stops whose outcome label disagrees with the outcome object's name."""
    return R.outcome_mismatch_report(_in(spark, source_dir).stg_stop_search())


def label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension labels differing only in case or surrounding white space."""
    return R.label_variants(_in(spark, source_dir).stg_stop_search())


def duplicate_stop_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw stop rows occurring more than once, with their number of copies."""
    return R.duplicate_stop_report(RawTables(spark, source_dir).stop_records)


def double_loaded_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Force-months whose raw rows were all loaded at least twice."""
    return R.double_loaded_batches(RawTables(spark, source_dir).stop_records)


def late_reported_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per force and batch month, stops dated before their batch month."""
    raw = RawTables(spark, source_dir).stop_records
    return R.late_reported_stops(raw, wallclock_timestamp("datetime"))


def location_quality_by_force(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per force, stops without a location, in no area, or in several areas."""
    s = _in(spark, source_dir)
    return R.location_quality_by_force(s.stg_stop_search(), s.areas())


def arrest_rate_by_ethnicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrest rate of searches of people by officer-defined ethnicity, with the ratio to the White rate."""
    return R.arrest_rate_by_ethnicity(_in(spark, source_dir).stg_stop_search())


def deprivation_stop_trend(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Eligible stops per deprivation decile and month of the stop."""
    s = _in(spark, source_dir, warehouse)
    return R.deprivation_stop_trend(s.fact_stop_search(), s.fact_imd())


def area_adjusted_disparity(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stops of each broad ethnic group against those expected from where its people live."""
    s = _in(spark, source_dir, warehouse)
    d = s.dimensions()
    return R.area_adjusted_disparity(s.fact_stop_search(), d["sde_dim_ss"], s.fact_demographics(), d["sde_dim_demo"])


def district_profile(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stops, residents, stop rate and deprivation of every local authority district."""
    s = _in(spark, source_dir, warehouse)
    return R.district_profile(s.fact_lsoa(), s.fact_stop_search(), s.stg_demographics(), s.fact_imd(),
                              s.raw.area_code_lookup)


def district_peers(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each district's stop rate against that of the districts most like it in deprivation, ethnic mix and density."""
    s = _in(spark, source_dir, warehouse)
    profile = R.district_profile(s.fact_lsoa(), s.fact_stop_search(), s.stg_demographics(), s.fact_imd(), s.raw.area_code_lookup)
    mapped = s.fact_lsoa().where("rings > 0").select("lsoa_code")
    sizes = s.area_staging().groupBy(F.col("LSOA21CD").alias("lsoa_code")).agg(F.max("SHAPE_AREA").alias("size")) \
        .join(mapped, "lsoa_code", "left_semi")
    deprivation = s.raw.deprivation_sheet.selectExpr("lsoa_code_2021 AS lsoa_code", "imd_score AS score")
    return peers.district_peers(peers.district_features(
        profile, s.raw.area_code_lookup, deprivation, sizes, s.fact_demographics(), s.dimensions()["sde_dim_demo"]))


def ethnicity_crosswalk_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether ethnicity ids still agree between stops, broad groups and census labels."""
    return R.ethnicity_crosswalk_check(_in(spark, source_dir).dimensions()["sde_dim_demo"])


def unmatched_stop_nearest_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest area of every stop location that lies in none, and its distance in degrees."""
    s = _in(spark, source_dir)
    return R.unmatched_stop_nearest_area(s.stg_stop_search(), s.areas())


def stop_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Searches made at one place in quick succession, as incidents; batches loaded twice count once."""
    raw = repair.without_repeated_loads(RawTables(spark, source_dir).stop_records)
    return stop_patterns.stop_incidents(staging.stg_stop_search(raw))


def stop_map_tiles(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Stops and arrests per map tile, stored by zoom level as a table that replaces the last one."""
    tiles = stop_patterns.stop_map_tiles(_in(spark, source_dir).stg_stop_search())
    stored, _ = Warehouse(spark, warehouse or fresh_dir(spark, "warehouse")).replace("stop_map_tiles", tiles, ("zoom",))
    return stored.select(tiles.columns)


def daylight_disparity_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ethnic group, vehicle stops in daylight against those in darkness at the same time of day."""
    raw = RawTables(spark, source_dir).stop_records
    return stop_patterns.daylight_disparity(staging.stg_stop_search(raw, keep=("datetime",)))
