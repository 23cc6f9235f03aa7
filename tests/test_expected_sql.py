"""Queries with a SQL statement of their result, checked against DuckDB on the same tables."""

import pytest

from searchlight.jobs import ingest, reports, star
from searchlight.operators import incremental
from searchlight.plans import loads, marts
from searchlight.plans import reports as report_plans
from tests.sql_compare import assert_same

CASES = [
    (star.forces_dim, marts.FORCES_DIM_SQL),
    (star.legislation_dim, marts.LEGISLATION_DIM_SQL),
    (star.ode_dim, marts.ODE_DIM_SQL),
    (star.outcome_dim, marts.OUTCOME_DIM_SQL),
    (star.search_object_dim, marts.SEARCH_OBJECT_DIM_SQL),
    (star.sde_dim_ss, marts.SDE_DIM_SQL),
    (star.fact_demographics, marts.FACT_DEMOGRAPHICS_SQL),
    (star.fact_imd, marts.FACT_IMD_SQL),
    (ingest.population_load, loads.POPULATION_LOAD_SQL),
    (star.stg_demographics, loads.STG_DEMOGRAPHICS_SQL),
    (ingest.deprivation_load, loads.DEPRIVATION_LOAD_SQL),
    (ingest.area_lookup_load, loads.AREA_LOOKUP_LOAD_SQL),
    (ingest.pending_work, incremental.PENDING_WORK_SQL),
    (ingest.ledger_audit, incremental.LEDGER_AUDIT_SQL),
    (reports.monthly_force_trend, report_plans.MONTHLY_FORCE_TREND_SQL),
    (reports.outcome_rates_by_object, report_plans.OUTCOME_RATES_BY_OBJECT_SQL),
    (reports.hour_of_week_profile, report_plans.HOUR_OF_WEEK_PROFILE_SQL),
    (reports.strip_search_share, report_plans.STRIP_SEARCH_SHARE_SQL),
    (reports.find_rate_by_ode_and_force, report_plans.FIND_RATE_BY_ODE_AND_FORCE_SQL),
    (reports.legislation_share_by_force, report_plans.LEGISLATION_SHARE_BY_FORCE_SQL),
    (reports.outcome_mismatch_report, report_plans.OUTCOME_MISMATCH_REPORT_SQL),
    (reports.street_point_hotspots, report_plans.STREET_POINT_HOTSPOTS_SQL),
    (reports.double_loaded_batches, report_plans.DOUBLE_LOADED_BATCHES_SQL),
    (reports.late_reported_stops, report_plans.LATE_REPORTED_STOPS_SQL),
    (reports.label_variants, report_plans.LABEL_VARIANTS_SQL),
    (reports.arrest_rate_by_ethnicity, report_plans.ARREST_RATE_BY_ETHNICITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir", "sf_mid"])
def test_matches_expected_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same(job(spark, source), sql, source)
