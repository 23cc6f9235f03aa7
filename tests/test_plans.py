"""Physical plans: no nested loops, pruned scans, pushed filters; fingerprint grouping matches exact grouping."""

import duckdb

from searchlight.jobs import reports
from searchlight.jobs.star import StarInputs
from searchlight.sources.tables import table_path


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_nested_loop_or_cartesian(spark, sf_small):
    s = StarInputs(spark, sf_small)
    plan = plan_text(s.fact_stop_search())
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_stop_scan_is_pruned_and_filtered(spark, sf_small):
    s = StarInputs(spark, sf_small)
    report = reports.find_rate_by_ode_and_force(spark, sf_small)
    plan = plan_text(report)
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans
    pushed = scans[0].split("PushedFilters: ")[1].split("]")[0]
    assert "IsNotNull(officer_defined_ethnicity)" in pushed and "IsNotNull(involved_person)" in pushed
    columns = scans[0].split("FileScan parquet [")[1].split("]")[0]
    assert "location" not in columns and "outcome_object" not in columns and "datetime" not in columns


def test_duplicate_report_matches_exact_grouping(spark, sf_small):
    got = sorted((r.force_name, r.month, r.datetime, r.location, r.copies)
                 for r in reports.duplicate_stop_report(spark, sf_small).collect())
    cols = ("force_name, month, age_range, outcome, involved_person, self_defined_ethnicity, officer_defined_ethnicity, "
            "gender, legislation, outcome_linked_to_object_of_search, removal_of_more_than_outer_clothing, datetime, "
            "location, outcome_object, operation, type, operation_name, object_of_search")
    want = duckdb.connect().execute(
        f"SELECT force_name, month, datetime, location, count(*) FROM read_parquet('{table_path(sf_small, 'stop_records')}') "
        f"GROUP BY {cols} HAVING count(*) > 1").fetchall()
    assert got == sorted(want, key=lambda r: tuple("" if v is None else v for v in r)) or \
        sorted(got, key=repr) == sorted(want, key=repr)
    fingerprints = [r.row_fingerprint for r in reports.duplicate_stop_report(spark, sf_small).collect()]
    assert len(set(fingerprints)) == len(fingerprints)
