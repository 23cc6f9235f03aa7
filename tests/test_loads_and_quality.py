"""Worksheet loads, header rules, page coverage and data tests."""

import json

import pytest

from searchlight.functions.names import attribute_name, header_name, rename_all
from searchlight.operators import quality as Q
from searchlight.plans import loads
from searchlight.sources import boundary


def test_header_and_attribute_names():
    assert header_name(" Share (%), all ") == "SHARE_PCT_ALL"
    assert attribute_name("Shape__Area") == "SHAPE_AREA"
    assert attribute_name("lsoa name") == "LSOA_NAME"


def test_header_collision_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `A_B` int")
    with pytest.raises(ValueError):
        rename_all(df, header_name)


def test_population_load_sums_and_drops(spark):
    sheet = spark.createDataFrame([
        ("Z1", "G", 1, 5), ("Z1", "G", 2, None), ("Z1", "G ", 1, 3), ("Z2", "G", 1, None),
        ("Footer note made up for the test", None, None, None), (None, "G", 1, 4),
    ], "area_code string, ethnic_group string, age_code int, residents bigint")
    got = {(r.LSOA21CD, r.ethnic_group): r["count"] for r in loads.population_load(sheet).collect()}
    assert got == {("Z1", "G"): 5, ("Z1", "G "): 3, ("Z2", "G"): 0}


def test_numeric_inference(spark):
    df = spark.createDataFrame([("a", 1.0, 1.5, 3), ("b", 2.0, None, 4)], "s string, w double, f double, i int")
    out = loads.infer_numeric_types(df)
    assert dict(out.dtypes) == {"s": "string", "w": "bigint", "f": "double", "i": "bigint"}


def _page(offset, n, fetched, status=200, start_fid=0):
    feats = [{"attributes": {"FID": start_fid + i + 1, "LSOA21CD": f"Z{start_fid + i:08d}", "Shape__Area": 1.5},
              "geometry": {"rings": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}} for i in range(n)]
    return (offset, 500, fetched, status, json.dumps({"features": feats}))


def test_one_page_counts_for_each_offset(spark):
    body = lambda *names: '{"features": [' + ", ".join(f'{{"attributes": {{"NAME": "{n}"}}}}' for n in names) + "]}"
    rows = [(0, None, 200, body("a", "b")), (2, "2024-01-01", 200, body("c")), (2, "2024-01-01", 200, body("d")),
            (3, "2024-01-01", 200, body("e")), (3, "2024-01-01", 200, body("e")), (4, None, 200, body("f")), (4, "2024-01-01", 200, body("g"))]
    pages = spark.createDataFrame(rows, "page_offset long, fetched_at string, http_status int, body string")
    names = sorted(r[0] for r in boundary.features(pages).selectExpr("variant_get(attributes['NAME'], '$', 'string')").collect())
    assert names in (["a", "b", "c", "e", "g"], ["a", "b", "d", "e", "g"])


def test_coverage_gaps_and_latest_page(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    rows = [
        _page(0, 3, t), (3, 500, t, 200, '{"features": []}'),        # empty refetch at 3 ...
        _page(3, 2, t + dt.timedelta(hours=1), start_fid=3),          # ... replaced by a later good page
        (5, 500, t, 429, '{"error": {"code": 429}}'),                  # failed only: a gap
        _page(8, 2, t, start_fid=8),
        (10, 500, t, 200, '{"error": {"code": 503}}'),                 # error body: a gap at the end is not reported
    ]
    pages = spark.createDataFrame(rows, "page_offset bigint, requested int, fetched_at timestamp, http_status int, body string")
    gaps = [tuple(r) for r in boundary.coverage_gaps(pages).collect()]
    assert gaps == [(5, 8, 3)]
    staged = boundary.area_staging(pages)
    assert staged.columns == ["FID", "LSOA21CD", "SHAPE_AREA", "GEOMETRY_WKT"]
    assert dict(staged.dtypes)["FID"] == "bigint" and dict(staged.dtypes)["SHAPE_AREA"] == "double"
    assert sorted(r.FID for r in staged.collect()) == [1, 2, 3, 4, 5, 9, 10]
    with pytest.raises(loads.CoverageGapError):
        loads.replace_area_staging(pages, "/nonexistent/never-written")


def _marts(spark, fact_codes=("Z1",), lsoa=("Z1", "Z2"), ode=("A", "B")):
    marts = {
        "fact_lsoa": spark.createDataFrame([(c,) for c in lsoa], "lsoa_code string"),
        "ode_dim": spark.createDataFrame([(v, i + 1) for i, v in enumerate(ode)], "ode string, ode_id bigint"),
        "fact_stop_search": spark.createDataFrame([(c, 1) for c in fact_codes], "lsoa_code string, ode_id bigint"),
    }
    return marts


def test_data_tests_fail_on_bad_data(spark):
    tests = [Q.DataTest("fact_lsoa", "unique", "lsoa_code"), Q.DataTest("fact_lsoa", "not_null", "lsoa_code"),
             Q.DataTest("fact_stop_search", "relationships", "lsoa_code", "fact_lsoa", "lsoa_code"),
             Q.DataTest("fact_stop_search", "relationships", "ode_id", "ode_dim", "ode_id")]
    good = {(r.test, r.column): r.failures for r in Q.run_suite(_marts(spark), tests).collect()}
    assert set(good.values()) == {0}
    bad = Q.run_suite(_marts(spark, fact_codes=("Z1", "Z9", "Z9", None), lsoa=("Z1", "Z1", None)), tests)
    got = {(r.test, r.column): r.failures for r in bad.collect()}
    assert got[("unique", "lsoa_code")] == 1
    assert got[("not_null", "lsoa_code")] == 1
    assert got[("relationships", "lsoa_code")] == 2      # two child rows hold Z9; NULL passes
    assert got[("relationships", "ode_id")] == 0


def test_composite_key_exempts_null_parts(spark):
    df = spark.createDataFrame([("Z1", 1), ("Z1", 1), ("Z1", None), ("Z1", None)], "lsoa_code string, sde_id bigint")
    rep = Q.repeated_values(df, Q.composite_key(df)).collect()
    assert [(r.value, r.occurrences) for r in rep] == [("Z1-1", 2)]


def test_csv_export_round_trip(spark, scratch):
    from searchlight.jobs.ingest import export_force_month
    # Made-up values: empty text, NULL, surrounding spaces, quotes, commas and a line break.
    rows = [("f", "m", "", None, 'a,"b"', "x\ny"), ("f", "m", " A", "z", None, ""), ("g", "m", "other", "", "", "")]
    df = spark.createDataFrame(rows, "force_name string, month string, a string, b string, c string, d string")
    back = export_force_month(df, "f", "m", f"{scratch}/out")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows[:2], key=repr)


def test_small_file_sources(spark, scratch):
    import json as _json
    import os
    from searchlight.sources import files
    # A made-up force list as the events API would return it.
    with open(os.path.join(scratch, "forces.json"), "w") as fh:
        _json.dump([{"id": "a-force", "name": "A"}, {"id": "b-force", "name": "B"}], fh)
    assert sorted(r.id for r in files.force_ids(spark, os.path.join(scratch, "forces.json")).collect()) == \
        ["a-force", "b-force"]
    missing = files.read_csv_or_empty(spark, os.path.join(scratch, "no-ledger.csv"))
    assert missing.count() == 0 and missing.columns == ["month", "force", "endpoint", "timestamp"]
    ledger = spark.createDataFrame([("2024-01", "a-force", "stop_search", None)], files.LEDGER_CSV_SCHEMA)
    ledger.write.option("header", "true").csv(os.path.join(scratch, "ledger"))
    assert files.read_csv_or_empty(spark, os.path.join(scratch, "ledger")).count() == 1
    assert [r.force for r in files.preview(ledger, "month").collect()] == ["a-force"]
