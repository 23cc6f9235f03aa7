"""Reports over the star schema and the relationship check, on small tables with their results written out."""

import pytest

from searchlight.functions.geometry import RINGS_TYPE
from searchlight.jobs import checks
from searchlight.operators import quality
from searchlight.plans import reports


@pytest.fixture(scope="module")
def star(spark):
    # Force 1 has two areas with two stops each, and one with a single stop; force 2 has one stop without ethnicity.
    fact = [(1, "A", 1, "18-24", "Male"), (1, "A", 12, "18-24", "Male"), (1, "B", 1, "18-24", "Female"), (1, "B", 12, None, "Male"),
            (1, "C", 12, "18-24", "Male"), (2, "A", None, "over 34", None)]
    make = spark.createDataFrame
    return {
        "fact": make(fact, "force_id int, lsoa_code string, sde_id int, age_range string, gender string"),
        "forces_dim": make([("east", 1), ("west", 2), ("idle", 3)], "force_name string, force_id int"),
        "sde_dim": make([("White", 1, "White"), ("Black", 12, "Black"), ("Asian", 16, "Asian"), ("None", 30, None)],
                        "sde string, sde_id int, broad_sde string"),
        # D has no stops, C nobody living there, B is missing from the population.
        "fact_lsoa": make([(c, f"Area {c}") for c in "ABCD"], "lsoa_code string, lsoa_name string"),
        "population": make([("A", 1, 1000), ("A", 12, 500), ("C", 1, 0), ("D", 1, 1000), ("D", 16, 100), ("D", None, 7)],
                           "lsoa_code string, sde_id int, pop_count long"),
        "fact_imd": make([("A", 1, 10), ("B", 1, 20), ("D", 2, 30)], "lsoa21cd string, imd_decile int, imd_rank int"),
    }


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def expect(df, want):
    assert rows(df) == sorted(want, key=str)


def test_areas_of_a_force(star):
    expect(reports.force_area_coverage(star["fact"], star["forces_dim"]), [("east", 5, 3, 0.4), ("west", 1, 1, 1.0)])


def test_busiest_areas_break_ties_by_code(star):
    expect(reports.hotspot_areas_top_k(star["fact"], star["forces_dim"], k=1), [("east", 1, "A", 2), ("west", 1, "A", 1)])
    expect(reports.hotspot_areas_top_k(star["fact"], star["forces_dim"], k=2),
           [("east", 1, "A", 2), ("east", 2, "B", 2), ("west", 1, "A", 1)])


def test_area_rates_need_residents(star):
    expect(reports.stops_per_area_rate(star["fact_lsoa"], star["fact"], star["population"]),
           [("A", "Area A", 3, 1500, 2.0), ("B", "Area B", 2, None, None), ("C", "Area C", 1, 0, None), ("D", "Area D", 0, 1107, 0.0)])


def test_rates_by_ethnicity_compare_with_white(star):
    expect(reports.stop_rate_by_ethnicity(star["fact"], star["sde_dim"], star["population"], star["sde_dim"]),
           [("White", 2, 2000, 1.0, 1.0), ("Black", 3, 500, 6.0, 6.0), ("Asian", 0, 100, 0.0, 0.0)])


def test_deciles_keep_areas_without_stops(star):
    expect(reports.stops_by_deprivation_decile(star["fact_imd"], star["fact"]), [(1, 2, 5, 2.5), (2, 1, 0, 0.0)])


def test_population_profile_shares_add_up_within_a_decile(star):
    expect(reports.imd_population_profile(star["population"], star["fact_imd"], star["sde_dim"]),
           [(1, "White", 1000, 0.666667), (1, "Black", 500, 0.333333), (2, "White", 1000, 0.909091), (2, "Asian", 100, 0.090909)])


def test_old_codes_take_the_stops_of_every_linked_area(spark, star):
    # A was split from two old areas (one link is listed twice), B and C keep theirs.
    links = spark.createDataFrame([("old1", "A"), ("old1", "A"), ("old2", "A"), ("old2", "B"), ("old3", "D")],
                                  "LSOA11CD string, LSOA21CD string")
    expect(reports.stops_by_old_area_code(star["fact"], links), [("old1", 3), ("old2", 5)])


def test_age_and_gender_keep_missing_values(star):
    expect(reports.stops_by_age_gender(star["fact"], star["forces_dim"]),
           [("east", "18-24", "Male", 3), ("east", "18-24", "Female", 1), ("east", None, "Male", 1), ("west", "over 34", None, 1)])


def test_expected_stops_follow_the_residents_of_each_area(star):
    # Only A has both stops and residents: two stops, 1000 White and 500 Black residents. B and C have no residents.
    expect(reports.area_adjusted_disparity(star["fact"], star["sde_dim"], star["population"], star["sde_dim"]),
           [("White", 1, 1.333333, 0.75), ("Black", 1, 0.666667, 1.5), ("Asian", 0, 0.0, None)])


def test_districts_count_mapped_areas_once(spark, star):
    # C has no boundary, so its stop does not count; X is in no table but the lookup.
    rings = spark.createDataFrame([("A", 1), ("B", 2), ("C", 0), ("D", 1)], "lsoa_code string, rings int")
    links = spark.createDataFrame([("A", "L1", "Upton"), ("A", "L1", "Upton"), ("C", "L1", "Old Upton"), ("B", "L2", "Weston"),
                                   ("D", "L2", "Weston"), ("X", "L3", "Easton")], "LSOA21CD string, LAD22CD string, LAD22NM string")
    expect(reports.district_profile(rings, star["fact"], star["population"], star["fact_imd"], links),
           [("L1", "Old Upton", 2, 1, 3, 1500, 2.0, 1.0), ("L2", "Weston", 2, 2, 2, 1107, 1.806685, 0.5),
            ("L3", "Easton", 1, 0, 0, None, None, None)])


def test_shifted_ethnicity_ids_are_noticed(spark):
    ids = spark.createDataFrame([("White - Irish", 1, "White"), ("Asian/Asian British", 2, "White"), ("Black - Any", 3, "Black"),
                                 ("Mixed - Any", 9, None)], "sde string, sde_id int, broad_sde string")
    census = {"White: Irish": 1, "Asian, Asian British": 3, "Other groups": 7}
    got = {r["sde_id"]: (r["census_label"], r["aligned"]) for r in reports.ethnicity_crosswalk_check(ids, census).collect()}
    assert got == {1: ("White: Irish", True), 2: (None, False), 3: ("Asian, Asian British", False), 7: ("Other groups", False), 9: (None, False)}


def test_location_quality(spark):
    square = lambda x: [[(x, 0.0), (x, 2.0), (x + 2, 2.0), (x + 2, 0.0), (x, 0.0)]]
    areas = spark.createDataFrame([("A", square(0.0)), ("B", square(1.0))], f"lsoa_code string, lsoa_polygon {RINGS_TYPE}")
    stops = [("east", 0.5, 1.0), ("east", 1.5, 1.0), ("east", 9.0, 9.0), ("east", None, None), ("west", None, 1.0)]
    expect(reports.location_quality_by_force(spark.createDataFrame(stops, "force_name string, lon double, lat double"), areas),
           [("east", 4, 1, 1, 1, 0.5), ("west", 1, 1, 0, 0, 0.0)])


def test_orphans_are_listed_with_their_rows(star):
    tests = [quality.DataTest("fact", "relationships", "sde_id", "sde_dim", "sde_id"),
             quality.DataTest("fact", "relationships", "lsoa_code", "fact_imd", "lsoa21cd")]
    marts = star | {"sde_dim": star["sde_dim"].where("sde_id <> 12")}
    expect(quality.orphan_values(star["fact"], tests, marts), [("sde_id", "12", 3), ("lsoa_code", "C", 1)])


def test_orphans_agree_with_the_suite(spark, odd_dir):
    listed = {(r["model"], r["column"]): r["n"] for r in checks.check_relationships(spark, odd_dir)
              .groupBy("model", "column").agg({"child_rows": "sum"}).toDF("model", "column", "n").collect()}
    suite = checks.check_suite(spark, odd_dir).where("test = 'relationships' AND failures > 0").collect()
    assert listed == {(r["model"], r["column"]): r["failures"] for r in suite}
