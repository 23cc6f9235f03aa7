"""Loads and streams that build on earlier runs, and values that must keep their form. All rows are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from searchlight.functions.casts import text_to_bool
from searchlight.operators.spatial import spatial_join
from searchlight.plans import ingest, reports
from searchlight.sources import boundary
from searchlight.streaming import landing as L

T0 = dt.datetime(2026, 11, 2)
RAW = "force_name string, month string, outcome string"
LEDGER = "month string, force string, endpoint string, timestamp timestamp"


def store_at(spark, path):
    return ingest.RawStopStore(spark, spark.createDataFrame([], RAW), spark.createDataFrame([], LEDGER), path)


def land(spark, folder, name, *rows):
    spark.createDataFrame([(i, f, m, t, 200, json.dumps(p)) for i, f, m, t, p in rows], L.BATCH_SCHEMA) \
        .coalesce(1).write.parquet(f"{folder}/drop={name}")


def test_second_load_on_the_same_store_finds_nothing_and_keeps_ids(spark, scratch):
    forces = spark.createDataFrame([("007", "Seven")], "id string, name string")
    files = spark.createDataFrame([(1, "007", "2026-07", T0, 200, json.dumps(
        [{"outcome": "Arrest", "month": "other", "force_name": "other"}]))], L.BATCH_SCHEMA)
    first = ingest.incremental_load(store_at(spark, scratch), forces, files, "2026-07", "2026-08-15")
    assert first.count() == 1
    again = store_at(spark, scratch)
    assert ingest.incremental_load(again, forces, files, "2026-07", "2026-08-15").count() == 0
    assert [tuple(r) for r in again.read().select("force_name", "month", "outcome").collect()] == [("007", "2026-07", "Arrest")]


def test_newer_empty_refetch_takes_the_rows_away(spark, scratch):
    forces = spark.createDataFrame([("f", "F"), ("g", "G")], "id string, name string")
    folder, store = f"{scratch}/landing", store_at(spark, f"{scratch}/store")
    run = lambda: L.incremental_stream(store, forces, L.read_landing(spark, folder), f"{scratch}/cp", "2026-07", "2026-08-15")
    land(spark, folder, 1, (1, "f", "2026-07", T0, [{"outcome": "a"}]), (2, "g", "2026-07", T0, [{"outcome": "b"}]))
    run()
    assert L.stream_loaded_rows(store).count() == 2 and store.ledger().count() == 2
    land(spark, folder, 2, (3, "f", "2026-07", T0 + dt.timedelta(days=1), []))
    run()
    assert [r.force_name for r in L.stream_loaded_rows(store).collect()] == ["g"]
    assert [r.force for r in store.ledger().collect()] == ["g"]


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_daily_counts_keep_whole_months_in_any_order(spark, scratch, order):
    drops = [(1, "f", "2026-08", T0, [{"datetime": "2026-08-30T10:00:00"}]),
             (2, "g", "2026-07", T0, [{"datetime": "2026-07-01T10:00:00"}, {"datetime": "2026-07-01T11:00:00"}])]
    for n, i in enumerate(order):
        land(spark, f"{scratch}/in", n, drops[i])
        L.daily_counts_stream(L.read_landing(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp")
    counts = L.current_daily_counts(spark.read.parquet(f"{scratch}/out"))
    assert sorted((r.force_id, str(r.day), r.stops) for r in counts.collect()) == [("f", "2026-08-30", 1), ("g", "2026-07-01", 2)]


def test_only_true_and_false_are_booleans(spark):
    made = lambda *v: spark.createDataFrame([(x,) for x in v], "t string").select(text_to_bool("t").alias("b"))
    assert [r.b for r in made("true", "False", None).collect()] == [True, False, None]
    for other in ("yes", "1", "t", " true"):
        with pytest.raises(Exception, match="not true or false"):
            made(other).collect()


def test_text_of_digits_stays_text_in_boundary_attributes(spark):
    body = json.dumps({"features": [{"attributes": {"FID": 7, "CODE": "0012", "AREA": 1.5}, "geometry": {"x": 1.0, "y": 2.0}}]})
    pages = spark.createDataFrame([(0, 500, T0, 200, body)],
                                  "page_offset long, requested int, fetched_at timestamp, http_status int, body string")
    row = boundary.area_staging(pages).first()
    assert (row["FID"], row["CODE"], row["AREA"]) == (7, "0012", 1.5)


def test_labels_meet_by_simple_case_folding(spark):
    rows = spark.createDataFrame([("Straße",), ("ſtop",), ("STOP ",), ("µ",), ("μ",)], "outcome string")
    found = {r.variant for r in reports.label_variants(rows, ["outcome"]).collect()}
    assert found == {"ſtop", "STOP ", "µ", "μ"}


def test_labels_are_folded_once_each_not_per_stop(spark):
    rows = spark.createDataFrame([("Arrest",), ("arrest ",), ("Caution",), (None,)], "outcome string")
    report = reports.label_variants(rows, ["outcome"])
    assert sorted(map(tuple, report.collect())) == [("outcome", "arrest", "Arrest", 1), ("outcome", "arrest", "arrest ", 1)]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Aggregate [column_name"):].split("\n", 1)[1]
    assert "Generate explode" in below and "regexp_replace" not in below


def test_one_area_a_thousand_cells_wide(spark):
    square = lambda x, y, side: [[{"x": a, "y": b} for a, b in
                                  ((x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y))]]
    areas = spark.createDataFrame([("wide", square(0.0, 0.0, 1000.0)), *[(f"a{i}", square(float(i), 5.0, 1.0)) for i in range(5)]],
                                  "code string, rings array<array<struct<x: double, y: double>>>")
    points = spark.createDataFrame([(1, 0.5, 5.5), (2, 900.0, 900.0), (3, -1.0, 5.0), (4, None, None)], "id int, lon double, lat double")
    for limit in (1_000_000, 0):  # broadcast and shuffled
        got = spatial_join(points, "lon", "lat", areas, "code", "rings", broadcast_rows=limit)
        assert sorted((r.id, r.code or "") for r in got.collect()) == [(1, "a0"), (1, "wide"), (2, "wide"), (3, ""), (4, "")]


def test_crossings_agreement_and_dashboard(spark):
    fact = spark.createDataFrame(
        [(1, "x", 1, 1, 1, 1, True), (1, "x", 1, 2, 1, None, False), (2, "x", 2, 1, 2, 1, None), (2, "y", None, 1, 2, 1, True),
         (1, "y", 1, 1, None, 1, True)],
        "force_id long, lsoa_code string, sde_id long, ode_id long, outcome_id long, obj_id long, outcome_linked_to_object boolean") \
        .withColumn("search_date", F.lit("2025-01-02").cast("timestamp_ntz"))
    table = lambda rows, key, label: spark.createDataFrame(rows, f"{key} long, {label} string")
    dims = {"forces_dim": table([(1, "a"), (2, "b")], "force_id", "force_name"),
            "sde_dim_ss": table([(1, "White"), (2, None)], "sde_id", "broad_sde"), "ode_dim": table([(1, "o"), (2, "p")], "ode_id", "ode"),
            "search_object_dim": table([(1, "Knife")], "obj_id", "search_object"),
            "outcome_dim": table([(1, " Arrest"), (2, "None")], "outcome_id", "outcome")}
    # Area y is a tie, which goes to the first name.
    assert sorted(map(tuple, reports.force_boundary_crossings(fact, dims["forces_dim"]).collect())) == [("b", "a", 2, 2, 1.0)]
    agreement = reports.ethnicity_agreement(fact, dims["sde_dim_ss"], dims["ode_dim"])
    assert sorted(map(tuple, agreement.collect())) == [("White", "o", 2, 2 / 3), ("White", "p", 1, 1 / 3)]
    rows = {tuple(r)[:5]: tuple(r)[5:] for r in reports.dashboard_summary(fact, dims).collect()}
    assert rows["", None, None, None, None] == (5, 2, 3)
    assert rows["force_name", "a", None, None, None] == (3, 2, 2)
    assert rows["broad_sde,search_object", None, None, None, "Knife"] == (2, 0, 1)
    assert len({k[0] for k in rows}) == 16
