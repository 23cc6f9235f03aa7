"""Vetting of pending batches, and districts compared with their peers."""

import json
import math
from statistics import fmean, median, pstdev

import pytest
from pyspark.sql import functions as F

from searchlight.jobs import ingest, reports
from searchlight.operators.graph import nearest_in_space
from searchlight.plans import peers, staging, vetting
from searchlight.sources.versions import Warehouse

GOOD = {"datetime": "2026-07-04T21:10:00+01:00", "involved_person": True, "outcome": "Arrest", "legislation": None,
        "location": {"latitude": "51.2", "longitude": -0.3, "street": {"id": 12, "name": "Near"}}, "outcome_object": {"name": "Arrest"}}


def place(**changed):
    return {"location": GOOD["location"] | changed}


# Made up for the test: records with one fault each, and odd ones without any.
FAULTY = [("not a JSON object", r) for r in (5, None, "text", [GOOD])] + [(fault, GOOD | change) for fault, change in [
    ("datetime", {"datetime": "2026-02-30T10:00:00"}), ("datetime", {"datetime": "2026-07-04 21:10:00"}), ("datetime", {"datetime": ""}),
    ("datetime", {"datetime": "2026-07-04T21:10:00+99:00"}), ("involved_person", {"involved_person": "yes"}),
    ("removal_of_more_than_outer_clothing", {"removal_of_more_than_outer_clothing": 1}), ("location", {"location": "here"}),
    ("location", place(street="High Street")), ("latitude", place(latitude="north")), ("longitude", place(longitude="")),
    ("latitude", place(latitude="NaN")), ("street id", place(street={"id": "1.5"}))]]
SOUND = [GOOD, {}, GOOD | {"involved_person": "FALSE"}, GOOD | {"location": None}, GOOD | {"datetime": "2026-07-04T21:10:00"},
         place(latitude=None, street=None), place(latitude=5e1, street={"id": "7"})]


@pytest.fixture(scope="module")
def vetted(spark):
    batches = spark.createDataFrame([(1, json.dumps([r for _, r in FAULTY] + SOUND)), (2, "[]")], "batch_id long, payload string")
    return vetting.vetted_records(batches, batches)


def test_faults(vetted):
    got = {r.record_no: r.fault for r in vetted.collect()}
    assert got == dict(enumerate([fault for fault, _ in FAULTY] + [None] * len(SOUND)))


def test_records_without_fault_can_be_staged(spark):
    raw = spark.createDataFrame([(json.dumps(SOUND),)], "p string").select(F.explode(F.from_json("p", "array<map<string,string>>")).alias("r"))
    names = ingest.landed.STOP_FIELDS
    assert staging.stg_stop_search(raw.select(F.lit("x").alias("force_name"), *[F.col("r")[n].alias(n) for n in names])).collect()


def test_new_labels(spark):
    records = [GOOD | {"outcome": o, "legislation": o} for o in ("Arrest", "arrest", False, " ", "Caution", "Caution")]
    records.append({"outcome": "unseen", "datetime": "never"})
    batches = spark.createDataFrame([(1, json.dumps(records))], "batch_id long, payload string")
    stops = spark.createDataFrame([("Arrest",)], "outcome string").select(
        "outcome", *[F.lit("Caution").alias(c) for c in vetting.LABELS if c != "outcome"])
    got = vetting.new_labels(vetting.vetted_records(batches, batches), stops).collect()
    assert {(r.column, r.label) for r in got} == {("outcome", o) for o in ("arrest", "false", "Caution")} | {
        ("legislation", o) for o in ("Arrest", "arrest", "false", " ")}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_vetting_covers_what_the_load_would_take(spark, request, scratch, folder):
    source = request.getfixturevalue(folder)
    report = {(r.force, r.month): r for r in ingest.pending_batch_vetting(spark, source, scratch).collect()}
    bad = Warehouse(spark, scratch).read("bad_records")
    assert sum(r.bad_records for r in report.values()) == bad.count()
    if not bad.count():
        loaded = ingest.stop_incremental_load(spark, source, scratch).collect()  # the vetting left everything pending
        assert {(r.force, r.month): r.rows for r in loaded} == {pair: r.records for pair, r in report.items()}


@pytest.fixture(scope="module")
def districts():
    # Far outliers, equal rows and a constant feature.
    rows = [(f"L{i:02}", float(i % 7), i * 37 % 11 / 3, 0.5, (i * 53 % 17) ** 3 / 10) for i in range(40)]
    return rows + [("L90", 2.0, 1e4, 0.5, 1.0), ("L91", 0.0, 1.0, 0.5, 1.0), ("L92", 0.0, 1.0, 0.5, 1.0)]


def test_peers(spark, districts):
    columns = "lad_code string, stops_per_1000 double, deprivation double, white_share double, density double"
    got = {r.lad_code: r for r in peers.district_peers(spark.createDataFrame(
        districts + [("L95", None, 1.0, 0.5, 1.0), ("L96", 1.0, None, 0.5, 1.0)], columns)).collect()}
    spread = [(fmean(v), pstdev(v) or 1) for v in list(zip(*districts))[2:]]
    scaled = {d[0]: [(x - m) / s for x, (m, s) in zip(d[2:], spread)] for d in districts}
    rates = {d[0]: d[1] for d in districts}
    assert got.keys() == rates.keys()
    for code, own in scaled.items():
        want = sorted((round(math.dist(own, other), 9), name) for name, other in scaled.items() if name != code)[:10]
        rate = median(rates[name] for _, name in want)
        assert got[code].peers == [name for _, name in want] and got[code].peer_rate == rate
        assert got[code].ratio == (pytest.approx(rates[code] / rate) if rate else None)
    alone = peers.district_peers(spark.createDataFrame(districts[:1], columns)).first()
    assert (alone.peers, alone.peer_rate, alone.ratio) == ([], None, None)
    assert peers.district_peers(spark.createDataFrame([], columns)).count() == 0


def test_nearest_when_there_are_few_points(spark):
    points = spark.createDataFrame([("a", 0.0), ("b", 0.0), ("c", 5.0)], "id string, x double")
    got = sorted(map(tuple, nearest_in_space(points, ["x"], 2).collect()))
    assert got == [("a", "b", 0.0), ("a", "c", 5.0), ("b", "a", 0.0), ("b", "c", 5.0), ("c", "a", 5.0), ("c", "b", 5.0)]


def test_features_of_districts(spark):
    make = spark.createDataFrame
    profile = make([("L1", 2.0, 30), ("L2", 1.0, None)], "lad_code string, stops_per_1000 double, population long")
    # C has no boundary: its score counts, its residents don't.
    links = make([("L1", "A"), ("L1", "A"), ("L1", "B"), ("L1", "C"), ("L2", "D"), (None, "A")], "LAD22CD string, LSOA21CD string")
    got = peers.district_features(
        profile, links, make([("A", 10.0), ("B", 20.0), ("C", 60.0)], "lsoa_code string, score double"),
        make([("A", 2.0), ("B", 4.0)], "lsoa_code string, size double"),
        make([("A", 1, 10), ("A", 2, 10), ("B", 2, 20), ("B", 3, 99), ("C", 1, 500)], "lsoa_code string, sde_id int, pop_count long"),
        make([(1, "White"), (2, "Black"), (3, None)], "sde_id int, broad_sde string")).collect()
    assert sorted(map(tuple, got)) == [("L1", 2.0, 30.0, 0.25, 5.0), ("L2", 1.0, None, None, None)]


def test_district_report(spark, sf_mid):
    rates = {r.lad_code: r.stops_per_1000 for r in reports.district_profile(spark, sf_mid).collect()}
    got = reports.district_peers(spark, sf_mid).collect()
    assert got and all(r.stops_per_1000 == pytest.approx(rates[r.lad_code]) for r in got)
    assert all(set(r.peers) == {o.lad_code for o in got} - {r.lad_code} for r in got)  # fewer than ten others
