"""The lasting warehouse: versions, monthly refresh, fact update, compaction."""

import os
import random

import pytest
from pyspark.sql import functions as F

from searchlight.functions import geometry as G
from searchlight.jobs import ingest, reports, star
from searchlight.operators.nearest import nearest_areas
from searchlight.sources.versions import Warehouse


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_readers_keep_their_version_and_see_new_ones_whole(spark, scratch):
    tables = Warehouse(spark, scratch)
    assert tables.release() == (0, {}) and not tables.holds("a")
    first, count = tables.replace("a", spark.range(10))
    assert count == first.count() == 10
    tables.write("a", spark.range(99))  # a run that stops before it publishes
    assert tables.read("a").count() == 10
    assert tables.replace("a", spark.range(0))[1] == 0
    assert first.count() == 10 and tables.read("a").count() == 0
    tables.append("b", spark.range(2))
    tables.append("b", spark.range(3).withColumn("more", F.lit(1)))
    assert tables.read("b").count() == 5 and tables.read("b").columns == ["id", "more"]
    assert tables.release()[0] == 4 and tables.holds("a", "b")


def test_monthly_refresh_goes_on_where_the_last_one_ended(spark, sf_small, scratch):
    first = rows(star.monthly_warehouse_refresh(spark, sf_small, scratch))
    tables = Warehouse(spark, scratch)
    loaded = tables.read("load_report").count()
    assert loaded and [r[0] for r in first] == sorted(star.MART_ORDER)
    assert rows(star.monthly_warehouse_refresh(spark, sf_small, scratch)) == first
    assert tables.read("load_report").count() == loaded
    # The marts are those of all stops built at once.
    inputs = star.StarInputs(spark, sf_small, stops=ingest.stop_store(spark, sf_small, scratch).read())
    built = inputs.marts()
    for name in star.MART_ORDER:
        assert rows(tables.read(name).select(built[name].columns)) == rows(built[name])
    failed = {(r.model, r.column) for r in star.run_suite(built).where("failures > 0").collect()}
    assert {m: n for m, _, n in first} == {m: sum(f[0] == m for f in failed) for m in star.MART_ORDER}
    # Reports read what is stored.
    stored = reports.hotspot_areas_top_k(spark, sf_small, warehouse=scratch)
    assert f"{scratch}/data/fact_stop_search" in "".join(stored.inputFiles())


def test_ledger_may_come_from_a_csv_file(spark, sf_small, scratch):
    pairs = lambda csv: ingest.inc.pending_work(ingest.RawTables(spark, sf_small).forces, ingest.stop_store(
        spark, sf_small, ledger_csv=csv).ledger(), ingest.START_MONTH, ingest.AS_OF, ingest.ENDPOINT).count()
    path = os.path.join(scratch, "ledger.csv")
    nothing = pairs(path)
    with open(path, "w") as file:
        file.write("month,force,endpoint,timestamp\n2024-03,metro-haven,stop_search,2024-05-01 10:00:00\n")
    assert pairs(path) == nothing - 1


def test_compaction_keeps_every_row(spark, sf_small, scratch):
    ingest.stop_incremental_load(spark, sf_small, scratch)
    store = ingest.stop_store(spark, sf_small, scratch)
    before, reader = rows(store.read()), store.read()
    files = lambda s: len(s.loaded().inputFiles())
    many = files(store)
    merged = store.compact()
    assert files(merged) < many and rows(merged.read()) == before == rows(reader)
    assert rows(merged.compact().read()) == before
    # Later loads replace and add to the merged table.
    pair = spark.createDataFrame([("metro-haven", "2026-08", "new")], "force_name string, month string, outcome string")
    merged.write_pairs(pair)
    assert rows(merged.read().where("month = '2026-08' AND force_name = 'metro-haven'").select("outcome")) == [("new",)]
    again = ingest.stop_store(spark, sf_small, scratch).compact().read()
    assert rows(again) == rows(merged.read())
    assert rows(again.where("NOT (month = '2026-08' AND force_name = 'metro-haven')")) == [
        r for r in before if r[:2] != ("metro-haven", "2026-08")]


def test_compaction_that_stops_half_way_changes_nothing(spark, sf_small, scratch, monkeypatch):
    ingest.stop_incremental_load(spark, sf_small, scratch)
    before = ingest.stop_store(spark, sf_small, scratch).read().count()

    def lost(*_):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "publish", lost)
        with pytest.raises(RuntimeError):
            ingest.stop_store(spark, sf_small, scratch).compact()
    assert ingest.stop_store(spark, sf_small, scratch).compact().read().count() == before


def test_nearest_areas_match_brute_force(spark):
    r = random.Random(4)
    box = lambda x, y, a, b: [(x, y), (x + a, y), (x + a, y + b), (x, y + b), (x, y)]
    shapes = {f"Z{i:02}": [box(r.randint(0, 40), r.randint(0, 40), r.choice([1, 2, 30]), r.choice([1, 2]))] for i in range(50)}
    shapes |= {"A0": [[(3.0, 3.5), (9.5, 4.0), (7.0, 12.0)], box(50, 50, 0.5, 0.5)], "none": None}
    points = {(float(r.randint(-5, 60)), float(r.randint(-5, 60))) for _ in range(150)} | {(-300.0, 80.0), (179.0, -3.0)}

    def to_edge(p, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        length = dx * dx + dy * dy
        t = min(1, max(0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / length)) if length else 0
        return ((a[0] + t * dx - p[0]) ** 2 + (a[1] + t * dy - p[1]) ** 2) ** 0.5

    want = {p: min((round(min(to_edge(p, *e) for ring in s for e in zip(ring, ring[1:] + ring[:1])), 9), c)
                   for c, s in shapes.items() if s) for p in points}
    areas = spark.createDataFrame([(c, s and [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in s])
                                   for c, s in shapes.items()], f"code string, rings {G.RINGS_TYPE}")
    got = nearest_areas(spark.createDataFrame(list(points), "x double, y double"), "x", "y", areas, "code", "rings")
    assert {(g.x, g.y): (g.distance, g.nearest) for g in got.collect()} == want


def test_unmatched_stops_add_up(spark, sf_small):
    found = reports.unmatched_stop_nearest_area(spark, sf_small)
    quality = reports.location_quality_by_force(spark, sf_small)
    assert found.agg(F.sum("stops")).first()[0] == quality.agg(F.sum("no_area")).first()[0]
    assert found.where("lsoa_code IS NULL OR distance < 0").count() == 0
