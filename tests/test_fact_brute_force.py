"""The stop fact against an independent pure-Python computation on the smallest tables."""

import collections
import json

import duckdb
import pytest

from searchlight.jobs.star import StarInputs
from searchlight.sources.tables import table_path


def strictly_inside(px, py, ring):
    inside = False
    n = len(ring)
    for i in range(n):
        (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
        cross = (bx - ax) * (py - ay) - (px - ax) * (by - ay)
        if cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
            return False
        if (ay > py) != (by > py) and ax + (py - ay) * (bx - ax) / (by - ay) > px:
            inside = not inside
    return inside


def expected_fact_counts(source):
    con = duckdb.connect()
    pages = con.execute(f"SELECT page_offset, fetched_at, http_status, body "
                        f"FROM read_parquet('{table_path(source, 'boundary_pages')}')").fetchall()
    latest = {}
    for offset, fetched, status, body in pages:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if status != 200 or not isinstance(doc, dict) or not isinstance(doc.get("features"), list):
            continue
        if offset not in latest or fetched > latest[offset][0]:
            latest[offset] = (fetched, doc["features"])
    areas = [(f["attributes"]["LSOA21CD"], f["geometry"]["rings"])
             for _, feats in latest.values() for f in feats if (f.get("geometry") or {}).get("rings")]
    stops = con.execute(f"SELECT force_name, involved_person, officer_defined_ethnicity, location "
                        f"FROM read_parquet('{table_path(source, 'stop_records')}')").fetchall()
    counts = collections.Counter()
    for force, involved, ode, location in stops:
        if ode is None or (involved or "").lower() != "true" or location is None:
            continue
        loc = json.loads(location)
        if loc.get("latitude") is None or loc.get("longitude") is None:
            continue
        lon, lat = float(loc["longitude"]), float(loc["latitude"])
        for code, rings in areas:
            if any(strictly_inside(lon, lat, r) for r in rings):
                counts[(force, code)] += 1
    return counts


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_fact_rows_per_force_and_area(spark, request, which):
    source = request.getfixturevalue(which)
    s = StarInputs(spark, source)
    forces = s.dimensions()["forces_dim"]
    got = {(r.force_name, r.lsoa_code): r["count"]
           for r in s.fact_stop_search().join(forces, "force_id").groupBy("force_name", "lsoa_code").count().collect()}
    assert got == dict(expected_fact_counts(source))
