"""Incidents, map tiles and stops by daylight, against plain Python over the same stops."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from searchlight.jobs import reports
from searchlight.plans import staging, stop_patterns
from searchlight.sources.tables import RawTables


@pytest.fixture(params=["sf_small", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def is_arrest(row):
    return (row.outcome or "").strip(" ") == "Arrest"


def plain_incidents(rows):
    places = defaultdict(list)
    for r in rows:
        if r.search_date and r.street_id is not None:
            places[r.force_name, r.street_id].append((r.search_date, is_arrest(r)))
    found = []
    for place, searches in places.items():
        for when, arrest in sorted(searches):
            if found and found[-1][0] == place and when - found[-1][2] <= timedelta(minutes=10):
                found[-1][2:] = [when, found[-1][3] + 1, found[-1][4] + arrest]
            else:
                found.append([place, when, when, 1, int(arrest)])
    return Counter((*place, *rest) for place, *rest in found)


def test_incidents(spark, source):
    repaired = reports.repair.without_repeated_loads(RawTables(spark, source).stop_records)
    want = plain_incidents(staging.stg_stop_search(repaired).collect())
    assert Counter(map(tuple, reports.stop_incidents(spark, source).collect())) == want


def test_incident_gap(spark):
    times = ["23:50:00", "23:50:00", "23:59:59", "24:09:59", "24:20:00", None]
    midnight = datetime(2024, 5, 1)
    rows = [("a", 1, midnight + timedelta(hours=int(t[:2]), minutes=int(t[3:5]), seconds=int(t[6:])) if t else None, " Arrest ")
            for t in times] + [("a", None, midnight, "Arrest"), (None, 1, midnight, None)]
    stops = spark.createDataFrame(rows, "force_name string, street_id long, search_date timestamp_ntz, outcome string")
    got = stop_patterns.stop_incidents(stops).collect()
    assert Counter(map(tuple, got)) == plain_incidents(stops.collect())
    assert sorted(r.searches for r in got) == [1, 1, 4]


def test_map_tiles(spark, source, scratch):
    want = defaultdict(list)
    for r in staging.stg_stop_search(RawTables(spark, source).stop_records).collect():
        if r.lat is not None and r.lon is not None and -180 <= r.lon < 180 and abs(r.lat) <= 85.05:
            lat = math.radians(r.lat)
            for z in range(5, 17):
                x = math.floor(2 ** z * (r.lon + 180) / 360)
                y = math.floor(2 ** z * (1 - math.log(math.tan(lat) + 1 / math.cos(lat)) / math.pi) / 2)
                want[z, x, y].append((r.lon, r.lat, is_arrest(r)))
    for _ in range(2):  # the second run replaces the table
        tiles = reports.stop_map_tiles(spark, source, scratch)
    got = {(r.zoom, r.x, r.y): r for r in tiles.collect()}
    assert got.keys() == want.keys() and tiles.count() == len(want)
    for tile, stops in want.items():
        r = got[tile]
        assert (r.stops, r.arrests) == (len(stops), sum(s[2] for s in stops))
        assert r.marker_lon == pytest.approx(sum(s[0] for s in stops) / len(stops))
        assert r.marker_lat == pytest.approx(sum(s[1] for s in stops) / len(stops))
    assert "PartitionFilters: [isnotnull(zoom" in tiles.where("zoom = 9")._jdf.queryExecution().toString()


def test_sun_is_up_at_noon_and_down_at_midnight(spark):
    row = spark.range(1).select(*[
        stop_patterns.sun_altitude(stop_patterns.F.lit(t).cast("timestamp"), stop_patterns.F.lit(51.5), stop_patterns.F.lit(0.0)).alias(n)
        for n, t in (("noon", "2024-06-20T13:00:00+01:00"), ("night", "2024-12-21T00:00:00Z"))]).first()
    assert row.noon == pytest.approx(90 - 51.5 + 23.44, abs=0.5) and row.night == pytest.approx(-90 + 51.5 - 23.44, abs=0.5)


def test_daylight(spark, source):
    counts = defaultdict(Counter)
    raw = staging.stg_stop_search(RawTables(spark, source).stop_records, keep=("datetime",))
    for r in raw.where("search_type = 'Person and Vehicle search'").collect():
        when = datetime.fromisoformat(r.datetime) if r.datetime else None
        if None in (r.ode, r.lat, r.lon, when) or when.tzinfo is None:
            continue
        utc = when.astimezone(timezone.utc)
        b = math.radians(360 * (utc.timetuple().tm_yday - 81) / 365)
        d = math.radians(23.45 * math.sin(b))
        e = 9.87 * math.sin(2 * b) - 7.53 * math.cos(b) - 1.5 * math.sin(b)
        h = math.radians(15 * (utc.hour + utc.minute / 60 + utc.second / 3600 - 12) + r.lon + e / 4)
        lat = math.radians(r.lat)
        sun = math.degrees(math.asin(math.sin(lat) * math.sin(d) + math.cos(lat) * math.cos(d) * math.cos(h)))
        if sun > -0.833 or sun < -6:
            counts[r.ode][when.hour * 4 + when.minute // 15, sun > -0.833] += 1
    white = counts.pop("White", Counter())
    got = {r.ode: r for r in reports.daylight_disparity_test(spark, source).collect()}
    assert got.keys() == counts.keys()
    for ode, own in counts.items():
        over = under = 0.0
        for q in {q for q, _ in own}:
            n = own[q, True] + own[q, False] + white[q, True] + white[q, False]
            over += own[q, True] * white[q, False] / n
            under += own[q, False] * white[q, True] / n
        assert got[ode].light == sum(n for (_, light), n in own.items() if light)
        assert got[ode].dark == sum(n for (_, light), n in own.items() if not light)
        assert got[ode].daylight_ratio == (pytest.approx(over / under) if under else None)
