"""Landed batch files: usability, profiles, incremental loads, reloads and streams."""

import datetime as dt
import json

import duckdb
from pyspark.sql import functions as F

from searchlight.operators import incremental as inc
from searchlight.plans.ingest import RawStopStore, batch_reload, incremental_load
from searchlight.streaming import landing as L

T0 = dt.datetime(2026, 11, 2)
RAW_SCHEMA = "force_name string, month string, outcome string, location string"
LEDGER_SCHEMA = "month string, force string, endpoint string, timestamp timestamp"
BATCH_SCHEMA = "batch_id bigint, force_id string, month string, fetched_at timestamp, http_status int, payload string"


def batches(spark, rows):
    return spark.createDataFrame(rows, BATCH_SCHEMA)


def payload(records):
    return json.dumps(records)


def test_month_range_edges(spark):
    months = [r.month for r in inc.month_spine(spark, "2024-11", "2025-01-15").collect()]
    assert months == ["2024-11", "2024-12"]
    assert inc.month_spine(spark, "2025-01", "2025-01-15").count() == 0
    assert inc.month_spine(spark, "2025-03", "2025-01-15").count() == 0


def _store(spark, scratch, raw_rows=(), ledger_rows=()):
    raw = spark.createDataFrame(list(raw_rows), RAW_SCHEMA)
    ledger = spark.createDataFrame(list(ledger_rows), LEDGER_SCHEMA)
    return RawStopStore(spark, raw, ledger, f"{scratch}/store")


def test_incremental_load_once_with_new_and_recased_columns(spark, scratch):
    forces = spark.createDataFrame([("f",), ("g",), ("h",)], "id string")
    store = _store(spark, scratch, [("f", "2026-06", "Arrest", None)],
                   [("2026-06", "f", "stop_search", T0), ("2026-07", "h", "other_endpoint", T0)])
    df = batches(spark, [
        (1, "f", "2026-07", T0, 200, payload([{"Outcome": "A", "location": {"latitude": "1"}}])),
        (2, "f", "2026-07", T0 + dt.timedelta(hours=1), 200,
         payload([{"outcome": "B", "search_grounds": "x", "flag": True}, {"outcome": "C"}])),
        (3, "g", "2026-07", T0, 200, "[]"),
        (4, "h", "2026-07", T0, 200, payload([{"outcome": "D"}])),
    ])
    report = incremental_load(store, forces, df, start="2026-06", as_of="2026-08-10")
    rows = {(r.force, r.month): r for r in report.collect()}
    assert set(rows) == {("f", "2026-07"), ("h", "2026-07")}
    assert rows[("f", "2026-07")].rows == 2
    assert rows[("f", "2026-07")].columns == ["flag", "force_name", "outcome", "search_grounds"]
    table = store.read()
    got = sorted((r.force_name, r.month, r.outcome, r["search_grounds"], r["flag"]) for r in table.collect())
    assert got == [("f", "2026-06", "Arrest", None, None), ("f", "2026-07", "B", "x", "true"),
                   ("f", "2026-07", "C", None, None), ("h", "2026-07", "D", None, None)]
    # The empty batch stays pending; the second run loads nothing.
    assert incremental_load(store, forces, df, start="2026-06", as_of="2026-08-10").count() == 0
    pending = {(r.force, r.month) for r in inc.pending_work(forces, store.ledger(), "2026-06", "2026-08-10").collect()}
    assert ("g", "2026-07") in pending and ("f", "2026-07") not in pending


def test_rerun_after_lost_ledger_write_adds_no_duplicates(spark, scratch):
    forces = spark.createDataFrame([("f",)], "id string")
    store = _store(spark, scratch)
    df = batches(spark, [(1, "f", "2026-07", T0, 200, payload([{"outcome": "A"}, {"outcome": "A"}]))])
    incremental_load(store, forces, df, start="2026-07", as_of="2026-08-01")
    # Simulate a crash after the data write: the ledger write is lost.
    lost = RawStopStore(spark, store.base, store.base_ledger, store.path)
    lost.ledger_path = f"{store.path}/ledger-lost"
    report = incremental_load(lost, forces, df, start="2026-07", as_of="2026-08-01")
    assert report.count() == 1
    assert lost.read().count() == 2


def test_reload_replaces_only_reloaded_pairs(spark, scratch):
    store = _store(spark, scratch,
                   [("f", "2026-05", "old", None), ("f", "2026-05", "old", None), ("g", "2026-05", "keep", None),
                    ("h", "2026-05", "gone", None)],
                   [("2026-05", "f", "stop_search", T0), ("2026-05", "g", "stop_search", T0),
                    ("2026-05", "h", "stop_search", T0)])
    df = batches(spark, [
        (1, "f", "2026-05", T0, 200, payload([{"outcome": "new"}])),
        (2, "h", "2026-05", T0, 200, "[]"),
        (3, "g", "2026-05", T0, 502, "bad"),
    ])
    report = {(r.force_name, r.month): (r.rows_before, r.rows_after) for r in batch_reload(store, df).collect()}
    assert report == {("f", "2026-05"): (2, 1), ("h", "2026-05"): (1, 0)}
    after = sorted((r.force_name, r.outcome) for r in store.read().collect())
    assert after == [("f", "new"), ("g", "keep")]
    batch_reload(store, df)
    assert sorted((r.force_name, r.outcome) for r in store.read().collect()) == after


def test_stream_matches_batch_and_survives_restart(spark, scratch, sf_small):
    from searchlight.sources.tables import table_path
    # Land the stop batch files in two drops; stop and restart the stream between them.
    src = spark.read.parquet(table_path(sf_small, "stop_batches"))
    landing_dir = f"{scratch}/landing"
    first = src.where(F.col("batch_id") % 2 == 0)
    first.write.parquet(f"{landing_dir}/drop=1")
    forces = spark.read.parquet(table_path(sf_small, "forces"))
    raw = spark.read.parquet(table_path(sf_small, "stop_records"))
    ledger = spark.read.parquet(table_path(sf_small, "load_ledger"))
    store = RawStopStore(spark, raw, ledger, f"{scratch}/stream-store")
    stream = lambda: L.read_landing(spark, landing_dir, schema=BATCH_SCHEMA + ", drop int")
    L.incremental_stream(store, forces, stream(), f"{scratch}/ckpt")
    src.where(F.col("batch_id") % 2 == 1).write.parquet(f"{landing_dir}/drop=2")
    L.incremental_stream(store, forces, stream(), f"{scratch}/ckpt")
    L.incremental_stream(store, forces, stream(), f"{scratch}/ckpt")
    streamed = L.stream_loaded_rows(store).select("force_name", "month", "outcome", "datetime", "location")
    batch_store = RawStopStore(spark, raw, ledger, f"{scratch}/batch-store")
    incremental_load(batch_store, forces, src, "2024-01", "2026-11-15")
    loaded = batch_store.read().join(batch_store.delta().select("force_name", "month").distinct(),
                                     ["force_name", "month"], "left_semi") \
        .select("force_name", "month", "outcome", "datetime", "location")
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, loaded.collect()), key=repr)


def test_monthly_counts_stream_uses_newest_file(spark, scratch):
    landing_dir = f"{scratch}/landing"
    rec = lambda d: {"datetime": d}
    batches(spark, [(1, "f", "2026-07", T0, 200, payload([rec("2026-07-01T10:00:00+01:00"), rec(None)]))]) \
        .write.parquet(f"{landing_dir}/drop=1")
    landing = lambda: L.read_landing(spark, landing_dir, schema=BATCH_SCHEMA + ", drop int")
    L.monthly_counts_stream(landing(), f"{scratch}/counts", f"{scratch}/ckpt")
    batches(spark, [(2, "f", "2026-07", T0 + dt.timedelta(days=1), 200,
                     payload([rec("2026-07-01T10:00:00"), rec("2026-06-30T23:00:00+01:00"),
                              rec("2026-07-03T01:00:00")]))]).write.parquet(f"{landing_dir}/drop=2")
    L.monthly_counts_stream(landing(), f"{scratch}/counts", f"{scratch}/ckpt")
    got = {(r.force_id, r.stop_month): r.records
           for r in L.current_monthly_counts(spark.read.parquet(f"{scratch}/counts")).collect()}
    assert got == {("f", "2026-07"): 2, ("f", "2026-06"): 1}


def test_landed_records_match_duckdb_count(spark, sf_small):
    from searchlight.jobs.ingest import landed_batch_records
    from searchlight.sources.tables import table_path
    got = landed_batch_records(spark, sf_small).count()
    want = duckdb.connect().execute(f"""SELECT sum(json_array_length(payload)) FROM read_parquet('{table_path(sf_small, "stop_batches")}')
                          WHERE http_status = 200 AND json_valid(payload)
                            AND json_type(payload) = 'ARRAY'""").fetchone()[0]
    assert got == want


def test_stream_job_appends_what_the_load_reports(spark, sf_mid):
    from searchlight.jobs import ingest as ingest_jobs
    from searchlight.jobs import streams
    report = ingest_jobs.stop_incremental_load(spark, sf_mid)
    rows = streams.stop_incremental_stream(spark, sf_mid)
    per_pair = {(r.force_name, r.month): r["count"] for r in rows.groupBy("force_name", "month").count().collect()}
    assert per_pair == {(r.force, r.month): r.rows for r in report.collect()}
