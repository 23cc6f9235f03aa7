"""Repair of repeated loads and of the ledger, on made-up rows."""

from pyspark.sql import functions as F

from searchlight.jobs import ingest, reports
from searchlight.plans import repair

RAW = "force_name string, month string, outcome string"
LEDGER = "month string, force string, endpoint string, timestamp timestamp_ntz"


def test_repeated_loads_and_ledger_are_repaired_once(spark, scratch):
    raw = spark.createDataFrame(
        # Loaded twice; "b" was there twice in the batch, and one more "a" was added alone.
        [("north", "2024-01", "a")] * 3 + [("north", "2024-01", "b")] * 4 + [("north", "2024-01", None)] * 2
        # Loaded once, with a repeat of its own.
        + [("south", "2024-01", "a")] * 2 + [("south", "2024-01", "b")]
        # No ledger row yet; the force is unknown.
        + [(None, "2024-02", "a")] * 2, RAW)
    ledger = spark.sql("""SELECT month, force, endpoint, CAST(t AS timestamp_ntz) AS timestamp FROM VALUES
        ('2024-01', 'north', 'stop_search', '2024-03-01'), ('2024-01', 'north', 'stop_search', '2024-03-02'),
        ('2024-01', 'south', 'stop_search', '2024-03-01'), ('2024-05', 'south', 'stop_search', '2024-06-01'),
        ('2024-05', 'south', 'crimes', '2024-06-01') AS v(month, force, endpoint, t)""")
    changed = repair.repair_load_state(raw, ledger, "stop_search", f"{scratch}/first")
    assert {tuple(row) for row in changed.collect()} == {
        ("north", "2024-01", 9, 5, 2, 1), ("south", "2024-05", 0, 0, 1, 0), (None, "2024-02", 2, 1, 0, 1)}

    repaired = spark.read.parquet(f"{scratch}/first/stop_records.parquet")
    assert sorted(map(str, (tuple(row) for row in repaired.collect()))) == sorted(map(str, [
        ("north", "2024-01", "a"), ("north", "2024-01", "a"), ("north", "2024-01", "b"), ("north", "2024-01", "b"),
        ("north", "2024-01", None), ("south", "2024-01", "a"), ("south", "2024-01", "a"), ("south", "2024-01", "b"),
        (None, "2024-02", "a")]))
    entries = spark.read.parquet(f"{scratch}/first/load_ledger.parquet")
    assert entries.where("endpoint = 'crimes'").count() == 1
    assert str(entries.where("force = 'north'").first()["timestamp"]) == "2024-03-02 00:00:00"
    assert repair.repair_load_state(repaired, entries, "stop_search", f"{scratch}/second").isEmpty()


def test_many_copies_are_written_in_steps(spark, monkeypatch):
    monkeypatch.setattr(repair, "COPIES_AT_ONCE", 3)
    rows = [("north", "2024-01", "a")] * 14 + [("north", "2024-01", "b")] * 2
    kept = repair.without_repeated_loads(spark.createDataFrame(rows, RAW)).groupBy("outcome").count()
    assert {tuple(row) for row in kept.collect()} == {("a", 7), ("b", 1)}


def test_shrunk_batches_are_the_double_loaded_ones(spark, sf_small):
    shrunk = ingest.load_state_repair(spark, sf_small).where("rows_after < rows_before").select("force", "month")
    doubled = reports.double_loaded_batches(spark, sf_small).select(F.col("force_name").alias("force"), "month")
    assert sorted(map(tuple, shrunk.collect())) == sorted(map(tuple, doubled.collect())) != []
