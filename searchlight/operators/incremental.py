"""Incremental loading by (force, month) with a load ledger.

The ledger records every (month, force, endpoint) already loaded. Work is
the grid of every force and month of the load range, minus the ledger;
loaded batches are written into the raw stop table partitioned by
``force_name`` and ``month`` with dynamic partition overwrite, so a rerun
after a crash between the data write and the ledger write replaces the
same partitions instead of duplicating rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlight.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small

LEDGER_COLUMNS = ["month", "force", "endpoint", "timestamp"]


def month_range(start: str, as_of: str | dt.date) -> Column:
    """Array of ``yyyy-MM`` months from ``start`` to the last full month before ``as_of``.

    Empty when ``start`` is later than that month (``sequence`` itself would
    fail on reversed bounds).
    """
    first = F.to_date(F.lit(f"{start}-01"))
    last = F.add_months(F.trunc(F.to_date(F.lit(str(as_of))), "MM"), -1)
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    return F.when(first <= last, F.transform(months, lambda d: F.date_format(d, "yyyy-MM"))) \
        .otherwise(F.array().cast("array<string>"))


def shift_month(month: str, delta: int) -> str:
    """``yyyy-MM`` moved by ``delta`` months."""
    y, m = (int(p) for p in month.split("-"))
    i = y * 12 + (m - 1) + delta
    return f"{i // 12:04d}-{i % 12 + 1:02d}"


def month_after(month: str) -> str:
    """First day of the month after ``month``: the as-of date whose last full month is ``month``."""
    return f"{shift_month(month, 1)}-01"


def month_spine(spark: SparkSession, start: str, as_of: str | dt.date) -> DataFrame:
    """The months of the load range as rows of ``month``."""
    return spark.range(1).select(F.explode(month_range(start, as_of)).alias("month"))


def work_grid(forces: DataFrame, start: str, as_of: str | dt.date, force_col: str = "id") -> DataFrame:
    """Every force paired with every month of the range: ``(force, month)``.

    Built by exploding the month array on each force row, so no cross join
    is planned.
    """
    return forces.select(F.col(force_col).alias("force"), F.explode(month_range(start, as_of)).alias("month"))


def loaded_pairs(ledger: DataFrame, endpoint: str) -> DataFrame:
    """Distinct ``(force, month)`` the ledger records for ``endpoint``."""
    return ledger.where(F.col("endpoint") == endpoint).select("force", "month").distinct()


def pending_work(forces: DataFrame, ledger: DataFrame, start: str, as_of: str | dt.date,
                 endpoint: str = "stop_search", broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Force-month pairs of the range not yet recorded as loaded for ``endpoint``."""
    done, _ = broadcast_if_small(loaded_pairs(ledger, endpoint), broadcast_rows)
    return work_grid(forces, start, as_of).join(done, ["force", "month"], "left_anti")


def ledger_rows(pairs: DataFrame, endpoint: str) -> DataFrame:
    """Ledger rows for loaded pairs, stamped with the load time."""
    return pairs.select(
        "month", "force", F.lit(endpoint).alias("endpoint"),
        F.localtimestamp().alias("timestamp"),
    )


def ledger_audit(raw: DataFrame, ledger: DataFrame, endpoint: str = "stop_search") -> DataFrame:
    """Pairs where raw data and ledger disagree.

    ``missing_ledger``: rows but no ledger row; ``missing_data``: a ledger row
    but no rows; ``repeated_ledger``: more than one ledger row. Both sides are
    counted per pair before the outer join, so only pair counts shuffle.
    """
    data = raw.groupBy(F.col("force_name").alias("force"), "month").agg(F.count(F.lit(1)).alias("raw_rows"))
    led = ledger.where(F.col("endpoint") == endpoint).groupBy("force", "month") \
        .agg(F.count(F.lit(1)).alias("ledger_rows"))
    both = data.join(led, ["force", "month"], "full").fillna(0, ["raw_rows", "ledger_rows"])
    issue = (
        F.when((F.col("raw_rows") > 0) & (F.col("ledger_rows") == 0), "missing_ledger")
        .when((F.col("ledger_rows") > 0) & (F.col("raw_rows") == 0), "missing_data")
        .when(F.col("ledger_rows") > 1, "repeated_ledger")
    )
    return both.select("force", "month", F.col("raw_rows").cast("bigint"), F.col("ledger_rows").cast("bigint"),
                       issue.alias("issue")).where(F.col("issue").isNotNull())


# SQL stating the expected result (DuckDB dialect, raw tables as views) for the default load
# window (2024-01 to 2026-10, endpoint stop_search).
PENDING_WORK_SQL = """
WITH months AS (
    SELECT strftime(m, '%Y-%m') AS month
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-11-01', INTERVAL 1 MONTH) t(m)
)
SELECT f.id AS force, months.month
FROM forces f, months
WHERE NOT EXISTS (
    SELECT 1 FROM load_ledger l
    WHERE l.endpoint = 'stop_search' AND l.force = f.id AND l.month = months.month
)
"""

LEDGER_AUDIT_SQL = """
WITH data AS (
    SELECT force_name AS force, month, count(*) AS raw_rows FROM stop_records GROUP BY ALL
), led AS (
    SELECT force, month, count(*) AS ledger_rows FROM load_ledger WHERE endpoint = 'stop_search' GROUP BY ALL
), both_sides AS (
    SELECT coalesce(d.force, l.force) AS force, coalesce(d.month, l.month) AS month,
           coalesce(raw_rows, 0) AS raw_rows, coalesce(ledger_rows, 0) AS ledger_rows
    FROM data d FULL OUTER JOIN led l ON d.force = l.force AND d.month = l.month
)
SELECT force, month, raw_rows, ledger_rows,
       CASE WHEN raw_rows > 0 AND ledger_rows = 0 THEN 'missing_ledger'
            WHEN ledger_rows > 0 AND raw_rows = 0 THEN 'missing_data'
            WHEN ledger_rows > 1 THEN 'repeated_ledger' END AS issue
FROM both_sides
WHERE (raw_rows > 0 AND ledger_rows = 0) OR (ledger_rows > 0 AND raw_rows = 0) OR ledger_rows > 1
"""
