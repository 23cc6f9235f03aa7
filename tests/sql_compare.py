"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["forces", "stop_records", "stop_batches", "load_ledger", "boundary_pages", "population_sheet",
          "deprivation_sheet", "area_code_lookup"]


def duck(sql: str, source_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t)}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "isoformat"):
        return (1, str(v).replace("T", " "))
    return (1, v)


def rows_of_pandas(pdf, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False):
        out.append(tuple(_norm(None if pd.isna(x) else x) for x in rec))
    return sorted(out, key=repr)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def assert_same(df, sql, source_dir):
    expected = duck(sql, source_dir)
    cols = list(df.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in expected.columns], (cols, list(expected.columns))
    expected.columns = cols
    got = rows_of_spark(df, cols)
    want = rows_of_pandas(expected, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
