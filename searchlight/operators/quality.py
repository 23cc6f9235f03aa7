"""Declared data tests over the marts.

Four kinds, each returning its violations (no rows means a pass):

* ``not_null``: rows where the column is NULL;
* ``unique``: non-NULL values occurring in more than one row;
* ``unique_composite``: the same over ``lsoa_code || '-' || sde_id``, a
  NULL part exempting the row;
* ``relationships``: non-NULL child values absent from the parent column.

Every test is an aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DataTest:
    model: str
    test: str
    column: str
    parent: str | None = None
    field: str | None = None


def _rel(model, column, parent, field=None):
    return DataTest(model, "relationships", column, parent, field or column)


# The 29 tests declared on the marts, in declaration order.
DECLARED_TESTS: list[DataTest] = [
    _rel("fact_stop_search", "ode_id", "ode_dim"),
    _rel("fact_stop_search", "sde_id", "sde_dim_ss"),
    _rel("fact_stop_search", "force_id", "forces_dim"),
    _rel("fact_stop_search", "leg_id", "legislation_dim"),
    _rel("fact_stop_search", "outcome_id", "outcome_dim"),
    _rel("fact_stop_search", "obj_id", "search_object_dim"),
    _rel("fact_stop_search", "lsoa_code", "fact_lsoa"),
    DataTest("fact_demographics", "unique_composite", "lsoa_code-sde_id"),
    _rel("fact_demographics", "lsoa_code", "fact_lsoa"),
    _rel("fact_demographics", "sde_id", "sde_dim_demo"),
    DataTest("fact_imd", "unique", "lsoa21cd"),
    DataTest("fact_imd", "not_null", "lsoa21cd"),
    _rel("fact_imd", "lsoa21cd", "fact_lsoa", "lsoa_code"),
    DataTest("fact_lsoa", "unique", "lsoa_code"),
    DataTest("fact_lsoa", "not_null", "lsoa_code"),
    DataTest("ode_dim", "unique", "ode"),
    DataTest("ode_dim", "not_null", "ode"),
    DataTest("sde_dim_ss", "unique", "sde"),
    DataTest("sde_dim_ss", "not_null", "sde"),
    DataTest("sde_dim_demo", "unique", "sde"),
    DataTest("sde_dim_demo", "not_null", "sde"),
    DataTest("forces_dim", "unique", "force_name"),
    DataTest("forces_dim", "not_null", "force_name"),
    DataTest("legislation_dim", "unique", "legislation"),
    DataTest("legislation_dim", "not_null", "legislation"),
    DataTest("outcome_dim", "unique", "outcome"),
    DataTest("outcome_dim", "not_null", "outcome"),
    DataTest("search_object_dim", "unique", "search_object"),
    DataTest("search_object_dim", "not_null", "search_object"),
]


def composite_key(df: DataFrame) -> Column:
    """``lsoa_code || '-' || sde_id``; NULL when either part is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(F.col("lsoa_code"), F.lit("-"), F.col("sde_id").cast("string"))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def repeated_values(df: DataFrame, value: Column) -> DataFrame:
    """Non-NULL values of ``value`` in more than one row: ``(value, occurrences)``."""
    return (
        df.select(value.cast("string").alias("value")).where(F.col("value").isNotNull())
        .groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def orphan_values(child: DataFrame, tests: list[DataTest], marts: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL child values absent from their parent: ``(column, value, child_rows)``.

    One pass over the child counts the values of every tested column; only
    these counts meet the parents' keys.
    """
    values = F.array(*[F.struct(F.lit(t.column).alias("column"), F.col(t.column).cast("string").alias("value")) for t in tests])
    counts = child.select(F.explode(values).alias("v")).select("v.*").where(F.col("value").isNotNull()) \
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("child_rows"))
    keys = [marts[t.parent].select(F.lit(t.column).alias("column"), F.col(t.field).cast("string").alias("value"))
            for t in tests]
    return counts.join(reduce(DataFrame.unionByName, keys), ["column", "value"], "left_anti")


def failures(test: DataTest, marts: dict[str, DataFrame]) -> DataFrame:
    """One row ``(model, test, column, failures)`` for a non-relationship test."""
    df = marts[test.model]
    if test.test == "not_null":
        n = null_rows(df, test.column).agg(F.count(F.lit(1)).alias("failures"))
    elif test.test == "unique":
        n = repeated_values(df, F.col(test.column)).agg(F.count(F.lit(1)).alias("failures"))
    elif test.test == "unique_composite":
        n = repeated_values(df, composite_key(df)).agg(F.count(F.lit(1)).alias("failures"))
    else:
        raise ValueError(test.test)
    return n.select(F.lit(test.model).alias("model"), F.lit(test.test).alias("test"),
                    F.lit(test.column).alias("column"), F.col("failures").cast("bigint"))


def tested_values(mart: DataFrame, name: str, tests: list[DataTest]) -> DataFrame | None:
    """``(test, value, rows, parent)``: what one mart gives to each numbered test, as tested rows or as parent keys."""
    tagged = []
    for n, t in enumerate(tests):
        if t.model == name:
            value = composite_key(mart) if t.test == "unique_composite" else F.col(t.column).cast("string")
            tagged.append(F.struct(F.lit(n).alias("test"), value.alias("value"), F.lit(1).cast("long").alias("rows"),
                                   F.lit(False).alias("parent")))
        if t.parent == name:
            tagged.append(F.struct(F.lit(n).alias("test"), F.col(t.field).cast("string").alias("value"),
                                   F.lit(0).cast("long").alias("rows"), F.lit(True).alias("parent")))
    return mart.select(F.inline(F.array(*tagged))) if tagged else None


def run_suite(marts: dict[str, DataFrame], tests: list[DataTest] = DECLARED_TESTS) -> DataFrame:
    """Failure count of every test: ``(model, test, column, failures)``; 0 is a pass.

    Every mart is read once. One aggregation counts the rows of each value in
    each test, and tells whether the parent has the value; all four kinds of
    test follow from these counts without a join.
    """
    parts = [tested_values(marts[name], name, tests) for name in dict.fromkeys(n for t in tests for n in (t.model, t.parent) if n)]
    counts = reduce(DataFrame.unionByName, parts).groupBy("test", "value").agg(
        F.sum("rows").alias("rows"), F.max("parent").alias("parent"))
    number = lambda kind: [n for n, t in enumerate(tests) if t.test.startswith(kind)]
    known = F.col("value").isNotNull()
    failed = F.when(F.col("test").isin(number("not_null")), F.when(~known, F.col("rows"))) \
        .when(F.col("test").isin(number("unique")), (known & (F.col("rows") > 1)).cast("long")) \
        .otherwise(F.when(known & ~F.col("parent"), F.col("rows")))
    names = F.array(*[F.struct(F.lit(t.model).alias("model"), F.lit(t.test).alias("test"), F.lit(t.column).alias("column"))
                      for t in tests])
    # A row for each test, also when its marts are empty.
    every = counts.sparkSession.range(len(tests)).select(F.col("id").cast("int").alias("test"), F.lit(0).cast("long").alias("failures"))
    return counts.select("test", F.coalesce(failed, F.lit(0)).alias("failures")).unionByName(every) \
        .groupBy("test").agg(F.sum("failures").alias("failures")) \
        .select(F.get(names, F.col("test")).alias("t"), "failures").select("t.*", "failures")
