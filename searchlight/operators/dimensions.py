"""Dimensions with ranked surrogate keys, and the lookups that use them.

A dimension is the distinct labels of one column numbered 1..n by code-point
order. The distinct step runs with partial aggregation on every partition,
so the only rows that meet in one task are the distinct labels themselves,
never the stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlight.session import DEFAULT_BROADCAST_ROWS, broadcast_all_if_small


def ranked_labels(
    df: DataFrame,
    label: str,
    key: str,
    descending: bool = False,
    keep_null: bool = False,
    keep: Column | None = None,
) -> DataFrame:
    """Distinct values of ``label`` numbered 1..n into ``key``.

    Ascending by default (NULL last when ``keep_null``), descending when
    asked. ``keep`` is an optional row filter applied before the distinct.
    """
    src = df.select(label)
    if keep is not None:
        src = df.where(keep).select(label)
    if not keep_null:
        src = src.where(F.col(label).isNotNull())
    order = F.col(label).desc_nulls_last() if descending else F.col(label).asc_nulls_last()
    # The window has no partition: it runs over the distinct labels only.
    return src.distinct().withColumn(key, F.row_number().over(Window.orderBy(order)).cast("bigint"))


def tagged_labels(specs: dict[str, tuple[str, bool, bool, Column | None]],
                  extra: dict[str, str] | None = None) -> list[Column]:
    """One ``struct(dim, label, *extra)`` per dimension, NULL where the row gives that dimension no label.

    ``extra`` names further struct fields (left NULL here) so other tagged
    values can share the same array and aggregation.
    """
    tagged = []
    for dim, (col, _desc, keep_null, keep) in specs.items():
        val = F.col(col).cast("string")
        cond = F.lit(True) if keep_null else val.isNotNull()
        if keep is not None:
            cond = cond & F.coalesce(keep, F.lit(False))
        fields = [F.lit(None).cast(t).alias(n) for n, t in (extra or {}).items()]
        tagged.append(F.when(cond, F.struct(F.lit(dim).alias("dim"), val.alias("label"), *fields)))
    return tagged


def rank_labels(labels: DataFrame, specs: dict[str, tuple[str, bool, bool, Column | None]]) -> DataFrame:
    """Number distinct ``(dim, label)`` rows 1..n per dimension into ``id``."""
    order_asc = Window.partitionBy("dim").orderBy(F.col("label").asc_nulls_last())
    order_desc = Window.partitionBy("dim").orderBy(F.col("label").desc_nulls_last())
    desc_dims = [d for d, (_c, desc, _k, _f) in specs.items() if desc]
    rank = F.when(F.col("dim").isin(desc_dims), F.row_number().over(order_desc)) \
        .otherwise(F.row_number().over(order_asc)) if desc_dims else F.row_number().over(order_asc)
    return labels.withColumn("id", rank.cast("bigint"))


def all_ranked_labels(df: DataFrame, specs: dict[str, tuple[str, bool, bool, Column | None]]) -> DataFrame:
    """Several dimensions from one scan: ``(dim, label, id)`` rows.

    ``specs`` maps a dimension name to ``(column, descending, keep_null,
    keep)``. The labels of all dimensions are tagged and deduplicated in one
    aggregation, then numbered per dimension.
    """
    tagged = tagged_labels(specs)
    exploded = df.select(F.explode(F.filter(F.array(*tagged), lambda s: s.isNotNull())).alias("t"))
    labels = exploded.select("t.dim", "t.label").distinct()
    return rank_labels(labels, specs)


def lookup_keys(
    fact: DataFrame,
    lookups: list[tuple[DataFrame, str, str, str]],
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add surrogate keys by exact label equality: ``(dim, dim_label, fact_label, key)``.

    Left joins: a NULL or unlisted label gives a NULL key and keeps the row.
    Each dimension is broadcast after its size is checked (all sizes in one
    job); the fact is never shuffled for a small dimension.
    """
    sides = [dim.select(F.col(dim_label).alias(f"_lbl{i}"), F.col(key).alias(f"_key{i}"))
             for i, (dim, dim_label, _fact_label, key) in enumerate(lookups)]
    sides = broadcast_all_if_small(sides, broadcast_rows)
    out = fact
    for i, ((_dim, _dim_label, fact_label, key), side) in enumerate(zip(lookups, sides)):
        out = out.join(side, out[fact_label] == side[f"_lbl{i}"], "left").drop(f"_lbl{i}") \
            .withColumnRenamed(f"_key{i}", key)
    return out
