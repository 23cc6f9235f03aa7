"""Staging casts, JSON paths and ranked dimensions on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from searchlight.operators.dimensions import ranked_labels
from searchlight.plans import marts


@pytest.mark.parametrize("n,last_bucket", [(18, "Asian"), (20, None)])
def test_sde_buckets_shift_with_label_count(spark, n, last_bucket):
    labels = spark.createDataFrame([(f"L{i:02d}",) for i in range(n)], "sde string")
    dim = marts.dimension(labels, "sde_dim_ss").orderBy("sde_id").collect()
    assert [r.sde_id for r in dim] == list(range(1, n + 1))
    assert dim[-1].broad_sde == last_bucket
    assert dim[0].sde == f"L{n - 1:02d}"


def test_ranked_labels_keeps_null_only_when_asked(spark):
    df = spark.createDataFrame([("x",), (None,), ("x",)], "v string")
    assert ranked_labels(df, "v", "k").count() == 1
    with_null = ranked_labels(df, "v", "k", keep_null=True).orderBy("k").collect()
    assert [tuple(r) for r in with_null] == [("x", 1), (None, 2)]


def test_all_ranked_labels_matches_single_dimensions(spark):
    from searchlight.operators.dimensions import all_ranked_labels
    df = spark.createDataFrame([("b", "x"), ("a", None), ("c", "y"), ("a", "x")], "p string, q string")
    specs = {"P": ("p", False, False, None), "Q": ("q", True, True, None)}
    got = {(r.dim, r.label): r.id for r in all_ranked_labels(df, specs).collect()}
    assert got == {("P", "a"): 1, ("P", "b"): 2, ("P", "c"): 3, ("Q", "y"): 1, ("Q", "x"): 2, ("Q", None): 3}
