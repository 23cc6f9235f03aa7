"""Accuracy of the approximate reports and the models against exact or held-out figures."""

import math
import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from searchlight.jobs import models, reports
from searchlight.jobs.star import StarInputs
from searchlight.plans import models as model_plans


def test_distinct_street_estimates_within_five_percent(spark, sf_mid):
    est = {r.force_name: r.distinct_streets
           for r in reports.approx_distinct_street_points_by_force(spark, sf_mid).collect()}
    stg = StarInputs(spark, sf_mid).stg_stop_search()
    exact = {r.force_name: r.n for r in stg.where(F.col("street_id").isNotNull()).groupBy("force_name")
             .agg(F.countDistinct("street_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_area_quantiles_within_rank_bounds(spark, sf_small):
    s = StarInputs(spark, sf_small)
    got = {r.force_name: r for r in reports.approx_area_stop_quantiles(spark, sf_small).collect()}
    per = (s.fact_stop_search().join(s.dimensions()["forces_dim"], "force_id")
           .groupBy("force_name", "lsoa_code").count().collect())
    values = {}
    for r in per:
        values.setdefault(r.force_name, []).append(r["count"])
    assert got.keys() == values.keys()
    for force, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[force].areas == n
        for p, est in ((0.5, got[force].p50), (0.9, got[force].p90), (0.99, got[force].p99)):
            lo = min(max(math.ceil((p - 0.01) * n), 1), n)
            hi = min(max(math.ceil((p + 0.01) * n), 1), n)
            assert est in vals[lo - 1:hi], (force, p, est, vals)


def test_arrest_classifier_beats_chance_on_held_out_months(spark, sf_mid):
    r = models.arrest_outcome_classifier(spark, sf_mid).first()
    assert r.train_rows > 0 and r.test_rows > 0
    assert 0 < r.base_rate < 1
    assert r.auc >= 0.58


def test_arrest_classifier_runs_after_an_observed_write(spark):
    written = Observation()
    spark.range(3).observe(written, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    assert written.get == {"rows": 3}
    # Made-up stops: searches for drugs end in arrest, searches for tools don't.
    stops = spark.range(80).select(
        F.when(F.col("id") < 60, "2025-06").otherwise("2026-02").alias("month"), F.lit(True).alias("involved_person"),
        F.when(F.col("id") % 2 == 0, "Arrest").otherwise("Caution").alias("outcome"),
        F.when(F.col("id") % 2 == 0, "drugs").otherwise("tools").alias("search_object"),
        F.lit("18-24").alias("age_range"), F.lit("2025-06-01 10:00:00").cast("timestamp_ntz").alias("search_date"))
    assert model_plans.arrest_outcome_classifier(stops).collect() == [(60, 20, 0.5, 1.0)]


def test_forecast_error_on_landed_months(spark, data_root):
    f = models.monthly_stop_forecast(spark, os.path.join(data_root, "sf0.1"))
    assert f.where("forecast < 0").count() == 0
    big = f.where("actual >= 100").select((F.abs(F.col("forecast") - F.col("actual")) / F.col("actual")).alias("e"))
    assert big.count() > 0
    assert big.agg(F.avg("e")).first()[0] <= 0.25


def test_deprivation_trend_adds_up_to_decile_totals(spark, sf_small):
    trend = reports.deprivation_stop_trend(spark, sf_small)
    by_decile = {r.imd_decile: r.stops for r in trend.groupBy("imd_decile").agg(F.sum("stops").alias("stops")).collect()}
    s = StarInputs(spark, sf_small)
    dated = s.fact_stop_search().where(F.col("search_date").isNotNull())
    imd = s.fact_imd().select(F.col("lsoa21cd").alias("lsoa_code"), "imd_decile")
    want = {r.imd_decile: r["count"] for r in dated.join(imd, "lsoa_code").groupBy("imd_decile").count().collect()}
    assert by_decile == want
