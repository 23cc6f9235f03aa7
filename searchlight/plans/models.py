"""Statistical models over the stops: clusters, an arrest classifier and a volume forecast."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlight.operators import incremental as inc
from searchlight.operators.clustering import dbscan
from searchlight.operators.graph import connected_components, k_nearest
from searchlight.operators.spatial import area_index, point_areas
from searchlight.session import cut_lineage, fresh_dir
from searchlight.sources import landed


# --- hot areas ------------------------------------------------------------------

def hotspot_area_clusters(stg_lsoa: DataFrame, fact: DataFrame, k: int = 4, factor: float = 2.0) -> DataFrame:
    """Clusters of neighbouring hot areas.

    Areas with a centroid are hot when their eligible stops reach ``factor``
    times the mean over all such areas. Two areas are adjacent when either
    is among the other's ``k`` nearest (straight-line on longitude and
    latitude, ties by code); clusters are connected components of hot areas
    under adjacency, named by their smallest code.
    """
    areas = stg_lsoa.where(F.col("lat").isNotNull() & F.col("long").isNotNull()) \
        .select(F.col("lsoa_code").alias("id"), F.col("long").alias("x"), F.col("lat").alias("y")).distinct()
    stops = fact.groupBy(F.col("lsoa_code").alias("id")).agg(F.count(F.lit(1)).alias("stops"))
    counted = areas.join(stops, "id", "left").fillna(0, ["stops"])
    counted = cut_lineage(counted)
    mean = counted.agg(F.avg("stops")).first()[0] or 0.0
    hot = counted.where(F.col("stops") >= F.lit(factor * mean)).select("id", "stops")
    nn = k_nearest(areas, k)
    hot_ids = hot.select("id")
    edges = nn.join(hot_ids, "id", "left_semi").join(hot_ids.withColumnRenamed("id", "nbr"), "nbr", "left_semi") \
        .select(F.col("id").alias("src"), F.col("nbr").alias("dst"))
    comp = connected_components(hot_ids, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return hot.join(comp, "id").join(sizes, "component").select(
        F.col("id").alias("lsoa_code"), F.col("stops").cast("bigint"), F.col("component").alias("cluster"),
        "cluster_size")


# --- street point clusters --------------------------------------------------------

def street_point_clusters(stg: DataFrame, areas: DataFrame, eps: float = 0.01, min_stops: int = 200) -> DataFrame:
    """Density clusters of stop locations, and how many areas each spans.

    Distinct located points are weighted by their stop counts; DBSCAN with
    radius ``eps`` (degrees) and ``min_stops`` finds dense groups, which may
    cross area boundaries. One row per cluster: its points, stops, the
    distinct areas its points fall in, bounds and stop-weighted centre.
    """
    points = (stg.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
              .groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("w"))
              .withColumn("id", F.concat_ws(",", F.col("lon").cast("string"), F.col("lat").cast("string"))))
    labelled = dbscan(points.select("id", F.col("lon").alias("x"), F.col("lat").alias("y"), "w"), eps, min_stops)
    members = points.join(labelled, "id")
    index = area_index(areas, "lsoa_code", "lsoa_polygon")
    in_areas = point_areas(members, "lon", "lat", index).select(
        F.col("_lon").alias("lon"), F.col("_lat").alias("lat"), F.col("_code").alias("lsoa_code"))
    spans = members.select("cluster", "lon", "lat").join(in_areas, ["lon", "lat"]) \
        .groupBy("cluster").agg(F.countDistinct("lsoa_code").cast("bigint").alias("areas"))
    summary = members.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("points"),
        F.sum("w").cast("bigint").alias("stops"),
        F.sum(F.when(F.col("core"), 1).otherwise(0)).cast("bigint").alias("core_points"),
        F.min("lon").alias("min_lon"), F.min("lat").alias("min_lat"),
        F.max("lon").alias("max_lon"), F.max("lat").alias("max_lat"),
        (F.sum(F.col("lon") * F.col("w")) / F.sum("w")).alias("centre_lon"),
        (F.sum(F.col("lat") * F.col("w")) / F.sum("w")).alias("centre_lat"),
    )
    return summary.join(spans, "cluster", "left").fillna(0, ["areas"]).select(
        F.col("cluster").alias("cluster_id"), "points", "core_points", "stops", "areas",
        "min_lon", "min_lat", "max_lon", "max_lat", "centre_lon", "centre_lat")


# --- arrest classifier ------------------------------------------------------------

# Attributes a search's outcome depends on: what was searched for, the age
# band and the hour of day. Wider feature sets were measured to overfit the
# smaller samples without lifting held-out AUC.
CATEGORICAL_FEATURES = ["search_object", "age_range", "hour"]


def arrest_rows(stg_with_month: DataFrame) -> DataFrame:
    """Searches of people with a non-blank outcome, labelled 1.0 when the trimmed outcome is Arrest."""
    people = stg_with_month.where(F.col("involved_person") & F.col("outcome").isNotNull()
                                  & (F.trim("outcome") != ""))
    return people.select(
        "month",
        (F.trim("outcome") == "Arrest").cast("double").alias("label"),
        F.coalesce(F.col("search_object"), F.lit("<null>")).alias("search_object"),
        F.coalesce(F.col("age_range"), F.lit("<null>")).alias("age_range"),
        F.coalesce(F.hour("search_date").cast("string"), F.lit("<null>")).alias("hour"),
    )


def arrest_outcome_classifier(stg_with_month: DataFrame, train_until: str = "2025-12",
                              test_from: str = "2026-01", test_until: str = "2026-06") -> DataFrame:
    """Logistic regression on one-hot stop attributes; AUC on held-out months.

    Returns ``(train_rows, test_rows, base_rate, auc)``.
    """
    rows = arrest_rows(stg_with_month)
    train = rows.where(F.col("month") <= train_until).cache()
    test = rows.where((F.col("month") >= test_from) & (F.col("month") <= test_until)).cache()
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL_FEATURES],
                        outputCols=[f"{c}_v" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL_FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0,
                            maxIter=50)
    *encoders, fitted = Pipeline(stages=[*idx, ohe, vec, lr]).fit(train).stages
    # A fitted regression carries its training summary and with it the session, which can't be sent to tasks
    # once any write in it has been observed. A stored one is the same model without the summary.
    stored = fresh_dir(stg_with_month.sparkSession, "arrest-model")
    fitted.save(stored)
    scored = PipelineModel([*encoders, LogisticRegressionModel.load(stored)]).transform(test)
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    n_train = train.count()
    test_stats = test.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("b")).first()
    train.unpersist()
    test.unpersist()
    spark = stg_with_month.sparkSession
    # One summary row of the evaluation, built from the collected metrics.
    return spark.createDataFrame([(n_train, test_stats["n"], test_stats["b"], float(auc))],
                                 "train_rows bigint, test_rows bigint, base_rate double, auc double")


# --- volume forecast --------------------------------------------------------------

def monthly_stop_forecast(raw: DataFrame, forces: DataFrame, batches: DataFrame,
                          history_from: str = "2024-01", history_until: str = "2026-06",
                          forecast_from: str = "2026-07", forecast_until: str = "2026-10") -> DataFrame:
    """Per force and forecast month: the force's median monthly count over the history, times the season.

    The season of a calendar month is its median count over the median of all
    months, both over all forces together. Months without rows count as 0;
    medians resist a month loaded twice.
    The actual count is the record count of the pair's chosen landed file
    (0 if none). Returns ``(force_name, month, forecast, actual)``.
    """
    counts = raw.where((F.col("month") >= history_from) & (F.col("month") <= history_until)) \
        .groupBy(F.col("force_name").alias("force"), "month").agg(F.count(F.lit(1)).alias("n"))
    history = inc.work_grid(forces, history_from, inc.month_after(history_until)) \
        .join(counts, ["force", "month"], "left").fillna(0, ["n"])
    level = history.groupBy("force").agg(F.median("n").alias("level"))
    season = cut_lineage(history.groupBy("month").agg(F.sum("n").alias("n")))
    usual = season.agg(F.median("n")).first()[0] or 1.0
    season = season.groupBy(F.substring("month", 6, 2).alias("of_year")).agg((F.median("n") / usual).alias("season"))
    months = inc.work_grid(forces, forecast_from, inc.month_after(forecast_until)) \
        .withColumn("of_year", F.substring("month", 6, 2)).join(F.broadcast(season), "of_year", "left")
    chosen = landed.chosen_files(batches).select(F.col("force_id").alias("force"), "month",
                                                 F.col("records").alias("actual"))
    return months.join(level, "force", "left").join(chosen, ["force", "month"], "left").select(
        F.col("force").alias("force_name"), "month",
        F.coalesce(F.col("level") * F.coalesce("season", F.lit(1.0)), F.lit(0.0)).cast("double").alias("forecast"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
    )
