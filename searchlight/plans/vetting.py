"""Vetting of landed stop batches before they are loaded.

The staging view casts strictly, so one record with a broken date or position
stops every build after its load. Records are therefore tried beforehand: those
that can't be staged are listed with the reason, and so are the labels that the
stored stops don't have yet, since a new label shifts the ids of its dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlight.session import broadcast_if_small

OBJECT = "map<string,string>"
TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-](0\d|1[0-8]):[0-5]\d)?\z"
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
FLAGS = ["involved_person", "outcome_linked_to_object_of_search", "removal_of_more_than_outer_clothing"]
LABELS = ["outcome", "legislation", "self_defined_ethnicity", "officer_defined_ethnicity", "object_of_search"]


def json_object(text: Column) -> Column:
    return F.from_json(text, OBJECT)


def not_an_object(text: Column) -> Column:
    """Whether ``text`` holds something other than a JSON object. Blank text holds nothing."""
    return (F.trim(text) != "") & json_object(text).isNull()


def fault(record: Column) -> Column:
    """Why a record (a map of its keys to their JSON text) can't be staged; NULL if it can."""
    location = json_object(record["location"])
    street = json_object(location["street"])
    faults = [("not a JSON object", record.isNull()),
              ("datetime", ~record["datetime"].rlike(TIME) | (record["datetime"].isNotNull()
                                                             & record["datetime"].try_cast("timestamp_ntz").isNull()))]
    faults += [(flag, ~F.lower(record[flag]).isin("true", "false")) for flag in FLAGS]
    faults += [("location", not_an_object(record["location"]) | not_an_object(location["street"]))]
    faults += [(name, ~F.trim(location[name]).rlike(NUMBER)) for name in ("latitude", "longitude")]
    faults += [("street id", street["id"].isNotNull() & street["id"].try_cast("bigint").isNull())]
    return F.coalesce(*[F.when(found, reason) for reason, found in faults])


def vetted_records(batches: DataFrame, chosen: DataFrame) -> DataFrame:
    """Every record of the ``chosen`` files: ``(batch_id, record_no, record, fault)``, numbered from 0."""
    ids, _ = broadcast_if_small(chosen.select("batch_id"))
    # Elements are taken as text first: one that is no object would otherwise hide its whole file.
    records = batches.join(ids, "batch_id", "left_semi").select(
        "batch_id", F.posexplode(F.from_json("payload", "array<string>")).alias("record_no", "text"))
    return records.select("batch_id", "record_no", json_object(F.col("text")).alias("record")) \
        .withColumn("fault", fault(F.col("record")))


def labels(rows: DataFrame, value, *keys: str) -> DataFrame:
    """Distinct ``(*keys, column, label)`` of the columns that dimensions number. ``value`` gives a column's text."""
    pairs = F.array(*[F.struct(F.lit(name).alias("column"), value(name).alias("label")) for name in LABELS])
    blank = (F.col("column") == "outcome") & (F.trim("label") == "")
    return rows.select(*keys, F.inline(pairs)).where(F.col("label").isNotNull() & ~blank).distinct()


def new_labels(vetted: DataFrame, stops: DataFrame) -> DataFrame:
    """``(batch_id, column, label)``: labels of records without fault that ``stops`` lacks in the same column."""
    landed = labels(vetted.where("fault IS NULL"), lambda name: F.col("record")[name], "batch_id")
    return landed.join(labels(stops, F.col), ["column", "label"], "left_anti").select("batch_id", "column", "label")


def vetting_report(chosen: DataFrame, bad: DataFrame, new: DataFrame) -> DataFrame:
    """One row per chosen file: its records, those at fault, and its new labels."""
    count = lambda rows, name: rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias(name))
    return chosen.join(count(bad, "bad_records"), "batch_id", "left").join(count(new, "new_labels"), "batch_id", "left").select(
        F.col("force_id").alias("force"), "month", F.col("records").cast("bigint").alias("records"),
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("bad_records", "new_labels")])
