"""Landed pages of the small-area boundary feature service.

A page is a JSON body with a ``features`` array of ``{attributes, geometry}``
objects. Pages are fetched by feature offset; a refetch of an offset replaces
the earlier page, and failed fetches (an ``error`` body, HTTP 429/503, a
truncated body) are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlight.functions import geometry as G
from searchlight.functions.names import attribute_name
from searchlight.session import broadcast_if_small, cut_lineage

FEATURES_TYPE = (
    "struct<features: array<struct<"
    "attributes: map<string,variant>, "
    "geometry: struct<rings: array<array<array<double>>>, x: double, y: double>>>>"
)

_INT_TEXT = r"^-?[0-9]+$"
_NUM_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"


def accepted_pages(pages: DataFrame) -> DataFrame:
    """The page that counts for each offset: HTTP 200 with a ``features`` array, latest fetch.

    Of several good fetches at the same time one counts; a fetch without time
    counts if there is no other. Returns ``(page_offset, fetched_at, features)``.
    Each body is parsed once and stored; choosing a page moves only its keys.
    """
    parsed = cut_lineage(pages.where(F.col("http_status") == 200).select(
        "page_offset", "fetched_at", F.monotonically_increasing_id().alias("_page"), F.xxhash64("body").alias("_hash"),
        F.from_json("body", FEATURES_TYPE)["features"].alias("features")).where(F.col("features").isNotNull()))
    latest = F.max_by("_page", F.struct("fetched_at", "_hash", "_page"))
    chosen, _ = broadcast_if_small(parsed.groupBy("page_offset").agg(latest.alias("_page")).select("_page"))
    return parsed.join(chosen, "_page", "left_semi").select("page_offset", "fetched_at", "features")


def page_extents(pages: DataFrame) -> DataFrame:
    """Feature range ``[start, end)`` of each accepted page, its fetch time and a hash of its body.

    Pages are counted where they are read; only counts are shuffled to choose
    the latest fetch, never page bodies.
    """
    parsed = pages.select(
        "page_offset", "fetched_at", F.xxhash64("body").alias("body_hash"),
        F.when(F.col("http_status") == 200,
               F.size(F.from_json("body", "struct<features: array<string>>")["features"])).alias("features"),
    ).where(F.col("features") >= 0)
    latest = Window.partitionBy("page_offset").orderBy(F.col("fetched_at").desc(), "body_hash")
    return (
        parsed.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1")
        .select(F.col("page_offset").alias("start"), (F.col("page_offset") + F.col("features")).alias("end"),
                "fetched_at", "body_hash")
    )


def coverage_gaps(pages: DataFrame) -> DataFrame:
    """Maximal feature-offset ranges no accepted page covers, from 0 to the highest covered end.

    ``(gap_start, gap_end, missing)``, ``gap_end`` exclusive. A short page
    leaves no gap when the next page starts where it ends. The ordering
    window runs over one row per page (offset and end only), which stays
    small next to the features themselves.
    """
    ext = page_extents(pages).where(F.col("end") > F.col("start"))
    before = Window.orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.coalesce(F.max("end").over(before), F.lit(0))
    return (
        ext.withColumn("gap_start", covered_to)
        .where(F.col("start") > F.col("gap_start"))
        .select(F.col("gap_start").cast("bigint"), F.col("start").cast("bigint").alias("gap_end"))
        .withColumn("missing", F.col("gap_end") - F.col("gap_start"))
    )


def features(pages: DataFrame) -> DataFrame:
    """One row per feature of the accepted pages: ``(attributes map, geometry struct)``."""
    return accepted_pages(pages).select(F.explode("features").alias("f")).select(
        F.col("f.attributes").alias("attributes"), F.col("f.geometry").alias("geometry")
    )


def attribute_schema(feats: DataFrame) -> list[tuple[str, str]]:
    """Attribute keys in order of first appearance, each with an inferred type.

    Whole numbers give ``bigint``, other numbers ``double``, anything else
    ``string``, also for text made of digits. One aggregation over the exploded attribute entries decides
    every key at once; only the per-key summary reaches the driver.
    """
    entries = feats.select(F.posexplode("attributes").alias("pos", "key", "value"))
    v = F.variant_get("value", "$", "string")
    written_as_text = F.schema_of_variant("value") == "STRING"
    stats = entries.groupBy("key").agg(
        F.min("pos").alias("pos"),
        F.count(v).alias("n"),
        F.count(F.when(~written_as_text & v.rlike(_INT_TEXT), 1)).alias("ints"),
        F.count(F.when(~written_as_text & v.rlike(_NUM_TEXT), 1)).alias("nums"),
    ).orderBy("pos", "key").collect()
    out = []
    for r in stats:
        n = r["n"]
        t = "bigint" if n and r["ints"] == n else "double" if n and r["nums"] == n else "string"
        out.append((r["key"], t))
    return out


def area_polygons(feats: DataFrame) -> DataFrame:
    """``(lsoa_code, lsoa_polygon)`` of features with rings, straight from their coordinates."""
    code = F.get(F.map_values(F.map_filter("attributes", lambda k, v: F.upper(k) == "LSOA21CD")), 0)
    return feats.where(F.size("geometry.rings") > 0).select(
        F.variant_get(code, "$", "string").alias("lsoa_code"), G.coordinate_rings("geometry.rings").alias("lsoa_polygon"))


def area_staging(pages: DataFrame) -> DataFrame:
    """Typed area staging rows from landed pages (see ``staged_features``)."""
    return staged_features(features(pages))


def staged_features(feats: DataFrame) -> DataFrame:
    """Typed area staging rows from features.

    Attribute names are normalised (upper case, ``__`` and space to ``_``),
    types inferred, and the geometry written as WKT in ``GEOMETRY_WKT``.
    """
    schema = attribute_schema(feats)
    cols = [F.variant_get(F.col("attributes")[k], "$", "string").cast(t).alias(attribute_name(k)) for k, t in schema]
    wkt = G.geometry_to_wkt(F.col("geometry.rings"), F.col("geometry.x"), F.col("geometry.y"))
    return feats.select(*cols, wkt.alias("GEOMETRY_WKT"))
