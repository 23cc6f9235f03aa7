"""Districts compared with those most like them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlight.operators.graph import nearest_in_space
from searchlight.session import broadcast_if_small, cut_lineage

FEATURES = ("deprivation", "white_share", "density")
PEERS = 10


def district_features(profile: DataFrame, lookup: DataFrame, deprivation: DataFrame, sizes: DataFrame,
                      fact_demographics: DataFrame, sde_dim_demo: DataFrame) -> DataFrame:
    """``(lad_code, stops_per_1000, *FEATURES)`` of every district in ``profile``.

    ``deprivation`` is ``(lsoa_code, score)``. ``sizes`` is ``(lsoa_code, size)``
    of the areas with a boundary; only these count for ethnic mix and density.
    """
    groups, _ = broadcast_if_small(sde_dim_demo.where(F.col("broad_sde").isNotNull()).select("sde_id", "broad_sde"))
    residents = fact_demographics.join(groups, "sde_id").join(sizes, "lsoa_code", "left_semi").groupBy("lsoa_code").agg(
        F.sum("pop_count").alias("people"), F.sum(F.when(F.col("broad_sde") == "White", F.col("pop_count"))).alias("white"))
    score = deprivation.groupBy("lsoa_code").agg(F.avg("score").alias("score"))
    areas = lookup.where(F.col("LAD22CD").isNotNull()).select(
        F.col("LAD22CD").alias("lad_code"), F.col("LSOA21CD").alias("lsoa_code")).distinct()
    summed = areas.join(score, "lsoa_code", "left").join(sizes, "lsoa_code", "left").join(residents, "lsoa_code", "left") \
        .groupBy("lad_code").agg(
            F.avg("score").alias("deprivation"), F.sum("size").alias("size"),
            F.try_divide(F.coalesce(F.sum("white"), F.lit(0)), F.sum("people")).alias("white_share"))
    return profile.join(summed, "lad_code").select(
        "lad_code", "stops_per_1000", "deprivation", "white_share", F.try_divide("population", "size").alias("density"))


def district_peers(districts: DataFrame, k: int = PEERS) -> DataFrame:
    """Each district's stop rate against the median rate of its ``k`` nearest others by standardised features.

    Districts that lack the rate or a feature take no part, not even as peers.
    """
    known = cut_lineage(districts.dropna())
    stats = known.agg(*[f(name).alias(f"{name}_{f.__name__}") for name in FEATURES
                        for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    scaled = {name: F.lit(0.0) if stats[f"{name}_min"] == stats[f"{name}_max"]
              else (F.col(name) - stats[f"{name}_avg"]) / stats[f"{name}_stddev_pop"] for name in FEATURES}
    near = nearest_in_space(known.select(F.col("lad_code").alias("id"), *[c.alias(n) for n, c in scaled.items()]), FEATURES, k)
    rates = known.select(F.col("lad_code").alias("nbr"), F.col("stops_per_1000").alias("rate"))
    peers = near.join(rates, "nbr").groupBy(F.col("id").alias("lad_code")).agg(
        F.array_sort(F.collect_list(F.struct("dist", "nbr")))["nbr"].alias("peers"), F.median("rate").alias("peer_rate"))
    return known.join(peers, "lad_code", "left").select(
        "lad_code", "stops_per_1000", F.coalesce("peers", F.array().cast("array<string>")).alias("peers"), "peer_rate",
        F.when(F.col("peer_rate") != 0, F.col("stops_per_1000") / F.col("peer_rate")).alias("ratio"))
