"""Shards of near equal bytes from a k-d tree over document metadata.

Every node of the tree holds a run of shards. It is cut in two along the
dimension in which its documents spread widest, at the weighted median of that
dimension (for an odd number of shards, at the matching quantile), until each
leaf is one shard of the target size. The dimensions are the language and the
length of the text. Both are the same for copies, which so share a shard.

A cut may fall inside a single value, such as a language with a third of all
documents. It then goes on by two hashes of the text, and only inside a single text
with very many copies by a hash of the row. Copies that are labelled with different
languages are different documents to the tree.

Only small metadata rows are read repeatedly; the texts are read once.
NULL texts weigh nothing but their separator. Repeated rows are documents of
their own and may share a shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlight.session import cut_lineage

BINS = 4096  # positions along a dimension, and hash values within one position
UNDIVIDED = 100  # copies of a text with less than this part of a node's bytes stay together
ROWS_PER_SLOT_BUCKET = 100_000


def metadata(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and the bins that the tree is cut by."""
    text = F.col("text").cast("binary")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    place = lambda *values: F.pmod(F.xxhash64(*values), F.lit(BINS)).cast("int")
    return docs.select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.array(place("lang"),
                F.least(F.lit(BINS - 1), F.floor(F.log2(size) * 128)).cast("int")).alias("places"),
        F.array(place("text", F.lit("text")), place("text", F.lit("more of the text")), place("doc_id", F.lit("row"))).alias("bins"),
        F.lit(0).alias("node"))  # the first shard of the node that a row is in; all start at the root


def cut_points(rows: DataFrame) -> DataFrame:
    """``(node, axis, cut)`` for each node with several shards.

    ``cut`` is the last (place, text bins, row bin) of the left half. It is
    found digit by digit: each step sums bytes per bin among the rows that
    the digits so far leave open.
    """
    spread = rows.groupBy("node", "shards").agg(
        F.sum("size").alias("total"),
        F.array(*[(F.max(F.col("places")[a]) - F.min(F.col("places")[a])) for a in range(2)]).alias("widths"))
    nodes = cut_lineage(spread.select(
        "node", "total", (F.array_position("widths", F.array_max("widths")) - 1).cast("int").alias("axis"),
        (F.col("total") * F.floor(F.col("shards") / 2) / F.col("shards")).alias("wanted")))
    digits = [F.get("places", F.col("axis")), *[F.get("bins", F.lit(n)) for n in range(3)]]
    for k, digit in enumerate(digits):
        open_rows = rows.join(F.broadcast(nodes), "node")
        for j in range(k):
            open_rows = open_rows.where(digits[j] == F.col(f"d{j}"))
        kept = ["node", "axis", "total", *[f"d{j}" for j in range(k)], *(["text_bytes", "text_wanted"] if k == 3 else [])]
        sums = open_rows.groupBy(*kept, "wanted", digit.alias("bin")).agg(F.sum("size").alias("bytes"))
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin"))
        before = sums.withColumn("before", upto - F.col("bytes")).where(F.col("before") <= F.col("wanted"))
        nodes = cut_lineage(before.groupBy(*kept, "wanted").agg(F.max(F.struct("bin", "before", "bytes")).alias("last"))
                            .select(*kept, F.col("last.bin").alias(f"d{k}"), "last.bytes",
                                    (F.col("wanted") - F.col("last.before")).alias("wanted")))
        if k == 2:
            nodes = nodes.withColumns({"text_bytes": F.col("bytes"), "text_wanted": F.col("wanted")})
    # The last bin goes to the side that it makes more equal. So does a text, unless its copies weigh much.
    nodes = nodes.withColumn("d3", F.when(2 * F.col("wanted") < F.col("bytes"), F.col("d3") - 1).otherwise(F.col("d3")))
    nodes = nodes.withColumn("d3", F.when(F.col("text_bytes") > F.col("total") / UNDIVIDED, F.col("d3"))
                             .when(2 * F.col("text_wanted") < F.col("text_bytes"), -1).otherwise(BINS))
    return nodes.select("node", "axis", F.struct("d0", "d1", "d2", "d3").alias("cut"))


def kd_tree(rows: DataFrame, shards: int) -> DataFrame:
    """Rows of ``metadata`` with their ``shard``, from 0 to ``shards`` - 1."""
    # There are never more nodes than shards, so cuts can be broadcast.
    placed = rows.withColumn("shards", F.lit(shards))
    widest = shards
    while widest > 1:
        cuts = cut_points(placed.where(F.col("shards") > 1))
        here = F.struct(F.get("places", F.col("axis")).alias("d0"), *[F.get("bins", F.lit(n)).alias(f"d{n + 1}") for n in range(3)])
        half = F.floor(F.col("shards") / 2).cast("int")
        right = F.coalesce(here > F.col("cut"), F.lit(False))
        placed = placed.join(F.broadcast(cuts), "node", "left").select(
            *[c for c in rows.columns if c != "node"], F.when(right, F.col("node") + half).otherwise(F.col("node")).alias("node"),
            F.when(F.col("cut").isNull(), F.col("shards")).when(right, F.col("shards") - half)
            .otherwise(half).alias("shards"))
        widest = -(-widest // 2)
    return placed.drop("shards").withColumnRenamed("node", "shard")


def number_rows(placed: DataFrame, rows: int) -> DataFrame:
    """Add ``slot``, numbering each shard from 0 without gaps.

    A shard is numbered in buckets of bounded size, each starting where the
    ones before it end, so no task has to order a whole shard.
    """
    buckets = rows // ROWS_PER_SLOT_BUCKET + 1
    parted = placed.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(buckets)))
    sizes = parted.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_offset", F.sum("_n").over(Window.partitionBy("shard").orderBy("_bucket")) - F.col("_n"))
    place = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy("doc_id")) - 1
    return parted.withColumn("_place", place).join(offsets.drop("_n"), ["shard", "_bucket"]) \
        .withColumn("slot", (F.col("_offset") + F.col("_place")).cast("long")).drop("_bucket", "_place", "_offset")


def shard_documents(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)``: leaves of about ``target_bytes``, or ``shards`` leaves."""
    rows = cut_lineage(metadata(docs))
    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    wanted = shards or max(1, -(-total["bytes"] // target_bytes))
    placed = cut_lineage(kd_tree(rows, wanted).select("doc_id", "size", "text_crc32", "shard"))
    return number_rows(placed, total["rows"])
