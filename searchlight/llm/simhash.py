"""Near-duplicate documents by SimHash fingerprints, searched with the general pigeonhole principle.

A fingerprint has 64 bits, taken from the hashes of a text's word shingles.
Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
and every document gets the smallest ``doc_id`` that links lead to.

Equal fingerprints are one vertex, so copies cost nothing beyond their count.
Two searches then find the links:

1. Fingerprints that agree outside one group of four bits differ in at most
   four. They are joined to the smallest of their group, which has 16 members
   at most. This ties together the dense clouds that large groups of near
   copies form, without listing their pairs.
2. The bits are dealt into partitions, correlated bits together. If the
   allowed differences t_i of the partitions sum to max_bits - partitions + 1,
   two fingerprints within max_bits agree up to t_i bits in some partition i.
   Dynamic programming chooses the t_i (-1 leaves a partition out) by the
   estimated number of probes and candidates. Each candidate's full distance is
   checked in the join. Candidates that the first search has already tied
   together are not compared again, even if they fill a bucket.

A NULL or blank text has the fingerprint zero, which links like any other.
Rows with a NULL ``doc_id`` take the component of their fingerprint; it is NULL
if no linked document has an id. Repeated rows are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlight.llm.blocks import in_small_batches
from searchlight.session import broadcast_if_small, cut_lineage

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
NIBBLE = 4
ROWS_PER_FILE = 50_000
# What a probe (a shuffled row) and a candidate (a comparison in the join) cost, in microseconds.
PROBE_COST, CANDIDATE_COST = 1.0, 0.02


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """Bits set in over half of the shingle hashes, as a signed 64-bit integer."""
    parts = text.encode().lower().split()  # bytes: only A-Z are lowered, only ASCII white space splits
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    if len(parts) <= words:
        hashes = np.array([digest(joined, HASH_SEED)], np.uint64)
    else:
        hashes = np.fromiter((digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends[words - 1:])),
                             np.uint64, len(parts) - words + 1)
    set_in = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(words: int = SHINGLE_WORDS):
    """A column function from text to fingerprint."""

    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text or "", words) for text in texts], dtype="int64")

    return of_text


def bit_overlaps(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have both of each two bits set."""

    def overlaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch["fp"].to_numpy("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += len(bits)
            both += bits.T @ bits
        yield pd.DataFrame({"bit": range(BITS), "n": total, "both": list(both)})

    sums = prints.select("fp").mapInPandas(overlaps, "bit int, n long, both array<double>") \
        .select("bit", "n", F.posexplode("both").alias("other", "c")) \
        .groupBy("bit", "other").agg(F.sum("n").alias("n"), F.sum("c").alias("c")).collect()
    both = np.zeros((BITS, BITS))
    for row in sums:
        both[row["bit"], row["other"]] = row["c"]
    return (int(sums[0]["n"]) if sums else 0), both


def partition_bits(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` partitions, each grown from a free bit by its most correlated ones."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, dealt = list(range(BITS)), []
    for part in range(parts):
        width = (BITS - sum(map(len, dealt))) // (parts - part)
        own = [free.pop(0)]
        while len(own) < width:
            nearest = max(free, key=lambda b: related[b, own].sum())
            free.remove(nearest)
            own.append(nearest)
        dealt.append(sorted(own))
    return dealt


def allocate(both: np.ndarray, n: int, max_bits: int) -> list[tuple[list[int], int]]:
    """The cheapest partitions and their allowed differences: ``[(bits, threshold), ...]``."""
    share = np.diag(both) / max(n, 1)
    differ = 2 * share * (1 - share)  # chance that two fingerprints differ in a bit
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(1, max_bits + 2):
        dealt = partition_bits(both, n, parts)
        # cheapest[s]: cost and thresholds of the partitions so far with sum s
        cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in dealt:
            distance = np.array([1.0])
            for b in bits:
                distance = np.convolve(distance, [1 - differ[b], differ[b]])
            after: dict[int, tuple[float, list[int]]] = {}
            for total, (cost, chosen) in cheapest.items():
                for allowed in range(-1, max_bits + 1):
                    probes = n * sum(comb(len(bits), k) for k in range(allowed + 1))
                    pairs = n * n * distance[:allowed + 1].sum()
                    new = cost + PROBE_COST * probes + CANDIDATE_COST * pairs
                    if total + allowed not in after or new < after[total + allowed][0]:
                        after[total + allowed] = (new, [*chosen, allowed])
            cheapest = after
        found = cheapest.get(max_bits - parts + 1)
        if found and found[0] < best[0]:
            best = (found[0], list(zip(dealt, found[1])))
    return best[1]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def flips(bits: list[int], allowed: int) -> list[int]:
    """Masks that change up to ``allowed`` of the bits."""
    masks, last = [0], [(0, 0)]
    for _ in range(allowed):
        last = [(mask | 1 << b, i + 1) for mask, at in last for i, b in enumerate(bits) if i >= at]
        masks += [mask for mask, _ in last]
    return [signed(mask) for mask in masks]


def distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def cloud_links(prints: DataFrame) -> DataFrame:
    """Links of fingerprints that agree outside one group of four bits with the smallest of them."""
    outside = F.array(*[F.col("fp").bitwiseAND(F.lit(signed(((1 << BITS) - 1) ^ (0xF << at))))
                        for at in range(0, BITS, NIBBLE)])
    groups = prints.select("fp", F.posexplode(outside).alias("part", "rest")) \
        .groupBy("part", "rest").agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1)
    return groups.select(F.array_min("members").alias("src"), F.explode("members").alias("dst")) \
        .where(F.col("src") != F.col("dst"))


def partition_links(labelled: DataFrame, partitions: list[tuple[list[int], int]], max_bits: int) -> DataFrame:
    """Links ``(src, dst)`` between labels of ``(fp, label)`` whose fingerprints are within ``max_bits``."""
    stored, probes = [], []
    for i, (bits, allowed) in enumerate(partitions):
        if allowed < 0:
            continue
        value = F.col("fp").bitwiseAND(F.lit(signed(sum(1 << b for b in bits))))
        near = F.explode(F.array(*[value.bitwiseXOR(F.lit(m)) for m in flips(bits, allowed)]))
        stored.append(F.struct(F.lit(i).alias("part"), value.alias("value")))
        probes.append(labelled.select("fp", "label", F.lit(i).alias("part"), near.alias("value")))
    index = labelled.select("fp", "label", F.explode(F.array(*stored)).alias("key")) \
        .select("fp", "label", "key.part", "key.value")
    probe = probes[0]
    for more in probes[1:]:
        probe = probe.unionByName(more)
    # A bucket may be filled by one label. Its members sit apart under `main`,
    # where probes of the same label do not look.
    main = index.groupBy("part", "value", "label").count().where(F.col("count") > 1) \
        .groupBy("part", "value").agg(F.max_by("label", F.struct("count", "label")).alias("main_label"))
    main = cut_lineage(main)
    index = index.join(main, ["part", "value"], "left") \
        .select("part", "value", F.col("fp").alias("fp2"), F.col("label").alias("label2"),
                F.coalesce(F.col("label") == F.col("main_label"), F.lit(False)).alias("main"))
    probe = probe.join(main, ["part", "value"], "left").select(
        "part", "value", "fp", "label", F.explode(
            F.when(F.col("main_label").isNull() | (F.col("label") == F.col("main_label")), F.array(F.lit(False)))
            .otherwise(F.array(F.lit(False), F.lit(True)))).alias("main"))
    pairs = probe.join(index, (probe["part"] == index["part"]) & (probe["value"] == index["value"])
                       & (probe["main"] == index["main"]) & (probe["label"] != index["label2"])
                       & (distance(probe["fp"], index["fp2"]) <= max_bits))
    return pairs.select(F.least("label", "label2").alias("src"), F.greatest("label", "label2").alias("dst")).distinct()


def saved(df: DataFrame, parts: int) -> DataFrame:
    """Written to the shared folder in ``parts`` files. The many small steps here would leave thousands otherwise."""
    return cut_lineage(df.coalesce(parts))


def join_spread(rows: DataFrame, side: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with ``side``, whose ``n`` says how many rows of about ``total`` have its key.

    The keys of more than a hundredth of the rows, which can only be few, meet them
    by broadcast, so that no task gets all rows of one.
    """
    common = side.where(F.col("n") > total // 100).drop("n")
    others = rows.join(F.broadcast(common.select(key)), key, "left_anti")
    return rows.join(F.broadcast(common), key).unionByName(others.join(side.drop("n"), key))


def tie(links: DataFrame, parts: int) -> DataFrame:
    """``(id, label)``: the smallest member of its component for every other vertex of the links.

    Large-star and small-star steps in turn: first every larger neighbour of a
    vertex is tied to the smallest one around it, then every smaller one. This
    ends with a star around the smallest vertex of each component.
    """
    links = links.select(F.greatest("src", "dst").alias("id"), F.least("src", "dst").alias("label")) \
        .where(F.col("id") != F.col("label")).distinct()
    links = saved(links, parts)
    state = None
    while state != (state := links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "label"))).first()):
        both = links.unionByName(links.select(F.col("label").alias("id"), F.col("id").alias("label")))
        least = both.groupBy("id").agg(F.min("label").alias("least"), F.count(F.lit(1)).alias("n"))
        large = join_spread(both.where(F.col("label") > F.col("id")), least, "id", 2 * state[0]) \
            .select(F.col("label").alias("id"), F.least("id", "least").alias("label")).distinct()
        large = saved(large, parts)
        least = large.groupBy("id").agg(F.min("label").alias("least"), F.count(F.lit(1)).alias("n"))
        small = join_spread(large, least, "id", state[0]).where(F.col("label") != F.col("least")) \
            .select(F.col("label").alias("id"), F.col("least").alias("label"))
        links = saved(small.unionByName(least.select("id", F.col("least").alias("label"))).distinct(), parts)
    return links


def relabel(labelled: DataFrame, ties: DataFrame) -> DataFrame:
    """``labelled`` with each label replaced by the one it is tied to."""
    ties = ties.select(F.col("id").alias("label"), F.col("label").alias("_wider"))
    return labelled.join(ties, "label", "left").select("fp", F.coalesce("_wider", "label").alias("label"))


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, parts: int = 1) -> DataFrame:
    """``(fp, label)`` for distinct fingerprints ``(fp)``: equal labels are linked, directly or through others."""
    labelled = prints.select("fp", F.col("fp").alias("label"))
    if max_bits >= NIBBLE:
        labelled = saved(relabel(labelled, tie(cloud_links(prints), parts)), parts)
    n, both = bit_overlaps(prints)
    if n < 2:
        return labelled
    links = partition_links(labelled, allocate(both, n, max_bits), max_bits)
    return saved(relabel(labelled, tie(links, parts)), parts)


def grouped(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """``(doc_id, text_hash, fp, first)`` of every row; ``first`` is the smallest (no_id, doc_id, text_hash) it is linked to."""
    marked = cut_lineage(in_small_batches(docs).select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints(words)("text").alias("fp")))
    rows = marked.count()
    parts = rows // ROWS_PER_FILE + 1
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    prints = saved(marked.groupBy("fp").agg(F.min(row).alias("first"), F.count(F.lit(1)).alias("n")), parts)
    labelled = link_fingerprints(prints.select("fp"), max_bits, parts)
    first = labelled.join(prints, "fp").groupBy("label").agg(F.min("first").alias("first"))
    known = labelled.join(first, "label").join(prints.select("fp", "n"), "fp").select("fp", "first", "n")
    return join_spread(marked, saved(known, parts), "fp", rows)


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``."""
    return grouped(docs, words, max_bits).select(
        "doc_id", F.col("fp").alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def keep_one(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near duplicates: of each component the row with the smallest ``doc_id`` stays.

    A row is known by its ``doc_id`` and text, so different texts that share an
    id, or have none, are told apart. If the row to keep is repeated, one of its
    copies stays.
    """
    rows = cut_lineage(grouped(docs, words, max_bits).select(
        "doc_id", "text_hash", (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                                & (F.col("text_hash") == F.col("first.text_hash"))).alias("stays")))
    others, _ = broadcast_if_small(known(rows.where(~F.col("stays"))), materialize=True)
    kept = docs.join(others, same_row(docs), "left_anti")
    repeated = rows.where("stays").groupBy("doc_id", "text_hash").count().where("count > 1")
    repeated, _ = broadcast_if_small(known(repeated), materialize=True)
    if repeated.isEmpty():
        return kept
    once = docs.join(repeated, same_row(docs), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same_row(docs), "left_anti").unionByName(once)


def known(rows: DataFrame) -> DataFrame:
    """The distinct ids and text hashes of ``rows``, under names of their own."""
    return rows.select(F.col("doc_id").alias("_known_id"), F.col("text_hash").alias("_known_text")).distinct()


def same_row(docs: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(F.col("_known_id")) & (F.xxhash64(docs["text"]) == F.col("_known_text"))
