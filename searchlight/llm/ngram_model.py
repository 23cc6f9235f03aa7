"""Log-probabilities of texts under a bigram model kept in a Bloom filter of logarithmic counts.

Counting covers every training text. A word or word pair with count c is put
into the filter once for each level 1 .. 1 + floor(log2 c). A reader probes
level after level until one is missing, which gives the count to within a
factor of two. The probability of a word is a mixture of its share among the
words that followed its predecessor and its smoothed share among all words.

The filter holds every counted word and pair, so it grows with the corpus. It
consists of segments, each filled from the keys of one range. Readers gather the
tokens of many texts, sort what they ask by segment, and then go through the filter
once, holding one block of segments of about ``BLOCK_BYTES`` at a time.

Beside the model's score stands an exact unigram score. The most frequent
words are looked up in each task; the remaining ones are joined with their
counts.

Words are runs without ASCII white space, A-Z lowered; every text ends with an
end token. A NULL text counts as empty and consists of its end token. Repeated
rows are scored and counted each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlight.llm.blocks import WordTable, in_small_batches, text_blocks
from searchlight.session import cut_lineage

END, START = np.uint64(1), np.uint64(2)
PAIR_WEIGHT = 0.1          # weight of the pair estimate in the mixture
FREQUENT_WORDS = 200_000   # words whose exact counts every task holds
SEGMENT_TEXT = 500_000     # bytes of training text for each segment of the filter
BLOCK_BYTES = 32_000_000   # segments of the filter that a reader holds at once
BITS_PER_ENTRY = 12
HASHES = 4
TOKENS_AT_ONCE = 3_000_000
TOKENS_IN_PASS = 6_000_000  # tokens scored in one pass over the filter
PROBES_AT_ONCE = 250_000
ODD = 0x9E3779B97F4A7C15


class Tokens:
    """Turns texts into 64-bit word hashes."""

    def __init__(self):
        self.table = WordTable(lambda word: xxhash.xxh64_intdigest(word) | 4)  # apart from END and START

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all tokens, and the place after each text's end token."""
        self.table.trim()
        split = [text.encode().lower().split() for text in texts]
        ends = np.cumsum([len(words) + 1 for words in split])
        hashes = np.full(int(ends[-1]), END, np.uint64)
        inside = np.ones(len(hashes), bool)
        inside[ends - 1] = False
        get = self.table.__getitem__
        hashes[inside] = np.fromiter((get(w) for words in split for w in words), np.uint64, len(hashes) - len(ends))
        return hashes, ends


def predecessors(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    before = np.empty_like(hashes)
    before[1:] = hashes[:-1]
    before[np.concatenate(([0], ends[:-1]))] = START
    return before


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = (before * np.uint64(ODD) + word) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(31))


def segment_of(keys: np.ndarray, segments: int) -> np.ndarray:
    """The segment of each key. Larger keys are in later segments."""
    return ((keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def smallest_keys(segments: int) -> np.ndarray:
    """The smallest key that each segment can hold."""
    first = (np.arange(segments, dtype=np.uint64) << np.uint64(32)) + np.uint64(segments - 1)
    return first // np.uint64(segments) << np.uint64(32)


def count_ngrams(texts: DataFrame, segments: int) -> DataFrame:
    """``(segment, pair, keys, counts)``: words (``pair`` false) and neighbouring words (true) with their counts.

    A row packs the keys that a run of texts has in one segment. A key can be in several rows.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = Tokens()
        words: list[np.ndarray] = []
        pairs: list[np.ndarray] = []

        def counted() -> Iterator[pd.DataFrame]:
            for pair, keys in ((False, words), (True, pairs)):
                if keys:
                    key, n = np.unique(np.concatenate(keys), return_counts=True)
                    keys.clear()
                    n = n.astype(np.uint32)
                    found, starts = np.unique(segment_of(key, segments), return_index=True)
                    ranges = list(zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(key)]))
                    for at in range(0, len(ranges), 200):
                        yield pd.DataFrame(
                            [(segment, pair, key[a:b].tobytes(), n[a:b].tobytes()) for segment, a, b in ranges[at:at + 200]],
                            columns=["segment", "pair", "keys", "counts"])

        for batch in batches:
            for block in text_blocks(batch["text"]):
                hashes, ends = tokens(block)
                words.append(hashes)
                pairs.append(pair_keys(predecessors(hashes, ends), hashes))
                if sum(map(len, words)) >= TOKENS_AT_ONCE:
                    yield from counted()
        yield from counted()

    return texts.select("text").mapInPandas(count, "segment long, pair boolean, keys binary, counts binary")


def total_counts(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of packed rows, and how often each was counted in all of them."""
    keys = np.frombuffer(b"".join(rows["keys"]), np.uint64)
    order = np.argsort(keys)
    keys, counts = keys[order], np.frombuffer(b"".join(rows["counts"]), np.uint32)[order].astype(np.int64)
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def filter_places(keys: np.ndarray, level: int, hash_number: int, bits: np.ndarray | np.uint64) -> np.ndarray:
    """The bit of each key at a level, for one of the hash functions, in a segment of so many ``bits``."""
    salt = np.uint64((level * HASHES + hash_number) * ODD % (1 << 64))
    mixed = (keys ^ salt) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(32)) * bits >> np.uint64(32)


def fill_segment(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The packed bits of a segment that holds these keys."""
    levels = np.frexp(counts.astype(np.float64))[1]  # 1 + floor(log2 count)
    bits = np.zeros((int(levels.sum()) * BITS_PER_ENTRY // 8 + 1) * 8, np.uint8)
    for level in range(1, int(levels.max()) + 1):
        for hash_number in range(HASHES):
            bits[filter_places(keys[levels >= level], level, hash_number, np.uint64(len(bits)))] = 1
    return np.packbits(bits).tobytes()


def build_segments(counted: DataFrame) -> DataFrame:
    """``(segment, bits, key, n)``: each segment of the filter, and its words with their exact counts."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        words, n = total_counts(rows[~rows["pair"]])
        pairs, n_pairs = total_counts(rows[rows["pair"]])
        bits = fill_segment(np.concatenate((words, pairs)), np.concatenate((n, n_pairs)))
        return pd.DataFrame({"segment": [rows["segment"].iloc[0]], "bits": [bits], "key": [words.view(np.int64)], "n": [n]})

    return counted.groupBy("segment").applyInPandas(build, "segment long, bits binary, key array<long>, n array<long>")


def filter_blocks(filled: Iterator[tuple[int, bytes]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Segments joined to blocks: their numbers, where each starts, its bits, and the packed bits of all."""

    def joined() -> tuple[np.ndarray, ...]:
        lengths = np.array([len(packed) * 8 for _, packed in held], np.uint64)
        return (np.array([number for number, _ in held]), np.cumsum(lengths) - lengths, lengths,
                np.frombuffer(b"".join(packed for _, packed in held), np.uint8))

    held: list[tuple[int, bytes]] = []
    size = 0
    for number, packed in filled:
        held.append((number, packed))
        size += len(packed)
        if size >= BLOCK_BYTES:
            yield joined()
            held, size = [], 0
    if held:
        yield joined()


def one_by_one(blocks: list[Broadcast]) -> Iterator[tuple[np.ndarray, ...]]:
    """The values of ``blocks``. ``Broadcast.value`` would keep each in memory for as long as the worker lives."""
    for block in blocks:
        path = getattr(block, "_path", None)
        yield block.load_from_path(path) if path else block.value


def read_counts(blocks: Iterator[tuple[np.ndarray, ...]], keys: np.ndarray, segments: int) -> np.ndarray:
    """Estimated counts: in the segment of each key, probe one level after the other until a bit is missing."""
    order = np.argsort(keys)
    keys = keys[order]  # frees the unsorted keys, unless the caller needs them
    edges = np.append(np.searchsorted(keys, smallest_keys(segments)), len(keys))
    level = np.zeros(len(keys), np.uint8)
    for numbers, starts, bits, packed in blocks:
        first, n = edges[numbers], edges[numbers + 1] - edges[numbers]
        for part in np.array_split(np.arange(len(numbers)), n.sum() // PROBES_AT_ONCE + 1):
            own, tried = np.repeat(part, n[part]), 0
            alive = np.arange(len(own)) + np.repeat(first[part] - np.cumsum(n[part]) + n[part], n[part])
            key, start, size = keys[alive], starts[own], bits[own]
            while len(alive):
                level[alive] = tried
                tried += 1
                for hash_number in range(HASHES):
                    place = start + filter_places(key, tried, hash_number, size)
                    hit = (packed[place >> np.uint64(3)] >> (~place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0
                    alive, key, start, size = alive[hit], key[hit], start[hit], size[hit]
    estimates = np.concatenate(([0.0, 1.0], np.exp2(np.arange(1, 255)) * math.sqrt(2)))
    unsorted = np.empty_like(level)
    unsorted[order] = level
    return estimates[unsorted]


def score_block(hashes: np.ndarray, ends: np.ndarray, known: np.ndarray, logs: np.ndarray,
                single: np.ndarray, pair: np.ndarray, whole: float) -> pd.DataFrame:
    """Scores of some texts, from the estimated counts of each token and of its pair with the one before.

    ``rest`` holds the tokens whose exact counts are not at hand.
    """
    starts = np.concatenate(([0], ends[:-1]))
    place = np.searchsorted(known, hashes)
    found = np.append(known, START)[place] == hashes
    base = np.where(found, np.append(logs, 0.0)[place], 0.0)
    context = np.roll(single, 1)
    context[starts] = single[ends[0] - 1]  # texts begin as often as they end
    share = np.minimum(pair / np.maximum(context, 1.0), 1.0)
    model = np.log10(PAIR_WEIGHT * share + (1 - PAIR_WEIGHT) * (single + 0.5) / whole)
    return pd.DataFrame({
        "n_tokens": ends - starts, "n_known": np.add.reduceat(found.astype(np.int64), starts),
        "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(model, starts),
        "rest": [hashes[a:b][~found[a:b]].view(np.int64) for a, b in zip(starts, ends)]})


def score_texts(batches: Iterator[pd.Series], known: np.ndarray, logs: np.ndarray,
                blocks: Callable[[], Iterator[tuple[np.ndarray, ...]]], segments: int, whole: float) -> Iterator[pd.DataFrame]:
    """Scores of all texts in their order. ``blocks`` is called once for about every ``TOKENS_IN_PASS`` tokens.

    Only the keys of a whole pass are held together; everything else is made for one block of texts at a time.
    """
    split = Tokens()
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def scored() -> Iterator[pd.DataFrame]:
        distinct = np.unique(np.concatenate([np.unique(hashes) for hashes, _ in held]))
        counts = read_counts(blocks(), np.concatenate(
            [distinct, *(pair_keys(predecessors(hashes, ends), hashes) for hashes, ends in held)]), segments)
        at = len(distinct)
        for hashes, ends in held:
            single = counts[np.searchsorted(distinct, hashes)]
            yield score_block(hashes, ends, known, logs, single, counts[at:at + len(hashes)], whole)
            at += len(hashes)

    for texts in batches:
        for block in text_blocks(texts):
            held.append(split(block))
            size += len(held[-1][0])
            if size >= TOKENS_IN_PASS:
                yield from scored()
                held, size = [], 0
    if held:
        yield from scored()


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` of all ``docs``.

    The model is learned from the rows for which ``training`` holds.
    """
    sc = docs.sparkSession.sparkContext
    learned = in_small_batches(docs).where(training)
    segments = (learned.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SEGMENT_TEXT + 1
    filled = cut_lineage(build_segments(count_ngrams(learned, segments)))
    words = filled.select(F.inline(F.arrays_zip("key", "n")))
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    tokens = size["tokens"]
    whole = tokens + 0.5 * (size["distinct"] + 1)
    frequent = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toPandas()
    keys = frequent["key"].to_numpy("int64").view(np.uint64)
    order = np.argsort(keys)
    exact = sc.broadcast((keys[order], np.log10((frequent["n"].to_numpy("float64")[order] + 0.5) / whole)))
    blocks = [sc.broadcast(block) for block in filter_blocks(filled.select("segment", "bits").toLocalIterator())]

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double, rest array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from score_texts(batches, *exact.value, lambda: one_by_one(blocks), segments, whole)

    scored = cut_lineage(docs.select("doc_id", score("text").alias("s"))
                         .select("doc_id", "s.*").withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode("rest").alias("key")).join(words, "key", "left").groupBy("row").agg(
        F.count("n").alias("rare_known"),
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(float(whole)))).alias("rare_score"))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")
