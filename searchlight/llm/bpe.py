"""Byte-level BPE: texts to token ids by a rank file, and back.

A text is split by the vocabulary's pattern. Every distinct piece is encoded
once per task: its bytes are joined pair by pair, always the pair with the
lowest rank first and the leftmost of equals. Token ids are a binary column of
little-endian unsigned 32-bit integers, the layout training loaders map into
memory. Decoding concatenates the byte strings of the ids.

NULL texts count as empty and give an empty id string. Repeated rows are
encoded alike; tables without rows give none.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlight.llm.blocks import WordTable, in_small_batches

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Pieces longer than this are merged through a heap: rescanning all pairs
# after each merge would take quadratic time.
SCAN_BYTES = 200


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The rank file (base64 token and rank per line) as a map from token bytes to rank."""
    lines = spark.read.text(path).where(F.length("value") > 0).collect()
    return {base64.b64decode(token): int(rank) for token, rank in (line["value"].split() for line in lines)}


def merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Tokens of a piece, looking through the ranks of all neighbouring pairs for each merge."""
    none = len(ranks) + 1
    parts = [piece[i:i + 1] for i in range(len(piece))]
    pairs = [ranks.get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (least := min(pairs)) != none:
        i = pairs.index(least)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
    return parts


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The same tokens with the pairs in a heap; a token is known by the offset of its first byte."""
    size = len(piece)
    end = list(range(1, size + 1))       # where the token starting here ends; 0: no token starts here
    before = list(range(-1, size - 1))   # start of the token in front
    heap: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        if start >= 0 and end[start] < size:
            stop = end[end[start]]
            if (rank := ranks.get(piece[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, stop))

    for start in range(size):
        offer(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if middle == 0 or middle >= stop or end[middle] != stop:
            continue  # one of the two tokens has been merged since
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
        offer(start)
        offer(before[start])
    tokens, start = [], 0
    while start < size:
        tokens.append(piece[start:end[start]])
        start = end[start]
    return tokens


def encode_piece(piece: str, ranks: dict[bytes, int]) -> bytes:
    """Token ids of one piece of a text."""
    raw = piece.encode()
    if raw in ranks:
        tokens = [raw]
    else:
        tokens = (merge_short if len(raw) <= SCAN_BYTES else merge_long)(raw, ranks)
    return np.array([ranks[t] for t in tokens], "<u4").tobytes()


def encoder(spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """A column function from text to token ids. The vocabulary, of a fixed size, goes to every worker."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        split = regex.compile(pattern).findall
        table = WordTable(lambda piece, ranks=shared.value: encode_piece(piece, ranks))
        for texts in batches:
            ids = []
            for text in texts:
                ids.append(b"".join(map(table.__getitem__, split(text or ""))))
                table.trim()
            yield pd.Series(ids, dtype=object)

    return encode


def decoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A column function from token ids to the bytes of the text."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {rank: piece for piece, rank in shared.value.items()}.__getitem__
        for column in batches:
            yield pd.Series([b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in column],
                            dtype=object)

    return decode


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``token_ids`` (binary) and ``n_tokens``."""
    spark = docs.sparkSession
    encode = encoder(spark, read_ranks(spark, ranks_path))
    return in_small_batches(docs).withColumn("token_ids", encode("text")).withColumn("n_tokens", token_count(F.col("token_ids")))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes its ``token_ids`` stand for."""
    spark = encoded.sparkSession
    return in_small_batches(encoded).withColumn("decoded", decoder(spark, read_ranks(spark, ranks_path))("token_ids"))
