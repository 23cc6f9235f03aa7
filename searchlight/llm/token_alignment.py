"""How two tokenizers cut the same texts, and which of their tokens go together.

Both tokenizers encode a text with one space in front. Where a token of each
ends at the same byte, the text is cut; the tokens between two cuts form a
group, and every first token of a group is linked with every second one. The
number of documents that hold a link tells how well a pair of tokens goes
together in the whole corpus.

Documents are brought together by their full text, so each distinct text is
encoded once however many copies it has. Its links count once for each copy,
and its measures go back to all of them.

Texts that are NULL or empty, and texts that one of the tokenizers doesn't give
back byte for byte (for instance because it normalises characters), have no
tokens and no groups. Rows that share a ``doc_id`` are documents of their own.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlight.llm.blocks import in_small_batches, text_blocks
from searchlight.llm.bpe import SPLIT_PATTERN
from searchlight.session import cut_lineage, fresh_dir

PAIRS_AT_HAND = 2_000_000  # the most frequent pairs, which every task holds; the others are joined
COMMON_TEXTS = 100_000     # at most so many texts with very many copies are sent to every task
PAIRS_AT_ONCE = 4_000_000
LOW = np.int64(0xFFFFFFFF)

ALIGNED = ("text string, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs binary, links binary")


class TokenBytes:
    """What the ids of one vocabulary stand for: their bytes, lengths, and numbers as text with each separator."""

    def __init__(self, tokens: list[bytes], separators: tuple[bytes, bytes]):
        self.bytes = np.array([*tokens, None], object)[:-1]
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        numbers = [str(n).encode() for n in range(len(tokens))]
        self.text = np.array([*(n + separators[0] for n in numbers), *(n + separators[1] for n in numbers), None], object)[:-1]

    def joined(self, ids: np.ndarray) -> bytes:
        return b"".join(self.bytes[ids].tolist())


class ByteLevelTokenizer:
    """A byte-level BPE in the JSON format of the ``tokenizers`` library, whose ids follow the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        merged = [model["vocab"][token] for token in merges]
        if merged != sorted(merged):
            raise ValueError(f"the ids of {path} don't follow its merges")
        # Byte-level vocabularies write each byte as one printable character: printable bytes
        # of Latin-1 as themselves, all others in order from U+0100 on.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
        made = {*byte, *merges}  # no special tokens
        ranks = {bytes(byte[c] for c in token): n for token, n in model["vocab"].items() if token in made}
        self.encoding = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, n in ranks.items():
            tokens[n] = token
        self.tokens = TokenBytes(tokens, (b",", b"|"))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.encoding.encode_ordinary(" " + text), np.int64) for text in texts]


class PieceTokenizer:
    """A ``sentencepiece`` model, which puts the space in front of a text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.vocab_size())
        self.tokens = TokenBytes([bytes([int(self.model.id_to_piece(n)[3:5], 16)]) if self.model.is_byte(n)
                                  else self.model.id_to_piece(n).replace("▁", " ").encode() for n in ids], (b",", b";"))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


def grouped_ids(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and occurrences of the distinct ids of each group, ordered by group."""
    both, n = np.unique(group << 32 | ids, return_counts=True)
    return both >> 32, both & LOW, n


def link_tokens(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of linked ids (the first in the upper half) and how often each is linked.

    Repeated ids of a group are counted, not listed, so a long run of one
    character gives few pairs.
    """
    group_a, a, n_a = grouped_ids(group_a, a)
    group_b, b, n_b = grouped_ids(group_b, b)
    partners = np.bincount(group_b)
    first = (np.cumsum(partners) - partners)[group_a]
    partners = partners[group_a]
    left = np.repeat(np.arange(len(a)), partners)
    right = first[left] + np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
    pairs, back = np.unique(a[left] << 32 | b[right], return_inverse=True)
    return pairs, np.bincount(back, weights=n_a[left] * n_b[right], minlength=len(pairs)).astype(np.int64)


def align(text: str, a: np.ndarray, b: np.ndarray, bytes_a: TokenBytes, bytes_b: TokenBytes) -> tuple:
    """Numbers of tokens, groups and links, the groups as text, and the linked pairs with their links."""
    whole = b" " + text.encode()
    if not text or bytes_a.joined(a) != whole or bytes_b.joined(b) != whole:
        return 0, 0, 0, 0, "", b"", b""
    end_a, end_b = np.cumsum(bytes_a.lengths[a]), np.cumsum(bytes_b.lengths[b])
    cuts = np.intersect1d(end_a, end_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
    last_a, last_b = cuts[group_a] == end_a, cuts[group_b] == end_b
    # Each group's first tokens, then its second ones; the sort is stable.
    written = np.concatenate((bytes_a.text[a + last_a * len(bytes_a.lengths)], bytes_b.text[b + last_b * len(bytes_b.lengths)]))
    order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
    pairs, links = link_tokens(group_a, a, group_b, b)
    return (len(a), len(b), len(cuts), int(links.sum()), b"".join(written[order].tolist())[:-1].decode(),
            pairs.tobytes(), links.tobytes())


def align_texts(texts: DataFrame, first: str, second: str) -> DataFrame:
    """Distinct texts ``(text, copies)`` with their measures, groups and linked pairs (see ``ALIGNED``).

    ``first`` is the path of a byte-level BPE, ``second`` of a sentencepiece model.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = ByteLevelTokenizer(first), PieceTokenizer(second)
        for batch in batches:
            at = 0
            for block in text_blocks(batch["text"], 500_000):
                rows = [align(text, ids_a, ids_b, a.tokens, b.tokens)
                        for text, ids_a, ids_b in zip(block, a.encode(block), b.encode(block))]
                found = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "links"])
                found.insert(0, "text", block)
                found.insert(1, "copies", batch["copies"].to_numpy()[at:at + len(block)])
                at += len(block)
                yield found

    return in_small_batches(texts).mapInPandas(run, ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``(pair, n)``: how many documents hold each pair of linked tokens."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, copies, size = [], [], 0

        def summed() -> pd.DataFrame:
            distinct, back = np.unique(np.concatenate(pairs), return_inverse=True)
            n = np.zeros(len(distinct), np.int64)
            np.add.at(n, back, np.concatenate(copies))
            return pd.DataFrame({"pair": distinct, "n": n})

        for batch in batches:
            for packed, n in zip(batch["pairs"], batch["copies"]):
                pairs.append(np.frombuffer(packed, np.int64))
                copies.append(np.full(len(pairs[-1]), n, np.int64))
                size += len(pairs[-1])
                if size >= PAIRS_AT_ONCE:
                    yield summed()
                    pairs, copies, size = [], [], 0
        if pairs:
            yield summed()

    return aligned.select("copies", "pairs").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def rate_pairs(counts: DataFrame) -> DataFrame:
    """``counts`` with ``best``: whether no other pair of the same first token is in more documents."""
    first = F.shiftright("pair", 32)
    # One row for each token of the vocabulary.
    highest = counts.groupBy(first.alias("_first")).agg(F.max("n").alias("_most"))
    return counts.join(F.broadcast(highest), first == F.col("_first")).select("pair", "n", (F.col("n") == F.col("_most")).alias("best"))


def rate_links(aligned: DataFrame, rated: DataFrame, at_hand: int = PAIRS_AT_HAND) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its pairs."""
    frequent = rated if rated.count() <= at_hand else rated.orderBy(F.desc("n"), "pair").limit(at_hand)
    table = frequent.toArrow()
    keys = table["pair"].to_numpy()
    order = np.argsort(keys)
    shared = aligned.sparkSession.sparkContext.broadcast(
        (keys[order], table["n"].to_numpy()[order], table["best"].to_numpy()[order]))

    @F.pandas_udf("n_best long, count_sum long, rest array<struct<pair: long, links: long>>")
    def rate(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known, count, best = shared.value
        for batch in batches:
            rows = []
            for packed, packed_links in zip(*batch):
                pairs, links = np.frombuffer(packed, np.int64), np.frombuffer(packed_links, np.int64)
                place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
                place = place[found]
                rest = [{"pair": p, "links": n} for p, n in zip(pairs[~found].tolist(), links[~found].tolist())]
                rows.append((int(links[found][best[place]].sum()) if len(place) else 0,
                             int((links[found] * count[place]).sum()) if len(place) else 0, rest))
            yield pd.DataFrame(rows, columns=["n_best", "count_sum", "rest"])

    done = aligned.withColumn("_rated", rate("pairs", "links")).drop("pairs", "links")
    if table.num_rows < at_hand:
        return done.withColumns({"n_best": F.col("_rated.n_best"), "count_sum": F.col("_rated.count_sum")}).drop("_rated")
    # No pair that is left is in very many documents.
    done = cut_lineage(done)
    rest = done.select("text_key", F.inline("_rated.rest")).join(rated, "pair").groupBy("text_key").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("_best"), F.sum(F.col("links") * F.col("n")).alias("_sum"))
    return done.join(rest, "text_key", "left").withColumns({
        "n_best": F.col("_rated.n_best") + F.coalesce("_best", F.lit(0)),
        "count_sum": F.col("_rated.count_sum") + F.coalesce("_sum", F.lit(0))}).drop("_rated", "_best", "_sum")


MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def align_documents(docs: DataFrame, first: str, second: str, groups: Column | None = None,
                    at_hand: int = PAIRS_AT_HAND) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` of every row of ``docs``.

    ``n_best`` counts the links whose pair is in as many documents as any pair
    of its first token; ``count_sum`` adds up, over all links, the documents that
    hold the pair. ``groups`` lists the ids as in ``1,2|7;3|8,9``: first tokens,
    then second ones. Give an expression of the column ``groups`` to keep only that
    of it.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "alignment")
    key = F.unhex(F.sha2("text", 256))
    docs.select("doc_id", F.when(F.col("text") != "", key).alias("text_key")).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    texts = docs.where(F.col("text") != "").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    kept = F.col("groups") if groups is None else groups
    align_texts(texts, first, second).select(
        key.alias("text_key"), "copies", *MEASURES[:4], kept.alias("groups"), "pairs", "links"
    ).write.option("compression", "zstd").parquet(f"{folder}/texts")
    aligned = spark.read.parquet(f"{folder}/texts")
    rated = cut_lineage(rate_pairs(cut_lineage(count_pairs(aligned))))
    measured = cut_lineage(rate_links(aligned, rated, at_hand))

    # Texts with very many copies meet them by broadcast, so that no task gets all copies of one.
    common = F.broadcast(measured.where(F.col("copies") > F.lit(rows.count() // COMMON_TEXTS + 100)).drop("copies"))
    others = rows.where(F.col("text_key").isNotNull()).join(common.select("text_key"), "text_key", "left_anti")
    columns = ["doc_id", *MEASURES, "groups"]
    nothing = rows.where(F.col("text_key").isNull()).select(
        "doc_id", *[F.lit(0).cast("long").alias(m) for m in MEASURES], F.lit("").alias("groups"))
    return rows.join(common, "text_key").select(columns) \
        .unionByName(others.join(measured.drop("copies"), "text_key").select(columns)).unionByName(nothing)
