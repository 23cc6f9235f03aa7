"""Runnable entry points: each applies one operator to the whole tables of a folder.

Every job takes ``(spark, source_dir)`` and reads ``documents``, ``benchmark``
or ``conversations`` from it. Jobs that need vocabulary files find them in
``tokenizer_dir``, by default the folder named by the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlight.llm import (bpe, chat, decontaminate, html_text, language, ngram_model, pii, quality, sharding,
                             simhash, token_alignment, token_counts)
from searchlight.sources.tables import table_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
BASE_KINDS = ("email", "ip", "card", "phone")
SHARDS = 8


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def vocabulary(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fold() -> Column:
    """One of five folds of the documents, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; fold 0 is held out from training."""
    docs = read(spark, source_dir, "documents")
    model = language.train(docs.where(fold() != 0))
    return language.identify(docs.select("doc_id", "text", (fold() == 0).alias("held_out")), model) \
        .select("doc_id", "held_out", "lang_pred", "score")


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document, for budgeting a training run."""
    docs = read(spark, source_dir, "documents").select("doc_id", "source", "text")
    return token_counts.count_tokens(docs, vocabulary(PIECES_FILE, tokenizer_dir)).drop("text")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and place in it; shards are nearly equal in bytes."""
    return sharding.shard_documents(read(spark, source_dir, "documents"), shards=SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_pii(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the basic kinds."""
    found = pii.find_pii(read(spark, source_dir, "documents").select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    basic = F.filter("pii", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(span_list(basic), 256).alias("base_sha256"),
                        span_list(F.col("pii")).alias("spans"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document, and the first document of its group of near duplicates."""
    return simhash.near_duplicates(read(spark, source_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measurements and verdicts of every document."""
    entries = quality.ledger(read(spark, source_dir, "documents").select("doc_id", "text"))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (~quality.passes("base")).alias("base_failed"), quality.passes("2").alias("kept"), "failed")


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count, and digests of the ids and of the decoded bytes."""
    ranks = vocabulary(RANKS_FILE, tokenizer_dir)
    encoded = bpe.encode_documents(read(spark, source_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_log_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document; fold 1 is held out from the counts."""
    scored = ngram_model.score_documents(read(spark, source_dir, "documents"), fold() != 1)
    return scored.withColumn("held_out", fold() == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of every conversation (``conv_id, turn, role, text``) as read back from its formatted text."""
    made = chat.format_conversations(turns)
    turn = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return made.withColumns({"turns": chat.parse(F.col("formatted")),
                             "learned": chat.learned_text(F.col("formatted"), F.col("loss_spans"))}).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", turn), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def documents_with_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each benchmark item that a document holds, with the place of its closest window and the edits in it."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_items(docs, read(spark, source_dir, "benchmark"))
    return found.select("doc_id", F.explode("benchmark_hits").alias("hit")).select("doc_id", "hit.*")


def document_token_alignment(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers cut every document, and how common the links between their tokens are in the corpus."""
    groups = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return token_alignment.align_documents(
        read(spark, source_dir, "documents"), vocabulary(BYTE_LEVEL_FILE, tokenizer_dir), vocabulary(PIECES_FILE, tokenizer_dir),
        groups).withColumnRenamed("groups", "groups_sha256")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read(spark, source_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
