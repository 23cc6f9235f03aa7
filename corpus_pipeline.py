"""From raw documents to token ids, stage by stage.

``run`` applies the stages in order. Each stage's result is written as Parquet
under the session's shared folder (``spark.checkpoint.dir``) and read again by
the next, so a lost executor never sends the work back to an earlier stage.
Every stage takes ``(spark, docs, source_dir)`` and, except for the last,
returns the documents that it keeps with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlight.llm import bpe, decontaminate, language, pii, simhash
from searchlight.llm.jobs import RANKS_FILE, read, vocabulary
from searchlight.session import fresh_dir


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without any letter go.

    If no document has a label to learn from, ``lang`` stays as it is.
    """
    model = language.train(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model)
    return found.where(found["lang_pred"] != language.UNKNOWN).withColumn("lang", found["lang_pred"]).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontaminate.drop_contaminated(docs, read(spark, source_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents as token ids."""
    return bpe.encode_documents(docs, vocabulary(RANKS_FILE, None)).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_documents),
    ("personal data", redact_personal_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of the cleaned documents of ``source_dir``."""
    docs = read(spark, source_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
