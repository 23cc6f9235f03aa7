"""Shared helpers of the operators that work on texts inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose session from now on sends texts to Python in batches of about ``BATCH_BYTES``.

    Spark's default counts rows only, and 10,000 long texts fill hundreds of
    megabytes in the executor and in its Python worker. A limit that the
    session already has stands.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return docs


def text_blocks(texts: Iterable[str | None], chars: int = 1_000_000) -> Iterator[list[str]]:
    """Whole texts in runs of about ``chars`` characters, so that working memory stays bounded.

    NULL becomes the empty text. A single longer text forms a run of its own.
    """
    block: list[str] = []
    size = 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


class WordTable(dict):
    """Results for distinct words, computed when a word is first met.

    ``trim`` empties the table once it holds more than ``limit`` words; they
    are then computed again, so the limit bounds memory and changes no result.
    """

    def __init__(self, compute, limit: int = 200_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, word):
        value = self[word] = self.compute(word)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()
