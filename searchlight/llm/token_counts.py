"""Token counts of documents under a unigram vocabulary.

The most probable segmentation of a word is found by dynamic programming over
its prefixes. Words with a common prefix have the same scores up to where they
part, so the distinct words of a block of documents are entered in a trie and
scored along it: each shared prefix once, with the token count kept where a
word ends.

The vocabulary file lists pieces in order of frequency without probabilities;
Zipf's law gives them one: the piece in place r has weight 1 / (r + 2.7).
Words are split at white space and begin with the word marker. Characters
outside the vocabulary count as their UTF-8 bytes. NULL, empty and blank texts
have no words and no tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlight.llm.blocks import in_small_batches, text_blocks

WORD_MARK = "▁"
ZIPF_SHIFT = 2.7
WORDS_KEPT = 200_000  # distinct words remembered between blocks; bounds memory only


def read_pieces(path: str) -> dict[str, float]:
    """Log-probability of every ordinary piece in a sentencepiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(1 / (r + ZIPF_SHIFT) for r in range(len(pieces)))
    return {piece: -math.log((r + ZIPF_SHIFT) * total) for r, piece in enumerate(pieces)}


def trie_counts(words: Iterable[str], pieces: dict[str, float]) -> dict[str, int]:
    """Tokens in the best segmentation of each distinct word; among equal scores the fewest.

    Sorted words are a depth-first walk through their trie: ``score`` and
    ``count`` hold the path to the current node and are cut back to the
    prefix that the next word shares.
    """
    longest = max(map(len, pieces), default=1)
    byte_score = min(pieces.values(), default=0.0) - 1.0
    score, count, path, found = [0.0], [0], "", {}
    for word in sorted(set(words)):
        shared = 0
        for a, b in zip(path, word):
            if a != b:
                break
            shared += 1
        del score[shared + 1:], count[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            best, tokens = score[end - 1] + size * byte_score, count[end - 1] + size
            for start in range(max(0, end - longest), end):
                value = pieces.get(word[start:end])
                if value is not None:
                    value += score[start]
                    if value > best or value == best and count[start] < tokens:
                        best, tokens = value, count[start] + 1
            score.append(best)
            count.append(tokens)
        found[word] = count[len(word)]
        path = word
    return found


def count_tokens(docs: DataFrame, pieces_path: str) -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(pieces_path))

    @F.pandas_udf("n_words long, n_tokens long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for texts in batches:
            rows = []
            for block in text_blocks(texts):
                split = [[WORD_MARK + word for word in text.split()] for text in block]
                if len(known) > WORDS_KEPT:
                    known.clear()
                new = {word for words in split for word in words if word not in known}
                known.update(trie_counts(new, shared.value))
                rows += [(len(words), sum(map(known.__getitem__, words))) for words in split]
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    return in_small_batches(docs).withColumn("_counts", counts("text")).withColumns(
        {"n_words": F.col("_counts.n_words"), "n_tokens": F.col("_counts.n_tokens")}).drop("_counts")
