"""Language identification in two steps: first the language family, then the language within it.

Both steps compare names one against one: a linear support vector machine
stands between every two families, and between every two languages of a
family. The machines see the frequencies of hashed pairs and triples of
letters. They are trained on a bounded sample of the labelled documents, and
predict from whole texts.

Documents whose text is NULL or has no letter get the language ``und`` with
score 0, and so does every document if nothing was there to learn from.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlight.llm.blocks import in_small_batches
from searchlight.session import cut_lineage

# Families of languages, by ISO 639-1 code. All other languages are compared as one family, so the number of
# comparisons stays far below one for every two languages.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indo_aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
    "celtic": ("br", "cy", "ga", "gd", "gv", "kw"),
    "baltic": ("lt", "lv"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "turkic": ("az", "ba", "kk", "ky", "tk", "tr", "tt", "ug", "uz"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "mg", "mi", "ms", "sm", "su", "tl"),
    "niger_congo": ("ig", "ln", "rn", "rw", "sn", "st", "sw", "tn", "wo", "xh", "yo", "zu"),
    "sino_tibetan": ("bo", "dz", "my", "zh"),
    "tai": ("lo", "th"),
}
OTHER = "other"
UNKNOWN = "und"
FEATURES = 1 << 14
SNIPPET = 300            # characters in a training example, so that short texts are learned too
DOCUMENTS_PER_LANGUAGE = 300  # expected number of distinct texts in the training sample of a language
SCALE = 100.0            # frequencies of letter groups are small; this brings them near 1
WHOLE = 1_000_000        # characters looked at at once


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), OTHER)


def letter_table() -> np.ndarray:
    """For each code point the lower-case letter, or 0 if it is none."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def letter_groups(text: str, table: np.ndarray) -> np.ndarray:
    """Hashed pairs and triples of letters; anything between words counts as one blank."""
    letters = table[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    inside = letters > 0
    if not inside.any():
        return np.zeros(0, np.int64)
    blank_after_letter = ~inside
    blank_after_letter[1:] &= inside[:-1]
    blank_after_letter[0] = False
    kept = np.concatenate(([0], letters[inside | blank_after_letter], [0])).astype(np.uint64)
    pairs = kept[:-1] * np.uint64(0x9E3779B1) + kept[1:] * np.uint64(0x85EBCA77)
    triples = pairs[:-1] * np.uint64(0xC2B2AE3D) + kept[2:] * np.uint64(0x27D4EB2F)
    hashed = np.concatenate((pairs, triples))
    return ((hashed ^ (hashed >> np.uint64(29))) % np.uint64(FEATURES)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """``duels`` maps two names to their column of ``weights``; a positive margin speaks for the first."""

    families: dict[str, list[str]] = field(default_factory=dict)
    duels: dict[tuple[str, str], int] = field(default_factory=dict)
    weights: np.ndarray | None = None
    intercepts: np.ndarray | None = None

    def winner(self, names: list[str], margins: np.ndarray) -> tuple[str, float]:
        """The name with the largest sum of margins, and the least margin by which it won."""
        own: dict[str, list[float]] = {name: [] for name in names}
        for a, b in combinations(names, 2):
            margin = float(margins[self.duels[a, b]])
            own[a].append(margin)
            own[b].append(-margin)
        best = max(names, key=lambda name: sum(own[name]))
        return best, min(own[best], default=math.inf)

    def predict(self, text: str, table: np.ndarray) -> tuple[str, float]:
        if not self.families:
            return UNKNOWN, 0.0
        total, groups = np.zeros(len(self.duels)), 0
        for at in range(0, len(text), WHOLE):
            found = letter_groups(text[at:at + WHOLE], table)
            groups += len(found)
            if self.duels:
                total += self.weights[found].sum(axis=0)
        if not groups:
            return UNKNOWN, 0.0
        margins = total * SCALE / groups + (self.intercepts if self.duels else 0.0)
        family, far = self.winner(sorted(self.families), margins)
        language, near = self.winner(self.families[family], margins)
        return language, 1.0 / (1.0 + math.exp(-min(far, near, 50.0)))


def training_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` distinct texts of each language, chosen by a hash of the text, as letter frequencies."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = usable.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("count"))
    share = F.least(F.lit(1.0), F.lit(float(per_language)) / F.col("count"))
    chosen = usable.select("lang", "text").join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text").distinct()

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = letter_table()
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"], batch["text"]):
                for at in range(0, len(text), SNIPPET):
                    found, counts = np.unique(letter_groups(text[at:at + SNIPPET], table), return_counts=True)
                    if len(found):
                        rows.append((lang, found, counts * (SCALE / counts.sum())))
            yield pd.DataFrame(rows, columns=["lang", "groups", "shares"])

    vector = F.udf(lambda groups, shares: Vectors.sparse(FEATURES, groups, shares), VectorUDT())
    return in_small_batches(chosen).select("lang", "text").mapInPandas(
        frequencies, "lang string, groups array<int>, shares array<double>").select(
        "lang", vector("groups", "shares").alias("features"))


def train(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the documents that have both ``text`` and ``lang``."""
    # The sample is bounded, so a few tasks suffice for the many short steps of the training.
    sample = cut_lineage(training_sample(labelled, per_language)).coalesce(4)
    languages = sorted(row["lang"] for row in sample.select("lang").distinct().collect())
    families: dict[str, list[str]] = {}
    for language in languages:
        families.setdefault(family_of(language), []).append(language)
    contests = [(a, b, families[a], families[b]) for a, b in combinations(sorted(families), 2)]
    contests += [(a, b, [a], [b]) for members in families.values() for a, b in combinations(members, 2)]
    duels, weights, intercepts = {}, [], []
    for a, b, for_a, for_b in contests:
        rows = sample.where(F.col("lang").isin(for_a + for_b)).select(
            "features", F.col("lang").isin(for_a).cast("double").alias("label"))
        machine = LinearSVC(maxIter=12, regParam=0.01, standardization=False).fit(rows)
        duels[a, b] = len(weights)
        weights.append(machine.coefficients.toArray())
        intercepts.append(machine.intercept)
    if not duels:
        return LanguageModel(families)
    return LanguageModel(families, duels, np.array(weights, np.float32).T.copy(), np.array(intercepts))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1; 0.5 means undecided)."""
    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = letter_table()
        for texts in batches:
            yield pd.DataFrame([model.predict(text or "", table) for text in texts], columns=["lang", "score"])

    # Otherwise a filter on the prediction would predict a second time.
    predict = predict.asNondeterministic()
    return in_small_batches(docs).withColumn("_language", predict("text")).withColumns(
        {"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language")
