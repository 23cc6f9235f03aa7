"""Quality rules as a ledger: every rule is evaluated once, its verdict kept as a bit.

The ledger has the measurements of each text and ``failed``, a number whose
bit i is set if rule i fails. A policy names the rules that count. Applying
another policy, or asking what one rule costs, reads only the bits.

Words are runs without ASCII white space. A NULL text has no words, and so
fails ``few_words``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = "[\\x20\\x09-\\x0D]+"
WORD_CHAR = "[^\\x20\\x09-\\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5


def rules() -> dict[str, Column]:
    """Name and failing condition of every rule. Rule i sets bit i, so rules are only ever added at the end."""
    return {
        "few_words": F.col("n_words") < 10,
        "repeated_words": 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
        "many_symbols": 100 * F.col("n_symbols") > 4 * F.col("word_chars"),
        "repeated_lines": 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
        "long_words": F.col("word_chars") > 25 * F.col("n_words"),
    }


POLICIES = {
    "base": ("few_words", "repeated_words"),
    "2": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "long_words"),
}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules look at.

    The steps are separate projections because later ones use the earlier
    arrays inside lambda functions, where an expression would be evaluated
    again for each element.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({
        "_words": F.filter(F.split(whole, BLANKS), lambda w: w != ""),
        "_lines": F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD_CHAR)),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
    })
    hashed = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(F.size("_words") >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("_words") - WINDOW),
            lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<long>")),
    })
    # Most texts repeat no window. Only for the others, sort the windows to bring equal ones together.
    ordered = hashed.withColumn("_ordered", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
        .otherwise(F.array().cast("array<struct<h: long, i: int>>")))
    starts = F.transform(F.filter("_ordered", lambda w, k: (
        F.coalesce(w["h"] == F.get("_ordered", k - 1)["h"], F.lit(False))
        | F.coalesce(w["h"] == F.get("_ordered", k + 1)["h"], F.lit(False)))), lambda w: w["i"])
    covered = F.aggregate(
        F.sort_array(starts),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda seen, at: F.struct((at + WINDOW).alias("end"),
                                  (seen["words"] + at + WINDOW - F.greatest(seen["end"], at)).alias("words")),
        lambda seen: seen["words"].cast("long"))
    return ordered.withColumn("n_repeat_words", covered).drop("_words", "_lines", "_windows", "_ordered")


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with its measurements and ``failed``, the bits of the rules that it fails."""
    bits = [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(rules().values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed + bit
    return measure(docs).withColumn("failed", failed.cast("long"))


def mask(policy: str) -> int:
    names = list(rules())
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that would pass without it."""
    patterns = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("failed")).count()
    names = list(rules())
    each = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).alias("bit"))
                               for rule in POLICIES[policy]]))
    return patterns.select("failed", "count", each.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failing_only_this"))
