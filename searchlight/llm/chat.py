"""Conversations as training texts that can be read back without loss.

A turn becomes ``<|im_start|>role``, a line break, the text and ``<|im_end|>``.
Each rendered turn is parsed again. If role and text do not come back as they
were, or the text holds a control string of this or another common template,
the control strings are escaped and the turn is parsed once more; a turn that
still differs stops the job.

Escaping puts a ``~`` behind the first character of a control string
(``<~/s>``). A text that already has such a form gets one more, so unescaping,
which takes one away, restores every text.

Turns are ordered by ``turn``, then role and text. NULL roles and texts count
as empty, a NULL ``conv_id`` is a conversation of its own, and repeated rows
are repeated turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
REST = r"(/?s>|/?INST\]|\|im_start\|>|\|im_end\|>|</?SYS>>)"
CONTROL = rf"([<\[]){REST}"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(~*){REST}", "$1~$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])~(~*){REST}", "$1$2$3")


def role_field(role: Column) -> Column:
    """A role on one line: a line break would end it early."""
    return escape(F.replace(F.replace(role, F.lit("~"), F.lit("~0")), F.lit("\n"), F.lit("~1")))


def read_role(field: Column) -> Column:
    return F.replace(F.replace(unescape(field), F.lit("~1"), F.lit("\n")), F.lit("~0"), F.lit("~"))


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role_field(role), F.lit("\n"), text, F.lit(CLOSE))


def parse_body(body: Column) -> Column:
    """Role and text of what stands between two turn ends; NULL if it is not one well-formed turn."""
    inner = F.substring(body, F.lit(len(OPEN) + 1), F.length(body))
    line = F.instr(inner, "\n")
    text = F.substring(inner, line + 1, F.length(inner))
    return F.when(F.startswith(body, F.lit(OPEN)) & (line > 0) & ~inner.rlike(CONTROL), F.struct(
        read_role(F.substring(inner, F.lit(1), line - 1)).alias("role"), unescape(text).alias("text")))


def bodies(formatted: Column) -> Column:
    """What stands before each turn end."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.slice(parts, F.lit(1), F.size(parts) - 1)


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    return F.transform(bodies(formatted), parse_body)


def round_trip(formatted: Column, role: Column, text: Column) -> Column:
    """Whether one rendered turn is read back as exactly this role and text."""
    return parse(formatted).eqNullSafe(F.array(F.struct(role.alias("role"), text.alias("text"))))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, n_turns, loss_spans)``, one row per conversation.

    ``loss_spans`` are the code point ranges (start, end) of ``formatted`` to
    learn from: the texts of the assistant.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    role, text = F.col("role"), F.col("text")
    plain = rows.withColumn("piece", render(role, text))
    safe = plain.withColumn("piece", F.when(round_trip(F.col("piece"), role, text), F.col("piece"))
                            .otherwise(render(role, escape(text))))
    checked = safe.withColumn("piece", F.when(round_trip(F.col("piece"), role, text), F.col("piece"))
                              .otherwise(F.raise_error(F.lit("a turn can not be read back from its rendering"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    size = F.length("piece")
    placed = checked.select(
        "conv_id", "piece", "role", F.row_number().over(order).alias("place"),
        (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size).alias("at"))
    start = F.col("at") + F.instr("piece", "\n")
    end = F.col("at") + size - len(CLOSE)
    learned = F.when(F.col("role") == LEARNED_ROLE, F.struct(start.alias("start"), end.alias("end")))
    return placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
        F.count(F.lit(1)).alias("n_turns"),
        F.sort_array(F.collect_list(learned)).alias("loss_spans"),
    ).select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), "n_turns", "loss_spans")


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, one after the other."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
