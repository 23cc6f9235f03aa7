"""Column-name normalisation for landed attribute bags and worksheet headers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def attribute_name(name: str) -> str:
    """Feature attribute names: upper-case, then ``__`` to ``_``, then space to ``_``."""
    return name.upper().replace("__", "_").replace(" ", "_")


def header_name(name: str) -> str:
    """Worksheet headers: strip, upper-case, space to ``_``, drop ``( ) ,``, ``%`` to ``PCT``."""
    out = name.strip().upper().replace(" ", "_")
    for ch in "(),":
        out = out.replace(ch, "")
    return out.replace("%", "PCT")


def rename_all(df: DataFrame, rule) -> DataFrame:
    """Rename every column of ``df`` by ``rule``; two columns mapping to one name is an error."""
    new = [rule(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both normalise to {n!r}")
        seen[n] = old
    return df.toDF(*new)
