"""Scalar extraction from JSON text columns.

Objects are parsed once per row with an explicit schema whose leaves are
text; leaves are then cast to their types. Quoted and bare numbers are both
read (a bare number keeps its JSON text), a missing path or JSON null gives
NULL, and malformed text fails the job (``FAILFAST``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"mode": "FAILFAST"}


def parse(col: str | Column, schema: str) -> Column:
    """Parse JSON text with ``schema``; NULL text gives NULL, malformed text raises."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, schema, STRICT)


def path(parsed: str | Column, json_path: str, type_name: str) -> Column:
    """Field ``a.b`` of a parsed struct, cast to ``type_name`` (strictly, under ANSI mode)."""
    v = F.col(parsed) if isinstance(parsed, str) else parsed
    for part in json_path.split("."):
        v = v[part]
    return v.cast(type_name)
