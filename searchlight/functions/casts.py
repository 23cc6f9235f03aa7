"""Typed casts of landed text columns.

All casts are strict: under ANSI mode text that is not a valid value fails
the job instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_to_bool(col: str | Column) -> Column:
    """``true``/``false`` text in any case to a boolean; NULL stays NULL.

    A plain cast would also take ``yes``, ``1`` or ``t``. Any other text is
    therefore marked first, which the cast rejects. Both steps give NULL for
    NULL only, so a filter on the result still reaches the scan.
    """
    text = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(text, "^(?!(?i:true|false)\\z)", "not true or false: ").cast("boolean")


def wallclock_timestamp(col: str | Column) -> Column:
    """ISO local date-time text to ``timestamp_ntz``, dropping any UTC offset.

    ``2024-07-01T00:30:00+01:00`` becomes ``2024-07-01 00:30:00``: the
    wall-clock time is kept as written, not shifted to another zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("timestamp_ntz")


def month_key(ts: str | Column) -> Column:
    """``yyyy-MM`` text of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM")
