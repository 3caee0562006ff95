"""Collapsing repeated deliveries of the same file line.

A shipper may deliver a line more than once, as an exact copy or re-sent
later. A line is identified by ``(file_id, line_no)`` and all its copies carry
the same text, so every column computed from the text is the same too.

The collapse is a hash aggregate on the key. Its map-side partial step
merges copies within each input partition before the shuffle, so even a line
copied millions of times sends one row per map task. Callers should project
to the narrow columns they need *before* collapsing (for example the parsed
level instead of the whole text), which keeps the shuffle small.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_KEY = ("file_id", "line_no")


def collapse_copies(
    df: DataFrame,
    key: Iterable[str] = LINE_KEY,
    host_col: str | None = "host",
    received_col: str | None = "received_at",
    copies_col: str | None = None,
) -> DataFrame:
    """One row per key.

    Columns derived from the line text are the same in every copy, so they
    join the key as grouping columns: the collapse stays a hash aggregate
    (no sort) and its partial step merges copies before the shuffle.
    ``host`` takes a non-null value when any copy has one (a string maximum,
    which Spark computes by sorting, so callers keep ``host`` only when they
    need it); ``received_at`` becomes the earliest arrival, renamed
    ``first_received_at``; ``copies`` (when named) counts the rows of the key.
    """
    key = list(key)
    derived = [c for c in df.columns if c not in key and c not in (host_col, received_col)]
    aggs = []
    if host_col in df.columns:
        aggs.append(F.max(host_col).alias(host_col))
    if received_col in df.columns:
        aggs.append(F.min(received_col).alias("first_received_at"))
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    if not aggs:
        return df.select(*key, *derived).distinct()
    return df.groupBy(*key, *derived).agg(*aggs)
