"""Parsing of saved report lines, which are headerless ``key,count`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed report line: a key without comma or blank, one comma, and a
# count made of an optional minus sign and ASCII digits.
REPORT_LINE = r"^[^,\s]+,-?[0-9]+\z"
# A well-formed hourly report line: two digits, a comma and a count.
HOURLY_REPORT_LINE = r"^[0-9]{2},-?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_key(value: str | Column) -> Column:
    return F.substring_index(_col(value), ",", 1)


def report_count(value: str | Column) -> Column:
    """The count after the comma as a 64-bit integer; null when it does not fit."""
    return F.substring_index(_col(value), ",", -1).try_cast("long")


def valid_report_line(value: str | Column, line_pattern: str = REPORT_LINE) -> Column:
    """True when the line is well formed and its count fits in 64 bits."""
    v = _col(value)
    return F.coalesce(v.rlike(line_pattern) & report_count(v).isNotNull(), F.lit(False))
