"""Parsing log lines into records with a five-group Java regular expression.

Groups 1 to 5 are time of day, thread, level, logger and message. Spark's
regular expressions are Java's: ``\\d``, ``\\w`` and ``\\s`` are ASCII, and
``.`` stops at line terminators (``\\n``, ``\\r``, U+0085, U+2028, U+2029),
so a message ends before the first of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.config import DEFAULT_LINE_PATTERN

RECORD_FIELDS = ("log_time", "thread", "level", "logger", "message")


def anchored(pattern: str) -> str:
    """Make a pattern match only at the start of the line, keeping its group numbers."""
    return f"^(?:{pattern})"


def line_matches(value: str | Column, line_pattern: str = DEFAULT_LINE_PATTERN) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.rlike(anchored(line_pattern))


def record_fields(value: str | Column, line_pattern: str = DEFAULT_LINE_PATTERN) -> dict[str, Column]:
    """The five record fields as extraction expressions over ``value``.

    Unused fields cost nothing: column pruning drops their extraction.
    """
    v = F.col(value) if isinstance(value, str) else value
    p = anchored(line_pattern)
    return {name: F.regexp_extract(v, p, i) for i, name in enumerate(RECORD_FIELDS, start=1)}


def parse_logs(lines: DataFrame, line_pattern: str = DEFAULT_LINE_PATTERN, value_col: str = "value") -> DataFrame:
    """Keep lines that fit the layout and add the five record fields.

    Lines that do not match are dropped; other columns pass through.
    The match decides, never the extracted text, since a valid record may
    have an empty message.
    """
    return lines.where(line_matches(value_col, line_pattern)).withColumns(record_fields(value_col, line_pattern))


def unparsed_lines(lines: DataFrame, line_pattern: str = DEFAULT_LINE_PATTERN, value_col: str = "value") -> DataFrame:
    """The complement of ``parse_logs``: lines that do not fit the layout."""
    return lines.where(~line_matches(value_col, line_pattern))


def with_parse_flag(lines: DataFrame, line_pattern: str = DEFAULT_LINE_PATTERN, value_col: str = "value") -> DataFrame:
    """Add ``parsed`` (boolean) and the record fields, null where the line does not fit."""
    ok = line_matches(value_col, line_pattern)
    fields = {name: F.when(F.col("parsed"), c) for name, c in record_fields(value_col, line_pattern).items()}
    return lines.withColumn("parsed", ok).withColumns(fields)
