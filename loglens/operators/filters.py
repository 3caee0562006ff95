"""Record filters: level, message pattern and time-of-day interval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.config import DEFAULT_END_TIME, DEFAULT_START_TIME, WORD_PATTERN
from loglens.functions.clock import is_valid_clock, is_valid_clock_text


def filter_level(logs: DataFrame, level: str = "ERROR") -> DataFrame:
    """Keep records whose level is exactly ``level`` (case-sensitive)."""
    return logs.where(F.col("level") == level)


def message_matches(message: str | Column, pattern: str | None = WORD_PATTERN) -> Column:
    """True when ``pattern`` occurs anywhere in the message; a null pattern accepts all."""
    m = F.col(message) if isinstance(message, str) else message
    if pattern is None:
        return F.lit(True)
    return m.rlike(pattern)


def filter_message(logs: DataFrame, pattern: str | None = WORD_PATTERN) -> DataFrame:
    """Keep a record, once, when the pattern occurs anywhere in its message."""
    return logs.where(message_matches("message", pattern))


def check_interval(start: str, end: str) -> None:
    if not is_valid_clock_text(start) or not is_valid_clock_text(end):
        raise ValueError(f"interval bounds must be HH:mm:ss.SSS clocks, got {start!r} and {end!r}")


def in_interval(log_time: str | Column, start: str, end: str) -> Column:
    """``start < log_time < end`` as fixed-width text, for valid clocks only.

    Both ends are exclusive and the interval does not wrap past midnight, so
    ``start >= end`` selects nothing.
    """
    check_interval(start, end)
    t = F.col(log_time) if isinstance(log_time, str) else log_time
    return is_valid_clock(t) & (t > F.lit(start)) & (t < F.lit(end))


def filter_time_of_day(
    logs: DataFrame,
    start: str = DEFAULT_START_TIME,
    end: str = DEFAULT_END_TIME,
    on_invalid: str = "drop",
) -> DataFrame:
    """Keep records strictly inside the interval.

    ``on_invalid="drop"`` leaves out impossible clocks such as ``99:00:00.000``;
    ``"error"`` fails the job on the first one instead.
    """
    check_interval(start, end)
    t = F.col("log_time")
    if on_invalid == "error":
        checked = F.when(~is_valid_clock(t), F.raise_error(F.concat(F.lit("invalid clock: "), t))).otherwise(F.lit(True))
        return logs.where(checked & (t > F.lit(start)) & (t < F.lit(end)))
    if on_invalid != "drop":
        raise ValueError("on_invalid must be 'drop' or 'error'")
    return logs.where(in_interval(t, start, end))
