"""The four analysis reports as grouped aggregations, plus their orderings.

Each is a partial hash aggregate per map task followed by a final aggregate
after a shuffle of one row per key and task, so few keys never cause skew.
Counts are 64-bit. A key with no record has no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.config import DEFAULT_END_TIME, DEFAULT_START_TIME, WORD_PATTERN
from loglens.functions.clock import hour_bucket
from loglens.functions.text import message_length
from loglens.operators.filters import filter_level, filter_message, filter_time_of_day


def level_counts(logs: DataFrame) -> DataFrame:
    """Messages per level, no filter: ``level, message_count``."""
    return logs.groupBy("level").agg(F.count(F.lit(1)).alias("message_count"))


def level_counts_in_interval(
    logs: DataFrame,
    start: str = DEFAULT_START_TIME,
    end: str = DEFAULT_END_TIME,
    pattern: str | None = WORD_PATTERN,
    on_invalid: str = "drop",
) -> DataFrame:
    """Matching messages per level strictly inside a time-of-day interval.

    ``on_invalid="error"`` fails on an impossible clock instead of leaving its record out.
    """
    return level_counts(filter_time_of_day(filter_message(logs, pattern), start, end, on_invalid))


def hourly_error_counts(logs: DataFrame, pattern: str | None = WORD_PATTERN, level: str = "ERROR") -> DataFrame:
    """Matching ERROR messages per hour of day, all days together: ``hour, error_count``."""
    errors = filter_message(filter_level(logs, level), pattern)
    return errors.groupBy(hour_bucket("log_time").alias("hour")).agg(F.count(F.lit(1)).alias("error_count"))


def max_message_length(logs: DataFrame, pattern: str | None = WORD_PATTERN) -> DataFrame:
    """Greatest whole-message length (UTF-16 units) per level among matching records."""
    return (
        filter_message(logs, pattern)
        .groupBy("level")
        .agg(F.max(message_length("message")).alias("max_length"))
    )


def rank_error_hours(hourly: DataFrame, with_rank: bool = False) -> DataFrame:
    """All hours by descending count, ties by ascending hour; no limit.

    The input has at most one row per hour, so the optional ``rank`` comes
    from a window over that small result.
    """
    ordered = hourly.orderBy(F.desc("error_count"), F.asc("hour"))
    if not with_rank:
        return ordered
    w = Window.orderBy(F.desc("error_count"), F.asc("hour"))
    return hourly.withColumn("rank", F.row_number().over(w)).orderBy("rank")


def order_report(report: DataFrame) -> DataFrame:
    """Order a two-column report by its key, as the part files are."""
    return report.orderBy(report.columns[0])
