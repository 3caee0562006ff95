"""DataFrame-in, DataFrame-out building blocks."""

from loglens.operators.aggregates import (
    hourly_error_counts,
    level_counts,
    level_counts_in_interval,
    max_message_length,
    order_report,
    rank_error_hours,
)
from loglens.operators.dedup import collapse_copies
from loglens.operators.filters import filter_level, filter_message, filter_time_of_day
from loglens.operators.parse import parse_logs, unparsed_lines
from loglens.operators.render import format_log_lines
from loglens.operators.sketches import heavy_hitters

__all__ = [
    "collapse_copies",
    "filter_level",
    "filter_message",
    "filter_time_of_day",
    "format_log_lines",
    "heavy_hitters",
    "hourly_error_counts",
    "level_counts",
    "level_counts_in_interval",
    "max_message_length",
    "order_report",
    "parse_logs",
    "rank_error_hours",
    "unparsed_lines",
]
