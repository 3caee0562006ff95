"""Column expressions shared by the jobs; all are built-in Spark functions."""

from loglens.functions.clock import (
    clock_millis,
    event_time,
    hour_bucket,
    is_valid_clock,
    time_of_day,
)
from loglens.functions.lines import file_date, strip_line
from loglens.functions.reports import report_count, report_key, valid_report_line
from loglens.functions.text import (
    code_points,
    format_log_line,
    mask_digits,
    message_length,
)

__all__ = [
    "clock_millis",
    "code_points",
    "event_time",
    "file_date",
    "format_log_line",
    "hour_bucket",
    "is_valid_clock",
    "mask_digits",
    "message_length",
    "report_count",
    "report_key",
    "strip_line",
    "time_of_day",
    "valid_report_line",
]
