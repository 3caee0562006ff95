"""Rendering parsed records back into log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loglens.functions.text import format_log_line


def format_log_lines(logs: DataFrame, with_logger: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Records as ``value`` lines in the standard layout: ``time [thread] LEVEL logger$ - message``.

    The level is padded to five characters. Without the logger the layout is
    ``time [thread] LEVEL  - message``, which the default pattern rejects.
    ``keep`` lists columns to carry along (for example a date to partition by).
    """
    line = format_log_line("log_time", "thread", "level", "logger" if with_logger else None, "message").alias("value")
    return logs.select(*(keep or []), line)
