"""loglens: log analytics as Spark DataFrame jobs.

Raw log lines are parsed with a configurable Java regular expression into
time, thread, level, logger and message columns, then summarised into the
classic reports (messages per level in a time-of-day interval, ERROR messages
per hour and their ranking, messages per level, longest message per level),
plus data-quality, timeline, run-bookkeeping, synthetic-data and streaming
jobs built from the same pieces.

Layout:

- ``loglens.functions``: Column expressions (line clean-up, clocks, lengths,
  rendering, saved-report lines).
- ``loglens.sources`` / ``loglens.sinks``: readers and writers.
- ``loglens.operators``: DataFrame-in, DataFrame-out building blocks.
- ``loglens.plans``: whole jobs over a folder of tables, one function per job.
- ``loglens.streaming``: Structured Streaming versions of the jobs.
"""

from loglens.config import (
    DEFAULT_END_TIME,
    DEFAULT_ERROR_LINE_PATTERN,
    DEFAULT_LINE_PATTERN,
    DEFAULT_START_TIME,
    TOKEN_PATTERN,
    WORD_PATTERN,
)

__all__ = [
    "DEFAULT_END_TIME",
    "DEFAULT_ERROR_LINE_PATTERN",
    "DEFAULT_LINE_PATTERN",
    "DEFAULT_START_TIME",
    "TOKEN_PATTERN",
    "WORD_PATTERN",
]
