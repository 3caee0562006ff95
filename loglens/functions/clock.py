"""Time-of-day handling for ``HH:mm:ss.SSS`` clock strings.

Clocks stay fixed-width strings: they sort chronologically as text, and
avoiding timestamp parsing keeps impossible clocks such as ``99:00:00.000``
from failing a job under ANSI mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A possible clock: hour 00-23, minute and second 00-59, three millisecond digits.
VALID_CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z"
_VALID_CLOCK_RE = re.compile(VALID_CLOCK[:-2])


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_clock_text(text: str | None) -> bool:
    """Driver-side check of a configured interval bound."""
    return text is not None and _VALID_CLOCK_RE.fullmatch(text) is not None


def is_valid_clock(log_time: str | Column) -> Column:
    """True for a possible clock value, false otherwise (also for null)."""
    return F.coalesce(_col(log_time).rlike(VALID_CLOCK), F.lit(False))


def time_of_day(log_time: str | Column) -> Column:
    """The clock string when it is a possible time of day, else null."""
    t = _col(log_time)
    return F.when(is_valid_clock(t), t)


def hour_bucket(log_time: str | Column) -> Column:
    """Hour of day as written: the first two characters, leading zero kept, not validated."""
    return F.substring(_col(log_time), 1, 2)


def clock_millis(log_time: str | Column) -> Column:
    """Milliseconds since midnight for a valid clock, null otherwise."""
    t = _col(log_time)
    millis = (
        F.substring(t, 1, 2).cast("long") * 3_600_000
        + F.substring(t, 4, 2).cast("long") * 60_000
        + F.substring(t, 7, 2).cast("long") * 1_000
        + F.substring(t, 10, 3).cast("long")
    )
    return F.when(is_valid_clock(t), millis)


def event_time(log_date: str | Column, log_time: str | Column) -> Column:
    """Timestamp (without time zone) of a clock on a calendar day; null for a bad clock or missing day."""
    d = _col(log_date)
    t = _col(log_time)
    ts = F.make_timestamp_ntz(
        F.year(d),
        F.month(d),
        F.dayofmonth(d),
        F.substring(t, 1, 2).cast("int"),
        F.substring(t, 4, 2).cast("int"),
        F.substring(t, 7, 6).cast("decimal(8,6)"),
    )
    return F.when(is_valid_clock(t) & d.isNotNull(), ts)
