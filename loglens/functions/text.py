"""Message measurements and rendering of records as log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_length(message: str | Column) -> Column:
    """Length in UTF-16 code units, as a JVM string measures it.

    Characters outside the Basic Multilingual Plane count two, everything
    else one. Spark's own ``length`` counts code points instead.
    """
    return (F.octet_length(F.encode(_col(message), "UTF-16BE")) / 2).cast("long")


def code_points(message: str | Column) -> Column:
    """Number of Unicode code points."""
    return F.length(_col(message)).cast("long")


def format_log_line(
    log_time: str | Column,
    thread: str | Column,
    level: str | Column,
    logger: str | Column | None,
    message: str | Column,
) -> Column:
    """Render a record as ``time [thread] LEVEL logger$ - message``, or without a logger as ``time [thread] LEVEL  - message``.

    The level is padded on the right to five characters and never cut. A null
    thread or message renders as empty, line breaks in a message as blanks. A
    null time, level or logger has no rendering and fails the job.
    """

    def given(name: str, part: Column) -> Column:
        return F.coalesce(part, F.raise_error(F.lit(f"a record without {name} can't be rendered")))

    names = F.lit("") if logger is None else F.concat(F.lit(" "), given("a logger", _col(logger)), F.lit("$"))
    return F.format_string(
        "%s [%s] %-5s%s - %s",
        given("a time", _col(log_time)),
        F.coalesce(_col(thread), F.lit("")),
        given("a level", _col(level)),
        names,
        F.regexp_replace(F.coalesce(_col(message), F.lit("")), r"\R", " "),
    )


def mask_digits(message: str | Column, mask: str = "<*>") -> Column:
    """Replace every maximal run of ASCII digits by ``mask``."""
    return F.regexp_replace(_col(message), "[0-9]+", mask)
