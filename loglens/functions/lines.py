"""Clean-up of raw shipped lines and facts taken from file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(value: str | Column) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return.

    Nothing else changes: no trimming and no Unicode normalisation. Plain
    prefix and suffix tests keep this cheaper than a regular expression.
    """
    v = _col(value)
    no_bom = F.when(v.startswith(BYTE_ORDER_MARK), v.substr(F.lit(2), F.length(v))).otherwise(v)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def file_date(file_path: str | Column) -> Column:
    """The ``YYYY-MM-DD`` date in the file name of a path, as a date; null when absent or impossible."""
    name = F.substring_index(_col(file_path), "/", -1)
    text = F.regexp_extract(name, r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))
