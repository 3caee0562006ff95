"""Reading raw log files (plain or compressed text) as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.lines import strip_line


def read_log_lines(spark: SparkSession, path: str, with_source: bool = False) -> DataFrame:
    """Read a file, folder or glob of text logs as ``value`` lines.

    Compressed files (``.gz``, ``.bz2`` ...) are read through Hadoop's codecs.
    As with any Spark file source, names starting with ``_`` or ``.`` are
    skipped, and sub-folders are only read when named ``key=value`` or
    matched by the glob. Each line loses one leading byte-order mark and one
    trailing carriage return. ``with_source`` adds the file path.
    """
    lines = spark.read.text(path)
    cols = [strip_line("value").alias("value")]
    if with_source:
        cols.append(F.col("_metadata.file_path").alias("source_file"))
    return lines.select(*cols)
