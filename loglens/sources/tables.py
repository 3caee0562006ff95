"""Readers for the log warehouse: one Parquet table per name in a folder.

Every reader selects only the columns a job names, so the Parquet scan
prunes the rest, and filters placed on the result reach the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.config import (
    DEFAULT_END_TIME,
    DEFAULT_ERROR_LINE_PATTERN,
    DEFAULT_LINE_PATTERN,
    DEFAULT_START_TIME,
    WORD_PATTERN,
)
from loglens.functions.lines import file_date, strip_line


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def shipped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``log_lines`` with each value cleaned of one byte-order mark and one trailing CR.

    Copies of a line are kept; see ``loglens.operators.dedup`` to collapse them.
    """
    return read_table(spark, tables_dir, "log_lines").withColumn("value", strip_line("value"))


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed file: ``file_id, file_path, file_host, log_date``.

    A file listed by several scans appears once; all listings share the path,
    and a non-null host wins over a null one.
    """
    files = read_table(spark, tables_dir, "log_files")
    return (
        files.groupBy("file_id")
        .agg(F.min("file_path").alias("file_path"), F.max("host").alias("file_host"))
        .withColumn("log_date", file_date("file_path"))
    )


@dataclass(frozen=True)
class AnalysisSetting:
    """Settings of one analysis run: patterns and the time-of-day interval."""

    setting_id: int = 1
    name: str = "default"
    line_pattern: str = DEFAULT_LINE_PATTERN
    error_line_pattern: str = DEFAULT_ERROR_LINE_PATTERN
    message_pattern: str | None = WORD_PATTERN
    start_time: str = DEFAULT_START_TIME
    end_time: str = DEFAULT_END_TIME


def analysis_setting(spark: SparkSession, tables_dir: str, setting_id: int = 1) -> AnalysisSetting:
    """Load one row of ``analysis_settings``; its patterns become plan literals.

    The table holds a handful of rows keyed by ``setting_id``, so the lookup
    brings a single row to the driver.
    """
    rows = (
        read_table(spark, tables_dir, "analysis_settings")
        .where(F.col("setting_id") == setting_id)
        .limit(1)
        .collect()
    )
    if not rows:
        raise KeyError(f"analysis setting {setting_id} not found")
    r = rows[0]
    return AnalysisSetting(
        setting_id=r["setting_id"],
        name=r["name"],
        line_pattern=r["line_pattern"],
        error_line_pattern=r["error_line_pattern"],
        message_pattern=r["message_pattern"],
        start_time=r["start_time"],
        end_time=r["end_time"],
    )
