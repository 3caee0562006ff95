"""Writing and reading report files: headerless ``key,count`` CSV, one folder per report."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from loglens.sinks.files import commit_folder, set_aside


def write_report(
    report: DataFrame,
    path: str,
    order_by: Sequence[str | Column] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write a two-column report as one headerless CSV file in ``path``.

    Reports hold one row per key (levels or hours), so a single ordered
    partition is small. An existing folder is an error unless ``mode`` says
    otherwise.
    """
    order = list(order_by) if order_by else [report.columns[0]]
    (
        report.repartition(1)
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .option("header", False)
        .csv(path)
    )


def write_report_atomically(
    spark: SparkSession,
    report: DataFrame,
    path: str,
    order_by: Sequence[str | Column] | None = None,
) -> None:
    """Write to a fresh staging folder beside ``path``, then rename it into place.

    A job stopped half-way leaves only its own staging folder, never a
    partial ``path``.
    """
    parent, name = os.path.split(path.rstrip("/"))
    staging = os.path.join(parent, "_staging", f"{name}-{uuid.uuid4().hex[:12]}")
    write_report(report, staging, order_by)
    commit_folder(spark, staging, path)


def replace_report(
    spark: SparkSession,
    report: DataFrame,
    path: str,
    order_by: Sequence[str | Column] | None = None,
) -> None:
    """Publish a new version of a report at a fixed path; the version before it is kept in ``_previous``."""
    parent, name = os.path.split(path.rstrip("/"))
    staging = os.path.join(parent, "_staging", f"{name}-{uuid.uuid4().hex[:12]}")
    write_report(report, staging, order_by)
    set_aside(spark, path, "_previous")
    commit_folder(spark, staging, path)


def read_report(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read a report back with the key as text (``09`` stays ``09``) and a 64-bit count.

    A malformed line fails the read.
    """
    return spark.read.csv(path, schema=f"`{key}` string, `{value}` long", mode="FAILFAST", header=False)
