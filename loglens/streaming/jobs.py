"""Structured Streaming jobs over log lines landing as Parquet files in a folder.

Every job reads the landing folder as a file stream (oldest files first,
``files_per_trigger`` files per micro-batch) and handles each micro-batch in
``foreachBatch``:

1. repeated deliveries are dropped by a stateful operator (``first_deliveries``),
   whose memory of seen lines lies in Spark's state store; only lines never
   delivered before come out, each at its earliest arrival;
2. the job turns those new lines into increments and folds them into its
   result tables (``ResultTables``), versioned by the batch's epoch.

Spark's checkpoint records which files each epoch read and which lines were seen;
a restarted query replays an unfinished epoch with the same id, and every write
of that epoch is skipped if it was already committed. Together this gives
exactly-once results across restarts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.config import ship_package
from loglens.functions.clock import event_time, is_valid_clock
from loglens.functions.lines import strip_line
from loglens.operators.parse import parse_logs, unparsed_lines
from loglens.plans.tasks import REPORT_COLUMNS, REPORT_NAMES, report_order, report_summary, reports_from_summary, summary_columns
from loglens.sinks.reports import read_report, replace_report
from loglens.sources.tables import AnalysisSetting
from loglens.streaming.dedup import first_deliveries
from loglens.streaming.results import ResultTables

LINE_SCHEMA = "file_id long, line_no long, host string, value string, received_at timestamp_ntz"
Handler = Callable[[DataFrame, int, ResultTables, DataFrame], None]


def line_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Shipped lines as a stream, oldest landed files first."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )


def run_incremental(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    handler: Handler,
    files_per_trigger: int = 1,
) -> None:
    """Process everything that has landed so far, then stop (``availableNow``).

    Calling it again later continues from the checkpoint in ``work_dir``.
    """
    ship_package(spark)
    tables = ResultTables(spark, os.path.join(work_dir, "state"))

    def each(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            batch.count()  # brings the state forward even where the results of a replayed epoch exist already
            new_lines = batch.withColumnRenamed("received_at", "stored_at").withColumn("value", strip_line("value"))
            handler(new_lines, epoch, tables, batch)
        finally:
            batch.unpersist()

    query = (
        first_deliveries(line_stream(spark, source_dir, files_per_trigger))
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` on local disk for as long as a handler needs them, so that several writes compute them once."""
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def state_tables(spark: SparkSession, work_dir: str) -> ResultTables:
    return ResultTables(spark, os.path.join(work_dir, "state"))


# -- per-level counts -------------------------------------------------------

LEVEL_COUNTS_SCHEMA = "level string, message_count long"


def level_counts_handler(setting: AnalysisSetting) -> Handler:
    """Add the new records' levels to the running per-level counts."""

    def handle(new_lines: DataFrame, epoch: int, tables: ResultTables, batch: DataFrame) -> None:
        if tables.has("level_counts", epoch):
            return
        inc = parse_logs(new_lines, setting.line_pattern).groupBy("level").agg(F.count(F.lit(1)).alias("message_count"))
        prev = tables.latest("level_counts", LEVEL_COUNTS_SCHEMA, before=epoch)
        cur = prev.unionByName(inc).groupBy("level").agg(F.sum("message_count").cast("long").alias("message_count"))
        tables.write("level_counts", epoch, cur.coalesce(1))

    return handle


def level_counts_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return state_tables(spark, work_dir).latest("level_counts", LEVEL_COUNTS_SCHEMA)


# -- parse into a records table -------------------------------------------------

RECORDS_SCHEMA = (
    "file_id long, line_no long, log_time string, thread string, level string, logger string, "
    "message string, first_received_at timestamp_ntz"
)
QUARANTINE_SCHEMA = "file_id long, line_no long, value string, first_received_at timestamp_ntz"


def parse_to_store_handler(setting: AnalysisSetting) -> Handler:
    """Append the new lines' records to ``records`` and the unparsed lines to ``quarantine``."""

    def handle(new_lines: DataFrame, epoch: int, tables: ResultTables, batch: DataFrame) -> None:
        lines = new_lines.withColumnRenamed("stored_at", "first_received_at")
        recs = parse_logs(lines, setting.line_pattern).select(
            "file_id", "line_no", "log_time", "thread", "level", "logger", "message", "first_received_at"
        )
        tables.write("records", epoch, recs)
        bad = unparsed_lines(lines, setting.line_pattern).select("file_id", "line_no", "value", "first_received_at")
        tables.write("quarantine", epoch, bad)

    return handle


def records_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return state_tables(spark, work_dir).read("records", RECORDS_SCHEMA)


def quarantine_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return state_tables(spark, work_dir).read("quarantine", QUARANTINE_SCHEMA)


# -- timed ERROR records --------------------------------------------------------


PENDING_SCHEMA = "file_id long, line_no long, host string, log_time string, stored_at timestamp_ntz"
Manifest = Callable[[], DataFrame]


def _placed_errors(new_lines: DataFrame, setting: AnalysisSetting, manifest: Manifest, tables: ResultTables, epoch: int) -> DataFrame:
    """ERROR records with valid clocks, new ones and waiting ones, with their file's host and day; ``listed`` is null without a file.

    A line can arrive before its file is listed. Such records wait in the table
    ``pending`` and come out with the first batch that finds their file in the
    manifest, which is read anew for each batch.
    """
    recs = parse_logs(new_lines, setting.line_pattern).where(
        (F.col("level") == "ERROR") & is_valid_clock("log_time")
    )
    waiting = tables.latest("pending", PENDING_SCHEMA, before=epoch)
    files = manifest().select("file_id", "file_host", "log_date", F.lit(True).alias("listed"))
    return recs.select(*waiting.columns).unionByName(waiting).join(files, "file_id", "left")


def _timed_errors(placed: DataFrame, tables: ResultTables, epoch: int) -> DataFrame:
    """The placed errors of listed files, with ``event_time`` and host; the others are written to ``pending``."""
    pending = placed.where(F.col("listed").isNull())
    tables.write("pending", epoch, pending.select("file_id", "line_no", "host", "log_time", "stored_at"))
    return (
        placed.where("listed")
        .withColumn("event_time", event_time("log_date", "log_time"))
        .where(F.col("event_time").isNotNull())
        .withColumn("host", F.coalesce("file_host", "host"))
    )


OPEN_SCHEMA = "host string, hour_start timestamp_ntz, errors long"
LATE_SCHEMA = "file_id long, line_no long, host string, event_time timestamp_ntz, received_at timestamp_ntz, delay_seconds long"
PROGRESS_SCHEMA = "max_received_at timestamp_ntz"


def hourly_error_handler(setting: AnalysisSetting, manifest: Manifest, allowed_delay_hours: int = 2) -> Handler:
    """Count on-time ERROR records per host and event hour; set late ones aside; emit final hours.

    A record is late when it first arrived more than ``allowed_delay_hours``
    after its event time. Lines arrive in time order, so once the latest
    arrival passes an hour's end plus the allowed delay, that hour can no
    longer change and moves from ``open`` to the append-only ``final``. Only
    records whose file was listed later still add to it.
    """
    allowed_us = allowed_delay_hours * 3600 * 1_000_000

    def handle(new_lines: DataFrame, epoch: int, tables: ResultTables, batch: DataFrame) -> None:
        if tables.has("progress", epoch):
            return
        with kept(_placed_errors(new_lines, setting, manifest, tables, epoch)) as placed:
            timed = _timed_errors(placed, tables, epoch)
            delay = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("stored_at"))
            timed = timed.withColumn("delay_us", delay)
            tables.write(
                "late",
                epoch,
                timed.where(F.col("delay_us") > allowed_us).select(
                    "file_id",
                    "line_no",
                    "host",
                    "event_time",
                    F.col("stored_at").alias("received_at"),
                    F.floor(F.col("delay_us") / 1_000_000).cast("long").alias("delay_seconds"),
                ),
            )
            inc = (
                timed.where(F.col("delay_us") <= allowed_us)
                .groupBy("host", F.window("event_time", "1 hour")["start"].alias("hour_start"))
                .agg(F.count(F.lit(1)).alias("errors"))
            )
            prev_open = tables.latest("open", OPEN_SCHEMA, before=epoch)
            merged = prev_open.unionByName(inc).groupBy("host", "hour_start").agg(F.sum("errors").cast("long").alias("errors"))
            prev_max = tables.latest("progress", PROGRESS_SCHEMA, before=epoch).agg(F.max("max_received_at")).collect()[0][0]
            batch_max = batch.agg(F.max("received_at")).collect()[0][0]
            horizon = max([t for t in (prev_max, batch_max) if t is not None], default=None)
            if horizon is not None:
                closes = F.timestamp_add("HOUR", F.lit(1 + allowed_delay_hours), F.col("hour_start"))
                done = closes < F.lit(horizon.isoformat(sep=" ")).cast("timestamp_ntz")
                tables.write("final", epoch, merged.where(done))
                tables.write("open", epoch, merged.where(~done))
            else:
                tables.write("final", epoch, merged.where(F.lit(False)))
                tables.write("open", epoch, merged)
        tables.write("progress", epoch, batch.sparkSession.createDataFrame([(horizon,)], PROGRESS_SCHEMA))

    return handle


def hourly_error_result(spark: SparkSession, work_dir: str, flush: bool = True) -> DataFrame:
    """Emitted hours; with ``flush`` (input has ended) the still open hours too."""
    tables = state_tables(spark, work_dir)
    final = tables.read("final", OPEN_SCHEMA)
    if flush:
        final = final.unionByName(tables.latest("open", OPEN_SCHEMA))
    return final.groupBy("host", "hour_start").agg(F.sum("errors").alias("errors"))


def late_result(spark: SparkSession, work_dir: str) -> DataFrame:
    return state_tables(spark, work_dir).read("late", LATE_SCHEMA)


# -- alerts -------------------------------------------------------------------

WINDOW_SCHEMA = "host string, window_start timestamp_ntz, errors long, alerted boolean"
ALERT_SCHEMA = "host string, window_start timestamp_ntz, errors long"


def error_alert_handler(setting: AnalysisSetting, manifest: Manifest, threshold: int = 20, minutes: int = 5) -> Handler:
    """Keep ERROR counts per host and fixed ``minutes`` window; raise each window's alert once."""

    def handle(new_lines: DataFrame, epoch: int, tables: ResultTables, batch: DataFrame) -> None:
        if tables.has("windows", epoch):
            return
        with kept(_placed_errors(new_lines, setting, manifest, tables, epoch)) as placed:
            timed = _timed_errors(placed, tables, epoch)
            inc = timed.groupBy("host", F.window("event_time", f"{minutes} minutes")["start"].alias("window_start")).agg(
                F.count(F.lit(1)).alias("errors")
            )
            prev = tables.latest("windows", WINDOW_SCHEMA, before=epoch)
            merged = (
                prev.unionByName(inc.withColumn("alerted", F.lit(False)))
                .groupBy("host", "window_start")
                .agg(F.sum("errors").cast("long").alias("errors"), F.max("alerted").alias("alerted"))
            )
            fire = (F.col("errors") >= threshold) & ~F.col("alerted")
            tables.write("alerts", epoch, merged.where(fire).select("host", "window_start", "errors"))
            tables.write("windows", epoch, merged.withColumn("alerted", F.col("alerted") | fire))

    return handle


def alerts_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Alerts as raised; a window's count is the one at the time it fired."""
    return state_tables(spark, work_dir).read("alerts", ALERT_SCHEMA)


def alert_counts_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Alerted windows with their final counts."""
    windows = state_tables(spark, work_dir).latest("windows", WINDOW_SCHEMA)
    return windows.where("alerted").select("host", "window_start", "errors")


# -- the five reports, kept current --------------------------------------------

SUMMARY_SCHEMA = "level string, hour string, matches boolean, inside boolean, n long, max_length long"


def run_reports_handler(setting: AnalysisSetting, reports_root: str) -> Handler:
    """Fold new records into the report summary and replace the five reports in ``reports_root/<report>``."""

    def handle(new_lines: DataFrame, epoch: int, tables: ResultTables, batch: DataFrame) -> None:
        recs = parse_logs(new_lines, setting.line_pattern).withColumns(summary_columns(setting))
        prev = tables.latest("summary", SUMMARY_SCHEMA, before=epoch)
        inc = report_summary(recs).select(*prev.columns)
        cur = prev.unionByName(inc).groupBy("level", "hour", "matches", "inside").agg(
            F.sum("n").cast("long").alias("n"), F.max("max_length").cast("long").alias("max_length")
        )
        tables.write("summary", epoch, cur.coalesce(1))  # skipped if a stopped attempt has committed it
        reports = reports_from_summary(tables.read("summary", SUMMARY_SCHEMA, [epoch]))
        for name in REPORT_NAMES:
            replace_report(batch.sparkSession, reports[name], os.path.join(reports_root, name), report_order(name))

    return handle


def current_reports(spark: SparkSession, reports_root: str) -> dict[str, DataFrame]:
    """The reports as last published, read back from their CSV files."""
    return {name: read_report(spark, os.path.join(reports_root, name), *REPORT_COLUMNS[name]) for name in REPORT_NAMES}
