"""The analysis run: four reports from one pass over the log lines.

- task1: matching messages per level strictly inside a time-of-day interval.
- task2Intermediate: matching ERROR messages per hour of day.
- task2: the same hours ranked by descending count.
- task3: all messages per level.
- task4: longest matching message per level, in UTF-16 code units.

``report_summary`` reduces the distinct records to one row per
``(level, hour, matches, inside)`` with a count and a maximum length: at
most a few hundred rows per level, whatever the input size. The summary is
checkpointed once, so the input is scanned once, and the five reports are
small roll-ups of it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.config import REPORT_NAMES, fresh_output_dir
from loglens.functions.clock import hour_bucket
from loglens.functions.text import message_length
from loglens.operators.filters import in_interval, message_matches
from loglens.plans.records_sql import FILES_CTE, RECORDS_CTE
from loglens.operators.parse import parse_logs
from loglens.plans.warehouse import LogWarehouse, with_file_facts
from loglens.sinks.files import commit_folder, is_complete, set_aside
from loglens.sinks.reports import read_report, write_report, write_report_atomically
from loglens.sources.text import read_log_lines
from loglens.sources.tables import AnalysisSetting

# Column names of each report when read back as a typed table.
REPORT_COLUMNS = {
    "task1": ("level", "message_count"),
    "task2Intermediate": ("hour", "error_count"),
    "task2": ("hour", "error_count"),
    "task3": ("level", "message_count"),
    "task4": ("level", "max_length"),
}


class RunStopped(RuntimeError):
    """Raised when a run is asked to stop after a number of reports."""


def summary_columns(setting: AnalysisSetting) -> dict:
    """Per-record measurements the reports need, computed before copies collapse."""
    matches = message_matches("message", setting.message_pattern)
    return {
        "hour": hour_bucket("log_time"),
        "matches": matches,
        "inside": in_interval("log_time", setting.start_time, setting.end_time),
        "length": F.when(matches, message_length("message")),
    }


def report_summary(records: DataFrame) -> DataFrame:
    """One row per ``(level, hour, matches, inside)``: ``n`` records, ``max_length`` of matching ones."""
    return records.groupBy("level", "hour", "matches", "inside").agg(
        F.count(F.lit(1)).alias("n"), F.max("length").alias("max_length")
    )


def reports_from_summary(summary: DataFrame) -> dict[str, DataFrame]:
    """The five reports as two-column DataFrames, in report order."""
    matching = summary.where("matches")
    hourly = (
        matching.where(F.col("level") == "ERROR")
        .groupBy("hour")
        .agg(F.sum("n").cast("long").alias("error_count"))
    )
    return {
        "task1": matching.where("inside").groupBy("level").agg(F.sum("n").cast("long").alias("message_count")),
        "task2Intermediate": hourly,
        "task2": hourly,
        "task3": summary.groupBy("level").agg(F.sum("n").cast("long").alias("message_count")),
        "task4": matching.groupBy("level").agg(F.max("max_length").cast("long").alias("max_length")),
    }


def grouped_reports(summary: DataFrame, group: str) -> DataFrame:
    """The five reports per value of ``group``: ``<group>, report, key, value``.

    ``summary`` has ``group, level, hour, matches, inside, n, max_length``,
    as ``report_summary`` with one more grouping column. Each row is counted
    in the reports it belongs to by one aggregate, so the input is read once.
    """
    errors = F.col("matches") & (F.col("level") == "ERROR")
    counted = {
        "task1": ("level", F.col("matches") & F.col("inside")),
        "task2Intermediate": ("hour", errors),
        "task2": ("hour", errors),
        "task3": ("level", F.lit(True)),
        "task4": ("level", F.col("matches")),
    }
    entries = F.array(*(F.when(counts, F.struct(F.lit(name).alias("report"), F.col(key).alias("key"))) for name, (key, counts) in counted.items()))
    rows = summary.select(group, "n", "max_length", F.explode(entries).alias("entry")).where("entry IS NOT NULL")
    value = F.when(F.col("report") == "task4", F.max("max_length")).otherwise(F.sum("n"))
    return rows.select(group, "entry.*", "n", "max_length").groupBy(group, "report", "key").agg(value.cast("long").alias("value"))


def report_order(name: str) -> list:
    if name == "task2":
        return [F.desc("error_count"), F.asc("hour")]
    return [REPORT_COLUMNS[name][0]]


def build_summary(warehouse: LogWarehouse, setting: AnalysisSetting) -> DataFrame:
    """Distinct records reduced to the report summary, from a single scan of the lines."""
    records = warehouse.records(
        setting,
        derive=summary_columns(setting),
        keep=["level", "hour", "matches", "inside", "length"],
    )
    return report_summary(records)


def run_reports(
    spark: SparkSession,
    summary: DataFrame,
    output_path: str,
    resume: bool = False,
    stop_after: int | None = None,
) -> dict[str, DataFrame]:
    """Write the five reports into ``output_path/<report>`` and return them as read back.

    The summary is written beside the reports first, so each report is a roll-up
    of a few hundred rows and the input is read once. Every report is committed
    by an atomic rename. Without ``resume`` an existing report folder is an error
    and the remaining reports are not produced after a failure. With ``resume``
    finished report folders are kept as they are, a partial one is moved aside,
    and only what is missing is produced, from the summary that the stopped run
    left if there is one. ``stop_after`` stops the run after that many newly
    written reports (for rehearsing restarts).
    """
    missing = [name for name in REPORT_NAMES if not (resume and is_complete(spark, os.path.join(output_path, name)))]
    if missing:
        reports = reports_from_summary(_kept_summary(spark, summary, output_path, resume))
    for written, name in enumerate(missing):
        path = os.path.join(output_path, name)
        if stop_after is not None and written >= stop_after:
            raise RunStopped(f"stopped before {name}")
        if resume:
            set_aside(spark, path)
        write_report_atomically(spark, reports[name], path, report_order(name))
    if resume:
        record_run_status(spark, output_path, "SUCCEEDED")
    return {name: read_back(spark, output_path, name) for name in REPORT_NAMES}


def _kept_summary(spark: SparkSession, summary: DataFrame, output_path: str, resume: bool) -> DataFrame:
    """The run's summary as a table in ``output_path/_summary``, computed unless a stopped run has left it."""
    folder = os.path.join(output_path, "_summary")
    if not (resume and is_complete(spark, folder)):
        staging = os.path.join(output_path, "_staging", f"summary-{uuid.uuid4().hex[:12]}")
        summary.write.parquet(staging)
        if resume:
            set_aside(spark, folder)
        commit_folder(spark, staging, folder)
    return spark.read.schema(summary.schema).parquet(folder)


def record_run_status(spark: SparkSession, output_path: str, status: str) -> None:
    """Append the run's final status as a one-line CSV in ``output_path/_status``."""
    folder = os.path.join(output_path, "_status", f"attempt-{uuid.uuid4().hex[:12]}")
    spark.createDataFrame([(status,)], "status string").write.csv(folder)


def read_back(spark: SparkSession, output_path: str, name: str) -> DataFrame:
    key, value = REPORT_COLUMNS[name]
    return read_report(spark, os.path.join(output_path, name), key, value)


def as_report_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """Stack the reports into ``report, key, value`` rows."""
    frames = [
        df.select(F.lit(name).alias("report"), F.col(df.columns[0]).alias("key"), F.col(df.columns[1]).cast("long").alias("value"))
        for name, df in reports.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_reports_on_text(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    setting: AnalysisSetting | None = None,
    **settings,
) -> dict[str, DataFrame]:
    """The whole analysis run over raw text log files.

    Lines read from text have no identity beyond their content, so every
    line counts (there are no copies to collapse). Produces and writes the
    five reports under ``output_path`` and returns them as read back.
    Settings come from ``setting`` or as keywords (``line_pattern``,
    ``message_pattern``, ``start_time``, ``end_time``).
    """
    setting = setting or AnalysisSetting(**settings)
    records = parse_logs(read_log_lines(spark, input_path), setting.line_pattern).withColumns(summary_columns(setting))
    return run_reports(spark, report_summary(records), output_path)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables, one per report.


def run_log_reports(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Whole analysis run with setting 1: five reports written as CSV, returned as ``report, key, value``."""
    wh = LogWarehouse(spark, tables_dir)
    setting = wh.setting(1)
    out = output_path or fresh_output_dir(spark, "log-reports")
    return as_report_rows(run_reports(spark, build_summary(wh, setting), out))


def resume_log_reports_after_stop(
    spark: SparkSession,
    tables_dir: str,
    output_path: str | None = None,
    stops: tuple[int, ...] = (2, 1),
) -> DataFrame:
    """Run the reports, stopping after ``stops[i]`` new reports each time, then finish.

    Each restart keeps the finished report folders and produces only the
    missing ones; the end state equals an uninterrupted run.
    """
    wh = LogWarehouse(spark, tables_dir)
    setting = wh.setting(1)
    out = output_path or fresh_output_dir(spark, "log-reports-resumed")
    summary = build_summary(wh, setting)
    for k in stops:
        try:
            run_reports(spark, summary, out, resume=True, stop_after=k)
        except RunStopped:
            pass
    return as_report_rows(run_reports(spark, summary, out, resume=True))


def report_records(warehouse: LogWarehouse, setting: AnalysisSetting, name: str) -> DataFrame:
    """The narrowest records one report needs, filtered before copies collapse.

    Each report derives only its own columns (task3 never measures a
    message), and filters that depend on the line text run before the
    collapse shuffle, so only records the report counts cross it.
    """
    matches = message_matches("message", setting.message_pattern)
    if name == "task1":
        inside = in_interval("log_time", setting.start_time, setting.end_time)
        return warehouse.records(setting, keep=["level"], where=matches & inside)
    if name in ("task2Intermediate", "task2"):
        return warehouse.records(
            setting, derive={"hour": hour_bucket("log_time")}, keep=["hour"], where=(F.col("level") == "ERROR") & matches
        )
    if name == "task3":
        return warehouse.records(setting, keep=["level"])
    return warehouse.records(setting, derive={"length": message_length("message")}, keep=["level", "length"], where=matches)


def single_report(warehouse: LogWarehouse, setting: AnalysisSetting, name: str) -> DataFrame:
    """One report computed on its own (the same rows as its entry in ``reports_from_summary``)."""
    recs = report_records(warehouse, setting, name)
    if name in ("task1", "task3"):
        return recs.groupBy("level").agg(F.count(F.lit(1)).alias("message_count"))
    if name in ("task2Intermediate", "task2"):
        return recs.groupBy("hour").agg(F.count(F.lit(1)).alias("error_count"))
    return recs.groupBy("level").agg(F.max("length").cast("long").alias("max_length"))


def _single_report(spark: SparkSession, tables_dir: str, name: str, output_path: str | None) -> DataFrame:
    wh = LogWarehouse(spark, tables_dir)
    report = single_report(wh, wh.setting(1), name)
    out = output_path or fresh_output_dir(spark, name)
    write_report(report, out, report_order(name))
    key, value = REPORT_COLUMNS[name]
    return read_report(spark, out, key, value)


def level_counts_in_interval(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """task1: matching records per level strictly inside setting 1's interval, written as CSV."""
    return _single_report(spark, tables_dir, "task1", output_path)


def hourly_error_counts(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """task2Intermediate: matching ERROR records per hour of day, written as CSV ordered by hour."""
    return _single_report(spark, tables_dir, "task2Intermediate", output_path)


def level_counts(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """task3: all parsed records per level, written as CSV ordered by level."""
    return _single_report(spark, tables_dir, "task3", output_path)


def max_message_length_by_level(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """task4: longest matching message per level, written as CSV ordered by level."""
    return _single_report(spark, tables_dir, "task4", output_path)


def rank_error_hours(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """task2: hours by descending count of matching ERROR records, with a 1-based ``rank``.

    Writes the hourly report and the ranked report as separate folders; the
    ranked file is one CSV in rank order.
    """
    out = output_path or fresh_output_dir(spark, "rank-error-hours")
    hourly = hourly_error_counts(spark, tables_dir, os.path.join(out, "task2Intermediate"))
    ranked_path = os.path.join(out, "task2")
    write_report(hourly, ranked_path, report_order("task2"))
    return rank_rows(read_back(spark, out, "task2"))


def rank_rows(hourly: DataFrame) -> DataFrame:
    """Add ``rank`` by descending ``error_count``; the input has one row per hour, so one window task suffices."""
    w = Window.orderBy(F.desc("error_count"), F.asc("hour"))
    return hourly.withColumn("rank", F.row_number().over(w))


def reports_per_host(
    warehouse: LogWarehouse,
    settings: list[AnalysisSetting],
    host_settings: DataFrame | None = None,
) -> DataFrame:
    """The five reports per host: ``host, report, key, value``.

    ``settings`` share one line layout and so share one scan: every record
    carries its match and interval flags under each of them, and each host
    then takes the flags of its own setting (``host_settings`` maps ``host``
    to ``setting_id``; without it every host uses the first setting). The
    host is the line's own, else its file's. Records are counted per file
    before the manifest join, and the summary stays a few hundred rows per
    host and level.
    """
    layout = settings[0].line_pattern
    flags = F.array(
        *[
            F.struct(
                message_matches("message", s.message_pattern).alias("m"),
                in_interval("log_time", s.start_time, s.end_time).alias("i"),
            )
            for s in settings
        ]
    )
    records = warehouse.records(
        line_pattern=layout,
        derive={"hour": hour_bucket("log_time"), "flags": flags, "length": message_length("message")},
        keep=["level", "hour", "flags", "length", "host"],
    )
    per_file = records.groupBy("file_id", "host", "level", "hour", "flags").agg(
        F.count(F.lit(1)).alias("n"), F.max("length").alias("max_length")
    )
    hosted = with_file_facts(per_file, warehouse.manifest().select("file_id", "file_host")).withColumn(
        "host", F.coalesce("host", "file_host")
    )
    positions = [(s.setting_id, i + 1) for i, s in enumerate(settings)]
    if host_settings is None:
        hosted = hosted.withColumn("pos", F.lit(1))
    else:
        pos = F.create_map(*[F.lit(x) for pair in positions for x in pair])[F.col("setting_id")]
        mapping = host_settings.select("host", pos.alias("pos")).where(F.col("pos").isNotNull())
        hosted = hosted.join(mapping, "host", "inner")
    chosen_flags = F.element_at("flags", F.col("pos"))
    summary = hosted.groupBy(
        "host", "level", "hour", chosen_flags["m"].alias("matches"), chosen_flags["i"].alias("inside")
    ).agg(
        F.sum("n").cast("long").alias("n"),
        F.max(F.when(chosen_flags["m"], F.col("max_length"))).alias("max_length"),
    )
    return grouped_reports(summary, "host")


def host_run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five reports for every host at once, under setting 1: ``host, report, key, value``.

    An analysis run covers one host's logs; this produces every host's run
    from a single scan.
    """
    wh = LogWarehouse(spark, tables_dir)
    return reports_per_host(wh, [wh.setting(1)])


def daily_run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five reports per calendar day (the date in the file name), under setting 1.

    ``log_date, report, key, value``; lines of files that are not listed, or
    whose name has no date, have a null day. Records are counted per file
    before the manifest join, so the join meets one row per file and group.
    """
    wh = LogWarehouse(spark, tables_dir)
    setting = wh.setting(1)
    records = wh.records(
        setting, derive=summary_columns(setting), keep=["level", "hour", "matches", "inside", "length"]
    )
    per_file = records.groupBy("file_id", "level", "hour", "matches", "inside").agg(
        F.count(F.lit(1)).alias("n"), F.max("length").alias("max_length")
    )
    dated = with_file_facts(per_file, wh.manifest().select("file_id", "log_date"))
    summary = dated.groupBy("log_date", "level", "hour", "matches", "inside").agg(
        F.sum("n").cast("long").alias("n"), F.max("max_length").alias("max_length")
    )
    return grouped_reports(summary, "log_date")


# DuckDB statements of what the report jobs return, over views named after the tables.

LEVEL_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT level, CAST(count(*) AS BIGINT) AS message_count FROM measured GROUP BY level
"""

LEVEL_COUNTS_IN_INTERVAL_SQL = f"""
WITH {RECORDS_CTE}
SELECT level, CAST(count(*) AS BIGINT) AS message_count FROM measured
WHERE matches AND valid_clock AND log_time > '11:02:53.641' AND log_time < '23:02:53.767'
GROUP BY level
"""

HOURLY_ERROR_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT hour, CAST(count(*) AS BIGINT) AS error_count FROM measured
WHERE matches AND level = 'ERROR' GROUP BY hour
"""

MAX_MESSAGE_LENGTH_BY_LEVEL_SQL = f"""
WITH {RECORDS_CTE}
SELECT level, max(length) AS max_length FROM measured WHERE matches GROUP BY level
"""

RUN_LOG_REPORTS_SQL = f"""
WITH {RECORDS_CTE},
hourly AS (SELECT hour AS key, CAST(count(*) AS BIGINT) AS value FROM measured WHERE matches AND level = 'ERROR' GROUP BY hour)
SELECT 'task1' AS report, level AS key, CAST(count(*) AS BIGINT) AS value FROM measured
  WHERE matches AND valid_clock AND log_time > '11:02:53.641' AND log_time < '23:02:53.767' GROUP BY level
UNION ALL SELECT 'task2Intermediate', key, value FROM hourly
UNION ALL SELECT 'task2', key, value FROM hourly
UNION ALL SELECT 'task3', level, CAST(count(*) AS BIGINT) FROM measured GROUP BY level
UNION ALL SELECT 'task4', level, max(length) FROM measured WHERE matches GROUP BY level
"""

HOST_RUN_REPORTS_SQL = f"""
WITH {RECORDS_CTE},
files AS (SELECT file_id, max(host) AS file_host FROM log_files GROUP BY file_id),
m AS (SELECT coalesce(r.host, f.file_host) AS h, r.* EXCLUDE (host) FROM measured r LEFT JOIN files f USING (file_id)),
hourly AS (SELECT h, hour AS key, CAST(count(*) AS BIGINT) AS value FROM m WHERE matches AND level = 'ERROR' GROUP BY h, hour)
SELECT h AS host, 'task1' AS report, level AS key, CAST(count(*) AS BIGINT) AS value FROM m
  WHERE matches AND valid_clock AND log_time > '11:02:53.641' AND log_time < '23:02:53.767' GROUP BY h, level
UNION ALL SELECT h, 'task2Intermediate', key, value FROM hourly
UNION ALL SELECT h, 'task2', key, value FROM hourly
UNION ALL SELECT h, 'task3', level, CAST(count(*) AS BIGINT) FROM m GROUP BY h, level
UNION ALL SELECT h, 'task4', level, max(length) FROM m WHERE matches GROUP BY h, level
"""

DAILY_RUN_REPORTS_SQL = f"""
WITH {RECORDS_CTE}, {FILES_CTE},
m AS (SELECT f.log_date AS d, r.* FROM measured r LEFT JOIN files f USING (file_id)),
hourly AS (SELECT d, hour AS key, CAST(count(*) AS BIGINT) AS value FROM m WHERE matches AND level = 'ERROR' GROUP BY d, hour)
SELECT d AS log_date, 'task1' AS report, level AS key, CAST(count(*) AS BIGINT) AS value FROM m
  WHERE matches AND valid_clock AND log_time > '11:02:53.641' AND log_time < '23:02:53.767' GROUP BY d, level
UNION ALL SELECT d, 'task2Intermediate', key, value FROM hourly
UNION ALL SELECT d, 'task2', key, value FROM hourly
UNION ALL SELECT d, 'task3', level, CAST(count(*) AS BIGINT) FROM m GROUP BY d, level
UNION ALL SELECT d, 'task4', level, max(length) FROM m WHERE matches GROUP BY d, level
"""
