"""Bookkeeping of analysis runs and the report files they saved.

``analysis_runs`` is a status log (one row per status change, some written
twice); ``saved_reports`` holds the lines of the report files runs wrote.
Both are small next to the log lines but grow with them, so everything here
is grouped aggregation and keyed joins, never driver-side loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.config import PART_FILE, REPORT_NAMES, fresh_output_dir
from loglens.functions.reports import HOURLY_REPORT_LINE, report_count, report_key, valid_report_line
from loglens.plans.records_sql import RUN_STATES_CTE
from loglens.plans.warehouse import LogWarehouse

FINAL_STATUSES = ("SUCCEEDED", "FAILED", "STOPPED")
# A well-formed line of a merged hourly report: two digits, a comma, a non-negative count.
NON_NEGATIVE_HOURLY_LINE = r"^[0-9]{2},[0-9]+\z"


def run_states(runs: DataFrame) -> DataFrame:
    """Current state of each run from its status log.

    The status is that of the latest row; when a final status and RUNNING
    share that time, the final status wins. ``started_at`` is the first row,
    ``finished_at`` the chosen row's time unless the run is still RUNNING.
    """
    rows = runs.dropDuplicates(["run_id", "status", "updated_at"])
    order = F.struct(F.col("updated_at"), (F.col("status") != "RUNNING").alias("is_final"))
    latest = F.max_by(F.struct("status", "updated_at"), order)
    return (
        rows.groupBy("run_id")
        .agg(
            latest.alias("latest"),
            F.min("updated_at").alias("started_at"),
            F.max("host").alias("host"),
            F.max("setting_id").alias("setting_id"),
            F.max("output_path").alias("output_path"),
            F.max("resumed_from").alias("resumed_from"),
        )
        .select(
            "run_id",
            "host",
            "setting_id",
            F.col("latest.status").alias("status"),
            "started_at",
            F.when(F.col("latest.status") != "RUNNING", F.col("latest.updated_at")).alias("finished_at"),
            "resumed_from",
            "output_path",
        )
    )


def current_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run with its current status, start and finish times and the run it resumed."""
    states = run_states(LogWarehouse(spark, tables_dir).table("analysis_runs"))
    return states.select("run_id", "host", "setting_id", "status", "started_at", "finished_at", "resumed_from")


def run_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs per host and current status: count, resumed runs and mean duration of finished runs."""
    states = run_states(LogWarehouse(spark, tables_dir).table("analysis_runs"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at"))
    return states.groupBy("host", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("resumed_from").alias("resumed"),
        F.avg(F.when(F.col("finished_at").isNotNull(), seconds / 1_000_000)).alias("avg_seconds"),
    )


def latest_successful_runs(runs: DataFrame) -> DataFrame:
    """Per host the SUCCEEDED run whose final row is latest, ties to the larger run id: ``host, run_id``."""
    done = run_states(runs).where(F.col("status") == "SUCCEEDED")
    pick = F.max_by("run_id", F.struct("finished_at", "run_id"))
    return done.groupBy("host").agg(pick.alias("run_id"))


def part_file_lines(saved: DataFrame) -> DataFrame:
    """Lines of the reports' part files, each ``(run_id, report, line_no)`` once."""
    return saved.where(F.col("file_name") == PART_FILE).dropDuplicates(["run_id", "report", "line_no"])


def latest_successful_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each host, the five saved reports of its latest successful run as typed ``key, count`` rows."""
    wh = LogWarehouse(spark, tables_dir)
    chosen = latest_successful_runs(wh.table("analysis_runs"))
    lines = part_file_lines(wh.table("saved_reports")).where(valid_report_line("value"))
    return (
        lines.join(chosen, "run_id")
        .groupBy("host", "run_id", "report", report_key("value").alias("key"))
        .agg(F.sum(report_count("value")).cast("long").alias("count"))
    )


def runs_awaiting_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stopped runs that no run resumed, with how many of the five reports they still lack."""
    wh = LogWarehouse(spark, tables_dir)
    runs = wh.table("analysis_runs")
    states = run_states(runs)
    resumed = runs.where(F.col("resumed_from").isNotNull()).select(F.col("resumed_from").alias("run_id")).distinct()
    stopped = states.where(F.col("status") == "STOPPED").join(resumed, "run_id", "left_anti")
    present = (
        wh.table("saved_reports")
        .where((F.col("file_name") == PART_FILE) & F.col("report").isin(*REPORT_NAMES))
        .groupBy("run_id")
        .agg(F.count_distinct("report").alias("present"))
    )
    return stopped.join(present, "run_id", "left").select(
        "run_id",
        "host",
        "setting_id",
        F.col("finished_at").alias("stopped_at"),
        (F.lit(len(REPORT_NAMES)) - F.coalesce("present", F.lit(0))).cast("int").alias("missing_reports"),
    )


def read_saved_reports(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Saved report lines as typed ``key, count`` rows; malformed lines go to a quarantine table.

    Keys stay text (hour keys keep their leading zero) and negative counts
    are kept as written.
    """
    saved = LogWarehouse(spark, tables_dir).table("saved_reports").dropDuplicates(
        ["run_id", "report", "file_name", "line_no"]
    )
    flagged = saved.withColumn("valid", valid_report_line("value"))
    out = output_path or fresh_output_dir(spark, "saved-report-quarantine")
    flagged.where(~F.col("valid")).select("run_id", "report", "file_name", "line_no", "value").write.parquet(out)
    return flagged.where("valid").select(
        "run_id", "report", "file_name", "line_no", report_key("value").alias("key"), report_count("value").alias("count")
    )


def rank_saved_hourly_reports(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Each run's saved hourly error report read back and ranked by descending count.

    Malformed lines are written to a quarantine table with run, line number
    and text; they never fail the job.
    """
    saved = LogWarehouse(spark, tables_dir).table("saved_reports")
    lines = part_file_lines(saved.where(F.col("report") == "task2Intermediate"))
    flagged = lines.withColumn("valid", valid_report_line("value", HOURLY_REPORT_LINE))
    out = output_path or fresh_output_dir(spark, "hourly-report-quarantine")
    flagged.where(~F.col("valid")).select("run_id", "line_no", "value").write.parquet(out)
    per_hour = (
        flagged.where("valid")
        .groupBy("run_id", report_key("value").alias("hour"))
        .agg(F.sum(report_count("value")).cast("long").alias("error_count"))
    )
    w = Window.partitionBy("run_id").orderBy(F.desc("error_count"), F.asc("hour"))
    return per_hour.withColumn("rank", F.row_number().over(w))


def merge_saved_hourly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet-wide ranking of hours from the hourly reports of each host's latest successful run."""
    wh = LogWarehouse(spark, tables_dir)
    chosen = latest_successful_runs(wh.table("analysis_runs"))
    lines = (
        part_file_lines(wh.table("saved_reports").where(F.col("report") == "task2Intermediate"))
        .where(valid_report_line("value", NON_NEGATIVE_HOURLY_LINE))
        .join(chosen, "run_id")
    )
    return lines.groupBy(report_key("value").alias("hour")).agg(
        F.sum(report_count("value")).cast("long").alias("error_count"),
        F.count_distinct("run_id").alias("hosts"),
    )


def report_copy_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines where a hand-made copy of a report differs from the report's part file.

    Each copy file is matched with its report's part file on ``line_no``;
    identical repeated rows count once. A line missing on either side is a
    mismatch with a null text on that side.
    """
    saved = LogWarehouse(spark, tables_dir).table("saved_reports").dropDuplicates(
        ["run_id", "report", "file_name", "line_no", "value"]
    )
    part = saved.where(F.col("file_name") == PART_FILE).select(
        "run_id", "report", "line_no", F.col("value").alias("part_value")
    )
    copies = saved.where(F.col("file_name") != PART_FILE).select(
        "run_id", "report", "file_name", "line_no", F.col("value").alias("copy_value")
    )
    copy_files = copies.select("run_id", "report", "file_name").distinct()
    part_per_copy = part.join(copy_files, ["run_id", "report"])
    key = ["run_id", "report", "file_name", "line_no"]
    both = part_per_copy.join(copies, key, "full_outer")
    return both.where(~F.col("part_value").eqNullSafe(F.col("copy_value"))).select(*key, "part_value", "copy_value")



def saved_report_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the saved reports of each host's latest successful run differ from a recomputation.

    Each chosen run is recomputed from its host's lines under the run's own
    setting; the saved side is the run's valid part-file lines. Runs whose
    setting has a bad clock or pattern can't be recomputed and are left out on
    both sides; an empty interval only empties task1. One row per ``(host, report, key)``
    whose saved and recomputed values differ, either side null when absent.
    """
    from loglens.plans.settings import usable_settings
    from loglens.plans.tasks import reports_per_host

    wh = LogWarehouse(spark, tables_dir)
    runs = wh.table("analysis_runs")
    chosen = latest_successful_runs(runs).join(
        run_states(runs).select("run_id", "setting_id"), "run_id"
    )
    # Settings that share a line layout share one scan.
    layouts: dict[str, list] = {}
    computable = usable_settings(spark, tables_dir, "NOT bad_clock AND NOT bad_pattern")
    for s in computable:
        layouts.setdefault(s.line_pattern, []).append(s)
    chosen = chosen.where(F.col("setting_id").isin([s.setting_id for s in computable]))
    recomputed = None
    for group in layouts.values():
        part = reports_per_host(wh, group, chosen.select("host", "setting_id"))
        recomputed = part if recomputed is None else recomputed.unionByName(part)
    saved = (
        part_file_lines(wh.table("saved_reports"))
        .where(valid_report_line("value"))
        .join(chosen.select("run_id", "host"), "run_id")
        .groupBy("host", "report", report_key("value").alias("key"))
        .agg(F.sum(report_count("value")).cast("long").alias("saved"))
    )
    if recomputed is None:
        recomputed = spark.createDataFrame([], "host string, report string, key string, value long")
    both = saved.join(recomputed.withColumnRenamed("value", "recomputed"), ["host", "report", "key"], "full_outer")
    return (
        both.join(chosen.select("host", "run_id"), "host", "left")
        .where(~F.col("saved").eqNullSafe(F.col("recomputed")))
        .select("host", "run_id", "report", "key", "saved", "recomputed")
    )

# DuckDB statements of what these jobs return.

CURRENT_RUN_STATUS_SQL = f"""
WITH {RUN_STATES_CTE}
SELECT run_id, host, setting_id, status, started_at, finished_at, resumed_from FROM runs
"""

RUN_STATUS_SUMMARY_SQL = f"""
WITH {RUN_STATES_CTE}
SELECT host, status, CAST(count(*) AS BIGINT) AS runs, CAST(count(resumed_from) AS BIGINT) AS resumed,
       avg(epoch_us(finished_at - started_at) / 1e6) AS avg_seconds
FROM runs GROUP BY host, status
"""

RUNS_AWAITING_RESUME_SQL = f"""
WITH {RUN_STATES_CTE},
present AS (
  SELECT run_id, count(DISTINCT report) AS n FROM saved_reports
  WHERE file_name = 'part-r-00000' AND report IN ('task1', 'task2Intermediate', 'task2', 'task3', 'task4')
  GROUP BY run_id
)
SELECT r.run_id, r.host, r.setting_id, r.finished_at AS stopped_at, CAST(5 - coalesce(p.n, 0) AS INTEGER) AS missing_reports
FROM runs r LEFT JOIN present p USING (run_id)
WHERE r.status = 'STOPPED' AND r.run_id NOT IN (SELECT resumed_from FROM analysis_runs WHERE resumed_from IS NOT NULL)
"""

CHOSEN_RUNS_CTE = f"""
{RUN_STATES_CTE},
chosen AS (SELECT host, arg_max(run_id, (finished_at, run_id)) AS run_id FROM runs WHERE status = 'SUCCEEDED' GROUP BY host),
part AS (SELECT DISTINCT ON (run_id, report, line_no) * FROM saved_reports WHERE file_name = 'part-r-00000')
"""

LATEST_SUCCESSFUL_REPORTS_SQL = f"""
WITH {CHOSEN_RUNS_CTE}
SELECT c.host, c.run_id, p.report, split_part(p.value, ',', 1) AS key,
       CAST(sum(CAST(split_part(p.value, ',', 2) AS BIGINT)) AS BIGINT) AS count
FROM part p JOIN chosen c USING (run_id)
WHERE regexp_matches(p.value, '^[^,\\s]+,-?[0-9]+$') AND try_cast(split_part(p.value, ',', 2) AS BIGINT) IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

MERGE_SAVED_HOURLY_REPORTS_SQL = f"""
WITH {CHOSEN_RUNS_CTE}
SELECT split_part(p.value, ',', 1) AS hour, CAST(sum(CAST(split_part(p.value, ',', 2) AS BIGINT)) AS BIGINT) AS error_count,
       CAST(count(DISTINCT p.run_id) AS BIGINT) AS hosts
FROM part p JOIN chosen c USING (run_id)
WHERE p.report = 'task2Intermediate' AND regexp_matches(p.value, '^[0-9]{{2}},[0-9]+$')
GROUP BY 1
"""

READ_SAVED_REPORTS_SQL = """
SELECT run_id, report, file_name, line_no, split_part(value, ',', 1) AS key, CAST(split_part(value, ',', 2) AS BIGINT) AS count
FROM (SELECT DISTINCT ON (run_id, report, file_name, line_no) * FROM saved_reports)
WHERE regexp_matches(value, '^[^,\\s]+,-?[0-9]+$') AND try_cast(split_part(value, ',', 2) AS BIGINT) IS NOT NULL
"""

RANK_SAVED_HOURLY_REPORTS_SQL = """
WITH part AS (SELECT DISTINCT ON (run_id, report, line_no) * FROM saved_reports
              WHERE file_name = 'part-r-00000' AND report = 'task2Intermediate'),
h AS (
  SELECT run_id, split_part(value, ',', 1) AS hour, CAST(sum(CAST(split_part(value, ',', 2) AS BIGINT)) AS BIGINT) AS error_count
  FROM part WHERE regexp_matches(value, '^[0-9]{2},-?[0-9]+$') GROUP BY 1, 2
)
SELECT run_id, hour, error_count,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY error_count DESC, hour) AS INTEGER) AS rank
FROM h
"""

REPORT_COPY_MISMATCHES_SQL = """
WITH s AS (SELECT DISTINCT * FROM saved_reports),
part AS (SELECT run_id, report, line_no, value AS part_value FROM s WHERE file_name = 'part-r-00000'),
cp AS (SELECT run_id, report, file_name, line_no, value AS copy_value FROM s WHERE file_name <> 'part-r-00000'),
files AS (SELECT DISTINCT run_id, report, file_name FROM cp),
pe AS (SELECT p.*, f.file_name FROM part p JOIN files f USING (run_id, report))
SELECT run_id, report, file_name, line_no, part_value, copy_value
FROM pe FULL OUTER JOIN cp USING (run_id, report, file_name, line_no)
WHERE part_value IS DISTINCT FROM copy_value
"""
