"""Record-level jobs: read, parse, select, measure and re-render log records.

Filters that depend only on the line text run before copies are collapsed,
so the collapse shuffles only the rows a job keeps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loglens.config import fresh_output_dir
from loglens.functions.clock import is_valid_clock
from loglens.functions.text import code_points, format_log_line, message_length
from loglens.operators.dedup import collapse_copies
from loglens.operators.filters import in_interval, message_matches
from loglens.operators.parse import line_matches, parse_logs
from loglens.plans.records_sql import FILES_CTE, LINE_PATTERN_RE2, RECORDS_CTE
from loglens.plans.warehouse import LogWarehouse

RECORD_COLUMNS = ["file_id", "line_no", "log_time", "thread", "level", "logger", "message"]


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shipped row with its file's path, calendar day and host; copies kept.

    The manifest is reduced to one row per file and joined by ``file_id``.
    """
    wh = LogWarehouse(spark, tables_dir)
    lines = wh.shipped_lines()
    joined = lines.join(wh.manifest(), "file_id", "left")
    return joined.select(
        "file_id",
        "line_no",
        "file_path",
        "log_date",
        F.coalesce("host", "file_host").alias("host"),
        "value",
        "received_at",
    )


def parse_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records parsed with setting 1's layout; lines that do not fit are dropped."""
    return LogWarehouse(spark, tables_dir).records(keep=RECORD_COLUMNS[2:]).select(*RECORD_COLUMNS)


def dedup_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file line: its text, a non-null host if any copy has one, first arrival and copy count."""
    lines = LogWarehouse(spark, tables_dir).table("log_lines")
    return collapse_copies(
        lines.select("file_id", "line_no", "host", "value", "received_at"), copies_col="copies"
    ).select("file_id", "line_no", "host", "value", "first_received_at", "copies")


def quarantine_unparsed_lines(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the distinct lines that do not fit the layout to their own table and return it.

    A one-row ``_counts`` table beside it records how many distinct lines
    parsed and how many were quarantined. The counts are observed while the
    quarantine is written, so the input is read once; parsed lines cross the
    collapse shuffle without their text.
    """
    wh = LogWarehouse(spark, tables_dir)
    setting = wh.setting(1)
    out = output_path or fresh_output_dir(spark, "quarantine")
    parsed = line_matches("value", setting.line_pattern)
    flagged = collapse_copies(
        wh.shipped_lines().select(
            "file_id", "line_no", parsed.alias("parsed"), F.when(~parsed, F.col("value")).alias("value")
        )
    )
    counts = Observation("parse_counts")
    observed = flagged.observe(
        counts, F.count_if("parsed").alias("parsed"), F.count_if(~F.col("parsed")).alias("quarantined")
    )
    observed.where(~F.col("parsed")).select("file_id", "line_no", "value").write.parquet(
        os.path.join(out, "quarantine")
    )
    got = counts.get
    spark.createDataFrame([(int(got["parsed"]), int(got["quarantined"]))], "parsed long, quarantined long").write.parquet(
        os.path.join(out, "_counts")
    )
    return spark.read.parquet(os.path.join(out, "quarantine"))


def error_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose level is exactly ERROR."""
    recs = LogWarehouse(spark, tables_dir).records(
        keep=["log_time", "thread", "logger", "message"], where=F.col("level") == "ERROR"
    )
    return recs.select("file_id", "line_no", "log_time", "thread", "logger", "message")


def records_matching_token_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose message contains an instance of setting 2's message pattern (the injected tokens)."""
    wh = LogWarehouse(spark, tables_dir)
    pattern = wh.setting(2).message_pattern
    recs = wh.records(keep=["level", "message"], where=message_matches("message", pattern))
    return recs.select("file_id", "line_no", "level", "message")


def records_in_time_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a valid clock strictly inside setting 1's interval."""
    wh = LogWarehouse(spark, tables_dir)
    s = wh.setting(1)
    recs = wh.records(s, keep=["log_time", "level", "message"], where=in_interval("log_time", s.start_time, s.end_time))
    return recs.select("file_id", "line_no", "log_time", "level", "message")


def invalid_clock_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose time of day is impossible (hour above 23, minute or second above 59)."""
    recs = LogWarehouse(spark, tables_dir).records(keep=["log_time", "level"], where=~is_valid_clock("log_time"))
    return recs.select("file_id", "line_no", "log_time", "level")


def message_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's message length in UTF-16 code units and in code points."""
    recs = LogWarehouse(spark, tables_dir).records(
        derive={"length": message_length("message"), "chars": code_points("message")},
        keep=["level", "length", "chars"],
    )
    return recs.select("file_id", "line_no", "level", "length", "chars")


def canonical_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records rendered back in the standard layout; parsing the line gives the same record."""
    recs = LogWarehouse(spark, tables_dir).records(
        derive={"line": format_log_line("log_time", "thread", "level", "logger", "message")},
        keep=["line"],
    )
    return recs.select("file_id", "line_no", "line")


def recover_rejected_lines(spark: SparkSession, tables_dir: str, lenient_setting: int = 8) -> DataFrame:
    """Lines the default layout rejects that the lenient layout (setting 8) parses, with their fields."""
    wh = LogWarehouse(spark, tables_dir)
    strict = wh.setting(1).line_pattern
    lenient = wh.setting(lenient_setting).line_pattern
    rejected = wh.shipped_lines().select("file_id", "line_no", "value").where(~line_matches("value", strict))
    recovered = parse_logs(rejected, lenient).drop("value").select(*RECORD_COLUMNS)
    return collapse_copies(recovered).select(*RECORD_COLUMNS)


# DuckDB statements of what some of these jobs return.

PARSE_LOGS_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_id, line_no, log_time, thread, level, logger, message FROM records
"""

ERROR_RECORDS_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_id, line_no, log_time, thread, logger, message FROM records WHERE level = 'ERROR'
"""

INVALID_CLOCK_RECORDS_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_id, line_no, log_time, level FROM measured WHERE NOT valid_clock
"""

RECORDS_IN_TIME_INTERVAL_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_id, line_no, log_time, level, message FROM measured
WHERE valid_clock AND log_time > '11:02:53.641' AND log_time < '23:02:53.767'
"""

MESSAGE_LENGTHS_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_id, line_no, level, length, CAST(length(message) AS BIGINT) AS chars FROM measured
"""

DEDUP_LOG_LINES_SQL = """
SELECT file_id, line_no, max(host) AS host, any_value(value) AS value,
       min(received_at) AS first_received_at, CAST(count(*) AS BIGINT) AS copies
FROM log_lines GROUP BY file_id, line_no
"""

CANONICAL_LOG_LINES_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_id, line_no, printf('%s [%s] %-5s %s$ - %s', log_time, thread, level, logger, message) AS line FROM records
"""

RECORDS_MATCHING_TOKEN_PATTERN_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_id, line_no, level, message FROM records
WHERE regexp_matches(message, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){{5,15}}')
"""

QUARANTINE_UNPARSED_LINES_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_id, line_no, value FROM lines WHERE NOT regexp_matches(value, '{LINE_PATTERN_RE2}')
"""

READ_LOG_LINES_SQL = f"""
WITH {FILES_CTE}
SELECT l.file_id, l.line_no, f.file_path, f.log_date, coalesce(l.host, f.file_host) AS host,
       regexp_replace(regexp_replace(l.value, '^\\x{{FEFF}}', ''), '\\r$', '') AS value, l.received_at
FROM log_lines l LEFT JOIN files f USING (file_id)
"""
