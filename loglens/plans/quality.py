"""Data-quality jobs: parse coverage per file, manifest gaps and delivery delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.clock import event_time, is_valid_clock
from loglens.operators.dedup import collapse_copies
from loglens.operators.parse import line_matches, record_fields
from loglens.plans.records_sql import FILES_CTE, LINE_PATTERN_RE2, RECORDS_CTE, TIMED_CTE
from loglens.plans.warehouse import LogWarehouse, with_file_facts


def per_file_parse_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shipped file: rows, distinct lines, parsed and unparsed lines, impossible clocks, listing and day."""
    wh = LogWarehouse(spark, tables_dir)
    pattern = wh.setting(1).line_pattern
    parsed = line_matches("value", pattern)
    log_time = record_fields("value", pattern)["log_time"]
    flagged = collapse_copies(
        wh.shipped_lines().select(
            "file_id",
            "line_no",
            parsed.alias("parsed"),
            (parsed & ~is_valid_clock(log_time)).alias("bad_clock"),
        ),
        copies_col="copies",
    )
    per_file = flagged.groupBy("file_id").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("parsed").alias("parsed"),
        F.count_if("bad_clock").alias("bad_clock"),
    )
    joined = with_file_facts(per_file, wh.manifest().select("file_id", "file_path", "log_date"))
    return joined.select(
        "file_id",
        "log_date",
        F.col("file_path").isNotNull().alias("listed"),
        "rows",
        "lines",
        "parsed",
        (F.col("lines") - F.col("parsed")).alias("unparsed"),
        "bad_clock",
    )


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with lines but no listing ('unlisted') and listed files without lines ('empty')."""
    wh = LogWarehouse(spark, tables_dir)
    shipped = wh.table("log_lines").groupBy("file_id").agg(F.count(F.lit(1)).alias("line_rows"))
    listed = wh.manifest().select("file_id", "file_path")
    both = shipped.join(listed, "file_id", "full_outer")
    return both.where(F.col("line_rows").isNull() | F.col("file_path").isNull()).select(
        "file_id",
        F.when(F.col("file_path").isNull(), F.lit("unlisted")).otherwise(F.lit("empty")).alias("problem"),
        "file_path",
        F.coalesce("line_rows", F.lit(0)).cast("long").alias("line_rows"),
    )


def timed_records(wh: LogWarehouse, where=None, keep: list[str] | None = None) -> DataFrame:
    """Distinct records with a valid clock in listed files, with ``event_time`` and the file's host.

    ``host`` is the manifest's host, else the line's; ``log_date`` comes from
    the file name.
    """
    valid = is_valid_clock("log_time")
    cond = valid if where is None else valid & where
    cols = ["log_time", "host", "received_at", *(keep or [])]
    recs = wh.records(where=cond, keep=[c for c in dict.fromkeys(cols)])
    listed = recs.join(wh.manifest().select("file_id", "file_host", "log_date"), "file_id", "inner")
    return (
        listed.withColumn("event_time", event_time("log_date", "log_time"))
        .where(F.col("event_time").isNotNull())
        .withColumn("host", F.coalesce("file_host", "host"))
    )


def _seconds_between(later: str, earlier: str):
    return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)) / 1_000_000


def late_arrivals(spark: SparkSession, tables_dir: str, max_delay_seconds: int = 3600) -> DataFrame:
    """Lines that first arrived more than ``max_delay_seconds`` after they were written."""
    recs = timed_records(LogWarehouse(spark, tables_dir))
    delay = _seconds_between("first_received_at", "event_time")
    return recs.where(delay > max_delay_seconds).select(
        "file_id",
        "line_no",
        "event_time",
        F.col("first_received_at").alias("arrived_at"),
        F.floor(delay).cast("long").alias("delay_seconds"),
    )


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per host, approximate 50th, 95th and 99th percentile delivery delay in seconds."""
    recs = timed_records(LogWarehouse(spark, tables_dir))
    q = F.percentile_approx(_seconds_between("first_received_at", "event_time"), [0.5, 0.95, 0.99], accuracy)
    return recs.groupBy("host").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "host",
        "lines",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p95"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def host_silence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a host's log files grew but nothing of it was shipped, to spot shipper outages.

    ``bytes_written`` is what was written in that hour; ``gap_start`` the first hour of the unbroken series of
    such hours. A line without a host belongs to the alphabetically first host on its file's other lines.
    """
    wh = LogWarehouse(spark, tables_dir)
    hour_of = lambda column: F.window(column, "1 hour")["start"].alias("hour_start")
    growth = wh.table("file_growth").where("bytes_written > 0").groupBy("file_id", "host", "hour_start").agg(F.max("bytes_written").alias("n"))
    ran = growth.groupBy("host", hour_of("hour_start")).agg(F.sum("n").alias("bytes_written"))
    arrivals = wh.table("log_lines").groupBy("file_id", "host", hour_of("received_at")).agg(F.count(F.lit(1)).alias("n"))
    first_host = arrivals.groupBy("file_id").agg(F.min("host").alias("first_host"))
    shipped = arrivals.join(first_host, "file_id").select(F.coalesce("host", "first_host").alias("host"), "hour_start").distinct()
    silent = ran.join(shipped, ["host", "hour_start"], "left_anti")
    # Hours of one series have the same distance to their rank.
    rank = F.row_number().over(Window.partitionBy("host").orderBy("hour_start"))
    series = silent.withColumn("series", F.timestamp_add("HOUR", -rank, F.col("hour_start")))
    return series.withColumn("gap_start", F.min("hour_start").over(Window.partitionBy("host", "series"))).drop("series")


# DuckDB statements of what these jobs return.

PER_FILE_PARSE_STATS_SQL = f"""
WITH {RECORDS_CTE}, {FILES_CTE},
flags AS (
  SELECT file_id, line_no, copies, regexp_matches(value, '{LINE_PATTERN_RE2}') AS parsed,
         regexp_matches(value, '{LINE_PATTERN_RE2}')
           AND NOT regexp_matches(regexp_extract(value, '{LINE_PATTERN_RE2}', 1),
                                  '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\.[0-9]{{3}}$') AS bad_clock
  FROM lines
)
SELECT g.file_id, f.log_date, f.file_path IS NOT NULL AS listed, CAST(sum(copies) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE parsed) AS BIGINT) AS parsed,
       CAST(count(*) FILTER (WHERE NOT parsed) AS BIGINT) AS unparsed,
       CAST(count(*) FILTER (WHERE bad_clock) AS BIGINT) AS bad_clock
FROM flags g LEFT JOIN files f USING (file_id) GROUP BY g.file_id, f.log_date, f.file_path
"""

MANIFEST_RECONCILIATION_SQL = f"""
WITH {FILES_CTE},
shipped AS (SELECT file_id, count(*) AS line_rows FROM log_lines GROUP BY file_id)
SELECT coalesce(s.file_id, f.file_id) AS file_id,
       CASE WHEN f.file_id IS NULL THEN 'unlisted' ELSE 'empty' END AS problem,
       f.file_path, CAST(coalesce(s.line_rows, 0) AS BIGINT) AS line_rows
FROM shipped s FULL OUTER JOIN files f USING (file_id)
WHERE s.file_id IS NULL OR f.file_id IS NULL
"""

LATE_ARRIVALS_SQL = f"""
WITH {RECORDS_CTE}, {FILES_CTE}, {TIMED_CTE}
SELECT file_id, line_no, event_time, first_received_at AS arrived_at,
       CAST(floor(epoch_us(first_received_at - event_time) / 1e6) AS BIGINT) AS delay_seconds
FROM timed WHERE epoch_us(first_received_at - event_time) > 3600000000
"""

HOST_SILENCE_GAPS_SQL = """
WITH growth AS (SELECT DISTINCT ON (file_id, hour_start) * FROM file_growth WHERE bytes_written > 0),
ran AS (SELECT host, date_trunc('hour', hour_start) AS hour_start, CAST(sum(bytes_written) AS BIGINT) AS bytes_written FROM growth GROUP BY 1, 2),
hosts AS (SELECT file_id, min(host) AS first_host FROM log_lines GROUP BY 1),
shipped AS (SELECT DISTINCT coalesce(host, first_host) AS host, date_trunc('hour', received_at) AS hour_start FROM log_lines JOIN hosts USING (file_id)),
silent AS (SELECT * FROM ran ANTI JOIN shipped USING (host, hour_start)),
numbered AS (SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY host ORDER BY hour_start)) AS series FROM silent)
SELECT host, hour_start, bytes_written, min(hour_start) OVER (PARTITION BY host, series) AS gap_start FROM numbered
"""
