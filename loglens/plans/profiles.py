"""Volume profiles of the logs: counts by day, host, hour and level.

Jobs that need facts about files (calendar day, manifest host) first reduce
records to one row per ``(file_id, ...)`` group and only then join the file
manifest, so the join meets a few rows per file instead of one per line.
All aggregations are partial per map task, so a hot key (a busy host or a
dominant level) sends one row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.config import saved
from loglens.functions.clock import hour_bucket, is_valid_clock
from loglens.functions.text import message_length
from loglens.operators.dedup import collapse_copies
from loglens.plans.records_sql import FILES_CTE, RECORDS_CTE
from loglens.plans.warehouse import LogWarehouse, with_file_facts


def _count(name: str = "message_count"):
    return F.count(F.lit(1)).alias(name)


def daily_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per calendar day (from the file name) and level; unlisted files give a null day."""
    wh = LogWarehouse(spark, tables_dir)
    per_file = wh.records(keep=["level"]).groupBy("file_id", "level").agg(_count("n"))
    joined = with_file_facts(per_file, wh.manifest().select("file_id", "log_date"))
    return joined.groupBy("log_date", "level").agg(F.sum("n").cast("long").alias("message_count"))


def host_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per host and level with each level's share of the host's records.

    The host is the line's own (non-null among its copies), else the
    manifest's host of its file.
    """
    wh = LogWarehouse(spark, tables_dir)
    per_file = wh.records(keep=["level", "host"]).groupBy("file_id", "host", "level").agg(_count("n"))
    joined = with_file_facts(per_file, wh.manifest().select("file_id", "file_host"))
    counts = joined.groupBy(F.coalesce("host", "file_host").alias("host"), "level").agg(
        F.sum("n").cast("long").alias("message_count")
    )
    per_host = Window.partitionBy("host")
    return counts.withColumn("share", F.col("message_count") / F.sum("message_count").over(per_host))


def hourly_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per hour of day (first two clock characters, impossible hours included) and level."""
    recs = LogWarehouse(spark, tables_dir).records(derive={"hour": hour_bucket("log_time")}, keep=["hour", "level"])
    return recs.groupBy("hour", "level").agg(_count())


def error_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of day (valid clocks only): records, ERROR records and their share."""
    recs = LogWarehouse(spark, tables_dir).records(
        derive={"hour": hour_bucket("log_time")}, keep=["hour", "level"], where=is_valid_clock("log_time")
    )
    return (
        recs.groupBy("hour")
        .agg(_count("records"), F.count_if(F.col("level") == "ERROR").alias("errors"))
        .withColumn("error_share", F.col("errors") / F.col("records"))
    )


def top_error_loggers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` loggers with the most ERROR records, all loggers tied at the k-th place included.

    ``rank`` is one more than the number of loggers with a larger count. The
    k-th largest count comes from a distributed top-k (no global sort); the
    rank window then runs over the few kept rows.
    """
    recs = LogWarehouse(spark, tables_dir).records(keep=["logger"], where=F.col("level") == "ERROR")
    per_logger = recs.groupBy("logger").agg(_count("error_count"))
    top = per_logger.orderBy(F.desc("error_count")).limit(k)
    threshold = top.agg(F.min("error_count").alias("threshold"))
    kept = per_logger.join(F.broadcast(threshold), F.col("error_count") >= F.col("threshold")).drop("threshold")
    return kept.withColumn("rank", F.rank().over(Window.orderBy(F.desc("error_count"))))


def top_longest_messages(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per level, the ``k`` records with the longest messages (ties by file and line).

    Only the length crosses the collapse shuffle. The ranking filter lets
    Spark cut each level to ``k`` rows per map task before the shuffle by
    level, so a dominant level costs no more than a rare one.
    """
    recs = LogWarehouse(spark, tables_dir).records(derive={"length": message_length("message")}, keep=["level", "length"])
    w = Window.partitionBy("level").orderBy(F.desc("length"), "file_id", "line_no")
    return (
        recs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("level", "rank", "file_id", "line_no", "length")
    )


def repeated_messages(spark: SparkSession, tables_dir: str, min_occurrences: int = 3) -> DataFrame:
    """Messages (per level, compared exactly) in at least ``min_occurrences`` records, with distinct hosts.

    Two plain aggregations (per level, message and host, then per level and
    message) replace a distinct aggregate, so nothing is expanded.
    """
    recs = LogWarehouse(spark, tables_dir).records(keep=["level", "message", "host"])
    per_host = recs.groupBy("level", "message", "host").agg(_count("n"))
    return (
        per_host.groupBy("level", "message")
        .agg(F.sum("n").cast("long").alias("occurrences"), F.count("host").alias("hosts"))
        .where(F.col("occurrences") >= min_occurrences)
    )


def distinct_messages_per_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and exactly counted distinct messages per level."""
    recs = LogWarehouse(spark, tables_dir).records(keep=["level", "message"])
    per_message = recs.groupBy("level", "message").agg(_count("n"))
    return per_message.groupBy("level").agg(
        F.sum("n").cast("long").alias("records"), F.count(F.lit(1)).alias("distinct_messages")
    )


def level_count_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by (day, hour, level) with subtotals per (day, hour), per day and overall.

    Records of unlisted files are left out. ``grouping_level`` is the number
    of columns rolled up (0 to 3).
    """
    wh = LogWarehouse(spark, tables_dir)
    per_file = (
        wh.records(derive={"hour": hour_bucket("log_time")}, keep=["hour", "level"])
        .groupBy("file_id", "hour", "level")
        .agg(_count("n"))
    )
    listed = with_file_facts(per_file, wh.manifest().select("file_id", "log_date"), how="inner")
    return listed.rollup("log_date", "hour", "level").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("grouping_level"),
        F.sum("n").cast("long").alias("message_count"),
    ).select("log_date", "hour", "level", "grouping_level", "message_count")


def normalized_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per upper-cased level, with how many written spellings merged into it."""
    recs = LogWarehouse(spark, tables_dir).records(keep=["level"])
    per_spelling = recs.groupBy("level").agg(_count("n"))
    return per_spelling.groupBy(F.upper("level").alias("level")).agg(
        F.sum("n").cast("long").alias("message_count"), F.count(F.lit(1)).alias("spellings")
    )


def host_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, UTF-8 bytes (plus one line end each) and extra copies per host and day.

    Parsing plays no part: every distinct line counts.
    """
    wh = LogWarehouse(spark, tables_dir)
    lines = collapse_copies(
        wh.shipped_lines().select(
            "file_id", "line_no", "host", (F.octet_length("value") + 1).alias("bytes")
        ),
        copies_col="copies",
    )
    per_file = lines.groupBy("file_id", "host").agg(
        _count("lines"), F.sum("bytes").alias("bytes"), F.sum(F.col("copies") - 1).alias("copies")
    )
    joined = with_file_facts(per_file, wh.manifest().select("file_id", "file_host", "log_date"))
    return joined.groupBy(F.coalesce("host", "file_host").alias("host"), "log_date").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.sum("copies").cast("long").alias("copies"),
    )


def approx_distinct_messages_per_level(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact records and a HyperLogLog++ estimate of distinct messages per level.

    Only a 64-bit hash of each message crosses the shuffle; ``rsd`` is the
    sketch's relative standard deviation.
    """
    recs = LogWarehouse(spark, tables_dir).records(
        derive={"message_hash": F.xxhash64("message")}, keep=["level", "message_hash"]
    )
    return recs.groupBy("level").agg(
        _count("records"), F.approx_count_distinct("message_hash", rsd).cast("double").alias("approx_distinct")
    )


def message_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile and exact maximum message length per level.

    ``percentile_approx`` returns actual values; its rank error is at most
    ``1 / accuracy`` of the level's records.
    """
    recs = LogWarehouse(spark, tables_dir).records(derive={"length": message_length("message")}, keep=["level", "length"])
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return recs.groupBy("level").agg(_count("records"), q.alias("q"), F.max("length").alias("max_length")).select(
        "level",
        "records",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
        "max_length",
    )


def level_mix_shift_by_logger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logger and day, each level's share of the logger's records and its change from the previous day.

    Days come from the listed files' names (records of unlisted or undated
    files are left out). ``prev_share`` is the level's share on the logger's
    previous day with records (0 when the level was absent then, null on the
    logger's first day); ``change = share - prev_share``. Counted per file
    before the manifest join; the windows run over the per-day table.
    """
    wh = LogWarehouse(spark, tables_dir)
    per_file = wh.records(keep=["logger", "level"]).groupBy("file_id", "logger", "level").agg(_count("n"))
    dated = with_file_facts(per_file, wh.manifest().select("file_id", "log_date"), how="inner").where(
        F.col("log_date").isNotNull()
    )
    daily = dated.groupBy("logger", "log_date", "level").agg(F.sum("n").cast("long").alias("records"))
    daily = daily.withColumn(
        "share", F.col("records") / F.sum("records").over(Window.partitionBy("logger", "log_date"))
    )
    daily = saved(daily)
    days = daily.select("logger", "log_date").distinct().withColumn(
        "prev_day", F.lag("log_date").over(Window.partitionBy("logger").orderBy("log_date"))
    )
    before = daily.select(
        "logger", F.col("log_date").alias("prev_day"), "level", F.col("share").alias("prev_level_share")
    )
    joined = daily.join(days, ["logger", "log_date"]).join(before, ["logger", "prev_day", "level"], "left")
    prev_share = F.when(F.col("prev_day").isNotNull(), F.coalesce("prev_level_share", F.lit(0.0)))
    return joined.select(
        "logger",
        "log_date",
        "level",
        "records",
        "share",
        prev_share.alias("prev_share"),
        (F.col("share") - prev_share).alias("change"),
    )


# DuckDB statements of what some of these jobs return.

HOURLY_LEVEL_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT hour, level, CAST(count(*) AS BIGINT) AS message_count FROM measured GROUP BY hour, level
"""

ERROR_SHARE_BY_HOUR_SQL = f"""
WITH {RECORDS_CTE}
SELECT hour, CAST(count(*) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE level = 'ERROR') AS BIGINT) AS errors,
       count(*) FILTER (WHERE level = 'ERROR') / count(*) AS error_share
FROM measured WHERE valid_clock GROUP BY hour
"""

DISTINCT_MESSAGES_PER_LEVEL_SQL = f"""
WITH {RECORDS_CTE}
SELECT level, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT message) AS BIGINT) AS distinct_messages
FROM measured GROUP BY level
"""

NORMALIZED_LEVEL_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT upper(level) AS level, CAST(count(*) AS BIGINT) AS message_count,
       CAST(count(DISTINCT level) AS BIGINT) AS spellings
FROM measured GROUP BY upper(level)
"""

REPEATED_MESSAGES_SQL = f"""
WITH {RECORDS_CTE}
SELECT level, message, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT host) AS BIGINT) AS hosts
FROM measured GROUP BY level, message HAVING count(*) >= 3
"""

TOP_LONGEST_MESSAGES_SQL = f"""
WITH {RECORDS_CTE},
ranked AS (
  SELECT level, CAST(row_number() OVER (PARTITION BY level ORDER BY length DESC, file_id, line_no) AS INTEGER) AS rank,
         file_id, line_no, length FROM measured
)
SELECT * FROM ranked WHERE rank <= 5
"""

TOP_ERROR_LOGGERS_SQL = f"""
WITH {RECORDS_CTE},
per_logger AS (SELECT logger, CAST(count(*) AS BIGINT) AS error_count FROM measured WHERE level = 'ERROR' GROUP BY logger),
ranked AS (SELECT logger, error_count, CAST(rank() OVER (ORDER BY error_count DESC) AS INTEGER) AS rank FROM per_logger)
SELECT * FROM ranked WHERE error_count >= (SELECT min(error_count) FROM (SELECT error_count FROM per_logger ORDER BY error_count DESC LIMIT 10))
"""

DAILY_LEVEL_COUNTS_SQL = f"""
WITH {RECORDS_CTE}, {FILES_CTE}
SELECT f.log_date, m.level, CAST(count(*) AS BIGINT) AS message_count
FROM measured m LEFT JOIN files f USING (file_id) GROUP BY f.log_date, m.level
"""

HOST_LEVEL_COUNTS_SQL = f"""
WITH {RECORDS_CTE}, {FILES_CTE},
c AS (
  SELECT coalesce(m.host, f.file_host) AS host, m.level, CAST(count(*) AS BIGINT) AS message_count
  FROM measured m LEFT JOIN files f USING (file_id) GROUP BY 1, 2
)
SELECT host, level, message_count, message_count / sum(message_count) OVER (PARTITION BY host) AS share FROM c
"""

LEVEL_COUNT_ROLLUP_SQL = f"""
WITH {RECORDS_CTE}, {FILES_CTE}
SELECT f.log_date, m.hour, m.level,
       CAST(bit_count(GROUPING(f.log_date, m.hour, m.level)) AS INTEGER) AS grouping_level,
       CAST(count(*) AS BIGINT) AS message_count
FROM measured m JOIN files f USING (file_id)
GROUP BY ROLLUP (f.log_date, m.hour, m.level)
"""

HOST_DAILY_VOLUME_SQL = f"""
WITH {RECORDS_CTE}, {FILES_CTE}
SELECT coalesce(l.host, f.file_host) AS host, f.log_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(octet_length(encode(l.value)) + 1) AS BIGINT) AS bytes, CAST(sum(l.copies - 1) AS BIGINT) AS copies
FROM lines l LEFT JOIN files f USING (file_id) GROUP BY 1, 2
"""

LEVEL_MIX_SHIFT_BY_LOGGER_SQL = f"""
WITH {RECORDS_CTE}, {FILES_CTE},
daily AS (
  SELECT m.logger, f.log_date, m.level, CAST(count(*) AS BIGINT) AS records
  FROM measured m JOIN files f USING (file_id) WHERE f.log_date IS NOT NULL GROUP BY 1, 2, 3
),
shares AS (SELECT *, records / sum(records) OVER (PARTITION BY logger, log_date) AS share FROM daily),
days AS (
  SELECT logger, log_date, lag(log_date) OVER (PARTITION BY logger ORDER BY log_date) AS prev_day
  FROM (SELECT DISTINCT logger, log_date FROM daily)
)
SELECT s.logger, s.log_date, s.level, s.records, s.share,
       CASE WHEN d.prev_day IS NOT NULL THEN coalesce(p.share, 0.0) END AS prev_share,
       s.share - CASE WHEN d.prev_day IS NOT NULL THEN coalesce(p.share, 0.0) END AS change
FROM shares s JOIN days d USING (logger, log_date)
LEFT JOIN shares p ON p.logger = s.logger AND p.log_date = d.prev_day AND p.level = s.level
"""
