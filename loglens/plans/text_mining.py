"""Message content: injected token instances, templates, frequent messages and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import mask_digits, message_length
from loglens.operators.dedup import collapse_copies
from loglens.operators.filters import message_matches
from loglens.operators.parse import parse_logs
from loglens.operators.sketches import heavy_hitters
from loglens.plans.records_sql import FILES_CTE, RECORDS_CTE
from loglens.plans.warehouse import LogWarehouse, with_file_facts


def token_match_rate_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: records, records containing the injected token pattern (setting 2), and their share."""
    wh = LogWarehouse(spark, tables_dir)
    pattern = wh.setting(2).message_pattern
    recs = wh.records(derive={"hit": message_matches("message", pattern)}, keep=["level", "hit"])
    return (
        recs.groupBy("level")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("hit").alias("matching"))
        .withColumn("match_rate", F.col("matching") / F.col("records"))
    )


def token_pattern_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-overlapping, leftmost, greedy instance of the injected token pattern in the messages.

    ``position`` is 1-based in UTF-16 code units. Each instance is found again
    from the end of the previous one; since every instance is itself a
    match, its first occurrence from there is where the regex found it.
    """
    wh = LogWarehouse(spark, tables_dir)
    pattern = wh.setting(2).message_pattern
    hits = wh.records(
        derive={"found": F.regexp_extract_all("message", F.lit(pattern), 0)},
        keep=["message", "found"],
        where=message_matches("message", pattern),
    )
    located = hits.withColumn(
        "starts",
        F.expr(
            """aggregate(found, named_struct('next', 1, 'starts', cast(array() AS array<int>)),
                 (acc, m) -> named_struct('next', locate(m, message, acc.next) + length(m),
                                          'starts', array_append(acc.starts, locate(m, message, acc.next)))).starts"""
        ),
    )
    exploded = located.select(
        "file_id", "line_no", "message", F.posexplode(F.arrays_zip("found", "starts")).alias("i", "hit")
    )
    start = F.col("hit.starts")
    return exploded.select(
        "file_id",
        "line_no",
        (message_length(F.substring(F.col("message"), 1, start - 1)) + 1).cast("int").alias("position"),
        F.col("hit.found").alias("instance"),
        (F.length("hit.found") / 3).cast("int").alias("tokens"),
    )


def message_templates(spark: SparkSession, tables_dir: str, min_records: int = 2) -> DataFrame:
    """Messages grouped by logger and digit-masked template, for templates with ``min_records`` or more.

    The template is computed before copies collapse, so the message text
    itself never crosses a shuffle.
    """
    recs = LogWarehouse(spark, tables_dir).records(
        derive={"template": mask_digits("message")}, keep=["logger", "template", "level"]
    )
    per_level = recs.groupBy("logger", "template", "level").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_level.groupBy("logger", "template")
        .agg(F.sum("n").cast("long").alias("records"), F.count(F.lit(1)).alias("levels"))
        .where(F.col("records") >= min_records)
    )


def frequent_messages_approx(spark: SparkSession, tables_dir: str, k: int = 5000, rows: int = 50) -> DataFrame:
    """The most frequent messages in one pass with at most ``k`` counters per task.

    Lists every message occurring in more than ``N / rows`` records, none
    below ``N / (10 * rows)``, with ``approx_count`` between the true count
    and the true count plus ``N / (k + 1)``.
    """
    recs = LogWarehouse(spark, tables_dir).records(keep=["message"])
    hitters = heavy_hitters(recs, "message", k)
    floor = F.col("n") / (10 * rows)
    return (
        hitters.where(F.col("lower") >= floor)
        .orderBy(F.desc("lower"), "item")
        .limit(rows)
        .select(F.col("item").alias("message"), F.col("upper").cast("long").alias("approx_count"))
    )


def stratified_line_sample(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20_260_901
) -> DataFrame:
    """A repeatable sample of about ``fraction`` of each level's records, at least one per level.

    A record is kept when a hash of ``(seed, file_id, line_no)`` falls below
    ``fraction``, so the sample does not depend on partitioning. A level with
    no kept record contributes its record with the smallest hash.

    The per-level check needs no collapse of copies (copies share their
    hash), so it is a plain hash aggregate over the parsed lines. Records of
    levels without a kept one are found by level and hash together, so a
    frequent level is spread over all tasks.
    """
    wh = LogWarehouse(spark, tables_dir)
    setting = wh.setting(1)

    def score(df):
        u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "file_id", "line_no"), 11).cast("double") / float(1 << 53)
        return df.withColumn("u", u)

    lines = score(parse_logs(wh.shipped_lines().select("file_id", "line_no", "value"), setting.line_pattern))
    per_level = lines.groupBy("level").agg(
        F.max((F.col("u") < fraction).cast("int")).alias("any_kept"), F.min("u").alias("min_u")
    )
    columns = ["file_id", "line_no", "level", "message"]
    missing = per_level.where("any_kept = 0").select("level", F.col("min_u").alias("u"))
    least = lines.where(F.col("u") >= fraction).join(missing, ["level", "u"], "left_semi")
    return collapse_copies(lines.where(F.col("u") < fraction).select(columns).unionAll(least.select(columns)))


def error_template_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each ERROR message template first and last appeared on each host, to spot new kinds of failure.

    Templates are digit-masked messages per logger; days come from the
    listed files' names (records of unlisted or undated files are left out);
    the host is the file's, else the line's. Counted per file before the
    manifest join: ``host, logger, template, first_seen, last_seen, days, records``.
    """
    wh = LogWarehouse(spark, tables_dir)
    recs = wh.records(
        derive={"template": mask_digits("message")}, keep=["logger", "template", "host"], where=F.col("level") == "ERROR"
    )
    per_file = recs.groupBy("file_id", "host", "logger", "template").agg(F.count(F.lit(1)).alias("n"))
    dated = with_file_facts(per_file, wh.manifest().select("file_id", "file_host", "log_date"), how="inner").where(
        F.col("log_date").isNotNull()
    )
    return dated.groupBy(F.coalesce("file_host", "host").alias("host"), "logger", "template").agg(
        F.min("log_date").alias("first_seen"),
        F.max("log_date").alias("last_seen"),
        F.count_distinct("log_date").alias("days"),
        F.sum("n").cast("long").alias("records"),
    )


# DuckDB statements of what some of these jobs return.

TOKEN_MATCH_RATE_BY_LEVEL_SQL = f"""
WITH {RECORDS_CTE}
SELECT level, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE regexp_matches(message, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){{5,15}}')) AS BIGINT) AS matching,
       count(*) FILTER (WHERE regexp_matches(message, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){{5,15}}')) / count(*) AS match_rate
FROM measured GROUP BY level
"""

MESSAGE_TEMPLATES_SQL = f"""
WITH {RECORDS_CTE}
SELECT logger, regexp_replace(message, '[0-9]+', '<*>', 'g') AS template, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT level) AS BIGINT) AS levels
FROM measured GROUP BY logger, template HAVING count(*) >= 2
"""

ERROR_TEMPLATE_FIRST_SEEN_SQL = f"""
WITH {RECORDS_CTE}, {FILES_CTE}
SELECT coalesce(f.file_host, m.host) AS host, m.logger, regexp_replace(m.message, '[0-9]+', '<*>', 'g') AS template,
       min(f.log_date) AS first_seen, max(f.log_date) AS last_seen,
       CAST(count(DISTINCT f.log_date) AS BIGINT) AS days, CAST(count(*) AS BIGINT) AS records
FROM measured m JOIN files f USING (file_id)
WHERE m.level = 'ERROR' AND f.log_date IS NOT NULL
GROUP BY 1, 2, 3
"""
