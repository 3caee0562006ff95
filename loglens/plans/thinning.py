"""A thinned log archive from which the analysis reports still come out exactly."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.config import fresh_output_dir, saved
from loglens.functions.lines import strip_line
from loglens.operators.dedup import collapse_copies
from loglens.operators.parse import parse_logs, with_parse_flag
from loglens.operators.sequences import running_sums
from loglens.plans.tasks import grouped_reports, summary_columns
from loglens.plans.warehouse import LogWarehouse
from loglens.sources.tables import AnalysisSetting

# Records that agree in these count alike in every report, but for the longest message.
GROUP = ["level", "hour", "matches", "inside"]


def drawn_lines(measured: DataFrame, one_in: int = 10) -> DataFrame:
    """``file_id, line_no, weight`` of the lines to keep, of ``measured`` (key, ``parsed``, ``GROUP`` and ``length``).

    Lines that don't parse and errors all stay. Of another group of n records, one in ``one_in`` stays, rounded up,
    chosen by a hash of file and line. The weights of a group add up to n. One record with a level's longest
    matching message always stays.
    """
    always = ~F.col("parsed") | (F.col("level") == "ERROR")
    others = measured.where(~always).withColumn("draw", F.xxhash64(F.lit("draw"), "file_id", "line_no"))
    longest = measured.where("matches").groupBy("level").agg(F.max("length").alias("length"))
    shown = others.where("matches").join(longest, ["level", "length"]).groupBy("level").agg(F.min("draw").alias("shown"))
    first = F.coalesce(F.col("draw") != F.col("shown"), F.lit(True))
    queue = others.join(shown, "level", "left").select("file_id", "line_no", *GROUP, first.alias("later"), "draw")
    numbered = running_sums(queue, GROUP, ["later", "draw", "file_id", "line_no"], F.lit(1), "nth")
    sizes = others.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.ceil(F.col("n") / one_in))
    weight = F.floor(F.col("n") / F.col("k")) + F.when(F.col("nth") <= F.col("n") % F.col("k"), 1).otherwise(0)
    drawn = numbered.join(sizes, GROUP).where("nth <= k").select("file_id", "line_no", weight.cast("bigint").alias("weight"))
    return measured.where(always).select("file_id", "line_no", F.lit(1).cast("bigint").alias("weight")).unionAll(drawn)


def weighted_reports(measured: DataFrame, weight) -> DataFrame:
    """The five reports (``report, key, value``) of records that each count ``weight`` times."""
    summary = measured.groupBy(*GROUP).agg(F.sum(weight).alias("n"), F.max("length").alias("max_length"))
    return grouped_reports(summary.withColumn("run", F.lit(0)), "run").drop("run")


def archive_reports(archive: DataFrame, setting: AnalysisSetting) -> DataFrame:
    """The five reports made from a thinned archive (``value, weight``)."""
    records = parse_logs(archive.select(strip_line("value").alias("value"), "weight"), setting.line_pattern)
    return weighted_reports(records.withColumns(summary_columns(setting)), F.col("weight"))


def thin_log_archive(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write a thinned copy of the log lines, ``file_id, line_no, value, weight``, and return it.

    The five reports are made from the written copy and compared with those of all lines; the job fails if they differ.
    """
    wh = LogWarehouse(spark, tables_dir)
    setting = wh.setting(1)
    out = output_path or fresh_output_dir(spark, "thinned-logs")
    flagged = with_parse_flag(wh.shipped_lines().select("file_id", "line_no", "value"), setting.line_pattern)
    measured = saved(collapse_copies(flagged.withColumns(summary_columns(setting)).select("file_id", "line_no", "parsed", *GROUP, "length")))
    # Texts are joined to the drawn lines only.
    texts = wh.table("log_lines").select("file_id", "line_no", "value")
    kept = collapse_copies(texts.join(drawn_lines(measured), ["file_id", "line_no"]))
    kept.select("file_id", "line_no", "value", "weight").write.parquet(os.path.join(out, "archive"))

    archive = spark.read.parquet(os.path.join(out, "archive"))
    full, thinned = saved(weighted_reports(measured.where("parsed"), F.lit(1))), saved(archive_reports(archive, setting))
    if not full.exceptAll(thinned).isEmpty() or not thinned.exceptAll(full).isEmpty():
        raise RuntimeError(f"the reports of the thinned archive in {out} differ from those of all lines")
    return archive
