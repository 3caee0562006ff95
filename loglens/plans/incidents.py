"""Incidents: errors of many hosts and loggers that belong together, each with where and how it began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.config import saved
from loglens.functions.text import mask_digits
from loglens.operators.components import connected_components
from loglens.plans.cascades import timed_errors
from loglens.plans.warehouse import LogWarehouse


def error_slots(errors: DataFrame, slot_ms: int) -> DataFrame:
    """Errors per ``host, slot, logger, message``: number, first and last time. Later steps read only this."""
    slot = F.floor(F.col("at") / slot_ms).alias("slot")
    return errors.groupBy("host", slot, "logger", "message").agg(F.count(F.lit(1)).alias("errors"), F.min("at").alias("first_at"), F.max("at").alias("last_at"))


def unusual_slots(slots: DataFrame, least_errors: int, deviations: float) -> DataFrame:
    """``host, slot, leader`` where a host has far more errors than its mean per slot, and at least ``least_errors``.

    ``leader`` is the logger with at least half of them, null if there is none.
    """
    per_logger = slots.groupBy("host", "slot", "logger").agg(F.sum("errors").alias("errors"))
    busiest = F.max_by("logger", F.struct("errors", "logger"))
    cells = per_logger.groupBy("host", "slot").agg(F.sum("errors").alias("errors"), F.when(2 * F.max("errors") >= F.sum("errors"), busiest).alias("leader"))
    span = F.max("slot") - F.min("slot") + 1
    usual = cells.groupBy(F.col("host").alias("of_host")).agg((F.sum("errors") / span).alias("mean"), F.count(F.lit(1)).alias("cells"))
    # A host seen in few slots has no usual level yet: its mean then counts as zero.
    mean = F.when(F.col("cells") >= 20, F.col("mean")).otherwise(0.0)
    rated = cells.join(usual, F.col("host").eqNullSafe(F.col("of_host")))
    return rated.where((F.col("errors") >= least_errors) & (F.col("errors") > mean + deviations * F.sqrt(mean))).select("host", "slot", "leader")


def incidents(errors: DataFrame, slot_minutes: int = 10, least_errors: int = 4, deviations: float = 4.0, top_messages: int = 3) -> DataFrame:
    """One row per incident among ``host, at, logger, message`` rows.

    Slots with unusually many errors belong to one incident if they follow each other on a host, or if the same
    logger leads them on several hosts at that time. Incidents that overlap in time but share neither stay
    apart. An incident holds all errors of its slots.
    """
    slots = saved(error_slots(errors, slot_minutes * 60_000))
    cell = F.concat(F.lpad(F.col("slot").cast("string"), 12, "0"), F.lit("/"), F.coalesce("host", F.lit("")))  # sorts by time
    cells = saved(unusual_slots(slots, least_errors, deviations).withColumn("cell", cell))
    later = cells.select("host", (F.col("slot") - 1).alias("slot"), F.col("cell").alias("b"))
    on_host = cells.select("host", "slot", F.col("cell").alias("a")).join(later, ["host", "slot"]).select("a", "b")
    led = cells.where("leader IS NOT NULL")
    heads = led.groupBy("leader", "slot").agg(F.min("cell").alias("a"))
    at_once = led.join(heads, ["leader", "slot"]).select("a", F.col("cell").alias("b"))
    onwards = heads.join(heads.select("leader", (F.col("slot") - 1).alias("slot"), F.col("a").alias("b")), ["leader", "slot"]).select("a", "b")
    groups = connected_components(on_host.unionAll(at_once).unionAll(onwards))
    named = cells.join(groups, cells["cell"] == groups["node"], "left").select(F.coalesce("component", "cell").alias("incident"), "cell")
    members = saved(slots.withColumn("cell", cell).join(named, "cell"))

    per_message = members.groupBy("incident", "message").agg(F.sum("errors").alias("errors"))
    place = F.row_number().over(Window.partitionBy("incident").orderBy(F.desc("errors"), "message"))
    top = per_message.withColumn("place", place).where(F.col("place") <= top_messages).groupBy("incident")
    top = top.agg(F.sort_array(F.collect_list(F.struct("place", "message", "errors"))).alias("top"))
    first = F.min(F.struct("first_at", "host", "logger", "message"))
    facts = members.groupBy("incident").agg(
        first.alias("first"), F.max("last_at").alias("last_at"), F.sum("errors").alias("errors"),
        F.sort_array(F.collect_set("host")).alias("hosts"), F.sort_array(F.collect_set("logger")).alias("loggers"),
    )
    return facts.join(top, "incident").select(
        F.timestamp_millis("first.first_at").cast("timestamp_ntz").alias("started_at"), F.timestamp_millis("last_at").cast("timestamp_ntz").alias("ended_at"),
        "errors", "hosts", "loggers", F.col("first.host").alias("first_host"), F.col("first.logger").alias("first_logger"),
        F.col("first.message").alias("first_message"), F.transform("top", lambda t: F.struct(t["message"], t["errors"])).alias("top_messages"),
    )


def error_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents among all ERROR records; messages are shown with their numbers masked."""
    return incidents(timed_errors(LogWarehouse(spark, tables_dir), {"message": mask_digits("message")}))
