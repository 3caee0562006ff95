"""Bounded-memory heavy hitters with mergeable Misra-Gries summaries.

Each task keeps at most ``k`` counters over its messages, folding in one
Arrow batch at a time: batch counts are added and, when more than ``k``
counters remain, the (k+1)-th largest count is subtracted from all and
counters at or below zero are dropped. Task summaries are then merged the
same way after a shuffle of at most ``k`` rows per task.

For a message with true count ``c`` the kept counter ``m`` satisfies
``c - D <= m <= c``, where ``D`` (the total subtracted, at most
``N / (k + 1)`` for ``N`` items) is tracked exactly; so ``m + D`` is an
upper estimate within ``D`` of the truth, and every message with ``c > D``
keeps a counter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.config import checkpoint_dir, ship_package

SUMMARY_SCHEMA = "item string, count long, subtracted long, total long"


def _reduce(counts: pd.Series, k: int) -> tuple[pd.Series, int]:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count when there are more."""
    if len(counts) <= k:
        return counts, 0
    cut = int(counts.nlargest(k + 1).iloc[-1])
    kept = counts - cut
    return kept[kept > 0], cut


def _summarise(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        subtracted = 0
        total = 0
        for batch in batches:
            items = batch["item"]
            total += len(items)
            counts = counts.add(items.value_counts(dropna=False), fill_value=0).astype("int64")
            counts, cut = _reduce(counts, k)
            subtracted += cut
        out = pd.DataFrame({"item": counts.index.astype(object), "count": counts.values.astype("int64")})
        out["subtracted"] = 0
        out["total"] = 0
        # One bookkeeping row per task carries its subtracted amount and item count.
        book = pd.DataFrame({"item": [None], "count": [0], "subtracted": [subtracted], "total": [total]})
        yield pd.concat([out, book], ignore_index=True)

    return run


def heavy_hitters(items: DataFrame, item_col: str, k: int) -> DataFrame:
    """Merged summary: ``item, lower, upper, n`` for the at most ``k`` items with a counter.

    ``lower <= true count <= upper`` and ``upper - lower`` is the same bound
    ``D <= n / (k + 1)`` for every item; ``n`` is the number of items seen.
    Null items are not counted as candidates but do count in ``n``. Only
    two scalars (the total subtracted and ``n``) come back to the driver.
    """
    ship_package(items.sparkSession)
    per_task = items.select(F.col(item_col).alias("item")).mapInPandas(_summarise(k), SUMMARY_SCHEMA)
    merged = per_task.groupBy("item").agg(
        F.sum("count").alias("count"), F.sum("subtracted").alias("subtracted"), F.sum("total").alias("total")
    )
    # At most k rows per task: materialise once in the shared checkpoint folder.
    checkpoint_dir(items.sparkSession)
    merged = merged.checkpoint(eager=True)
    book = merged.where(F.col("item").isNull()).select("subtracted", "total").collect()
    task_subtracted, n = (int(book[0]["subtracted"]), int(book[0]["total"])) if book else (0, 0)
    candidates = merged.where(F.col("item").isNotNull()).select("item", "count")
    # The merge step: subtract the (k+1)-th largest merged count, keep what stays positive.
    top = candidates.orderBy(F.desc("count")).limit(k + 1).agg(F.count(F.lit(1)).alias("m"), F.min("count").alias("c"))
    row = top.collect()[0]
    cut = int(row["c"]) if row["m"] > k else 0
    bound = task_subtracted + cut
    return (
        candidates.withColumn("lower", F.col("count") - F.lit(cut))
        .where(F.col("lower") > 0)
        .select("item", "lower", (F.col("lower") + F.lit(bound)).alias("upper"), F.lit(n).alias("n"))
    )
