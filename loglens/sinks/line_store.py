"""A persistent store of log lines keyed by ``(file_id, line_no)``, merged batch by batch.

Layout under the store folder:

- ``data/batch=<b>/attempt=<a>/bucket=<n>/``: lines first stored by batch ``b``,
  by a bucket of their file, so that a merge reads only its own files' buckets;
- ``hosts/batch=<b>/attempt=<a>/``: hosts filled in by batch ``b`` for stored
  lines whose host was null;
- ``_commits/batch=<b>/attempt=<a>/``: one row marking that attempt of batch
  ``b`` as merged.

Readers see only committed attempts, so a merge stopped half-way leaves no
trace in the store, and merging a committed batch again changes nothing.
Every attempt writes to a folder of its own; nothing is overwritten or
deleted.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.dedup import LINE_KEY, collapse_copies
from loglens.sinks.files import committed_attempts, exists, mark_done

FILE_BUCKETS = 256
STORE_SCHEMA = "file_id long, line_no long, host string, value string, stored_at timestamp_ntz"


def file_bucket() -> Column:
    return F.pmod(F.xxhash64("file_id"), F.lit(FILE_BUCKETS)).cast("int")


@dataclass
class LineStore:
    spark: SparkSession
    path: str

    def _dir(self, kind: str, batch: str, attempt: str) -> str:
        return os.path.join(self.path, kind, f"batch={batch}", f"attempt={attempt}")

    def commit_pairs(self) -> list[tuple[str, str]]:
        """Committed ``(batch, attempt)`` pairs, from a listing of the commit markers."""
        return committed_attempts(self.spark, os.path.join(self.path, "_commits"), "batch")

    def committed_batches(self) -> list[str]:
        """Names of merged batches."""
        return sorted({b for b, _ in self.commit_pairs()})

    def _committed_paths(self, kind: str) -> list[str]:
        return [self._dir(kind, b, a) for b, a in self.commit_pairs()]

    def _stored(self, paths: list[str]) -> DataFrame:
        """Stored lines of some attempts with their ``bucket``; a filter on it skips the other buckets' files."""
        lines = self.spark.read.schema(STORE_SCHEMA + ", bucket int").option("basePath", os.path.join(self.path, "data")).parquet(*paths)
        return lines.select("file_id", "line_no", "host", "value", "stored_at", "bucket")

    def read(self) -> DataFrame:
        """The store: one row per key with ``host, value, stored_at``."""
        data_paths = self._committed_paths("data")
        if not data_paths:
            return self.spark.createDataFrame([], STORE_SCHEMA)
        data = self._stored(data_paths).drop("bucket")
        host_paths = self._committed_paths("hosts")
        if not host_paths:
            return data
        fills = (
            self.spark.read.schema("file_id long, line_no long, host string")
            .parquet(*host_paths)
            .groupBy(*LINE_KEY)
            .agg(F.max("host").alias("filled_host"))
        )
        return (
            data.join(fills, list(LINE_KEY), "left")
            .withColumn("host", F.coalesce("host", "filled_host"))
            .select("file_id", "line_no", "host", "value", "stored_at")
        )

    def inserted(self, batch: str) -> DataFrame:
        """Lines first stored by a merged batch: ``file_id, line_no, host, value, stored_at``."""
        for b, a in self.commit_pairs():
            path = self._dir("data", b, a)
            if b == batch and exists(self.spark, path):
                return self._stored([path]).drop("bucket")
        return self.spark.createDataFrame([], STORE_SCHEMA)

    def merge(self, batch: str, lines: DataFrame) -> bool:
        """Merge one batch of shipped lines; returns False when the batch was already merged.

        New keys are inserted with their earliest arrival in the batch; for
        stored keys only a null host is filled from a non-null copy.
        """
        if batch in self.committed_batches():
            return False
        attempt = uuid.uuid4().hex[:12]
        # Kept on disk while it is merged, so that the batch is read and collapsed once.
        incoming = collapse_copies(lines.select("file_id", "line_no", "host", "value", "received_at")).persist(StorageLevel.DISK_ONLY)
        try:
            self._write_attempt(batch, attempt, incoming)
        finally:
            incoming.unpersist()
        mark_done(self.spark, self._dir("_commits", batch, attempt))
        return True

    def _write_attempt(self, batch: str, attempt: str, incoming: DataFrame) -> None:
        """Write the new lines of a batch, and the hosts that it fills in, into the folders of one attempt."""
        data_paths = self._committed_paths("data")
        if data_paths:
            buckets = [r[0] for r in incoming.select(file_bucket()).distinct().collect()]
            stored = self._stored(data_paths).where(F.col("bucket").isin(buckets)).drop("bucket")
        else:
            stored = self.spark.createDataFrame([], STORE_SCHEMA).where(F.lit(False))  # known to be empty: Spark plans no join
        fresh = incoming.join(stored.select(*LINE_KEY), list(LINE_KEY), "left_anti")
        (
            fresh.select("file_id", "line_no", "host", "value", F.col("first_received_at").alias("stored_at"), file_bucket().alias("bucket"))
            .hint("rebalance", "bucket")  # few files per bucket; a bucket too large for one task is split
            .sortWithinPartitions("bucket", *LINE_KEY)
            .write.partitionBy("bucket")
            .parquet(self._dir("data", batch, attempt))
        )
        # Stored lines still without a host: null when stored, and not filled by an earlier batch.
        unfilled = stored.where(F.col("host").isNull()).select(*LINE_KEY)
        host_paths = self._committed_paths("hosts")
        if host_paths:
            filled = self.spark.read.schema("file_id long, line_no long, host string").parquet(*host_paths)
            unfilled = unfilled.join(filled.select(*LINE_KEY), list(LINE_KEY), "left_anti")
        fills = (
            incoming.where(F.col("host").isNotNull())
            .select(*LINE_KEY, F.col("host").alias("new_host"))
            .join(unfilled, list(LINE_KEY))
            .select(*LINE_KEY, F.col("new_host").alias("host"))
        )
        fills.write.parquet(self._dir("hosts", batch, attempt))
