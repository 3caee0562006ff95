"""Result tables of the stream jobs: one folder per micro-batch, so that a replayed batch counts once."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loglens.sinks.files import commit_folder, exists, finished_values


@dataclass
class ResultTables:
    """Tables under ``path/<name>/epoch=<number of the micro-batch>/``.

    A folder is written beside its place and then moved there, so it is complete or absent, and a batch that
    Spark repeats after a restart leaves it as it is. Running totals are read from the latest folder, lists
    such as alerts from all of them.
    """

    spark: SparkSession
    path: str

    def _folder(self, name: str, epoch: int) -> str:
        return os.path.join(self.path, name, f"epoch={epoch}")

    def epochs(self, name: str) -> list[int]:
        return sorted(map(int, finished_values(self.spark, os.path.join(self.path, name), "epoch")))

    def has(self, name: str, epoch: int) -> bool:
        return exists(self.spark, self._folder(name, epoch))

    def write(self, name: str, epoch: int, rows: DataFrame) -> None:
        if not self.has(name, epoch):
            staging = os.path.join(self.path, "_staging", f"{name}-{uuid.uuid4().hex[:12]}")
            rows.write.parquet(staging)
            commit_folder(self.spark, staging, self._folder(name, epoch))

    def read(self, name: str, schema: str, epochs: list[int] | None = None) -> DataFrame:
        """The rows of some micro-batches, or of all."""
        folders = [self._folder(name, epoch) for epoch in (self.epochs(name) if epochs is None else epochs)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def latest(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """The newest version of a running total, or that before micro-batch ``before``."""
        return self.read(name, schema, [epoch for epoch in self.epochs(name) if before is None or epoch < before][-1:])
