"""A copy of the logs that can be shared: users, network addresses and hosts under stable pseudonyms."""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.config import fresh_output_dir, ship_package
from loglens.functions.pseudonyms import Pseudonyms
from loglens.plans.warehouse import LogWarehouse


def pseudonymised(lines: DataFrame, key: bytes) -> DataFrame:
    """``file_id, line_no, host, value`` with hosts, addresses and user ids replaced; a null host stays null.

    The key only travels with the Python function: neither the result nor the query plan shows it.
    """
    ship_package(lines.sparkSession)

    def replaced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = Pseudonyms(key)
        for frame in frames:
            hosts = [names.host(host) if host is not None else None for host in frame["host"]]
            yield frame.assign(host=hosts, value=[names.line(value) for value in frame["value"]])

    return lines.select("file_id", "line_no", "host", "value").mapInPandas(replaced, "file_id long, line_no long, host string, value string")


def pseudonymise_log_lines(spark: SparkSession, tables_dir: str, output_path: str | None = None, key: bytes | None = None) -> DataFrame:
    """Write each line once, as first received, with pseudonyms, and return the copy.

    The same ``key`` gives the same copy. Without one, a key is drawn for this copy and forgotten.
    """
    out = output_path or fresh_output_dir(spark, "shared-log-lines")
    first = F.min_by(F.struct("host", "value"), F.struct("received_at", F.col("host").isNull()))
    lines = LogWarehouse(spark, tables_dir).table("log_lines").groupBy("file_id", "line_no").agg(first.alias("line"))
    pseudonymised(lines.select("file_id", "line_no", "line.*"), key or secrets.token_bytes(32)).write.parquet(out)
    return spark.read.parquet(out)
