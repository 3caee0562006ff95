"""Default settings and where jobs keep their working files.

The pattern and interval values below are the defaults of the original
analyzer's configuration; results only agree with it when they are unchanged.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Default layout of a log line, five groups: time of day, thread, level,
# logger (a literal '$' follows it, outside the group) and message.
DEFAULT_LINE_PATTERN = r"(^\d{2}:\d{2}:\d{2}\.\d{3})\s\[([^\]]*)\]\s([\w]+)\s+([A-Z][A-Za-z\.]+)\$\s-\s(.*)"
# The same layout with the level fixed to ERROR.
DEFAULT_ERROR_LINE_PATTERN = r"(^\d{2}:\d{2}:\d{2}\.\d{3})\s\[([^\]]*)\]\s(ERROR)\s+([A-Z][A-Za-z\.]+)\$\s-\s(.*)"
# Default message pattern of the analyzer: any word character.
WORD_PATTERN = r"[\w]+"
# Pattern whose instances the log generator injects into messages.
TOKEN_PATTERN = r"([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"
# Default time-of-day interval of the first report; both ends exclusive.
DEFAULT_START_TIME = "11:02:53.641"
DEFAULT_END_TIME = "23:02:53.767"

# The five report names of an analysis run, in the order they are produced.
REPORT_NAMES = ("task1", "task2Intermediate", "task2", "task3", "task4")
# File name of a report's single part file.
PART_FILE = "part-r-00000"

OUTPUT_DIR_CONF = "loglens.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh temporary folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loglens-checkpoints-"))
    return spark.sparkContext.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder; later reads survive lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder for one run of ``job``.

    It lies under ``loglens.output.dir`` when set, otherwise under the shared
    checkpoint folder, so every executor can write to it.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or os.path.join(checkpoint_dir(spark), "loglens-output")
    return os.path.join(root.rstrip("/"), f"{job}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``loglens`` importable in Python workers (for pandas-backed steps).

    The package is zipped once per Spark application and added with
    ``addPyFile``, which copies it to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="loglens-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "loglens"), "zip", root_dir=os.path.dirname(package_dir), base_dir="loglens"
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
