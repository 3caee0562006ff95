"""Access to the log warehouse tables and the record pipeline every job shares.

``LogWarehouse(spark, tables_dir)`` reads Parquet tables from a folder. Its
``records()`` pipeline is: clean each shipped line (one byte-order mark and
one trailing CR removed), keep lines that fit the setting's layout, extract
the fields, and collapse repeated deliveries to one row per
``(file_id, line_no)``.

The collapse is the one large shuffle of most jobs. Jobs name the columns
they need (``keep``), derive measurements before the collapse (``derive``)
and filter on the text before it (``where``), so only narrow rows of the
records a job uses cross that shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.lines import file_date
from loglens.operators.dedup import collapse_copies
from loglens.operators.parse import parse_logs, unparsed_lines, with_parse_flag
from loglens.sources.tables import (
    AnalysisSetting,
    analysis_setting,
    file_manifest,
    read_table,
    shipped_lines,
)


@dataclass
class LogWarehouse:
    spark: SparkSession
    tables_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def setting(self, setting_id: int = 1) -> AnalysisSetting:
        return analysis_setting(self.spark, self.tables_dir, setting_id)

    def shipped_lines(self) -> DataFrame:
        """Every delivered row, value cleaned; copies kept."""
        return shipped_lines(self.spark, self.tables_dir)

    def lines(self, copies: bool = False) -> DataFrame:
        """One row per ``(file_id, line_no)``: value, host, first_received_at (and copies)."""
        return collapse_copies(
            self.shipped_lines().select("file_id", "line_no", "host", "value", "received_at"),
            copies_col="copies" if copies else None,
        )

    def records(
        self,
        setting: AnalysisSetting | None = None,
        line_pattern: str | None = None,
        derive: dict[str, Column] | None = None,
        keep: list[str] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Distinct parsed records.

        Columns: ``file_id, line_no, host, first_received_at, log_time,
        thread, level, logger, message``. The pattern is the setting's line
        pattern (setting 1 by default) unless ``line_pattern`` is given.

        ``derive`` adds columns computed from the fields *before* copies are
        collapsed, and ``keep`` names the only columns (besides the key) that
        go into the collapse; together they keep wide text such as the
        message out of the shuffle when a job needs only its measurements.
        ``where`` filters records before the collapse; it must depend on the
        line text only (never on host or arrival), so all copies agree.
        """
        pattern = line_pattern or (setting or self.setting(1)).line_pattern
        parsed = parse_logs(
            self.shipped_lines().select("file_id", "line_no", "host", "value", "received_at"),
            pattern,
        ).drop("value")
        if derive:
            parsed = parsed.withColumns(derive)
        if where is not None:
            parsed = parsed.where(where)
        if keep is not None:
            parsed = parsed.select("file_id", "line_no", *keep)
        return collapse_copies(parsed)

    def flagged_lines(self, setting: AnalysisSetting | None = None) -> DataFrame:
        """Distinct lines with ``parsed`` and the record fields (null when unparsed)."""
        pattern = (setting or self.setting(1)).line_pattern
        flagged = with_parse_flag(
            self.shipped_lines().select("file_id", "line_no", "host", "value", "received_at"),
            pattern,
        )
        return collapse_copies(flagged)

    def unparsed(self, setting: AnalysisSetting | None = None) -> DataFrame:
        """Distinct lines that do not fit the layout: ``file_id, line_no, value``."""
        pattern = (setting or self.setting(1)).line_pattern
        bad = unparsed_lines(self.shipped_lines().select("file_id", "line_no", "value"), pattern)
        return collapse_copies(bad)

    def manifest(self) -> DataFrame:
        """One row per listed file: ``file_id, file_path, file_host, log_date``."""
        return file_manifest(self.spark, self.tables_dir)

    def file_places(self) -> DataFrame:
        """One row per file: ``file_id, place_host, log_date``, by the file's latest listing.

        Where that has no host, or there is none, the first host on the file's lines counts. Files without a
        listing, or without a date in their name, have a null day.
        """
        latest = F.max_by(F.struct("host", "file_path"), F.struct("discovered_at", "host", "file_path"))
        listed = self.table("log_files").groupBy("file_id").agg(latest.alias("latest"))
        listed = listed.select("file_id", F.col("latest.host").alias("listed_host"), file_date("latest.file_path").alias("log_date"))
        named = listed.where("listed_host IS NOT NULL").select("file_id")
        on_lines = self.table("log_lines").select("file_id", "host").join(named, "file_id", "left_anti").distinct()
        hosts = on_lines.groupBy("file_id").agg(F.min("host").alias("line_host"))
        return listed.join(hosts, "file_id", "full").select("file_id", F.coalesce("listed_host", "line_host").alias("place_host"), "log_date")


def with_file_facts(per_file: DataFrame, manifest: DataFrame, how: str = "left") -> DataFrame:
    """Join rows keyed by ``file_id`` with the file manifest.

    Callers aggregate lines per file first, so this join meets one row per
    file (and group) instead of one per line; the manifest is also one row
    per file. Spark's adaptive execution turns it into a broadcast join when
    the measured manifest size is under its threshold.
    """
    return per_file.join(manifest, "file_id", how)


def host_of(line_host: str = "host", file_host: str = "file_host", prefer: str = "line") -> Column:
    """Host of a line: the line's own host, else the manifest's (or the other way round)."""
    if prefer == "line":
        return F.coalesce(F.col(line_host), F.col(file_host))
    return F.coalesce(F.col(file_host), F.col(line_host))
