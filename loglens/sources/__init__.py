"""Readers: warehouse tables, analysis settings, raw text logs and saved reports."""

from loglens.sinks.reports import read_report
from loglens.sources.tables import AnalysisSetting, analysis_setting, file_manifest, read_table, shipped_lines
from loglens.sources.text import read_log_lines

__all__ = ["AnalysisSetting", "analysis_setting", "file_manifest", "read_log_lines", "read_report", "read_table", "shipped_lines"]
