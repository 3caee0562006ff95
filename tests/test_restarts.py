"""Runs that stopped half-way, and settings on the command line."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from loglens import __main__ as command
from loglens.operators.render import format_log_lines
from loglens.plans import tasks


def made_up_lines(spark, folder):
    rows = [("11:30:00.000", "t", "INFO", "App.A", "one"), ("12:30:00.000", "t", "ERROR", "App.A", "two words"), ("05:00:00.000", "t", "INFO", "App.A", "x1")]
    logs = spark.createDataFrame(rows, "log_time string, thread string, level string, logger string, message string")
    format_log_lines(logs).write.text(folder)
    return logs


def reports_in(spark, folder):
    return {name: sorted(map(tuple, tasks.read_back(spark, folder, name).collect())) for name in tasks.REPORT_NAMES}


def test_resume_after_a_crash_equals_an_uninterrupted_run(spark, tmp_path):
    made_up_lines(spark, str(tmp_path / "logs"))
    whole, broken = str(tmp_path / "whole"), str(tmp_path / "broken")
    for out in (whole, broken):
        tasks.run_reports_on_text(spark, str(tmp_path / "logs"), out)
    wanted = reports_in(spark, whole)
    os.remove(os.path.join(broken, "task3", "_SUCCESS"))  # as a crash while writing leaves it
    kept = os.stat(os.path.join(broken, "task1", "_SUCCESS")).st_mtime_ns
    # Reading the input again would give these reports of nothing.
    summary = spark.createDataFrame([], "level string, hour string, matches boolean, inside boolean, n long, max_length long")
    tasks.run_reports(spark, summary, broken, resume=True)
    assert reports_in(spark, broken) == wanted
    assert os.stat(os.path.join(broken, "task1", "_SUCCESS")).st_mtime_ns == kept
    with pytest.raises(FileExistsError):
        tasks.run_reports(spark, summary, broken)


def test_command_line_settings_change_the_interval(spark, tmp_path):
    made_up_lines(spark, str(tmp_path / "logs"))
    base = ["reports", "--input", str(tmp_path / "logs"), "--output"]
    command.main([*base, str(tmp_path / "default")])
    command.main([*base, str(tmp_path / "early"), "--start-time", "04:00:00.000", "--end-time", "12:00:00.000", "--message-pattern", "[0-9]"])
    assert reports_in(spark, str(tmp_path / "default"))["task1"] == [("ERROR", 1), ("INFO", 1)]
    assert reports_in(spark, str(tmp_path / "early"))["task1"] == [("INFO", 1)]


def test_both_line_layouts(spark):
    logs = spark.createDataFrame([("11:30:00.000", "t", "INFO", "App.A", "a\r\nb")], "log_time string, thread string, level string, logger string, message string")
    assert format_log_lines(logs).first().value == "11:30:00.000 [t] INFO  App.A$ - a b"
    assert format_log_lines(logs, with_logger=False).first().value == "11:30:00.000 [t] INFO  - a b"
