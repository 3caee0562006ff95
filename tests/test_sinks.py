"""Writers read back: daily log folders, report files and the command line."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

from loglens.operators.aggregates import order_report
from loglens.operators.parse import parse_logs
from loglens.operators.render import format_log_lines
from loglens.sinks.reports import read_report, write_report
from loglens.sources.text import read_log_lines

FIELDS = ["log_time", "thread", "level", "logger", "message"]


def made_up_records(spark):
    """Invented records on two days, written out of time order."""
    rows = [
        (dt.datetime(2026, 9, 2, 9, 0, 1), "09:00:01.000", "w-1", "WARN", "App.X", "second day"),
        (dt.datetime(2026, 9, 1, 23, 59, 59), "23:59:59.999", "w-1", "ERROR", "App.X", "late, with a comma"),
        (dt.datetime(2026, 9, 1, 0, 0, 0), "00:00:00.000", "", "INFO", "App.Y", ""),
        (dt.datetime(2026, 9, 1, 12, 0, 0), "12:00:00.000", "main", "FATAL", "App.Y", "x  y"),
    ]
    return spark.createDataFrame(rows, "ts timestamp_ntz, log_time string, thread string, level string, logger string, message string")


def test_rendered_lines_parse_back(spark):
    logs = made_up_records(spark)
    rendered = format_log_lines(logs, keep=["ts"])
    back = parse_logs(rendered).select(FIELDS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, logs.select(FIELDS).collect()))
    without_logger = format_log_lines(logs, with_logger=False)
    assert parse_logs(without_logger).count() == 0


def test_report_round_trip_keeps_text_keys(spark, out_dir):
    report = spark.createDataFrame([("09", 3), ("10", 7), ("00", 1)], "hour string, error_count long")
    path = os.path.join(out_dir, "hourly")
    write_report(order_report(report), path)
    lines = [r.value for r in spark.read.text(path).collect()]
    assert lines == ["00,1", "09,3", "10,7"]
    back = read_report(spark, path, "hour", "error_count").collect()
    assert [(r.hour, r.error_count) for r in back] == [("00", 1), ("09", 3), ("10", 7)]


def test_command_line_lists_and_runs_jobs(data_root, out_dir):
    env = dict(os.environ)
    env["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    listed = subprocess.run([sys.executable, "-m", "loglens", "jobs"], capture_output=True, text=True, env=env, check=True)
    assert "run_log_reports" in listed.stdout.split()
    target = os.path.join(out_dir, "levels")
    subprocess.run(
        [sys.executable, "-m", "loglens", "job", "level_counts", "--tables", os.path.join(data_root, "sf0.001"), "--output", target],
        capture_output=True,
        text=True,
        env=env,
        check=True,
        timeout=600,
    )
    assert any(f.endswith(".parquet") for f in os.listdir(target))


def test_text_reader_can_name_the_source_file(spark, tmp_path):
    (tmp_path / "a.log").write_text("12:00:00.000 [t] INFO  App.X$ - one\n", encoding="utf-8")
    rows = read_log_lines(spark, str(tmp_path), with_source=True).collect()
    assert len(rows) == 1 and rows[0].source_file.endswith("a.log")
