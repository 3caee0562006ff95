"""Column functions on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from loglens.functions import (
    clock_millis,
    code_points,
    event_time,
    file_date,
    format_log_line,
    hour_bucket,
    is_valid_clock,
    mask_digits,
    message_length,
    report_count,
    report_key,
    strip_line,
    valid_report_line,
)
from loglens.functions.reports import HOURLY_REPORT_LINE
from loglens.operators.parse import parse_logs


def one_col(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_strip_line(spark):
    got = one_col(spark, ["\ufeffa\r", "a\r\r", "\ufeff\ufeffa", "", "\r", " a "], strip_line("v"))
    assert got == ["a", "a\r", "\ufeffa", "", "", " a "]


def test_clock_checks(spark):
    clocks = ["00:00:00.000", "23:59:59.999", "24:00:00.000", "99:00:00.000", "12:60:00.000", "12:00:61.000", "9:00:00.000"]
    assert one_col(spark, clocks, is_valid_clock("v")) == [True, True, False, False, False, False, False]
    assert one_col(spark, ["01:02:03.004", "99:00:00.000"], clock_millis("v")) == [3_723_004, None]
    assert one_col(spark, ["09:00:00.000", "99:01:00.000"], hour_bucket("v")) == ["09", "99"]


def test_lengths_count_utf16_units(spark):
    values = ["", "abc", "a\U0001F600", "é", " x", "中文"]
    assert one_col(spark, values, message_length("v")) == [0, 3, 3, 2, 2, 2]
    assert one_col(spark, values, code_points("v")) == [0, 3, 2, 2, 2, 2]


def test_format_pads_but_never_cuts_and_round_trips(spark):
    rows = [("12:00:00.000", "t", "INFO", "App.X", "hi"), ("12:00:00.000", "", "WARNING", "App.X", " x ")]
    df = spark.createDataFrame(rows, "log_time string, thread string, level string, logger string, message string")
    lines = df.select(format_log_line("log_time", "thread", "level", "logger", "message").alias("value"))
    got = [r.value for r in lines.collect()]
    assert got == ["12:00:00.000 [t] INFO  App.X$ - hi", "12:00:00.000 [] WARNING App.X$ -  x "]
    back = parse_logs(lines).select("log_time", "thread", "level", "logger", "message").collect()
    assert [tuple(r) for r in back] == rows


def test_file_date(spark):
    paths = ["/var/log/h/service.2026-11-02.log.gz", "/var/log/h/service.log", "/x/2026-01-01/s.2026-13-40.log", None]
    assert one_col(spark, paths, file_date("v")) == [dt.date(2026, 11, 2), None, None, None]


def test_event_time(spark):
    df = spark.createDataFrame([(dt.date(2026, 9, 1), "13:04:05.678"), (dt.date(2026, 9, 1), "24:00:00.000")], "d date, t string")
    got = [r[0] for r in df.select(event_time("d", "t")).collect()]
    assert got == [dt.datetime(2026, 9, 1, 13, 4, 5, 678000), None]


def test_report_lines(spark):
    values = ["ERROR,81", "09,37", "9,37", "x,-5", " a,1", "a,1 ", "a\t1", "a,", "a,b,1", "a,99999999999999999999", ",3"]
    assert one_col(spark, values, valid_report_line("v")) == [True, True, True, True, False, False, False, False, False, False, False]
    assert one_col(spark, values[:4], valid_report_line("v", HOURLY_REPORT_LINE)) == [False, True, False, False]
    assert one_col(spark, ["09,37"], report_key("v")) == ["09"]
    assert one_col(spark, ["x,-5"], report_count("v")) == [-5]


def test_mask_digits(spark):
    assert one_col(spark, ["a12b3 4", "none"], mask_digits("v")) == ["a<*>b<*> <*>", "none"]
