"""Parsing, filters and the four reports on hand-built edge-case lines."""

from __future__ import annotations

import pytest

from loglens.config import TOKEN_PATTERN, WORD_PATTERN
from loglens.operators import aggregates as A
from loglens.operators.filters import filter_time_of_day
from loglens.operators.parse import parse_logs, unparsed_lines
from loglens.sources.text import read_log_lines

# Made-up log lines covering interval bounds, spacing, duplicates, case,
# non-ASCII text, an impossible clock and five lines that must be rejected.
EDGE_LINES = [
    "11:02:53.641 [main] INFO  App.Main$ - at start",
    "11:02:53.642 [main] INFO  App.Main$ - just inside",
    "23:02:53.766 [main] WARN  App.Main$ - last inside",
    "23:02:53.767 [main] WARN  App.Main$ - at end",
    "09:15:00.000 [w-1] ERROR App.Db$ - early",
    "09:45:00.000 [w-1] ERROR  App.Db$ - two spaces",
    "14:00:00.000 [] ERROR App.Db$ - <ae0bf1cg2A5fZ9w>",
    "14:00:00.000 [] ERROR App.Db$ - <ae0bf1cg2A5fZ9w>",
    '00:30:00.000 [w 2] ERROR App.Db$ - a - b, "c"',
    "14:10:00.000 [w-1] ERROR App.Db$ - ?!?!?!?!?!?!?!?!?!?!?!?!",
    "15:00:00.000 [w-1] error App.Db$ - lower case",
    "15:00:00.000 [w-1] DEBUG App.Db$ - a\U0001F600",
    "15:00:01.000 [w-1] DEBUG App.Db$ - ééééé",
    "99:00:00.000 [w-1] ERROR App.Db$ - bad clock",
    "12:00:00.000 [main] INFO  app.Main$ - lower-case logger",
    "12:00:00.000 [main] INFO  App2$ - digit in logger",
    "12:00:00.000 [main] INFO  App.Main - no dollar",
    "12:00:00.000 [main] INFO  - no logger",
    "    at App.Db.open(Db.java:1)",
]

EXPECTED = {
    WORD_PATTERN: {
        "A1": {"DEBUG": 1, "ERROR": 2, "INFO": 1, "WARN": 1, "error": 1},
        "A2": {"00": 1, "09": 2, "14": 2, "99": 1},
        "O1": [("09", 2), ("14", 2), ("00", 1), ("99", 1)],
        "A3": {"DEBUG": 2, "ERROR": 7, "INFO": 2, "WARN": 2, "error": 1},
        "A4": {"DEBUG": 3, "ERROR": 17, "INFO": 11, "WARN": 11, "error": 10},
    },
    TOKEN_PATTERN: {
        "A1": {"ERROR": 2},
        "A2": {"14": 2},
        "O1": [("14", 2)],
        "A3": {"DEBUG": 2, "ERROR": 7, "INFO": 2, "WARN": 2, "error": 1},
        "A4": {"ERROR": 17},
    },
}


@pytest.fixture()
def edge_logs(spark):
    return parse_logs(spark.createDataFrame([(v,) for v in EDGE_LINES], "value string"))


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


@pytest.mark.parametrize("pattern", [WORD_PATTERN, TOKEN_PATTERN])
def test_reports_on_edge_lines(edge_logs, pattern):
    want = EXPECTED[pattern]
    assert as_dict(A.level_counts_in_interval(edge_logs, pattern=pattern)) == want["A1"]
    hourly = A.hourly_error_counts(edge_logs, pattern)
    assert as_dict(hourly) == want["A2"]
    assert [tuple(r) for r in A.rank_error_hours(hourly).collect()] == want["O1"]
    assert as_dict(A.level_counts(edge_logs)) == want["A3"]
    assert as_dict(A.max_message_length(edge_logs, pattern)) == want["A4"]


def test_rejected_lines(spark, edge_logs):
    lines = spark.createDataFrame([(v,) for v in EDGE_LINES], "value string")
    rejected = [r.value for r in unparsed_lines(lines).collect()]
    assert rejected == EDGE_LINES[14:]
    assert edge_logs.count() == 14


def test_fields_and_untrimmed_message(spark):
    lines = spark.createDataFrame(
        [("12:00:00.000 [t 1] WARN  App.X$ - ",), ("12:00:00.000 [t 1] WARN  App.X$ -",), (" 12:00:00.000 [t] WARN App.X$ - x",)],
        "value string",
    )
    rows = parse_logs(lines).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.log_time, r.thread, r.level, r.logger, r.message) == ("12:00:00.000", "t 1", "WARN", "App.X", "")
    assert A.level_counts(parse_logs(lines)).collect()[0].message_count == 1
    assert A.level_counts_in_interval(parse_logs(lines)).count() == 0


def test_message_stops_at_line_terminators(spark):
    lines = spark.createDataFrame(
        [("12:00:00.000 [t] INFO  App.X$ - left right",), ("12:00:00.000 [t] INFO  App.X$ - a\u0085b",)],
        "value string",
    )
    assert sorted(r.message for r in parse_logs(lines).collect()) == ["a", "left"]


def test_byte_order_mark_and_line_endings_are_removed(spark, tmp_path):
    body = "12:00:00.000 [t] INFO  App.X$ - one\n13:00:00.000 [t] WARN  App.X$ - two\n"
    (tmp_path / "plain.log").write_text(body, encoding="utf-8")
    (tmp_path / "crlf.log").write_bytes(("\ufeff" + body.replace("\n", "\r\n")).encode("utf-8"))
    logs = parse_logs(read_log_lines(spark, str(tmp_path / "plain.log")))
    crlf = parse_logs(read_log_lines(spark, str(tmp_path / "crlf.log")))
    cols = ["log_time", "thread", "level", "logger", "message"]
    assert sorted(logs.select(cols).collect()) == sorted(crlf.select(cols).collect())


def test_invalid_utf8_becomes_replacement_character(spark, tmp_path):
    (tmp_path / "bad.log").write_bytes(b"12:00:00.000 [t] INFO  App.X$ - caf\xff!\n")
    rows = parse_logs(read_log_lines(spark, str(tmp_path / "bad.log"))).collect()
    assert len(rows) == 1 and "\ufffd" in rows[0].message


def test_empty_input_and_empty_interval(spark, edge_logs):
    empty = parse_logs(spark.createDataFrame([], "value string"))
    assert A.level_counts(empty).count() == 0
    assert A.level_counts(empty).columns == ["level", "message_count"]
    assert A.level_counts_in_interval(edge_logs, start="12:00:00.000", end="12:00:00.000").count() == 0
    assert A.level_counts_in_interval(edge_logs, start="23:00:00.000", end="01:00:00.000").count() == 0


def test_bad_interval_bounds_raise(edge_logs):
    with pytest.raises(ValueError):
        filter_time_of_day(edge_logs, start="25:00:00.000")


def test_invalid_clock_can_fail_the_job(edge_logs):
    with pytest.raises(Exception):
        filter_time_of_day(edge_logs, on_invalid="error").collect()


def test_results_do_not_depend_on_partitioning(spark, edge_logs):
    one = as_dict(A.level_counts(edge_logs.repartition(1)))
    many = as_dict(A.level_counts(edge_logs.repartition(7)))
    assert one == many


def test_reports_over_raw_text_files(spark, tmp_path):
    import gzip

    from loglens.plans.tasks import run_reports_on_text

    logs = tmp_path / "logs"
    logs.mkdir()
    half = len(EDGE_LINES) // 2
    (logs / "a.log").write_text("\n".join(EDGE_LINES[:half]) + "\n", encoding="utf-8")
    with gzip.open(logs / "b.log.gz", "wt", encoding="utf-8") as fh:
        fh.write("\n".join(EDGE_LINES[half:]) + "\n")
    out = tmp_path / "reports"
    reports = run_reports_on_text(spark, str(logs), str(out))
    want = EXPECTED[WORD_PATTERN]
    assert as_dict(reports["task1"]) == want["A1"]
    assert as_dict(reports["task2Intermediate"]) == want["A2"]
    assert as_dict(reports["task3"]) == want["A3"]
    assert as_dict(reports["task4"]) == want["A4"]
    ranked = spark.read.text(str(out / "task2")).collect()
    assert [tuple(r.value.split(",")) for r in ranked] == [(h, str(n)) for h, n in want["O1"]]
    keys = [r.value.split(",")[0] for r in spark.read.text(str(out / "task3")).collect()]
    assert keys == sorted(keys)
