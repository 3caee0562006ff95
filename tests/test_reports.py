"""The analysis reports against DuckDB statements and against each other."""

from __future__ import annotations

import os

import pytest
from loglens.plans import tasks
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (tasks.level_counts, tasks.LEVEL_COUNTS_SQL),
    (tasks.level_counts_in_interval, tasks.LEVEL_COUNTS_IN_INTERVAL_SQL),
    (tasks.hourly_error_counts, tasks.HOURLY_ERROR_COUNTS_SQL),
    (tasks.max_message_length_by_level, tasks.MAX_MESSAGE_LENGTH_BY_LEVEL_SQL),
    (tasks.run_log_reports, tasks.RUN_LOG_REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_duckdb(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001).collect(), duckdb_rows(sf001, sql))


def test_resume_equals_uninterrupted_run(spark, sf001, out_dir):
    whole = tasks.run_log_reports(spark, sf001, os.path.join(out_dir, "whole")).collect()
    resumed = tasks.resume_log_reports_after_stop(spark, sf001, os.path.join(out_dir, "resumed"), stops=(1, 0, 2)).collect()
    assert sorted(whole) == sorted(resumed)


def test_existing_report_folder_is_refused(spark, sf001, out_dir):
    path = os.path.join(out_dir, "task3")
    tasks.level_counts(spark, sf001, path)
    with pytest.raises(Exception):
        tasks.level_counts(spark, sf001, path)


def test_ranked_file_is_in_rank_order(spark, sf001, out_dir):
    ranked = tasks.rank_error_hours(spark, sf001, out_dir)
    rows = ranked.orderBy("rank").collect()
    counts = [r.error_count for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    on_disk = spark.read.text(os.path.join(out_dir, "task2")).collect()
    assert [int(r.value.split(",")[1]) for r in on_disk] == counts


def test_report_invariants(spark, sf001):
    rows = tasks.run_log_reports(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r.report, {})[r.key] = r.value
    for level, n in by["task1"].items():
        assert n <= by["task3"][level]
    assert by["task2"] == by["task2Intermediate"]
    assert sum(by["task2"].values()) <= by["task3"].get("ERROR", 0)
    assert set(by["task4"]) <= set(by["task3"])
