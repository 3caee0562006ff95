"""Physical-plan checks: single scans, pruned columns, no Python in the hot path, split hot files."""

from __future__ import annotations

import os
import re

import pytest
from loglens.plans import profiles, selections, tasks
from loglens.plans.text_mining import stratified_line_sample
from loglens.plans.warehouse import LogWarehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_report_summary_reads_the_lines_once_with_pruned_columns(spark, tables):
    wh = LogWarehouse(spark, tables)
    plan = plan_text(tasks.build_summary(wh, wh.setting(1)))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "log_lines" in line]
    assert len(scans) == 1
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scans[0]).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["file_id", "line_no", "value"]
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "job",
    [profiles.hourly_level_counts, profiles.distinct_messages_per_level, selections.error_records],
)
def test_jobs_stay_in_the_jvm(spark, tables, job):
    plan = plan_text(job(spark, tables))
    assert not any(node in plan for node in PYTHON_NODES)


def test_collapse_is_a_hash_aggregate(spark, tables):
    plan = plan_text(profiles.hourly_level_counts(spark, tables))
    assert "SortAggregate" not in plan
    assert "HashAggregate(keys=[file_id" in plan


def test_top_k_is_limited_before_the_shuffle(spark, tables):
    plan = plan_text(profiles.top_longest_messages(spark, tables))
    before_exchange = plan.split("Exchange hashpartitioning(level")[1]
    assert "WindowGroupLimit" in before_exchange


def line_scans(df) -> int:
    return sum("FileScan parquet" in line and "log_lines" in line for line in plan_text(df).splitlines())


@pytest.mark.parametrize("job", [tasks.host_run_reports, tasks.daily_run_reports])
def test_grouped_reports_read_the_lines_once(spark, tables, job):
    assert line_scans(job(spark, tables)) == 1


def test_sampled_levels_are_spread_over_tasks(spark, tables):
    plan = stratified_line_sample(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "Join [level#" in plan and not re.search(r"Join \[level#\d+\]", plan)
