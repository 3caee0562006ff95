"""Jobs whose output is not fixed exactly, checked against exact answers and stated bounds."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from loglens.plans import profiles, quality, text_mining
from loglens.plans.records_sql import RECORDS_CTE
from tests.oracle import duckdb_rows


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def exact_records(tables):
    sql = f"WITH {RECORDS_CTE} SELECT file_id, line_no, level, message, length FROM measured"
    return duckdb_rows(tables, sql)


def test_stratified_sample_bounds(spark, tables, exact_records):
    rows = text_mining.stratified_line_sample(spark, tables).collect()
    keys = [(r.file_id, r.line_no) for r in rows]
    assert len(keys) == len(set(keys))
    truth = {(f, ln): (lv, msg) for f, ln, lv, msg, _ in exact_records}
    assert all(truth[(r.file_id, r.line_no)] == (r.level, r.message) for r in rows)
    per_level = Counter(lv for lv, _ in truth.values())
    kept = Counter(r.level for r in rows)
    for level, n in per_level.items():
        assert kept[level] >= 1
        assert abs(kept[level] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(tuple(r) for r in text_mining.stratified_line_sample(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == sorted(tuple(r) for r in rows)


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    lo = sorted_values.index(value) + 1
    hi = n - sorted_values[::-1].index(value)
    return min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_length_quantiles(spark, tables, exact_records):
    lengths = {}
    for _, _, lv, _, ln in exact_records:
        lengths.setdefault(lv, []).append(ln)
    for r in profiles.message_length_quantiles(spark, tables).collect():
        v = sorted(lengths[r.level])
        assert r.records == len(v) and r.max_length == v[-1]
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, got, q)


def test_approx_distinct_within_five_percent(spark, tables, exact_records):
    distinct = {}
    for _, _, lv, msg, _ in exact_records:
        distinct.setdefault(lv, set()).add(msg)
    for r in profiles.approx_distinct_messages_per_level(spark, tables).collect():
        exact = len(distinct[r.level])
        assert abs(r.approx_distinct - exact) <= 0.05 * exact


def test_frequent_messages_bounds(spark, tables, exact_records):
    counts = Counter(msg for _, _, _, msg, _ in exact_records)
    n = len(exact_records)
    rows = {r.message: r.approx_count for r in text_mining.frequent_messages_approx(spark, tables).collect()}
    assert len(rows) <= 50
    for msg, c in counts.items():
        if c > n / 50:
            assert msg in rows
    for msg, approx in rows.items():
        assert counts[msg] >= n / 500
        assert counts[msg] <= approx <= counts[msg] + n / 500


def test_token_instances_match_a_regex_scan(spark, tables, exact_records):
    pattern = re.compile(r"([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}")
    want = []
    for f, ln, _, msg, _ in exact_records:
        for m in pattern.finditer(msg):
            pos = len(msg[: m.start()].encode("utf-16-le")) // 2 + 1
            want.append((f, ln, pos, m.group(0), len(m.group(0)) // 3))
    got = [tuple(r) for r in text_mining.token_pattern_instances(spark, tables).collect()]
    assert sorted(got) == sorted(want)


def test_delay_quantiles_ranks(spark, tables):
    from loglens.plans.records_sql import FILES_CTE, TIMED_CTE

    sql = f"""WITH {RECORDS_CTE}, {FILES_CTE}, {TIMED_CTE}
              SELECT ev_host, epoch_us(first_received_at - event_time) / 1e6 FROM timed"""
    delays = {}
    for host, d in duckdb_rows(tables, sql):
        delays.setdefault(host, []).append(round(d, 6))
    for r in quality.arrival_delay_quantiles(spark, tables).collect():
        v = sorted(delays[r.host])
        assert r.lines == len(v)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(v, round(got, 6), q)


def test_saved_report_drift_is_consistent(spark, tables):
    from loglens.plans import runs, tasks

    drift = runs.saved_report_drift(spark, tables).collect()
    saved = {(r.host, r.report, r.key): r["count"] for r in runs.latest_successful_reports(spark, tables).collect()}
    states = {r.run_id: r.setting_id for r in runs.current_run_status(spark, tables).collect()}
    chosen = {r.host: r.run_id for r in runs.latest_successful_reports(spark, tables).collect()}
    fresh = {(r.host, r.report, r.key): r.value for r in tasks.host_run_reports(spark, tables).collect()}
    for r in drift:
        assert r.saved != r.recomputed
        assert saved.get((r.host, r.report, r.key)) == r.saved
        if states.get(chosen.get(r.host)) == 1:
            assert fresh.get((r.host, r.report, r.key)) == r.recomputed
