from __future__ import annotations

import os

import pytest

from loglens.plans.tasks import run_log_reports
from loglens.plans.thinning import archive_reports, thin_log_archive
from loglens.plans.warehouse import LogWarehouse
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_thinned_archive_gives_the_same_reports(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    archive = thin_log_archive(spark, tables)
    wanted = {(r.report, r.key): r.value for r in run_log_reports(spark, tables).collect()}
    found = archive_reports(archive, LogWarehouse(spark, tables).setting(1)).collect()
    assert {(r.report, r.key): r.value for r in found} == wanted
    rows = {(r.file_id, r.line_no): (r.value, r.weight) for r in archive.collect()}
    lines = {(f, n): v for f, n, v in duckdb_rows(tables, "SELECT DISTINCT file_id, line_no, value FROM log_lines")}
    assert len(rows) == archive.count() and all(lines[key] == value for key, (value, _) in rows.items())
    assert sum(weight for _, weight in rows.values()) == len(lines) and len(rows) < len(lines) / 2
    again = {(r.file_id, r.line_no): (r.value, r.weight) for r in thin_log_archive(spark, tables).collect()}
    assert again == rows
