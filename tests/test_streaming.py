"""Stream jobs and the keyed line store on small, made-up deliveries with copies and late arrivals."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loglens.operators import aggregates
from loglens.operators.parse import parse_logs
from loglens.sinks.line_store import LineStore
from loglens.sources.tables import AnalysisSetting
from loglens.streaming import jobs

SCHEMA = "file_id long, line_no long, host string, value string, received_at timestamp_ntz"
T0 = dt.datetime(2026, 9, 1, 12, 0)


def made_up_deliveries():
    """Invented log lines: file 1 has copies (one re-sent a day later), file 2 a null host filled later."""
    lines = [
        (1, 1, "h1", "12:00:00.000 [m] INFO  App.A$ - one", T0),
        (1, 2, "h1", "12:00:01.000 [m] ERROR App.A$ - two", T0),
        (1, 2, "h1", "12:00:01.000 [m] ERROR App.A$ - two", T0),
        (1, 3, "h1", "\ufeff12:00:02.000 [m] WARN  App.A$ - three\r", T0 + dt.timedelta(minutes=1)),
        (1, 4, "h1", "    at App.A.run(A.java:1)", T0 + dt.timedelta(minutes=1)),
        (2, 1, None, "13:00:00.000 [w] ERROR App.B$ - four", T0 + dt.timedelta(days=1)),
        (1, 2, "h1", "12:00:01.000 [m] ERROR App.A$ - two", T0 + dt.timedelta(days=1)),
        (2, 1, "h2", "13:00:00.000 [w] ERROR App.B$ - four", T0 + dt.timedelta(days=2)),
        (2, 2, "h2", "14:00:00.000 [w] debug App.B$ - five", T0 + dt.timedelta(days=2)),
    ]
    return lines


def land(spark, landing, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))


def test_line_store_merges_are_idempotent_and_fill_hosts(spark, out_dir):
    rows = made_up_deliveries()
    df = spark.createDataFrame(rows, SCHEMA)
    store = LineStore(spark, os.path.join(out_dir, "store"))
    day = F.to_date("received_at")
    for d in ("2026-09-01", "2026-09-02"):
        assert store.merge(d, df.where(day == d))
    assert not store.merge("2026-09-01", df.where(day == "2026-09-01"))
    store.merge("2026-09-03", df.where(day == "2026-09-03"))
    got = {(r.file_id, r.line_no): (r.host, r.stored_at) for r in store.read().collect()}
    assert len(got) == 6
    assert got[(1, 2)] == ("h1", T0)
    assert got[(2, 1)] == ("h2", T0 + dt.timedelta(days=1))
    assert store.inserted("2026-09-03").count() == 1


def test_line_store_reads_a_batch_once(spark, out_dir):
    rows_read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            rows_read.add(len(frame))
            yield frame

    rows = made_up_deliveries()
    store = LineStore(spark, os.path.join(out_dir, "store"))
    for name, part in (("a", rows[:5]), ("b", rows[5:])):
        store.merge(name, spark.createDataFrame(part, SCHEMA).mapInPandas(counted, SCHEMA))
    assert rows_read.value == len(rows)
    assert store.read().count() == 6


def test_line_store_writes_few_files_per_bucket(spark, out_dir):
    """Made-up lines of three files, dealt over all shuffle partitions as if each were large."""
    lines = [(n % 3, n, "h", f"line {n}", T0) for n in range(300)]
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store = LineStore(spark, os.path.join(out_dir, "store"))
        store.merge("a", spark.createDataFrame(lines, SCHEMA))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    assert len(store.inserted("a").inputFiles()) == 3


def test_line_store_keeps_odd_lines(spark, out_dir):
    """Made-up lines without a number or text, and one key with two texts."""
    day = dt.timedelta(days=1)
    first = [(1, None, "h", "no number", T0), (1, 1, None, None, T0), (1, 2, None, "x", T0), (1, 2, None, "y", T0)]
    again = [(*r[:2], "h2", r[3], T0 + day) for r in first]
    store = LineStore(spark, os.path.join(out_dir, "store"))
    for name, rows in (("a", first), ("b", again), ("c", [])):
        store.merge(name, spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, store.read().collect()), key=str) == [
        (1, 1, "h2", None, T0),
        (1, 2, "h2", "x", T0),
        (1, 2, "h2", "y", T0),
        (1, None, "h", "no number", T0),
        (1, None, "h2", "no number", T0 + day),
    ]


def test_stream_counts_equal_batch_across_a_restart(spark, out_dir):
    rows = made_up_deliveries()
    landing = os.path.join(out_dir, "landing")
    work = os.path.join(out_dir, "work")
    setting = AnalysisSetting()
    land(spark, landing, rows[:5], "a")
    jobs.run_incremental(spark, os.path.join(landing, "*"), work, jobs.level_counts_handler(setting))
    first = {r.level: r.message_count for r in jobs.level_counts_result(spark, work).collect()}
    assert first == {"INFO": 1, "ERROR": 1, "WARN": 1}
    land(spark, landing, rows[5:7], "b")
    land(spark, landing, rows[7:], "c")
    jobs.run_incremental(spark, os.path.join(landing, "*"), work, jobs.level_counts_handler(setting))
    # A second run with nothing new changes nothing.
    jobs.run_incremental(spark, os.path.join(landing, "*"), work, jobs.level_counts_handler(setting))
    got = {r.level: r.message_count for r in jobs.level_counts_result(spark, work).collect()}
    batch = parse_logs(
        spark.createDataFrame(rows, SCHEMA).dropDuplicates(["file_id", "line_no"]).withColumn(
            "value", F.regexp_replace("value", "^\\ufeff|\\r$", "")
        )
    )
    assert got == {r.level: r.message_count for r in aggregates.level_counts(batch).collect()}


def test_stream_records_keep_first_arrival(spark, out_dir):
    rows = made_up_deliveries()
    landing = os.path.join(out_dir, "landing")
    work = os.path.join(out_dir, "work")
    for i, part in enumerate((rows[:5], rows[5:7], rows[7:])):
        land(spark, landing, part, f"p{i}")
    jobs.run_incremental(spark, os.path.join(landing, "*"), work, jobs.parse_to_store_handler(AnalysisSetting()))
    recs = {(r.file_id, r.line_no): r for r in jobs.records_result(spark, work).collect()}
    assert set(recs) == {(1, 1), (1, 2), (1, 3), (2, 1), (2, 2)}
    assert recs[(1, 2)].first_received_at == T0
    assert recs[(1, 3)].message == "three"
    bad = [(r.file_id, r.line_no) for r in jobs.quarantine_result(spark, work).collect()]
    assert bad == [(1, 4)]


@pytest.mark.parametrize("delay_hours,counted", [(0, 1), (3, 0)])
def test_hourly_errors_set_late_records_aside(spark, out_dir, delay_hours, counted):
    manifest = spark.createDataFrame(
        [(7, "/var/log/h9/service.2026-09-01.log", "h9", dt.date(2026, 9, 1))],
        "file_id long, file_path string, file_host string, log_date date",
    )
    arrival = dt.datetime(2026, 9, 1, 10, 0, 5) + dt.timedelta(hours=delay_hours)
    rows = [(7, 1, None, "10:00:00.000 [x] ERROR App.C$ - boom", arrival)]
    landing = os.path.join(out_dir, "landing")
    work = os.path.join(out_dir, "work")
    land(spark, landing, rows, "a")
    jobs.run_incremental(spark, os.path.join(landing, "*"), work, jobs.hourly_error_handler(AnalysisSetting(), lambda: manifest))
    got = jobs.hourly_error_result(spark, work).collect()
    late = jobs.late_result(spark, work).collect()
    assert len(got) == counted and len(late) == 1 - counted
    if counted:
        assert (got[0].host, got[0].hour_start, got[0].errors) == ("h9", dt.datetime(2026, 9, 1, 10), 1)
    else:
        assert late[0].delay_seconds == 3 * 3600 + 5


def test_hours_are_whole_in_any_session_zone_and_late_listings_count(spark, out_dir):
    """Made-up errors of one hour in three batches; one file is listed only after its line arrived."""
    line = "10:{:02d}:00.000 [x] ERROR App.C$ - boom"
    batches = [[(7, 1, None, line.format(1), 1)], [(8, 1, None, line.format(2), 3), (7, 2, None, line.format(3), 5)], [(7, 3, None, line.format(50), 51)], [(7, 4, None, "20:00:00.000 [x] INFO  App.C$ - end", 600)]]
    landing, work, listed = os.path.join(out_dir, "landing"), os.path.join(out_dir, "work"), [7]

    def manifest():
        return spark.createDataFrame([(i, "h9", dt.date(2026, 9, 1)) for i in listed], "file_id long, file_host string, log_date date")

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for i, rows in enumerate(batches):
            land(spark, landing, [(*r[:4], dt.datetime(2026, 9, 1, 10) + dt.timedelta(minutes=r[4])) for r in rows], f"p{i}")
            listed[1:] = [8] if i == 3 else []
            jobs.run_incremental(spark, os.path.join(landing, "*"), work, jobs.hourly_error_handler(AnalysisSetting(), manifest))
        got = [tuple(r) for r in jobs.hourly_error_result(spark, work).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [("h9", dt.datetime(2026, 9, 1, 10), 4)]


@pytest.mark.parametrize("handler", [jobs.hourly_error_handler, jobs.error_alert_handler])
def test_errors_of_a_batch_meet_the_manifest_once(spark, out_dir, handler):
    """Made-up errors in two batches; the files are counted as they are read."""
    rows_read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            rows_read.add(len(frame))
            yield frame

    def manifest():
        schema = "file_id long, file_host string, log_date date"
        return spark.createDataFrame([(7, "h9", dt.date(2026, 9, 1))], schema).mapInPandas(counted, schema)

    landing, work = os.path.join(out_dir, "landing"), os.path.join(out_dir, "work")
    for n in (1, 2):
        land(spark, landing, [(7, n, None, "10:00:00.000 [x] ERROR App.C$ - boom", dt.datetime(2026, 9, 1, 10, n))], f"p{n}")
    jobs.run_incremental(spark, os.path.join(landing, "*"), work, handler(AnalysisSetting(), manifest))
    assert rows_read.value == 2


def test_hourly_errors_of_odd_files_and_lines(spark, out_dir):
    """Made-up errors: a file listed twice, one without a day, one without a host, one not listed, and a line without text."""
    day, line = dt.date(2026, 9, 1), "10:00:00.000 [x] ERROR App.C$ - boom"
    files = [(1, "h1", day), (1, "h1", day), (2, "h2", None), (3, None, day)]
    manifest = spark.createDataFrame(files, "file_id long, file_host string, log_date date")
    rows = [(i, 1, f"line-{i}", line, dt.datetime(2026, 9, 1, 10, 1)) for i in (1, 2, 3, 4)]
    landing, work = os.path.join(out_dir, "landing"), os.path.join(out_dir, "work")
    land(spark, landing, [*rows, (3, 2, None, None, rows[0][4])], "a")
    jobs.run_incremental(spark, os.path.join(landing, "*"), work, jobs.hourly_error_handler(AnalysisSetting(), lambda: manifest))
    ten = dt.datetime(2026, 9, 1, 10)
    assert sorted(map(tuple, jobs.hourly_error_result(spark, work).collect())) == [("h1", ten, 2), ("line-3", ten, 1)]
    waiting = jobs.state_tables(spark, work).latest("pending", jobs.PENDING_SCHEMA)
    assert [(r.file_id, r.host) for r in waiting.collect()] == [(4, "line-4")]


def test_reports_are_published_at_a_fixed_path(spark, out_dir):
    landing, work, reports = (os.path.join(out_dir, name) for name in ("landing", "work", "reports"))
    for i, part in enumerate((made_up_deliveries()[:5], made_up_deliveries()[5:])):
        land(spark, landing, part, f"p{i}")
        jobs.run_incremental(spark, os.path.join(landing, "*"), work, jobs.run_reports_handler(AnalysisSetting(), reports))
        counts = {r.level: r.message_count for r in jobs.current_reports(spark, reports)["task3"].collect()}
        assert counts == ({"INFO": 1, "ERROR": 1, "WARN": 1}, {"INFO": 1, "ERROR": 2, "WARN": 1, "debug": 1})[i]


def test_alerts_are_raised_once_across_a_restart(spark, out_dir):
    """Made-up errors of one five-minute window in three batches, with copies; the second batch reaches the threshold."""
    def errors(numbers, minute):
        return [(7, n, None, f"10:01:{n:02d}.000 [x] ERROR App.C$ - boom", dt.datetime(2026, 9, 1, 10, minute)) for n in numbers]

    manifest = spark.createDataFrame([(7, "h9", dt.date(2026, 9, 1))], "file_id long, file_host string, log_date date")
    landing, work, raised = os.path.join(out_dir, "landing"), os.path.join(out_dir, "work"), []
    for i, rows in enumerate((errors(range(1, 4), 2), errors(range(2, 7), 3), errors(range(1, 10), 4))):
        land(spark, landing, rows, f"p{i}")
        jobs.run_incremental(spark, os.path.join(landing, "*"), work, jobs.error_alert_handler(AnalysisSetting(), lambda: manifest, threshold=5))
        raised.append([tuple(r) for r in jobs.alerts_result(spark, work).collect()])
    window = dt.datetime(2026, 9, 1, 10)
    assert raised == [[], [("h9", window, 6)], [("h9", window, 6)]]
    assert [tuple(r) for r in jobs.alert_counts_result(spark, work).collect()] == [("h9", window, 9)]


def test_lines_beyond_one_block_and_in_late_copies_count_once(spark, out_dir):
    lines = [(1, n, "h", f"12:00:00.000 [m] INFO  App.A$ - {n}", T0) for n in range(0, 40_000, 1000)]
    landing, work = os.path.join(out_dir, "landing"), os.path.join(out_dir, "work")
    for i, part in enumerate((lines[:30] + lines[:5], lines[20:])):
        land(spark, landing, part, f"p{i}")
        jobs.run_incremental(spark, os.path.join(landing, "*"), work, jobs.level_counts_handler(AnalysisSetting()))
    assert [tuple(r) for r in jobs.level_counts_result(spark, work).collect()] == [("INFO", 40)]
