"""Command line: ``python -m loglens <command> ...`` (or through ``spark-submit``).

Commands:

- ``reports --input PATH --output DIR``: the five analysis reports over raw
  text logs (files, folders or globs, compressed or not).
- ``job NAME --tables DIR --output DIR``: one job over a folder of warehouse
  tables, its result written as Parquet.
- ``jobs``: list the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from loglens.plans.catalog import JOBS


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("loglens").getOrCreate()
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loglens")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("reports", help="five analysis reports over raw text logs")
    rep.add_argument("--input", required=True)
    rep.add_argument("--output", required=True)
    rep.add_argument("--line-pattern", help="Java regular expression with five groups: time, thread, level, logger, message")
    rep.add_argument("--message-pattern", help="pattern that a counted message must contain")
    rep.add_argument("--start-time", help="start of task1's interval, HH:mm:ss.SSS, exclusive")
    rep.add_argument("--end-time", help="end of task1's interval, HH:mm:ss.SSS, exclusive")
    job = sub.add_parser("job", help="run one job over a folder of tables")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("--tables", required=True)
    job.add_argument("--output", required=True)
    sub.add_parser("jobs", help="list job names")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name in sorted(JOBS):
            print(name)
        return 0
    spark = _session()
    if args.command == "reports":
        from loglens.plans.tasks import run_reports_on_text

        names = ("line_pattern", "message_pattern", "start_time", "end_time")
        given = {name: getattr(args, name) for name in names if getattr(args, name) is not None}
        run_reports_on_text(spark, args.input, args.output, **given)
    else:
        JOBS[args.name](spark, args.tables).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
