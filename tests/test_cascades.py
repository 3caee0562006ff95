from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from loglens.plans.incidents import incidents


def test_overlapping_incidents_come_out_whole_and_apart(spark):
    """Made-up errors: two incidents at the same time on different hosts and loggers, over a low level of noise."""
    start = datetime(2026, 9, 1, 12)

    def error(host, minute, logger, message):
        return (host, int((start + timedelta(minutes=minute) - datetime(1970, 1, 1)).total_seconds() * 1000), logger, message)

    noise = [error(f"h{i % 6}", 47 * i - 9_000, f"Noise{i % 4}", "now and then") for i in range(400)]
    database = [error("h1", 1, "Db", "disk full")] + [error(f"h{1 + i % 3}", 2 + i / 4, "Db" if i % 4 else "Web", "no connection") for i in range(100)]
    payment = [error(f"h{4 + i % 2}", 5 + i / 4, "Pay", "card refused") for i in range(80)]
    table = spark.createDataFrame(noise + database + payment, "host string, at long, logger string, message string")
    first, second = incidents(table.repartition(5)).orderBy("started_at").collect()
    assert (first.first_logger, first.first_message, first.first_host, first.started_at) == ("Db", "disk full", "h1", start + timedelta(minutes=1))
    assert set(first.hosts) == {"h1", "h2", "h3"} and {"Db", "Web"} <= set(first.loggers) and 101 <= first.errors <= 104
    assert set(second.hosts) == {"h4", "h5"} and "Pay" in second.loggers and 80 <= second.errors <= 83
    assert first.top_messages[0].message == "no connection" and second.top_messages[0].errors == 80
    assert incidents(table.where(F.col("message") == "now and then")).isEmpty()
