from __future__ import annotations

import os

from pyspark.sql import functions as F

from loglens.functions.pseudonyms import Pseudonyms
from loglens.operators.parse import line_matches, record_fields
from loglens.plans import sharing
from loglens.plans.warehouse import LogWarehouse

# Made-up addresses and user ids, and texts that only look like them.
NAMED = ["10.0.0.1", "010.0.0.1", "10.0.0.01", "999.1.22.333", "u1", "u01", "u7", "u123456789012345678901", "u" + "9" * 6000]
PLAIN = ["1.2.3", "1.2.3.4.5", "1234.1.1.1", "1.1.1.1234", "xu1", "u1x", "u1_", "u", "U7", "10:20:30.123", "﻿", "line end\r"]


def test_pseudonyms_are_one_to_one_and_keep_the_format():
    names = Pseudonyms(b"first key")
    copies = [names.line(text) for text in NAMED]
    assert len(set(copies)) == len(NAMED) and not set(copies) & set(NAMED)
    assert all((copy[0] == "u" and copy[1:].isdigit()) or copy.count(".") == 3 for copy in copies)
    assert [names.line(text) for text in PLAIN] == PLAIN
    line = "from 10.0.0.1. to (u1), u1@10.0.0.1"
    assert names.line(line) == line.replace("10.0.0.1", copies[0]).replace("u1", copies[4])
    assert Pseudonyms(b"first key").line("u1") == copies[4] != Pseudonyms(b"second key").line("u1")
    hosts = ["", "a", "b", "app-node-07", "app-node-07 ", names.host("a"), "x" * 300]
    assert len({*hosts, *map(names.host, hosts)}) == 2 * len(hosts) - 1


def test_every_small_address_has_its_own_pseudonym():
    names = Pseudonyms(b"key")
    originals = {f"{a}.0.{b}.1" for a in range(40) for b in range(40)}
    copies = {names.line(address) for address in originals}
    assert len(copies) == len(originals) and all(1 <= len(g) <= 3 for c in copies for g in c.split("."))


def test_copy_parses_as_the_original(spark, data_root, out_dir):
    for scale in ("sf0.01", "odd"):
        tables = os.path.join(data_root, scale)
        path = os.path.join(out_dir, scale)
        copy = sharing.pseudonymise_log_lines(spark, tables, path, key=b"test key")
        warehouse = LogWarehouse(spark, tables)
        pattern = warehouse.setting(1).line_pattern
        first = warehouse.table("log_lines").groupBy("file_id", "line_no").agg(F.min_by("value", "received_at").alias("original"), F.max("host").alias("old_host"))
        both = copy.join(first, ["file_id", "line_no"])
        assert both.count() == copy.count() == first.count()
        old, new = record_fields("original", pattern), record_fields("value", pattern)
        same = (line_matches("original", pattern) == line_matches("value", pattern)) & (old["log_time"] == new["log_time"]) & (old["logger"] == new["logger"])
        assert both.where(~same).isEmpty()
        assert both.where("host IS NOT NULL").groupBy("host").agg(F.count_distinct("old_host").alias("n")).where("n <> 1").isEmpty()
        assert both.where("host = old_host").isEmpty()
        assert spark.read.text(path).where(F.col("value").contains("test key")).isEmpty()
