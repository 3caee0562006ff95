"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

Fingerprints within ``max_distance`` bits are found with pigeonring filtering. The 64 bits are cut
into segments on a ring. If two fingerprints differ in at most ``t`` of 64 bits over ``m`` segments,
some chain of consecutive segments stays within its proportional budget at every step: at most
``l * t / m`` differences after ``l`` segments. The first steps of a chain have a budget below one, so
those segments are equal and serve as join keys; the later steps prune before the full Hamming check.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.config import saved, ship_package
from loglens.operators.components import connected_components

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as an unsigned 64-bit number: a bit is 1 if set in over half the shingle hashes.

    Letters A-Z are lower-cased and words lie between ASCII white space. A text with fewer words than a
    shingle is one shingle; a text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    total = len(words) - shingle_words + 1
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, total, SHINGLES_AT_ONCE):
        part = words[at : at + SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(shingle_words: int):
    """The fingerprint as a column function of a text column (signed 64-bit, as Spark stores it)."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return of


def _segments(count: int) -> list[int]:
    """Bit masks of ``count`` segments of nearly equal width, as signed 64-bit numbers."""
    cuts = [round(64 * i / count) for i in range(count + 1)]
    return [_signed(((1 << (b - a)) - 1) << a) for a, b in zip(cuts, cuts[1:])]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def hamming_links(prints: DataFrame, max_distance: int = 2, full_bucket: int = 256) -> DataFrame:
    """Pairs ``a < b`` of the distinct 64-bit numbers in column ``fp`` that differ in 1 to ``max_distance`` bits.

    Chains start at each of ``2 * max_distance + 1`` segments. Buckets of a chain's key with over
    ``full_bucket`` members, as a huge group of near copies makes, are not paired up: their members
    meet at the numbers half the distance away from both, which bounds the rows by the members and
    finds the same pairs.
    """
    count = 2 * max_distance + 1
    masks = _segments(count)
    exact = next(n for n in range(count, 0, -1) if n * max_distance < count)
    chains = [[masks[(i + j) % count] for j in range(count)] for i in range(count)]
    keys = F.array(*(F.struct(F.lit(i).alias("chain"), F.col("fp").bitwiseAND(F.lit(sum(c[:exact]))).alias("key")) for i, c in enumerate(chains)))
    keyed = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.chain", "k.key")
    sizes = keyed.groupBy("chain", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    keyed = saved(keyed.join(sizes, ["chain", "key"]))

    few = keyed.where(F.col("members") <= full_bucket)
    pairs = few.select("chain", "key", F.col("fp").alias("a")).join(few.select("chain", "key", F.col("fp").alias("b")), ["chain", "key"])
    differ = F.col("a").bitwiseXOR(F.col("b"))
    viable = F.lit(False)
    for i, chain in enumerate(chains):
        steps = F.col("chain") == i
        for length in range(exact + 1, count + 1):
            steps = steps & (F.bit_count(differ.bitwiseAND(F.lit(sum(chain[:length])))) <= length * max_distance // count)
        viable = viable | steps
    near = F.bit_count(differ) <= max_distance
    found = pairs.where((F.col("a") < F.col("b")) & viable).where(near).select("a", "b")

    crowd = keyed.where(F.col("members") > full_bucket).select("fp").distinct().withColumn("meet", F.col("fp"))
    for _ in range((max_distance + 1) // 2):
        flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("meet").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), i)))
        crowd = crowd.select("fp", F.explode(F.array_append(flips, F.col("meet"))).alias("meet")).distinct()
    met = crowd.select("meet", F.col("fp").alias("a")).join(crowd.select("meet", F.col("fp").alias("b")), "meet")
    return found.unionAll(met.where((F.col("a") < F.col("b")) & near).select("a", "b")).distinct()


def _grouped(prints: DataFrame, max_distance: int) -> DataFrame:
    """``fp, first_doc, component`` of each distinct fingerprint among rows of ``doc_id, fp``."""
    distinct = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")))
    groups = connected_components(hamming_links(distinct.select("fp"), max_distance))
    return distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of its near-duplicate group.

    Reads the columns ``doc_id`` and ``text``; others are left out. Two documents belong together if a
    chain of links of at most ``max_distance`` differing bits joins them; ``component_id`` is the
    group's smallest ``doc_id``. Null and blank texts have fingerprint 0 and are linked like any other.
    Repeated rows stay, each with its result. A null ``doc_id`` never names a group unless all in it are null.
    """
    ship_package(docs.sparkSession)
    rows = saved(docs.select("doc_id", fingerprints(shingle_words)("text").alias("fp")))
    labelled = _grouped(rows, max_distance)
    named = labelled.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    by_print = labelled.join(named, "component").select("fp", "component_id")
    return rows.join(by_print, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest ``doc_id``, null last."""
    ship_package(docs.sparkSession)
    # Called nondeterministic, the function runs once a text; else the join's check for nulls has a run, and a Python worker, of its own.
    printed = docs.select(F.struct("*").alias("row"), fingerprints(shingle_words).asNondeterministic()("text").alias("fp"))
    labelled = _grouped(saved(printed.select("row.doc_id", "fp")), max_distance)
    first = F.min(F.struct(F.col("first_doc").isNull().alias("unnamed"), "first_doc", "fp")).alias("first")
    chosen = labelled.groupBy("component").agg(first).select("first.first_doc", F.col("first.fp").alias("kept"))
    kept = printed.join(chosen, (F.col("fp") == F.col("kept")) & F.col("row.doc_id").eqNullSafe(F.col("first_doc")))
    return kept.dropDuplicates(["kept", "first_doc"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, fingerprints within two bits."""
    return simhash_groups(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
