"""Groups of similar lines for corpora in which very many lines have a passage in common.

The groups are defined as in ``line_dedup``, whose DataFrame operations need no Python workers: lines that share a
MinHash bucket and have similar character shingles. Here the lines of a bucket are compared by numpy in one task,
large buckets in blocks of bounded size, and only the links that join groups leave it. So no rows are made for
pairs that share a bucket without being similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.config import saved, ship_package
from loglens.llm.line_dedup import BAND_ROWS, BANDS, LINE, SHINGLE, SIMILARITY, SLOTS, _lines, _slots, _written
from loglens.operators.components import connected_components

SEED = 20
FEW = 4
BLOCK_CHARS = 1 << 20
CHARS_AT_ONCE = 1 << 16
MIX = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all runs of ``SHINGLE`` characters, and where those of each line start and stop.

    A shorter line is one shingle. Between two lines lie hashes that belong to neither.
    """
    lengths = np.fromiter(map(len, lines), dtype=np.int64, count=len(lines))
    text = "".join(line if len(line) >= SHINGLE else line.ljust(SHINGLE, "\0") for line in lines) + "\0" * SHINGLE
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    two = (codes[:-1] << np.uint64(21)) | codes[1:]
    four = two[:-2] * MIX[0] + two[2:]
    four ^= four >> np.uint64(32)
    hashes = four[:-4] * MIX[1] + four[4:]
    hashes ^= hashes >> np.uint64(31)
    hashes *= MIX[2]
    hashes ^= hashes >> np.uint64(30)
    room = np.maximum(lengths, SHINGLE)
    starts = np.cumsum(room) - room
    short = lengths < SHINGLE
    hashes[starts[short]] += (SHINGLE - lengths[short]).astype(np.uint64)
    return hashes, starts, starts + room - SHINGLE + 1


def _portions(lines: list[str]) -> Iterator[list[str]]:
    """``lines`` in portions of about ``CHARS_AT_ONCE`` characters."""
    start, chars = 0, 0
    for i, line in enumerate(lines, start=1):
        chars += len(line)
        if chars >= CHARS_AT_ONCE or i == len(lines):
            yield lines[start:i]
            start, chars = i, 0


def band_keys(column: pd.Series) -> pd.Series:
    """A key per band of each line, made of the least values of ``BAND_ROWS`` hashes over the line's shingles."""
    factors = np.random.default_rng(SEED).integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    found = []
    for lines in _portions(column.tolist()):
        hashes, starts, stops = shingle_hashes(lines)
        hashes, edges = (hashes >> np.uint64(32)).astype(np.uint32), np.stack([starts, stops], axis=1).ravel()
        keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(lines), 1))
        for i, factor in enumerate(factors):
            own = keys[:, i // BAND_ROWS]
            own ^= np.minimum.reduceat(hashes * factor, edges)[::2]
            own *= MIX[1]
            own ^= own >> np.uint64(29)
        found.extend(keys.view(np.int64))
    return pd.Series(found, dtype=object)


def _signatures(lines: DataFrame) -> DataFrame:
    """One row per distinct line: its least ``doc_id``, its number of ``copies``, its ``length`` and a key per band."""
    ship_package(lines.sparkSession)
    signed = lines.select("doc_id", *LINE, F.length("line").alias("length"), F.pandas_udf(band_keys, "array<bigint>")("line").alias("keys"))
    # Copies have the same keys. Minima of single numbers are cheaper to aggregate than arrays.
    keys = [F.min(F.col("keys")[band]).alias(f"k{band}") for band in range(BANDS)]
    least = signed.groupBy(*LINE, "length").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("copies"), *keys)
    return least.select(*LINE, "length", "first_doc", "copies", F.array(*(f"k{band}" for band in range(BANDS))).alias("keys"))


def joining_links(sets: list[np.ndarray], group: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets that join two groups; ``group`` labels the sets and is brought up to date.

    Elements are ordered from rare to frequent. Two sets with a similarity of ``SIMILARITY`` share one of their
    first elements, up to the number that they may differ by and one more, so only such pairs are counted out.
    What many lines have in common comes last in that order and brings few pairs together. A few sets are compared outright.
    """
    if len(sets) <= FEW:
        for i, j in combinations(range(len(sets)), 2):
            least, most = sorted((len(sets[i]), len(sets[j])))
            if group[i] != group[j] and least >= SIMILARITY * most:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if common >= SIMILARITY * (least + most - common):
                    group[group == group[j]] = group[i]
                    yield i, j
        return
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    element = element[np.lexsort((element, count[element], row))]
    starts = np.cumsum(sizes) - sizes
    first = sizes - np.ceil(SIMILARITY * sizes - 1e-9).astype(np.int64) + 1
    early = (np.arange(len(row)) - starts[row] < first[row]) & (count[element] > 1)
    shared, holder = element[early], row[early]
    ends = np.cumsum(np.bincount(shared, minlength=len(count)))
    holders = holder[np.argsort(shared, kind="stable")]
    own = np.zeros(len(count), dtype=bool)
    for i, elements in zip(*_runs(holder, shared)):
        met = np.zeros(len(sets), dtype=bool)
        for e in elements:
            met[holders[ends[e - 1] if e else 0 : ends[e]]] = True
        met[: i + 1] = False
        others = np.flatnonzero(met & (group != group[i]) & (np.minimum(sizes, sizes[i]) >= SIMILARITY * np.maximum(sizes, sizes[i])))
        own[element[starts[i] : starts[i] + sizes[i]]] = True
        for j in others:
            if group[j] != group[i]:
                common = np.count_nonzero(own[element[starts[j] : starts[j] + sizes[j]]])
                if common >= SIMILARITY * (sizes[i] + sizes[j] - common):
                    group[group == group[j]] = group[i]
                    yield i, j
        own[element[starts[i] : starts[i] + sizes[i]]] = False


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """The distinct ``numbers`` in order; for a line's few hundred this is faster than ``np.unique``."""
    numbers = np.sort(numbers)
    return numbers[np.concatenate([[True], numbers[1:] != numbers[:-1]])]


def _runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct ``keys``, which are sorted, and the ``values`` of each."""
    distinct, at = np.unique(keys, return_index=True)
    return distinct, np.split(values, at[1:])


def _links_of_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """Links ``a, b`` that join the groups of each block among rows of ``block, line_id, component, line``."""
    rows = rows.sort_values(["block", "line_id"])
    ids, sets = rows["line_id"].to_numpy(), []
    for lines in _portions(rows["line"].tolist()):
        hashes, starts, stops = shingle_hashes(lines)
        sets += [_distinct(hashes[start:stop]) for start, stop in zip(starts, stops)]
    links = []
    for at in _runs(rows["block"].to_numpy(), np.arange(len(rows)))[1]:
        group = rows["component"].to_numpy()[at].copy()
        links += [(ids[at[i]], ids[at[j]]) for i, j in joining_links([sets[k] for k in at], group)]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links(blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b`` between similar lines that share a block and no component, as many as it takes to join them.

    ``blocks`` has the columns ``block, line_id, component``, ``texts`` the ``line`` of every ``line_id``.
    """
    wide = blocks.join(texts, "line_id").select("block", "line_id", "component", "line")
    chars = blocks.join(texts.select("line_id", "length"), "line_id").agg(F.sum("length")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("block"), F.lit(chars // BLOCK_CHARS + 1))
    return saved(wide.groupBy(bundle).applyInPandas(_links_of_blocks, "a bigint, b bigint"))


def _blocks_across(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """``block, line_id, component`` such that all lines of a bucket that share no component yet meet in a block.

    ``buckets`` has a row per ``key, line_id`` with the line's ``length``, ``groups`` the ``component`` of every
    ``line_id``. Lines of a bucket's largest component only meet those outside it, so a huge group that hangs
    together makes no blocks. A block holds about ``BLOCK_CHARS`` characters of either side.
    """
    known = saved(buckets.join(groups, "line_id"))
    shares = known.groupBy("key", "component").agg(F.sum("length").alias("n"))
    sizes = shares.groupBy("key").agg(F.max_by("component", "n").alias("largest"), F.sum("n").alias("all"), F.max("n").alias("most"))
    sizes = sizes.where(F.col("all") > F.col("most"))
    rows, columns = F.ceil((F.col("all") - F.col("most")) / BLOCK_CHARS), F.ceil(F.col("all") / BLOCK_CHARS)
    split = known.join(sizes.select("key", "largest", rows.alias("rows"), columns.alias("columns")), "key")
    number = F.xxhash64("line_id")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))

    one = split.where("component != largest").select("key", F.pmod(number, "rows").alias("row"), every("columns").alias("column"), "line_id", "component")
    other = split.select("key", every("rows").alias("row"), F.pmod(number, "columns").alias("column"), "line_id", "component")
    return one.unionAll(other).select(F.xxhash64("key", "row", "column").alias("block"), "line_id", "component").distinct()


def line_components(docs: DataFrame) -> DataFrame:
    """``h1, h2, line_id, first_doc, copies, component`` of every distinct line that isn't blank.

    Two lines are linked if they share a bucket and are similar. Buckets too large for one block are first
    compared in parts, each with the bucket's smallest line. Then all lines of such a bucket that these links
    left in different components are compared, so the components are those of all pairs.
    """
    lines = _lines(docs)
    distinct = _written(_signatures(lines).withColumn("line_id", F.monotonically_increasing_id()))
    placed = distinct.select("line_id", "length", F.explode("keys").alias("key")).repartition("key")
    members = F.bit_xor(F.xxhash64("line_id")).alias("members")
    shared = placed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("chars"), F.min("line_id").alias("leader"), members)
    buckets = saved(placed.join(shared.where("n > 1"), "key"))
    # Buckets with the same members are one block.
    small = buckets.where(F.col("chars") <= BLOCK_CHARS).select(F.col("members").alias("block"), "line_id")
    crowded = buckets.where(F.col("chars") > BLOCK_CHARS)
    part = F.pmod(F.xxhash64("line_id"), F.ceil(F.col("chars") / BLOCK_CHARS))
    parts = crowded.select(F.xxhash64("key", part).alias("block"), F.explode(F.array("line_id", "leader")).alias("line_id"))
    blocks = saved(small.unionAll(parts).distinct().withColumn("component", F.col("line_id")))

    wanted = saved(blocks.select("line_id").distinct().join(distinct.select("line_id", "length", *LINE), "line_id"))
    likely = lines.join(_slots(wanted, "h1"), F.pmod("h1", F.lit(SLOTS)) == F.col("slot"), "left_semi")
    texts = _written(likely.join(wanted, LINE).groupBy("line_id", "length").agg(F.min("line").alias("line")))
    near = connected_components(_links(blocks, texts)).withColumnRenamed("node", "line_id")
    groups = saved(distinct.select("line_id").join(near, "line_id", "left").select("line_id", F.coalesce("component", "line_id").alias("component")))
    if not crowded.isEmpty():
        links = _links(saved(_blocks_across(crowded.select("key", "line_id", "length"), groups)), texts)
        ends = links.join(groups.toDF("a", "of_a"), "a").join(groups.toDF("b", "of_b"), "b")
        joined = connected_components(ends.select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))).toDF("component", "whole")
        groups = groups.join(joined, "component", "left").select("line_id", F.coalesce("whole", "component").alias("component"))
    return distinct.join(groups, "line_id").select(*LINE, "line_id", "first_doc", "copies", "component")
