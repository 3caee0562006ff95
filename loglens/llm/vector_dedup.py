"""Embedding near-duplicates by collision counting on one-dimensional projections.

Similar vectors have similar values on every random line. For a pair, the collisions are the lines where
one value lies in a window centred at the other; pairs with enough collisions are verified by their exact
cosine. The needed count is calibrated so that a pair at the threshold passes almost surely. Vectors meet
only where they fall on the same side of a set of lines, in enough independent tables that a pair at the
threshold almost surely meets once.
"""

from __future__ import annotations

import math
import os
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.config import saved, ship_package
from loglens.operators.components import connected_components
from loglens.llm.vectors import matrix, usable_vectors

LINES = 32
BLOCK_ROWS = 2048
BUNDLE_ROWS = 20_000
SEED = 7


def least_collisions(lines: int, recall: float = 0.995) -> int:
    """Collisions that a pair at the threshold reaches with probability ``recall``.

    On a Gaussian line the values of a pair at distance ``d`` differ by a normal variable of deviation ``d``,
    so a window of half-width ``d`` holds the other value with probability 0.683.
    """
    p = math.erf(1 / math.sqrt(2))
    tail = 0.0
    for count in range(lines, -1, -1):
        tail += comb(lines, count) * p**count * (1 - p) ** (lines - count)
        if tail >= recall:
            return count
    return 0


def table_shape(vectors: int, threshold: float, recall: float = 0.985) -> tuple[int, int]:
    """Lines per table, so that a table splits the vectors into small blocks, and tables for the recall."""
    bits = min(60, max(4, round(math.log2(max(vectors, 1) / 24))))
    same_side = 1 - math.acos(threshold) / math.pi
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same_side**bits))


def links_in_block(unit: np.ndarray, lines: np.ndarray, first: np.ndarray, threshold: float):
    """Row by row, the later rows whose cosine reaches ``threshold``, among those with enough collisions.

    ``first`` tells the two parts of a split block apart: then only pairs across them count.
    """
    values, least = unit @ lines, least_collisions(lines.shape[1])
    window = math.sqrt(2 - 2 * threshold)
    split = first.any() and not first.all()
    for i in range(len(unit) - 1):
        others = np.arange(i + 1, len(unit))
        if split:
            others = others[first[others] != first[i]]
        others = others[(np.abs(values[others] - values[i]) <= window).sum(axis=1) >= least]
        others = others[unit[others] @ unit[i] >= threshold]
        if len(others):
            yield i, others


def vector_groups(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors found with a cosine of at least ``threshold``; ``component_id`` is the
    smallest ``vec_id`` that links reach. Equal vectors are compared once and counted in full. A row that
    repeats both id and vector is the same vector. Vectors that can't be compared (null, zero, or with null
    or non-finite components) have no links and stand for themselves.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    distinct = usable_vectors(vectors).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    distinct = saved(distinct.withColumn("node", F.monotonically_increasing_id()))
    sample = distinct.select("embedding").first()
    dimensions = len(sample["embedding"]) if sample else 1
    bits, tables = table_shape(distinct.count(), threshold)
    random = np.random.default_rng(SEED)
    lines, planes = random.standard_normal((dimensions, LINES)), random.standard_normal((dimensions, bits * tables))

    def table_keys(own: np.ndarray) -> np.ndarray:
        return ((own @ planes > 0).reshape(len(own), tables, bits) * (1 << np.arange(bits, dtype=np.int64))).sum(axis=2)

    @F.pandas_udf("array<bigint>")
    def keys(column: pd.Series) -> pd.Series:
        return pd.Series(list(table_keys(matrix(column))))

    # Narrow rows decide who meets; blocks over BLOCK_ROWS are split, and every two parts meet in a task of their own.
    placed = saved(distinct.select("node", F.posexplode(keys("embedding")).alias("table", "key")))
    sizes = placed.groupBy("table", "key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"), F.count(F.lit(1)).alias("rows"))
    met = placed.join(sizes.where("rows > 1"), ["table", "key"]).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    met = met.select("node", "table", "key", "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"))
    met = met.select("node", "table", F.xxhash64("table", "key", F.least("part", "other"), F.greatest("part", "other")).alias("block"), (F.col("part") <= F.col("other")).alias("first"), (F.col("part") == F.col("other")).alias("whole"))
    bundles = placed.count() // BUNDLE_ROWS + 1

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "table"], kind="stable")
        own = matrix(rows["embedding"])
        unit = own / np.linalg.norm(own, axis=1, keepdims=True)
        nodes, copies, first = rows["node"].to_numpy(), rows["copies"].to_numpy(), (rows["first"] & ~rows["whole"]).to_numpy()
        blocks, tables_of = rows["block"].to_numpy(), rows["table"].to_numpy()
        edges, counts = [], np.zeros(len(rows), dtype=np.int64)
        starts = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1]]))
        for start, stop in zip(starts, [*starts[1:], len(rows)]):
            at, table, group = slice(start, stop), tables_of[start], np.arange(stop - start)
            earlier = table_keys(own[at])[:, :table]
            for i, others in links_in_block(unit[at], lines, first[at], threshold):
                others = others[~(earlier[others] == earlier[i]).any(axis=1)]  # pairs that met in an earlier table count there
                counts[start + i] += copies[start + others].sum()
                counts[start + others] += copies[start + i]
                for label in np.unique(group[others]):
                    if label != group[i]:
                        edges.append((nodes[start + i], nodes[start + others[group[others] == label][0]]))
                        group[group == label] = group[i]
        linked = counts > 0
        return pd.concat([
            pd.DataFrame({"a": nodes[linked], "b": None, "links": counts[linked]}),
            pd.DataFrame({"a": [a for a, _ in edges], "b": [b for _, b in edges], "links": 0}),
        ])

    wide = met.join(distinct.select("node", "embedding", "copies"), "node")
    found = saved(wide.groupBy(F.pmod("block", F.lit(bundles))).applyInPandas(link, "a bigint, b bigint, links bigint"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("component", "root")
    counted = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    labelled = distinct.join(groups, "node", "left").join(counted, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    result = labelled.join(named, "root").select("embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return (
        vectors.select("vec_id", "embedding").join(result, "embedding", "left")
        .select("vec_id", F.coalesce(F.col("links"), F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9."""
    return vector_groups(spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet")))
