from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import multi_index, vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, copies int"


@pytest.fixture(scope="module")
def table(spark):
    """Made-up vectors: loose clusters, near copies around some, exact copies, and rows that can't be compared."""
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 16))
    points = [centres[i % 30] + 0.5 * rng.standard_normal(16) for i in range(500)]
    points += [points[i % 40] + 0.12 * rng.standard_normal(16) for i in range(200)] + [points[3]] * 30
    rows = [(i, [float(x) for x in np.float32(p)], 0, 1) for i, p in enumerate(points)]
    odd = [(900, None, 0, 1), (920, [0.0] * 16, 0, 1), (940, [float("nan")] + [1.0] * 15, 0, 1), (960, [None] + [1.0] * 15, 0, 1), (980, [float("inf")] * 16, 0, 1)]
    return rows, odd, spark.createDataFrame([*rows, rows[0], *odd], SCHEMA).repartition(4)


def test_vector_groups_equal_all_pairs(spark, table):
    rows, odd, vectors = table
    found = {r.vec_id: r for r in vector_dedup.vector_groups(vectors).collect()}
    own = np.array([r[1] for r in rows])
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    linked = own @ own.T >= 0.9
    got = np.array([found[i].n_links for i in range(len(rows))])
    wanted = linked.sum(axis=1) - 1
    assert (got <= wanted).all() and got.sum() >= 0.97 * wanted.sum()
    label = np.arange(len(rows))
    for _ in range(len(rows)):
        new = np.array([label[near].min() for near in linked])
        if (new == label).all():
            break
        label = new
    assert np.mean([found[i].component_id == label[i] for i in range(len(rows))]) >= 0.97
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, *_ in odd)
    assert vector_dedup.vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_neighbours_reach_the_recall(spark, table):
    rows, odd, vectors = table
    found = multi_index.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=10).collect()
    own, hits = np.array([r[1] for r in rows]), 0
    queries = range(0, len(rows), 20)
    for q in queries:
        scores = own @ own[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(len(rows)), -scores))[:10]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [rank for rank, _, _ in got] == [*range(1, 11)]
        assert all(abs(score - scores[i]) < 1e-9 for _, i, score in got)
        hits += len({i for _, i, _ in got} & set(best.tolist()))
    assert len(found) == 10 * len(queries) and hits >= 0.9 * len(found)
    few = multi_index.nearest_neighbours(vectors.where("vec_id < 4"), F.col("vec_id") == 0)
    assert few.count() == 3
    assert multi_index.nearest_neighbours(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_entries_are_copied_for_their_own_visitors_only(spark, monkeypatch):
    """Made-up visits: many queries visit centroid 0, few visit 1, none visits 2."""
    monkeypatch.setattr(multi_index, "ENTRIES_AT_ONCE", 50)
    monkeypatch.setattr(multi_index, "QUERIES_AT_ONCE", 10)
    visiting = spark.createDataFrame([(q, 0) for q in range(95)] + [(q, 1) for q in range(7)], "query_id long, left int")
    entries = spark.createDataFrame([(v, v % 3) for v in range(360)], "vec_id long, left int")
    asked, held = multi_index.meeting_blocks(visiting, entries)
    copies = {r.left: r["count"] for r in held.groupBy("left").count().collect()}
    assert copies == {0: 120 * 10, 1: 120}
    met = asked.join(held, ["left", "block", "query_block"]).select("left", "query_id", "vec_id")
    assert met.count() == met.distinct().count() == 120 * 95 + 120 * 7
