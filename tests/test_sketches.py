"""Heavy-hitter summaries against exact counts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from loglens.operators.sketches import heavy_hitters


@pytest.mark.parametrize("k,partitions", [(5, 1), (5, 6), (20, 3), (1000, 4)])
def test_bounds_hold(spark, k, partitions):
    rng = random.Random(k + partitions)
    items = [f"hot{rng.randrange(3)}" if rng.random() < 0.4 else f"m{rng.randrange(400)}" for _ in range(5000)]
    df = spark.createDataFrame([(x,) for x in items], "message string").repartition(partitions)
    truth = Counter(items)
    n = len(items)
    got = {r.item: r for r in heavy_hitters(df, "message", k).collect()}
    assert len(got) <= k
    for item, r in got.items():
        assert r.n == n
        assert r.lower <= truth[item] <= r.upper
        assert r.upper - r.lower <= n / (k + 1)
    for item, c in truth.items():
        if c > n / (k + 1):
            assert item in got
