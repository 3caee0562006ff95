from __future__ import annotations

import numpy as np
import pytest

from loglens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def expected(rows, parts, entries, rounds):
    """Lloyd rounds that compare every part with every entry."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    cut = np.floor(256 * np.array([r[1] for r in rows], dtype=np.float64)).astype(np.int64).reshape(len(rows), parts, -1)
    books = cut[:entries].copy()

    def squares():
        return ((cut[:, None] - books[None]) ** 2).sum(axis=3)

    for _ in range(rounds):
        nearest = squares().argmin(axis=1)
        for part in range(parts):
            for entry in np.unique(nearest[:, part]):
                members = cut[nearest[:, part] == entry, part]
                books[entry, part] = members.sum(axis=0) // len(members)
    codes, errors = squares().argmin(axis=1), squares().min(axis=1).sum(axis=1)
    return {r[0]: (bytes(c.tolist()), int(e)) for r, c, e in zip(rows, codes, errors)}, books.swapaxes(0, 1)


@pytest.mark.parametrize("spread", [0.0, 0.02, 1.0])
def test_codes_equal_exhaustive_rounds(spark, spread):
    """Made-up vectors: tight and loose clusters with many ties and copies, and rows that can't be coded."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 12))
    rows = [(i, [float(x) for x in np.float32(centres[i % 20] + spread * rng.standard_normal(12))], i % 3 or None, "c", 1) for i in range(1500)]
    odd = [(2000, None, 1, "c", 1), (2001, [None] * 12, 1, "c", 1), (2002, [float("nan")] * 12, 1, "c", 1), (2003, [float("-inf")] * 12, 1, "c", 1), (2004, [], 1, "c", 1), (2005, [0.0] * 12, 1, "c", 1)]
    coded, books = vector_codes.compress(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), parts=4, entries=16)
    wanted, wanted_books = expected(rows + odd, parts=4, entries=16, rounds=2)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == wanted
    assert (books == wanted_books).all()
    assert {r.vec_id: r.label for r in coded.collect()} == {r[0]: r[2] for r in rows + odd if r[0] in wanted}


def test_small_tables(spark):
    coded, books = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books.size == 0
    coded, books = vector_codes.compress(spark.createDataFrame([(7, [0.5] * 16, None, "c", 1)] * 2, SCHEMA))
    assert [tuple(r) for r in coded.select("vec_id", "error").collect()] == [(7, 0), (7, 0)]
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame([(1, [0.5] * 5, 1, "c", 1)], SCHEMA))


def test_whole_subtrees_are_assigned():
    """Points in tight groups far apart need no comparison of their own."""
    rng = np.random.default_rng(4)
    points = (1000 * rng.integers(-9, 9, (8, 3)))[np.arange(4000) % 8] + rng.integers(-3, 3, (4000, 3))
    trees = vector_codes.plant(points[None])
    start, stop, entry = vector_codes.nearest(trees, points[None, :8])
    assert len(start) < 100 and start[0] == 0 and stop[-1] == 4000 and (start[1:] == stop[:-1]).all()
    wanted = ((points[:, None] - points[None, :8]) ** 2).sum(axis=2).argmin(axis=1)
    assert (wanted[trees.row] == np.repeat(entry, stop - start)).all()
