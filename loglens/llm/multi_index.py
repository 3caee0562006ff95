"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut in two halves, each quantised with its own centroids; a vector's cell is its pair of
centroids. For a query, a heap yields the pairs from the best sum of the two halves' products on, until
the cells visited hold enough entries. Those entries are ranked by their exact product. How many are
enough is measured: exact neighbours of a sample of queries show how deep the search must go.
"""

from __future__ import annotations

import heapq
import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loglens.config import saved, ship_package
from loglens.llm.vectors import hashed_sample, matrix, usable_vectors

LEAST_CENTROIDS, MOST_CENTROIDS = 64, 1024
ENTRIES_PER_CELL = 24
FIT_ROWS = 20_000
CALIBRATION_QUERIES = 200
ENTRIES_AT_ONCE = 4096
QUERIES_AT_ONCE = 4096


def centroids_for(entries: int) -> int:
    """Centroids per half: cells keep their size as the table grows, up to a million cells."""
    return min(MOST_CENTROIDS, max(LEAST_CENTROIDS, round((entries / ENTRIES_PER_CELL) ** 0.5)))


def centroids(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """k-means centroids; an empty cluster keeps its centre."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        nearest = quantise(points, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def quantise(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def best_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, entries: float) -> list[tuple[int, int]]:
    """Centroid pairs by falling ``left[i] + right[j]`` until their cells hold ``entries`` vectors.

    The heap holds the border of the visited pairs: after the i-th best left and j-th best right centroid
    come the next on either side. Empty cells are passed over.
    """
    order_l, order_r = np.argsort(-left, kind="stable").tolist(), np.argsort(-right, kind="stable").tolist()
    left, right, sizes = left.tolist(), right.tolist(), sizes.tolist()
    heap, cells, held = [(-left[order_l[0]] - right[order_r[0]], 0, 0)], [], 0
    while heap and held < entries:
        _, i, j = heapq.heappop(heap)
        a, b = order_l[i], order_r[j]
        if sizes[a][b]:
            cells.append((a, b))
            held += sizes[a][b]
        if j + 1 < len(order_r):
            heapq.heappush(heap, (-left[a] - right[order_r[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(order_l):
            heapq.heappush(heap, (-left[order_l[i + 1]] - right[b], i + 1, 0))
    return cells


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest finite scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= least)
    else:
        kept = np.arange(len(scores))
    kept = kept[np.isfinite(scores[kept])]
    return kept[np.lexsort((ids[kept], -scores[kept]))][:k]


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.95) -> DataFrame:
    """The ``k`` rows of largest inner product for each row that ``is_query`` selects, among all other rows.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller ``vec_id``. Rows that repeat both id and
    vector count once; rows with the query's id are never its neighbours. Codebooks are fitted on at most
    ``FIT_ROWS`` vectors and the search depth on ``CALIBRATION_QUERIES`` queries; every vector is indexed.
    Of many equal vectors only the ``k + 1`` smallest ids can be among the nearest, so the rest are set aside.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = usable_vectors(vectors)
    copies = W.partitionBy("embedding").orderBy("vec_id")
    entries = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    entries = saved(entries)
    sample = matrix(hashed_sample(entries, FIT_ROWS, "embedding")["embedding"])
    if not len(sample):
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    half, count = sample.shape[1] // 2, centroids_for(entries.count())
    books = centroids(sample[:, :half], count), centroids(sample[:, half:], count)

    @F.pandas_udf("left int, right int")
    def cell(column: pd.Series) -> pd.DataFrame:
        own = matrix(column)
        return pd.DataFrame({"left": quantise(own[:, :half], books[0]), "right": quantise(own[:, half:], books[1])})

    indexed = saved(entries.withColumn("cell", cell("embedding")).select("vec_id", "embedding", "cell.left", "cell.right"))
    sizes = np.zeros((len(books[0]), len(books[1])), dtype=np.int64)
    for r in indexed.groupBy("left", "right").count().collect():
        sizes[r["left"], r["right"]] = r["count"]

    queries = usable.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    depth = _depth(indexed, queries, books, sizes, k, recall)

    @F.pandas_udf("array<struct<left int, rights array<int>>>")
    def visits(column: pd.Series) -> pd.Series:
        rows = []
        own = matrix(column)
        for left, right in zip(own[:, :half] @ books[0].T, own[:, half:] @ books[1].T):
            by_left: dict[int, list[int]] = {}
            for a, b in best_cells(left, right, sizes, depth):
                by_left.setdefault(a, []).append(b)
            rows.append(list(by_left.items()))
        return pd.Series(rows)

    visiting = saved(queries.withColumn("visit", F.explode(visits("query"))).select("query_id", "query", "visit.left", "visit.rights"))
    asked, held = meeting_blocks(visiting, indexed)

    def rank_block(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "twin": [], "vec_id": [], "score": []})
        ids, rights, own, found = held["vec_id"].to_numpy(), held["right"].to_numpy(), matrix(held["embedding"]), []
        for at in range(0, len(asked), 256):
            part = asked.iloc[at : at + 256]
            scores = matrix(part["query"]) @ own.T
            for row, query, visited, vector in zip(scores, part["query_id"], part["rights"], part["query"]):
                open_cells = np.zeros(len(books[1]), dtype=bool)
                open_cells[visited] = True
                row[~open_cells[rights] | (ids == query)] = -np.inf
                best = _top(row, ids, k)
                found.append(pd.DataFrame({"query_id": query, "twin": zlib.crc32(vector.tobytes()), "vec_id": ids[best], "score": row[best]}))
        return pd.concat(found)

    keys = ["left", "block", "query_block"]
    ranked = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(rank_block, "query_id bigint, twin bigint, vec_id bigint, score double")
    nearest = W.partitionBy("query_id", "twin").orderBy(F.desc("score"), "vec_id")
    return ranked.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def meeting_blocks(visiting: DataFrame, indexed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Queries and entries with the ``left, block, query_block`` in which they meet.

    The entries of a left centroid and the queries that visit it are both cut into blocks of bounded size, whatever
    one cell holds. So an entry is copied once for each block of queries that visit its own centroid, and not at
    all if there are none.
    """
    entries = indexed.groupBy("left").agg(F.ceil(F.count(F.lit(1)) / ENTRIES_AT_ONCE).alias("blocks"))
    queries = visiting.groupBy("left").agg(F.ceil(F.count(F.lit(1)) / QUERIES_AT_ONCE).alias("query_blocks"))
    sizes = F.broadcast(entries.join(queries, "left"))  # at most one row per centroid

    def every(count: str):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))

    asked = visiting.join(sizes, "left").withColumn("query_block", F.pmod(F.xxhash64("query_id"), "query_blocks")).withColumn("block", every("blocks"))
    held = indexed.join(sizes, "left").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).withColumn("query_block", every("query_blocks"))
    return asked.drop("blocks", "query_blocks"), held.drop("blocks", "query_blocks")


def exact_neighbours(indexed: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Exact neighbours of a bounded set of queries, with their cells: every task ranks its own vectors first."""

    def rank_batch(batches):
        for batch in batches:
            own, scores = batch["vec_id"].to_numpy(), queries @ matrix(batch["embedding"]).T
            for query, row in enumerate(scores):
                row[own == ids[query]] = -np.inf
                best = _top(row, own, k)
                yield pd.DataFrame({"query": query, "vec_id": own[best], "score": row[best], "left": batch["left"].to_numpy()[best], "right": batch["right"].to_numpy()[best]})

    ranked = indexed.mapInPandas(rank_batch, "query int, vec_id bigint, score double, left int, right int")
    nearest = W.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return ranked.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def _depth(indexed: DataFrame, queries: DataFrame, books, sizes: np.ndarray, k: int, recall: float) -> float:
    """Entries a search must visit so that ``recall`` of the sampled queries' exact neighbours lie among them."""
    sample = hashed_sample(queries.withColumnRenamed("query_id", "vec_id"), CALIBRATION_QUERIES, "vec_id", "query")
    if sample.empty:
        return 0.0
    own, half = matrix(sample["query"]), books[0].shape[1]
    true = exact_neighbours(indexed, sample["vec_id"].to_numpy(), own, k).select("query", "left", "right").toPandas()
    if true.empty:
        return 0.0
    products = (own[:, :half] @ books[0].T)[:, :, None] + (own[:, half:] @ books[1].T)[:, None, :]
    needed = [sizes[products[q] >= products[q, a, b]].sum() for q, a, b in true.itertuples(index=False)]
    return float(np.quantile(needed, recall))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id."""
    vectors = spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet"))
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
