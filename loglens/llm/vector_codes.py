"""Vector compression: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are refined by Lloyd rounds over cover trees. Each partition arranges its vector parts in trees
once: a node covers the points within its radius, and its children halve that radius. In a round, a node whose
points must all have the same nearest entry, by the triangle inequality, is assigned as a whole, with its
sum taken from cumulative sums; only undecided nodes descend, at the end to exact comparisons of single points.
All values are whole numbers, so results do not depend on how the vectors are partitioned.
"""

from __future__ import annotations

import hashlib
import os
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.config import saved, ship_package

STEPS = 256
LARGEST = 1 << 28
TREE_VECTORS = 4096
LEAF_POINTS = 16


@dataclass
class CoverTrees:
    """One cover tree per vector part. A node owns the points ``start`` to ``stop``; ``children`` are node numbers."""

    points: np.ndarray
    row: np.ndarray
    part: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    children: np.ndarray


def plant(points: np.ndarray) -> CoverTrees:
    """Cover trees over ``points`` (parts x rows x components), all of them level by level."""
    parts, rows, width = points.shape
    points, order = points.reshape(-1, width), np.arange(parts * rows)
    start, centre = np.arange(parts) * rows, np.arange(parts) * rows
    levels, made = [], parts
    stop, radius = start + rows, np.sqrt(((points.reshape(parts, rows, width) - points[centre][:, None]) ** 2).sum(axis=2).max(axis=1))
    while len(start):
        children = np.zeros((len(start), 2), dtype=np.int64)
        split = np.flatnonzero((stop - start > LEAF_POINTS) & (radius > 0))
        levels.append((start, stop, centre, radius, children))
        if not len(split):
            break
        # Each round, every node covers what lies near its first uncovered point; the first such point is its own centre.
        sizes = stop[split] - start[split]
        slots = np.repeat(start[split] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        left, node = order[slots], np.repeat(split, sizes)
        at_centre = np.lexsort((left != centre[node], node))
        left, node = left[at_centre], node[at_centre]
        found = []
        while len(left):
            first = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
            own = np.repeat(left[first], np.diff(np.append(first, len(left))))
            far = np.sqrt(((points[left] - points[own]) ** 2).sum(axis=1))
            near = far <= radius[node] / 2
            found.append((node[near], own[near], left[near], far[near], np.full(near.sum(), len(found))))
            left, node = left[~near], node[~near]
        node, own, covered, far, turn = (np.concatenate(column) for column in zip(*found))
        sort = np.lexsort((turn, node))
        node, own, covered, far = node[sort], own[sort], covered[sort], far[sort]
        order[slots] = covered
        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        parent = node[first]
        children[split, 0] = made + np.searchsorted(parent, split, side="left")
        children[split, 1] = made + np.searchsorted(parent, split, side="right")
        made += len(first)
        start, stop = slots[first], slots[np.append(first[1:], len(own)) - 1] + 1
        centre, radius = own[first], np.maximum.reduceat(far, first)
    start, stop, centre, radius, children = (np.concatenate(column) for column in zip(*levels))
    position = np.empty(len(order), dtype=np.int64)
    position[order] = np.arange(len(order))
    return CoverTrees(points[order].astype(np.int32), order % rows, order // rows, start, stop, position[centre], radius, children)


def nearest(trees: CoverTrees, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, stop, entry`` of stretches of points that share their nearest codebook entry (ties: the lower one).

    ``codebooks`` has the shape parts x entries x components.
    """
    points, done = trees.points.astype(np.int64), []

    def distances(at: np.ndarray) -> np.ndarray:
        return ((points[at][:, None] - codebooks[trees.part[at]]) ** 2).sum(axis=2)

    nodes = np.arange(len(codebooks))
    open_to = np.ones(codebooks.shape[:2], dtype=bool)
    while len(nodes):
        squares = np.where(open_to, distances(trees.centre[nodes]), np.iinfo(np.int64).max)
        far, radius = np.sqrt(squares), trees.radius[nodes][:, None]
        open_to = open_to & (far <= (far.min(axis=1, keepdims=True) + 2 * radius) * (1 + 1e-9))
        whole = (open_to.sum(axis=1) == 1) | (radius[:, 0] == 0)
        done.append((trees.start[nodes[whole]], trees.stop[nodes[whole]], squares[whole].argmin(axis=1)))
        nodes, open_to = nodes[~whole], open_to[~whole]

        first, last = trees.children[nodes].T
        leaf = first == last
        sizes = (trees.stop - trees.start)[nodes[leaf]]
        single = np.repeat(trees.start[nodes[leaf]] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        exact = np.where(np.repeat(open_to[leaf], sizes, axis=0), distances(single), np.iinfo(np.int64).max)
        done.append((single, single + 1, exact.argmin(axis=1)))

        sizes = (last - first)[~leaf]
        nodes = np.repeat(first[~leaf] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        open_to = np.repeat(open_to[~leaf], sizes, axis=0)
    start, stop, entry = (np.concatenate(column) for column in zip(*done))
    sort = np.argsort(start)
    return start[sort], stop[sort], entry[sort]


def _planter(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def plant_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_VECTORS):
                rows = batch.slice(at, TREE_VECTORS)
                values = np.floor(STEPS * rows.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64))
                if np.abs(values).max() >= LARGEST:
                    raise ValueError(f"vector components must lie below {LARGEST // STEPS} for exact sums")
                points = values.astype(np.int64).reshape(rows.num_rows, parts, -1).swapaxes(0, 1)
                held = [pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), pa.concat_arrays([rows.column(c)])) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*held, pa.array([pickle.dumps(plant(points))], pa.binary())], ["vec_id", "label", "trees"])

    return plant_all


def _summer(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number and sum of the points of each entry, per batch."""

    def sum_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        total = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            for stored in batch.column("trees"):
                trees = pickle.loads(stored.as_py())
                counted = np.concatenate([np.ones((len(trees.points), 1), dtype=np.int64), trees.points], axis=1)
                running = np.concatenate([np.zeros((1, width + 1), dtype=np.int64), counted.cumsum(axis=0)])
                start, stop, entry = nearest(trees, codebooks)
                np.add.at(total, (trees.part[start], entry), running[stop] - running[start])
        part, entry = np.nonzero(total[..., 0])
        sums = total[part, entry]
        offsets = pa.array(np.arange(len(part) + 1) * (width + 1), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.ListArray.from_arrays(offsets, pa.array(sums.ravel()))], ["part", "entry", "sums"])

    return sum_all


def _encoder(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, stored in enumerate(batch.column("trees")):
                trees = pickle.loads(stored.as_py())
                ids, labels = (batch.column(c).slice(number, 1).flatten() for c in ("vec_id", "label"))
                start, stop, entry = nearest(trees, codebooks)
                entry = np.repeat(entry, stop - start)
                codes = np.zeros((len(ids), len(codebooks)), dtype=np.uint8)
                codes[trees.row, trees.part] = entry
                errors = np.zeros(len(ids), dtype=np.int64)
                np.add.at(errors, trees.row, ((trees.points - codebooks[trees.part, entry]) ** 2).sum(axis=1))
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(errors)], ["vec_id", "label", "code", "error"])

    return encode_all


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of every usable vector, and the codebooks (parts x entries x components).

    Components are rounded down to steps of 1/256. ``code`` holds one byte per part, ``error`` is the squared
    distance to the coded vector in such steps. The codebooks start from the vectors with the smallest ids (up
    to ``entries``, at most 256). Left out are null vectors, those with a null or non-finite component, and
    those shorter than the longest one. An empty table gives empty codebooks.
    """
    ship_package(vectors.sparkSession)
    usable = vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usable = usable.select("vec_id", "label", "embedding")
    length = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    usable = usable.where((F.size("embedding") == length) & (F.size("embedding") > 0))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    codebooks = np.floor(STEPS * np.array([row[0] for row in first], dtype=np.float64)).astype(np.int64).reshape(len(first), parts, length // parts).swapaxes(0, 1)

    types = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    forest = saved(usable.mapInArrow(_planter(parts), f"vec_id array<{types['vec_id']}>, label array<{types['label']}>, trees binary"))
    for _ in range(rounds):
        sums = forest.mapInArrow(_summer(codebooks), "part long, entry long, sums array<long>").groupBy("part", "entry")
        codebooks = codebooks.copy()
        for row in sums.agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(length // parts + 1))).alias("sums")).collect():
            codebooks[row["part"], row["entry"]] = np.array(row["sums"][1:]) // row["sums"][0]
    return forest.mapInArrow(_encoder(codebooks), f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long"), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each vector and of all that share its label."""
    coded, codebooks = compress(spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet")))
    coded = saved(coded)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    per_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(per_label, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
