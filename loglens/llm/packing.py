"""Harmonic packing of tokenized documents into training sequences of one fixed length.

A sequence of capacity ``C`` belongs to a class ``k`` and takes exactly ``k`` pieces of at most ``C / k``
tokens, so pieces of a class fill sequences by counting alone, wherever they lie. A document gives as
many whole sequences as it can; its rest is placed whole if a class fits it within a small slack, and
is otherwise cut at the next smaller class size.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loglens.config import saved, ship_package
from loglens.llm.byte_bpe import byte_letters, codec, tokenizer_text

CAPACITY = 1024
END_OF_DOCUMENT = 0
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=None)
def class_counts(capacity: int) -> list[int]:
    """Pieces per sequence of each class; sizes of neighbouring classes differ by little or follow 1/k."""
    slack, counts = capacity // 64, [1]
    while capacity // counts[-1] > slack:
        k = counts[-1] + 1
        while capacity // counts[-1] - capacity // (k + 1) <= slack and k < capacity:
            k += 1
        counts.append(k)
    return counts


def cut(tokens: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """Pieces of a document of so many tokens, in order: (length, class)."""
    counts, slack = class_counts(capacity), capacity // 64
    pieces, rest = [(capacity, 1)] * (tokens // capacity), tokens % capacity
    while rest:
        fits = max(i for i, k in enumerate(counts) if capacity // k >= rest)
        if capacity // counts[fits] - rest <= slack or fits + 1 == len(counts):
            return [*pieces, (rest, counts[fits])]
        size = capacity // counts[fits + 1]
        pieces.append((size, counts[fits + 1]))
        rest -= size
    return pieces


@lru_cache(maxsize=1)
def fast_encoder(tokenizer_json: str):
    """Function from a text to its ids (array of unsigned 32-bit numbers) under a byte-level BPE file."""
    spec = json.loads(tokenizer_json)
    letters, vocabulary = byte_letters(), spec["model"]["vocab"]
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    order = [*letters, *(a + b for a, b in merges)]  # merges apply in this order, whatever the ids
    ranks = {bytes(letters[c] for c in token): i for i, token in enumerate(order)}
    added = {t["content"]: len(order) + i for i, t in enumerate(spec["added_tokens"])}
    ids = np.array([*(vocabulary[t] for t in order), *(t["id"] for t in spec["added_tokens"])], dtype="<u4")
    merger = tiktoken.Encoding("file", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def encode(text: str) -> np.ndarray:
        try:
            return ids[merger.encode(text, allowed_special="all")]
        except ValueError:  # its pattern search gives up on very long runs of white space
            return np.frombuffer(codec(tokenizer_json).encode(text), dtype="<u4")

    return encode


def cutter(spark: SparkSession, tokenizer_json: str, capacity: int):
    """Column function from a text to its pieces, each with the CRC-32 of its ids."""
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("array<struct<start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, per_sequence int>>")
    def pieces(texts: pd.Series) -> pd.Series:
        encode, rows = fast_encoder(vocabulary.value), []
        for text in texts:
            ids = np.append(encode(text or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
            start, row = 0, []
            for length, k in cut(len(ids), capacity):
                row.append((start, length, zlib.crc32(ids[start : start + length].tobytes()), len(ids), k))
                start += length
            rows.append(row)
        return pd.Series(rows)

    return pieces


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document: where it starts and ends there, and its place in a sequence.

    A document's tokens are those of ``text`` (null: none) and an end token, so each row of ``docs`` has a
    piece; repeated rows are packed each on its own. Within a class, pieces are numbered across the whole
    table from counts per partition, so only the last sequence of a class can stay part-filled. Sequences
    are padded to ``capacity``, unless their length is a power of two.
    """
    spark = docs.sparkSession
    ship_package(spark)
    cut_up = docs.select("doc_id", F.explode(cutter(spark, tokenizer_json, capacity)("text")).alias("piece"))
    pieces = saved(cut_up.select("doc_id", "piece.*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    sizes = pieces.groupBy("per_sequence", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = W.partitionBy("per_sequence").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    before = sizes.select("per_sequence", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    here = W.partitionBy("per_sequence", "part").orderBy("at")
    number = F.col("before") + F.row_number().over(here) - 1
    placed = pieces.join(before, ["per_sequence", "part"]).withColumn("sequence", F.floor(number / F.col("per_sequence")))
    left = W.partitionBy("per_sequence", "sequence").orderBy("at").rowsBetween(W.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("sequence") * (capacity + 1) + F.col("per_sequence")).alias("sequence_id"),
        F.coalesce(F.sum("length").over(left), F.lit(0)).alias("offset"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")), tokenizer_text())
