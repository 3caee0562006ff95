"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns those that go on, with the columns of
``documents``; the last returns the packed pieces. ``run`` writes every stage's result to the shared
checkpoint folder, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.config import fresh_output_dir, ship_package
from loglens.llm import byte_bpe, language_id, line_dedup, packing, secret_scan, simhash


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``columns``; ``n_chars`` follows a changed text."""
    return docs.select(*(F.length("text").cast("bigint").alias(c) if c == "n_chars" else docs[c] for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Rejects documents without any language (null texts and those without a letter); labels a missing ``lang``."""
    ship_package(spark)
    # Called nondeterministic, the function runs once a text; else the filter below has a run, and a Python worker, of its own.
    found = language_id.identify(language_id.learn_prototypes(docs)).asNondeterministic()
    judged = docs.select(F.struct("*").alias("row"), found("text")["lang"].alias("own"))
    # Without any labelled document nothing is recognised, but texts with letters stay.
    judged = judged.where((F.col("own") != language_id.UNDETERMINED) | F.col("row.text").rlike(r"\p{L}"))
    return judged.select(*(F.coalesce("row.lang", "own").alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes lines out that stand, equal or nearly so, in an earlier place of the corpus."""
    return _with_length(line_dedup.without_repeated_lines(docs), docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group with nearly equal fingerprints."""
    return simhash.one_per_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces credentials in the texts by a mark."""
    return _with_length(secret_scan.redact(docs), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 1024."""
    return packing.pack(docs, byte_bpe.tokenizer_text())


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unrepeated_lines),
    ("near-duplicate documents", one_of_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    for name, stage in STAGES:
        folder = fresh_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
