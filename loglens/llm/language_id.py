"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A group of three letters is their vectors, rotated by
place and multiplied; a text is the sum of its groups. Texts of one language point the same way, so a
document gets the language whose prototype, the sum of its labelled documents, has the largest cosine.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.config import ship_package

DIMENSIONS = 512
GROUP = 3
SEED = 11
TEXTS_AT_ONCE = 128
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


@lru_cache(maxsize=100_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng([SEED, code]).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def letter_groups(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct groups of three letters in a lower-cased text, packed into one number, and their counts.

    Anything between letters counts as one blank, also at both ends. No letter: no groups.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), dtype="<u4").astype(np.int64)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.concatenate([[0], np.where(letter, codes, 0), [0]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    return np.unique((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:], return_counts=True)


def profiles(texts: list[str | None]) -> np.ndarray:
    """Unit vectors of texts; the zero vector for a text without letters."""
    groups = [letter_groups(t) for t in texts]
    known, at = np.unique(np.concatenate([g for g, _ in groups]), return_inverse=True)
    counts = np.zeros((len(texts), len(known)), dtype=np.float32)
    counts[np.repeat(np.arange(len(texts)), [len(g) for g, _ in groups]), at] = np.concatenate([n for _, n in groups])
    bound = np.ones((len(known), DIMENSIONS), dtype=np.int8)
    for place in range(GROUP):
        codes, of = np.unique((known >> (21 * (GROUP - 1 - place))) & 0x1FFFFF, return_inverse=True)
        if len(codes):
            bound *= np.array([np.roll(_letter_vector(int(c)), place) for c in codes])[of]
    sums = counts @ bound.astype(np.float32)
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def learn_prototypes(labelled: DataFrame, texts_per_language: int = 4000) -> dict[str, list[float]]:
    """Prototype of every value of ``lang`` in ``labelled``, from its ``text``.

    Learns from about ``texts_per_language`` distinct texts of each language, chosen by a hash of the text, so
    the cost of learning is bounded; a language with fewer gives all. Rows without a language or text are ignored.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("count")).collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, texts_per_language / n)))[F.col("lang")]
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).distinct()

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at : at + TEXTS_AT_ONCE]
                for lang, vector in zip(part["lang"], profiles(list(part["text"]))):
                    sums[lang] = sums.get(lang, 0) + vector
        if sums:
            yield pd.DataFrame({"lang": list(sums), "total": [v.astype(float) for v in sums.values()]})

    partial = chosen.select("lang", "text").mapInPandas(bundle, "lang string, total array<double>")
    summed = partial.select("lang", F.posexplode("total").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
    prototypes = summed.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value")))["value"].alias("vector"))
    return {r["lang"]: r["vector"] for r in prototypes.collect()}


def identify(prototypes: dict[str, list[float]]):
    """Column function from a text to ``lang`` and ``score``, the cosine (at least 0) to the nearest prototype.

    A null text or one without letters gives ``und`` and 0, and so does every text if nothing was learned.
    Equal cosines go to the language first in the alphabet.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names]).reshape(-1, DIMENSIONS)
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            own = profiles(list(texts.iloc[at : at + TEXTS_AT_ONCE]))
            cosines = own @ matrix.T if names else np.zeros((len(own), 1))
            known = own.any(axis=1) & bool(names)
            langs += [names[i] if k else UNDETERMINED for i, k in zip(cosines.argmax(axis=1), known)]
            scores += list(np.where(known, cosines.max(axis=1).clip(0, 1), 0.0))
        return pd.DataFrame({"lang": langs, "score": scores})

    return of


def held_out() -> Column:
    """Whether a document is kept from learning, to measure accuracy: a quarter, by checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; rows with ``held_out`` took no part in learning."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    found = identify(learn_prototypes(docs.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), found("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
