"""Source divergence audit: how far the words of one source depart from those of the others in its language.

Every group (the documents of one language and source) gives each term of the language a smoothed frequency in
whole billionths. Two groups differ by the sum of ``(p - q) ** 2 / q`` over all terms. The vocabulary is
reordered so that equal counts stand together, and each group's counts are run-length encoded. A pair is then
compared run by run: where the runs of both overlap, one value counts for as many terms as the overlap is long.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.config import saved, ship_package

UNIT = 1_000_000_000
TERMS_HELD = 300_000
BLOCK_CELLS = 1 << 21
# Bytes of a text in UTF-8: A-Z become a-z, all other ASCII characters but a-z separate terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each term per group, summed over as many rows as ``TERMS_HELD`` terms allow."""
    counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0

    def rows() -> pd.DataFrame:
        found = [(*group, term.decode(), count, docs[group][term]) for group, own in counts.items() for term, count in own.items()]
        return pd.DataFrame(found, columns=["lang", "source", "term", "count", "docs"])

    for frame in frames:
        for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
            own, group = Counter(text.encode().translate(TERM_BYTES).split()), (lang, source)
            held -= len(counts[group])
            counts[group].update(own)
            docs[group].update(own.keys())
            held += len(counts[group])
            if held > TERMS_HELD:
                yield rows()
                counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0
    yield rows()


def frequency(counts: np.ndarray, size: int) -> np.ndarray:
    """``1 + floor(UNIT * (count + 1) / size)``, by long division so that no product leaves 64 bits."""
    whole, rest = np.divmod(counts + 1, size)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digits
    return 1 + whole


def pair_sums(patterns: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """``lang, source, item, value`` of all pairs of a language's groups over one block of its vocabulary.

    ``patterns`` holds the counts per source that ``terms`` terms share, ``groups`` every source and the divisor
    of its frequencies.
    """
    sources, sizes = groups["source"].tolist(), groups["size"].tolist()
    table = np.zeros((len(patterns), len(sources)), dtype=np.int64)
    row = np.repeat(np.arange(len(patterns)), patterns["sources"].map(len).to_numpy(dtype=np.int64))
    if len(row):
        table[row, pd.Index(sources).get_indexer(np.concatenate(patterns["sources"].to_list()))] = np.concatenate(patterns["counts"].to_list())
    order = np.lexsort(table.T) if table.size else np.arange(len(table))
    table, ends = table[order], np.cumsum(patterns["terms"].to_numpy(dtype=np.int64)[order])
    begins = np.ones(table.shape, dtype=bool)
    begins[1:] = table[1:] != table[:-1]
    runs = np.cumsum(begins, axis=0) - 1
    values = [frequency(table[begins[:, i], i], size) for i, size in enumerate(sizes)]
    found = []
    for a in range(len(sources)):
        for b in range(a):
            start = np.flatnonzero(begins[:, a] | begins[:, b])
            p, q = values[a][runs[start, a]], values[b][runs[start, b]]
            length = np.diff(np.concatenate([[0], ends[np.append(start[1:], len(table)) - 1]])) if len(start) else start
            squares = (p - q) ** 2
            found.append((sources[a], sources[b], int((squares // q * length).sum())))
            found.append((sources[b], sources[a], int((squares // p * length).sum())))
    result = pd.DataFrame(found, columns=["source", "item", "value"])
    result.insert(0, "lang", groups["lang"].iloc[0] if len(groups) else None)
    return result


def _exact_frequency(count: Column, size: Column) -> Column:
    wide = "decimal(38,0)"
    return F.call_function("div", (F.lit(UNIT).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)")).cast(wide), size.cast(wide)) + 1


def divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every group of ``docs``.

    Part ``pair`` ranks the other sources of the language by their divergence, part ``term`` the up to
    ``top_terms`` terms that the source uses more than its language does. Terms are runs of letters a-z and
    characters beyond ASCII, with A-Z lower-cased; those in fewer than ``least_docs`` documents of the
    language are left out. A null text, language or source counts as an empty one, and each row as a document. Without
    terms all divergences are 0.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(*(F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = rows.mapInPandas(term_counts, "lang string, source string, term string, count long, docs long")
    per_group = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    per_term = per_group.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"), F.sort_array(F.collect_list(F.struct("source", "count"))).alias("counts")
    )
    terms = saved(per_term.where(F.col("docs") >= least_docs).drop("docs"))

    used = terms.select("lang", "term", "lang_count", F.explode("counts").alias("own")).select("lang", "term", "lang_count", "own.*")
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("lang_count").alias("lang_total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = saved(groups.na.fill(0).withColumn("size", F.col("total") + F.col("vocabulary")))

    blocks = groups.groupBy("lang").agg(F.ceil((F.max("vocabulary") * F.count(F.lit(1)) + 1) / BLOCK_CELLS).alias("blocks"))
    patterns = terms.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("terms")).join(blocks, "lang")
    patterns = patterns.select("lang", F.pmod(F.xxhash64("counts"), "blocks").alias("block"), "terms", F.col("counts.source").alias("sources"), F.col("counts.count").alias("counts"))
    in_blocks = groups.join(blocks, "lang").select("lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), "source", "size")
    pairs = patterns.groupBy("lang", "block").cogroup(in_blocks.groupBy("lang", "block")).applyInPandas(pair_sums, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    rated = used.join(groups.drop("total"), ["lang", "source"])
    rated = rated.withColumn("p", _exact_frequency(F.col("count"), F.col("size")))
    rated = rated.withColumn("q", _exact_frequency(F.col("lang_count"), F.col("lang_total") + F.col("vocabulary"))).where("p > q")
    excess = rated.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select("*", F.lit("pair").alias("part"), place.alias("rank")).select(columns).unionAll(
        excess.select("*", F.lit("term").alias("part"), place.alias("rank")).where(F.col("rank") <= top_terms).select(columns)
    )


def document_source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence between the sources of all documents, language by language."""
    return divergence(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
