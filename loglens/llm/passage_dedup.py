"""Repeated passages: words that a document copies from earlier documents, or from its own earlier text.

A relative Lempel-Ziv parse with the earlier corpus as the reference. The reference is indexed in blocks: all
phrases (``WORDS`` words in a row) with the same anchor, the smallest hash of a few words inside the phrase,
form one block, sorted by place. A document is factored against every block that its phrases fall in: a
factor is the longest stretch copied from one earlier place. Phrases that cross a factor's end are looked up on
their own, so the factors cover exactly the words that stand in some earlier phrase.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.config import ship_package

WORDS = 20
ANCHOR_WORDS = 3
PHRASES_AT_ONCE = 1 << 20
BASE = 0x9E3779B97F4A7C15
NO_ID = (1 << 63) - 1
# An index entry is one text of bytes: anchor (4), document (8), version (4) and start (4), which sort by place, then
# the phrase hashes. Where ``COPIED`` stands for the start, known copies follow: start, phrases, source and its start.
ENTRY = "entry binary"
HEAD, COPIED = 5, 0xFFFFFFFF
SIGN = 1 << 63
PIECE = "doc_id long, version int, start int, phrases int, source_id long, source_start int"


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ (numbers >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` neighbouring word hashes."""
    count = len(words)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * _powers(BASE, count), dtype=np.uint64)])
    return _mixed((sums[length:] - sums[:-length]) * _powers(pow(BASE, -1, 1 << 64), count + 1 - length))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and how many words each text has. Words lie between ASCII white space."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    blank = pc.equal(pc.binary_length(pc.list_element(split, 0)), 0).to_numpy(zero_copy_only=False)
    counts = np.where(blank, 0, pc.list_value_length(split).to_numpy(zero_copy_only=False))
    words = pc.list_flatten(split)
    coded = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), dtype=np.uint64, count=len(coded.dictionary))
    return hashes[coded.indices.to_numpy()], counts.astype(np.int64)


def _entries(anchor: np.ndarray, ids: np.ndarray, versions: np.ndarray, start: np.ndarray, values: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Rows of ``ENTRY``; ``ends`` tells where each entry's share of ``values`` ends."""
    offsets = np.concatenate([[0], 2 * ends + HEAD * np.arange(1, len(ends) + 1)])
    data, content = np.empty(offsets[-1], dtype=np.uint32), np.ones(offsets[-1], dtype=bool)
    placed = ids.astype(np.uint64) ^ np.uint64(SIGN)
    for at, part in enumerate((anchor >> np.uint64(32), placed >> np.uint64(32), placed & np.uint64(COPIED), versions, start)):
        data[offsets[:-1] + at] = part.astype(np.uint32).byteswap()
        content[offsets[:-1] + at] = False
    data[content] = np.ascontiguousarray(values).view(np.uint32).ravel()
    entries = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([entries], ["entry"])


def _opened(entries: pa.Array) -> tuple[np.ndarray, ...]:
    """Anchor, document, version, start, number of values and all values of index entries."""
    offsets = np.frombuffer(entries.buffers()[1], dtype=np.int32)[entries.offset : entries.offset + len(entries) + 1] // 4
    data = np.frombuffer(entries.buffers()[2], dtype=np.uint32)
    heads = [data[offsets[:-1] + at].byteswap() for at in range(HEAD)]
    content = np.ones(offsets[-1] - offsets[0], dtype=bool)
    for at in range(HEAD):
        content[offsets[:-1] - offsets[0] + at] = False
    ids = ((heads[1].astype(np.uint64) << np.uint64(32)) | heads[2]) ^ np.uint64(SIGN)
    values = data[offsets[0] : offsets[-1]][content].view(np.uint64)
    return heads[0], ids.view(np.int64), heads[3].view(np.int32), heads[4], (np.diff(offsets) - HEAD) // 2, values


def _breaks(*changes: np.ndarray) -> np.ndarray:
    """Rows of a table with at least one row that begin a run; ``changes`` tell whether a row departs from the one before."""
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce(changes)]))


def index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries (``ENTRY``) of the phrases of ``doc_id, version, text`` rows.

    An entry holds the hashes of neighbouring phrases with one anchor. A phrase that a batch has in an earlier
    place too is a copy already: a text's ``copied`` stretches of this kind come out in one entry, with their
    sources and dealt by document, so a passage in a third of all documents sends one entry per batch to its block.
    """
    for batch in batches:
        table = pa.Table.from_batches([batch]).sort_by([("doc_id", "ascending"), ("version", "ascending")])
        hashes, counts = _word_hashes(table.column("text").combine_chunks())
        ids, versions = (table.column(c).to_numpy() for c in ("doc_id", "version"))
        ends = np.cumsum(counts)
        for at in range(0, len(hashes) - WORDS + 1, PHRASES_AT_ONCE):
            part = hashes[at : at + PHRASES_AT_ONCE + WORDS - 1]
            position = np.arange(at, at + len(part) - WORDS + 1)
            text = np.searchsorted(ends, position, side="right")
            inside = position + WORDS <= ends[text]
            if not inside.any():
                continue
            phrase, few = _run_hashes(part, WORDS), _run_hashes(part, ANCHOR_WORDS)
            anchor = np.lib.stride_tricks.sliding_window_view(few, WORDS - ANCHOR_WORDS + 1).min(axis=1)
            phrase, anchor, text, position = phrase[inside], anchor[inside], text[inside], position[inside]
            start = position - (ends - counts)[text]

            _, first, group = np.unique(phrase, return_index=True, return_inverse=True)
            source = first[group]
            repeat = (start != start[source]) | (ids[text] != ids[text[source]]) | (versions[text] != versions[text[source]])

            new, old = np.flatnonzero(~repeat), np.flatnonzero(repeat)
            if len(new):
                runs = _breaks(np.diff(new) != 1, np.diff(text[new]) != 0, anchor[new][1:] != anchor[new][:-1])
                begin = new[runs]
                yield _entries(anchor[begin], ids[text[begin]], versions[text[begin]], start[begin], phrase[new], np.append(runs[1:], len(new)))
            if len(old):
                runs = _breaks(np.diff(old) != 1, np.diff(text[old]) != 0, np.diff(source[old]) != 1, np.diff(text[source[old]]) != 0)
                begin, phrases = old[runs], np.diff(np.append(runs, len(old)))
                facts = np.stack([start[begin], phrases, ids[text[source[begin]]], start[source[begin]]], axis=1)
                rows = _breaks(np.diff(text[begin]) != 0)
                ends_of = np.append(rows[1:], len(begin))
                whose = text[begin[rows]]
                spread = _mixed(ids[whose].astype(np.uint64) * np.uint64(BASE))
                yield _entries(spread, ids[whose], versions[whose], np.full(len(rows), COPIED), facts, 4 * ends_of)


def copied_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches (``PIECE``) whose phrases stand earlier in their block, from sorted entries.

    Blocks follow each other, so only the phrases of a block that goes on in the next batch are remembered.
    """
    open_anchor, known = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, ids, versions, starts, sizes, values = _opened(batch.column(0))
        done = starts == COPIED
        if done.any():
            facts = values[np.repeat(done, sizes)].view(np.int64).reshape(-1, 4).T
            yield _pieces(np.repeat(ids[done], sizes[done] // 4), np.repeat(versions[done], sizes[done] // 4), *facts)
        values, sizes = values[np.repeat(~done, sizes)], sizes[~done]
        if not len(sizes):
            continue
        row = np.repeat(np.flatnonzero(~done), sizes)
        start = starts[row].astype(np.int64) + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        phrases = {"anchor": anchor[row], "phrase": values, "id": ids[row], "version": versions[row], "start": start}
        before = len(known["phrase"]) if known is not None and phrases["anchor"][0] == open_anchor else 0
        if before:
            phrases = {name: np.concatenate([known[name], column]) for name, column in phrases.items()}
        order = np.lexsort((phrases["phrase"], phrases["anchor"]))  # stable: the earliest place comes first
        same = np.concatenate([[False], (phrases["phrase"][order][1:] == phrases["phrase"][order][:-1]) & (phrases["anchor"][order][1:] == phrases["anchor"][order][:-1])])
        source = np.empty(len(order), dtype=np.int64)
        source[order] = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]

        own = np.arange(len(order))
        id_, version, start = phrases["id"], phrases["version"], phrases["start"]
        repeat = (id_ != id_[source]) | (version != version[source]) | (start != start[source])
        open_anchor = phrases["anchor"][-1]
        last = (source == own) & (phrases["anchor"] == open_anchor)
        known = {name: column[last] for name, column in phrases.items()}
        copy = np.flatnonzero(repeat & (own >= before))
        if len(copy):
            origin = source[copy]
            runs = _breaks(
                np.diff(id_[copy]) != 0, np.diff(version[copy]) != 0, np.diff(start[copy]) != 1,
                np.diff(id_[origin]) != 0, np.diff(start[origin]) != 1,
            )
            begin = copy[runs]
            yield _pieces(id_[begin], version[begin], start[begin], np.diff(np.append(runs, len(copy))), id_[source[begin]], start[source[begin]])


def _pieces(*columns: np.ndarray) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
    names = ["doc_id", "version", "start", "phrases", "source_id", "source_start"]
    return pa.RecordBatch.from_arrays([pa.array(column.astype(kind.to_pandas_dtype())) for column, kind in zip(columns, types)], names)


def _placed(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id`` (a null one counts as the last), ``version`` (tells texts of a repeated id apart) and ``text``."""
    return docs.select(F.coalesce(docs["doc_id"], F.lit(NO_ID)).cast("bigint").alias("doc_id"), F.hash(docs["text"]).alias("version"), docs["text"].alias("text"), *more)


def copied_factors(docs: DataFrame) -> DataFrame:
    """``doc_id, version, start, words, source_id, source_start``: each longest stretch copied from one earlier place.

    Counted in words from 0. Earlier means a smaller ``doc_id``, or the same document and an earlier start.
    """
    ship_package(docs.sparkSession)
    entries = _placed(docs).where("text IS NOT NULL").mapInArrow(index_entries, ENTRY)
    sorted_blocks = entries.repartition(F.substring("entry", 1, 4)).sortWithinPartitions("entry")
    pieces = sorted_blocks.mapInArrow(copied_pieces, PIECE)
    place = Window.partitionBy("doc_id", "version").orderBy("start", "source_id", "source_start")
    ahead = F.lag(F.struct(F.col("source_id").alias("id"), (F.col("source_start") - F.col("start")).alias("shift"), (F.col("start") + F.col("phrases")).alias("end"))).over(place)
    goes_on = (F.col("ahead.id") == F.col("source_id")) & (F.col("ahead.shift") == F.col("source_start") - F.col("start")) & (F.col("ahead.end") >= F.col("start"))
    numbered = pieces.withColumn("ahead", ahead).withColumn("factor", F.sum(F.when(goes_on, 0).otherwise(1)).over(place))
    return numbered.groupBy("doc_id", "version", "factor").agg(
        F.min("start").alias("start"),
        (F.max(F.col("start") + F.col("phrases")) - F.min("start") + WORDS - 1).cast("int").alias("words"),
        F.min("source_id").alias("source_id"), F.min("source_start").alias("source_start"),
    ).drop("factor")


def _remaining(texts: pd.Series, factors: pd.Series) -> pd.DataFrame:
    rows = []
    for text, spans in zip(texts, factors):
        words = (text or "").encode().split()
        keep = np.ones(len(words), dtype=bool)
        for span in spans if spans is not None else ():
            keep[span["start"] : span["start"] + span["words"]] = False
        kept = words if keep.all() else [word for word, stays in zip(words, keep) if stays]
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_removed, kept``.

    A word goes if one of the phrases of ``WORDS`` words that hold it also starts earlier in the corpus;
    ``kept`` are the others, joined by a blank. Null texts have no words. A row that repeats id and text is the
    same document and gets the same result; other texts of a repeated id are documents of their own.
    """
    spans = copied_factors(docs).groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "words")).alias("spans"))
    joined = _placed(docs, docs["doc_id"].alias("own_id")).join(spans, ["doc_id", "version"], "left")
    remaining = F.pandas_udf(_remaining, "n_words long, n_removed long, kept string")
    return joined.select(F.col("own_id").alias("doc_id"), remaining("text", "spans").alias("rest")).select("doc_id", "rest.*")


def documents_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its number of words, of repeated words among them, and a digest of the words that stay."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
