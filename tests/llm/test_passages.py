from __future__ import annotations

import re

from loglens.llm import passage_dedup


def expected(rows):
    """Kept words of each row by a scan in order of ``doc_id``; rows that repeat id and text are one document."""
    seen, results = set(), {}
    for doc_id, text in sorted({(i if i is not None else float("inf"), t or "") for i, t in rows}):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = set()
        for start in range(len(words) - 19):
            phrase = tuple(words[start : start + 20])
            if phrase in seen:
                gone.update(range(start, start + 20))
            seen.add(phrase)
        results[doc_id, text] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return sorted(results[i if i is not None else float("inf"), t or ""] for i, t in rows)


def kept(docs):
    return sorted((r.n_words, r.n_removed, r.kept) for r in passage_dedup.without_repeated_passages(docs).collect())


def test_words_of_earlier_phrases_go(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"other{i}" for i in range(30))
    words = passage.split()
    rows = [
        (1, passage), (2, f"{other}\n{passage}\tend"), (3, " ".join(words[:19])), (4, " ".join(words[10:30])),
        (5, " ".join(words[:25] + other.split()[:22])),  # two factors side by side, from two sources
        (6, " ".join(words[:30] + ["changed"] + words[31:])), (7, f"{other} {other}"), (8, "same " * 50),
        (0, " ".join(f"first{i}" for i in range(20))), (9, " ".join(words[:12] + other.split()[:12])),
        (10, passage.upper()), (11, passage.replace(" ", " ")), (12, "long text " * 30_000),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert kept(docs.repartition(5)) == expected(rows) == kept(docs.coalesce(1))


def test_factors_name_the_place_they_copy(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(3, " ".join(words)), (8, " ".join(["new"] * 5 + words[30:90]))]
    found = passage_dedup.copied_factors(spark.createDataFrame(rows, "doc_id long, text string")).drop("version").collect()
    assert [tuple(r) for r in found] == [(8, 5, 60, 3, 30)]


def test_odd_documents(odd_docs, no_docs):
    assert kept(odd_docs) == expected([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert kept(no_docs) == []


def test_blocks_that_span_batches(spark):
    """One anchor's phrases may arrive in many batches."""
    rows = [(i, " ".join(["the same opening words stand here"] + [f"{i % 7}-{j}" for j in range(25)])) for i in range(300)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        assert kept(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)) == expected(rows)
    finally:
        spark.conf.set(size, before)
