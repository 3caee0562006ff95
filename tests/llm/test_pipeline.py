from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_run_on_odd_and_no_documents(spark, odd_docs, no_docs, tmp_path):
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        for stage, function in corpus_pipeline.STAGES:
            result = function(spark, docs, "")
            assert stage == corpus_pipeline.STAGES[-1][0] or result.columns == odd_docs.columns
            result.write.parquet(str(tmp_path / name / stage))
            docs = spark.read.parquet(str(tmp_path / name / stage))
        assert (docs.count() > 0) == (name == "odd")


def test_clean_documents_stay(spark, tmp_path):
    texts = ["A first text about otters in the river.", "Quite another text, about the history of bread.", "12345", "A first text about otters in the river."]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    for _, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, "")
    rows = {r.doc_id: r for r in docs.collect()}
    assert rows[0].text == texts[0] and rows[1].text == texts[1] and 2 not in rows
    assert 3 not in rows or rows[3].text == ""


def test_documents_stay_where_no_language_is_labelled(spark, odd_docs, tmp_path):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()
    with_letters = [r.text for r in docs.collect() if any(c.isalpha() for c in r.text or "")]
    assert sorted(r.text for r in kept) == sorted(with_letters)


def test_a_task_needs_one_python_worker(spark, odd_docs):
    for stage in (corpus_pipeline.known_language, corpus_pipeline.one_of_near_duplicates, corpus_pipeline.without_secrets):
        plan = stage(spark, odd_docs, "")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_line_deduplication_needs_no_python_workers(spark, odd_docs, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("a Python function for the executors")

    monkeypatch.setattr(F, "pandas_udf", refuse)
    assert corpus_pipeline.unrepeated_lines(spark, odd_docs, "").count() == odd_docs.count()
