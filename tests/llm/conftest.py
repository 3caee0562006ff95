from __future__ import annotations

import os

import pytest

# Rows that every operator on documents must take: null and empty texts, no words, one word, repeated rows and
# ids, a null id, very long texts, and columns whose names the operators use themselves. All texts are made up.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, fp long, found string, row string, gone int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    texts = [
        (1, "The otters swim in the cold river near the old mill\nand sleep on the warm stones."),
        (1, "The otters swim in the cold river near the old mill\nand sleep on the warm stones."),
        (2, "The otters swim in the cold river near the old mill\nand sleep on the warm stones."),
        (3, None), (4, ""), (5, " \n\t "), (6, "12 34 !!"), (7, "word"), (None, "A text without an id."), (None, None),
        (8, "long " * 40_000), (9, "x" * 120_000), (10, "a b 中文 \U0001f9a6 é"), (10, "same id, other text"),
    ]
    rows = [(i, t, "en" if t else None, "src", 0, 1, "f", "r", 2) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
