from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm.byte_bpe import BytePairCodec, encode_and_decode
from loglens.llm.packing import cut, pack

PARTS = ["a", "the", " ", "  ", "\n", "\t", "'s", "'LL", "ing", "é", "中文", "😀", "\xa0", "\x1c", "\x85", "12", "!?", "<|endoftext|>", "aaaa", "\x00", "_", "ⅷ", "́", "Xyz"]


@pytest.fixture(scope="module")
def library(tokenizer_json):
    return Tokenizer.from_str(tokenizer_json)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_codec_equals_the_tokenizers_library(tokenizer_json, library):
    rng, codec = random.Random(1), BytePairCodec(tokenizer_json)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(15))) for _ in range(3000)]
    texts += ["".join(rng.choice("abehilnorstux") for _ in range(rng.randrange(40))) for _ in range(2000)]
    for text in [*texts, "q" * 5000]:
        ids = ids_of(library, text)
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids
        assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_odd_documents_round_trip(odd_docs, no_docs, tokenizer_json):
    rows = encode_and_decode(odd_docs, tokenizer_json).collect()
    assert sorted(r.decoded for r in rows) == sorted(r.text or "" for r in odd_docs.collect())
    assert encode_and_decode(no_docs, tokenizer_json).count() == 0


def test_cuts_cover_a_document_and_waste_little():
    for tokens in range(1, 3000):
        pieces = cut(tokens)
        assert sum(length for length, _ in pieces) == tokens
        assert all(0 < length <= 1024 // k for length, k in pieces)
        assert sum(1024 // k - length for length, k in pieces) <= 16


def test_packed_pieces_tile_documents_and_sequences(odd_docs, no_docs, tokenizer_json, library):
    rows = pack(odd_docs, tokenizer_json).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.length, r.ids_crc32))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    wanted = {}
    for doc in odd_docs.collect():
        ids = np.array([*ids_of(library, doc.text), 0], "<u4")
        copies = wanted.setdefault((doc.doc_id, len(ids)), [])
        copies.append(ids)
    assert wanted.keys() == pieces.keys()
    for key, copies in wanted.items():
        expected = []
        for ids in copies:
            at = 0
            for length, _ in cut(len(ids)):
                expected.append((at, length, zlib.crc32(ids[at : at + length].tobytes())))
                at += length
        assert sorted(pieces[key]) == sorted(expected)
    assert pack(no_docs, tokenizer_json).count() == 0


def test_very_long_blanks_are_packed(spark, library, tokenizer_json):
    texts = [" " * 1_000_000, "\n" * 1_000_000, "word" + " " * 1_000_000 + "word"]
    pieces = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_json)
    lengths = {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    assert lengths == {i: len(ids_of(library, text)) + 1 for i, text in enumerate(texts)}
