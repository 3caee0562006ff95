"""Byte-level BPE: an exact encoder in linear time, and a decoder over an offset table.

The encoder follows the text from left to right. An Aho-Corasick automaton of all tokens gives the
longest token at each position; taking these one after another is often right at once. A token may follow another only if merging their joined bytes would
give back exactly these two, which a table of compatible pairs remembers. Where no token fits, the
encoder steps back and takes the next shorter one, and never visits a dead position again. The
result equals applying the merges in their order.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.config import ship_package

VOCABULARY_FILE = "byte_bpe_50k.json"
# How byte-level tokenizers cut text into pieces before merging: contractions, words, numbers, marks, spaces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Text without these has single spaces and line feeds only, so each space starts a piece of its own word.
WIDE_GAPS = ("  ", " \n", "\n ", *"\t\r\v\f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B)))
REMEMBERED = 800_000
LONG_KEY = 64


class Memo(dict):
    """Results of ``work`` by argument.

    Bounded: forgets everything at ``REMEMBERED`` entries, and never keeps arguments over ``LONG_KEY`` long.
    """

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, key):
        value = self.work(key)
        if len(key) <= LONG_KEY:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


def byte_letters() -> dict[str, int]:
    """The printable letters that stand for the 256 bytes in vocabulary files."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary, given as the JSON text of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        vocabulary = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        raw = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if token not in added}
        raw |= {i: token.encode() for token, i in added.items()}
        self.ids = {token: i for i, token in raw.items() if i not in added.values()}
        self.sizes = {i: len(token) for i, token in raw.items()}
        self.packed = {i: i.to_bytes(4, "little") for i in raw}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merged = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        self.parts = {whole: (rank, *pair) for pair, (rank, whole) in self.merged.items()}

        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.shorter = {i: self._longest_start(token[:-1]) for token, i in self.ids.items()}

        order = [raw.get(i, b"") for i in range(max(raw) + 1)]
        self.bytes = np.frombuffer(b"".join(order), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in order])])

        self.added = added
        self.at_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.compatible = Memo(self._compatible)
        self.pieces = Memo(self._merge)
        self.words = Memo(self._word)

    def _longest_start(self, start: bytes) -> int | None:
        return next((self.ids[start[:n]] for n in range(len(start), 0, -1) if start[:n] in self.ids), None)

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging the joined bytes of two tokens gives these two again.

        Undoes the merges of both from the latest to the earliest. Whenever the two parts beside the
        border could have merged with each other before they were merged away, the pair can't stand.
        """
        left, right = pair
        until, or_then = float("inf"), False
        while True:
            rank = self.merged.get((left, right), (float("inf"),))[0]
            if rank < until or or_then and rank == until:
                return False
            of_left, of_right = self.parts.get(left), self.parts.get(right)
            if of_left is None and of_right is None:
                return True
            if of_right is None or of_left is not None and of_left[0] > of_right[0]:
                until, or_then, left = of_left[0], False, of_left[2]
            else:
                until, or_then, right = of_right[0], True, of_right[1]

    def _merge(self, piece: str) -> bytes:
        """Token ids of one piece, as little-endian unsigned 32-bit numbers."""
        raw = piece.encode()
        whole = self.ids.get(raw)
        if whole is not None:
            return self.packed[whole]
        return b"".join(map(self.packed.__getitem__, self._tokens(raw.decode("latin-1"))))

    def _tokens(self, raw: str) -> list[int]:
        """Tokens of one piece, whose bytes are given as Latin-1 letters."""
        longest, sizes, compatible = self.automaton.iter_long, self.sizes, self.compatible
        tokens = [token for _, token in longest(raw)]
        fits = next((i for i, pair in enumerate(zip(tokens, tokens[1:]), 1) if not compatible[pair]), 0)
        if not fits:
            return tokens
        token = self.shorter[tokens[fits]]
        del tokens[fits:]
        at = sum(map(sizes.__getitem__, tokens))
        dead = set()
        while True:
            while token is not None and (at + sizes[token] in dead or tokens and not compatible[tokens[-1], token]):
                token = self.shorter[token]
            if token is None:
                dead.add(at)
                last = tokens.pop()
                at -= sizes[last]
                token = self.shorter[last]
                continue
            tokens.append(token)
            at += sizes[token]
            if at == len(raw):
                return tokens
            token = next(longest(raw, at))[1]

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.removeprefix(" ").isalpha():
            return self._merge(word)
        return self._pieces(word)

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as little-endian unsigned 32-bit numbers."""
        if not self.added or not any(token in text for token in self.added):
            return self._encode(text)
        parts = self.at_added.split(text)
        return b"".join(self.packed[self.added[p]] if i % 2 else self._encode(p) for i, p in enumerate(parts))

    def _encode(self, text: str) -> bytes:
        if any(gap in text for gap in WIDE_GAPS):
            return self._pieces(text)
        first, *rest = text.split(" ")
        return self.words[first] + b"".join([self.words[" " + w] for w in rest])

    def decode(self, ids: bytes) -> str:
        """Text of token ids: each id's bytes are copied from their offset; broken UTF-8 becomes U+FFFD."""
        tokens = np.frombuffer(ids, dtype="<u4").astype(np.int64)
        starts = self.offsets[tokens]
        sizes = self.offsets[tokens + 1] - starts
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
        return self.bytes[at].tobytes().decode(errors="replace")


@lru_cache(maxsize=1)
def codec(tokenizer_json: str) -> BytePairCodec:
    return BytePairCodec(tokenizer_json)


def encoder(spark: SparkSession, tokenizer_json: str):
    """Column function from a text to its token ids, little-endian unsigned 32-bit numbers (null: no ids)."""
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        own = codec(vocabulary.value)
        return pd.Series([own.encode(t or "") for t in texts], dtype=object)

    return encode


def decoder(spark: SparkSession, tokenizer_json: str):
    """Column function from token ids, as the encoder gives them, back to the text."""
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        own = codec(vocabulary.value)
        return pd.Series([own.decode(i or b"") for i in ids], dtype=object)

    return decode


def tokenizer_text(tokenizer_dir: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """Content of a tokenizer file in ``tokenizer_dir``, by default the folder ``TOKENIZER_DIR`` names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, the token ``ids`` of ``text`` and the text ``decoded`` from them, for every row.

    A null text counts as empty and has no ids. Repeated rows stay; other columns are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    encoded = docs.select("doc_id", encoder(spark, tokenizer_json)("text").alias("ids"))
    return encoded.withColumn("decoded", decoder(spark, tokenizer_json)("ids"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document, to compare tokenizers exactly."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return encode_and_decode(docs, tokenizer_text()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
