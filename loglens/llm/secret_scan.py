"""Secret scanning: fixed patterns, and formats inferred from the credentials these find.

Found credentials are labelled examples of a format. Their character classes form a prefix tree with
counts; states whose futures do not differ significantly are merged, which leaves a small probabilistic
automaton per kind. Every other long token of letters and digits is then scored by how likely the
automata produce it, so keys of a known format are found where no keyword stands beside them.
"""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.config import saved, ship_package

# The fixed kinds: pattern, the group that holds the secret, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
# Tokens worth scoring: at least this long, with a letter and a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
KINDS = [*PATTERNS, "format"]
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
SPANS = "array<struct<kind string, start int, stop int, secret_start int, secret string>>"


def scan(text: str | None) -> list[tuple[str, int, int, int, str]]:
    """Spans of the fixed kinds, then candidates that overlap none: (kind, start, stop, secret's start, secret)."""
    text = text or ""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        # A maximal run of hex digits is the same match with its least length in the pattern, found faster.
        matches = (LONG_HEX if kind == "hex" else pattern).finditer(text)
        found += [(kind, m.start(), m.end(), m.start(group), m[group]) for m in matches if len(m[group]) >= least]
    taken = sorted((start, stop) for _, start, stop, _, _ in found)
    at = 0
    for m in CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        token = m[0]
        free = not any(start < m.end() and stop > m.start() for start, stop in taken[at : at + len(PATTERNS)])
        if free and any(c.isdigit() for c in token) and any(c.isalpha() for c in token):
            found.append(("candidate", m.start(), m.end(), m.start(), token))
    return found


def symbols(token: str) -> str:
    """A token's character classes: digit, a-f, g-z, A-F, G-Z; other characters stand for themselves."""
    return "".join("0" if c.isdigit() else "a" if "a" <= c <= "f" else "g" if "g" <= c <= "z" else "A" if "A" <= c <= "F" else "G" if "G" <= c <= "Z" else c for c in token)


class FormatAutomaton:
    """Probabilistic automaton learned from example tokens by merging compatible prefix-tree states."""

    def __init__(self, examples: list[str], confidence: float = 0.05):
        self.margin = math.sqrt(0.5 * math.log(2 / confidence))
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [defaultdict(int)]  # per state: how often each symbol, or the end (""), follows
        for token in examples:
            state = 0
            for symbol in symbols(token):
                self.seen[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.seen.append(defaultdict(int))
                state = self.next[state][symbol]
            self.seen[state][""] += 1
        self._merge_states()
        self.least = min(map(self.likelihood, examples), default=0.0)

    def _compatible(self, a: int, b: int) -> bool:
        """Whether two states' next symbols, and those after them, differ by no more than chance allows."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            all_a, all_b = sum(self.seen[a].values()), sum(self.seen[b].values())
            bound = self.margin * (1 / math.sqrt(all_a) + 1 / math.sqrt(all_b))
            for symbol in {*self.seen[a], *self.seen[b]}:
                if abs(self.seen[a].get(symbol, 0) / all_a - self.seen[b].get(symbol, 0) / all_b) > bound:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, kept: int, tree: int) -> None:
        """Adds a subtree's counts to the automaton from state ``kept`` on."""
        pairs = [(kept, tree)]
        while pairs:
            kept, tree = pairs.pop()
            for symbol, n in self.seen[tree].items():
                self.seen[kept][symbol] += n
            for symbol, below in self.next[tree].items():
                if symbol in self.next[kept]:
                    pairs.append((self.next[kept][symbol], below))
                else:
                    self.next[kept][symbol] = below

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            border = next(((s, symbol, t) for s in settled for symbol, t in self.next[s].items() if t not in settled), None)
            if border is None:
                return
            above, symbol, state = border
            same = next((s for s in settled if self._compatible(s, state)), None)
            if same is None:
                settled.append(state)
            else:
                self.next[above][symbol] = same
                self._fold(same, state)

    def likelihood(self, token: str) -> float:
        """Mean log-probability per symbol, the end included; an unseen symbol counts as one in ten thousand."""
        state, total, text = 0, 0.0, symbols(token)
        for symbol in [*text, ""]:
            seen = self.seen[state]
            total += math.log(max(seen.get(symbol, 0) / max(sum(seen.values()), 1), 1e-4))
            state = self.next[state].get(symbol, state)
        return total / (len(text) + 1)

    def accepts(self, token: str) -> bool:
        """Whether a token is at least as likely as the least likely example."""
        return self.likelihood(token) >= self.least


def scanned(docs: DataFrame) -> DataFrame:
    """``docs`` with ``found``: the spans of ``scan``."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(SPANS)
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([scan(t) for t in texts])

    return docs.withColumn("found", of("text"))


def learn_formats(found: DataFrame, examples: int = 1000, least_examples: int = 10) -> list[FormatAutomaton]:
    """An automaton per fixed kind from up to ``examples`` distinct credentials of it, chosen by their hash.

    Credentials under 16 characters, as passwords people choose, have no format and are left out. A kind
    with fewer than ``least_examples`` gives none.
    """
    labelled = found.select(F.explode("found").alias("f")).select("f.kind", "f.secret").where("kind != 'candidate' AND length(secret) >= 16")
    learned = []
    for kind in PATTERNS:
        of_kind = labelled.where(F.col("kind") == kind).select("secret").distinct().orderBy(F.xxhash64("secret"), "secret").limit(examples)
        tokens = [r["secret"] for r in of_kind.collect()]
        if len(tokens) >= least_examples:
            learned.append(FormatAutomaton(tokens))
    return learned


def accepted(found: list[tuple], formats: list[FormatAutomaton]) -> list[tuple]:
    """The fixed spans, and as ``format`` the candidates that a format accepts, ordered by start and kind."""
    known = [s for s in found if s[0] != "candidate"]
    known += [("format", *s[1:]) for s in found if s[0] == "candidate" and any(f.accepts(s[4]) for f in formats)]
    return sorted(known, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: kind, start and stop in code points, and the secret itself.

    Kinds are ``assign``, ``access``, ``hex`` and, for tokens of an inferred format, ``format``. Texts are
    read once; null and empty ones have no spans, and repeated rows keep a result each.
    """
    found = saved(scanned(docs.select("doc_id", "text")).select("doc_id", "found"))
    formats = learn_formats(found)

    @F.pandas_udf(SPANS)
    def judged(rows: pd.Series) -> pd.Series:
        fields = ("kind", "start", "stop", "secret_start", "secret")
        return pd.Series([accepted([tuple(s[f] for f in fields) for s in spans], formats) for spans in rows])

    return found.select("doc_id", judged("found").alias("spans"))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; texts without one, and null, stay as they are."""
    formats = learn_formats(saved(scanned(docs.select("text")).select("found")))

    def redacted(text: str | None) -> str | None:
        parts, at = [], 0
        for start, secret in sorted((s[3], s[4]) for s in accepted(scan(text), formats)):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, start + len(secret))
        return "".join([*parts, text[at:]]) if parts else text

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redacted(t) for t in texts], dtype=object)

    return docs.withColumn("text", clean("text"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def _listing(spans) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per fixed kind, a digest of the fixed spans, and all spans."""
    found = find_secrets(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
    fixed = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_listing(fixed).cast("binary"), 256).alias("base_sha256"),
        _listing(F.col("spans")).alias("spans"),
    )
