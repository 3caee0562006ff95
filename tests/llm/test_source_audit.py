from __future__ import annotations

import re
from collections import Counter, defaultdict

from loglens.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def expected(rows, top=200):
    """The audit by its definition, term by term in whole numbers of any size."""
    counts, docs, results = defaultdict(Counter), defaultdict(Counter), set()
    rows = [[value or "" for value in row] for row in rows]
    for lang, source, text in rows:
        own = Counter(t.translate(LOWER) for t in TERM.findall(text))
        counts[lang, source].update(own)
        docs[lang].update(own.keys())

    def shares(own, terms):
        size = sum(own[t] for t in terms) + len(terms)
        return [1 + 10**9 * (own[t] + 1) // size for t in terms]

    def ranked(lang, source, part, values):
        order = sorted(values, key=lambda v: (-v[1], v[0].encode()))
        return {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(order)}

    for lang in {row[0] for row in rows}:
        terms = [t for t, n in docs[lang].items() if n >= 3]
        own = {source: counts[of, source] for of, source in list(counts) if of == lang}
        p, q = {s: shares(own[s], terms) for s in own}, shares(sum(own.values(), Counter()), terms)
        for s in own:
            results |= ranked(lang, s, "pair", [(o, sum((a - b) ** 2 // b for a, b in zip(p[s], p[o]))) for o in own if o != s])
            excess = ranked(lang, s, "term", [(t, (a - b) ** 2 // b) for t, a, b in zip(terms, p[s], q) if own[s][t] and a > b])
            results |= {row for row in excess if row[-1] <= top}
    return results


def test_audit_equals_its_definition(spark):
    words = ["river", "Stone", "mill", "été", "naïve", "中文", "x", "İstanbul", "ſ", "cold-water", "d'or"]
    rows = [(lang, f"s{i % 5}", " ".join(words[(i * j) % (7 + i % 5)] for j in range(i % 9))) for lang in ("en", "fr", None) for i in range(60)]
    rows += [("en", None, None), ("en", "silent", ""), ("xx", "a", "once"), ("xx", "b", "12 !"), ("en", "s1", "river " * 50_000), ("yy", "alone", "a a a")]
    table = spark.createDataFrame(rows, "lang string, source string, text string")
    found = source_audit.divergence(table.repartition(6)).collect()
    assert {tuple(r) for r in found} == expected(rows) and len(found) == len(expected(rows))
    few = source_audit.divergence(table, top_terms=2).collect()
    assert {tuple(r) for r in few} == expected(rows, top=2)


def test_odd_documents(odd_docs, no_docs):
    rows = [(r.lang, r.source, r.text) for r in odd_docs.collect()]
    assert {tuple(r) for r in source_audit.divergence(odd_docs).collect()} == expected(rows)
    assert source_audit.divergence(no_docs).collect() == []


def test_frequencies_stay_exact_beyond_64_bits():
    import numpy as np

    counts = np.array([0, 10**14, 3 * 10**14 + 7])
    assert source_audit.frequency(counts, 4 * 10**14 + 9).tolist() == [1 + 10**9 * (c + 1) // (4 * 10**14 + 9) for c in counts.tolist()]
