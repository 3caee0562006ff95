from __future__ import annotations

import random

import xxhash

from loglens.operators.components import connected_components
from loglens.llm.simhash import fingerprint, hamming_links, one_per_group, simhash_groups


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprint_equals_plain_count():
    for text in ["", None, "One", "One two", "One two THREE", "É a b c a b c a b c", "w " * 70_000 + "end of it"]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_links_equal_all_pairs_in_small_and_crowded_buckets(spark):
    rng = random.Random(5)
    prints = {0}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(25):  # a cloud of fingerprints around each centre
            near = centre
            for bit in rng.sample(range(64), rng.randrange(4)):
                near ^= 1 << bit
            prints.add(near)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    df = spark.createDataFrame([(p,) for p in signed], "fp long")
    for distance in (1, 2, 3):
        wanted = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
        for full in (256, 3):
            assert {tuple(r) for r in hamming_links(df, distance, full).collect()} == wanted


def test_components_equal_a_plain_search(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(40)] + [(100 + rng.randrange(60), 100 + rng.randrange(60)) for _ in range(45)] + [(500, 500), (7, None)]
    label = {}
    for a, b in edges:
        if b is not None and a != b:
            label.setdefault(a, a), label.setdefault(b, b)
    for _ in label:
        for a, b in edges:
            if a in label and b in label:
                label[a] = label[b] = min(label[a], label[b])
    assert {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()} == set(label.items())


def test_odd_documents(odd_docs, no_docs):
    rows = simhash_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].component_id == by_id[2].component_id == 1
    assert {by_id[i].component_id for i in (3, 4, 5)} == {3} and by_id[3].fingerprint == "0" * 16
    kept = one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({r.component_id for r in rows if r.doc_id not in (None, 10)}) + 3  # no id, and id 10 twice
    assert simhash_groups(no_docs).count() == one_per_group(no_docs).count() == 0
