"""Language identification, secrets, personal data and line deduplication on made-up texts."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from loglens.llm import language_id, personal_data, secret_scan

WORDS = {
    "en": "the and with from river water house people other through before morning light stone bread".split(),
    "de": "und nicht über wasser häuser durch zwischen morgen straße brücke schön früher licht zeit".split(),
    "fr": "avec pour maison rivière entre matin lumière pierre être après toujours beaucoup leçon".split(),
}


def prose(rng, lang, count):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(count))


def test_languages_of_unseen_texts(spark, odd_docs, no_docs):
    rng = random.Random(4)
    rows = [(i, prose(rng, lang, 30), lang) for i, lang in enumerate([*WORDS] * 20)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = language_id.learn_prototypes(labelled)
    unseen = spark.createDataFrame([(prose(rng, lang, 8).upper(), lang) for lang in [*WORDS] * 10], "text string, lang string")
    found = unseen.select("lang", language_id.identify(prototypes)("text").alias("f")).collect()
    assert sum(r.f.lang == r.lang for r in found) >= 0.95 * len(found)
    assert all(0 < r.f.score <= 1 for r in found)
    odd = odd_docs.select("text", language_id.identify(prototypes)("text").alias("f")).collect()
    for r in odd:
        assert (r.f.lang == "und") == (not any(c.isalpha() for c in r.text or ""))
    assert language_id.learn_prototypes(no_docs) == {}
    assert {r.f.lang for r in odd_docs.select(language_id.identify({})("text").alias("f")).collect()} == {"und"}


def test_language_of_few_texts_in_many_copies_is_learned(spark):
    rng = random.Random(5)
    rows = [(prose(rng, "en", 12), "en") for _ in range(500)] + [(prose(rng, "de", 12), "de")] * 500
    labelled = spark.createDataFrame(rows, "text string, lang string")
    assert set(language_id.learn_prototypes(labelled, texts_per_language=20)) == {"en", "de"}


def test_secret_formats(spark, odd_docs, no_docs):
    rng = random.Random(9)
    key = lambda: "K7-" + "".join(rng.choice("ABCDEFGHJKLM") for _ in range(4)) + "-" + "".join(rng.choice("0123456789") for _ in range(14))
    keys = [key() for _ in range(40)]  # made-up credentials of one format
    texts = [f'the api_key = "{k}" was set' for k in keys[:30]] + [f"he wrote {k} on the wall" for k in keys[30:]]
    texts += ["see section-2-of-the-handbook or page 1234567890123456", "token:token: abcdefgh", "AKIA" + "A1" * 8, "0123456789abcdef" * 2, "password=short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.stop]) for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assert all([kind for kind, _ in spans[i]] == ["assign"] for i in range(30))
    assert [spans[i] for i in range(30, 40)] == [[("format", k)] for k in keys[30:]]
    assert [[kind for kind, _ in spans[i]] for i in range(40, 45)] == [[], [], ["access"], ["hex"], []]
    cleaned = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert cleaned[0] == 'the api_key = "[secret]" was set' and cleaned[35] == "he wrote [secret] on the wall" and cleaned[40] == texts[40]
    redacted = secret_scan.redact(odd_docs)
    assert redacted.columns == odd_docs.columns
    assert sorted(map(str, redacted.collect())) == sorted(map(str, odd_docs.collect()))
    assert secret_scan.find_secrets(odd_docs).where(F.size("spans") == 0).count() == odd_docs.count()
    assert secret_scan.find_secrets(no_docs).count() == secret_scan.redact(no_docs).count() == 0


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_personal_data(text):
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0

    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")), "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}
            if good[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_fixed_personal_data_equals_plain_search(spark, odd_docs, no_docs):
    rng = random.Random(3)
    parts = ["a@b.c", "x", "1", "4111 1111 1111 1111", " ", ".", "@", "+1 (222) 555-1234", "-", "1.2.3.4", "256", "é", "😀", "%", "+", "a.b", "12 34", "\n", "(", ")"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(2000)]  # garbled on purpose
    texts += ["1 " * 40_000, "+1" + "(" * 50_000, "1." * 3000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.find_personal_data(docs).collect():
        assert [(s.kind, s.start, s.stop) for s in r.spans if s.kind != "context"] == plain_personal_data(texts[r.doc_id])
    assert personal_data.find_personal_data(odd_docs).where(F.size("spans") == 0).count() == odd_docs.count()
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_patterns_find_unseen_identifiers(spark):
    texts = [f"Please call Anna at +1 222 555-{n} today." for n in range(1000, 1030)]  # made-up numbers
    texts += ["Please call Anna at ext.4417, she knows.", "There were 120 guests at noon."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [texts[r.doc_id][s.start : s.stop] for s in r.spans if s.kind == "context"] for r in personal_data.find_personal_data(docs).collect()}
    assert spans[30] == ["ext.4417"] and not any(s for i, s in spans.items() if i != 30)


def random_words(rng, count):
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 7))) for _ in range(count))


def test_well_supported_phrases_find_many_unseen_identifiers(spark):
    """Made-up members: 30 e-mail addresses and 40 unseen numbers after the same words, however these are spaced."""
    gaps = [" ", "  ", "\n\n", "\r\n", "\t "]
    rows = [(i, f"Please write{gaps[i % 5]}to{gaps[i % 3]}member{i}@club.example today.") for i in range(30)]
    rows += [(100 + i, f"Please write{gaps[i % 5]}to{gaps[i % 4]}M-{i}77 today.") for i in range(40)]
    rows += [(200 + i, f"The room number {i}00 is free, says page {i}.") for i in range(40)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    context = {r.doc_id: [s.value for s in r.spans if s.kind == "context"] for r in found}
    assert all(context[100 + i] == [f"M-{i}77"] for i in range(40))
    assert not any(context[200 + i] for i in range(40))


def test_texts_full_of_numbers_take_linear_time(spark):
    text = "see page 12 or 3.4 and " * 20_000 + "ann@mail.example 10.0.0.7"
    (row,) = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(s.kind, text[s.start : s.stop]) for s in row.spans if s.kind != "context"] == [("email", "ann@mail.example"), ("ip", "10.0.0.7")]
