"""Personal data: fixed patterns, and identifiers found by the words they follow.

Entities of the fixed patterns are the seeds. The two words before a seed are a lexical pattern; other tokens
with digits or an ``@`` that follow the same words are instances too. Pattern and instance scores reinforce
each other over the graph of both: a pattern is as good as the number and share of its trusted instances, an
instance as good as its patterns together. What confident patterns point at is reported as well. Everything runs as
DataFrame operations.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.config import saved

# Each kind: what a text must contain for a search to be worthwhile, and the pattern. Possessive quantifiers and
# the condition at the start (\G: where the last match ended) only save time and stack on long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PATTERNS = {"email": ("@", EMAIL), "ip": (".", IP), "card": (None, CARD), "phone": ("+", PHONE)}
KINDS = [*PATTERNS, "context"]
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Two words, then a token that holds a digit or an @ sign.
MENTION = r"(?<!\S)\S++\s++\S++\s++(?=[^\s0-9@]*+[0-9@])\S++"
# Matches whose places are worked out together, so that the work grows with their number and not its square.
STRETCH = 256
SPANS = "array<struct<kind:string, start:int, stop:int, value:string>>"


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Non-overlapping matches from the left as spans in code points.

    The text between matches and the matches themselves, taken in turn, give each match's place.
    """
    turns = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"))

    def length(turn: Column) -> Column:
        return F.length(turn["gap"]) + F.coalesce(F.length(turn["value"]), F.lit(0))

    def step(seen: Column, turn: Column) -> Column:
        start, stop = seen["at"] + F.length(turn["gap"]), seen["at"] + length(turn)
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), turn["value"].alias("value"))
        return F.struct(stop.alias("at"), F.when(turn["value"].isNull(), seen["spans"]).otherwise(F.array_append(seen["spans"], span)).alias("spans"))

    def spans_of(stretch: Column) -> Column:
        begin = F.struct(stretch["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
        return F.aggregate(stretch["turns"], begin, step, lambda seen: seen["spans"])

    def placed(seen: Column, stretch: Column) -> Column:
        """Adds a stretch with the place where it begins."""
        after = seen["at"] + F.aggregate(stretch, F.lit(0), lambda total, turn: total + length(turn))
        return F.struct(after.alias("at"), F.array_append(seen["stretches"], F.struct(seen["at"].alias("at"), stretch.alias("turns"))).alias("stretches"))

    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.size(turns), F.lit(1)), F.lit(STRETCH)), lambda i: F.slice(turns, i, STRETCH))
    none = F.array().cast("array<struct<at:int, turns:array<struct<gap:string, value:string>>>>")
    stretches = F.aggregate(cut, F.struct(F.lit(0).alias("at"), none.alias("stretches")), placed, lambda seen: seen["stretches"])
    return F.flatten(F.transform(stretches, spans_of))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether a number's check digit is right: every second digit from the right counts double, less 9 if above 9."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": F.when(count.between(16, 19), _passes_luhn(_digits(value))).otherwise(False),
        "phone": count.between(8, 15),
    }[kind]


def fixed_spans(text: Column) -> Column:
    """Spans of the fixed kinds that pass their checks, by kind, then start; none for a null text."""
    none = F.array().cast(SPANS)
    found = []
    for kind, (sign, pattern) in PATTERNS.items():
        worthwhile = text.rlike("[0-9]") if sign is None else F.contains(text, F.lit(sign))
        spans = F.filter(_matches(text, pattern, kind), lambda span: _valid(kind, span["value"]))
        found.append(F.when(worthwhile, spans).otherwise(none))
    return F.concat(*found)


def mentions(text: Column) -> Column:
    """Tokens with a digit or ``@`` after two words: the words as ``value``, the token's place without end marks."""
    return F.when(text.rlike("[0-9@]"), _matches(text, MENTION, "context")).otherwise(F.array().cast(SPANS))


def score_graph(edges: DataFrame, rounds: int = 3, least_seeds: int = 3) -> DataFrame:
    """``pattern, instance`` pairs of an unseen instance with its ``score`` from 0 to 1.

    ``edges`` has one row per distinct ``pattern, instance, is_seed``. Seeds always score 1. Patterns with fewer
    than ``least_seeds`` distinct seeds say nothing. Trust in a pattern grows with the share of trusted instances
    times the logarithm of their number, so a well-supported pattern survives many unseen instances.
    """
    support = edges.groupBy("pattern").agg(F.count_if("is_seed").alias("seeds")).where(F.col("seeds") >= least_seeds)
    graph = saved(edges.join(support.select("pattern"), "pattern"))
    scored = graph.withColumn("score", F.col("is_seed").cast("double"))
    for _ in range(rounds):
        weight = F.avg("score") * F.log2(F.sum("score"))
        patterns = scored.groupBy("pattern").agg((1 - F.exp(-1.5 * F.greatest(weight, F.lit(0.0)))).alias("trust"))
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("trust"), F.lit(1e-9)))))
        instances = graph.join(patterns, "pattern").groupBy("instance").agg((1 - doubt).alias("belief"))
        scored = saved(graph.join(instances, "instance").select("pattern", "instance", "is_seed", F.when(F.col("is_seed"), 1.0).otherwise(F.col("belief")).alias("score")))
    return scored.where(~F.col("is_seed")).select("pattern", "instance", "score")


def find_personal_data(docs: DataFrame, least_score: float = 0.9) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: fixed kinds first, then ``context`` for what lexical patterns found.

    Whole texts are read once. Null and empty texts have no spans; repeated rows keep a result each.
    """
    read = docs.select("doc_id", fixed_spans(F.col("text")).alias("fixed"), mentions(F.col("text")).alias("mentions"))
    read = saved(read.withColumn("row", F.monotonically_increasing_id()))
    said = read.where(F.size("mentions") > 0).select("row", "fixed", F.explode("mentions").alias("m"))
    words = F.regexp_extract("m.value", r"^(\S+\s+\S+\s+)", 1)
    token = F.regexp_extract("m.value", r"^\S+\s+\S+\s+(\S*?)[.,;:!?)\]]*$", 1)
    start = F.col("m.start") + F.length(words)
    placed = said.select("row", "fixed", F.lower(F.regexp_replace(words, r"\s+", " ")).alias("pattern"), token.alias("instance"), start.alias("start"), (start + F.length(token)).alias("stop"))
    seed = F.get(F.filter("fixed", lambda s: (s["start"] < F.col("stop")) & (s["stop"] > F.col("start"))), F.lit(0))["value"]
    placed = placed.where("instance != ''").withColumn("seed", seed).drop("fixed")
    placed = placed.withColumns({"is_seed": F.col("seed").isNotNull(), "instance": F.coalesce("seed", "instance")})
    believed = score_graph(placed.select("pattern", "instance", "is_seed").distinct()).where(F.col("score") >= least_score)
    span = F.struct(F.lit("context").alias("kind"), "start", "stop", F.col("instance").alias("value"))
    added = placed.where(~F.col("is_seed")).join(believed, ["pattern", "instance"]).groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("added"))
    return read.join(added, "row", "left").select("doc_id", F.concat("fixed", F.coalesce("added", F.array().cast(SPANS))).alias("spans"))


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per fixed kind, a digest of the fixed spans, and all spans."""
    found = find_personal_data(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
    fixed = F.filter("spans", lambda s: s["kind"] != "context")
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_listing(fixed).cast("binary"), 256).alias("base_sha256"),
        _listing(F.col("spans")).alias("spans"),
    )
