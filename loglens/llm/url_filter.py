"""URL filter: rules for hosts and paths first, then logistic regression on hashed character n-grams.

Everything runs as DataFrame operations: the n-grams of host and path are hashed into a fixed number of
features, and Spark's logistic regression learns from a small table of labelled URLs.
"""

from __future__ import annotations

import os
import string
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]

# Hosts of the labelled examples, all invented: kinds of sites that corpora leave out, and ordinary ones.
BLOCKED_HOSTS = """
cheap-pills pills-online cheap-meds viagra-pills spam-farm link-farm spam-links seo-spam casino-bonus
online-casino poker-casino casino-win sport-bets best-bets bets-online free-spins win-money free-porn
porn-videos adult-cams xxx-videos sexy-dates payday-loans cheap-loans quick-loans replica-watches
cheap-replica crack-download keygen-crack free-warez torrent-warez lottery-winner banner-ads ads-server
click-tracker track-ads
"""
ALLOWED_HOSTS = """
daily-news city-library gardening museum university weather cooking science history school travel railway
theatre cycling hospital poetry software council astronomy music archive farming chess theology bakery
geology hiking parliament zoo knitting otters botany lighthouse sailing pottery orchestra grammar painters
rivers bridges weaving harbour free-school online-course farm-museum link-road mountains letters carpenter
children anthology weathering thesaurus tradition mentions history-notes the-times northern other-ways
"""
# Both classes get the same subdomains and paths in turn, so that these say nothing.
FORMS = "http://{}.test/en/12 https://www.{}.test/de/7.html http://blog.{}.test/fr/85?page=2 https://m.{}.test/es/409/ http://{}.test/".split()


def url_examples(spark: SparkSession) -> DataFrame:
    """The built-in labelled table: ``url, blocked``."""
    hosts = [(host, 1.0) for host in BLOCKED_HOSTS.split()] + [(host, 0.0) for host in ALLOWED_HOSTS.split()]
    rows = [(form.format(host), blocked) for host, blocked in hosts for form in FORMS]
    return spark.createDataFrame(rows, "url string, blocked double")


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both are empty for a null URL or one without ``://``."""
    host = F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({"host": F.coalesce(lower, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def _ngrams(sizes: tuple[int, ...]) -> Column:
    """Character n-grams of host and path, with marks where the host begins and ends."""
    text = F.concat(F.lit("<"), "host", F.lit(">"), "path")
    return F.concat(*(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in sizes))


class UrlClassifier:
    """Logistic regression that tells blocked from allowed URLs by the n-grams of host and path."""

    def __init__(self, labelled: DataFrame, sizes: tuple[int, ...] = (3, 4, 5), features: int = 1 << 16):
        self.sizes = sizes
        hashing = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=features, binary=True)
        regression = LogisticRegression(labelCol="blocked", regParam=0.01, maxIter=40)
        known = with_host_and_path(labelled.where("url IS NOT NULL AND blocked IS NOT NULL")).withColumn("ngrams", _ngrams(sizes))
        self.model = PipelineModel([hashing, regression.fit(hashing.transform(known))])

    def judge(self, split_urls: DataFrame) -> DataFrame:
        """Adds ``learned``: ``block`` or ``allow``. An empty host and path give what most examples have."""
        scored = self.model.transform(split_urls.withColumn("ngrams", _ngrams(self.sizes)))
        learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
        return scored.select(*split_urls.columns, learned.alias("learned"))


def longest_rule(rules: list[Rule]) -> Column:
    """The longest fitting rule as ``rule`` (host and path) and ``verdict``; null if none fits.

    ``rules`` is a policy of a few hundred entries at most, as it becomes part of the plan. Of equally long
    rules the one with the longer host wins.
    """
    chosen = F.lit(None).cast("struct<rule:string, verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def filter_urls(urls: DataFrame, rules: list[Rule], classifier: UrlClassifier) -> DataFrame:
    """Adds ``host, path, rule`` and ``verdict`` to every row with a ``url``; columns of these names are replaced."""
    own = urls.drop("host", "path", "rule", "verdict")
    row = own.select("url", F.struct("*").alias("row"))
    judged = classifier.judge(with_host_and_path(row)).withColumn("ruled", longest_rule(rules))
    return judged.select(
        *(F.col("row")[c].alias(c) for c in own.columns), "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", "learned").alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for the URL of every page."""
    pages = spark.read.parquet(os.path.join(tables_dir, "pages.parquet")).select("page_id", "url")
    return filter_urls(pages, RULES, UrlClassifier(url_examples(spark))).drop("url")
