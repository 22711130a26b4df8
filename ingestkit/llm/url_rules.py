"""URL filtering by rules that are filed under their rarest literal token.

A rule is a regular expression over host and path plus the literal tokens that any match contains. The rule
goes into a bucket of the token that fewest URLs of the table have. A URL's tokens fetch the rules to try, so
the number of expressions run per URL hardly depends on the number of rules. All of it is column expressions
over one row, so URLs are judged where they are read.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.tables import read_corpus_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN_BREAK = "[^a-z0-9]+"
BUCKETS_PER_RULE = 2


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is matched against host and path; ``tokens`` are whole runs of a-z and 0-9 in any match."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0  # the highest rank wins, then the longest name


def site_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host, its subdomains and the beginning of their paths, such as ``example.org/en/``."""
    host, slash, path = site.partition("/")
    whole = re.split(TOKEN_BREAK, (host + slash + path).lower())  # the last run may go on in the URL
    return UrlRule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}",
                   tuple(token for token in whole[:-1] if token), rank=1)


#: Site rules of the crawl.
SITES = [
    site_rule("allow", "org/"), site_rule("block", "example.org/es/"), site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"), site_rule("block", "com/de/"),
]
#: Host names that stand for advertising, tracking, spam, gambling or adult pages wherever they are.
PATTERNS = [UrlRule(word, "block", rf"^[^/]*(?<![a-z0-9]){word}(?![a-z0-9])", (word,))
            for word in ("ads", "adserver", "casino", "doubleclick", "porn", "spam", "tracker", "xxx")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty for a null or a text without ``://``."""
    place = F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^?#]*)", 1), F.lit(""))
    host = F.regexp_extract(place, r"^([^/]*)", 1)
    return F.translate(host, CAPITALS, SMALL), F.regexp_extract(place, r"(?s)^[^/]*(/.*)$", 1)


def url_tokens(place: Column) -> Column:
    return F.array_distinct(F.split(F.translate(place, CAPITALS, SMALL), TOKEN_BREAK))


def rule_index(urls: DataFrame, rules: list[UrlRule]) -> Column:
    """The rules as a constant array of hash buckets, each rule under its token that fewest ``urls`` have."""
    tokens = sorted({token for rule in rules for token in rule.tokens})
    counted = (urls.select(F.explode(url_tokens(F.concat("host", "path"))).alias("token"))
               .filter(F.col("token").isin(tokens)).groupBy("token").count())
    counts = dict(map(tuple, counted.collect()))  # one row per token of the rules
    size = BUCKETS_PER_RULE * len(rules)
    placed = urls.sparkSession.createDataFrame([(token,) for token in tokens], "token string").select(
        "token", _bucket(F.col("token"), size))
    bucket = dict(map(tuple, placed.collect()))
    index: list[list[dict]] = [[] for _ in range(size)]
    for rule in rules:
        token = min(rule.tokens, key=lambda t: (counts.get(t, 0), t))
        index[bucket[token]].append({"token": token, "rank": rule.rank, "size": len(rule.name), "name": rule.name,
                                     "verdict": rule.verdict, "pattern": rule.pattern})
    return F.from_json(F.lit(json.dumps(index)), "array<array<struct<token:string,rank:int,size:int,name:string,"
                                                 "verdict:string,pattern:string>>>")


def _bucket(token: Column, size: int) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(size)).cast("int")


def judge_urls(pages: DataFrame, rules: list[UrlRule], otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, matched, verdict`` for every row of ``pages`` (``page_id``, ``url``).

    ``matched`` is the rule that decides (null if none fits): of the highest rank, then the longest, then the
    last by name. URLs that no rule fits, null and broken ones included, get ``otherwise``. Repeated rows are
    judged each; other columns are unused.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    index, size = rule_index(urls, rules), BUCKETS_PER_RULE * len(rules)
    place = F.concat("host", "path")
    fetched = F.flatten(F.transform(url_tokens(place), lambda token: F.filter(
        F.get(index, _bucket(token, size)), lambda rule: rule["token"] == token)))
    fitting = F.filter(fetched, lambda rule: F.regexp_like(place, rule["pattern"]))
    best = F.array_max(F.transform(fitting, lambda rule: F.struct(
        rule["rank"].alias("rank"), rule["size"].alias("size"), rule["name"].alias("name"),
        rule["verdict"].alias("verdict"))))
    return urls.withColumn("matched", best).select(
        "page_id", "host", "path", "matched", F.coalesce("matched.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to keep each crawled page, by the site rules first and the host patterns where none fits."""
    judged = judge_urls(read_corpus_table(spark, base_dir, "pages"), SITES + PATTERNS)
    by_site = F.col("matched.rank") == 1
    return judged.select("page_id", "host", "path", F.when(by_site, F.col("matched.name")).alias("rule"), "verdict",
                         F.when(~by_site, F.col("matched.name")).alias("pattern"))
