"""Operational views of the feeds and the ledger: how late sources publish, and how the ledger grows.

Both read the same item streams as the news and jobs tables, so their work grows with the payloads.
Percentiles use ``percentile_approx``, a mergeable sketch: each task summarises its rows before the
shuffle, so a source holding a large share of the items never gathers its values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.dates import with_date
from ingestkit.functions.text import strip_ws
from ingestkit.plans import jobs as J
from ingestkit.plans import news as N
from ingestkit.sources.tables import Inputs

# Sketch accuracy: the relative rank error is about 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def dated_items(inp: Inputs) -> DataFrame:
    """Every feed item and job posting with its parsed date and its payload's fetch time."""
    feeds = with_date(N.feed_items(inp.payloads, inp.sources), "pub_raw", "ts", "feed").select(
        "source_rank", "fetched_at", "ts", F.col("link").alias("url"))
    postings = with_date(J.job_postings(inp.payloads, inp.sources), "date_raw", "ts", "job").select(
        "source_rank", "fetched_at", "ts", "url")
    return feeds.unionByName(postings)


def source_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: dated items, and the median and 95th percentile of fetch time minus item date.

    The lag is in seconds; items dated after their fetch give negative lags and are kept, so a source
    that stamps items in the future shows up here. Undated items are left out. Sources without dated
    items are absent.
    """
    inp = Inputs(spark, base_dir)
    lag = (F.unix_micros(F.col("fetched_at")) - F.unix_micros(F.col("ts"))) / F.lit(1_000_000.0)
    rows = dated_items(inp).filter(F.col("ts").isNotNull()).select("source_rank", lag.alias("lag"))
    stats = rows.groupBy("source_rank").agg(
        F.count(F.lit(1)).alias("dated_items"),
        F.percentile_approx("lag", [0.5, 0.95], PERCENTILE_ACCURACY).alias("p"))
    return stats.join(inp.sources.select("source_rank", "source_name"), "source_rank", "left").select(
        "source_rank", "source_name", "dated_items",
        F.col("p")[0].alias("median_lag_seconds"), F.col("p")[1].alias("p95_lag_seconds"))


def ledger_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per earlier run: URLs it first added to the ledger, and how many of them current payloads repeat.

    A URL belongs to the smallest run_id under which the ledger holds it. ``repeated`` counts those URLs
    that occur again (trimmed) among the current feed item links and job posting URLs, which is the
    work the ledger saves in this run.
    """
    inp = Inputs(spark, base_dir)
    first_runs = inp.seen_urls.filter(F.col("url").isNotNull()).groupBy("url").agg(
        F.min("run_id").alias("run_id"))
    current = dated_items(inp).select(strip_ws(F.col("url")).alias("url")).filter(
        F.col("url").isNotNull() & (F.col("url") != "")).distinct().withColumn("repeated", F.lit(True))
    joined = first_runs.join(current, "url", "left")
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("urls"),
        F.count(F.col("repeated")).alias("repeated"))
