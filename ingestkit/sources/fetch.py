"""Fetching pages over HTTP with a per-host connection cap.

URLs are made distinct, then spread over tasks by ``(host, slot)``: each host gets ``per_host`` slots
and each task opens one connection per slot it holds, so no host ever sees more than ``per_host``
concurrent connections, yet a host holding a third of all URLs is still spread over ``per_host`` tasks
instead of one. Pages already landed in an archive table are reused and only the rest are fetched.
Fetching is at-least-once (a retried task fetches again), so store the result before using it twice.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.links import github_url_expr
from ingestkit.functions.text import strip_ws
from ingestkit.session import ship_package, stored
from ingestkit.sources import payloads as P
from ingestkit.sources.tables import Inputs

PER_HOST = 10
TIMEOUT_S = 12.0
CONNECTIONS = 64  # of one task at the same time
# Many sites refuse requests that do not say what they accept and who asks.
HEADERS = {"User-Agent": "Mozilla/5.0 (compatible; ingestkit)", "Accept": "text/html,application/xhtml+xml,*/*;q=0.8"}
FETCH_SCHEMA = "url string, host string, status int, body string, error string"

Transport = Callable[[str], tuple[int, str | None]]


def http_transport(url: str, timeout: float = TIMEOUT_S) -> tuple[int, str | None]:
    """GET a URL; non-200 answers keep their status, network failures are status 0."""
    try:
        with urllib.request.urlopen(urllib.request.Request(url, headers=HEADERS), timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, None
    except Exception:
        return 0, None


def fetch_batch(pdf: pd.DataFrame, transport: Transport, connections: int | None = None) -> pd.DataFrame:
    """Fetch a batch of URLs; each ``(host, slot)`` group is one connection, used for its URLs in turn.

    A host therefore never has more requests in flight in this task than it has slots here, and since
    every slot lives in exactly one task, never more than its slot count overall. ``connections`` caps
    the number of groups fetched at the same time (default: all of them).
    """
    def one(url):
        try:
            status, body = transport(url)
            return status, (body if status == 200 else None), None
        except Exception as err:
            return 0, None, f"{type(err).__name__}: {err}"

    results: list = [None] * len(pdf)
    groups = pdf.reset_index(drop=True).groupby(["host", "slot"], sort=False).indices

    def run_group(positions):
        for i in positions:
            results[i] = one(pdf["url"].iloc[i])

    workers = max(1, min(connections or len(groups), len(groups)))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        list(pool.map(run_group, groups.values()))
    return pd.DataFrame({
        "url": pdf["url"].to_numpy(), "host": pdf["host"].to_numpy(),
        "status": [r[0] for r in results], "body": [r[1] for r in results], "error": [r[2] for r in results],
    })


def fetch(urls: DataFrame, transport: Transport = http_transport, per_host: int = PER_HOST) -> DataFrame:
    """Fetch every distinct URL; one connection per (host, slot) task keeps the per-host cap."""
    ship_package(urls.sparkSession)
    distinct = urls.select(strip_ws(F.col("url")).alias("url")).filter(F.col("url") != "").distinct()
    slotted = distinct.select(
        "url", F.coalesce(F.lower(F.expr("try_parse_url(url, 'HOST')")), F.lit("")).alias("host"),
        F.pmod(F.xxhash64("url"), F.lit(per_host)).alias("slot"))
    tasks = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # With a fixed number of tasks Spark does not merge them, small as the rows are.
    spread = slotted.repartition(tasks, "host", "slot").sortWithinPartitions("host", "slot")

    def run(batches):
        for pdf in batches:
            if len(pdf):
                yield fetch_batch(pdf, transport, CONNECTIONS)

    return spread.mapInPandas(run, FETCH_SCHEMA)


def wanted_urls(inp: Inputs) -> DataFrame:
    """Article links from news feeds and repository links from paper listings."""
    from ingestkit.plans.news import feed_items
    links = feed_items(inp.payloads, inp.sources).select(F.col("link").alias("url"))
    repos = P.scan_daily_papers(inp.payloads).select(github_url_expr(F.col("github_repo")).alias("url"))
    return links.unionByName(repos).select(strip_ws(F.col("url")).alias("url")).filter(
        F.col("url").isNotNull() & (F.col("url") != "")).distinct()


def fetch_with_archive(inp: Inputs, transport: Transport = http_transport, per_host: int = PER_HOST) -> DataFrame:
    """Every wanted URL with its latest landed fetch, or else a new one.

    The latest fetch is chosen by its id alone, so that page bodies take part in no aggregate.
    """
    urls = wanted_urls(inp)
    archives = [rows.select(F.lit(name).alias("archive"), "fetch_id", "url", "status", F.col("html").alias("body"))
                for name, rows in (("articles", inp.articles), ("repositories", inp.repo_pages))]
    pages = archives[0].unionByName(archives[1])
    latest = stored(pages.drop("body").join(urls, "url", "left_semi").groupBy("url").agg(
        F.max(F.struct("fetch_id", "status", "archive")).alias("latest")).select("url", "latest.*"), "latest-fetches")
    cached = pages.select("archive", "fetch_id", "body").join(latest, ["archive", "fetch_id"]).select(
        "url", F.lower(F.expr("try_parse_url(url, 'HOST')")).alias("host"), "status", "body",
        F.lit(None).cast("string").alias("error"), F.lit("archive").alias("origin"))
    missing = urls.join(latest.select("url"), "url", "left_anti")
    fetched = fetch(missing, transport, per_host).withColumn("origin", F.lit("transport"))
    return cached.unionByName(fetched)


def fetch_urls(spark: SparkSession, base_dir: str, transport: Transport = http_transport) -> DataFrame:
    """Pages for every article and repository link of the input folder, archive first."""
    return fetch_with_archive(Inputs(spark, base_dir), transport)
