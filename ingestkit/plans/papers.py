"""Research papers: recent distinct listings with code, author names, links and star counts.

The look-back filter runs on the payload's ``listing_date`` before any body is parsed, so with payloads
partitioned by listing day only the days in the window are read.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.functions.links import (
    compact_count_expr, github_url_expr, paper_url_expr, repo_name_expr, repo_owner_expr, star_text_expr,
)
from ingestkit.functions.text import first_filled
from ingestkit.operators.common import keep_first
from ingestkit.session import as_day
from ingestkit.plans.publish import publish
from ingestkit.sources import payloads as P
from ingestkit.sources.tables import Inputs

DEFAULT_AS_OF_DATE = "2026-06-30"
LOOKBACK_DAYS = 180
DEFAULT_N = 1000
DEFAULT_K = 100


# ---- operators over DataFrames -------------------------------------------------------------------

def in_window(payloads: DataFrame, as_of_date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Listing payloads of the run day and the ``days - 1`` days before it."""
    end = as_day(as_of_date)
    start = end - timedelta(days=days - 1)
    return payloads.filter(F.col("listing_date").between(F.lit(start), F.lit(end)))


def with_code(listings: DataFrame) -> DataFrame:
    return listings.filter(F.col("paper_id").isNotNull() & (F.col("paper_id") != "")
                           & F.col("github_repo").isNotNull() & (F.col("github_repo") != ""))


def first_listings(payloads: DataFrame, as_of_date) -> DataFrame:
    """One listing per paper id: the newest listing day, then the smallest payload_id and pos."""
    rows = with_code(P.scan_daily_papers(in_window(payloads, as_of_date))).withColumn(
        "days_back", F.datediff(F.lit(as_day(as_of_date)), F.col("listing_date")))
    carry = ["listing_date", "title", "github_repo", "paper_published_at", "listing_published_at", "authors"]
    return keep_first(rows, "paper_id", ["days_back", "payload_id", "pos"], carry, key_name="paper_id")


def newest(firsts: DataFrame, n: int) -> DataFrame:
    """The first ``n`` papers by listing day descending, then payload_id and pos; a top-n report."""
    order = [F.col("listing_date").desc(), F.col("payload_id"), F.col("pos")]
    top = firsts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def author_names(authors):
    return F.filter(authors, lambda a: a.isNotNull() & (a != ""))


def repo_keys(urls: DataFrame, url_col: str = "url") -> DataFrame:
    return urls.select(F.col(url_col), repo_owner_expr(F.col(url_col)).alias("owner"),
                       repo_name_expr(F.col(url_col)).alias("repo"))


def star_counts(repo_pages: DataFrame) -> DataFrame:
    """One star count per (owner, repo): the status-200 fetch with the largest fetch_id, else 0."""
    pages = repo_pages.select("fetch_id", "url", "status", "html").select(
        "fetch_id", "status", repo_owner_expr(F.col("url")).alias("owner"), repo_name_expr(F.col("url")).alias("repo"),
        F.when(F.col("status") == P.OK, compact_count_expr(star_text_expr(F.col("html")))).alias("stars"))
    keyed = pages.filter(F.col("owner").isNotNull() & F.col("repo").isNotNull())
    best = keyed.groupBy("owner", "repo").agg(
        F.max(F.when(F.col("status") == P.OK, F.struct("fetch_id", "stars"))).alias("b"))
    return best.select("owner", "repo", F.coalesce(F.col("b.stars"), F.lit(0)).cast("bigint").alias("stars"))


def with_stars(papers: DataFrame, repo_pages: DataFrame) -> DataFrame:
    keyed = papers.withColumn("_owner", repo_owner_expr(F.col("github_url"))).withColumn(
        "_repo", repo_name_expr(F.col("github_url")))
    stars = star_counts(repo_pages).withColumnRenamed("owner", "_owner").withColumnRenamed("repo", "_repo")
    joined = keyed.join(stars, ["_owner", "_repo"], "left")
    return joined.withColumn("github_stars", F.coalesce(F.col("stars"), F.lit(0)).cast("bigint")).drop(
        "_owner", "_repo", "stars")


def papers_table(inp: Inputs, as_of_date, n: int) -> DataFrame:
    top = newest(first_listings(inp.payloads, as_of_date), n)
    shaped = top.select(
        "rank", "paper_id", F.lit("1.0").alias("schema_version"), F.lit("RESEARCH_PAPER").alias("record_type"),
        "title", author_names(F.col("authors")).alias("authors"), paper_url_expr(F.col("paper_id")).alias("paper_url"),
        github_url_expr(F.col("github_repo")).alias("github_url"),
        first_filled(F.col("paper_published_at"), F.col("listing_published_at")).alias("published_date"))
    return with_stars(shaped, inp.repo_pages)


PAPER_COLUMNS = ["paper_id", "schema_version", "record_type", "title", "authors", "paper_url", "github_url",
                 "github_stars", "published_date"]


# ---- queries over an input folder --------------------------------------------------------------

def scan_daily_papers(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return P.scan_daily_papers(inp.payloads).select(
        "payload_id", "pos", "listing_date", "paper_id", "title", "github_repo", "paper_published_at",
        "listing_published_at", "authors")


def filter_papers_with_code(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return with_code(P.scan_daily_papers(inp.payloads)).select("payload_id", "pos", "paper_id")


def filter_lookback(spark: SparkSession, base_dir: str, as_of_date=DEFAULT_AS_OF_DATE) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return P.scan_daily_papers(in_window(inp.payloads, as_of_date)).select("payload_id", "pos", "listing_date")


def dedup_papers(spark: SparkSession, base_dir: str, as_of_date=DEFAULT_AS_OF_DATE) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return first_listings(inp.payloads, as_of_date).select("paper_id", "payload_id", "pos", "listing_date")


def newest_papers(spark: SparkSession, base_dir: str, as_of_date=DEFAULT_AS_OF_DATE, n: int = DEFAULT_N) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return newest(first_listings(inp.payloads, as_of_date), n).select("rank", "paper_id", "listing_date")


def extract_author_names(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    rows = P.scan_daily_papers(inp.payloads).withColumn("names", author_names(F.col("authors")))
    return rows.select("payload_id", "pos", F.col("names").alias("authors"),
                       F.array_join(F.col("names"), ", ").alias("authors_text"))


def build_paper_links(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return P.scan_daily_papers(inp.payloads).select(
        "payload_id", "pos", paper_url_expr(F.col("paper_id")).alias("paper_url"),
        github_url_expr(F.col("github_repo")).alias("github_url"))


def extract_repo_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return repo_keys(inp.repo_pages.select("url").distinct())


def parse_compact_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    pages = inp.repo_pages.filter(F.col("status") == P.OK).select(
        "fetch_id", star_text_expr(F.col("html")).alias("raw"))
    return pages.select("fetch_id", "raw", compact_count_expr(F.col("raw")).alias("stars"))


def extract_star_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return star_counts(Inputs(spark, base_dir).repo_pages)


def attach_stars(spark: SparkSession, base_dir: str, as_of_date=DEFAULT_AS_OF_DATE, n: int = DEFAULT_N) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return papers_table(inp, as_of_date, n).select("paper_id", "github_url", "github_stars")


def build_papers(spark: SparkSession, base_dir: str, as_of_date=DEFAULT_AS_OF_DATE, n: int = DEFAULT_N,
                 out_dir: str | None = None) -> DataFrame:
    """The newest papers with code and their repository stars; with ``out_dir`` the table is written there."""
    return publish(papers_table(Inputs(spark, base_dir), as_of_date, n), PAPER_COLUMNS, out_dir, "papers")


def top_starred_papers(spark: SparkSession, base_dir: str, as_of_date=DEFAULT_AS_OF_DATE, n: int = DEFAULT_N,
                       k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` papers with the most repository stars (a top-k report)."""
    papers = build_papers(spark, base_dir, as_of_date, n)
    order = [F.col("github_stars").desc(), F.col("paper_id")]
    top = papers.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "paper_id",
                      "github_stars")
