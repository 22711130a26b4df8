"""Which companies publish research with code: owners of the papers' repositories matched to the directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.links import github_url_expr
from ingestkit.operators import resolve as R
from ingestkit.plans import companies as C
from ingestkit.plans import papers as Q
from ingestkit.session import stored
from ingestkit.sources import payloads as P
from ingestkit.sources.tables import Inputs


def spelling_key(text: Column) -> Column:
    """The letters and numbers of a name in lower case, so that ``Acme-AI`` and ``acme ai`` are one."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]", "")


def listed_repos(payloads: DataFrame) -> DataFrame:
    """Distinct ``key, owner, repo, paper_id`` of papers listed with code; ``key`` is the owner's spelling key."""
    papers = Q.with_code(P.scan_daily_papers(payloads)).select(
        "paper_id", github_url_expr(F.col("github_repo")).alias("url")).distinct()
    keyed = papers.select("paper_id", "url").join(Q.repo_keys(papers.select("url").distinct()), "url")
    return keyed.filter(F.col("owner").isNotNull() & F.col("repo").isNotNull()).select(
        spelling_key(F.col("owner")).alias("key"), "owner", "repo", "paper_id").filter(F.col("key") != "").distinct()


def company_keys(inp: Inputs) -> DataFrame:
    """Canonical names of active directory companies with their spelling keys."""
    names = R.resolve_names(C.active(P.scan_companies(inp.payloads)), inp.seeds, "name")
    keyed = names.select(F.col("canonical_name").alias("company")).distinct().withColumn(
        "key", spelling_key(F.col("company")))
    return keyed.filter(F.col("key") != "")


def company_research(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company that owns a listed repository: its papers, its repositories and their stars.

    A repository's stars count once, however many papers name it, and 0 if no page of it has a count. Companies
    that differ only in case or punctuation each get the figures of all owners spelled like them.
    """
    inp = Inputs(spark, base_dir)
    companies = stored(company_keys(inp), "company-keys")
    listed = stored(listed_repos(inp.payloads).join(companies.select("key").distinct(), "key", "left_semi"),
                    "company-repos")
    papers = listed.groupBy("key").agg(F.count_distinct("paper_id").alias("papers"))
    repos = listed.select("key", "owner", "repo").distinct().join(
        Q.star_counts(inp.repo_pages), ["owner", "repo"], "left").groupBy("key").agg(
        F.count(F.lit(1)).alias("repos"), F.sum(F.coalesce("stars", F.lit(0))).alias("stars"))
    return companies.join(papers, "key").join(repos, "key").select("company", "papers", "repos", "stars")
