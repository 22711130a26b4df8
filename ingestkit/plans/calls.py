"""Remote calls under review: which are still without an answer, and whether the paid ones tell more than the rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.links import github_url_expr, repo_name_expr, repo_owner_expr
from ingestkit.functions.replies import reply_valid_expr
from ingestkit.functions.text import (
    classify_pricing_expr, classify_role_expr, coerce_pricing_expr, first_filled, flag_remote_expr, strip_ws,
)
from ingestkit.operators.replies import recovered, validated
from ingestkit.plans.companies import active
from ingestkit.plans.jobs import job_postings
from ingestkit.plans.news import complete, feed_items
from ingestkit.plans.papers import with_code
from ingestkit.sources import payloads as P
from ingestkit.sources.tables import Inputs


def _repo_key(url: Column) -> Column:
    return F.concat(repo_owner_expr(url), F.lit("/"), repo_name_expr(url))


def call_subjects(inp: Inputs) -> DataFrame:
    """``task, subject`` of every article, repository, company and posting that a remote call is made for."""
    subjects = [
        ("article", complete(feed_items(inp.payloads, inp.sources)), strip_ws(F.col("link"))),
        ("repo", with_code(P.scan_daily_papers(inp.payloads)), _repo_key(github_url_expr(F.col("github_repo")))),
        ("product", active(P.scan_companies(inp.payloads)), F.col("slug")),
        ("job", job_postings(inp.payloads, inp.sources), strip_ws(F.col("url"))),
    ]
    rows = None
    for task, table, subject in subjects:
        part = table.select(F.lit(task).alias("task"), subject.alias("subject"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.filter(F.col("subject") != "").distinct()


def call_answers(inp: Inputs) -> DataFrame:
    """``task, subject, attempts, answered`` over all stored fetches and replies."""
    page = (F.col("status") == P.OK) & (F.col("html") != "")
    valid = reply_valid_expr(F.col("task"), F.col("json"))
    rows = (
        inp.articles.select(F.lit("article").alias("task"), F.col("url").alias("subject"), page.alias("good"))
        .unionByName(inp.repo_pages.select(
            F.lit("repo").alias("task"), _repo_key(F.col("url")).alias("subject"), page.alias("good")))
        .unionByName(recovered(inp.replies).select("task", F.col("subject_key").alias("subject"), valid.alias("good")))
    )
    return rows.groupBy("task", "subject").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.coalesce("good", F.lit(False))).alias("answered"))


def pending_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subjects of remote calls without any usable answer so far, and how often each was tried."""
    inp = Inputs(spark, base_dir)
    return call_subjects(inp).join(call_answers(inp), ["task", "subject"], "left").filter(
        ~F.coalesce("answered", F.lit(False))).select("task", "subject", F.coalesce("attempts", F.lit(0)).alias("attempts"))


def _labels(**labels: Column) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(field).alias("field"), label.cast("string").alias("label"))
                               for field, label in labels.items()]))


def rule_labels(inp: Inputs) -> DataFrame:
    """``subject, field, rule_label, records``: the keyword rules' labels, counted per slug or posting URL."""
    description = first_filled(F.col("long_description"), F.col("one_liner"))
    companies = P.scan_companies(inp.payloads).select(F.col("slug").alias("subject"), _labels(
        pricing_model=classify_pricing_expr(description, F.col("tags"))).alias("said"))
    postings = job_postings(inp.payloads, inp.sources).select(strip_ws(F.col("url")).alias("subject"), _labels(
        role_family=classify_role_expr(F.col("title")),
        is_remote=flag_remote_expr(F.col("title"), F.col("location"), F.col("description"))).alias("said"))
    return companies.unionByName(postings).groupBy(
        "subject", F.col("said.field").alias("field"), F.col("said.label").alias("rule_label")).agg(
        F.count(F.lit(1)).alias("records"))


def model_labels(inp: Inputs) -> DataFrame:
    """``subject, field, provider_rank, model_label, replies``: the labels of valid replies, counted."""
    valid = validated(inp.replies).filter("valid")
    products = valid.filter("task = 'product'").select("subject_key", "provider_rank", _labels(
        pricing_model=coerce_pricing_expr(F.col("fields.pricing_model"))).alias("said"))
    jobs = valid.filter("task = 'job'").select("subject_key", "provider_rank", _labels(
        role_family=F.col("fields.role_family"), is_remote=F.col("is_remote")).alias("said"))
    return products.unionByName(jobs).groupBy(
        F.col("subject_key").alias("subject"), F.col("said.field").alias("field"), "provider_rank",
        F.col("said.label").alias("model_label")).agg(F.count(F.lit(1)).alias("replies"))


def label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each provider's label meets each label of the free rules, over all records it was asked about.

    Both sides are counted per subject before they meet, so a subject with many records and replies costs a few
    rows, not all their pairs.
    """
    inp = Inputs(spark, base_dir)
    return rule_labels(inp).join(model_labels(inp), ["subject", "field"]).groupBy(
        "field", "provider_rank", "rule_label", "model_label").agg(
        F.sum(F.col("records") * F.col("replies")).alias("records"))
