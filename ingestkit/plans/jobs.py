"""Job postings: shred the three source shapes, keep fresh unseen postings, classify and resolve.

Order of steps matters and is kept: the topic filter applies to the aggregator only, freshness and the
ledger filter run before keep-first (a rejected row does not claim its URL), and the first accepted row
per URL in source order wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.dates import with_date
from ingestkit.functions.text import (
    WS_CLASS, classify_role_expr, flag_remote_expr, strip_ws, topic_title_expr,
)
from ingestkit.operators import resolve as R
from ingestkit.operators.common import drop_seen as drop_seen_rows
from ingestkit.operators.common import keep_first, ordinal
from ingestkit.operators.ledger import with_ledger, write_ledger_partition
from ingestkit.operators.replies import first_valid
from ingestkit.plans.publish import publish
from ingestkit.session import ts_literal, utc_date, utc_text
from ingestkit.sources import payloads as P
from ingestkit.sources.tables import Inputs

DEFAULT_AS_OF = "2026-06-30 12:00:00"
FRESH_HOURS = 24
UNKNOWN = "Unknown"
SOURCE_ORDER = ["source_rank", "fetched_at", "payload_id", "pos"]
POSTING_COLUMNS = ["payload_id", "pos", "source_rank", "fetched_at", "url", "date_raw", "title", "company",
                   "location", "description"]


# ---- operators over DataFrames -------------------------------------------------------------------

def split_title(raw_title):
    """(title, company) of 'Role at Company (Place)'; company 'Unknown' when there is no ' at '."""
    pattern = rf"(?s)^(.*?){WS_CLASS}+at{WS_CLASS}+(.*)$"
    found = raw_title.rlike(pattern)
    before = strip_ws(F.regexp_extract(raw_title, pattern, 1))
    after = strip_ws(F.regexp_extract(raw_title, pattern, 2))
    company = strip_ws(F.substring_index(F.regexp_replace(after, r"\)$", ""), " (", 1))
    return (F.when(found, before).otherwise(strip_ws(raw_title)),
            F.when(found, company).otherwise(F.lit(UNKNOWN)))


def rss_job_postings(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    rows = P.scan_rss_jobs(payloads, sources)
    title, company = split_title(F.col("raw_title"))
    return rows.select(*P.PAYLOAD_COLUMNS, "pos", "url", "date_raw", "raw_title", title.alias("title"),
                       company.alias("company"), "location", "description")


def job_postings(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """Union of board, topic-filtered aggregator and RSS postings, conformed, repeats kept.

    All three shapes come from one scan of the payloads (see ``job_items``); the source list supplies
    the board employer and the default location of the other two shapes.
    """
    kind = F.col("kind")
    items = P.job_items(payloads).join(
        sources.select("source_rank", "employer", "default_location"), "source_rank", "left")
    split, split_company = split_title(F.col("title"))
    keep = (kind != "aggregator") | topic_title_expr(F.col("title"))
    return items.filter(keep).select(
        "payload_id", "pos", "source_rank", "fetched_at", "url", "date_raw",
        F.when(kind == "rss_jobs", split).otherwise(F.col("title")).alias("title"),
        F.when(kind == "board", F.col("employer")).when(kind == "aggregator", F.col("company"))
        .otherwise(split_company).alias("company"),
        F.when(kind == "board", F.col("location")).otherwise(F.col("default_location")).alias("location"),
        "description",
    )


def with_job_dates(postings: DataFrame) -> DataFrame:
    return with_date(postings, "date_raw", "ts", "job")


def fresh(rows: DataFrame, as_of, hours: int = FRESH_HOURS) -> DataFrame:
    """Rows at most ``hours`` old at ``as_of`` (inclusive), plus future and undated rows.

    ``as_of`` is one run time, or a column with the run time of each row.
    """
    cutoff = ts_literal(as_of) - F.expr(f"INTERVAL {hours} HOURS")
    return rows.filter(F.col("ts").isNull() | (F.col("ts") >= cutoff))


def stamped(rows: DataFrame, as_of) -> DataFrame:
    published = F.coalesce(F.col("ts"), ts_literal(as_of))
    return rows.withColumn("published_at", published).withColumn(
        "published_text", utc_text(F.col("published_at"))).withColumn("date_imputed", F.col("ts").isNull())


def remote_rule() -> Column:
    return flag_remote_expr(F.col("title"), F.col("location"), F.col("description"))


def job_candidates(inp: Inputs, as_of) -> DataFrame:
    """Postings that pass freshness and the ledger filter, with the trimmed ``url``.

    Descriptions only tell whether a job is remote, so that flag stands for them from here on.
    """
    rows = fresh(with_job_dates(job_postings(inp.payloads, inp.sources)), as_of)
    flagged = rows.withColumn("reads_remote", remote_rule()).drop("description")
    return drop_seen_rows(flagged.withColumnRenamed("url", "raw_url"), "raw_url", inp.seen_urls, inp.seen_in_buckets)


def first_postings(inp: Inputs, as_of, order: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """The first accepted posting per URL in ``order``, carrying the columns the jobs table needs."""
    carry = ["ts", "title", "company", "location", "reads_remote"]
    return keep_first(job_candidates(inp, as_of), "url", order, carry, key_name="url")


def job_replies(replies: DataFrame) -> DataFrame:
    best = first_valid(replies, "job")
    return best.select(
        F.col("subject_key").alias("_subject"), F.col("provider_rank"),
        F.coalesce(F.col("fields.company"), F.lit("")).alias("reply_company"),
        F.col("is_remote").alias("reply_remote"), F.col("fields.role_family").alias("reply_role"))


def enriched(rows: DataFrame, replies: DataFrame, url_col: str = "url", remote: Column | None = None) -> DataFrame:
    """Company, remote flag and role family from the first valid job reply, else the rules.

    ``remote`` is what the rule for remote jobs says, where that is known already.
    """
    joined = rows.join(job_replies(replies), strip_ws(rows[url_col]) == F.col("_subject"), "left")
    has = F.col("_subject").isNotNull()
    return joined.select(
        *rows.columns,
        F.when(has, F.col("reply_company")).otherwise(F.lit(UNKNOWN)).alias("extracted_company"),
        F.when(has, F.col("reply_remote")).otherwise(remote_rule() if remote is None else remote).alias("is_remote"),
        F.when(has, F.col("reply_role")).otherwise(classify_role_expr(F.col("title"))).alias("role_family"),
        F.when(has, F.col("provider_rank")).alias("provider_rank"),
    )


def chosen_company(extracted, own):
    return F.when(extracted != UNKNOWN, extracted).otherwise(F.coalesce(own, F.lit("")))


def jobs_table(inp: Inputs, as_of, news_urls: DataFrame | None = None, firsts: DataFrame | None = None) -> DataFrame:
    """The jobs table with ``_path``/``_score`` of the employer resolution, for the mapping log.

    ``firsts`` may pass in ``first_postings`` already computed for this run.
    """
    firsts = first_postings(inp, as_of) if firsts is None else firsts
    if news_urls is not None:
        firsts = firsts.join(news_urls.select(F.col("url").alias("_news")), F.col("url") == F.col("_news"),
                             "left_anti")
    rows = enriched(firsts, inp.replies, remote=F.col("reads_remote")).withColumn(
        "chosen", chosen_company(F.col("extracted_company"), F.col("company")))
    resolved = R.attach_resolution(rows, "chosen", inp.seeds, "canonical_company")
    return stamped(resolved, as_of).select(
        "url", F.lit("1.0").alias("schema_version"), F.lit("JOB").alias("record_type"), "title",
        F.col("canonical_company").alias("company"), "published_at", "published_text", "date_imputed",
        "is_remote", "role_family", F.col("chosen").alias("raw_company"), "location", "_path", "_score")


JOB_NAMES = ("raw_company", "company")  # raw and canonical, for the mapping log
JOBS_COLUMNS = ["url", "schema_version", "record_type", "title", "company", "published_at", "published_text",
                "date_imputed", "is_remote", "role_family"]


# ---- queries over an input folder --------------------------------------------------------------

def scan_board_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return P.scan_board_jobs(inp.payloads, inp.sources).select(
        "payload_id", "pos", "source_rank", "url", "date_raw", "title", "company", "location", "description")


def scan_aggregator_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return P.scan_aggregator_jobs(inp.payloads, inp.sources).select(
        "payload_id", "pos", "source_rank", "url", "date_raw", "title", "company", "location", "description")


def scan_rss_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return P.scan_rss_jobs(inp.payloads, inp.sources).select(
        "payload_id", "pos", "source_rank", "url", "date_raw", "raw_title", "location", "description")


def split_title_company(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return rss_job_postings(inp.payloads, inp.sources).select("payload_id", "pos", "title", "company")


def filter_topic_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return P.scan_aggregator_jobs(inp.payloads, inp.sources).filter(topic_title_expr(F.col("title"))).select(
        "payload_id", "pos", "title")


def union_job_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    numbered = ordinal(job_postings(inp.payloads, inp.sources), SOURCE_ORDER)
    return numbered.select("seq", "payload_id", "pos", "source_rank", "url", "date_raw", "title", "company",
                           "location", "description")


def parse_job_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return with_job_dates(job_postings(inp.payloads, inp.sources)).select("payload_id", "pos", "date_raw", "ts")


def stamp_dates(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    inp = Inputs(spark, base_dir)
    rows = stamped(with_job_dates(job_postings(inp.payloads, inp.sources)), as_of)
    return rows.select("payload_id", "pos", "published_at", "published_text", "date_imputed")


def filter_fresh(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return fresh(with_job_dates(job_postings(inp.payloads, inp.sources)), as_of).select("payload_id", "pos", "ts")


def drop_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    rows = job_postings(inp.payloads, inp.sources).withColumnRenamed("url", "raw_url")
    return drop_seen_rows(rows, "raw_url", inp.seen_urls, inp.seen_in_buckets).select("payload_id", "pos", "url")


def dedup_jobs(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return first_postings(inp, as_of).select("url", "payload_id", "pos")


def classify_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return job_postings(inp.payloads, inp.sources).select(
        "payload_id", "pos", classify_role_expr(F.col("title")).alias("role_family"))


def flag_remote(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return job_postings(inp.payloads, inp.sources).select(
        "payload_id", "pos", remote_rule().alias("is_remote"))


def enrich_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    rows = enriched(job_postings(inp.payloads, inp.sources), inp.replies)
    return rows.select("payload_id", "pos", F.col("extracted_company").alias("company"), "is_remote",
                       "role_family", "provider_rank")


def choose_company(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    rows = enriched(job_postings(inp.payloads, inp.sources), inp.replies)
    return rows.select("payload_id", "pos",
                       chosen_company(F.col("extracted_company"), F.col("company")).alias("company"))


def build_jobs(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None,
               run_id: int | None = None) -> DataFrame:
    """New postings with canonical employers, without URLs that are news in the same run.

    With ``out_dir`` the table and its part of the mapping log are written there, and then its URLs to the
    ledger in that folder, so that later runs leave them out.
    """
    from ingestkit.plans.news import news_urls
    inp = Inputs(spark, base_dir)
    if out_dir:
        inp, run_id = with_ledger(inp, f"{out_dir}/ledger", run_id)
    jobs = publish(jobs_table(inp, as_of, news_urls(inp, as_of)), JOBS_COLUMNS, out_dir, "jobs", JOB_NAMES)
    if out_dir:
        write_ledger_partition(jobs, f"{out_dir}/ledger", run_id, "jobs")
    return jobs


def new_jobs_by_employer_role(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """New postings of the last day per canonical employer and role family, and how many are remote.

    A plain grouped count: each task pre-aggregates its rows, so a dominant employer costs one
    partial row per task in the shuffle.
    """
    jobs = build_jobs(spark, base_dir, as_of)
    return jobs.groupBy("company", "role_family").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(F.when(F.col("is_remote"), 1)).alias("remote"))


def cross_source_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job URLs posted by two or more sources, with counts and the source that posted first."""
    inp = Inputs(spark, base_dir)
    rows = job_postings(inp.payloads, inp.sources).withColumn("url", strip_ws(F.col("url"))).filter(
        F.col("url").isNotNull() & (F.col("url") != ""))
    grouped = rows.groupBy("url").agg(
        F.countDistinct("source_rank").alias("sources"), F.count(F.lit(1)).alias("occurrences"),
        F.min(F.struct(*SOURCE_ORDER)).alias("first"))
    return grouped.filter(F.col("sources") >= 2).select(
        "url", "sources", "occurrences", F.col("first.source_rank").alias("first_source_rank"))


def employer_daily_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct posting URLs per canonical employer and UTC day, over the whole fetch window."""
    inp = Inputs(spark, base_dir)
    rows = with_job_dates(job_postings(inp.payloads, inp.sources)).withColumn("url", strip_ws(F.col("url")))
    rows = rows.filter(F.col("url").isNotNull() & (F.col("url") != "") & F.col("ts").isNotNull())
    rows = enriched(rows, inp.replies).withColumn(
        "chosen", chosen_company(F.col("extracted_company"), F.col("company")))
    resolved = R.attach_resolution(rows.select("chosen", "url", "ts"), "chosen", inp.seeds, "canonical")
    per_day = resolved.select(F.col("canonical").alias("company"), utc_date(F.col("ts")).alias("day"), "url")
    return per_day.groupBy("company", "day").agg(F.countDistinct("url").alias("postings"))
