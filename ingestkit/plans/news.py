"""News: RSS and Atom items, keep-first fresh unseen articles, and article body text.

Only the pages of chosen articles are tokenised: the best fetch per URL is picked on narrow columns
(url, status, fetch_id) first, and the HTML is read and parsed for those fetches alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.dates import with_date
from ingestkit.functions.html import article_views_udf, page_views_udf, phrase_views_udf
from ingestkit.functions.text import WS_CLASS, boilerplate_expr, collapse_ws, strip_ws
from ingestkit.operators.common import drop_seen as drop_seen_rows
from ingestkit.operators.common import keep_first, ordinal
from ingestkit.operators.ledger import with_ledger, write_ledger_partition
from ingestkit.plans.jobs import DEFAULT_AS_OF, SOURCE_ORDER, fresh, stamped
from ingestkit.plans.publish import publish
from ingestkit.session import ship_package, stored
from ingestkit.sources import payloads as P
from ingestkit.sources.tables import Inputs

FAILED_FETCH_TEXT = "Failed to fetch article body."
PARSE_ERROR_TEXT = "Exception parsing article content."
ARTICLE_CAP = 8000
ARTICLE_MARKER = " ... [truncated]"
MIN_PARAGRAPH_WORDS = 8
PROMPT_CAP = 12000
PROMPT_MARKER = "\n... [truncated due to length] ..."
# Line breaks as Python's str.splitlines() knows them.
LINE_BREAKS = r"[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]"
FEED_COLUMNS = ["payload_id", "pos", "source_rank", "source_name", "fetched_at", "title", "link", "pub_raw",
                "description"]


# ---- operators over DataFrames -------------------------------------------------------------------

def feed_items(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """RSS and Atom items from one scan of the payloads, tagged with the feed's name."""
    return P.feed_items(payloads).join(sources.select("source_rank", "source_name"), "source_rank", "left").select(
        *FEED_COLUMNS)


def complete(items: DataFrame) -> DataFrame:
    title, link = strip_ws(F.col("title")), strip_ws(F.col("link"))
    return items.filter(title.isNotNull() & (title != "") & link.isNotNull() & (link != ""))


def with_feed_dates(items: DataFrame) -> DataFrame:
    return with_date(items, "pub_raw", "ts", "feed")


def first_items(inp: Inputs, as_of, order: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """The first complete, fresh, unseen item per trimmed link, in feed order unless another is given."""
    candidates = fresh(with_feed_dates(complete(feed_items(inp.payloads, inp.sources))), as_of)
    unseen = drop_seen_rows(candidates, "link", inp.seen_urls, inp.seen_in_buckets)
    return keep_first(unseen, "url", order, ["source_name", "title", "ts"], key_name="url")


def news_urls(inp: Inputs, as_of) -> DataFrame:
    """URLs the news table emits for a run (no page work needed to know them)."""
    return first_items(inp, as_of).select("url")


def words(text: Column) -> Column:
    return F.size(F.filter(F.split(text, f"{WS_CLASS}+"), lambda t: t != ""))


def paragraph_kept(p: Column) -> Column:
    return (words(p) > MIN_PARAGRAPH_WORDS) & ~boilerplate_expr(p)


def page_views(articles: DataFrame, article: bool = True, phrases: bool = True) -> DataFrame:
    """Adds ``views`` (paragraphs, page_text, spaced_text, parse_error) of each page's HTML.

    Only the views asked for are filled: ``article`` for the paragraphs and whole-page text, ``phrases``
    for the text rendered phrase by phrase.
    """
    ship_package(articles.sparkSession)
    udf = page_views_udf if article and phrases else (article_views_udf if article else phrase_views_udf)
    return articles.withColumn("views", udf(F.col("html")))


def article_text_expr(html: Column, views: Column, cap: int | None = ARTICLE_CAP) -> Column:
    kept = F.filter(views["paragraphs"], paragraph_kept)
    body = F.when(F.size(kept) > 0, F.array_join(kept, " ")).otherwise(views["page_text"])
    text = collapse_ws(body)
    capped = text if cap is None else F.when(
        F.length(text) > cap, F.concat(F.substring(text, 1, cap), F.lit(ARTICLE_MARKER))).otherwise(text)
    return (
        F.when(html.isNull() | (html == ""), F.lit(FAILED_FETCH_TEXT))
        .when(views["parse_error"], F.lit(PARSE_ERROR_TEXT))
        .otherwise(capped)
    )


def phrase_lines_expr(spaced: Column) -> Column:
    pieces = F.transform(F.split(spaced, f"{LINE_BREAKS}| {{2,}}"), strip_ws)
    return F.array_join(F.filter(pieces, lambda p: p != ""), "\n")


def truncate_expr(text: Column, cap: int = PROMPT_CAP) -> Column:
    t = F.coalesce(text, F.lit(""))
    cut = F.substring(t, 1, cap)
    last_space = F.when(F.instr(cut, " ") > 0, F.length(cut) - F.instr(F.reverse(cut), " "))
    shorter = F.when(last_space > cap * 0.8, F.substring(cut, F.lit(1), last_space)).otherwise(cut)
    return F.when(F.length(t) <= cap, t).otherwise(F.concat(shorter, F.lit(PROMPT_MARKER)))


def chosen_fetches(urls: DataFrame, articles: DataFrame) -> DataFrame:
    """Per URL, the fetch with status 200 and the largest fetch_id, else the largest fetch_id."""
    meta = articles.select("fetch_id", "url", "status").join(urls.select("url").distinct(), "url", "left_semi")
    best = meta.groupBy("url").agg(F.max(F.struct((F.col("status") == P.OK).alias("ok"), "fetch_id")).alias("b"))
    return best.select("url", F.col("b.fetch_id").alias("fetch_id"))


def bodies(urls: DataFrame, articles: DataFrame, cap: int | None = ARTICLE_CAP) -> DataFrame:
    """Each URL with its chosen fetch, fetch_ok and extracted full_text; failed fetches keep their row.

    The choice is stored, so that Spark knows how small it is before it joins the pages.
    """
    chosen = stored(chosen_fetches(urls, articles), "chosen-fetches")
    pages = articles.select("fetch_id", "status", "html").join(chosen, "fetch_id", "inner")
    texts = page_views(pages, phrases=False).select(
        "url", "fetch_id", ((F.col("status") == P.OK) & F.col("html").isNotNull() & (F.col("html") != ""))
        .alias("fetch_ok"), article_text_expr(F.col("html"), F.col("views"), cap).alias("full_text"))
    joined = urls.join(texts, "url", "left")
    return joined.select(
        *urls.columns, "fetch_id", F.coalesce(F.col("fetch_ok"), F.lit(False)).alias("fetch_ok"),
        F.coalesce(F.col("full_text"), F.lit(FAILED_FETCH_TEXT)).alias("full_text"))


def news_table(inp: Inputs, as_of, firsts: DataFrame | None = None) -> DataFrame:
    """The news table; ``firsts`` may pass in ``first_items`` already computed for this run."""
    firsts = stored(first_items(inp, as_of), "first-news") if firsts is None else firsts
    with_text = bodies(firsts, inp.articles)
    return stamped(with_text, as_of).select(
        "url", F.lit("1.0").alias("schema_version"), F.lit("NEWS").alias("record_type"), "source_name", "title",
        "published_at", "published_text", "date_imputed", "full_text", "fetch_ok")


# ---- queries over an input folder --------------------------------------------------------------

def scan_rss_news(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return P.scan_rss_news(inp.payloads, inp.sources).select(
        "payload_id", "pos", "source_rank", "source_name", "title", "link", "pub_raw", "description")


def scan_atom_news(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return P.scan_atom_news(inp.payloads, inp.sources).select(
        "payload_id", "pos", "source_rank", "source_name", "title", "link", "pub_raw")


def union_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    numbered = ordinal(feed_items(inp.payloads, inp.sources), SOURCE_ORDER)
    return numbered.select("seq", "payload_id", "pos", "source_rank", "source_name", "title", "link", "pub_raw",
                           "description")


def filter_complete_items(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return complete(feed_items(inp.payloads, inp.sources)).select("payload_id", "pos")


def parse_feed_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return with_feed_dates(feed_items(inp.payloads, inp.sources)).select("payload_id", "pos", "pub_raw", "ts")


def dedup_news(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return first_items(inp, as_of).select("url", "payload_id", "pos")


def extract_article_text(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    views = page_views(inp.articles.select("fetch_id", "html"), phrases=False)
    return views.select("fetch_id", article_text_expr(F.col("html"), F.col("views")).alias("full_text"))


def filter_paragraphs(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    pages = inp.articles.select("fetch_id", "html").filter(F.col("html").isNotNull() & (F.col("html") != ""))
    views = page_views(pages, phrases=False).select("fetch_id", F.posexplode_outer("views.paragraphs").alias("i", "text"))
    return views.filter(F.col("i").isNotNull() & paragraph_kept(F.col("text"))).select(
        "fetch_id", (F.col("i") + 1).cast("int").alias("para_pos"), "text")


def _page_text(inp: Inputs) -> DataFrame:
    pages = inp.articles.select("fetch_id", "html").filter(F.col("html").isNotNull())
    return page_views(pages, article=False).select(
        "fetch_id", F.when(F.col("html") == "", F.lit("")).otherwise(phrase_lines_expr(F.col("views.spaced_text")))
        .alias("page_text"))


def html_to_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return _page_text(Inputs(spark, base_dir))


def truncate_text(spark: SparkSession, base_dir: str, cap: int = PROMPT_CAP) -> DataFrame:
    rows = _page_text(Inputs(spark, base_dir))
    return rows.select("fetch_id", truncate_expr(F.col("page_text"), cap).alias("text"),
                       (F.length(F.coalesce(F.col("page_text"), F.lit(""))) > cap).alias("truncated"))


def attach_bodies(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return bodies(stored(news_urls(inp, as_of), "news-urls"), inp.articles).select(
        "url", "fetch_id", "fetch_ok", "full_text")


def build_news(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None,
               run_id: int | None = None) -> DataFrame:
    """New articles with their text; with ``out_dir`` the table and then its URLs are written as by `build_jobs`."""
    inp = Inputs(spark, base_dir)
    if out_dir:
        inp, run_id = with_ledger(inp, f"{out_dir}/ledger", run_id)
    table = news_table(inp, as_of)
    news = publish(table, table.columns, out_dir, "news")
    if out_dir:
        write_ledger_partition(news, f"{out_dir}/ledger", run_id, "news")
    return news
