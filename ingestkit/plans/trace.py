"""What becomes of every landed item: emitted by a run, or dropped, and by which rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.dates import with_date
from ingestkit.functions.text import strip_ws, topic_title_expr
from ingestkit.plans.jobs import DEFAULT_AS_OF, FRESH_HOURS, SOURCE_ORDER
from ingestkit.session import stored, ts_literal
from ingestkit.sources import payloads as P
from ingestkit.sources.tables import Inputs

EMIT_ORDER = ["is_posting", *SOURCE_ORDER]  # news claims a URL before postings do
ITEM_COLUMNS = [*EMIT_ORDER, "url", "ts", "complete", "on_topic"]


def landed_items(payloads: DataFrame) -> DataFrame:
    """Every news item and posting with its trimmed URL, its date and what its own text decides."""
    title, link = strip_ws(F.col("title")), strip_ws(F.col("link"))
    news = with_date(P.feed_items(payloads), "pub_raw", "ts", "feed").withColumns({
        "is_posting": F.lit(False), "url": link, "on_topic": F.lit(True),
        "complete": F.coalesce((title != "") & (link != ""), F.lit(False))})
    on_topic = (F.col("kind") != "aggregator") | topic_title_expr(F.col("title"))
    postings = with_date(P.job_items(payloads), "date_raw", "ts", "job").withColumns({
        "is_posting": F.lit(True), "url": strip_ws(F.col("url")), "complete": F.lit(True),
        "on_topic": F.coalesce(on_topic, F.lit(False))})
    return news.select(*ITEM_COLUMNS).unionByName(postings.select(*ITEM_COLUMNS))


def with_outcomes(items: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """Adds ``outcome`` to `landed_items`: the first rule that drops an item, else ``emitted``.

    Of the items that all other rules let through, the first of a URL is emitted. It is found by an aggregate, so
    a URL that is posted over and over costs one row per task, and joined back to the items without their texts.
    Items that landed twice are told apart by a row number, so that one of them is the duplicate.
    """
    cutoff = ts_literal(as_of) - F.expr(f"INTERVAL {FRESH_HOURS} HOURS")
    known = ledger.select(F.col("url").alias("seen_url")).distinct()
    early = (F.when(~F.col("complete"), "incomplete")
             .when(F.col("ts") < cutoff, "stale")
             .when(F.coalesce(F.col("url") == "", F.lit(True)), "no_url")
             .when(F.col("seen_url").isNotNull(), "seen"))
    checked = stored(items.join(known, F.col("url") == F.col("seen_url"), "left").withColumns(
        {"early": early, "row": F.monotonically_increasing_id()}).drop("seen_url", "ts", "complete"), "traced-items")
    place = F.struct(*EMIT_ORDER, "row")
    first = checked.filter(F.col("early").isNull() & F.col("on_topic")).groupBy(F.col("url").alias("first_url")).agg(
        F.min(place).alias("first_place"))
    late = F.when(F.col("first_place") < place, "duplicate").when(~F.col("on_topic"), "off_topic").otherwise("emitted")
    return checked.join(first, F.col("url") == F.col("first_url"), "left").withColumn(
        "outcome", F.coalesce(F.col("early"), late))


def trace_items(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per landed news item and posting: ``incomplete``, ``stale``, ``no_url``, ``seen``, ``duplicate``,
    ``off_topic`` or ``emitted``, the first that applies to a run at ``as_of``."""
    inp = Inputs(spark, base_dir)
    return with_outcomes(landed_items(inp.payloads), inp.seen_urls, as_of).select(
        "payload_id", "pos", "source_rank", "url", "outcome")
