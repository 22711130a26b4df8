"""Companies and products that news articles name, to link the news table to startups and products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.text import strip_ws
from ingestkit.operators import resolve as R
from ingestkit.plans import companies as C
from ingestkit.plans import news as N
from ingestkit.session import stored
from ingestkit.sources import payloads as P
from ingestkit.sources.tables import Inputs


def plain_words(text: Column) -> Column:
    """Runs of letters and numbers in lower case with single spaces between."""
    return F.lower(F.array_join(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), " "))


def known_names(inp: Inputs) -> DataFrame:
    """``name, is_company, is_product`` of active directory companies, names in plain words."""
    listed = C.active(P.scan_companies(inp.payloads))
    companies = R.resolve_names(listed, inp.seeds, "name").select(
        F.col("canonical_name").alias("name"), F.lit(True).alias("is_company"), F.lit(False).alias("is_product"))
    products = C.with_product_names(C.enriched(listed, inp.replies)).select(
        F.col("product").alias("name"), F.lit(False).alias("is_company"), F.lit(True).alias("is_product"))
    return companies.unionByName(products).groupBy(plain_words(F.col("name")).alias("name")).agg(
        F.max("is_company").alias("is_company"), F.max("is_product").alias("is_product")).filter(F.col("name") != "")


def article_texts(inp: Inputs) -> DataFrame:
    """``url, is_title, text`` in plain words: each title that feeds give an article, and its whole body if fetched."""
    items = stored(N.complete(P.feed_items(inp.payloads)).select(strip_ws(F.col("link")).alias("url"), "title"),
                   "news-titles")
    titles = items.select("url", F.lit(True).alias("is_title"), plain_words(F.col("title")).alias("text"))
    bodies = N.bodies(items.select("url").distinct(), inp.articles, cap=None).filter("fetch_ok").select(
        "url", F.lit(False).alias("is_title"), plain_words(F.col("full_text")).alias("text"))
    return titles.distinct().unionByName(bodies)


def runs_of(length: int) -> Column:
    """All runs of so many ``words``; near the end of a text they are shorter."""
    return F.transform("words", lambda _, i: F.array_join(F.slice("words", i + 1, length), " "))


def name_places(names: DataFrame, texts: DataFrame) -> DataFrame:
    """``url, name, is_title`` wherever all words of a name stand in a row.

    Every run of as many words as some name has is looked up among the names, so the work grows with the texts
    and with what is found in them, however many names share their words.
    """
    lengths = sorted(row.n for row in names.select(F.size(F.split("name", " ")).alias("n")).distinct().collect()) or [1]
    found = texts.withColumn("words", F.split("text", " ")).select(
        "url", "is_title", F.explode(F.array_distinct(F.flatten(F.array(*[runs_of(n) for n in lengths])))).alias("name"))
    return found.join(names.select("name"), "name", "left_semi").select("url", "name", "is_title")


def news_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per article and company or product that it names, in a title, in its body or in both.

    Case, punctuation and white space do not matter, and a longer name does not hide a shorter one inside it.
    """
    inp = Inputs(spark, base_dir)
    names = stored(known_names(inp), "known-names")
    found = name_places(names, article_texts(inp)).groupBy("url", "name").agg(
        F.max("is_title").alias("in_title"), F.max(~F.col("is_title")).alias("in_body"))
    return found.join(names, "name").select("url", "name", "is_company", "is_product", "in_title", "in_body")
