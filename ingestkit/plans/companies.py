"""Companies and products from the company directory, with canonical names and pricing.

Model replies enrich products where a valid one exists; the keyword rules answer otherwise. Names are
resolved once per distinct name and joined back, so repeated companies are never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.functions.replies import reply_fields
from ingestkit.functions.text import (
    classify_pricing_expr, coerce_pricing_expr, first_filled, product_company_name,
)
from ingestkit.operators import resolve as R
from ingestkit.operators.replies import first_valid, recovered, validated
from ingestkit.plans.publish import publish
from ingestkit.sources import payloads as P
from ingestkit.sources.tables import Inputs

DEFAULT_N = 1000
DIRECTORY_SOURCE_NAME = "Y Combinator"
DIRECTORY_URL_PREFIX = "https://www.ycombinator.com/companies/"
ACTIVE = "Active"
ARRIVAL_ORDER = ["fetched_at", "payload_id", "pos"]


# ---- operators over DataFrames -------------------------------------------------------------------

def active(companies: DataFrame) -> DataFrame:
    return companies.filter((F.col("status") == ACTIVE) & F.col("website").isNotNull() & (F.col("website") != ""))


def first_n(companies: DataFrame, n: int) -> DataFrame:
    """The first ``n`` active companies in arrival order, numbered from 1 (the limit is the feature)."""
    order = [F.col(c) for c in ARRIVAL_ORDER]
    top = active(companies).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def description_expr():
    return F.coalesce(first_filled(F.col("long_description"), F.col("one_liner")), F.lit(""))


def source_url_expr(prefix: str = DIRECTORY_URL_PREFIX):
    return F.coalesce(first_filled(F.col("url")), F.concat(F.lit(prefix), F.coalesce(F.col("slug"), F.lit(""))))


def product_replies(replies: DataFrame) -> DataFrame:
    best = first_valid(replies, "product")
    return best.select(F.col("subject_key").alias("_slug"), "provider_rank",
                       F.col("fields.canonical_startup_name").alias("reply_startup"),
                       F.col("fields.primary_product_name").alias("reply_product"),
                       F.col("fields.pricing_model").alias("reply_pricing"))


def enriched(companies: DataFrame, replies: DataFrame) -> DataFrame:
    """Startup name, product name and pricing from the first valid product reply, else the rules."""
    joined = companies.join(product_replies(replies), companies["slug"] == F.col("_slug"), "left")
    has = F.col("_slug").isNotNull()
    rule_name = F.when(F.col("name").isNotNull(), product_company_name(F.col("name")))
    rule_pricing = classify_pricing_expr(
        first_filled(F.col("long_description"), F.col("one_liner")), F.col("tags"))
    return joined.select(
        *companies.columns,
        F.when(has, F.col("reply_startup")).otherwise(rule_name).alias("startup_name"),
        F.when(has, F.col("reply_product")).otherwise(rule_name).alias("product_name"),
        F.when(has, F.col("reply_pricing")).otherwise(rule_pricing).alias("pricing"),
        F.when(has, F.col("provider_rank")).alias("provider_rank"),
    )


def with_product_names(rows: DataFrame) -> DataFrame:
    """Adds ``raw_startup`` and ``product`` to `enriched` companies; a name that is missing falls back to the next."""
    return rows.withColumn("raw_startup", F.coalesce(first_filled(F.col("startup_name")), F.col("name"))).withColumn(
        "product", F.coalesce(first_filled(F.col("product_name")), F.col("raw_startup")))


def first_listings(inp: Inputs, n: int) -> DataFrame:
    """The first ``n`` active companies of the directory with their employee counts."""
    return first_n(P.scan_companies(inp.payloads, employees=True), n)


def startups_table(inp: Inputs, n: int, source_name: str = DIRECTORY_SOURCE_NAME,
                   url_prefix: str = DIRECTORY_URL_PREFIX, firsts: DataFrame | None = None) -> DataFrame:
    """The startups table with the columns of its name resolution; ``firsts`` as in `products_table`."""
    rows = first_listings(inp, n) if firsts is None else firsts
    resolved = R.attach_resolution(rows, "name", inp.seeds, "entity_name")
    return resolved.select(
        "payload_id", "pos", F.lit("1.0").alias("schema_version"), F.lit("STARTUP").alias("record_type"),
        F.lit(source_name).alias("source_name"), source_url_expr(url_prefix).alias("source_url"),
        "entity_name", "employee_count", "name", "_path", "_score")


def products_table(inp: Inputs, n: int, source_name: str = DIRECTORY_SOURCE_NAME,
                   url_prefix: str = DIRECTORY_URL_PREFIX, firsts: DataFrame | None = None) -> DataFrame:
    """The products table with the columns of its name resolution.

    ``firsts`` may pass in the first ``n`` companies already read for this run.
    """
    rows = enriched(first_n(P.scan_companies(inp.payloads), n) if firsts is None else firsts, inp.replies)
    resolved = R.attach_resolution(with_product_names(rows), "raw_startup", inp.seeds, "startup")
    return resolved.select(
        "payload_id", "pos", F.lit("1.0").alias("schema_version"), F.lit("PRODUCT").alias("record_type"),
        F.lit(source_name).alias("source_name"), source_url_expr(url_prefix).alias("source_url"),
        F.col("startup").alias("startup_name"), F.col("product").alias("product_name"),
        coerce_pricing_expr(F.col("pricing")).alias("pricing_model"), "raw_startup", "_path", "_score")


STARTUP_COLUMNS = ["payload_id", "pos", "schema_version", "record_type", "source_name", "source_url", "entity_name",
                   "employee_count"]
PRODUCT_COLUMNS = ["payload_id", "pos", "schema_version", "record_type", "source_name", "source_url", "startup_name",
                   "product_name", "pricing_model"]
STARTUP_NAMES = ("name", "entity_name")  # raw and canonical, for the mapping log
PRODUCT_NAMES = ("raw_startup", "startup_name")


# ---- queries over an input folder --------------------------------------------------------------

def _companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.scan_companies(Inputs(spark, base_dir).payloads)


def scan_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return _companies(spark, base_dir).select(
        "payload_id", "pos", "name", "status", "website", "team_size", "url", "slug", "long_description",
        "one_liner", "tags")


def filter_active_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return active(_companies(spark, base_dir)).select("payload_id", "pos")


def first_companies(spark: SparkSession, base_dir: str, n: int = DEFAULT_N) -> DataFrame:
    return first_n(_companies(spark, base_dir), n).select("rank", "payload_id", "pos")


def fill_fallbacks(spark: SparkSession, base_dir: str) -> DataFrame:
    return _companies(spark, base_dir).select("payload_id", "pos", description_expr().alias("description"),
                                              source_url_expr().alias("source_url"))


def cast_team_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.scan_companies(Inputs(spark, base_dir).payloads, employees=True).select("payload_id", "pos", "employee_count")


def classify_pricing(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _companies(spark, base_dir)
    return rows.select("payload_id", "pos", classify_pricing_expr(
        first_filled(F.col("long_description"), F.col("one_liner")), F.col("tags")).alias("pricing_model"))


def derive_product_names(spark: SparkSession, base_dir: str) -> DataFrame:
    names = _companies(spark, base_dir).select(F.col("name").alias("raw_name")).filter(
        F.col("raw_name").isNotNull()).distinct()
    cleaned = product_company_name(F.col("raw_name"))
    return names.select("raw_name", cleaned.alias("company_name"), cleaned.alias("product_name"))


def clean_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.clean_names(_companies(spark, base_dir), "name")


def match_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    names = P.scan_companies(inp.payloads).filter(F.col("name").isNotNull())
    return R.match_exact(names, inp.seeds, "name")


def match_fuzzy(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    names = P.scan_companies(inp.payloads).filter(F.col("name").isNotNull())
    return R.match_fuzzy(names, inp.seeds, "name")


def best_candidate(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    names = P.scan_companies(inp.payloads).filter(F.col("name").isNotNull())
    return R.best_candidate(names, inp.seeds, "name")


def resolve_entities(spark: SparkSession, base_dir: str, threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return R.resolve_names(P.scan_companies(inp.payloads), inp.seeds, "name", threshold).select(
        "raw_name", "canonical_name", "path")


def resolution_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every directory row's company name resolves: counts of rows and distinct names per path."""
    inp = Inputs(spark, base_dir)
    rows = P.scan_companies(inp.payloads).select("name")
    resolved = R.attach_resolution(rows, "name", inp.seeds, "canonical")
    return resolved.groupBy(F.col("_path").alias("path")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col("name")).alias("names_nonnull"),
        F.max(F.col("name").isNull().cast("int")).alias("has_null")).select(
        "path", "rows", (F.col("names_nonnull") + F.col("has_null")).cast("bigint").alias("names"))


def enrich_products(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return enriched(P.scan_companies(inp.payloads), inp.replies).select(
        "payload_id", "pos", "startup_name", "product_name", "pricing", "provider_rank")


def coerce_pricing(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    rec = recovered(inp.replies.filter(F.col("task") == "product")).filter(F.col("json").isNotNull())
    rec = rec.filter(F.array_contains(F.json_object_keys(F.col("json")), "pricing_model"))
    label = reply_fields(F.col("json"))["pricing_model"]
    return rec.select("reply_id", label.alias("label"), coerce_pricing_expr(label).alias("pricing_model"))


def build_startups(spark: SparkSession, base_dir: str, n: int = DEFAULT_N, out_dir: str | None = None) -> DataFrame:
    """Startups with canonical names; with ``out_dir`` the table and its part of the mapping log are written there."""
    return publish(startups_table(Inputs(spark, base_dir), n), STARTUP_COLUMNS, out_dir, "startups", STARTUP_NAMES)


def build_products(spark: SparkSession, base_dir: str, n: int = DEFAULT_N, out_dir: str | None = None) -> DataFrame:
    """Products with pricing; with ``out_dir`` the table and its part of the mapping log are written there."""
    return publish(products_table(Inputs(spark, base_dir), n), PRODUCT_COLUMNS, out_dir, "products", PRODUCT_NAMES)


def pricing_mix(spark: SparkSession, base_dir: str, n: int = DEFAULT_N) -> DataFrame:
    products = build_products(spark, base_dir, n)
    counts = products.groupBy("pricing_model").agg(F.count(F.lit(1)).alias("products"))
    total = F.sum("products").over(Window.partitionBy())
    return counts.select("pricing_model", "products", (F.col("products") / total).alias("share"))


# ---- stored replies ----------------------------------------------------------------------------

def recover_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return recovered(Inputs(spark, base_dir).replies).select("reply_id", "json")


def validate_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return validated(Inputs(spark, base_dir).replies).select("reply_id", "task", "valid", "is_remote")


def first_valid_reply(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_valid(Inputs(spark, base_dir).replies).select("task", "subject_key", "provider_rank", "reply_id")
