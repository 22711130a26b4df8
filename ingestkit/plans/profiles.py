"""One profile per company, from what the directory, the products and the job postings say about it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.text import coerce_pricing_expr, strip_ws
from ingestkit.operators import resolve as R
from ingestkit.plans import companies as C
from ingestkit.plans import jobs as J
from ingestkit.session import scratch_path
from ingestkit.sources import payloads as P
from ingestkit.sources.tables import Inputs


def current_listings(inp: Inputs) -> DataFrame:
    """Active directory companies with their pricing: the latest row of each slug, and all rows without one."""
    kept = ["name", "status", "website", "employee_count", "pricing_model"]
    rows = C.enriched(P.scan_companies(inp.payloads, employees=True), inp.replies).withColumn(
        "pricing_model", coerce_pricing_expr(F.col("pricing")))
    has_slug = F.coalesce(F.col("slug") != "", F.lit(False))
    own = F.when(~has_slug, F.struct("payload_id", "pos"))
    latest = rows.groupBy(F.when(has_slug, F.col("slug")).alias("slug"), own.alias("own")).agg(
        F.max_by(F.struct(*kept), F.struct(*C.ARRIVAL_ORDER)).alias("row"))
    return C.active(latest.select("row.*"))


def profiles(inp: Inputs) -> DataFrame:
    """Listings and distinct posting URLs per canonical company; a company without one side has zeros there."""
    listings = current_listings(inp).select("name", "employee_count", "pricing_model", F.lit(1).alias("listing"))
    postings = J.enriched(J.job_postings(inp.payloads, inp.sources), inp.replies).select(
        J.chosen_company(F.col("extracted_company"), F.col("company")).alias("name"),
        strip_ws(F.col("url")).alias("url"), "is_remote").filter((F.col("url") != "") & (F.col("name") != J.UNKNOWN))
    rows = R.attach_resolution(listings.unionByName(postings, allowMissingColumns=True), "name", inp.seeds, "company")
    # Listings have no URL, so each company's are one group here and every posting URL is another.
    by_url = rows.filter(F.col("company") != "").groupBy("company", "url").agg(
        F.count("listing").alias("listings"), F.max("employee_count").alias("employee_count"),
        F.array_sort(F.collect_set("pricing_model")).alias("pricing_models"), F.max("is_remote").alias("remote"))
    return by_url.groupBy("company").agg(
        F.sum("listings").alias("listings"), F.max("employee_count").alias("employee_count"),
        F.max("pricing_models").alias("pricing_models"), F.count("url").alias("postings"),
        F.count(F.when(F.col("remote"), 1)).alias("remote_postings"))


def company_profiles(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the company profiles table to a new folder and return it."""
    path = out_path or scratch_path(spark, "company-profiles")
    profiles(Inputs(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)
