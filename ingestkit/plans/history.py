"""What changed over the fetch window: versions of job postings, and outages of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.text import strip_ws
from ingestkit.operators.runs import next_starts, numbered_runs
from ingestkit.plans.jobs import job_postings
from ingestkit.session import scratch_path
from ingestkit.sources import payloads as P
from ingestkit.sources.tables import Inputs


def posting_versions(postings: DataFrame) -> DataFrame:
    """One row per version of a posting at a source: title, company and location, and when they held.

    Postings without a URL are left out. A change back to earlier values is a new version.
    """
    said = ["title", "company", "location"]
    keys = ["url", "source_rank"]
    rows = postings.withColumn("url", strip_ws(F.col("url"))).filter(F.col("url") != "").select(
        *keys, *said, "fetched_at", "payload_id", "pos")
    numbered = numbered_runs(rows, keys, ["fetched_at", "payload_id", "pos"], F.struct(*said))
    versions = numbered.groupBy(*keys, "run", *said).agg(
        F.min("fetched_at").alias("valid_from"), F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"))
    ends = next_starts(numbered, keys, "fetched_at", "valid_to")
    return versions.join(ends, [*keys, "run"], "left").select(
        *keys, F.col("run").alias("version"), *said, "valid_from", "valid_to", "last_seen", "sightings")


def posting_history(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the history table of job postings to a new folder and return it."""
    inp = Inputs(spark, base_dir)
    path = out_path or scratch_path(spark, "posting-history")
    posting_versions(job_postings(inp.payloads, inp.sources)).write.parquet(path)
    return spark.read.parquet(path)


def outages(payloads: DataFrame) -> DataFrame:
    """One row per unbroken run of failed or malformed payloads of a source, with the time of its recovery."""
    reason = F.when(F.col("kind").isin(P.KINDS), P.error_reason(F.col("kind"), F.col("status"), F.col("body")))
    rows = payloads.select("payload_id", "source_rank", "fetched_at", reason.alias("reason"))
    numbered = numbered_runs(rows, ["source_rank"], ["fetched_at", "payload_id"], F.col("reason").isNotNull())
    bad = numbered.filter(F.col("reason").isNotNull()).groupBy("source_rank", "run").agg(
        F.min_by("payload_id", F.struct("fetched_at", "payload_id")).alias("first_payload_id"),
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("last_failed_at"),
        F.count(F.lit(1)).alias("payloads"), F.array_sort(F.collect_set("reason")).alias("reasons"))
    recovered = next_starts(numbered, ["source_rank"], "fetched_at", "recovered_at")
    return bad.join(recovered, ["source_rank", "run"], "left").select(
        "first_payload_id", "source_rank", "started_at", "last_failed_at", "recovered_at", "payloads", "reasons")


def source_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each source began to fail, why, and when it recovered."""
    return outages(Inputs(spark, base_dir).payloads)
