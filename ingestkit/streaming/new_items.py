"""Incremental ingestion as a stream: each landed payload counts as a run at the time it was fetched.

An item is fresh or not at its own payload's ``fetched_at``, and the payload fetched first claims a URL, so
payloads that arrive in that order give the same URLs however they are cut into batches. Every batch runs the news and jobs plans against the ledger of earlier batches (plus the lasting
``seen_urls`` ledger), writes its tables and the emitted URLs under its batch id, and only then writes
its ledger partition. Stream progress is checkpointed, and every write of a batch overwrites exactly
that batch's partitions, so a batch replayed after a failure changes nothing and no URL is emitted twice.
The ledger is used instead of ``dropDuplicatesWithinWatermark`` because the seen set must never forget
a URL, and undated or future-dated items carry no usable event time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.plans import jobs as J
from ingestkit.plans import news as N
from ingestkit.operators.common import keep_first
from ingestkit.operators.ledger import compact_ledger, with_ledger, write_ledger_partition
from ingestkit.sources.tables import SCHEMAS, Inputs

EMITTED_SCHEMA = "url string, kind string, emitted_at timestamp"
FETCH_ORDER = ["fetched_at", "payload_id", "pos"]


def first_emitted(news_firsts: DataFrame, job_firsts: DataFrame) -> DataFrame:
    """``url, kind, emitted_at``: each URL once, by the payload fetched first; at equal times news goes first."""
    found = news_firsts.select("url", "fetched_at", F.lit(0).alias("turn"), F.lit("news").alias("kind")).unionByName(
        job_firsts.select("url", "fetched_at", F.lit(1).alias("turn"), F.lit("job").alias("kind")))
    return keep_first(found, "url", ["fetched_at", "turn"], ["kind"], key_name="url").select(
        "url", "kind", F.col("fetched_at").alias("emitted_at"))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, inp: Inputs, out_dir: str) -> None:
    """Run news and jobs on one batch of payloads, write the results, then commit the URLs.

    The first item per URL of each family is computed once and kept for the batch (it has one row per
    URL); the tables and the emitted URLs are both built from it, so each payload of the batch is
    parsed once per family. Of the replies, only those about the batch's new jobs are parsed.
    """
    ledger_dir = f"{out_dir}/ledger"
    run_inp, _ = with_ledger(inp.override(payloads=batch), ledger_dir, batch_id)

    as_of = F.col("fetched_at")
    news_firsts = N.first_items(run_inp, as_of, FETCH_ORDER).persist(StorageLevel.MEMORY_AND_DISK)
    job_firsts = J.first_postings(run_inp, as_of, FETCH_ORDER).persist(StorageLevel.MEMORY_AND_DISK)
    emitted = first_emitted(news_firsts, job_firsts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        new_news = news_firsts.join(emitted.filter("kind = 'news'").select("url"), "url", "left_semi")
        news = N.news_table(run_inp, as_of, firsts=new_news)
        news.write.mode("overwrite").parquet(f"{out_dir}/news/batch={batch_id}")
        new_jobs = job_firsts.join(emitted.filter("kind = 'job'").select("url"), "url", "left_semi")
        replies = inp.replies.join(new_jobs.select(F.col("url").alias("subject_key")), "subject_key", "left_semi")
        jobs = J.jobs_table(run_inp.override(replies=replies), as_of, firsts=new_jobs).select(*J.JOBS_COLUMNS)
        jobs.write.mode("overwrite").parquet(f"{out_dir}/jobs/batch={batch_id}")
        emitted.write.mode("overwrite").parquet(f"{out_dir}/emitted/batch={batch_id}")
    finally:
        emitted.unpersist()
        news_firsts.unpersist()
        job_firsts.unpersist()
    written = spark.read.parquet(f"{out_dir}/emitted/batch={batch_id}")
    write_ledger_partition(written, ledger_dir, batch_id)
    compact_ledger(spark, ledger_dir)


def run_stream(spark: SparkSession, landing_dir: str, inp: Inputs, out_dir: str,
               files_per_batch: int | None = 1) -> DataFrame:
    """Process every payload file landed so far (oldest first) and return all emitted URLs.

    Without ``files_per_batch`` all files that are new make one batch.
    """
    reader = spark.readStream.schema(SCHEMAS["payloads"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, int(batch_id), inp, out_dir)

    query = (stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{out_dir}/_progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(EMITTED_SCHEMA).parquet(f"{out_dir}/emitted").select("url", "kind", "emitted_at")
