"""Prompts for model enrichment and the provider calls that collect replies.

Provider calls are remote I/O, so they run in ``mapInPandas``: each task walks its prompts, tries the
providers in rank order with retries and exponential backoff, and stops using a provider for the rest
of its partition once it has failed every attempt. Every attempt that returned or failed is a row, the
same shape as the stored ``replies`` table, so the replies are written once and reused by later steps.

Calls cost money, so they are made in rounds of few calls a task, and each round's replies are written before
the next begins. A lost task repeats its calls of one round, and a run started again asks only what is open.
"""

from __future__ import annotations

import json
import random
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.replies import REQUIRED_KEYS, recover_json_expr, reply_valid_expr
from ingestkit.functions.text import first_filled, strip_ws
from ingestkit.plans.jobs import job_postings
from ingestkit.session import scratch_path, ship_package, stored
from ingestkit.sources import payloads as P
from ingestkit.sources.tables import Inputs

JOB_DESCRIPTION_CHARS = 1000
CALLS_A_TASK = 50
REPLY_SCHEMA = "task string, subject_key string, provider_rank int, reply string, error string, attempts int"


def product_prompts(companies: DataFrame) -> DataFrame:
    tags = F.coalesce(first_filled(F.array_join("tags", ", ")), F.lit("None"))
    description = F.coalesce(first_filled(F.col("long_description"), F.col("one_liner")), F.lit(""))
    prompt = F.format_string(
        "Extract the company and its main product from this directory entry.\nName: %s\nDescription: %s\n"
        "Website: %s\nTags: %s\nReply with one JSON object with the keys canonical_startup_name, "
        "primary_product_name, pricing_model (FREE, FREEMIUM, PAID or ENTERPRISE) and employee_count.",
        F.coalesce(F.col("name"), F.lit("")), description, F.coalesce(F.col("website"), F.lit("")), tags)
    return companies.select(F.lit("product").alias("task"), F.col("slug").alias("subject_key"), prompt.alias("prompt"))


def job_prompts(postings: DataFrame) -> DataFrame:
    prompt = F.format_string(
        "Classify this job posting.\nTitle: %s\nLocation: %s\nDescription: %s\nReply with one JSON object "
        "with the keys company, is_remote (true or false) and role_family.",
        F.coalesce(F.col("title"), F.lit("")), F.coalesce(F.col("location"), F.lit("")),
        F.substring(F.coalesce(F.col("description"), F.lit("")), 1, JOB_DESCRIPTION_CHARS))
    return postings.select(F.lit("job").alias("task"), strip_ws(F.col("url")).alias("subject_key"),
                           prompt.alias("prompt"))


@dataclass
class RetryPolicy:
    """Four attempts, waiting 2, 4 and 8 seconds times a random 1.1 to 1.5, capped at 30."""

    max_retries: int = 3
    base_delay: float = 2.0
    max_delay: float = 30.0
    jitter: tuple[float, float] = (1.1, 1.5)

    def delay(self, attempt: int, rng: random.Random) -> float:
        return min(self.max_delay, self.base_delay * (2 ** attempt) * rng.uniform(*self.jitter))


def usable_reply(task: str, reply: str | None) -> bool:
    """True when the reply holds one JSON object with the task's required keys."""
    if not reply or "{" not in reply or "}" not in reply:
        return False
    candidate = reply[reply.index("{"): reply.rindex("}") + 1]
    try:
        obj = json.loads(candidate)
    except ValueError:
        return False
    return isinstance(obj, dict) and all(k in obj for k in REQUIRED_KEYS.get(task, []))


def call_providers(prompts: pd.DataFrame, providers: Sequence[Callable[[str], str]], policy: RetryPolicy,
                   sleep: Callable[[float], None], seed: int = 0, alive: list[bool] | None = None) -> pd.DataFrame:
    """Try providers in rank order per prompt; a provider that exhausts its retries is dropped.

    ``alive`` remembers which providers are left, for the next batch of the same task.
    """
    rng = random.Random(seed)
    alive = [True] * len(providers) if alive is None else alive
    out = []
    for task, subject, prompt in zip(prompts["task"], prompts["subject_key"], prompts["prompt"]):
        for rank, provider in enumerate(providers, start=1):
            if not alive[rank - 1]:
                continue
            reply, error, attempts = None, None, 0
            for attempt in range(policy.max_retries + 1):
                attempts += 1
                try:
                    reply = provider(prompt)
                    if not reply:
                        raise ValueError("empty reply")
                    error = None
                    break
                except Exception as err:
                    reply, error = None, f"{type(err).__name__}: {err}"
                    if attempt < policy.max_retries:
                        sleep(policy.delay(attempt, rng))
            out.append((task, subject, rank, reply, error, attempts))
            if error is not None:
                alive[rank - 1] = False
                continue
            if usable_reply(task, reply):
                break
    return pd.DataFrame(out, columns=["task", "subject_key", "provider_rank", "reply", "error", "attempts"])


def collect(prompts: DataFrame, providers: Sequence[Callable[[str], str]], policy: RetryPolicy | None = None,
            sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Replies for every prompt. Store the result once: a recomputed plan would call providers again."""
    ship_package(prompts.sparkSession)
    pol = policy or RetryPolicy()

    def run(batches):
        alive, task = [True] * len(providers), TaskContext.get()
        for number, pdf in enumerate(batches):
            if len(pdf):
                seed = number * 1_000_003 + (task.partitionId() if task else 0)
                yield call_providers(pdf, providers, pol, sleep, seed, alive)

    return prompts.select("task", "subject_key", "prompt").mapInPandas(run, REPLY_SCHEMA)


def prompts_of(inp: Inputs) -> DataFrame:
    return product_prompts(P.scan_companies(inp.payloads)).unionByName(
        job_prompts(job_postings(inp.payloads, inp.sources)))


def render_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    return prompts_of(Inputs(spark, base_dir))


def open_prompts(prompts: DataFrame, *replies: DataFrame) -> DataFrame:
    """One prompt for each subject that has no usable reply in any of the ``replies`` tables."""
    subject = ["task", "subject_key"]
    rows = prompts.filter(F.col("subject_key").isNotNull()).groupBy(*subject).agg(F.min("prompt").alias("prompt"))
    for table in replies:
        usable = table.filter(reply_valid_expr(F.col("task"), recover_json_expr(F.col("reply"))))
        rows = rows.join(usable.select(*subject), subject, "left_anti")
    return rows


def collect_in_rounds(prompts: DataFrame, providers: Sequence[Callable[[str], str]], out_dir: str,
                      calls: int = CALLS_A_TASK, policy: RetryPolicy | None = None,
                      sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Replies for every prompt whose subject has no usable reply under ``out_dir`` yet, added there round by round.

    A task asks for about ``calls`` prompts in a round. Returned are all replies under ``out_dir``.
    """
    spark = prompts.sparkSession
    spark.createDataFrame([], REPLY_SCHEMA).write.mode("append").parquet(out_dir)
    still_open = open_prompts(prompts, spark.read.schema(REPLY_SCHEMA).parquet(out_dir))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    number = F.monotonically_increasing_id() % (1 << 33)  # in each partition
    dealt = stored(still_open.repartition(tasks).withColumn("round", F.floor(number / calls)), "open-prompts")
    for (turn,) in dealt.select("round").distinct().orderBy("round").collect():
        part = dealt.filter(F.col("round") == turn).repartition(tasks)
        collect(part, providers, policy, sleep).write.mode("append").parquet(out_dir)
    return spark.read.schema(REPLY_SCHEMA).parquet(out_dir)


def collect_replies(spark: SparkSession, base_dir: str, providers: Sequence[Callable[[str], str]] = (),
                    out_dir: str | None = None) -> DataFrame:
    """Replies of the given providers for every subject of the input folder without a usable stored reply.

    With ``out_dir`` they are gathered there, and a later call goes on from what it holds. Without providers
    nothing is asked.
    """
    inp = Inputs(spark, base_dir)
    if not providers:
        return spark.createDataFrame([], REPLY_SCHEMA)
    return collect_in_rounds(open_prompts(prompts_of(inp), inp.replies), providers,
                             out_dir or scratch_path(spark, "replies"))
