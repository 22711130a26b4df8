"""The ledger of URLs emitted by earlier runs: one partition per run, and older runs together in buckets by URL.

A run looks its URLs up in all of the ledger, which only grows. Once enough runs have gathered they are written
again, with all before them, as one table in buckets of URLs. A join by URL then moves the run's own rows to
those buckets and leaves the ledger where it lies. Nothing is deleted: a list of versions names the last one
that was written in full.
"""

from __future__ import annotations

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ingestkit.sources.tables import Inputs

LEDGER_SCHEMA = "url string, run_id int"
VERSION_SCHEMA = "through int, buckets int, path string"
RUNS_APART = 20  # runs with a partition of their own before they are put into buckets


def _read(spark: SparkSession, path: str | None, schema: str) -> DataFrame:
    """A Parquet folder; a missing one is empty, a corrupt one raises."""
    empty = spark.createDataFrame([], schema)
    if not path:
        return empty
    try:
        return spark.read.schema(schema).parquet(path).select(*empty.columns)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return empty
        raise


def read_ledger(spark: SparkSession, ledger_dir: str | None) -> DataFrame:
    """Ledger rows written by earlier runs; a missing ledger is empty, a corrupt one raises."""
    return _read(spark, ledger_dir, LEDGER_SCHEMA)


def bucketed_ledger(spark: SparkSession, ledger_dir: str | None) -> tuple[DataFrame | None, int]:
    """The runs kept in buckets, and the last run among them; none and -1 if there are none yet."""
    versions = _read(spark, f"{ledger_dir}-buckets/versions" if ledger_dir else None, VERSION_SCHEMA)
    last = versions.orderBy(F.desc("through")).first()
    if last is None:
        return None, -1
    name = f"ledger_{sha256(last.path.encode()).hexdigest()[:16]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({LEDGER_SCHEMA}) USING parquet CLUSTERED BY (url) SORTED BY (url) "
              f"INTO {last.buckets} BUCKETS LOCATION '{last.path}'")
    return spark.table(name), last.through


def compact_ledger(spark: SparkSession, ledger_dir: str, runs_apart: int = RUNS_APART) -> bool:
    """Put all runs into buckets if ``runs_apart`` or more lie outside them; tells whether it did.

    A version counts once it is on the list, which is written last, so a failed attempt leaves the one before.
    """
    old, through = bucketed_ledger(spark, ledger_dir)
    new = read_ledger(spark, ledger_dir).filter(F.col("run_id") > through)
    runs, last = new.agg(F.count_distinct("run_id"), F.max("run_id")).first()
    if runs < runs_apart or not runs:
        return False
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{ledger_dir}-buckets/{uuid4().hex}"
    name = f"ledger_{sha256(path.encode()).hexdigest()[:16]}"
    rows = new.distinct() if old is None else old.unionByName(new.distinct())
    (rows.repartition(buckets, "url").write.bucketBy(buckets, "url").sortBy("url").option("path", path)
     .format("parquet").saveAsTable(name))
    spark.createDataFrame([(last, buckets, path)], VERSION_SCHEMA).write.mode("append").parquet(
        f"{ledger_dir}-buckets/versions")
    return True


def merged_ledger(*ledgers: DataFrame) -> DataFrame:
    """One row per URL with the smallest run_id under which it appears."""
    rows = ledgers[0]
    for other in ledgers[1:]:
        rows = rows.unionByName(other)
    return rows.groupBy("url").agg(F.min("run_id").cast("int").alias("run_id"))


def write_ledger_partition(urls: DataFrame, ledger_dir: str, run_id: int, emitter: str = "run") -> None:
    """Overwrite exactly what ``emitter`` (a whole run, or one table's job) wrote under this run_id."""
    urls.select("url").distinct().write.mode("overwrite").parquet(f"{ledger_dir}/run_id={int(run_id)}/emitter={emitter}")


def with_ledger(inp: Inputs, ledger_dir: str | None, run_id: int | None) -> tuple[Inputs, int]:
    """Inputs whose seen URLs include the ledger's, and the id of this run (one more than the largest by default).

    URLs that this very run wrote before are left out, so a replay sees what the first attempt saw.
    """
    seen = inp.seen_urls.select("url", F.col("run_id").cast("int").alias("run_id"))
    old, through = bucketed_ledger(inp.spark, ledger_dir)
    earlier = read_ledger(inp.spark, ledger_dir).filter(F.col("run_id") > through)
    if run_id is None:
        last = seen.unionByName(earlier).agg(F.max("run_id")).first()[0]
        run_id = 1 + max(last or 0, through, 0)
    others = F.col("run_id") != int(run_id)
    inp = inp.override(seen_urls=seen.unionByName(earlier.filter(others)))
    inp.seen_in_buckets = None if old is None else old.filter(others)
    return inp, int(run_id)
