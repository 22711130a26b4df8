"""Input tables of an ingestion run and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ["payloads", "sources", "seeds", "seen_urls", "replies", "articles", "repo_pages"]

SCHEMAS = {
    "payloads": "payload_id bigint, source_rank int, kind string, url string, listing_date date, "
                "fetched_at timestamp, status int, body string",
    "sources": "source_rank int, source_name string, kind string, employer string, default_location string",
    "seeds": "seed_rank int, seed_name string",
    "seen_urls": "url string, run_id int",
    "replies": "reply_id bigint, task string, subject_key string, provider_rank int, reply string, error string",
    "articles": "fetch_id bigint, url string, status int, fetched_at timestamp, html string",
    "repo_pages": "fetch_id bigint, url string, status int, html string",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<base_dir>/<name>.parquet`` with its declared schema.

    Declaring the schema skips reading file footers to infer it, and a table whose columns drifted
    fails at the scan instead of deep inside a plan.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if name in SCHEMAS:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return spark.read.parquet(path)


@dataclass
class Inputs:
    """Lazily read input tables of one run, all under one folder."""

    spark: SparkSession
    base_dir: str
    _cache: dict = field(default_factory=dict)
    seen_in_buckets: DataFrame | None = None  # seen URLs beyond ``seen_urls``, see `operators.ledger`

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def override(self, **tables: DataFrame) -> "Inputs":
        """A copy with some tables replaced, e.g. the ledger of an earlier run."""
        other = Inputs(self.spark, self.base_dir, dict(self._cache), self.seen_in_buckets)
        other._cache.update(tables)
        return other
