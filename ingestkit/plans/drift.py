"""Which fields each source's records carry from day to day, to notice renamed, dropped and retyped ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.fields import field_shapes
from ingestkit.session import ship_package, stored, utc_date
from ingestkit.sources import payloads as P
from ingestkit.sources.tables import Inputs


def daily_fields(payloads: DataFrame) -> DataFrame:
    """``source_rank, day, field, n, types``: records that fill a field; under the null field, all records.

    Payloads that failed to fetch or to parse take no part. Every payload is summed up in its own task, so what is
    shuffled has one row per payload and field.
    """
    ship_package(payloads.sparkSession)
    # As in `source_errors`, the generator keeps the null filter from parsing every body twice.
    reason = P.error_reason(F.col("kind"), F.col("status"), F.col("body"))
    sound = P.fetched_kinds(payloads, P.KINDS).select(
        "source_rank", "fetched_at", "kind", "body", F.explode_outer(F.array(reason)).alias("reason")).filter(
        F.col("reason").isNull())
    fields = sound.select("source_rank", utc_date(F.col("fetched_at")).alias("day"),
                          F.inline(field_shapes("kind", "body")))
    return fields.groupBy("source_rank", "day", "field").agg(
        F.sum("n").alias("n"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"))


def field_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, day with records and field that the source ever carries: records, those that fill it, its types.

    A field that is dropped has zeros and no types from then on, as a new one has before.
    """
    found = stored(daily_fields(Inputs(spark, base_dir).payloads), "daily-fields")
    days = found.filter(F.col("field").isNull() & (F.col("n") > 0)).select(
        "source_rank", "day", F.col("n").alias("records"))
    fields = found.filter(F.col("field").isNotNull())
    every_day = days.join(fields.select("source_rank", "field").distinct(), "source_rank")
    return every_day.join(fields, ["source_rank", "day", "field"], "left").select(
        "source_rank", "day", "field", "records", F.coalesce("n", F.lit(0)).alias("filled"),
        F.coalesce("types", F.array().cast("array<string>")).alias("types"))
