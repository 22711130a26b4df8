"""Stretches of neighbouring rows with the same state, per key and in time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.session import shared_dir


def numbered_runs(rows: DataFrame, keys: Sequence[str], order: Sequence[str], state: Column) -> DataFrame:
    """``rows`` with ``run``, the number (from 1) of the run of equal ``state`` a row is in, and ``starts_run``.

    ``order`` begins with a timestamp and tells the rows of a key apart; null states equal each other. Each key
    is numbered day by day, and the days are then joined up from one summary row each, so a key that holds a
    large share of all rows is spread over as many tasks as it has days.
    """
    shared_dir(rows.sparkSession)
    day = Window.partitionBy(*keys, "_day").orderBy(*order)
    staged = rows.withColumn("_state", F.struct(state.alias("value"))).withColumn("_day", F.to_date(order[0]))
    changes = staged.withColumn("_changed", ~F.lag("_state").over(day).eqNullSafe(F.col("_state")))
    local = changes.withColumn("_local", F.sum(F.col("_changed").cast("long")).over(day)).checkpoint()

    at = F.struct(*order)
    days = local.groupBy(*keys, "_day").agg(
        F.min_by("_state", at).alias("first"), F.max_by("_state", at).alias("last"), F.max("_local").alias("runs"))
    by_day = Window.partitionBy(*keys).orderBy("_day")
    joined = days.withColumn("_goes_on", F.lag("last").over(by_day).eqNullSafe(F.col("first")))
    so_far = F.sum(F.col("runs") - F.col("_goes_on").cast("long")).over(by_day)
    offsets = joined.select(*keys, "_day", "_goes_on", (so_far - F.col("runs")).alias("_offset"))

    starts = F.col("_changed") & ~((F.col("_local") == 1) & F.col("_goes_on"))
    return local.join(offsets, [*keys, "_day"]).select(
        *rows.columns, (F.col("_local") + F.col("_offset")).alias("run"), starts.alias("starts_run"))


def next_starts(numbered: DataFrame, keys: Sequence[str], time: str, name: str) -> DataFrame:
    """``keys, run, <name>``: when the run after each run begins; the last run of a key has no row."""
    return numbered.filter(F.col("starts_run") & (F.col("run") > 1)).select(
        *keys, (F.col("run") - 1).alias("run"), F.col(time).alias(name))
