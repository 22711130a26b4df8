"""Shared table operators: keep-first, consecutive ordinals, ledger anti-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ingestkit.functions.text import strip_ws
from ingestkit.session import shared_dir


def keep_first(df: DataFrame, key: str | Column, order: Sequence[str], carry: Sequence[str],
               key_name: str = "key") -> DataFrame:
    """One row per key: the row first in ``order``, with its ``carry`` columns.

    The order columns must identify a row uniquely, so ``min(struct(order..., carry...))`` picks exactly
    the first row. It is an ordinary aggregate, so each task combines its rows before the shuffle and a
    hot key costs one partial row per task.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    fields = list(order) + [c for c in carry if c not in order]
    best = df.groupBy(key_col.alias(key_name)).agg(F.min(F.struct(*fields)).alias("_first"))
    return best.select(key_name, *[F.col(f"_first.{c}").alias(c) for c in fields])


def ordinal(df: DataFrame, order: Sequence[str], name: str = "seq") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without funnelling them through one task.

    Rows are range-partitioned and sorted inside each partition; each row's position in its partition
    comes from ``monotonically_increasing_id`` and the partition offsets from a per-partition count,
    a table with one row per partition. The sorted rows are checkpointed first so that both uses see
    the same partitioning.
    """
    ranged = (
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    )
    shared_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_pid").select(
        "*", (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).alias(name))
    return numbered.drop("_pid", "_local", "_offset")


def trimmed_url(col: Column) -> Column:
    return strip_ws(col)


def drop_seen(rows: DataFrame, url_col: str, *ledgers: DataFrame | None) -> DataFrame:
    """Rows whose trimmed URL is non-empty and in no earlier run's ledger; ``url`` holds the trimmed URL.

    A ledger grows with every run, so it is not broadcast blindly: Spark broadcasts it only when its measured
    size is under the join threshold, and otherwise runs a sort-merge anti join. One that lies in buckets of
    URLs is then neither moved nor sorted. Repeated ledger rows change nothing.
    """
    kept = rows.withColumn("url", trimmed_url(F.col(url_col))).filter(F.col("url") != "")
    for ledger in ledgers:
        if ledger is not None:
            seen = ledger.select(F.col("url").alias("_seen"))
            kept = kept.join(seen, kept["url"] == seen["_seen"], "left_anti")
    return kept
