"""Stored model replies: recovery, validation and first valid reply per subject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.functions.replies import recover_json_expr, remote_flag_expr, reply_fields, reply_valid_expr


def recovered(replies: DataFrame) -> DataFrame:
    return replies.select("reply_id", "task", "subject_key", "provider_rank",
                          recover_json_expr(F.col("reply")).alias("json"))


def validated(replies: DataFrame) -> DataFrame:
    """Recovered replies with ``valid``, typed ``is_remote`` and the reply fields as text."""
    rec = recovered(replies).filter(F.col("json").isNotNull())
    fields = reply_fields(F.col("json"))
    return rec.select(
        "reply_id", "task", "subject_key", "provider_rank", "json",
        reply_valid_expr(F.col("task"), F.col("json")).alias("valid"),
        F.when(F.col("task") == "job", remote_flag_expr(fields["is_remote"])).alias("is_remote"),
        fields.alias("fields"),
    )


def first_valid(replies: DataFrame, task: str | None = None) -> DataFrame:
    """Per (task, subject_key), the valid reply of the lowest provider_rank, ties by lowest reply_id."""
    valid = validated(replies).filter(F.col("valid"))
    if task is not None:
        valid = valid.filter(F.col("task") == task)
    best = valid.groupBy("task", "subject_key").agg(
        F.min(F.struct("provider_rank", "reply_id", "is_remote", "fields")).alias("b"))
    return best.select("task", "subject_key", F.col("b.provider_rank").alias("provider_rank"),
                       F.col("b.reply_id").alias("reply_id"), F.col("b.is_remote").alias("is_remote"),
                       F.col("b.fields").alias("fields"))
