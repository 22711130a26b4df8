"""From raw documents to token ids of a training mix, one stored stage after the other.

Every stage takes what the one before kept and returns documents with the same columns; the last returns token
ids. Stages are written as Parquet and read again, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm import byte_bpe, passage_quality, repeated_text, simhash, source_mix
from ingestkit.llm.tables import packed, read_corpus_table, unpacked
from ingestkit.session import scratch_path, stored

REPEATED_BYTES = 250  # about fifty short words


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Packed ``docs`` stored with a ``row_key`` each, which tells rows apart whose ids are equal or missing."""
    return stored(packed(docs).withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scores = passage_quality.with_quality(packed(docs), read_corpus_table(spark, sf_dir, "labels"))
    return unpacked(scores.filter(F.col("score") >= passage_quality.KEEP_FROM), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id; missing ids come last."""
    keyed = with_row_keys(docs)
    groups = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), shingle_words=3, max_bits=3)
    members = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(
        keyed.select("row_key", "doc_id"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return unpacked(keyed.join(kept, "row_key", "left_semi"), docs.columns)


def remove_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of `REPEATED_BYTES` or more that occur more than once."""
    return repeated_text.without_repeats(docs, REPEATED_BYTES)


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics have their wanted shares."""
    keyed = with_row_keys(docs)
    drawn = source_mix.mix(keyed.select("row_key", "doc_id", "text", "others.source", "others.lang"), keys=["row_key"])
    return unpacked(keyed.join(drawn.select("row_key"), "row_key", "left_semi"), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with how many there are."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", remove_repeated_text),
    ("source mix", draw_mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
