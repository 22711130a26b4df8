"""Reading corpus tables and handing whole texts to Python in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.session import ship_package


def read_corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id, text, others``: all other columns in one, so that columns added later clash with none."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("0"), *others).alias("others"))


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that `packed` rows had before."""
    return rows.select(*[F.col(name) if name in ("doc_id", "text") else F.col("others").getField(name).alias(name)
                         for name in columns])


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8; a null is an empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def map_batches(rows: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``step`` to each Arrow batch of ``rows``; tasks hold one batch at a time."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield step(batch)

    return rows.mapInArrow(run, schema)


def is_held_out(doc_id) -> Column:
    """The fifth of documents whose labels are kept for measuring: crc32 of the id's text divisible by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled documents that are not held out.

    They are picked by a hash of the id, so the same ones each time, whatever the layout of the tables.
    """
    picked = (labels.filter(F.col(label).isin(0, 1) & ~is_held_out(F.col("doc_id")))
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
