"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestkit.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node that has an edge but is not itself the smallest of its component.

    ``edges`` has two integer columns ``a`` and ``b``. Every pass first ties the larger neighbours of each
    node to the smallest one, then the smaller neighbours likewise, until only stars around the smallest
    nodes are left; the number of passes grows with the logarithm of the longest path. Passes are
    checkpointed in the shared folder, so a lost executor repeats one pass.
    """
    shared_dir(edges.sparkSession)
    links = _ordered(edges.select("a", "b"))
    before = None
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = _ordered(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        tied = links.join(least, "a")
        links = _ordered(tied.select(F.col("b").alias("a"), F.col("least").alias("b"))
                         .union(tied.select("a", "least"))).checkpoint()
        now = links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``a`` to the smaller ``b``."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
