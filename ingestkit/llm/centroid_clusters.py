"""Exact k-means over integer vectors that remembers where centroids have been.

A vector keeps, for every centroid, the distance measured last and the round of that measurement. As all
earlier places of the centroids are kept too, the old distance less the straight way from the centroid's place
then to its place now is a lower bound on today's distance. A centroid that wanders back and forth loosens it
far less than the sum of its steps would. Only centroids whose bound does not rule them out are measured again.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.tables import map_batches, read_corpus_table
from ingestkit.session import stored

LARGEST = 1 << 26  # components up to this size keep the squared distance of 64 of them within a long
SLACK = 1e-9       # relative room for rounding when a bound is compared


def integer_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id, parts``: every component x as the integer floor(scale * x).

    Left out are null vectors, those without exactly ``size`` components, and those with a component that is
    null, not finite, or so large that squared distances would not fit in a long. Repeated rows stay.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    odd = F.exists("scaled", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > LARGEST))
    return (vectors.select("vec_id", scaled.alias("scaled")).filter((F.size("scaled") == size) & ~odd)
            .select("vec_id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("parts")))


def first_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The ``count`` vectors, or all if there are fewer, whose seeded id hashes lowest."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = points.orderBy(order, "parts").limit(count).select("parts").collect()
    return np.array([row.parts for row in rows], dtype=np.int64)


def _measure(parts: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return ((parts - centroid) ** 2).sum(axis=1)


def nearest(parts: np.ndarray, cluster: np.ndarray, known: np.ndarray, since: np.ndarray,
            places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster and squared distance of each vector; updates ``known`` distances and the rounds they date from.

    ``places`` holds the centroids of every round so far, the last one being today's; ``since`` is -1 where a
    distance was never measured. Of equally near centroids the one with the smaller number wins.
    """
    today = len(places) - 1
    moved = np.sqrt(((places - places[-1]).astype(float) ** 2).sum(axis=2))
    squared = np.full(known.shape, np.iinfo(np.int64).max)
    own = np.zeros(len(parts), dtype=np.int64)
    for k in np.unique(cluster):
        rows = np.flatnonzero(cluster == k)
        own[rows] = squared[rows, k] = _measure(parts[rows], places[-1, k])
        known[rows, k], since[rows, k] = np.sqrt(own[rows]), today
    limit = np.sqrt(own) * (1 + SLACK) + SLACK
    for k in range(known.shape[1]):
        bound = np.where(since[:, k] < 0, -1, known[:, k] - moved[since[:, k], k])
        rows = np.flatnonzero((bound * (1 - SLACK) <= limit) & (cluster != k))
        squared[rows, k] = _measure(parts[rows], places[-1, k])
        known[rows, k], since[rows, k] = np.sqrt(squared[rows, k]), today
    cluster = squared.argmin(axis=1)
    return cluster, squared[np.arange(len(parts)), cluster]


STATE = pa.schema([("vec_id", pa.int64()), ("parts", pa.list_(pa.int32())), ("cluster", pa.int32()),
                   ("distance", pa.int64()), ("known", pa.list_(pa.float64())), ("since", pa.list_(pa.int8()))])


def assign(points: DataFrame, places: np.ndarray) -> DataFrame:
    """One round: ``points`` with their nearest centroid, its squared distance and the renewed bounds."""
    count = places.shape[1]

    def column(batch: pa.RecordBatch, name: str, kind: type) -> np.ndarray:
        return np.array(batch[name].flatten(), dtype=kind).reshape(batch.num_rows, -1)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = column(batch, "parts", np.int64)
        if "cluster" in batch.schema.names:
            cluster, known = np.array(batch["cluster"]), column(batch, "known", float)
            since = column(batch, "since", np.int8)
        else:
            cluster, known = np.zeros(len(parts), np.int32), np.zeros((len(parts), count))
            since = np.full((len(parts), count), -1, np.int8)
        cluster, distance = nearest(parts, cluster, known, since, places)
        ends = pa.array(np.arange(0, known.size + 1, count, dtype=np.int32))
        return pa.RecordBatch.from_arrays(
            [batch["vec_id"], batch["parts"], pa.array(cluster.astype(np.int32)), pa.array(distance),
             pa.ListArray.from_arrays(ends, pa.array(known.ravel())),
             pa.ListArray.from_arrays(ends, pa.array(since.ravel()))], STATE.names)

    return map_batches(points, step, "vec_id long, parts array<int>, cluster int, distance long, "
                                     "known array<double>, since array<tinyint>")


def cluster_vectors(points: DataFrame, centroids: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, parts, cluster, distance`` after ``rounds`` of k-means from the given centroids, and the last ones.

    A centroid moves to the componentwise floor of its vectors' mean; one without vectors stays. Each round is
    stored, so that a lost executor costs part of one; the driver holds only the centroids and their sums.
    """
    places = centroids[None]
    size = centroids.shape[1]
    state = stored(assign(points, places), "clusters")
    for _ in range(rounds):
        sums = state.groupBy("cluster").agg(F.count("cluster"), *[F.sum(F.col("parts")[i]) for i in range(size)])
        moved = places[-1].copy()
        for cluster, count, *total in sums.collect():
            moved[cluster] = [part // count for part in total]
        places = np.concatenate([places, moved[None]])
        state = stored(assign(state, places), "clusters")
    return state.select("vec_id", "parts", "cluster", "distance"), places[-1]


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster, distance and the inertia of every embedding of 64 components, over 16 centroids and three rounds."""
    points = integer_vectors(read_corpus_table(spark, base_dir, "embeddings"), size=64, scale=64)
    start = first_centroids(points, 16, seed=1)
    summary = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(start):
        return (points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
                .join(spark.createDataFrame([], summary), "cluster").select("vec_id", "cluster", "distance", *SUMMARY))
    found, centroids = cluster_vectors(points, start, rounds=3)
    inertia = dict(map(tuple, found.groupBy("cluster").agg(F.sum("distance")).collect()))
    total = sum(inertia.values())
    rows = [(k, inertia[k], total, sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
            for k in inertia]
    return (found.join(F.broadcast(spark.createDataFrame(rows, summary)), "cluster")
            .select("vec_id", "cluster", "distance", *SUMMARY))


SUMMARY = ["cluster_inertia", "inertia", "centroid_sha256"]
