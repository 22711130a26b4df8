"""Nearest vectors by cosine through an inverted multi-index.

Each half of a vector is quantised on its own, so that a few centroids per half make many cells. A query visits
cells in the order of the summed distances of its halves to the two centroids, taken from a heap, until they
hold enough vectors; those are compared exactly. The cells of one centroid of the first half meet their
queries in one task; where they hold very many vectors they are split, and the queries go to every part.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.tables import map_batches, read_corpus_table
from ingestkit.session import ship_package

TRAINING_ROWS = 20_000   # vectors that the centroids are fitted on, at most; all vectors are indexed
CENTROIDS = 32           # per half
VISITED = 0.6            # share of all vectors that the cells visited by a query hold at least
PART = 20_000            # vectors compared in one task


def usable(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """``key, vector`` in double precision, without null and zero vectors and those with null or non-finite parts."""
    value = F.col(column).cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(key).alias("key"), value.alias("vector"))
            .filter(F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)))


def centroids_of(points: np.ndarray, count: int) -> np.ndarray:
    """k-means, started from points spread by a fixed random choice."""
    random = np.random.default_rng(1)
    centers = points[random.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(15):
        nearest = _distances(points, centers).argmin(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centers))[:, None]
        centers = np.where(sizes > 0, sums / np.maximum(sizes, 1), centers)
    return centers


def _distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centers.T + (centers**2).sum(axis=1)


class MultiIndex:
    """Centroids of both halves of unit vectors, and how many vectors each pair's cell holds."""

    def __init__(self, sample: np.ndarray):
        self.middle = sample.shape[1] // 2
        unit = self.unit(sample)
        self.halves = [centroids_of(half, CENTROIDS) for half in (unit[:, :self.middle], unit[:, self.middle:])]
        self.counts = np.zeros([len(half) for half in self.halves], dtype=np.int64)

    @staticmethod
    def unit(vectors: np.ndarray) -> np.ndarray:
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))

    def half_distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        unit = self.unit(vectors)
        return [_distances(part, centers) for part, centers in
                zip((unit[:, :self.middle], unit[:, self.middle:]), self.halves)]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (distances.argmin(axis=1) for distances in self.half_distances(vectors))
        return first * len(self.halves[1]) + second

    def visited(self, first: np.ndarray, second: np.ndarray, enough: float) -> list[int]:
        """Filled cells by summed distance to a query's halves, until they hold ``enough`` vectors."""
        rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        heap, held, cells = [(first[rows[0]] + second[columns[0]], 0, 0)], 0, []
        while heap and held < enough:
            _, i, j = heapq.heappop(heap)
            if count := int(self.counts[rows[i], columns[j]]):
                cells.append(int(rows[i]) * len(second) + int(columns[j]))
                held += count
            if j + 1 < len(columns):
                heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
        return cells


def cosines(queries: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Cosines of rows with rows, each computed alone, so that equal vectors get equal values."""
    sizes = np.sqrt((queries**2).sum(axis=-1)) * np.sqrt((vector**2).sum(axis=-1))
    return (queries * vector).sum(axis=-1) / sizes


def _stacked(column) -> np.ndarray:
    return np.array(column.to_pylist() if isinstance(column, pa.Array) else column.tolist(), dtype=np.float64)


def nearest_vectors(vectors: DataFrame, is_query, count: int, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``query_id, rank, <key>, score``: for each query row the ``count`` nearest found, ties to the smaller key.

    ``is_query`` is a condition on ``key``. All usable vectors but the query's own are candidates; with fewer
    than ``count`` of them all are returned. Null, zero and non-finite vectors take no part. Vectors must be of
    one length. Repeated rows of one key are each a candidate for others, never for their own key.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = usable(vectors, key, column)
    sample = rows.orderBy(F.xxhash64("key"), "key").limit(TRAINING_ROWS).select("vector").toPandas()
    out = f"query_id long, rank int, {key} long, score double"
    if sample.empty:
        return spark.createDataFrame([], out)
    index = MultiIndex(_stacked(sample["vector"]))

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        cells = index.cells(_stacked(batch["vector"])).astype(np.int32)
        return pa.RecordBatch.from_arrays([batch["key"], batch["vector"], pa.array(cells)], ["key", "vector", "cell"])

    placed = map_batches(rows, place, "key long, vector array<double>, cell int")
    for cell, held in placed.groupBy("cell").count().collect():  # one row per pair of centroids at most
        index.counts.ravel()[cell] = held
    parts = np.maximum(1, -(-index.counts.sum(axis=1) // PART)).tolist()
    enough = max(VISITED * index.counts.sum(), 20.0 * count)

    def visit(batch: pa.RecordBatch) -> pa.RecordBatch:
        first, second = index.half_distances(_stacked(batch["vector"]))
        at, rows, part, cells = [], [], [], []
        for query, distances in enumerate(zip(first, second)):
            found = np.array(index.visited(*distances, enough))
            for row in np.unique(found // second.shape[1]).tolist():
                for p in range(parts[row]):
                    at.append(query)
                    rows.append(row)
                    part.append(p)
                    cells.append(found[found // second.shape[1] == row].tolist())
        return pa.RecordBatch.from_arrays(
            [batch["key"].take(pa.array(at)), batch["vector"].take(pa.array(at)), pa.array(rows, pa.int32()),
             pa.array(part, pa.int32()), pa.array(cells, pa.list_(pa.int32()))], ["key", "vector", "row", "part", "cells"])

    def compare(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(entries):
            entries = entries.sort_values("key")
            keys, held, cell = entries["key"].to_numpy(), _stacked(entries["vector"]), entries["cell"].to_numpy()
            unit = MultiIndex.unit(held)
            for query, vector, cells in zip(queries["key"], queries["vector"], queries["cells"]):
                vector = np.array(vector)
                visited = np.zeros(index.counts.size, dtype=bool)
                visited[cells] = True
                rough = unit @ MultiIndex.unit(vector[None])[0]
                rough[(keys == query) | ~visited[cell]] = -np.inf
                least = np.partition(rough, -count)[-count] if len(rough) > count else -2
                close = np.flatnonzero(rough >= max(least - 1e-9, -2))
                exact = cosines(held[close], vector)
                best = np.lexsort((keys[close], -exact))[:count]
                found.append(pd.DataFrame({"query_id": query, "found": keys[close][best], "score": exact[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "found": [], "score": []})

    split = F.element_at(F.array(*map(F.lit, parts)), F.col("row") + 1)
    entries = placed.withColumn("row", F.floor(F.col("cell") / index.counts.shape[1]).cast("int")).withColumn(
        "part", F.pmod(F.xxhash64("key"), split).cast("int"))
    queries = map_batches(rows.filter(is_query(F.col("key"))), visit,
                          "key long, vector array<double>, row int, part int, cells array<int>")
    found = queries.groupBy("row", "part").cogroup(entries.groupBy("row", "part")).applyInPandas(
        compare, "query_id long, found long, score double")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("below"), "found"))), 1, count).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.found").alias(key), (-F.col("hit.below")).alias("score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth embedding among all the others."""
    return nearest_vectors(read_corpus_table(spark, base_dir, "embeddings"), lambda key: key % 50 == 0, 5)
