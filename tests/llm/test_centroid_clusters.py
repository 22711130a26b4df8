"""Clusters equal those of a plain k-means that measures every distance in every round."""

import math
from hashlib import sha256

import numpy as np

from ingestkit.llm import centroid_clusters


def plain_clusters(vectors, count, rounds):
    order = sorted(vectors, key=lambda i: sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:count]]

    def assigned():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
                for i, v in vectors.items()}

    for _ in range(rounds):
        found = assigned()
        for k in range(len(centroids)):
            if own := [vectors[i] for i in vectors if found[i][1] == k]:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (k, d) for i, (d, k) in assigned().items()}, centroids


def test_clusters_equal_a_plain_reading(spark, tmp_path):
    random = np.random.default_rng(3)
    middles = random.normal(size=(9, 64))
    rows = {i: (middles[i % 9] * 0.2 + random.normal(size=64) * 0.15).tolist() for i in range(700)}
    rows |= {i: rows[0] for i in range(700, 760)}  # many copies of one vector, all equally near
    odd = [(1000, None), (1001, [0.1] * 63), (1002, [math.nan] * 64), (1003, [None] * 64), (1004, [1e300] * 64)]
    (spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>")
     .selectExpr("*", "'x' cluster", "1 parts").write.parquet(f"{tmp_path}/embeddings.parquet"))
    found = centroid_clusters.embedding_clusters(spark, str(tmp_path)).collect()
    want, centroids = plain_clusters({i: [math.floor(64 * x) for x in v] for i, v in rows.items()}, 16, 3)
    assert {row.vec_id: (row.cluster, row.distance) for row in found} == want
    assert {row.inertia for row in found} == {sum(d for _, d in want.values())}
    for row in found:
        assert row.cluster_inertia == sum(d for k, d in want.values() if k == row.cluster)
        assert row.centroid_sha256 == sha256(",".join(map(str, centroids[row.cluster])).encode()).hexdigest()


def test_bounds_save_measurements(monkeypatch):
    random = np.random.default_rng(0)
    points = np.concatenate([random.integers(-5, 5, (200, 8)) + 100 * k for k in range(6)])
    places = np.stack([points[::200], points[::200] + 1])
    measured = []
    plain = centroid_clusters._measure
    monkeypatch.setattr(centroid_clusters, "_measure", lambda p, c: measured.append(len(p)) or plain(p, c))
    cluster, known = np.zeros(1200, int), np.zeros((1200, 6))
    since = np.full((1200, 6), -1, np.int8)
    cluster, _ = centroid_clusters.nearest(points, cluster, known, since, places[:1])
    assert sum(measured) == 7200
    measured.clear()
    centroid_clusters.nearest(points, cluster, known, since, places)
    assert sum(measured) == 1200


def test_few_and_no_vectors(spark, tmp_path):
    table = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64), (None, [0.1] * 64)],
                                  "vec_id long, embedding array<float>")
    table.write.parquet(f"{tmp_path}/few/embeddings.parquet")
    few = centroid_clusters.embedding_clusters(spark, f"{tmp_path}/few").collect()
    assert sorted((row.vec_id or 0, row.distance) for row in few) == [(0, 0), (1, 0), (1, 0)]
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    none = centroid_clusters.embedding_clusters(spark, f"{tmp_path}/none")
    assert none.count() == 0 and none.columns == ["vec_id", "cluster", "distance", *centroid_clusters.SUMMARY]
