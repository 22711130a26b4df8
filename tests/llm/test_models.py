"""Scores by held-out accuracy, vector search by recall, URL rules by a plain reading."""

import os

import numpy as np

from ingestkit.llm import passage_quality, toxicity, url_rules, vector_search


def accuracy(spark, folder, scores, label):
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = scores.filter("held_out").join(labels, "doc_id").select("predicted", label).collect()
    return sum(row[0] == row[1] for row in rows) / len(rows)


def test_quality_of_held_out_documents(spark, sf001):
    assert accuracy(spark, sf001, passage_quality.document_quality(spark, sf001), "quality") > 0.97


def test_toxicity_of_held_out_documents(spark, sf001):
    assert accuracy(spark, sf001, toxicity.document_toxicity(spark, sf001), "toxic") > 0.94


def test_scores_without_labels_or_texts(spark, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scores = {row.doc_id: row.score for row in passage_quality.with_quality(odd_documents, labels).collect()}
    assert scores[0] == scores[1] == 0 and scores[4] == 0.5
    assert toxicity.toxicity_scores(odd_documents, labels).count() == odd_documents.count()
    assert toxicity.toxicity_scores(odd_documents.limit(0), labels).count() == 0


def test_block_skipping_finds_the_exact_nearest():
    random = np.random.default_rng(0)
    vectors = [{int(t): float(w) for t, w in zip(random.choice(30, 5, False), random.random(5))} for _ in range(700)]
    index = toxicity.ExampleIndex(vectors, 30)
    for query in vectors[:50]:
        scores = [sum(weight * vector.get(term, 0) for term, weight in query.items()) for vector in vectors]
        want = sorted(range(700), key=lambda i: (-round(scores[i], 12), i))[:7]
        assert [example for _, example in index.nearest(query, 7)] == want


def test_vector_search_recall_and_odd_vectors(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, lambda key: key % 50 == 0, 5).collect()
    assert {row.query_id for row in found} == set(range(0, 3000, 50))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 3000, 50):
        scores = unit @ unit[query]
        scores[query] = -2
        hits += len(set(np.argsort(-scores)[:5]) & {row.vec_id for row in found if row.query_id == query})
    assert hits / (60 * 5) >= 0.9
    few = vector_search.nearest_vectors(table.filter("vec_id < 3"), lambda key: key == 0, 5).collect()
    assert sorted(row.rank for row in few) == [1, 2]


def test_longest_fitting_url_rule_wins(spark):
    urls = ["https://www.Example.org/es/1", "http://example.org/en/12", "http://a.org", "http://b.com/de/x?y", "none",
            None, "http://ads.shop.net/", "http://notexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {row.page_id: (row.matched and row.matched.name, row.verdict)
             for row in url_rules.judge_urls(pages, url_rules.SITES + url_rules.PATTERNS).collect()}
    assert found == {0: ("example.org/es/", "block"), 1: ("example.org/en/1", "block"), 2: (None, "allow"),
                     3: ("com/de/", "block"), 4: (None, "allow"), 5: (None, "allow"), 6: ("ads", "block"),
                     7: ("org/", "allow")}
