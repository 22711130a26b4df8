"""Counts against a plain reading, seats against their exact distribution, and probabilities that add up to one."""

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from ingestkit.llm import language_model
from ingestkit.llm.parcels import by_part, opened


def words_of(text):
    return [*re.split("[ \t\n\x0b\x0c\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "").strip(" \t\n\x0b\x0c\r")), None]


def plain_scores(rows):
    """Made after the description of the counts: (held out, tokens, known tokens, score by counts) per row."""
    held_out = [doc_id is not None and crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows]
    tokens = [[word for word in words_of(text) if word != ""] for _, text in rows]
    counts = Counter(word for words, held in zip(tokens, held_out) if not held for word in words)
    room = sum(counts.values()) + 0.5 * (len(counts) + 1)
    return [(held, len(words), sum(word in counts for word in words),
             round(sum(math.log10((counts[word] + 0.5) / room) for word in words), 6))
            for words, held in zip(tokens, held_out)]


def test_documents(spark, sf001):
    found = language_model.document_probabilities(spark, sf001).collect()
    docs = [tuple(row) for row in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    want = {doc_id: values for (doc_id, _), values in zip(docs, plain_scores(docs))}
    assert {row.doc_id: (row.held_out, row.n_tokens, row.n_known, round(row.base_score, 6)) for row in found} == want
    held_out = [row for row in found if row.held_out]
    assert sum(row.score for row in held_out) > 0.95 * sum(row.base_score for row in held_out)


def test_odd_documents_with_and_without_frequent_words(spark, odd_documents, tmp_path, monkeypatch):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = [(row.doc_id, row.text) for row in odd_documents.collect()]

    def scores():
        found = language_model.document_probabilities(spark, str(tmp_path)).collect()
        got = sorted((row.held_out, row.n_tokens, row.n_known, round(row.base_score, 6)) for row in found)
        assert got == sorted(plain_scores(rows))
        return sorted((row.doc_id or -1, row.n_tokens, row.score) for row in found)

    by_table = scores()
    monkeypatch.setattr(language_model, "HEAD", 256)  # most words must now meet their rows in the join
    by_join = scores()
    assert [row[:2] for row in by_table] == [row[:2] for row in by_join]
    assert [row[2] for row in by_table] == pytest.approx([row[2] for row in by_join], rel=1e-5)


def test_words_without_a_small_number(spark, sf001, monkeypatch):
    def scores():
        return {row.doc_id: row for row in language_model.document_probabilities(spark, sf001).collect()}

    monkeypatch.setattr(language_model, "ROUNDS", 0)  # seats are drawn at random
    named = scores()
    for name, value in (("NAMED", 100), ("HEAD", 256), ("PART", 50_000)):
        monkeypatch.setattr(language_model, name, value)
    unnamed = scores()
    assert named.keys() == unnamed.keys()
    for doc_id, row in named.items():
        other = unnamed[doc_id]
        assert (row.n_tokens, row.n_known, round(row.base_score, 6)) == (
            other.n_tokens, other.n_known, round(other.base_score, 6))
        assert row.score == pytest.approx(other.score, rel=1e-5)


def test_pairs_travel_in_few_bytes(spark, sf001):
    """A row for each pair took about 15 bytes."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    words, names = language_model.name_words(language_model.count_codes(docs))
    pairs = language_model.count_pairs(docs, names, 1).toPandas()
    assert pairs["n"].sum() == words.agg(F.sum("n")).first()[0]
    assert not pairs.duplicated(["context", "word"]).any()
    columns = [pairs[name].to_numpy() for name in ("context", "word", "n")]
    (part, size, parcel), = by_part(columns[1].view(np.uint64), 1, *columns)
    assert (part, size) == (0, len(pairs))
    assert len(parcel) < 5 * size
    assert (opened(parcel, size, 3) == np.stack(columns)).all()


def test_no_documents(spark, odd_documents, tmp_path):
    odd_documents.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert language_model.document_probabilities(spark, str(tmp_path)).count() == 0
    nothing = language_model.fit(odd_documents.limit(0))
    scores = language_model.text_scores(odd_documents.withColumn("held_out", F.lit(True)), nothing).collect()
    assert all(row.n_known == 0 and row.score == pytest.approx(0) for row in scores)


def test_probabilities_of_every_context_add_up_to_one(spark, sf001):
    model = language_model.fit(spark.read.parquet(f"{sf001}/documents.parquet"))
    parent = model.words.agg(F.sum("share")).first()[0] + model.unseen
    assert parent == pytest.approx(1)
    extra = model.pairs.groupBy(F.col("context").alias("word")).agg(
        F.sum(F.col("n") - model.discount * F.col("tables")).alias("extra"))
    contexts = model.words.join(extra, "word", "left").collect()
    assert len(contexts) == model.kinds
    for row in contexts:
        assert (row.extra + row.new_table * parent) / (language_model.STRENGTH + row.n) == pytest.approx(1)


def test_rare_words_are_contexts_of_their_own(spark):
    """Made-up texts: 600 equally frequent words that end alike, each followed by a word of its own."""
    pairs = [(f"left{i}x", f"right{i}y") for i in range(600)]
    docs = spark.createDataFrame([(i, f"{a} {b}", False) for i, (a, b) in enumerate(pairs * 3)],
                                 "doc_id long, text string, held_out boolean")
    asked = spark.createDataFrame([(i, f"{a} {pairs[(i + shift) % 600][1]}", True) for shift in (0, 1)
                                   for i, (a, _) in enumerate(pairs)], docs.schema)
    scores = language_model.text_scores(asked.coalesce(1), language_model.fit(docs)).groupBy("doc_id").agg(
        F.max("score").alias("together"), F.min("score").alias("apart")).collect()
    assert len(scores) == 600
    assert all(row.together > row.apart + 1 for row in scores)


@pytest.mark.parametrize("customers, pull, discount", [(2, 0.1, 0.5), (9, 1.7, 0.6), (64, 30, 0.8), (65, 30, 0.8),
                                                       (500, 0.5, 0.6), (3000, 300, 0.8)])
def test_seats_follow_their_exact_distribution(customers, pull, discount):
    tables = np.arange(customers + 2)
    ways = np.where(tables == 1, 0.0, -np.inf)  # log weight of the seatings so far, by number of tables
    for present in range(1, customers):
        joins = np.log(np.maximum(present - discount * tables, 1e-300)) + ways
        ways = np.logaddexp(np.append(-np.inf, ways[:-1]), joins)
    weights = np.exp(ways + tables * np.log(pull) - (ways + tables * np.log(pull)).max())
    exact = (tables * weights).sum() / weights.sum()
    found = language_model.seat(np.full(20_000, customers), np.full(20_000, float(pull)), discount,
                                np.random.default_rng(1))
    assert found.min() >= 1 and found.max() <= customers
    assert found.mean() == pytest.approx(exact, rel=0.03)
