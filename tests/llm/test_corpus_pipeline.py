"""The corpus pipeline keeps one row of each document, whatever its id."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from ingestkit.llm import byte_bpe, passage_quality


@pytest.fixture
def few_ranks(monkeypatch):
    """Single bytes and one pair as the only tokens, so that no rank file is needed."""
    from base64 import b64encode
    lines = b"".join(b64encode(bytes([b])) + f" {b}\n".encode() for b in range(256)) + b64encode(b"wo") + b" 256\n"
    monkeypatch.setattr(byte_bpe, "read_ranks", lambda: lines)


def test_all_stages_over_odd_rows_and_clashing_columns(spark, odd_documents, tmp_path, few_ranks):
    odd = odd_documents.selectExpr("*", "'a' row_key", "'b' text_hash", "'c' copied", "'d' spans", "'e' others",
                                   "'f' removable", "1 share")
    labels = spark.createDataFrame([(4, 1, 0), (6, 1, 0), (7, 0, 0), (8, 1, 0)], "doc_id long, quality int, toxic int")
    for name, docs in (("odd", odd), ("empty", odd.limit(0))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        left = spark.read.parquet(f"{tmp_path}/{name}/documents.parquet")
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
            stage(spark, left, f"{tmp_path}/{name}").write.parquet(f"{tmp_path}/{name}/{number}")
            left = spark.read.parquet(f"{tmp_path}/{name}/{number}")
            assert left.columns == docs.columns
        tokens = corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()
        assert all(row.n_tokens == len(row.token_ids) > 0 for row in tokens)
        assert bool(tokens) == (name == "odd")


def test_repeated_passages_of_fifty_words_go(spark):
    choose = random.Random(9)

    def text(words):
        return " ".join("".join(choose.choices("abcdefghij", k=choose.randint(3, 7))) for _ in range(words))

    passage, clean = text(52), text(200)
    docs = spark.createDataFrame([(1, f"{text(90)} {passage} {text(90)}"), (2, f"{passage} {text(90)}"), (3, clean)],
                                 "doc_id long, text string")
    left = {row.doc_id: row.text for row in corpus_pipeline.remove_repeated_text(spark, docs, "").collect()}
    assert passage not in left[1] and passage not in left[2] and left[3] == clean


def test_every_passage_is_used_in_fitting():
    sizes = np.array([3, passage_quality.BATCH, 2, 7, passage_quality.BATCH * 3, 1])
    batches = passage_quality.batches_of(sizes)
    assert len(batches) > 1 and sorted(np.concatenate(batches).tolist()) == list(range(6))


def test_repeated_rows_and_missing_ids_stay_once(spark, tmp_path):
    # Texts of random words, made up for this test.
    choose = random.Random(7)

    def text(words):
        return " ".join("".join(choose.choices("abcdefghij", k=6)) for _ in range(words))

    twice, nameless = text(100), text(100)
    rows = [(7, twice), (7, twice), (None, nameless), (None, nameless), (8, text(30)), (8, text(30))]
    rows += [(None, text(30)) for _ in range(200)]
    docs = spark.createDataFrame([(*row, "en", "src", len(row[1])) for row in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    once = Counter(set(rows))
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in left.collect()) == once

    left.write.parquet(f"{tmp_path}/left")
    left = corpus_pipeline.remove_repeated_text(spark, spark.read.parquet(f"{tmp_path}/left"), "")
    assert Counter((row.doc_id, row.text) for row in left.collect()) == once

    drawn = Counter((row.doc_id, row.text) for row in corpus_pipeline.draw_mix(spark, left, "").collect())
    assert drawn <= once
    assert 100 < sum(doc_id is None for doc_id, _ in drawn) < 201
