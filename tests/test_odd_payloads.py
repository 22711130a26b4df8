"""Payloads with odd items or trailing text, long replies, many seeds: made up for these tests."""

import json

import pytest
from ingestkit.functions.replies import recover_json_expr
from ingestkit.operators import resolve
from ingestkit.sources import payloads as P
from pyspark.sql import functions as F


def landed(spark, kind, body):
    return spark.createDataFrame([(1, 1, kind, None, None, 200, body)], "payload_id long, source_rank int, kind string, "
                                 "listing_date date, fetched_at timestamp, status int, body string")


@pytest.mark.parametrize("kind, url", [("board", "absolute_url"), ("aggregator", "url")])
def test_a_bad_posting_spoils_only_itself(spark, kind, url):
    rows = landed(spark, kind, json.dumps({"jobs": [{url: "a"}, "oops", {url: "b"}]}))
    assert [(r.pos, r.url) for r in P.job_items(rows).orderBy("pos").collect()] == [(1, "a"), (3, "b")]
    assert P.source_errors(rows).count() == 0


def test_an_odd_author_spoils_only_itself(spark):
    rows = landed(spark, "daily_papers", '[{"paper": {"id": "1", "authors": ["Ann", {"name": "Bo"}]}}]')
    assert P.scan_daily_papers(rows).first().authors == [None, "Bo"]


@pytest.mark.parametrize("kind, body", [
    ("directory", "[] oops"), ("board", '{"jobs": []} {"jobs": []}'), ("rss", "<rss><channel></channel></rss><oops"),
    ("atom", "<feed></feed>oops")])
def test_text_after_the_document_is_malformed(spark, kind, body):
    assert [r.reason for r in P.source_errors(landed(spark, kind, body)).collect()] == ["malformed"]


def test_long_replies_are_recovered(spark):
    reply = json.dumps({"a": "x" * 300_000, "b": "\\" * 300_000})
    found = spark.createDataFrame([(reply,)], "reply string").select(recover_json_expr(F.col("reply"))).first()[0]
    assert json.loads(found) == json.loads(reply)


def test_any_number_of_seeds(spark):
    seeds = spark.range(60_000).selectExpr("cast(id as int) as seed_rank", "concat('Acme Works ', id) as seed_name")
    names = spark.createDataFrame([("acme works 59999",), ("Acme Workz 31234",)], "raw_name string")
    assert resolve.match_exact(names, seeds).first().seed_rank == 59_999
    found = {r.raw_name: r.canonical_name for r in resolve.resolve_names(names, seeds).collect()}
    assert found == {"acme works 59999": "Acme Works 59999", "Acme Workz 31234": "Acme Works 31234"}
