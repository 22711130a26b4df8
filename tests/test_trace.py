"""Outcomes of landed items against a plain reading of the rules, and against what a run emits."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feed_reference import as_naive_utc, parse_date, table_rows
from ingestkit.functions.text import topic_title_expr
from ingestkit.plans import jobs, news, trace
from ingestkit.sources import payloads as P
from ingestkit.sources.tables import Inputs

AS_OF = datetime(2026, 6, 30, 12)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def _outcomes(inp: Inputs, seen: set[str]) -> Counter:
    """Every row of the item scans with its outcome, decided one after the other in the order of a run."""
    items = []
    feeds = P.scan_rss_news(inp.payloads, inp.sources).drop("description").unionByName(
        P.scan_atom_news(inp.payloads, inp.sources))
    for r in feeds.collect():
        url = None if r.link is None else r.link.strip()
        items.append((0, r, url, parse_date(r.pub_raw, "feed"), bool((r.title or "").strip() and url), True))
    scans = [P.scan_board_jobs(inp.payloads, inp.sources), P.scan_rss_jobs(inp.payloads, inp.sources),
             P.scan_aggregator_jobs(inp.payloads, inp.sources).withColumn("topic", topic_title_expr(F.col("title")))]
    for rows in scans:
        for r in rows.collect():
            url = None if r.url is None else r.url.strip()
            items.append((1, r, url, parse_date(r.date_raw, "job"), True, bool(r.topic) if "topic" in r else True))
    items.sort(key=lambda i: (i[0], i[1].source_rank, as_naive_utc(i[1].fetched_at), i[1].payload_id, i[1].pos))
    found, emitted = Counter(), set()
    for _, row, url, ts, complete, on_topic in items:
        outcome = ("incomplete" if not complete else "stale" if ts and ts < AS_OF - timedelta(hours=24)
                   else "no_url" if not url else "seen" if url in seen else "duplicate" if url in emitted
                   else "emitted" if on_topic else "off_topic")
        if outcome == "emitted":
            emitted.add(url)
        found[row.payload_id, row.pos, row.source_rank, url, outcome] += 1
    return found


def test_outcomes(spark, folder):
    want = _outcomes(Inputs(spark, folder), {r["url"] for r in table_rows(folder, "seen_urls")})
    assert Counter(tuple(r) for r in trace.trace_items(spark, folder, AS_OF).collect()) == want


def test_emitted_items_are_those_of_a_run(spark, sf001):
    inp = Inputs(spark, sf001)
    emitted = [r.url for r in trace.trace_items(spark, sf001, AS_OF).filter("outcome = 'emitted'").collect()]
    run = [r.url for r in news.news_urls(inp, AS_OF).union(jobs.first_postings(inp, AS_OF).select("url")).collect()]
    assert len(emitted) == len(set(emitted)) and set(emitted) == set(run)


def test_item_that_landed_twice_is_emitted_once(spark):
    at = datetime(2026, 6, 30, 11)
    items = spark.createDataFrame(
        [(True, 1, at, 7, 1, "u", at, True, True)] * 2 + [(True, 1, at, 7, 2, "u", at, True, False)],
        "is_posting boolean, source_rank int, fetched_at timestamp, payload_id bigint, pos int, url string, "
        "ts timestamp, complete boolean, on_topic boolean")
    ledger = spark.createDataFrame([("v",), (None,)], "url string")
    outcomes = trace.with_outcomes(items, ledger, AS_OF).collect()
    assert sorted((r.pos, r.outcome) for r in outcomes) == [(1, "duplicate"), (1, "emitted"), (2, "duplicate")]
