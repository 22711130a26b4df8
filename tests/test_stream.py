"""The incremental stream: every URL once, and a restart from the checkpoint repeats and loses nothing."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from ingestkit.sources.tables import SCHEMAS, Inputs
from ingestkit.streaming import new_items
from ingestkit.streaming.new_items import run_stream


def _land(payloads, landing, lo, hi):
    """Write the payloads fetched in [lo, hi) as one file, the way a landing job would."""
    part = payloads.filter((F.col("fetched_at") >= F.lit(lo)) & (F.col("fetched_at") < F.lit(hi)))
    part.coalesce(1).write.mode("append").parquet(landing)


def test_restart_emits_each_url_once(spark, sf0001):
    inp = Inputs(spark, sf0001)
    payloads = inp.payloads
    root = tempfile.mkdtemp(prefix="stream-test-")
    cuts = ["2026-01-01", "2026-06-15", "2026-06-22", "2027-01-01"]

    # One stream over three arrivals, in one go.
    for lo, hi in zip(cuts, cuts[1:]):
        _land(payloads, f"{root}/once/landing", lo, hi)
    once = run_stream(spark, f"{root}/once/landing", inp, f"{root}/once/out").collect()

    # The same arrivals, with the stream stopped after the first two and restarted from its checkpoint.
    for lo, hi in zip(cuts[:3], cuts[1:3]):
        _land(payloads, f"{root}/twice/landing", lo, hi)
    run_stream(spark, f"{root}/twice/landing", inp, f"{root}/twice/out")
    _land(payloads, f"{root}/twice/landing", cuts[2], cuts[3])
    twice = run_stream(spark, f"{root}/twice/landing", inp, f"{root}/twice/out").collect()

    urls = [r.url for r in twice]
    assert len(urls) == len(set(urls)) > 0
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))


def test_batching_does_not_change_what_is_emitted(spark, sf0001):
    # Payloads made up for this test: items fresh when fetched, days before the last payload, and shared URLs.
    def rss(*items):
        return "<rss><channel>" + "".join(
            f"<item><title>{link}</title><link>http://x.test/{link}</link><pubDate>{date}</pubDate></item>"
            for link, date in items) + "</channel></rss>"

    def board(*items):
        return json.dumps({"jobs": [{"absolute_url": f"http://x.test/{link}", "updated_at": date, "title": "Engineer",
                                     "location": "Remote", "content": ""} for link, date in items]})

    bodies = [
        ("rss", 1, rss(("a", "Mon, 01 Jun 2026 06:00:00 GMT"), ("old", "Wed, 20 May 2026 06:00:00 GMT"))),
        ("board", 3, board(("a", "2026-06-03T06:00:00Z"), ("b", "2026-06-03T06:00:00Z"))),
        ("board", 10, board(("c", "2026-06-10T06:00:00Z"), ("d", "2026-06-08T06:00:00Z"))),
        ("rss", 10, rss(("b", "Wed, 10 Jun 2026 06:00:00 GMT"), ("c", "Wed, 10 Jun 2026 06:00:00 GMT"))),
    ]
    inp = Inputs(spark, sf0001)
    payloads = spark.createDataFrame(
        [(i, i, kind, "", None, datetime(2026, 6, day, 12), 200, body) for i, (kind, day, body) in enumerate(bodies)],
        SCHEMAS["payloads"])
    for cuts in (["2026-06-01", "2026-07-01"], ["2026-06-01", "2026-06-02", "2026-07-01"]):
        root = tempfile.mkdtemp(prefix="stream-test-")
        for lo, hi in zip(cuts, cuts[1:]):
            _land(payloads, f"{root}/landing", lo, hi)
        emitted = run_stream(spark, f"{root}/landing", inp, f"{root}/out").collect()
        assert sorted((row.url[-1], row.kind, row.emitted_at.day) for row in emitted) == [
            ("a", "news", 1), ("b", "job", 3), ("c", "news", 10)]
        for table, urls in (("news", "ac"), ("jobs", "b")):
            rows = spark.read.parquet(f"{root}/out/{table}").collect()
            assert sorted(row.url[-1] for row in rows) == list(urls)


def test_a_batch_parses_only_replies_about_its_jobs(spark, sf0001, monkeypatch):
    # A posting and replies made up for this test.
    body = json.dumps({"jobs": [{"absolute_url": "http://x.test/a", "updated_at": "2026-06-03T06:00:00Z",
                                 "title": "Engineer", "location": "Remote", "content": ""}]})
    payloads = spark.createDataFrame([(1, 1, "board", "", None, datetime(2026, 6, 3, 12), 200, body)], SCHEMAS["payloads"])
    replies = spark.createDataFrame([(i, "job", f"http://x.test/{name}", 1, "{}", None) for i, name in enumerate("aabc")],
                                    SCHEMAS["replies"])
    given, jobs_table = [], new_items.J.jobs_table

    def watched(inp, *args, **kwargs):
        given.extend(row.reply_id for row in inp.replies.collect())
        return jobs_table(inp, *args, **kwargs)

    monkeypatch.setattr(new_items.J, "jobs_table", watched)
    root = tempfile.mkdtemp(prefix="stream-test-")
    _land(payloads, f"{root}/landing", "2026-06-01", "2026-07-01")
    emitted = run_stream(spark, f"{root}/landing", Inputs(spark, sf0001).override(replies=replies), f"{root}/out")
    assert [row.url for row in emitted.collect()] == ["http://x.test/a"]
    assert sorted(given) == [0, 1]
