import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from ingestkit.operators.common import drop_seen, keep_first, ordinal
from ingestkit.plans import jobs as J
from ingestkit.plans import news as N
from ingestkit.plans.jobs import fresh
from ingestkit.sources.tables import Inputs

AS_OF = datetime(2026, 6, 30, 12, 0, tzinfo=timezone.utc)


def test_freshness_bounds(spark):
    horizon = AS_OF - timedelta(hours=24)
    rows = [(1, horizon), (2, horizon - timedelta(microseconds=1)), (3, AS_OF + timedelta(days=3)), (4, None)]
    df = spark.createDataFrame(rows, "i int, ts timestamp")
    assert sorted(r.i for r in fresh(df, AS_OF).collect()) == [1, 3, 4]


def test_drop_seen_trims_only(spark):
    rows = [(1, None), (2, ""), (3, "  http://x/a "), (4, "http://x/a#top"), (5, "http://x/b")]
    df = spark.createDataFrame(rows, "i int, raw string")
    ledger = spark.createDataFrame([("http://x/a", 1), ("http://x/a", 1)], "url string, run_id int")
    assert sorted((r.i, r.url) for r in drop_seen(df, "raw", ledger).collect()) == [
        (4, "http://x/a#top"), (5, "http://x/b")]


def test_keep_first_and_ordinal_ignore_partitioning(spark):
    rows = [(k % 7, k // 7, k) for k in range(300)]
    df = spark.createDataFrame(rows, "key int, rank int, v int")
    a = keep_first(df.repartition(1), "key", ["rank", "v"], ["v"]).orderBy("key").collect()
    b = keep_first(df.repartition(13, "v"), "key", ["rank", "v"], ["v"]).orderBy("key").collect()
    assert a == b and [r.v for r in a] == list(range(7))
    numbered = ordinal(df.repartition(5), ["key", "rank"]).orderBy("seq").collect()
    assert [r.seq for r in numbered] == list(range(1, 301))
    assert [(r.key, r.rank) for r in numbered] == sorted((r[0], r[1]) for r in rows)


def test_jobs_news_keys_and_exclusion(spark, sf001):
    inp = Inputs(spark, sf001)
    news = N.news_table(inp, AS_OF)
    jobs = J.jobs_table(inp, AS_OF, news.select("url"))
    assert news.count() == news.select("url").distinct().count() > 0
    assert jobs.count() == jobs.select("url").distinct().count() > 0
    assert jobs.join(news, "url").count() == 0
    seen = inp.seen_urls.select("url")
    assert jobs.join(seen, "url").count() == 0 and news.join(seen, "url").count() == 0


def test_one_pass_families_equal_per_shape_scans(spark, sf001):
    from ingestkit.plans.jobs import rss_job_postings
    from ingestkit.sources import payloads as P
    from ingestkit.sources.tables import Inputs

    inp = Inputs(spark, sf001)
    cols = ["payload_id", "pos", "url", "date_raw", "title", "description"]
    one_pass = P.job_items(inp.payloads).select(*cols)
    per_shape = (P.scan_board_jobs(inp.payloads, inp.sources).select(*cols)
                 .unionByName(P.scan_aggregator_jobs(inp.payloads, inp.sources).select(*cols))
                 .unionByName(P.scan_rss_jobs(inp.payloads, inp.sources)
                              .withColumnRenamed("raw_title", "title").select(*cols)))
    assert one_pass.exceptAll(per_shape).count() == 0 and per_shape.exceptAll(one_pass).count() == 0
    assert rss_job_postings(inp.payloads, inp.sources).count() > 0

    cols = ["payload_id", "pos", "title", "link", "pub_raw"]
    feeds = P.feed_items(inp.payloads).select(*cols)
    shapes = P.scan_rss_news(inp.payloads, inp.sources).select(*cols).unionByName(
        P.scan_atom_news(inp.payloads, inp.sources).select(*cols))
    assert feeds.exceptAll(shapes).count() == 0 and shapes.exceptAll(feeds).count() == 0
