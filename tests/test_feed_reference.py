"""Feed scans, date parsing and keep-first agree with plain-Python readings of the same payloads."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta

import pytest

from feed_reference import (as_naive_utc, atom_items, json_postings, keep_first_by_url, parse_date,
                            rss_items, table_rows)
from ingestkit.plans import jobs, monitoring, news


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def _spark_rows(df, cols):
    return Counter(tuple(as_naive_utc(r[c]) if hasattr(r[c], "tzinfo") else r[c] for c in cols)
                   for r in df.select(*cols).collect())


def test_rss_news_items(spark, folder):
    expected = Counter((i["payload_id"], i["pos"], None if i["title"] is None else i["title"].strip(),
                        None if i["link"] is None else i["link"].strip(), i["pubDate"], i["description"])
                       for i in rss_items(folder, "rss"))
    got = _spark_rows(news.scan_rss_news(spark, folder),
                      ["payload_id", "pos", "title", "link", "pub_raw", "description"])
    assert got == expected


def test_atom_items(spark, folder):
    expected = Counter((i["payload_id"], i["pos"], i["title"], i["link"], i["pub_raw"]) for i in atom_items(folder))
    got = _spark_rows(news.scan_atom_news(spark, folder), ["payload_id", "pos", "title", "link", "pub_raw"])
    assert got == expected


def test_rss_job_items(spark, folder):
    expected = Counter((i["payload_id"], i["pos"], i["link"] or "", i["pubDate"] or "", i["title"] or "",
                        i["description"] or "") for i in rss_items(folder, "rss_jobs"))
    got = _spark_rows(jobs.scan_rss_jobs(spark, folder),
                      ["payload_id", "pos", "url", "date_raw", "raw_title", "description"])
    assert got == expected


def test_feed_dates(spark, folder):
    df = news.parse_feed_dates(spark, folder)
    rows = df.select("pub_raw", "ts").collect()
    assert rows
    wrong = [(r.pub_raw, r.ts, parse_date(r.pub_raw, "feed")) for r in rows
             if as_naive_utc(r.ts) != parse_date(r.pub_raw, "feed")]
    assert not wrong, wrong[:5]


def test_job_dates(spark, folder):
    rows = jobs.parse_job_dates(spark, folder).select("date_raw", "ts").collect()
    assert rows
    wrong = [(r.date_raw, r.ts, parse_date(r.date_raw, "job")) for r in rows
             if as_naive_utc(r.ts) != parse_date(r.date_raw, "job")]
    assert not wrong, wrong[:5]


AS_OF = datetime(2026, 6, 30, 12, 0, 0)


def _seen(folder):
    return {r["url"] for r in table_rows(folder, "seen_urls")}


def _fresh(ts):
    return ts is None or ts >= AS_OF - timedelta(hours=24)


def test_dedup_news(spark, folder):
    items = []
    for i in rss_items(folder, "rss"):
        items.append(dict(i, title=(i["title"] or "").strip(), link=i["link"], pub_raw=i["pubDate"]))
    items += atom_items(folder)
    kept = [i for i in items if (i["title"] or "").strip() and (i["link"] or "").strip()
            and _fresh(parse_date(i["pub_raw"], "feed"))]
    expected = keep_first_by_url(kept, "link", _seen(folder))
    got = {r.url: (r.payload_id, r.pos) for r in news.dedup_news(spark, folder).collect()}
    assert got == expected


def test_dedup_jobs(spark, folder):
    rows = json_postings(folder) + [dict(i, url=i["link"] or "", date_raw=i["pubDate"] or "")
                                    for i in rss_items(folder, "rss_jobs")]
    kept = [r for r in rows if _fresh(parse_date(r["date_raw"], "job"))]
    expected = keep_first_by_url(kept, "url", _seen(folder))
    got = {r.url: (r.payload_id, r.pos) for r in jobs.dedup_jobs(spark, folder).collect()}
    assert got == expected


def _all_items(folder):
    """(source_rank, fetched_at, parsed date, url) of every feed item and job posting."""
    out = []
    for i in rss_items(folder, "rss"):
        out.append((i["source_rank"], i["fetched_at"], parse_date(i["pubDate"], "feed"), i["link"]))
    for i in atom_items(folder):
        out.append((i["source_rank"], i["fetched_at"], parse_date(i["pub_raw"], "feed"), i["link"]))
    for r in json_postings(folder):
        out.append((r["source_rank"], r["fetched_at"], parse_date(r["date_raw"], "job"), r["url"]))
    for i in rss_items(folder, "rss_jobs"):
        out.append((i["source_rank"], i["fetched_at"], parse_date(i["pubDate"] or "", "job"), i["link"] or ""))
    return out


def test_source_latency(spark, folder):
    import math
    lags = {}
    for rank, fetched, ts, _ in _all_items(folder):
        if ts is not None:
            lags.setdefault(rank, []).append((as_naive_utc(fetched) - ts).total_seconds())

    def pct(values, p):
        ordered = sorted(values)
        return ordered[max(0, math.ceil(p * len(ordered)) - 1)]

    expected = {rank: (len(v), pct(v, 0.5), pct(v, 0.95)) for rank, v in lags.items()}
    got = {r.source_rank: (r.dated_items, r.median_lag_seconds, r.p95_lag_seconds)
           for r in monitoring.source_latency(spark, folder).collect()}
    assert got == expected


def test_ledger_growth(spark, folder):
    first = {}
    for r in table_rows(folder, "seen_urls"):
        first[r["url"]] = min(first.get(r["url"], r["run_id"]), r["run_id"])
    current = {(u or "").strip() for *_, u in _all_items(folder)} - {""}
    expected = {}
    for url, run in first.items():
        urls, repeated = expected.get(run, (0, 0))
        expected[run] = (urls + 1, repeated + (url in current))
    got = {r.run_id: (r.urls, r.repeated) for r in monitoring.ledger_growth(spark, folder).collect()}
    assert got == expected


def test_split_title_company(spark, folder):
    from feed_reference import split_title

    expected = {(i["payload_id"], i["pos"]): split_title(i["title"] or "") for i in rss_items(folder, "rss_jobs")}
    got = {(r.payload_id, r.pos): (r.title, r.company) for r in jobs.split_title_company(spark, folder).collect()}
    assert got == expected


def _job_rows(folder):
    rows = [(r["source_rank"], r["fetched_at"], r["payload_id"], r["pos"], r["url"]) for r in json_postings(folder)]
    rows += [(i["source_rank"], i["fetched_at"], i["payload_id"], i["pos"], i["link"] or "")
             for i in rss_items(folder, "rss_jobs")]
    return rows


def test_cross_source_duplicates(spark, folder):
    by_url = {}
    for rank, fetched, pid, pos, url in _job_rows(folder):
        url = (url or "").strip()
        if url:
            by_url.setdefault(url, []).append((rank, fetched, pid, pos))
    expected = {u: (len({r[0] for r in rows}), len(rows), min(rows)[0])
                for u, rows in by_url.items() if len({r[0] for r in rows}) >= 2}
    got = {r.url: (r.sources, r.occurrences, r.first_source_rank)
           for r in jobs.cross_source_duplicates(spark, folder).collect()}
    assert got == expected
