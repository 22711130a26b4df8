"""Dates, employers, prompts, page texts and flat records of whole tables against plain readings of their parts."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from feed_reference import as_naive_utc, parse_date, table_rows
from ingestkit.operators import resolve
from ingestkit.plans import companies, enrichment, jobs, news
from ingestkit.sources.tables import Inputs

AS_OF = datetime(2026, 6, 30, 12)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def _by_place(rows, *columns) -> dict:
    found = rows.collect()
    out = {(r.payload_id, r.pos): tuple(r[c] for c in columns) for r in found}
    assert len(out) == len(found)
    return out


def test_undated_postings_get_the_run_time(spark, folder):
    raw = _by_place(jobs.union_job_sources(spark, folder), "date_raw")
    want = {}
    for place, (text,) in raw.items():
        ts = parse_date(text, "job")
        at = ts or AS_OF
        want[place] = (at, at.strftime("%Y-%m-%dT%H:%M:%SZ"), ts is None)
    found = _by_place(jobs.stamp_dates(spark, folder, AS_OF), "published_at", "published_text", "date_imputed")
    assert {place: (as_naive_utc(r[0]), *r[1:]) for place, r in found.items()} == want


def test_employers_come_from_replies_then_sources(spark, folder):
    answers = {r.reply_id: json.loads(r.json) for r in companies.recover_json(spark, folder).collect() if r.json}
    remote = {r.reply_id: r.is_remote for r in companies.validate_replies(spark, folder).collect()}
    best = {r.subject_key: r for r in companies.first_valid_reply(spark, folder).filter("task = 'job'").collect()}
    by_rule = _by_place(jobs.flag_remote(spark, folder), "is_remote")
    roles = _by_place(jobs.classify_roles(spark, folder), "role_family")
    enriched, chosen = {}, {}
    for place, (url, own) in _by_place(jobs.union_job_sources(spark, folder), "url", "company").items():
        reply = best.get((url or "").strip()) if url is not None else None
        if reply:
            said = answers[reply.reply_id]
            enriched[place] = (said.get("company") or "", remote[reply.reply_id], said["role_family"], reply.provider_rank)
        else:
            enriched[place] = ("Unknown", *by_rule[place], *roles[place], None)
        chosen[place] = (enriched[place][0] if enriched[place][0] != "Unknown" else own or "",)
    assert _by_place(jobs.enrich_jobs(spark, folder), "company", "is_remote", "role_family", "provider_rank") == enriched
    assert _by_place(jobs.choose_company(spark, folder), "company") == chosen


def test_daily_postings_count_each_url_once(spark, folder):
    chosen = jobs.choose_company(spark, folder)
    canonical = {r.raw_name: r.canonical_name
                 for r in resolve.resolve_names(chosen, Inputs(spark, folder).seeds, "company").collect()}
    employers = _by_place(chosen, "company")
    urls = defaultdict(set)
    for place, (url, text) in _by_place(jobs.union_job_sources(spark, folder), "url", "date_raw").items():
        ts = parse_date(text, "job")
        if ts and (url or "").strip():
            urls[canonical[employers[place][0]], ts.date()].add(url.strip())
    found = jobs.employer_daily_postings(spark, folder).collect()
    assert Counter(tuple(r) for r in found) == Counter((*key, len(held)) for key, held in urls.items())


def test_prompts_hold_what_is_asked_about(spark, folder):
    prompts = defaultdict(list)
    for r in enrichment.render_prompts(spark, folder).collect():
        prompts[r.task, r.subject_key].append(r.prompt)
    described = _by_place(companies.fill_fallbacks(spark, folder), "description")
    asked = Counter()
    for r in companies.scan_companies(spark, folder).collect():
        asked["product", r.slug] += 1
        tags = ", ".join(t for t in r.tags or [] if t is not None) or "None"
        parts = [r.name or "", *described[r.payload_id, r.pos], r.website or "", tags]
        assert any(all(part in prompt for part in parts) for prompt in prompts["product", r.slug])
    for r in jobs.union_job_sources(spark, folder).collect():
        url = None if r.url is None else r.url.strip()
        asked["job", url] += 1
        text = r.description or ""
        parts = [r.title or "", r.location or "", text[:1000]]
        assert any(all(part in prompt for part in parts) and (len(text) <= 1000 or text[:1001] not in prompt)
                   for prompt in prompts["job", url])
    assert asked == {subject: len(held) for subject, held in prompts.items()}


def test_news_get_the_latest_good_page(spark, folder):
    texts = {r.fetch_id: r.full_text for r in news.extract_article_text(spark, folder).collect()}
    fetches = defaultdict(list)
    for r in table_rows(folder, "articles"):
        fetches[r["url"]].append((r["status"] == 200, r["fetch_id"], bool(r["html"])))
    want = {}
    for r in news.dedup_news(spark, folder, AS_OF).collect():
        good, fetch, filled = max(fetches[r.url], default=(False, None, False))
        want[r.url] = (fetch, good and filled, texts.get(fetch, news.FAILED_FETCH_TEXT))
    found = news.attach_bodies(spark, folder, AS_OF).collect()
    assert {r.url: tuple(r[1:]) for r in found} == want and len(found) == len(want)


def _leaves(record: dict, prefix: str = "") -> dict[str, str]:
    found = {}
    for name, value in record.items():
        if isinstance(value, dict):
            found |= _leaves(value, f"{prefix}{name}.")
        elif isinstance(value, list):
            found[prefix + name] = ", ".join(value)
        else:
            found[prefix + name] = str(value).lower() if isinstance(value, bool) else str(value)
    return found
