"""Histories, profiles and call reviews against plain-Python readings of the rows they are made from."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ingestkit.operators.runs import next_starts, numbered_runs
from ingestkit.plans import calls, companies, history, jobs, profiles
from ingestkit.sources.tables import Inputs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def test_runs_are_joined_up_over_days(spark):
    choose = random.Random(4)
    rows = [(key, datetime(2026, 1, 1) + timedelta(hours=5 * i), i, choose.choice(["a", "a", "a", None, "b"]))
            for key in (1, 2) for i in range(200)]
    table = spark.createDataFrame(rows, "key int, at timestamp, id int, said string")
    numbered = numbered_runs(table, ["key"], ["at", "id"], F.col("said"))
    want, starts = {}, {}
    for key in (1, 2):
        groups = [list(g) for _, g in groupby([r for r in rows if r[0] == key], key=lambda r: r[3])]
        for number, group in enumerate(groups, start=1):
            want |= {(key, r[2]): (number, r is group[0]) for r in group}
            if number > 1:
                starts[key, number - 1] = group[0][1]
    assert {(r.key, r.id): (r.run, r.starts_run) for r in numbered.collect()} == want
    assert {(r.key, r.run): r.until for r in next_starts(numbered, ["key"], "at", "until").collect()} == starts


def test_posting_versions(spark, folder):
    inp = Inputs(spark, folder)
    seen = defaultdict(list)
    for r in jobs.job_postings(inp.payloads, inp.sources).collect():
        if (r.url or "").strip():
            seen[r.url.strip(), r.source_rank].append((r.fetched_at, r.payload_id, r.pos, r.title, r.company, r.location))
    want = set()
    for key, rows in seen.items():
        groups = [list(g) for _, g in groupby(sorted(rows, key=lambda r: r[:3]), key=lambda r: r[3:])]
        for i, group in enumerate(groups):
            until = groups[i + 1][0][0] if i + 1 < len(groups) else None
            want.add((*key, i + 1, *group[0][3:], group[0][0], until, group[-1][0], len(group)))
    found = [tuple(r) for r in history.posting_history(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_label_agreement(spark, folder):
    inp = Inputs(spark, folder)
    pricing = {r[:2]: r.pricing_model for r in companies.classify_pricing(spark, folder).collect()}
    roles = {r[:2]: r.role_family for r in jobs.classify_roles(spark, folder).collect()}
    remote = {r[:2]: str(r.is_remote).lower() for r in jobs.flag_remote(spark, folder).collect()}
    records = defaultdict(list)
    for r in companies.scan_companies(spark, folder).collect():
        records["product", r.slug].append({"pricing_model": pricing[r[:2]]})
    for r in jobs.job_postings(inp.payloads, inp.sources).select("payload_id", "pos", "url").collect():
        records["job", (r.url or "").strip()].append({"role_family": roles[r[:2]], "is_remote": remote[r[:2]]})
    labels = {r.reply_id: r.pricing_model for r in companies.coerce_pricing(spark, folder).collect()}
    want = Counter()
    for r in calls.validated(inp.replies).filter("valid").collect():
        said = {"pricing_model": labels.get(r.reply_id), "role_family": r.fields.role_family,
                "is_remote": str(r.is_remote).lower()}
        for record in records[r.task, r.subject_key]:
            want.update((field, r.provider_rank, label, said[field]) for field, label in record.items())
    assert {tuple(r)[:4]: r.records for r in calls.label_agreement(spark, folder).collect()} == want


def test_pending_calls_have_no_good_answer(spark, folder):
    inp = Inputs(spark, folder)
    pending = {(r.task, r.subject): r.attempts for r in calls.pending_calls(spark, folder).collect()}
    valid = {(r.task, r.subject_key) for r in calls.validated(inp.replies).filter("valid").collect()}
    tried = Counter((r.task, r.subject_key) for r in inp.replies.collect())
    pages = inp.articles.collect()
    valid |= {("article", r.url) for r in pages if r.status == 200 and r.html}
    tried.update(("article", r.url) for r in pages)
    subjects = {tuple(r) for r in calls.call_subjects(inp).collect()}
    for task in ("article", "product", "job"):
        want = {s: tried[s] for s in subjects - valid if s[0] == task}
        assert {s: n for s, n in pending.items() if s[0] == task} == want


def test_company_profiles(spark, folder):
    inp = Inputs(spark, folder)
    found = {r.company: r for r in profiles.company_profiles(spark, folder).collect()}
    names = jobs.choose_company(spark, folder).withColumnRenamed("company", "chosen")
    postings = jobs.job_postings(inp.payloads, inp.sources).select("payload_id", "pos", "url").join(
        names, ["payload_id", "pos"]).filter("chosen != 'Unknown'")
    canonical = {r.raw_name: r.canonical_name for r in
                 profiles.R.resolve_names(postings, inp.seeds, "chosen").collect()}
    urls = defaultdict(set)
    for r in postings.collect():
        if (r.url or "").strip() and canonical[r.chosen]:
            urls[canonical[r.chosen]].add(r.url.strip())
    assert {name: r.postings for name, r in found.items() if r.postings} == {name: len(u) for name, u in urls.items()}
    latest = {}
    for r in sorted(companies.P.scan_companies(inp.payloads).collect(), key=lambda r: (r.fetched_at, r.payload_id, r.pos)):
        latest[r.slug or (r.payload_id, r.pos)] = r
    listed = [r for r in latest.values() if r.status == "Active" and r.website]
    canonical = {r.raw_name: r.canonical_name for r in companies.resolve_entities(spark, folder).collect()}
    counts = Counter(canonical[r.name] for r in listed if canonical[r.name])
    assert {name: r.listings for name, r in found.items() if r.listings} == counts
    assert all(bool(r.pricing_models) == bool(r.listings) for r in found.values())
