"""Fetching and provider calls with in-process fakes: no network, no server, no real waiting."""

from __future__ import annotations

import threading
import time

import pandas as pd
import pytest

from ingestkit.plans import enrichment
from ingestkit.plans.enrichment import RetryPolicy, call_providers, collect_in_rounds, open_prompts
from ingestkit.sources.fetch import fetch, fetch_batch


class CountingTransport:
    """A fake transport that records how many requests each host has in flight."""

    def __init__(self):
        self.lock = threading.Lock()
        self.active: dict[str, int] = {}
        self.peak: dict[str, int] = {}

    def __call__(self, url: str):
        host = url.split("/")[2]
        with self.lock:
            self.active[host] = self.active.get(host, 0) + 1
            self.peak[host] = max(self.peak.get(host, 0), self.active[host])
        time.sleep(0.01)
        with self.lock:
            self.active[host] -= 1
        if url.endswith("/missing"):
            return 404, "not here"
        if url.endswith("/boom"):
            raise ConnectionError("reset")
        return 200, f"body of {url}"


def test_fetch_batch_keeps_one_connection_per_slot():
    urls = [f"http://a.test/{i}" for i in range(12)] + [f"http://b.test/{i}" for i in range(6)]
    urls += ["http://b.test/missing", "http://b.test/boom"]
    pdf = pd.DataFrame({"url": urls, "host": [u.split("/")[2] for u in urls],
                        "slot": [0 if u.startswith("http://b") else i % 2 for i, u in enumerate(urls)]})
    transport = CountingTransport()
    out = fetch_batch(pdf, transport)
    assert transport.peak == {"a.test": 2, "b.test": 1}
    got = dict(zip(out["url"], zip(out["status"], out["body"], out["error"])))
    assert got["http://a.test/3"] == (200, "body of http://a.test/3", None)
    assert got["http://b.test/missing"] == (404, None, None)
    assert got["http://b.test/boom"][:2] == (0, None) and "reset" in got["http://b.test/boom"][2]
    assert list(out["url"]) == urls


def test_fetch_distinct_trimmed_urls(spark):
    # Defined inside the test so that it travels to the Python workers by value.
    def fixed_transport(url: str):
        return (200, "ok") if "good" in url else (503, None)

    urls = spark.createDataFrame([(" http://h.test/good ",), ("http://h.test/good",), ("http://h.test/bad",), ("",)],
                                 "url string")
    rows = {r.url: (r.status, r.body) for r in fetch(urls, fixed_transport, per_host=3).collect()}
    assert rows == {"http://h.test/good": (200, "ok"), "http://h.test/bad": (503, None)}


def _prompts(n):
    return pd.DataFrame({"task": ["job"] * n, "subject_key": [f"u{i}" for i in range(n)], "prompt": ["p"] * n})


def test_providers_fall_back_and_a_failing_provider_is_dropped():
    calls = {"down": 0, "vague": 0, "good": 0}

    def down(prompt):
        calls["down"] += 1
        raise TimeoutError("no answer")

    def vague(prompt):
        calls["vague"] += 1
        return "I think it is remote."  # made-up reply without JSON

    def good(prompt):
        calls["good"] += 1
        return '{"company": "Acme", "is_remote": true, "role_family": "Engineering"}'  # made up for the test

    waits = []
    out = call_providers(_prompts(3), [down, vague, good], RetryPolicy(), waits.append)
    # The first provider is tried four times for the first subject only, then dropped for the partition.
    assert calls == {"down": 4, "vague": 3, "good": 3}
    assert len(waits) == 3
    for attempt, wait in enumerate(waits):
        assert 2.0 * 2 ** attempt * 1.1 <= wait <= min(30.0, 2.0 * 2 ** attempt * 1.5)
    first = out[out["subject_key"] == "u0"]
    assert list(first["provider_rank"]) == [1, 2, 3]
    assert first.iloc[0]["attempts"] == 4 and "no answer" in first.iloc[0]["error"]
    assert list(out[out["subject_key"] == "u2"]["provider_rank"]) == [2, 3]


def test_empty_reply_counts_as_a_failure():
    out = call_providers(_prompts(1), [lambda p: ""], RetryPolicy(max_retries=1), lambda s: None)
    assert out.iloc[0]["attempts"] == 2 and out.iloc[0]["reply"] is None and "empty" in out.iloc[0]["error"]


def test_calls_are_made_once_and_only_for_open_subjects(spark, tmp_path):
    # Replies made up for this test; every call leaves a line, so that calls in Python workers can be counted.
    log = tmp_path / "calls"
    log.write_text("")
    prompts = spark.createDataFrame([("job", f"u{i % 40}", f"ask {i % 40}") for i in range(60)] + [("job", None, "x")],
                                    "task string, subject_key string, prompt string")

    def provider(broken_from: int):
        def answer(prompt: str) -> str:
            with open(log, "a") as lines:
                lines.write(prompt + "\n")
            number = int(prompt.split()[1])
            return "no idea" if number >= broken_from else '{"company": "A", "is_remote": true, "role_family": "B"}'
        return answer

    out = str(tmp_path / "replies")
    first = collect_in_rounds(prompts, [provider(30)], out, calls=2).collect()
    assert sorted(log.read_text().split("\n")[:-1]) == sorted(f"ask {i}" for i in range(40))
    assert len(first) == 40
    again = collect_in_rounds(prompts, [provider(99)], out, calls=2)
    assert len(log.read_text().split("\n")) - 1 == 50  # only the ten without a usable reply
    assert open_prompts(prompts, again).count() == 0


def test_a_failed_round_keeps_the_rounds_before(spark, tmp_path, monkeypatch):
    prompts = spark.createDataFrame([("job", f"u{i}", "p") for i in range(32)],
                                    "task string, subject_key string, prompt string")
    plain, rounds = enrichment.collect, []

    def stops_in_third(*args):
        rounds.append(1)
        if len(rounds) == 3:
            raise RuntimeError("lost")
        return plain(*args)

    def good(prompt: str) -> str:
        return '{"company": "A", "is_remote": true, "role_family": "B"}'  # made up for the test

    monkeypatch.setattr(enrichment, "collect", stops_in_third)
    with pytest.raises(RuntimeError):
        collect_in_rounds(prompts, [good], str(tmp_path), calls=1)
    kept = spark.read.parquet(str(tmp_path)).count()
    assert 0 < kept < 32
    assert collect_in_rounds(prompts, [good], str(tmp_path)).count() == 32
