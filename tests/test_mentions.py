"""Names in articles and owners of repositories against plain searches over all pairs."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ingestkit.plans import companies, mentions, news, papers, research
from ingestkit.sources.tables import Inputs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def _words(text: str | None) -> str:
    return " ".join(re.findall(r"[^\W_]+", text or "")).lower()


def _active(spark, folder) -> list:
    listed = {(r.payload_id, r.pos) for r in companies.filter_active_companies(spark, folder).collect()}
    return [r for r in companies.scan_companies(spark, folder).collect() if (r.payload_id, r.pos) in listed]


def test_mentions_equal_a_search_of_every_text(spark, folder):
    active = _active(spark, folder)
    keys = {(r.payload_id, r.pos) for r in active}
    canonical = {r.raw_name: r.canonical_name for r in companies.resolve_entities(spark, folder).collect()}
    names = {"company": {_words(canonical[r.name]) for r in active} - {""},
             "product": {_words(r.product_name) for r in companies.build_products(spark, folder, n=10**6).collect()
                         if (r.payload_id, r.pos) in keys} - {""}}
    texts = mentions.article_texts(Inputs(spark, folder)).collect()
    want = defaultdict(set)
    for text in texts:
        for kind, known in names.items():
            for name in known:
                if f" {name} " in f" {text.text} ":
                    want[text.url, name] |= {kind, "title" if text.is_title else "body"}
    found = mentions.news_mentions(spark, folder).collect()
    got = {(r.url, r.name): {label for label, held in zip(("company", "product", "title", "body"), r[2:]) if held}
           for r in found}
    assert got == dict(want) and len(found) == len(got)


def test_names_stand_in_a_row(spark):
    names = spark.createDataFrame([("ai",), ("open ai",), ("ai labs",), ("labs open",), ("größe 7",)], "name string")
    # Headlines made up for the test.
    titles = [("a", "Open-AI: labs, open!"), ("b", "Fair labs"), ("c", "GRÖSSE 7, Größe 7"), ("d", "..."), ("e", None)]
    texts = spark.createDataFrame(titles, "url string, title string").select(
        "url", mentions.plain_words("title").alias("text"), F.lit(True).alias("is_title"))
    found = {(r.url, r.name) for r in mentions.name_places(names, texts).collect()}
    assert found == {("a", "ai"), ("a", "open ai"), ("a", "ai labs"), ("a", "labs open"), ("c", "größe 7")}


def _most_rows(node) -> int:
    """The largest number of rows that a node of an executed plan has made."""
    kind = node.nodeName()
    if "AdaptiveSparkPlan" in kind:
        return _most_rows(node.executedPlan())
    if "QueryStage" in kind:
        return _most_rows(node.plan())
    made, children = node.metrics().get("numOutputRows"), node.children()
    return max([made.get().value() if made.isDefined() else 0,
                *(_most_rows(children.apply(i)) for i in range(children.size()))])


def test_names_that_share_their_words_are_not_paired_with_every_text(spark):
    words = [f"w{i}" for i in range(60)]
    names = [(f"{a} {b}",) for i, a in enumerate(words) for j, b in enumerate(words) if j != i + 1] + [("w7 w8",)]
    texts = spark.createDataFrame([(str(i), " ".join(words), False) for i in range(20)],
                                  "url string, text string, is_title boolean")
    found = mentions.name_places(spark.createDataFrame(names, "name string"), texts)
    assert {(r.url, r.name) for r in found.collect()} == {(str(i), "w7 w8") for i in range(20)}
    assert _most_rows(found._jdf.queryExecution().executedPlan()) < 5000  # 70,840 pairs of a text and a name


def test_texts_without_any_known_name(spark):
    texts = spark.createDataFrame([("a", "open labs", True)], "url string, text string, is_title boolean")
    assert mentions.name_places(spark.createDataFrame([], "name string"), texts).count() == 0


def test_bodies_are_searched_beyond_the_length_of_news_texts(spark):
    long_text = "word " * 3000 + "Acme"
    pages = spark.createDataFrame([(1, "u", 200, None, f"<p>{long_text}</p>")],
                                  "fetch_id bigint, url string, status int, fetched_at timestamp, html string")
    urls = spark.createDataFrame([("u",)], "url string")
    assert news.bodies(urls, pages, cap=None).first().full_text == long_text
    assert news.bodies(urls, pages).first().full_text.endswith(news.ARTICLE_MARKER)


def test_research_equals_a_plain_count(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    canonical = {r.raw_name: r.canonical_name for r in companies.resolve_entities(spark, folder).collect()}
    owners = {canonical[r.name] for r in _active(spark, folder)}
    stars = {(r.owner, r.repo): r.stars for r in papers.extract_star_counts(spark, folder).collect()}
    links = {(r.payload_id, r.pos): r.github_url for r in papers.build_paper_links(spark, folder).collect()}
    listed = defaultdict(lambda: (set(), set()))
    for r in papers.filter_papers_with_code(spark, folder).collect():
        found = re.search(r"github\.com/([^/]+)/([^/]+)", links[r.payload_id, r.pos])
        repo = found and re.sub(r"\.git$", "", re.match(r"[^?#]*", found[2])[0])
        if repo:
            ids, repos = listed[_words(found[1]).replace(" ", "")]
            ids.add(r.paper_id)
            repos.add((found[1], repo))
    want = {}
    for name in owners:
        key = _words(name).replace(" ", "")
        if key and key in listed:
            ids, repos = listed[key]
            want[name] = (len(ids), len(repos), sum(stars.get(r, 0) for r in repos))
    rows = research.company_research(spark, folder).collect()
    assert {r.company: tuple(r[1:]) for r in rows} == want and len(rows) == len(want) > 0
