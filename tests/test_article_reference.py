"""Article text from the Spark job equals a plain reading of every fetched page."""

from __future__ import annotations

import os

import pytest

from article_reference import article_text
from feed_reference import table_rows
from ingestkit.plans import news


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_article_text(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    expected = {r["fetch_id"]: article_text(r["html"]) for r in table_rows(path, "articles")}
    got = {r.fetch_id: r.full_text for r in news.extract_article_text(spark, path).collect()}
    wrong = [(k, got.get(k, "")[:120], v[:120]) for k, v in expected.items() if got.get(k) != v]
    assert not wrong, (len(wrong), wrong[:3])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_lines(spark, data_root, folder):
    from article_reference import page_lines

    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    expected = {r["fetch_id"]: page_lines(r["html"]) for r in table_rows(path, "articles") if r["html"] is not None}
    got = {r.fetch_id: r.page_text for r in news.html_to_text(spark, path).collect()}
    wrong = [(k, (got.get(k) or "")[:120], (v or "")[:120]) for k, v in expected.items() if got.get(k) != v]
    assert not wrong, (len(wrong), wrong[:3])
