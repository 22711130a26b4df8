"""Long texts reach Python's own objects a few at a time, with all rows kept in order."""

from __future__ import annotations

import pyarrow as pa

from ingestkit.functions.fields import field_shapes
from ingestkit.plans.news import filter_paragraphs
from ingestkit.sources.tables import SCHEMAS


def test_paragraphs_keep_their_page_and_place(spark, tmp_path):
    long_text = " ".join(["word"] * 60_000)
    pages = [(i, "u", 200, None, f"<p>short</p><p>{i} {long_text}</p>" if i % 5 else None) for i in range(20)]
    spark.createDataFrame(pages, SCHEMAS["articles"]).coalesce(1).write.parquet(f"{tmp_path}/articles.parquet")
    found = filter_paragraphs(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [(i, 2, f"{i} {long_text}") for i in range(20) if i % 5]


def test_fields_are_given_back_in_parts():
    bodies = ['[{"name": "%s"}]' % ("x" * 100_000)] * 40  # made up for the test
    parts = list(field_shapes.func(iter([(pa.array(["directory"] * 40), pa.array(bodies))])))
    assert len(parts) > 3
    assert [row for part in parts for row in part.to_pylist()] == [
        [{"field": None, "n": 1, "types": []}, {"field": "name", "n": 1, "types": ["string"]}]] * 40
