"""Fields of records on small made-up payloads and against a plain reading of whole tables."""

from __future__ import annotations

import json
import os
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from feed_reference import payload_reasons, table_rows
from ingestkit.functions.fields import record_fields
from ingestkit.plans import drift
from ingestkit.sources.tables import SCHEMAS


def test_fields_of_json_records():
    records = [{"a": 1, "b": {"c": [], "d": {"e": " "}}, "f": {}}, {"a": None, "b": "x", "g": [0]}, None, 3]
    found = record_fields("board", json.dumps({"jobs": records}))
    assert found == [{"a": (True, {"number"}), "b.c": (False, {"array"}), "b.d.e": (False, {"string"})},
                     {"a": (False, {"null"}), "b": (True, {"string"}), "g": (True, {"array"})}, {}, {}]
    assert record_fields("directory", '[{"n": ' + "9" * 5000 + "}]") == [{"n": (True, {"number"})}]


def test_fields_of_xml_records():
    # A made-up feed with an undeclared prefix, attributes, inner elements and blank text.
    feed = ("<rss><channel><title>t</title><item><title> </title><dc:by>me</dc:by><link/><tag/><tag>x</tag></item>"
            "<item><media url='u'/><box><in/></box><none xmlns='n'/></item></channel></rss>")
    filled = [{name: held for name, (held, _) in record.items()} for record in record_fields("rss", feed)]
    assert filled == [{"title": False, "by": True, "link": False, "tag": True},
                      {"media": True, "box": True, "none": False}]
    assert record_fields("atom", "<feed><entry>") == []


def test_dropped_and_retyped_fields_are_seen(spark, tmp_path):
    def payload(number, day, records):
        return number, 1, "directory", "u", None, datetime(2026, 6, day, 12), 200, json.dumps(records)
    rows = [payload(1, 1, [{"a": "x"}, {"a": 2}]), payload(2, 2, [{"b": True}]), payload(3, 3, []),
            payload(4, 2, [{"b": None}])]
    spark.createDataFrame(rows, SCHEMAS["payloads"]).write.parquet(str(tmp_path / "payloads.parquet"))
    found = {tuple(r)[1:5] + (tuple(r.types),) for r in drift.field_drift(spark, str(tmp_path)).collect()}
    first, second = date(2026, 6, 1), date(2026, 6, 2)
    assert found == {(first, "a", 2, 2, ("number", "string")), (first, "b", 2, 0, ()),
                     (second, "a", 2, 0, ()), (second, "b", 2, 1, ("boolean", "null"))}


def _element_fields(record) -> dict[str, bool]:
    held = defaultdict(bool)
    for child in record:
        held[child.tag.rpartition("}")[2]] |= bool(child.attrib or len(child) or (child.text or "").strip())
    return held


def _object_fields(record, prefix="") -> dict[str, tuple[bool, str]]:
    found = {}
    for key, value in (record or {}).items():
        if isinstance(value, dict):
            found |= _object_fields(value, f"{prefix}{key}.")
        else:
            kind = {"bool": "boolean", "NoneType": "null", "str": "string", "list": "array"}.get(type(value).__name__, "number")
            found[prefix + key] = (value is not None and value != [] and bool(str(value).strip()), kind)
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_fields_of_whole_tables(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    records, filled, types = Counter(), Counter(), defaultdict(set)
    failed = payload_reasons(folder)
    for p in table_rows(folder, "payloads"):
        if p["payload_id"] in failed:
            continue
        place = p["source_rank"], p["fetched_at"].date()
        if p["kind"] in ("rss", "rss_jobs", "atom"):
            root = ET.fromstring(p["body"])
            found = root.findall("channel/item") or root.findall("{http://www.w3.org/2005/Atom}entry")
            fields = [{f: (held, "string") for f, held in _element_fields(r).items()} for r in found]
        else:
            document = json.loads(p["body"])
            fields = [_object_fields(r) for r in (document["jobs"] if isinstance(document, dict) else document)]
        records[place] += len(fields)
        for record in fields:
            for field, (held, kind) in record.items():
                filled[*place, field] += held
                types[*place, field].add(kind)
    want = {(*place, field, n, filled[*place, field], tuple(sorted(types.get((*place, field), ()))))
            for place, n in records.items() if n for field in {f for s, _, f in types if s == place[0]}}
    rows = drift.field_drift(spark, folder).collect()
    assert {(*r[:5], tuple(r.types)) for r in rows} == want and len(rows) == len(want)
