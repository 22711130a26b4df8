"""Names and types of the fields that the records of a payload carry, whatever they are called."""

from __future__ import annotations

import json
from collections.abc import Iterator
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestkit.functions.slices import text_slices

RECORD_PATHS = {"rss": ["rss", "channel", "item"], "rss_jobs": ["rss", "channel", "item"], "atom": ["feed", "entry"]}
JSON_TYPES = {bool: "boolean", type(None): "null", float: "number", str: "string", list: "array"}
FIELD_SHAPES = T.ArrayType(T.StructType().add("field", "string").add("n", "long").add("types", T.ArrayType(T.StringType())))
SHAPES = pa.list_(pa.struct([("field", pa.string()), ("n", pa.int64()), ("types", pa.list_(pa.string()))]))


def _json_fields(record) -> dict[str, tuple[bool, set[str]]]:
    """Field names of a JSON record, those of inner objects joined by dots, with whether one is filled and its types."""
    found = {}
    inner = [("", record)] if isinstance(record, dict) else []
    while inner:
        prefix, values = inner.pop()
        for key, value in values.items():
            name = prefix + key
            if isinstance(value, dict):
                inner.append((name + ".", value))
                continue
            filled, types = found.get(name, (False, set()))
            holds = value not in (None, []) and not (isinstance(value, str) and not value.strip())
            found[name] = (filled or holds, types | {JSON_TYPES[type(value)]})
    return found


def _xml_fields(body: str, path: list[str]) -> list[dict[str, tuple[bool, set[str]]]]:
    """Per XML record at ``path``, its child elements without namespace prefix, and whether one holds anything."""
    records, opened = [], []

    def note(filled: bool) -> None:
        name = opened[len(path)].rpartition(":")[2]
        records[-1][name] = (filled or records[-1].get(name, (False,))[0], {"string"})

    def start(name: str, attributes: dict[str, str]) -> None:
        opened.append(name)
        if opened == path:
            records.append({})
        elif len(opened) > len(path) and opened[:len(path)] == path:
            note(len(opened) > len(path) + 1 or any(not a.startswith("xmlns") for a in attributes))

    def text(data: str) -> None:
        if len(opened) > len(path) and opened[:len(path)] == path and data.strip():
            note(True)

    parser = expat.ParserCreate()
    parser.StartElementHandler = start
    parser.EndElementHandler = lambda name: opened.pop()
    parser.CharacterDataHandler = text
    parser.Parse(body, True)
    return records


def record_fields(kind: str, body: str) -> list[dict[str, tuple[bool, set[str]]]]:
    """The fields of every record in a payload; none if the body is not well formed."""
    try:
        if kind in RECORD_PATHS:
            return _xml_fields(body, RECORD_PATHS[kind])
        document = json.loads(body, strict=False, parse_int=float)
    except (ValueError, expat.ExpatError):
        return []
    return [_json_fields(r) for r in (document["jobs"] if isinstance(document, dict) else document)]


def _shapes(kind: str, body: str) -> Iterator[tuple[str | None, int, list[str]]]:
    records = record_fields(kind, body)
    yield None, len(records), []
    for name in {name for record in records for name in record}:
        carried = [record[name] for record in records if name in record]
        safe = name.encode("utf-8", "replace").decode("utf-8")
        yield safe, sum(filled for filled, _ in carried), sorted(set().union(*(types for _, types in carried)))


@F.arrow_udf(FIELD_SHAPES)
def field_shapes(payloads: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Per field of a payload, how many records fill it and with which types; the null field counts all records."""
    for kinds, bodies in payloads:
        for texts, their_kinds in text_slices(bodies, kinds):
            yield pa.array([[{"field": f, "n": n, "types": t} for f, n, t in _shapes(*row)]
                            for row in zip(their_kinds.to_pylist(), texts.to_pylist())], SHAPES)
