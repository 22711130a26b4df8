"""Plain-Python reference readings of feed payloads and item dates, used to check the Spark jobs.

Feeds are parsed with the standard library's XML parser, one payload at a time, and dates with
``datetime.strptime`` per accepted shape; this is deliberately the slow, obvious way.
"""

from __future__ import annotations

import os
import re
import xml.etree.ElementTree as ET
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq


def table_rows(base_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base_dir, f"{name}.parquet")).to_pylist()


def _doc(body: str, root_tag: str):
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None
    if root.tag != root_tag:
        return None
    return root


def _text(item, tag: str, atom: bool = False):
    el = item.find(f"{{http://www.w3.org/2005/Atom}}{tag}" if atom else tag)
    if el is None:
        return None
    return "".join(el.itertext())


def _strip(value):
    return None if value is None else value.strip()


def rss_items(base_dir: str, kind: str) -> list[dict]:
    """(payload_id, pos) -> raw element texts of every item of well-formed RSS payloads of a kind."""
    out = []
    for p in table_rows(base_dir, "payloads"):
        if p["kind"] != kind or p["status"] != 200 or not p["body"]:
            continue
        root = _doc(p["body"], "rss")
        if root is None or root.find("channel") is None:
            continue
        for pos, item in enumerate(root.find("channel").findall("item"), start=1):
            out.append({"payload_id": p["payload_id"], "pos": pos, "source_rank": p["source_rank"],
                        "fetched_at": p["fetched_at"], "title": _text(item, "title"), "link": _text(item, "link"),
                        "pubDate": _text(item, "pubDate"), "description": _text(item, "description")})
    return out


def atom_items(base_dir: str) -> list[dict]:
    ns = "{http://www.w3.org/2005/Atom}"
    out = []
    for p in table_rows(base_dir, "payloads"):
        if p["kind"] != "atom" or p["status"] != 200 or not p["body"]:
            continue
        root = _doc(p["body"], f"{ns}feed")
        if root is None:
            continue
        for pos, entry in enumerate(root.findall(f"{ns}entry"), start=1):
            links = entry.findall(f"{ns}link")
            updated = _text(entry, "updated", atom=True)
            published = _text(entry, "published", atom=True)
            out.append({"payload_id": p["payload_id"], "pos": pos, "source_rank": p["source_rank"],
                        "fetched_at": p["fetched_at"],
                        "title": _strip(_text(entry, "title", atom=True)),
                        "link": links[0].get("href") if links else None,
                        "pub_raw": updated if updated else published})
    return out


_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
_RFC = re.compile(r"^(?:(mon|tue|wed|thu|fri|sat|sun),\s+)?(\d{1,2})\s+([a-z]{3})\s+(\d{4})\s+"
                  r"(\d{1,2}):(\d{1,2}):(\d{1,2})\s+([+-]\d{4}|gmt|utc|est|edt|pst|pdt)$")
_ISO = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})t(\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.(\d{1,6}))?"
                  r"(z|[+-]\d{2}:?\d{2})$")
_SPACED = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})$")
_DATE = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})$")


def _offset(zone: str) -> timedelta | None:
    if zone in ("z", "gmt", "utc", "est", "edt", "pst", "pdt"):
        return timedelta(0)
    digits = zone.replace(":", "")
    hours, minutes = int(digits[1:3]), int(digits[3:5])
    if hours > 23 or minutes > 59:
        return None
    sign = -1 if digits[0] == "-" else 1
    return sign * timedelta(hours=hours, minutes=minutes)


def _build(y, mo, d, h, mi, s, us=0, offset=timedelta(0)):
    try:
        local = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), us)
    except ValueError:
        return None
    return local - offset


def parse_date(raw: str | None, profile: str) -> datetime | None:
    """Naive UTC datetime for a raw item date, or None; profile is 'feed' or 'job'."""
    if raw is None:
        return None
    s = raw.strip().lower()
    m = _RFC.match(s)
    if m and m.group(3) in _MONTHS:
        weekday, zone = m.group(1), m.group(8)
        needs_weekday = profile == "job" or zone in ("est", "edt", "pst", "pdt")
        if needs_weekday and weekday is None:
            return None
        off = _offset(zone)
        if off is None:
            return None
        return _build(m.group(4), _MONTHS.index(m.group(3)) + 1, m.group(2), m.group(5), m.group(6), m.group(7),
                      offset=off)
    m = _ISO.match(s)
    if m:
        off = _offset(m.group(8))
        if off is None:
            return None
        frac = int((m.group(7) or "0").ljust(6, "0"))
        return _build(*m.group(1, 2, 3, 4, 5, 6), frac, off)
    m = _SPACED.match(s)
    if m:
        return _build(*m.groups())
    if profile == "job":
        m = _DATE.match(s)
        if m:
            return _build(*m.groups(), 0, 0, 0)
    return None


def as_naive_utc(value):
    if value is None:
        return None
    if value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


TOPIC_WORDS = ["ai", "ml", "machine learning", "deep learning", "nlp", "llm", "data scientist",
               "computer vision", "artificial intelligence"]


def json_postings(base_dir: str) -> list[dict]:
    """Board and aggregator postings read with the json module; the aggregator keeps AI titles only."""
    import json
    out = []
    for p in table_rows(base_dir, "payloads"):
        if p["kind"] not in ("board", "aggregator") or p["status"] != 200 or not p["body"]:
            continue
        try:
            doc = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("jobs"), list):
            continue
        for pos, job in enumerate(doc["jobs"], start=1):
            job = job if isinstance(job, dict) else {}
            if p["kind"] == "board":
                url, date = job.get("absolute_url"), job.get("updated_at")
            else:
                url, date = job.get("url"), job.get("publication_date")
                title = job.get("title")
                if title is None or not any(w in title.lower() for w in TOPIC_WORDS):
                    continue
            out.append({"payload_id": p["payload_id"], "pos": pos, "source_rank": p["source_rank"],
                        "fetched_at": p["fetched_at"], "url": url, "date_raw": date})
    return out


def keep_first_by_url(rows: list[dict], url_key: str, seen: set[str]) -> dict[str, tuple]:
    """Trimmed, non-empty, unseen URL -> (payload_id, pos) of its first row by source order."""
    best = {}
    for r in rows:
        url = (r[url_key] or "").strip()
        if not url or url in seen:
            continue
        order = (r["source_rank"], r["fetched_at"], r["payload_id"], r["pos"])
        if url not in best or order < best[url][0]:
            best[url] = (order, (r["payload_id"], r["pos"]))
    return {u: v[1] for u, v in best.items()}


def payload_reasons(base_dir: str) -> dict[int, str]:
    """payload_id -> why it yields no items (http_status, empty_body, malformed), for failing payloads."""
    import json
    roots = {"rss": "rss", "rss_jobs": "rss", "atom": "{http://www.w3.org/2005/Atom}feed"}
    out = {}
    for p in table_rows(base_dir, "payloads"):
        kind, body = p["kind"], p["body"]
        if p["status"] != 200:
            out[p["payload_id"]] = "http_status"
        elif not body:
            out[p["payload_id"]] = "empty_body"
        elif kind in ("directory", "daily_papers", "board", "aggregator"):
            try:
                doc = json.loads(body)
            except ValueError:
                doc = None
            ok = isinstance(doc, list) if kind in ("directory", "daily_papers") else (
                isinstance(doc, dict) and isinstance(doc.get("jobs"), list))
            if not ok:
                out[p["payload_id"]] = "malformed"
        elif kind in roots:
            root = _doc(body, roots[kind])
            if root is None or (kind != "atom" and root.find("channel") is None):
                out[p["payload_id"]] = "malformed"
    return out


def split_title(raw: str) -> tuple[str, str]:
    """('Role', 'Company') of 'Role at Company (Place)'; company 'Unknown' without ' at '."""
    m = re.search(r"\s+at\s+", raw)
    if not m:
        return raw.strip(), "Unknown"
    company = raw[m.end():].strip()
    if company.endswith(")"):
        company = company[:-1]
    company = company.split(" (", 1)[0].strip()
    return raw[:m.start()].strip(), company
