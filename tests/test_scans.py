import json
from datetime import datetime, timezone

from ingestkit.sources import payloads as P
from ingestkit.sources.tables import SCHEMAS

T0 = datetime(2026, 6, 29, 12, 0, tzinfo=timezone.utc)

SOURCES = [(1, "dir", "directory", None, None), (3, "wire", "rss", None, None), (5, "lab", "atom", None, None),
           (8, "board_0", "board", "Acme", None), (11, "agg", "aggregator", None, "Remote"),
           (12, "jobsfeed", "rss_jobs", None, "Remote")]

# Bodies below are made up for the test, including the deliberately broken ones.
RSS = ('<?xml version="1.0"?><rss version="2.0"><channel><title>t</title>'
       '<item><title> A &amp; B </title><link> http://n/1 </link><pubDate> Sun, 28 Jun 2026 10:00:00 GMT</pubDate>'
       '<description>&lt;p&gt;hi&lt;/p&gt;</description></item><item><title/><link>http://n/2</link></item>'
       '</channel></rss>')
ATOM = ('<?xml version="1.0"?><feed xmlns="http://www.w3.org/2005/Atom"><entry><title>E</title>'
        '<link href="http://a/1"/><link rel="alternate" href="http://a/1?alt"/><published>p</published>'
        '<updated></updated></entry></feed>')
BOARD = json.dumps({"jobs": [{"absolute_url": "http://j/1", "updated_at": "2026-06-29", "title": "Engineer",
                              "location": None, "content": "x"},
                             {"absolute_url": "http://j/2", "title": "PM", "location": {"name": "Berlin"}}]})
AGG = json.dumps({"jobs": [{"url": "http://j/3", "title": "AI Lead", "company_name": "Zed"}]})
DIRECTORY = json.dumps([{"name": "Acme", "status": "Active", "website": "w", "team_size": 12.7, "tags": ["a", ""]},
                        {"name": "B", "team_size": "12.5"}, {"team_size": "40"}, {"team_size": None}])


def _payloads(spark):
    rows = [
        (1, 1, "directory", "u", None, T0, 200, DIRECTORY),
        (2, 3, "rss", "u", None, T0, 200, RSS),
        (3, 5, "atom", "u", None, T0, 200, ATOM),
        (4, 8, "board", "u", None, T0, 200, BOARD),
        (5, 11, "aggregator", "u", None, T0, 200, AGG),
        (6, 12, "rss_jobs", "u", None, T0, 200, RSS.replace("http://n/", "http://k/")),
        (7, 3, "rss", "u", None, T0, 200, RSS[:150]),
        (8, 8, "board", "u", None, T0, 500, "<html>busy</html>"),
        (9, 11, "aggregator", "u", None, T0, 200, ""),
        (10, 1, "directory", "u", None, T0, 200, '{"jobs": []}'),
        (11, 3, "rss", "u", None, T0, 200, "<html><body>not a feed</body></html>"),
        (12, 8, "board", "u", None, T0, 200, '{"jobs": []}'),
    ]
    return spark.createDataFrame(rows, SCHEMAS["payloads"])


def test_errors_route_bad_payloads(spark):
    got = {r.payload_id: r.reason for r in P.source_errors(_payloads(spark)).collect()}
    assert got == {7: "malformed", 8: "http_status", 9: "empty_body", 10: "malformed", 11: "malformed"}


def test_scans(spark):
    payloads = _payloads(spark)
    sources = spark.createDataFrame(SOURCES, SCHEMAS["sources"])
    companies = P.scan_companies(payloads, employees=True).orderBy("pos").collect()
    assert [(c.pos, c.team_size, c.employee_count) for c in companies] == [
        (1, "12.7", 12), (2, "12.5", None), (3, "40", 40), (4, None, None)]
    assert companies[0].tags == ["a", ""] and companies[1].tags is None
    rss = P.scan_rss_news(payloads, sources).orderBy("pos").collect()
    assert [(r.title, r.link, r.pub_raw, r.description) for r in rss] == [
        ("A & B", "http://n/1", " Sun, 28 Jun 2026 10:00:00 GMT", "<p>hi</p>"), ("", "http://n/2", None, None)]
    atom = P.scan_atom_news(payloads, sources).collect()
    assert [(a.title, a.link, a.pub_raw, a.source_name) for a in atom] == [("E", "http://a/1", "p", "lab")]
    board = P.scan_board_jobs(payloads, sources).orderBy("payload_id", "pos").collect()
    assert [(b.url, b.date_raw, b.location, b.company) for b in board] == [
        ("http://j/1", "2026-06-29", None, "Acme"), ("http://j/2", None, "Berlin", "Acme")]
    agg = P.scan_aggregator_jobs(payloads, sources).collect()
    assert [(a.url, a.company, a.location, a.date_raw) for a in agg] == [("http://j/3", "Zed", "Remote", None)]
    jobs = P.scan_rss_jobs(payloads, sources).orderBy("pos").collect()
    assert [(j.url, j.date_raw, j.raw_title) for j in jobs] == [
        (" http://k/1 ", " Sun, 28 Jun 2026 10:00:00 GMT", " A & B "), ("http://k/2", "", "")]
