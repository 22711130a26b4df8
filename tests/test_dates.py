from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ingestkit.functions.dates import parse_feed_date, parse_job_date


def _parse(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    rows = df.select("i", fn(F.col("raw")).alias("ts")).orderBy("i").collect()
    return [r.ts.astimezone(timezone.utc).replace(tzinfo=None) if r.ts else None for r in rows]


def utc(*args):
    return datetime(*args)


FEED_CASES = [
    ("Sun, 21 Jun 2026 15:28:17 +0000", utc(2026, 6, 21, 15, 28, 17)),
    ("Tue, 19 May 2026 17:45:00 GMT", utc(2026, 5, 19, 17, 45, 0)),
    ("19 May 2026 17:45:00 UTC", utc(2026, 5, 19, 17, 45, 0)),
    ("  thu, 18 jun 2026 08:40:23 +0000 ", utc(2026, 6, 18, 8, 40, 23)),
    ("Mon, 21 Jun 2026 15:28:17 +0000", utc(2026, 6, 21, 15, 28, 17)),
    ("4 Jun 2026 3:13:39 +0200", utc(2026, 6, 4, 1, 13, 39)),
    ("Sun, 14 Jun 2026 21:15:52 EST", utc(2026, 6, 14, 21, 15, 52)),
    ("14 Jun 2026 21:15:52 EST", None),
    ("2026-06-22T14:35:10Z", utc(2026, 6, 22, 14, 35, 10)),
    ("2026-06-22T14:35:10.123456+00:00", utc(2026, 6, 22, 14, 35, 10, 123456)),
    ("2026-06-22T14:35:10.1234567+00:00", None),
    ("2026-06-22T14:35:10+05:30", utc(2026, 6, 22, 9, 5, 10)),
    ("2026-06-22T14:35:10-0130", utc(2026, 6, 22, 16, 5, 10)),
    ("2026-06-22 14:35:10", utc(2026, 6, 22, 14, 35, 10)),
    ("2026-06-22T14:35:10", None),
    ("2026-06-22", None),
    ("2026-02-30 10:00:00", None),
    ("2026-06-22 10:00:60", None),
    ("yesterday", None),
    ("", None),
    (None, None),
]

JOB_CASES = [
    ("2026-06-22T14:35:10Z", utc(2026, 6, 22, 14, 35, 10)),
    ("Sun, 21 Jun 2026 15:28:17 EST", utc(2026, 6, 21, 15, 28, 17)),
    ("Sun, 21 Jun 2026 15:28:17 GMT", utc(2026, 6, 21, 15, 28, 17)),
    ("21 Jun 2026 15:28:17 +0000", None),
    ("2026-06-22", utc(2026, 6, 22)),
    ("2026-6-2", utc(2026, 6, 2)),
    ("2026-06-22T14:35:10", None),
    ("2026-06-22 14:35:10", utc(2026, 6, 22, 14, 35, 10)),
    ("n/a", None),
]


@pytest.mark.parametrize("profile", ["feed", "job"])
def test_date_shapes(spark, profile):
    cases = FEED_CASES if profile == "feed" else JOB_CASES
    fn = parse_feed_date if profile == "feed" else parse_job_date
    got = _parse(spark, fn, [c[0] for c in cases])
    assert got == [c[1] for c in cases]
