"""Date parsing for feed items and job postings, as native expressions.

Each accepted shape is one anchored, case-insensitive regex. Fields are taken with regexp_extract and
assembled with try_make_timestamp in UTC, then the zone offset is applied. An unknown shape or an
impossible field value gives null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestkit.functions.text import WS_CLASS, strip_ws

WEEKDAYS = "mon|tue|wed|thu|fri|sat|sun"
MONTHS = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
# Zone names read as UTC (no shift), as the source systems do.
US_ZONES = ["est", "edt", "pst", "pdt"]
_W = f"{WS_CLASS}+"
_TIME = r"(\d{1,2}):(\d{1,2}):(\d{1,2})"

# RFC 822 style: optional weekday, day, month name, year, time, zone.
RFC_OPTIONAL_WEEKDAY = (
    rf"(?i)^(?:({WEEKDAYS}),{_W})?(\d{{1,2}}){_W}({MONTHS}){_W}(\d{{4}}){_W}{_TIME}{_W}"
    rf"([+-]\d{{2}}[0-5]\d|gmt|utc|est|edt|pst|pdt)$"
)
RFC_WEEKDAY = (
    rf"(?i)^({WEEKDAYS}),{_W}(\d{{1,2}}){_W}({MONTHS}){_W}(\d{{4}}){_W}{_TIME}{_W}"
    rf"([+-]\d{{2}}[0-5]\d|gmt|utc|est|edt|pst|pdt)$"
)
# ISO 8601 with T, up to six fraction digits and a zone.
ISO_ZONED = rf"(?i)^(\d{{4}})-(\d{{1,2}})-(\d{{1,2}})t{_TIME}(?:\.(\d{{1,6}}))?(z|[+-]\d{{2}}:?[0-5]\d)$"
# Date and time separated by white space, read as UTC.
SPACED = rf"^(\d{{4}})-(\d{{1,2}})-(\d{{1,2}}){_W}{_TIME}$"
# Bare date, midnight UTC.
DATE_ONLY = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"


_SEP = "\u0001"
# Capture-group count of each shape's pattern.
_GROUPS = {RFC_OPTIONAL_WEEKDAY: 8, RFC_WEEKDAY: 8, ISO_ZONED: 8, SPACED: 6, DATE_ONLY: 3}


def _groups(s: Column, pattern: str) -> Column:
    """Every capture group of an anchored pattern from one regex pass, as an array; null when no match.

    One ``regexp_replace`` rewrites the whole match as its groups joined by a separator, which keeps
    the generated code small enough for whole-stage code generation (one ``regexp_extract`` per
    field would not be).
    """
    n = _GROUPS[pattern]
    joined = F.regexp_replace(s, pattern, _SEP.join(f"${i}" for i in range(1, n + 1)))
    return F.when(s.rlike(pattern), F.split(joined, _SEP, -1))


def _g(groups: Column, idx: int) -> Column:
    return groups.getItem(idx - 1)


def _int(groups: Column, idx: int) -> Column:
    return _g(groups, idx).cast("int")


def _assemble(y, mo, d, h, mi, sec, frac_us: Column, offset_s: Column) -> Column:
    base = F.try_make_timestamp(y, mo, d, h, mi, sec, F.lit("UTC"))
    micros = F.unix_micros(base) + frac_us.cast("bigint") - offset_s.cast("bigint") * F.lit(1_000_000)
    valid = (sec < 60) & (y >= 1)
    return F.when(valid & base.isNotNull(), F.timestamp_micros(micros))


def _offset_seconds(zone: Column) -> Column:
    z = F.lower(zone)
    digits = F.regexp_replace(z, ":", "")
    hours = F.substring(digits, 2, 2).cast("int")
    minutes = F.substring(digits, 4, 2).cast("int")
    sign = F.when(F.substring(digits, 1, 1) == "-", -1).otherwise(1)
    numeric = F.when(hours < 24, sign * (hours * 3600 + minutes * 60))
    return F.when(z.rlike(r"^[+-]"), numeric).otherwise(F.lit(0))


def _rfc(g: Column) -> Column:
    month = (F.instr(F.lit(MONTHS.replace("|", "")), F.lower(_g(g, 3))) + 2) / 3
    return _assemble(
        _int(g, 4), month.cast("int"), _int(g, 2), _int(g, 5), _int(g, 6), _int(g, 7),
        F.lit(0), _offset_seconds(_g(g, 8)),
    )


def _iso(g: Column) -> Column:
    frac = _g(g, 7)
    frac_us = F.when(frac == "", 0).otherwise(F.rpad(frac, 6, "0").cast("int"))
    return _assemble(_int(g, 1), _int(g, 2), _int(g, 3), _int(g, 4), _int(g, 5), _int(g, 6),
                     frac_us, _offset_seconds(_g(g, 8)))


def _spaced(g: Column) -> Column:
    return _assemble(_int(g, 1), _int(g, 2), _int(g, 3), _int(g, 4), _int(g, 5), _int(g, 6), F.lit(0), F.lit(0))


def _date_only(g: Column) -> Column:
    return _assemble(_int(g, 1), _int(g, 2), _int(g, 3), F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(0))


def _us_zone_has_weekday(g: Column) -> Column:
    return ~F.lower(_g(g, 8)).isin(US_ZONES) | (_g(g, 1) != "")


def parse_feed_date(raw: Column) -> Column:
    """Feed item dates: RFC 822 with or without weekday, ISO with zone, or 'yyyy-mm-dd HH:MM:SS'."""
    s = strip_ws(raw)
    rfc, iso, spaced = _groups(s, RFC_OPTIONAL_WEEKDAY), _groups(s, ISO_ZONED), _groups(s, SPACED)
    return (
        F.when(rfc.isNotNull() & _us_zone_has_weekday(rfc), _rfc(rfc))
        .when(iso.isNotNull(), _iso(iso))
        .when(spaced.isNotNull(), _spaced(spaced))
    )


def parse_job_date(raw: Column) -> Column:
    """Posting dates: RFC 822 with weekday, ISO with zone, 'yyyy-mm-dd HH:MM:SS' or a bare date."""
    s = strip_ws(raw)
    rfc, iso, spaced, day = (_groups(s, RFC_WEEKDAY), _groups(s, ISO_ZONED), _groups(s, SPACED),
                             _groups(s, DATE_ONLY))
    return (
        F.when(rfc.isNotNull(), _rfc(rfc))
        .when(iso.isNotNull(), _iso(iso))
        .when(spaced.isNotNull(), _spaced(spaced))
        .when(day.isNotNull(), _date_only(day))
    )


def with_date(df: DataFrame, raw: str, out: str, profile: str = "job") -> DataFrame:
    """``df`` with ``out``, the parsed UTC timestamp of column ``raw``; profile is 'job' or 'feed'.

    Same result as ``parse_job_date`` / ``parse_feed_date``, computed in steps: the trimmed text, then
    the groups of each shape, then the timestamp. Each step reads the previous one's columns, so the
    optimizer keeps the steps apart instead of copying the regex work into every place a group is
    used, and the whole stage still compiles to one small generated function.
    """
    shapes = (["rfc", "iso", "spaced", "day"] if profile == "job" else ["rfc", "iso", "spaced"])
    patterns = {"rfc": RFC_WEEKDAY if profile == "job" else RFC_OPTIONAL_WEEKDAY, "iso": ISO_ZONED,
                "spaced": SPACED, "day": DATE_ONLY}
    names = {k: f"_{out}_{k}" for k in shapes}
    trimmed = f"_{out}_s"
    step1 = df.withColumn(trimmed, strip_ws(F.col(raw)))
    step2 = step1.select("*", *[_groups(F.col(trimmed), patterns[k]).alias(names[k]) for k in shapes])
    g = {k: F.col(names[k]) for k in shapes}
    rfc_ok = g["rfc"].isNotNull() if profile == "job" else g["rfc"].isNotNull() & _us_zone_has_weekday(g["rfc"])
    ts = (F.when(rfc_ok, _rfc(g["rfc"])).when(g["iso"].isNotNull(), _iso(g["iso"]))
          .when(g["spaced"].isNotNull(), _spaced(g["spaced"])))
    if profile == "job":
        ts = ts.when(g["day"].isNotNull(), _date_only(g["day"]))
    # The timestamp comes out of a one-element generator: a later filter on it (freshness) then reads
    # the column instead of having the whole parse copied into the filter by predicate pushdown.
    return step2.select("*", F.explode(F.array(ts)).alias(out)).drop(trimmed, *names.values())
