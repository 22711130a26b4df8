"""Shredding of landed source payloads into item rows, and routing of broken payloads.

Each payload body is parsed once with a declared schema (``from_json`` / ``from_xml``), so the work is
spread over the tasks reading ``payloads``; nothing is collected. A payload that cannot be parsed yields
no items and is reported by :func:`source_errors` instead of stopping the other sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestkit.functions.text import strip_ws

OK = 200
KINDS = ["directory", "daily_papers", "rss", "atom", "board", "aggregator", "rss_jobs"]

DIRECTORY_SCHEMA = (
    "array<struct<name string, status string, website string, team_size string, url string, slug string, "
    "long_description string, one_liner string, tags array<string>>>"
)
# The team size is read a second time as a variant: the text form above keeps a number as written
# ("7.0"), and the variant tells a JSON number from a JSON string, which the employee count needs.
TEAM_SIZE_SCHEMA = "array<struct<team_size variant>>"
DAILY_PAPERS_SCHEMA = (
    "array<struct<publishedAt string, paper struct<id string, title string, githubRepo string, "
    "publishedAt string, authors array<string>>>>"
)
# Postings, their locations and authors are read as text first, so that an odd one spoils only itself.
JOBS_SCHEMA = "struct<jobs array<string>, _corrupt_record string>"
POSTING_SCHEMAS = {
    "board": "struct<absolute_url string, updated_at string, title string, location string, content string>",
    "aggregator": "struct<url string, publication_date string, title string, company_name string, description string>",
}
RSS_SCHEMA = (
    "channel struct<item array<struct<title string, link string, pubDate string, description string>>>, "
    "_corrupt_record string"
)
ATOM_SCHEMA = (
    "entry array<struct<title string, link array<struct<_href string>>, published string, updated string>>, "
    "_corrupt_record string"
)
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}

PAYLOAD_COLUMNS = ["payload_id", "source_rank", "kind", "listing_date", "fetched_at"]


def _xml_root(body: Column, root: str) -> Column:
    prolog = r"(?s)^[ \t\r\n]*(?:<\?xml.*?\?>)?(?:[ \t\r\n]*(?:<!--.*?-->|<!DOCTYPE[^>]*>|<\?.*?\?>))*[ \t\r\n]*"
    return body.rlike(prolog + rf"<{root}[\s/>]")


def _xml_ends(body: Column, root: str) -> Column:
    """Nothing but comments and white space follows the root element."""
    return body.rlike(rf"(?s)(?:</{root}[ \t\r\n]*>|<{root}[^<>]*/>)(?:[ \t\r\n]|<!--.*?-->)*+$")


def _json_starts(body: Column, char: str) -> Column:
    return body.rlike(r"^[ \t\r\n]*" + "\\" + char)


def _one_json_value(body: Column) -> Column:
    """No other text follows the document: in brackets it is an array of one value."""
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", JSON_OPTIONS)
    return F.coalesce(F.size(values) == 1, F.lit(False))


def postings(kind: str, doc: Column) -> Column:
    """The postings of a board or aggregator document in their places; null for one that is not an object."""
    return F.transform(doc["jobs"], lambda text: F.when(
        _json_starts(text, "{"), F.from_json(text, POSTING_SCHEMAS[kind], JSON_OPTIONS)))


def parse_body(kind: str, body: Column) -> Column:
    if kind == "directory":
        return F.from_json(body, DIRECTORY_SCHEMA, JSON_OPTIONS)
    if kind == "daily_papers":
        return F.from_json(body, DAILY_PAPERS_SCHEMA, JSON_OPTIONS)
    if kind in POSTING_SCHEMAS:
        return F.from_json(body, JOBS_SCHEMA, JSON_OPTIONS)
    if kind in ("rss", "rss_jobs"):
        return F.from_xml(body, RSS_SCHEMA, XML_OPTIONS)
    if kind == "atom":
        return F.from_xml(body, ATOM_SCHEMA, XML_OPTIONS)
    raise ValueError(f"unknown payload kind {kind!r}")


def _top_level_ok(kind: str, body: Column) -> Column:
    if kind in ("directory", "daily_papers"):
        return _json_starts(body, "[") & _one_json_value(body)
    if kind in ("board", "aggregator"):
        return _json_starts(body, "{") & _one_json_value(body)
    root = "feed" if kind == "atom" else "rss"
    return _xml_root(body, root) & _xml_ends(body, root)


def _doc_ok(kind: str, d: Column) -> Column:
    if kind in ("directory", "daily_papers"):
        return d.isNotNull()
    if kind in ("board", "aggregator"):
        return d["_corrupt_record"].isNull() & d["jobs"].isNotNull()
    if kind in ("rss", "rss_jobs"):
        return d["_corrupt_record"].isNull() & d["channel"].isNotNull()
    return d["_corrupt_record"].isNull()


def checked_doc(kind: str, body: Column) -> Column:
    """The parsed document when the body is well formed for its kind, else null.

    The body is parsed exactly once: the parse is bound to a lambda variable before it is checked.
    """
    docs = F.filter(F.array(parse_body(kind, body)), lambda d: _doc_ok(kind, d))
    return F.when(_top_level_ok(kind, body), F.try_element_at(docs, F.lit(1)))


def fetched(payloads: DataFrame, kind: str) -> DataFrame:
    """Payloads of one kind that came back with a body (pushed down to the scan)."""
    return payloads.filter((F.col("kind") == kind) & (F.col("status") == OK) & F.col("body").isNotNull()
                           & (F.col("body") != ""))


def parsed(payloads: DataFrame, kind: str) -> DataFrame:
    """Payloads of one kind with their document in ``doc``; null for a malformed body."""
    return fetched(payloads, kind).select(*PAYLOAD_COLUMNS, checked_doc(kind, F.col("body")).alias("doc"))


def error_reason(kind: Column, status: Column, body: Column) -> Column:
    """Why a payload yields no items: http_status, empty_body or malformed; null when it is fine."""
    malformed = F.lit(None).cast("boolean")
    for k in KINDS:
        malformed = F.when(kind == k, checked_doc(k, body).isNull()).otherwise(malformed)
    return (
        F.when(status != OK, "http_status")
        .when(body.isNull() | (body == ""), "empty_body")
        .when(malformed, "malformed")
    )


def source_errors(payloads: DataFrame) -> DataFrame:
    """One row per payload that failed to fetch or to parse, in one pass over the payloads."""
    # The reason passes through a generator so that the null filter cannot be pushed below the
    # projection, which would evaluate (and parse) it twice.
    reason = error_reason(F.col("kind"), F.col("status"), F.col("body"))
    return (
        payloads.filter(F.col("kind").isin(KINDS))
        .select("payload_id", "source_rank", "kind", "status", F.explode_outer(F.array(reason)).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def _explode(df: DataFrame, array_col: Column) -> DataFrame:
    # The outer form keeps Catalyst from inferring a filter on the array below the projection,
    # which would parse every body again; rows without items are dropped after the generate.
    return (
        df.select(*PAYLOAD_COLUMNS, F.posexplode_outer(array_col).alias("pos0", "it"))
        .filter(F.col("pos0").isNotNull())
        .withColumn("pos", (F.col("pos0") + 1).cast("int"))
        .drop("pos0")
    )


def employee_count_expr(v: Column) -> Column:
    """JSON integer as is, JSON fraction truncated toward zero, whole-number string, else null."""
    kind = F.schema_of_variant(v)
    text = F.variant_get(v, "$", "string")
    numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("bigint"))
        .when(kind == "STRING", F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint")))
        .when(numeric, F.try_variant_get(v, "$", "bigint"))
    )


def scan_companies(payloads: DataFrame, employees: bool = False) -> DataFrame:
    """Directory payloads to one row per company record.

    With ``employees`` each also has its ``employee_count``; its rules depend on the JSON type of the team
    size, which takes a second parse of every body.
    """
    docs, items, it = parsed(payloads, "directory"), F.col("doc"), F.col("it")
    if employees:
        docs = fetched(payloads, "directory").select(
            *PAYLOAD_COLUMNS, checked_doc("directory", F.col("body")).alias("doc"),
            F.from_json(F.col("body"), TEAM_SIZE_SCHEMA, JSON_OPTIONS).alias("sizes"))
        items = F.when(F.col("doc").isNotNull(), F.arrays_zip(F.col("doc"), F.col("sizes")))
        it = F.col("it.doc")
    return _explode(docs, items).select(
        *PAYLOAD_COLUMNS, "pos",
        it["name"].alias("name"), it["status"].alias("status"), it["website"].alias("website"),
        it["team_size"].alias("team_size"),
        it["url"].alias("url"), it["slug"].alias("slug"),
        it["long_description"].alias("long_description"), it["one_liner"].alias("one_liner"),
        it["tags"].alias("tags"),
        *([employee_count_expr(F.col("it.sizes.team_size")).alias("employee_count")] if employees else []),
    )


def scan_daily_papers(payloads: DataFrame) -> DataFrame:
    it = F.col("it")
    paper = it["paper"]
    return _explode(parsed(payloads, "daily_papers"), F.col("doc")).select(
        *PAYLOAD_COLUMNS, "pos",
        paper["id"].alias("paper_id"), paper["title"].alias("title"), paper["githubRepo"].alias("github_repo"),
        paper["publishedAt"].alias("paper_published_at"), it["publishedAt"].alias("listing_published_at"),
        F.coalesce(F.transform(paper["authors"], lambda a: F.get_json_object(a, "$.name")), F.array().cast("array<string>"))
        .alias("authors"),
    )


def scan_rss(payloads: DataFrame, kind: str = "rss") -> DataFrame:
    """RSS channel items with raw element texts (null when an element is absent)."""
    it = F.col("it")
    return _explode(parsed(payloads, kind), F.col("doc.channel.item")).select(
        *PAYLOAD_COLUMNS, "pos",
        it["title"].alias("title_raw"), it["link"].alias("link_raw"),
        it["pubDate"].alias("pub_raw"), it["description"].alias("description"),
    )


def scan_rss_news(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    items = scan_rss(payloads, "rss")
    return items.join(sources.select("source_rank", "source_name"), "source_rank", "left").select(
        *PAYLOAD_COLUMNS, "pos", "source_name",
        strip_ws(F.col("title_raw")).alias("title"), strip_ws(F.col("link_raw")).alias("link"),
        "pub_raw", "description",
    )


def scan_atom_news(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    it = F.col("it")
    updated, published = it["updated"], it["published"]
    items = _explode(parsed(payloads, "atom"), F.col("doc.entry")).select(
        *PAYLOAD_COLUMNS, "pos",
        strip_ws(it["title"]).alias("title"),
        F.try_element_at(it["link"], F.lit(1))["_href"].alias("link"),
        F.when(updated.isNotNull() & (updated != ""), updated).otherwise(published).alias("pub_raw"),
    )
    return items.join(sources.select("source_rank", "source_name"), "source_rank", "left")


def _location_name(raw: Column) -> Column:
    return F.when(raw.rlike(r"^[ \t\r\n]*\{"), F.get_json_object(raw, "$.name"))


def scan_board_jobs(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    it = F.col("it")
    items = _explode(parsed(payloads, "board"), postings("board", F.col("doc"))).filter(it.isNotNull()).select(
        *PAYLOAD_COLUMNS, "pos",
        it["absolute_url"].alias("url"), it["updated_at"].alias("date_raw"), it["title"].alias("title"),
        _location_name(it["location"]).alias("location"), it["content"].alias("description"),
    )
    return items.join(sources.select("source_rank", F.col("employer").alias("company")), "source_rank", "left")


def scan_aggregator_jobs(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    it = F.col("it")
    items = _explode(parsed(payloads, "aggregator"), postings("aggregator", F.col("doc"))).filter(it.isNotNull()).select(
        *PAYLOAD_COLUMNS, "pos",
        it["url"].alias("url"), it["publication_date"].alias("date_raw"), it["title"].alias("title"),
        it["company_name"].alias("company"), it["description"].alias("description"),
    )
    return items.join(sources.select("source_rank", F.col("default_location").alias("location")),
                      "source_rank", "left")


def scan_rss_jobs(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    items = scan_rss(payloads, "rss_jobs").select(
        *PAYLOAD_COLUMNS, "pos",
        F.coalesce(F.col("link_raw"), F.lit("")).alias("url"),
        F.coalesce(F.col("pub_raw"), F.lit("")).alias("date_raw"),
        F.coalesce(F.col("title_raw"), F.lit("")).alias("raw_title"),
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
    )
    return items.join(sources.select("source_rank", F.col("default_location").alias("location")),
                      "source_rank", "left")


# ---- one pass over the payloads for every shape of a family ---------------------------------------
#
# Downstream plans need the postings of all three job shapes (and the items of both feed shapes)
# together. Reading them through one scan with one generator reads each payload body once, instead
# of once per shape, and leaves a single row stream for the ledger anti-join and the keep-first
# aggregate, so neither is repeated per shape.

JOB_KINDS = ["board", "aggregator", "rss_jobs"]
FEED_KINDS = ["rss", "atom"]


def _no_text() -> Column:
    return F.lit(None).cast("string")


def _board_item(j: Column) -> Column:
    return F.struct(j["absolute_url"].alias("url"), j["updated_at"].alias("date_raw"), j["title"].alias("title"),
                    _no_text().alias("company"), _location_name(j["location"]).alias("location"),
                    j["content"].alias("description"))


def _aggregator_item(j: Column) -> Column:
    return F.struct(j["url"].alias("url"), j["publication_date"].alias("date_raw"), j["title"].alias("title"),
                    j["company_name"].alias("company"), _no_text().alias("location"),
                    j["description"].alias("description"))


def _rss_job_item(i: Column) -> Column:
    blank = F.lit("")
    return F.struct(F.coalesce(i["link"], blank).alias("url"), F.coalesce(i["pubDate"], blank).alias("date_raw"),
                    F.coalesce(i["title"], blank).alias("title"), _no_text().alias("company"),
                    _no_text().alias("location"), F.coalesce(i["description"], blank).alias("description"))


def job_items(payloads: DataFrame) -> DataFrame:
    """Raw postings of the board, aggregator and RSS job shapes, from one scan; ``kind`` tells the shape.

    Columns are as the per-shape scans give them before the source list is consulted: ``company`` is
    the aggregator's employer name, ``location`` the board's location name, and RSS titles are unsplit.
    """
    kind, body = F.col("kind"), F.col("body")
    items = (
        F.when(kind == "board", F.transform(postings("board", checked_doc("board", body)), lambda j: F.when(j.isNotNull(), _board_item(j))))
        .when(kind == "aggregator", F.transform(postings("aggregator", checked_doc("aggregator", body)),
                                                  lambda j: F.when(j.isNotNull(), _aggregator_item(j))))
        .when(kind == "rss_jobs", F.transform(checked_doc("rss_jobs", body)["channel"]["item"], _rss_job_item))
    )
    rows = fetched_kinds(payloads, JOB_KINDS).select(*PAYLOAD_COLUMNS, items.alias("items"))
    it = F.col("it")
    return _explode(rows, F.col("items")).filter(it.isNotNull()).select(
        *PAYLOAD_COLUMNS, "pos", *[it[c].alias(c) for c in
                                   ["url", "date_raw", "title", "company", "location", "description"]])


def _rss_news_item(i: Column) -> Column:
    return F.struct(strip_ws(i["title"]).alias("title"), strip_ws(i["link"]).alias("link"),
                    i["pubDate"].alias("pub_raw"), i["description"].alias("description"))


def _atom_item(e: Column) -> Column:
    updated, published = e["updated"], e["published"]
    return F.struct(strip_ws(e["title"]).alias("title"),
                    F.try_element_at(e["link"], F.lit(1))["_href"].alias("link"),
                    F.when(updated.isNotNull() & (updated != ""), updated).otherwise(published).alias("pub_raw"),
                    _no_text().alias("description"))


def feed_items(payloads: DataFrame) -> DataFrame:
    """Items of RSS and Atom news feeds from one scan, with trimmed title and link."""
    kind, body = F.col("kind"), F.col("body")
    items = (
        F.when(kind == "rss", F.transform(checked_doc("rss", body)["channel"]["item"], _rss_news_item))
        .when(kind == "atom", F.transform(checked_doc("atom", body)["entry"], _atom_item))
    )
    rows = fetched_kinds(payloads, FEED_KINDS).select(*PAYLOAD_COLUMNS, items.alias("items"))
    it = F.col("it")
    return _explode(rows, F.col("items")).select(
        *PAYLOAD_COLUMNS, "pos", *[it[c].alias(c) for c in ["title", "link", "pub_raw", "description"]])


def fetched_kinds(payloads: DataFrame, kinds: list[str]) -> DataFrame:
    """Payloads of some kinds that came back with a body (pushed down to the scan)."""
    body = F.col("body")
    return payloads.filter(F.col("kind").isin(kinds) & (F.col("status") == OK) & body.isNotNull() & (body != ""))
