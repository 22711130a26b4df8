from pyspark.sql import functions as F
from ingestkit.plans.news import article_text_expr, page_views, phrase_lines_expr, truncate_expr

LONG = "one two three four five six seven eight nine ten"


def _article(spark, html):
    df = spark.createDataFrame([(html,)], "html string")
    return page_views(df).select(article_text_expr(F.col("html"), F.col("views")).alias("t")).first().t


def test_container_and_paragraph_rules(spark):
    html = ("<html><head><title>T</title><script>var s='</p>';</script></head><body>"
            f"<nav>Home &middot; News</nav><article><h1>Head</h1><p>{LONG} &amp; more<p>{LONG} again</p>"
            "<p>too short here</p><p>" + LONG + " cookie banner</p></article>"
            f"<footer><p>{LONG} outside</p></footer></body></html>")
    assert _article(spark, html) == f"{LONG} & more {LONG} again"


def test_class_container_and_whole_page_fallback(spark):
    html = f"<div><p>{LONG} first</p></div><div class='x post-content'><p>{LONG} second</p></div>"
    assert _article(spark, html) == f"{LONG} second"
    short = "<html><head><title>Title</title><style>p{}</style></head><body><p>short</p> <b>x</b></body></html>"
    # text nodes are concatenated as they stand, so the title runs into the body text
    assert _article(spark, short) == "Titleshort x"


def test_failed_and_capped_text(spark):
    assert _article(spark, "") == "Failed to fetch article body."
    assert _article(spark, None) == "Failed to fetch article body."
    big = "<article><p>" + " ".join(["word"] * 3000) + "</p></article>"
    text = _article(spark, big)
    assert len(text) == 8000 + len(" ... [truncated]") and text.endswith(" ... [truncated]")


def test_phrase_lines(spark):
    html = "<html><head><meta x='1'><script>bad()</script></head><body><p>A  b</p>\n<div>c\nd</div><noscript>no</noscript></body></html>"
    df = spark.createDataFrame([(html,)], "html string")
    got = page_views(df).select(phrase_lines_expr(F.col("views.spaced_text")).alias("t")).first().t
    assert got == "A\nb\nc\nd"


def test_truncate(spark):
    marker = "\n... [truncated due to length] ..."
    rows = [(None,), ("short",), ("x" * 15 + " " + "y" * 10,), ("x" * 17 + " " + "y" * 10,), ("abcdefghij" * 3,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r.v for r in df.select(truncate_expr(F.col("t"), 20).alias("v")).collect()]
    assert got == ["", "short", "x" * 15 + " " + "y" * 4 + marker, "x" * 17 + marker, "abcdefghij" * 2 + marker]


def test_inline_elements_do_not_cut_paragraphs(spark):
    words = 'one two three <span class="body-link">four five</span> six seven eight nine ten'
    assert _article(spark, f"<article><p>{words}</p></article>") == LONG
    # an unclosed paragraph before the article's container still ends there
    page = f"<p>{LONG} teaser<div class='entry-content'><p>{words}</p></div>"
    assert _article(spark, page) == LONG
