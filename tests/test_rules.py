from pyspark.sql import functions as F

from ingestkit.functions.text import (
    classify_pricing_expr, classify_role_expr, coerce_pricing_expr, flag_remote_expr, topic_title_expr,
)
from ingestkit.plans.jobs import split_title


def test_pricing_rules(spark):
    rows = [("An open source data framework for LLM apps", ["Developer Tools", "AI"], "FREE"),
            ("enterprise grade writing platform. Book a demo", ["Enterprise SaaS"], "ENTERPRISE"),
            ("The AI code editor. Try for free", ["Developer Tools"], "FREEMIUM"),
            ("Open source, book a demo", None, "FREE"),
            ("Monthly subscription", [], "PAID"),
            ("Nothing to see", ["enterprise"], "ENTERPRISE"),
            ("Nothing to see", ["Enterprise "], "FREEMIUM"),
            (None, None, "FREEMIUM")]
    df = spark.createDataFrame(rows, "d string, tags array<string>, want string")
    got = df.select(classify_pricing_expr(F.col("d"), F.col("tags")).alias("p"), "want").collect()
    assert [g.p for g in got] == [g.want for g in got]


def test_coerce_pricing(spark):
    rows = [("paid", "PAID"), ("Paid ", "FREEMIUM"), ("enterprise", "ENTERPRISE"), ("", "FREEMIUM"), (None, "FREEMIUM"),
            ("12", "FREEMIUM")]
    df = spark.createDataFrame(rows, "label string, want string")
    assert [r.p for r in df.select(coerce_pricing_expr(F.col("label")).alias("p")).collect()] == [r[1] for r in rows]


def test_roles_and_remote(spark):
    rows = [("Senior Machine Learning Engineer", "Remote", "We offer remote work", "Engineering", True),
            ("AI Research Scientist", "San Francisco, CA", "Join our office", "Research", False),
            ("Recruiter", None, None, "Design", False),
            ("People Partner", None, None, "Design", False),
            ("Business Development Lead", None, None, "Product", False),
            ("Enterprise Account Manager", None, None, "Marketing", False),
            ("Research Engineer", None, None, "Engineering", False),
            ("Office Manager", None, "This role is not remote", "Operations", True),
            (None, None, None, "Operations", False)]
    df = spark.createDataFrame(rows, "title string, loc string, descr string, role string, remote boolean")
    got = df.select(classify_role_expr(F.col("title")).alias("r"),
                    flag_remote_expr(F.col("title"), F.col("loc"), F.col("descr")).alias("x")).collect()
    assert [(g.r, g.x) for g in got] == [(r[3], r[4]) for r in rows]


def test_topic_titles(spark):
    rows = [("Retail Manager", True), ("Data Scientist", True), ("Office Manager", False), (None, False)]
    df = spark.createDataFrame(rows, "t string, want boolean")
    assert [r.k for r in df.select(topic_title_expr(F.col("t")).alias("k")).collect()] == [r[1] for r in rows]


def test_split_title_company(spark):
    rows = [("ML Engineer at Acme (Berlin)", "ML Engineer", "Acme"), ("ML Engineer", "ML Engineer", "Unknown"),
            ("Data  at  Lomi & Rixsoka Corp (San Francisco, CA)", "Data", "Lomi & Rixsoka Corp"),
            ("Head of Sales At Acme", "Head of Sales At Acme", "Unknown"),
            ("Engineer at Acme", "Engineer", "Acme"), ("", "", "Unknown")]
    df = spark.createDataFrame([(r[0],) for r in rows], "raw string")
    t, c = split_title(F.col("raw"))
    got = df.select(t.alias("t"), c.alias("c")).collect()
    assert [(g.t, g.c) for g in got] == [(r[1], r[2]) for r in rows]
