"""String column expressions: trimming, name cleaning and ordered keyword rules.

Everything here builds Catalyst expressions, so it runs inside whole-stage code generation on the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.isspace() accepts, written as a Java regex class. Spark's own trim()
# and \s only know ASCII spaces, so names and dates are trimmed with this class instead.
WS_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WS_CHARS = WS_CLASS[1:-1]

# Legal words removed from company names, each with one optional trailing dot.
LEGAL_WORDS = ["inc", "corp", "co", "ltd", "gmbh", "sa", "pvt", "public", "limited", "corporation", "incorporated"]

# Ordered pricing rules: the first label whose keyword occurs in the description wins.
PRICING_RULES = [
    ("FREE", ["open source", "open-source", "free and open source", "github.com"]),
    ("ENTERPRISE", ["contact sales", "book a demo", "enterprise grade"]),
    ("PAID", ["subscription", "pricing start", "billing"]),
    ("FREEMIUM", ["free tier", "try for free", "freemium"]),
]
PRICING_DEFAULT = "FREEMIUM"
PRICING_LABELS = ["FREE", "FREEMIUM", "PAID", "ENTERPRISE"]
ENTERPRISE_TAG = "enterprise"

# Ordered role-family rules over the lower-cased title; Operations is the default.
ROLE_RULES = [
    ("Research", ["researcher", "research scientist", "postdoc", "scientist", "ai scientist"]),
    ("Engineering", ["engineer", "developer", "architect", "programmer", "technical", "coding", "software",
                     "infrastructure", "devops", "platform", "backend", "frontend", "fullstack", "full-stack",
                     "compiler", "mlops"]),
    ("Product", ["product manager", "pm", "product lead", "product director"]),
    ("Design", ["designer", "ux", "ui", "creative", "art", "graphic"]),
    ("Sales", ["sales", "account executive", "ae", "business development", "bizdev", "sales manager"]),
    ("Marketing", ["marketing", "growth", "seo", "content writer", "communications", "pr"]),
    ("HR", ["hr", "recruiter", "talent", "human resources", "people partner"]),
    ("Finance", ["finance", "accountant", "controller", "treasury"]),
    ("Legal", ["legal", "compliance", "counsel"]),
]
ROLE_DEFAULT = "Operations"

# Words that mark a posting as remote.
REMOTE_WORDS = ["remote", "telecommute", "anywhere", "work from home", "wfh"]

# AI topic words an aggregator title must contain.
TOPIC_WORDS = ["ai", "ml", "machine learning", "deep learning", "nlp", "llm", "data scientist",
               "computer vision", "artificial intelligence"]

# Phrases that mark a paragraph as page boilerplate.
BOILERPLATE_PHRASES = ["cookie", "privacy policy", "all rights reserved", "subscribe to"]


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space the way Python's str.strip() does."""
    return F.regexp_replace(col, f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def collapse_ws(col: Column) -> Column:
    """Collapse every white-space run to one space and strip the ends."""
    return strip_ws(F.regexp_replace(col, f"{WS_CLASS}+", " "))


def blank_to_null(col: Column) -> Column:
    return F.when(col != "", col)


def first_filled(*cols: Column) -> Column:
    """First value that is neither null nor empty (the ``a or b`` idiom)."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def contains_any(text: Column, words: Sequence[str]) -> Column:
    """True when the text contains one of the words as a substring."""
    return reduce(lambda acc, w: acc | text.contains(w), words[1:], text.contains(words[0]))


def remove_legal_words(name: Column) -> Column:
    alternation = "|".join(LEGAL_WORDS)
    return F.regexp_replace(name, rf"(?iU)\b(?:{alternation})\b\.?", "")


def clean_company_name(name: Column) -> Column:
    """Remove legal words and punctuation, collapse white space; case is kept."""
    step1 = remove_legal_words(name)
    step2 = F.regexp_replace(step1, rf"[^\p{{L}}\p{{N}}_\-{WS_CHARS}]", "")
    return collapse_ws(step2)


def product_company_name(name: Column) -> Column:
    """Rule-based company name: legal words removed, punctuation kept."""
    return collapse_ws(remove_legal_words(name))


def match_key(text: Column) -> Column:
    """Key for exact matching: lower-case with all white space removed."""
    return F.lower(F.regexp_replace(text, f"{WS_CLASS}+", ""))


def classify_pricing_expr(description: Column, tags: Column) -> Column:
    text = F.lower(F.coalesce(description, F.lit("")))
    enterprise_tag = F.coalesce(F.exists(tags, lambda t: F.lower(t) == ENTERPRISE_TAG), F.lit(False))
    rules = dict(PRICING_RULES)
    return (
        F.when(contains_any(text, rules["FREE"]), "FREE")
        .when(contains_any(text, rules["ENTERPRISE"]) | enterprise_tag, "ENTERPRISE")
        .when(contains_any(text, rules["PAID"]), "PAID")
        .otherwise(PRICING_DEFAULT)
    )


def coerce_pricing_expr(label: Column) -> Column:
    upper = F.upper(label)
    return F.when(upper.isin(PRICING_LABELS), upper).otherwise(PRICING_DEFAULT)


def classify_role_expr(title: Column) -> Column:
    text = F.lower(F.coalesce(title, F.lit("")))
    expr = None
    for family, words in ROLE_RULES:
        cond = contains_any(text, words)
        expr = F.when(cond, family) if expr is None else expr.when(cond, family)
    return expr.otherwise(ROLE_DEFAULT)


def flag_remote_expr(*cols: Column) -> Column:
    text = F.lower(F.concat_ws(" ", *cols))
    return contains_any(text, REMOTE_WORDS)


def topic_title_expr(title: Column) -> Column:
    return F.coalesce(contains_any(F.lower(title), TOPIC_WORDS), F.lit(False))


def boilerplate_expr(text: Column) -> Column:
    return contains_any(F.lower(text), BOILERPLATE_PHRASES)
