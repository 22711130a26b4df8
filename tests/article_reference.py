"""A plain, regex-and-loop reading of article pages, used to check the Spark article text job.

It follows the stated rules directly on the markup: script and style bodies are dropped, the
container is the first <article> (else the first element whose class names an article body, else the
page), a paragraph runs from its <p> to its </p> or to the next <p>, and entities are decoded.
"""

from __future__ import annotations

import html as htmllib
import re

FAILED = "Failed to fetch article body."
CLASSES = ["article-content", "entry-content", "post-content", "body"]
BOILERPLATE = ["cookie", "privacy policy", "all rights reserved", "subscribe to"]
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9]*)([^>]*)>")


def _drop_hidden(page: str) -> str:
    return re.sub(r"(?is)<(script|style|template)\b[^>]*>.*?</\1\s*>", " ", page)


def _text(fragment: str) -> str:
    return htmllib.unescape(re.sub(r"<[^>]*>", "", fragment))


def _element_end(page: str, start: int, name: str) -> int:
    """End of the element whose start tag ends at ``start``: its matching close tag, or the page end."""
    depth = 1
    for m in TAG.finditer(page, start):
        if m.group(2).lower() != name:
            continue
        depth += -1 if m.group(1) else 1
        if depth == 0:
            return m.start()
    return len(page)


def _container(page: str) -> str:
    m = re.search(r"(?i)<article\b[^>]*>", page)
    if m:
        return page[m.end():_element_end(page, m.end(), "article")]
    for t in TAG.finditer(page):
        if t.group(1):
            continue
        cls = re.search(r"""class\s*=\s*["']([^"']*)["']""", t.group(3))
        if cls and any(c in cls.group(1) for c in CLASSES):
            return page[t.end():_element_end(page, t.end(), t.group(2).lower())]
    return page


def paragraphs(page: str) -> list[str]:
    body = _container(_drop_hidden(page))
    out = []
    for m in re.finditer(r"(?i)<p\b[^>]*>", body):
        rest = body[m.end():]
        stop = re.search(r"(?i)</p\s*>|<p\b[^>]*>", rest)
        out.append(_text(rest[:stop.start()] if stop else rest).strip())
    return out


def article_text(page: str | None) -> str:
    if not page:
        return FAILED
    kept = [p for p in paragraphs(page)
            if len(p.split()) > 8 and not any(b in p.lower() for b in BOILERPLATE)]
    text = " ".join(kept) if kept else _text(_drop_hidden(page))
    text = " ".join(text.split())
    return text[:8000] + " ... [truncated]" if len(text) > 8000 else text


def page_lines(page: str | None) -> str | None:
    """Whole-page visible text, one phrase per line (script, style, meta, link, noscript, iframe dropped)."""
    if page is None:
        return None
    if page == "":
        return ""
    cleaned = re.sub(r"(?is)<(script|style|noscript|iframe|template)\b[^>]*>.*?</\1\s*>", "", page)
    cleaned = re.sub(r"(?is)<!--.*?-->|<!doctype[^>]*>", "", cleaned)
    runs = [htmllib.unescape(t) for t in re.split(r"<[^>]*>", cleaned) if t]
    spaced = " ".join(runs)
    pieces = re.split(r"[\n\r\x0b\x0c\x1c-\x1e\x85\u2028\u2029]| {2,}", spaced)
    return "\n".join(p.strip() for p in pieces if p.strip())
