"""Fingerprints, license names and URL verdicts of whole tables against direct readings of every row."""

import re
from collections import Counter

import xxhash

from ingestkit.llm import licenses, simhash, url_rules
from ingestkit.llm.tables import read_corpus_table

SMALL = str.maketrans(url_rules.CAPITALS, url_rules.SMALL)
LICENSE_NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
SITE_VERDICTS = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block",
                 ("com", "/fr/"): "allow", ("com", "/de/"): "block"}


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(SMALL))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_take_the_majority_of_every_bit(spark, sf001, odd_documents):
    for docs in (odd_documents, read_corpus_table(spark, sf001, "documents")):
        want = Counter((row.doc_id, _fingerprint(row.text)) for row in docs.select("doc_id", "text").collect())
        found = simhash.fingerprints(docs, 3).collect()
        assert Counter((row.doc_id, row.print % (1 << 64)) for row in found) == want


def test_license_names_of_all_documents(spark, sf001):
    want = {}
    for doc_id, text in read_corpus_table(spark, sf001, "documents").select("doc_id", "text").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL))
        places = [(start, label) for name, label in LICENSE_NAMES.items() for start in range(len(words))
                  if words[start:start + len(name.split())] == name.split()]
        starts = [start for start, _ in places]
        want[doc_id] = (len(words), len(places), min(starts, default=None), max(starts, default=None),
                        ",".join(sorted({label for _, label in places})))
    found = licenses.document_licenses(spark, sf001).collect()
    assert {row.doc_id: (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels)
            for row in found} == want and len(found) == len(want)
    assert all(set(row.base_labels.split(",")) <= {*row.labels.split(","), ""} for row in found)


def test_site_rules_of_all_pages(spark, sf001):
    want = {}
    for page_id, url in read_corpus_table(spark, sf001, "pages").select("page_id", "url").collect():
        place = re.match(r"[^?#]*", url.partition("://")[2])[0] if url and "://" in url else ""
        host, slash, rest = place.partition("/")
        host, path = host.translate(SMALL), slash + rest
        fitting = [site + start for site, start in SITE_VERDICTS
                   if (host == site or host.endswith("." + site)) and path.startswith(start)]
        want[page_id] = (host, path, max(fitting, key=len, default=None))
    verdicts = {site + start: verdict for (site, start), verdict in SITE_VERDICTS.items()}
    found = url_rules.page_verdicts(spark, sf001).collect()
    assert {row.page_id: (row.host, row.path, row.rule) for row in found} == want and len(found) == len(want)
    assert all(row.verdict == verdicts[row.rule] for row in found if row.rule)
