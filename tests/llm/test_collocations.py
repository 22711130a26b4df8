"""Phrases equal those of a plain count in Python, and tile counts those of a Counter."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ingestkit.llm import collocations


def plain_collocations(rows):
    """Made after the docstring of the operator, phrase by phrase."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = [word for word in re.split("[ \t]", piece) if word]
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, count in counts.items():
        frequent = {p: n for p, n in count.items() if n >= 10}
        longer = defaultdict(int)
        for phrase, n in frequent.items():
            if len(phrase) == 3:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], n)
        found = []
        for phrase, a in frequent.items():
            if len(phrase) > 1 and not 100 * longer[phrase] >= 50 * a:
                score, _, left, right = min((1000000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k,
                                             count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        found.sort()
        result += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(found[:2000], 1)]
    return result


def test_phrases_equal_a_plain_count(spark):
    choose = random.Random(5)
    words = ["The", "the", "new", "york", "été", "times", "a", "of", "日本", "x\x85y", "!", ",", "\n", "\t", "  ", "z"]
    weights = [1 / (1 + i) for i in range(len(words))]
    rows = [(choose.choice(["en", "fr", None, "und"]), " ".join(choose.choices(words, weights, k=choose.randrange(80))))
            for _ in range(300)]
    rows += [("en", None), ("en", ""), ("de", "only once"), ("en", "hot phrase here " * 20000)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n long, phrase string")
    found = collocations.collocations(docs.repartition(3), least=10, share=50, top=2000).collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations(rows))
    assert collocations.collocations(docs.limit(0), 10, 50, 2000).count() == 0


def test_phrases_of_documents_equal_a_plain_count(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text").collect()
    found = collocations.document_collocations(spark, sf001).collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations(docs))


def test_scores_beyond_64_bits(spark):
    row = spark.createDataFrame([(3 * 10**12, 4 * 10**12, 5 * 10**12)], "n long, l long, r long")
    assert row.select(collocations.cut_score("l", "r")).first()[0] == 450000


def test_tiles_count_every_pair():
    choose = np.random.default_rng(2)
    left = np.minimum(choose.zipf(1.3, 300_000) - 1, 5000)
    right = np.minimum(choose.zipf(1.3, 300_000) - 1, 3000)
    a, b, n = collocations.count_pairs(left, right)
    assert len(a) == len(set(zip(a.tolist(), b.tolist())))
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == Counter(zip(left.tolist(), right.tolist()))
