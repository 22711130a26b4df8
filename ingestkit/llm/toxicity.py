"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF weights over the terms that tell toxic examples from others:
words and word beginnings. All other words together count as one more term, so that a text with one such
term by accident stays close to the clean examples. Examples lie in an inverted index whose postings are cut into blocks; the largest
weight of a term in each block bounds what any example there can score, so blocks that cannot hold one of the
nearest are skipped and the result is still exact. The neighbours vote by their closeness.
"""

from __future__ import annotations

import pickle
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.tables import is_held_out, map_batches, read_corpus_table, training_texts, utf8_texts

TRAINING_ROWS = 8_000   # labelled documents used as examples, at most
TERMS = 2000             # terms that tell the labels apart, at most
LEAST_DOCS = 3           # examples that a term must occur in
STEMS = (4, 5, 6)        # lengths in bytes of word beginnings that count as terms
LUCK = 0.6
REST = 1.5               # weight of all other words, as a multiple of a mean term's
NEIGHBOURS = 15
BLOCK = 64               # examples in a block of the index
NO_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, in lower case, and non-ASCII bytes."""
    return text.lower().translate(NO_LETTERS).split()


def terms_of(word: bytes) -> list[bytes]:
    return [word, *(word[:n] + b"-" for n in STEMS if len(word) > n)]


def choose_terms(examples: list[tuple[bytes, int]]) -> list[bytes]:
    """Terms found more often in toxic examples than chance explains, the most telling first.

    With so many terms some lean to one side by accident, so the gain in likelihood must exceed a share of what
    the luckiest of them would reach, and most examples with the term must be toxic.
    """
    seen, toxic = Counter(), Counter()
    for text, label in examples:
        found = {term for word in set(words_of(text)) for term in terms_of(word)}
        seen.update(found)
        toxic.update(found if label else ())
    share = min(max(sum(label for _, label in examples) / max(1, len(examples)), 1e-6), 1 - 1e-6)
    common = [term for term, n in seen.items() if n >= LEAST_DOCS]
    gain = {}
    for term in common:
        rate = toxic[term] / seen[term]
        if rate > share:
            clean = (1 - rate) * np.log((1 - rate) / (1 - share)) if rate < 1 else 0
            gain[term] = seen[term] * (rate * np.log(rate / share) + clean)
    telling = [term for term in gain if gain[term] > LUCK * np.log(len(common)) and 2 * toxic[term] > seen[term]]
    return sorted(telling, key=lambda term: (-gain[term], term))[:TERMS]


class TermCounter:
    """Counts chosen terms in texts; most words are ruled out by their first letters."""

    def __init__(self, terms: list[bytes]):
        self.ids = {term: i for i, term in enumerate(terms)}
        self.starts = {term.rstrip(b"-")[:STEMS[0]] for term in terms}

    def __call__(self, text: bytes) -> Counter:
        starts, ids, first = self.starts, self.ids, STEMS[0]
        words = [word for word in words_of(text) if word[:first] in starts]
        return Counter(ids[term] for word in words for term in terms_of(word) if term in ids)


class ExampleIndex:
    """Inverted index over weighted examples with the largest weight of each term in each block."""

    def __init__(self, vectors: list[dict[int, float]], terms: int):
        self.size = len(vectors)
        self.largest = np.zeros((terms, -(-self.size // BLOCK)))
        lists: dict[int, list[tuple[int, float]]] = {}
        for example, vector in enumerate(vectors):
            for term, weight in vector.items():
                lists.setdefault(term, []).append((example, weight))
        self.postings = {}
        for term, found in lists.items():
            examples, weights = map(np.array, zip(*found))
            self.postings[term] = examples, weights, examples // BLOCK
            np.maximum.at(self.largest[term], examples // BLOCK, weights)

    def nearest(self, vector: dict[int, float], count: int) -> list[tuple[float, int]]:
        """The ``count`` examples of largest cosine, nearest first, ties to the earlier one.

        The most promising blocks give a score to beat; of the others only those that could are looked at.
        """
        bounds = np.zeros(self.largest.shape[1])
        for term, weight in vector.items():
            bounds += weight * self.largest[term]
        alive = np.zeros(len(bounds), dtype=bool)
        alive[np.argsort(-bounds)[:1 + count // BLOCK + 1]] = True
        scores = self._scores(vector, alive)
        to_beat = np.partition(scores, -count)[-count] if self.size > count else 0
        scores = self._scores(vector, alive | (bounds >= to_beat))
        found = np.flatnonzero((scores >= to_beat) & (scores > 0))
        best = found[np.lexsort((found, -scores[found]))][:count].tolist()
        return [(float(scores[example]), example) for example in best]

    def _scores(self, vector: dict[int, float], alive: np.ndarray) -> np.ndarray:
        scores = np.zeros(self.size)
        for term, weight in vector.items():
            if term in self.postings:
                examples, weights, blocks = self.postings[term]
                inside = alive[blocks]
                scores[examples[inside]] += weight * weights[inside]
        return scores


@lru_cache(maxsize=1)
def _opened(model: bytes) -> tuple:
    """What a worker needs for scoring, built once for all its tasks."""
    terms, idf, examples = pickle.loads(model)
    return TermCounter(terms), idf, examples, ExampleIndex([vector for _, _, vector in examples], len(terms) + 1)


def _weighted(counts: Counter, idf: np.ndarray) -> dict[int, float]:
    """Unit vector of a text's telling terms and, after them, the rest of its words."""
    vector = {term: (1 + np.log(n)) * idf[term] for term, n in sorted(counts.items())}
    vector[len(idf)] = REST * (idf.mean() if len(idf) else 1)
    size = np.sqrt(sum(w * w for w in vector.values()))
    return {term: w / size for term, w in vector.items()}


def inverse_frequencies(docs: DataFrame, terms: list[bytes]) -> np.ndarray:
    """Inverse document frequency of each term over all documents."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        count, found = TermCounter(terms), Counter()
        for text in utf8_texts(batch["text"]):
            found.update(set(count(text)))
        found[-1] = batch.num_rows
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.int64())],
                                          ["term", "docs"])

    counted = map_batches(docs.select("text"), step, "term int, docs long").groupBy("term").agg(F.sum("docs"))
    found = dict(map(tuple, counted.collect()))  # one row per chosen term
    total = found.pop(-1, 0)
    return np.array([np.log((total + 1) / (found.get(i, 0) + 0.5)) for i in range(len(terms))])


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, evidence`` for every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``toxic``; held-out documents are not used. ``evidence`` lists the ids of the
    examples that voted, nearest first. A text without any telling term, so also a null or empty one, has no
    neighbours and gets the toxic share of such examples. Repeated rows score alike.
    """
    rows = training_texts(docs, labels, "toxic", TRAINING_ROWS)
    examples = sorted((row.doc_id, (row.text or "").encode(), row.label) for row in rows.toLocalIterator())
    terms = choose_terms([(text, label) for _, text, label in examples])
    idf = inverse_frequencies(docs, terms)
    count = TermCounter(terms)
    counts = [count(text) for _, text, _ in examples]
    share = (sum(label for _, _, label in examples) + 0.5) / (len(examples) + 1)  # of toxic examples
    bare = [label for (_, _, label), found in zip(examples, counts) if not found]
    neutral = (sum(bare) + share) / (len(bare) + 1)
    known = [(doc_id, label, _weighted(found, idf)) for (doc_id, _, label), found in zip(examples, counts)]
    known.sort(key=lambda example: (max(example[2], key=example[2].get), example[0]))  # like with like in a block
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps((terms, idf, known)))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        count, idf, known, index = _opened(shared.value)
        scores, evidence = [], []
        for text in utf8_texts(batch["text"]):
            found = count(text)
            nearest = index.nearest(_weighted(found, idf), NEIGHBOURS) if found else []
            votes = [(1 / (1.05 - cosine), known[i][1]) for cosine, i in nearest]
            total = sum(weight for weight, _ in votes)
            scores.append((share + sum(w * label for w, label in votes)) / (1 + total) if votes else neutral)
            evidence.append([known[i][0] for _, i in nearest])
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
            ["doc_id", "score", "evidence"])

    return map_batches(docs.select("doc_id", "text"), step, "doc_id long, score double, evidence array<long>")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, with the examples that it rests on."""
    scores = toxicity_scores(read_corpus_table(spark, base_dir, "documents"),
                             read_corpus_table(spark, base_dir, "labels"))
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
