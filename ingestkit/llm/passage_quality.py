"""Quality scores for documents by attention over their passages.

A document is a bag of passages of which only the whole has a label. Every passage is encoded from the kinds
of characters in it and how much it repeats itself; a gated attention network, trained on the documents'
labels alone, decides how much each passage counts; the weighted sum of the encodings gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.tables import is_held_out, map_batches, read_corpus_table, training_texts, utf8_texts
from ingestkit.session import ship_package

PASSAGE = 512          # bytes
TRAINING_ROWS = 6000   # labelled documents that the model is fitted on, at most
BATCH = 50_000         # passages after which a new batch of documents begins in fitting
UNITS, GATES, STEPS, RATE = 24, 12, 400, 0.02
KEEP_FROM = 0.3        # score from which a document counts as good

# One kind each for control bytes, digits, capitals, small letters and non-ASCII bytes, and one for every
# other ASCII character.
_kinds = [0 if b < 32 and b != 10 else 1 if chr(b).isdigit() else 2 if chr(b).isupper() else 3 if chr(b).islower()
          else None for b in range(127)] + [0] + [4] * 128
KIND_OF_BYTE = np.array([kind if kind is not None else 5 + _kinds[:b].count(None) for b, kind in enumerate(_kinds)])
KINDS = int(KIND_OF_BYTE.max()) + 1


def passage_features(text: bytes) -> np.ndarray:
    """One row per passage: shares of the kinds of bytes, share of different 4-byte strings, relative size."""
    n = -(-len(text) // PASSAGE)
    data = np.frombuffer(text, np.uint8)
    passage = np.arange(len(text)) // PASSAGE
    sizes = np.bincount(passage, minlength=n)[:, None]
    kinds = np.bincount(passage * KINDS + KIND_OF_BYTE[data], minlength=n * KINDS).reshape(n, KINDS) / sizes
    padded = np.zeros(n * PASSAGE + 3, np.uint32)
    padded[:len(text)] = data
    strings = (padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24).reshape(n, PASSAGE)
    different = (np.diff(np.sort(strings, axis=1), axis=1) != 0).sum(axis=1, keepdims=True) + 1
    return np.concatenate([np.sqrt(kinds), np.minimum(different / sizes, 1), sizes / PASSAGE], axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the two halves of the attention gate, and the final score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        encode, shift, gate_a, gate_b, attend, out, bias = self.weights
        sizes = np.diff(np.append(starts, len(passages)))
        coded = np.tanh(passages @ encode + shift)
        signal, gate = np.tanh(coded @ gate_a), _sigmoid(coded @ gate_b)
        weight = (signal * gate) @ attend
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        document = np.add.reduceat(coded * weight[:, None], starts)
        return coded, signal, gate, weight, document, _sigmoid(document @ out + bias)

    def normal(self, passages: np.ndarray) -> np.ndarray:
        return np.clip((passages - self.mean) / self.scale, -8, 8)

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0, *map(len, documents[:-1])])
        return self.forward(self.normal(np.concatenate(documents)), starts)[-1]


def batches_of(sizes: np.ndarray) -> list[np.ndarray]:
    """Documents in a fixed random order, cut where their passages pass a multiple of `BATCH`."""
    order = np.random.default_rng(1).permutation(len(sizes))
    number = (np.cumsum(sizes[order]) - sizes[order]) // BATCH
    return np.split(order, np.flatnonzero(np.diff(number)) + 1)


def fit(documents: list[np.ndarray], labels: np.ndarray) -> AttentionModel:
    """Gradient descent (Adam) on the log loss of the documents' labels, one batch of documents a step."""
    sizes = np.array([len(d) for d in documents])
    total = sizes.sum()
    mean = sum(d.sum(axis=0, dtype=float) for d in documents) / total
    spread = np.sqrt(sum(((d - mean) ** 2).sum(axis=0) for d in documents) / total)
    random = np.random.default_rng(0)
    shapes = [(len(mean), UNITS), (UNITS,), (UNITS, GATES), (UNITS, GATES), (GATES,), (UNITS,), (1,)]
    weights = [random.normal(0, 0.3 / np.sqrt(s[0]), s) for s in shapes]
    share = np.clip(labels.mean(), 0.01, 0.99)
    weights[-1][:] = np.log(share / (1 - share))
    model = AttentionModel(mean, spread + 1e-3, weights)
    batches = batches_of(sizes)
    first, second = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    for step in range(1, STEPS + 1):
        _, _, gate_a, gate_b, attend, out, _ = weights
        batch = batches[step % len(batches)]
        starts = np.cumsum(sizes[batch]) - sizes[batch]
        x = model.normal(np.concatenate([documents[i] for i in batch]))
        coded, signal, gate, weight, document, score = model.forward(x, starts)
        error = (score - labels[batch]) / len(batch)
        to_document = np.repeat(error[:, None] * out, sizes[batch], axis=0)
        to_weight = (coded * to_document).sum(axis=1)
        to_weight = weight * (to_weight - np.repeat(np.add.reduceat(weight * to_weight, starts), sizes[batch]))
        to_gated = to_weight[:, None] * attend
        to_signal, to_gate = to_gated * gate * (1 - signal**2), to_gated * signal * gate * (1 - gate)
        to_coded = (weight[:, None] * to_document + to_signal @ gate_a.T + to_gate @ gate_b.T) * (1 - coded**2)
        slopes = [x.T @ to_coded, to_coded.sum(axis=0), coded.T @ to_signal, coded.T @ to_gate,
                  (signal * gate).T @ to_weight, document.T @ error, error.sum(keepdims=True)]
        for w, m, v, slope in zip(weights, first, second, slopes):
            m += 0.1 * (slope + 1e-5 * w - m)
            v += 0.001 * (slope**2 - v)
            w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame) -> AttentionModel | None:
    """A model from ``labels`` (``doc_id``, ``quality``) of documents not held out; None if there are none."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in utf8_texts(batch["text"]):
            rows.append(passage_features(text).astype(np.float32).tobytes() if text else b"")
        return pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(rows, pa.binary())],
                                          ["doc_id", "label", "passages"])

    sample = map_batches(training_texts(docs, labels, "quality", TRAINING_ROWS), step,
                         "doc_id long, label int, passages binary").collect()
    sample = sorted((row.doc_id, row.label, bytes(row.passages)) for row in sample if row.passages)
    if not sample:
        return None
    return fit([np.frombuffer(p, np.float32).reshape(-1, KINDS + 2) for _, _, p in sample],
               np.array([label for _, label, _ in sample], dtype=float))


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any others) with ``score``: how likely its label is good.

    Null and empty texts have nothing to say for them and score 0. Without any usable label every other text
    scores 0.5. Repeated rows score alike. A column ``score`` of ``docs`` is replaced.
    """
    model = train(docs, labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        texts = [(text or "").encode() for text in texts]
        scores = np.array([0.5 if text else 0.0 for text in texts])
        full = [i for i, text in enumerate(texts) if text]
        for part in (full[i:i + 200] for i in range(0, len(full), 200)) if model else ():
            scores[part] = model.score([passage_features(texts[i]) for i in part])
        return pd.Series(scores)

    ship_package(docs.sparkSession)
    return docs.withColumn("score", score("text"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    scores = with_quality(read_corpus_table(spark, base_dir, "documents"),
                          read_corpus_table(spark, base_dir, "labels"))
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
