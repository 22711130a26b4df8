"""I-Match fingerprints: documents alike in their telling terms, whatever else differs.

Terms that are in very many or almost no documents say little, so only those within a band of inverse
document frequency are kept. Several random parts of that lexicon, from large to small, each give one hash of
the text's sorted distinct terms in it. Parts so large that one changed term always matters, or so small that
few texts have a term in them, tell little, so two texts are as alike as the parts of the best size agree.
Words with the same hash share one entry of the lexicon, which bounds its size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.licenses import words_of
from ingestkit.llm.tables import map_batches, read_corpus_table, utf8_texts
from ingestkit.session import ship_package

ENTRIES = 1 << 17            # of the lexicon
LEAST_IDF, MOST_IDF = 3.0, 12.0
SIZES, ALIKE = 8, 8          # sizes of random parts of the lexicon, and parts of each size
PARTS = SIZES * ALIKE
SHARES = np.repeat(3.0 ** -(1 + np.arange(SIZES)), ALIKE)  # of the lexicon in each part, from a third to 1/6561
TOLD = 3                     # parts of a size that must have terms for the size to count
LOWEST = -(1 << 63)


def entries_of(text: bytes) -> np.ndarray:
    """The sorted distinct lexicon entries of a text's words."""
    words = set(words_of(text))
    return np.unique(np.fromiter(map(crc32, words), np.int64, len(words)) % ENTRIES)


class Lexicon:
    """Which entries lie in the band, and which parts each belongs to."""

    def __init__(self, entries: np.ndarray, docs: np.ndarray, total: int):
        idf = np.full(ENTRIES, np.inf)
        idf[entries] = np.log(total / docs)
        self.kept = (idf >= LEAST_IDF) & (idf <= MOST_IDF)
        self.parts = np.random.default_rng(8).random((ENTRIES, PARTS), dtype=np.float32) < SHARES

    def fingerprint(self, text: bytes) -> np.ndarray:
        """One 16-bit hash per part, 0 where the text has no term in it.

        A text without any term in the band is told by all its terms, and one without words by a constant.
        """
        terms = entries_of(text)
        kept = terms[self.kept[terms]]
        terms = kept if len(kept) else terms
        parts = self.parts[terms]
        hashes = np.zeros(PARTS, dtype=np.uint16)
        for part in np.flatnonzero(parts.any(axis=0)).tolist():
            hashes[part] = 1 + crc32(terms[parts[:, part]].tobytes()) % 65535
        if not hashes.any():  # too few terms for any part
            hashes[:] = 1 + crc32(terms.tobytes()) % 65535
        return hashes


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The largest share, over the sizes, of equal hashes among the parts that either text has terms in."""
    told = ((a != 0) | (b != 0)).reshape(SIZES, ALIKE)
    same = (a == b).reshape(SIZES, ALIKE) & told
    counts = told.sum(axis=1)
    enough = counts >= min(TOLD, counts.max())
    return float((same.sum(axis=1)[enough] / counts[enough]).max())


def build_lexicon(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Entries, the number of documents with each, and the number of all documents."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.zeros(ENTRIES + 1, dtype=np.int64)
        for text in utf8_texts(batch["text"]):
            counts[entries_of(text)] += 1
        counts[ENTRIES] = batch.num_rows
        found = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found])], ["entry", "docs"])

    rows = (map_batches(docs.select("text"), step, "entry int, docs long").groupBy("entry").agg(F.sum("docs").alias("docs"))
            .orderBy("entry").toPandas())  # at most one row per entry
    entries, counts = rows["entry"].to_numpy(), rows["docs"].to_numpy()
    return entries[:-1], counts[:-1], int(counts[-1]) if len(counts) else 0


def with_neighbour(docs: DataFrame) -> DataFrame:
    """Rows in slots of neighbouring ids, each slot led by a copy of the row just before its first.

    The first slot is led by the last row of all, so that every row has one before it.
    """
    spark = docs.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(LOWEST)).alias("place"))
    bounds = rows.agg(F.percentile_approx("place", [i / slots for i in range(1, slots)] or [0.5])).first()[0] or []
    slot = F.aggregate(F.array(*[F.lit(b) for b in sorted(set(bounds))]) if bounds else F.array(F.lit(LOWEST)),
                       F.lit(0), lambda n, bound: n + (F.col("place") > bound).cast("int"))
    rows = rows.withColumn("slot", slot)
    last = sorted(map(tuple, rows.groupBy("slot").agg(F.max("place")).collect()))  # one row per slot
    leads = [(place, last[(i + 1) % len(last)][0]) for i, (_, place) in enumerate(last)]
    leads = F.broadcast(spark.createDataFrame(leads, "place long, next_slot int"))
    here = F.struct("slot", F.lit(False).alias("leads"))
    return rows.join(leads, "place", "left").select("doc_id", "text", "place", F.inline(F.when(
        F.col("next_slot").isNull(), F.array(here)).otherwise(
        F.array(here, F.struct(F.col("next_slot").alias("slot"), F.lit(True).alias("leads"))))))


def _hex(hashes: np.ndarray) -> str:
    return hashes.astype(">u2").tobytes().hex()


def fingerprints_and_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text and of a half-edited version of it, and how alike they are.

    The next document is the one with the next smaller ``doc_id``, and the largest for the smallest. The edited
    text has the last half of its characters replaced by as many from the beginning of the next document, or
    all it has. Returned for every row of ``docs``: ``doc_id, n_chars, edited, fingerprint,
    edited_fingerprint, near_edited, near_next``. Null texts count as empty; empty texts are all alike; a
    null id sorts below all others, and rows with one id by their text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(build_lexicon(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, following = None, None
        for batch in batches:
            lexicon = lexicon or Lexicon(*shared.value)
            rows = []
            for doc_id, text, leads in zip(*(batch[name].to_pylist() for name in ("doc_id", "text", "leads"))):
                text = text or ""
                own = lexicon.fingerprint(text.encode())
                if not leads:
                    half = len(text) // 2
                    edited = text[:len(text) - half] + following[0][:half]
                    changed = lexicon.fingerprint(edited.encode())
                    rows.append((doc_id, len(text), edited, _hex(own), _hex(changed), likeness(own, changed),
                                 likeness(own, following[1])))
                following = text, own
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), RESULT)], schema=RESULT)

    slots = with_neighbour(docs)
    return (slots.repartition("slot").sortWithinPartitions("slot", F.desc("leads"), "place", "text")
            .select("doc_id", "text", "leads").mapInArrow(run, "doc_id long, n_chars long, edited string, "
            "fingerprint string, edited_fingerprint string, near_edited double, near_next double"))


RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, tried on an edited copy and on another document."""
    found = fingerprints_and_edits(read_corpus_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")
