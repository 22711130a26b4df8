"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits, directly or in a chain.

Fingerprints that differ in at most ``max_bits`` bits agree on one of ``max_bits + 1`` bands, so each band's
value gathers its candidates. Among those, a table of Hamming distances to fixed reference fingerprints
(pivots) discards a pair as soon as its distances to any one pivot differ by more than ``max_bits``, and only
the survivors are compared. Copies of one text share a fingerprint and are linked once, as a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.components import connected_components
from ingestkit.llm.tables import map_batches, read_corpus_table, utf8_texts
from ingestkit.session import shared_dir

BITS = 64
PIVOTS = np.random.default_rng(64).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2)
BUCKET = 20_000  # fingerprints of one band value compared in one piece; larger groups are split


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bit by bit, the majority of the hashes of the text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:max(1, len(words) - shingle_words + 1)].tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, print`` for every row; a null text counts as empty."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([fingerprint(text, shingle_words) for text in utf8_texts(batch["text"])], dtype=np.uint64)
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return map_batches(docs.select("doc_id", "text"), step, "doc_id long, print long")


def links_within(groups: np.ndarray, bands: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs that join up all fingerprints within ``max_bits`` of each other in each group.

    The fingerprints of a group agree on one band, and close ones also on one of as many bands of the other
    bits: those are compared, each with the next, the one after, and so on. A pair already joined through
    others is skipped, so a group of ``n`` gives fewer than ``n`` pairs.
    """
    n, count = len(prints), max_bits + 1
    width = BITS // count
    inner = (BITS - width) // count
    turn = (bands * width).astype(np.uint64)
    turned = (prints >> turn) | (prints << ((np.uint64(BITS) - turn) % np.uint64(BITS)))
    distances = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    joined = np.arange(n)
    pairs = []
    for band in range(count):
        part = (turned >> np.uint64(width + band * inner)) & np.uint64((1 << inner) - 1)
        order = np.lexsort((part, groups))
        new = np.flatnonzero((np.diff(groups[order]) != 0) | (np.diff(part[order]) != 0)) + 1
        sizes = np.diff(np.concatenate([[0], new, [n]]))
        end = np.repeat(np.cumsum(sizes), sizes)
        at, step = np.arange(n), 1
        while len(at := at[at + step < end[at]]):
            a, b = order[at], order[at + step]
            step += 1
            apart = joined[a] != joined[b]
            a, b = a[apart], b[apart]
            near = np.abs(distances[a] - distances[b]).max(axis=1, initial=0) <= max_bits
            a, b = a[near], b[near]
            near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
            for x, y in zip(a[near].tolist(), b[near].tolist()):
                p, q = _root(joined, x), _root(joined, y)
                if p != q:
                    joined[max(p, q)] = min(p, q)
                    pairs.append((x, y))
            if near.any():
                while (joined != joined[joined]).any():
                    joined = joined[joined]
    return np.array(pairs, dtype=np.int64).reshape(-1, 2)


def _root(joined: np.ndarray, x: int) -> int:
    while joined[x] != x:
        x = joined[x]
    return x


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a, b`` that join all distinct fingerprints within ``max_bits`` bits, directly or in a chain."""
    width = BITS // (max_bits + 1)
    keyed = prints.select("print", F.posexplode(F.array(
        *[F.shiftrightunsigned("print", band * width).bitwiseAND((1 << width) - 1) for band in range(max_bits + 1)]
    )).alias("band", "value"))
    large = (keyed.groupBy("band", "value").count().filter(F.col("count") > BUCKET)
             .select("band", "value", F.ceil(F.col("count") / BUCKET).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other))
    split = keyed.join(large, ["band", "value"], "left").select(
        "band", "value", "print", F.explode(F.coalesce(meets, F.array(F.lit(0)))).alias("part"))
    keys = ["band", "value", "part"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = np.stack([batch[name].to_numpy().astype(np.int64) for name in [*keys, "print"]])
            kept = rows if kept is None else np.concatenate([kept, rows], axis=1)
            new = np.flatnonzero((np.diff(kept[:3], axis=1) != 0).any(axis=0)) + 1
            if len(new):  # the last group may go on in the next batch
                yield edges(kept[:, :new[-1]])
                kept = kept[:, new[-1]:]
        if kept is not None:
            yield edges(kept)

    def edges(rows: np.ndarray) -> pa.RecordBatch:
        groups = np.concatenate([[0], np.cumsum((np.diff(rows[:3], axis=1) != 0).any(axis=0))])
        pairs = links_within(groups, rows[0], rows[3].view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(rows[3][pairs[:, 0]]), pa.array(rows[3][pairs[:, 1]])], ["a", "b"])

    return split.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, print, component_id`` for every row of ``docs`` (``doc_id``, ``text``; other columns are unused).

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints that differ in at most
    ``max_bits`` bits. Null and empty texts have fingerprint 0 and link like any other; repeated rows are each
    returned; a null ``doc_id`` never names a component unless all ids in it are null.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    tied = connected_components(near_links(distinct.select("print"), max_bits))
    tied = tied.union(tied.select("root", "root").distinct())
    members = tied.join(distinct, tied["node"] == distinct["print"]).select("print", "root", "first_id")
    named = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = members.join(named, "root").select("print", "component_id")
    known = distinct.join(linked, "print", "left").select(
        "print", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(known, "print").select("doc_id", "print", "component_id")


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by 3-word shingles and at most 3 differing bits."""
    found = near_duplicates(read_corpus_table(spark, base_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
