"""Exact removal of long byte strings that occur more than once, within one text or across a corpus.

Equal strings must meet in one task to be compared. Every window of ``length`` bytes is therefore given an
anchor: the least hash among the shorter strings inside it, which depends on the window's content alone.
Neighbouring windows mostly share their anchor and travel together as one piece of text. A piece whose
anchor occurs nowhere else holds no repeat, and of equal pieces one stands for all, so only what differs
around a shared anchor is left to compare: those pieces get a suffix array, built by induced sorting, and the
common prefixes of neighbouring suffixes show which windows repeat. The few anchors that stand in very many
texts, or in very long runs of one pattern, would make that one huge task; their windows are counted by hash
instead, which tasks can share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.suffix_array import common_prefixes, suffix_array
from ingestkit.llm.tables import map_batches, packed, read_corpus_table, unpacked, utf8_texts
from ingestkit.session import shared_dir, stored

GRAM_SHARE = 4       # anchors are hashes of strings a quarter as long as a window
SORTED = 1 << 20     # bytes of pieces put into one suffix array, or one anchor's if those are more
CUT_BYTES = 8 << 20  # bytes of pieces, or of their windows' hashes, handed on at once
CROWD = 10_000       # pieces of one anchor from which their windows are spread over tasks by hash
CROWD_BYTES = 4 << 20  # bytes of one anchor's pieces from which the same is done
BREAK = b"\xff"      # occurs in no UTF-8 text

_random = np.random.default_rng(400)
BYTE_CODES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = 0x9E3779B97F4A7C15


class WindowHashes:
    """Hashes of all substrings of a text, from sums of its byte codes times powers of an odd factor."""

    powers = np.ones(1, np.uint64)
    inverse = np.ones(1, np.uint64)

    def __init__(self, text: bytes):
        n = len(text) + 1
        if len(self.powers) < n:
            size = 1 << n.bit_length()
            WindowHashes.powers = np.cumprod(np.append(np.uint64(1), np.full(size, FACTOR, np.uint64)))
            WindowHashes.inverse = np.cumprod(
                np.append(np.uint64(1), np.full(size, pow(FACTOR, -1, 1 << 64), np.uint64)))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(BYTE_CODES[np.frombuffer(text, np.uint8)] * self.powers[:n - 1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def all_of(self, length: int) -> np.ndarray:
        return self._mixed((self.sums[length:] - self.sums[:-length]) * self.inverse[:len(self.sums) - length])

    @staticmethod
    def _mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values)
    blocks = np.concatenate([values, np.full(-n % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    from_here = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_here[:n - width + 1], so_far[width - 1:n])


def anchored_pieces(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Start, size, anchor and content hash of the pieces that together hold all windows of a text.

    The last array marks pieces in which the anchor occurs again, so that they may repeat themselves.
    """
    hashes = WindowHashes(text)
    gram = max(1, length // GRAM_SHARE)
    grams = hashes.all_of(gram)
    anchors = sliding_minimum(grams, length - gram + 1)
    starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    ends = np.append(starts[1:], len(anchors)) + length - 1
    counts = ends - starts - gram + 1
    first = np.cumsum(counts) - counts
    is_anchor = grams[np.arange(counts.sum()) + np.repeat(starts - first, counts)] == np.repeat(anchors[starts], counts)
    again = np.add.reduceat(is_anchor, first, dtype=np.int64) > 1
    return starts, ends - starts, anchors[starts].view(np.int64), hashes.of(starts, ends).view(np.int64), again


PIECE = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()), ("size", pa.int32()),
                   ("anchor", pa.int64()), ("content", pa.int64()), ("again", pa.bool_())])
CUT = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("size", pa.int32()), ("bytes", pa.binary()),
                 ("windows", pa.list_(pa.int64()))])


def pieces_of(docs: DataFrame, length: int) -> DataFrame:
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, found = [], []
        for row, text in enumerate(utf8_texts(batch["text"])):
            if len(text) >= length:
                pieces = anchored_pieces(text, length)
                text_hash = np.uint64(xxhash.xxh64_intdigest(text, 42)).astype(np.int64)
                rows.append(np.full(len(pieces[0]), row))
                found.append((np.full(len(pieces[0]), text_hash), *pieces))
        if not found:
            return pa.RecordBatch.from_pylist([], PIECE)
        columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
        ids = batch["doc_id"].take(pa.array(np.concatenate(rows)))
        return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip([ids, *columns], PIECE)], schema=PIECE)

    return map_batches(docs.select("doc_id", "text"), step,
                       "doc_id long, text_hash long, start int, size int, anchor long, content long, again boolean")


def repeated_windows(pieces: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Per piece, the runs of bytes covered by a string of ``length`` bytes that some other place starts too."""
    text = np.frombuffer(BREAK.join(pieces), np.uint8)
    ends = np.cumsum([len(piece) + 1 for piece in pieces]) - 1
    previous, common = common_prefixes(text, suffix_array(text))
    long = np.flatnonzero(common >= length)
    starts = np.unique(np.concatenate([long, previous[long]]))
    piece = np.searchsorted(ends, starts)
    inside = starts + length <= ends[piece]
    starts, piece = starts[inside], piece[inside]
    found: list[list[tuple[int, int]]] = [[] for _ in pieces]
    if len(starts):
        new = np.flatnonzero((np.diff(starts) > length) | (np.diff(piece) != 0)) + 1
        first = np.concatenate([[0], new])
        last = np.append(new, len(starts)) - 1
        offset = np.concatenate([[0], ends[:-1] + 1])[piece[first]]
        for p, a, b in zip(piece[first].tolist(), (starts[first] - offset).tolist(),
                           (starts[last] - offset + length).tolist()):
            found[p].append((a, b))
    return found


SPANS = "array<struct<start:int,end:int>>"
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
KEYS = ["anchor", "content", "size"]


def compare_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """``anchor, content, size, spans`` of different pieces (``bytes``) that share an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, weight = [], 0
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in [*KEYS, "bytes"])):
                if held and row[:3] == held[-1][:3]:
                    continue  # the same piece of a repeated row
                if weight >= SORTED and row[0] != held[-1][0]:
                    yield compared(held)
                    held, weight = [], 0
                held.append(row)
                weight += row[2]
        if held:
            yield compared(held)

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        anchor, content, size, texts = zip(*rows)
        spans = [[{"start": a, "end": b} for a, b in found] for found in repeated_windows(texts, length)]
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor, pa.int64()), pa.array(content, pa.int64()), pa.array(size, pa.int32()),
             pa.array(spans, SPAN_TYPE)], [*KEYS, "spans"])

    return (pieces.repartition("anchor").sortWithinPartitions(*KEYS)
            .mapInArrow(run, f"anchor long, content long, size int, spans {SPANS}"))


def count_windows(pieces: DataFrame, length: int) -> DataFrame:
    """As `compare_pieces`, for pieces given by the hashes of their ``windows`` instead of their bytes."""
    windows = pieces.select(*KEYS, F.posexplode("windows").alias("at", "window"))
    place = F.xxhash64("content", "size", "at")
    repeated = (windows.groupBy("anchor", "window").agg((F.min(place) != F.max(place)).alias("repeated"))
                .filter("repeated").select("anchor", "window"))
    return (windows.join(repeated, ["anchor", "window"]).groupBy(*KEYS)
            .agg(F.array_sort(F.collect_set("at")).alias("starts"))
            .select(*KEYS, covered_runs(F.col("starts"), length).alias("spans")))


def covered_runs(starts: Column, length: int) -> Column:
    """The runs of bytes covered by windows of ``length`` bytes, whose ``starts`` are given in order."""
    before = F.filter(starts, lambda at, i: (i == 0) | (at - F.get(starts, i - 1) > length))
    after = F.filter(starts, lambda at, i: (i == F.size(starts) - 1) | (F.get(starts, i + 1) - at > length))
    return F.zip_with(before, after, lambda start, last: F.struct(
        start.alias("start"), (last + length).alias("end"))).cast(SPANS)


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, text_hash, spans``: repeated stretches of each text, judged over all different texts."""
    shared_dir(docs.sparkSession)
    pieces = stored(pieces_of(docs, length), "pieces").withColumn("place", F.xxhash64("text_hash", "start"))
    shared = pieces.groupBy("anchor").agg(
        (F.min("place") != F.max("place")).alias("repeated"),
        ((F.min("content") != F.max("content")) | F.max("again")).alias("differ"),
        ((F.count("anchor") > CROWD) | (F.sum("size") > CROWD_BYTES)).alias("crowded"),
    ).filter("repeated or differ").select("anchor", "differ", "crowded")
    pieces = pieces.join(shared, "anchor").checkpoint()
    contents = pieces.groupBy(*KEYS).agg(
        (F.min("place") != F.max("place")).alias("repeated"), F.max("differ").alias("differ"),
        F.max("crowded").alias("crowded"),
        F.min(F.struct("doc_id", "text_hash", "start")).alias("at"))
    wanted = (contents.filter("differ").groupBy("at.doc_id", "at.text_hash")
              .agg(F.collect_list(F.struct(*KEYS, "at.start", "crowded")).alias("wanted")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, weight = [], 0
        for batch in batches:
            for text, asked in zip(utf8_texts(batch["text"]), batch["wanted"].to_pylist()):
                for w in asked:
                    piece = text[w["start"]:w["start"] + w["size"]]
                    hashes = WindowHashes(piece).all_of(length).view(np.int64) if w["crowded"] else None
                    rows.append((w["anchor"], w["content"], w["size"], None if w["crowded"] else piece, hashes))
                    weight += w["size"] * (8 if w["crowded"] else 1)
                    if weight >= CUT_BYTES:
                        yield as_batch(rows)
                        rows, weight = [], 0
        if rows:
            yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), CUT)], schema=CUT)

    texts = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    cut_out = _match(texts, wanted, "inner").select("text", "wanted").mapInArrow(
        cut, "anchor long, content long, size int, bytes binary, windows array<long>").checkpoint()
    compared = compare_pieces(cut_out.filter("windows is null").drop("windows"), length).union(
        count_windows(cut_out.filter("windows is not null"), length))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("end")))
    covered = contents.filter("repeated").select(*KEYS, whole.cast(SPANS).alias("spans")).union(
        compared.filter(F.size("spans") > 0))
    placed = F.transform("spans", lambda span: F.struct(
        (F.col("start") + span["start"]).alias("start"), (F.col("start") + span["end"]).alias("end")))
    return (pieces.join(covered, KEYS).groupBy("doc_id", "text_hash")
            .agg(F.array_sort(F.flatten(F.collect_set(placed))).alias("spans")))


def _match(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join by document and text, so that a null or repeated id does no harm."""
    on = texts["doc_id"].eqNullSafe(found["doc_id"]) & (texts["text_hash"] == found["text_hash"])
    return texts.join(found, on, how).drop(found["doc_id"], found["text_hash"])


def with_spans(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with ``removable``: the bytes of each text covered by strings that also start elsewhere.

    Those are strings of ``length`` bytes that also start at any other place, in the same text or another
    row's, overlaps included and judged on the texts as given; of equal texts each has all such bytes. Null
    and empty texts, and those shorter than ``length``, have none. Repeated rows count as texts of their own.
    """
    texts = docs.withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    copies = (texts.filter(F.octet_length("text") >= length)
              .groupBy("text_hash", F.octet_length("text").alias("n_bytes"), F.hash("text").alias("check")).count()
              .filter("count > 1").select("text_hash").distinct().withColumn("copied", F.lit(True)))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("end"))).cast(SPANS)
    return (_match(texts, repeated_spans(docs, length), "left").join(copies, "text_hash", "left")
            .withColumn("removable", F.when(F.col("copied"), whole).otherwise(F.col("spans")))
            .drop("text_hash", "copied", "spans"))


def cut_spans(text: bytes, spans: Iterable[dict]) -> tuple[bytes, int]:
    """What is left of a text without its spans, given in order, and how many separate runs they make."""
    parts, end, runs = [], -1, 0
    for span in spans:
        if span["start"] > end:
            runs += 1
            parts.append(text[max(end, 0):span["start"]])
        end = max(end, span["end"])
    parts.append(text[max(end, 0):])
    return b"".join(parts), runs


def remove_repeats(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row: its text without the bytes of `with_spans`."""

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = utf8_texts(batch["text"])
        kept, runs = zip(*(cut_spans(text, spans or ()) for text, spans in
                            zip(texts, batch["removable"].to_pylist())))
        removed = [len(text) - len(rest) for text, rest in zip(texts, kept)]
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(removed, pa.int64()),
             pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_batches(with_spans(docs.select("doc_id", "text"), length), cut,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with the same columns and rows, the texts cut by `with_spans` and ``n_chars`` counted anew.

    A character of which only some bytes go is dropped whole.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([text if found is None else cut_spans(text.encode(), found)[0].decode(errors="ignore")
                          for text, found in zip(texts, spans)], dtype=object)

    left = unpacked(with_spans(packed(docs), length).withColumn("text", cut("text", "removable")), docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def repeats_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, what is left without strings of 400 bytes that occur twice anywhere in the corpus."""
    left = remove_repeats(read_corpus_table(spark, base_dir, "documents"), 400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
