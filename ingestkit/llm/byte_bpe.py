"""Byte-level BPE: texts to token ids and back, with any rank file in the tiktoken format.

A text is cut into pieces by the split pattern, and each piece is merged on its own. A segment tree over
the piece's byte positions holds, at every live position, the rank of the pair that starts there; its root
is the leftmost pair of lowest rank. A merge changes three positions, so it costs three walks to the root.
Short pieces are merged side by side as rows of arrays, long ones one at a time.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.tables import map_batches, read_corpus_table

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

RANK_FILE = "byte_bpe_50k.tiktoken"
SHORT = 32            # pieces up to this many bytes are merged side by side
BLOCK = 1 << 17       # byte positions merged side by side at most
REMEMBERED = 150_000  # pieces a worker remembers before it starts afresh
SLICE = 1 << 20       # bytes of texts split into pieces at a time, or one text if it has more
NONE = 1 << 60
POSITION = (1 << 32) - 1


def read_tokens(rank_lines: bytes) -> dict[bytes, int]:
    """Tokens and their ranks, which are their ids, from lines of a base64 token and a rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}


class ByteBpe:
    """Encoder for one rank file."""

    def __init__(self, rank_lines: bytes):
        self.ranks = ranks = read_tokens(rank_lines)
        self.pieces: dict[str, bytes] = {}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: rank for t, rank in ranks.items()
                      for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pair_keys = np.array(sorted(self.pairs), dtype=np.int64)
        self.pair_ranks = np.array([self.pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each text, without special tokens."""
        split = [self.split(text) for text in texts]
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        self._learn(set(chain.from_iterable(split)).difference(self.pieces))
        return [np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.int32) for pieces in split]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces, each as the bytes of an int32 array."""
        by_width: dict[int, tuple[list[str], list[bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            if data in self.ranks:
                self.pieces[piece] = np.int32(self.ranks[data]).tobytes()
            elif len(data) > SHORT:
                self.pieces[piece] = np.array(self.merge_long(data), np.int32).tobytes()
            else:
                names, parts = by_width.setdefault(1 << (len(data) - 1).bit_length(), ([], []))
                names.append(piece)
                parts.append(data)
        for width, (names, parts) in by_width.items():
            for start in range(0, len(names), BLOCK // width):
                end = start + BLOCK // width
                self.pieces.update(zip(names[start:end], self.merge_short(parts[start:end], width)))

    def merge_short(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Merge pieces of at most ``width`` bytes, a power of two, one pair of every piece at a time.

        Piece ``r`` has the positions ``r * (width + 1)`` on, the last a stand-in for its end, and the tree
        nodes ``r * 2 * width`` on.
        """
        n, row = len(pieces), width + 1
        sizes = np.fromiter(map(len, pieces), np.int64, n)[:, None]
        ids = np.zeros((n, row), np.int64)
        ids[:, :width] = self.byte_ids[np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), np.uint8)
                                       .reshape(n, width)]
        live = np.arange(row) < sizes
        after = np.minimum(np.arange(1, row + 1), width) + np.zeros((n, 1), np.int64)
        after[after >= sizes] = width
        before = np.arange(-1, width) + np.zeros((n, 1), np.int64)
        tree = np.full((n, 2 * width), NONE)
        codes = self._pair_codes(ids[:, :-2], ids[:, 1:-1], np.arange(width - 1))
        tree[:, width:-1] = np.where(after[:, :-2] < width, codes, NONE)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        ids, live, after, before, tree = (x.ravel() for x in (ids, live, after, before, tree))
        first, root = np.arange(n) * row, np.arange(n) * 2 * width
        while True:
            best = tree.take(root + 1)
            if (best >= NONE).any():
                more = best < NONE
                first, root, best = first[more], root[more], best[more]
            if not len(first):
                break
            at = best & POSITION
            here = first + at
            gone = after.take(here)
            then = after.take(first + gone)
            ids[here] = merged = best >> 32
            live[first + gone] = False
            after[here] = then
            prior = before.take(here)
            before[first + then] = at
            has = np.flatnonzero(prior >= 0)
            prior, leaf = prior[has], root + width
            tree[leaf + gone] = NONE
            tree[leaf + at] = np.where(then < width, self._pair_codes(merged, ids.take(first + then), at), NONE)
            tree[leaf[has] + prior] = self._pair_codes(ids.take(first[has] + prior), merged[has], prior)
            for base, node in ((root, gone + width), (root, at + width), (root[has], prior + width)):
                for _ in range(width.bit_length() - 1):
                    node = node >> 1
                    child = base + 2 * node
                    tree[base + node] = np.minimum(tree.take(child), tree.take(child + 1))
        data = ids[live].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(live.reshape(n, row).sum(axis=1))).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _pair_codes(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank and position of pairs in one number, so that the least is the leftmost of lowest rank."""
        keys = (left << 32) | right
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys.take(found) == keys, (self.pair_ranks.take(found) << 32) | at, NONE)

    def merge_long(self, piece: bytes) -> list[int]:
        n, pairs = len(piece), self.pairs
        width = 1 << (n - 1).bit_length()
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n))

        def code(i: int, j: int) -> int:
            rank = pairs.get((ids[i] << 32) | ids[j])
            return NONE if rank is None else (rank << 32) | i

        tree = [NONE] * width + [code(i, i + 1) for i in range(n - 1)] + [NONE] * (width - n + 1)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(i: int, value: int) -> None:
            node = width + i
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                value = other if other < value else value
                node >>= 1
                if tree[node] == value:
                    return
                tree[node] = value

        while tree[1] < NONE:
            at = tree[1] & POSITION
            ids[at] = tree[1] >> 32
            gone = after[at]
            then = after[at] = after[gone]
            ids[gone] = -1
            before[then] = at
            put(gone, NONE)
            put(at, code(at, then) if then < n else NONE)
            if before[at] >= 0:
                put(before[at], code(before[at], at))
        return [i for i in ids if i >= 0]


@lru_cache(maxsize=2)
def bpe_of(rank_lines: bytes) -> ByteBpe:
    return ByteBpe(rank_lines)


@lru_cache(maxsize=2)
def token_table(rank_lines: bytes) -> list[bytes]:
    """The bytes of every token by its id, all that decoding needs."""
    ranks = read_tokens(rank_lines)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def slices_of(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, about ``SLICE`` bytes at a time."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(ends // SLICE)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield texts.slice(start, end - start)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file's content; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return lines.read()


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``docs``.

    A null or empty text has no tokens; repeated rows are encoded each; null ids and extra columns of
    ``docs`` do no harm. The rank file is broadcast, so workers need not have it on disk.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe, starts, parts = bpe_of(shared.value), [0], []
        for texts in slices_of(batch["text"]):
            for ids in bpe.encode([text or "" for text in texts.to_pylist()]):
                starts.append(starts[-1] + len(ids))
                parts.append(ids)
        tokens = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.concatenate(parts)))
        return pa.RecordBatch.from_arrays([batch["doc_id"], tokens], ["doc_id", "token_ids"])

    return map_batches(docs.select("doc_id", "text"), step, "doc_id long, token_ids array<int>")


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, token_ids, decoded``: the bytes that each row's ids stand for; null ids give no bytes."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        token = token_table(shared.value).__getitem__
        starts = batch["token_ids"].offsets.to_numpy()
        ids = batch["token_ids"].values.to_numpy()
        decoded = pa.array([b"".join(map(token, ids[a:b].tolist())) for a, b in zip(starts, starts[1:])], pa.binary())
        return pa.RecordBatch.from_arrays([batch["doc_id"], batch["token_ids"], decoded],
                                          ["doc_id", "token_ids", "decoded"])

    return map_batches(tokens.select("doc_id", "token_ids"), step,
                       "doc_id long, token_ids array<int>, decoded binary")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count per document, with digests of its ids and of the bytes they decode to."""
    ranks = read_ranks()
    both = decode(encode(read_corpus_table(spark, base_dir, "documents"), ranks), ranks)
    return both.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
