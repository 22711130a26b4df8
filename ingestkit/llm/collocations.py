"""Phrases whose words stand together far more often than their parts would by themselves.

Phrases grow word by word. Every level counts, in one pass over the texts, those phrases whose parts were
frequent on the level before: a frequent phrase is ranked like a word and paired with the word that follows.
Within a task, ids by rank of frequency put common pairs into a few tiles of the pair table, which are counted
directly by address; the sparse rest is sorted and counted as coordinates. Spark adds up the tasks' counts.
Which phrases are frequent is told to the tasks by a bit table of fixed size: a wrong bit costs some work, never
a count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ingestkit.llm.tables import map_batches, read_corpus_table
from ingestkit.llm.word_scan import Words, byte_set, mixed, scan_words, text_chunks
from ingestkit.session import ship_package, stored

SPACES = b" \t"
BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase reaches across these
TILE = 8                         # tiles hold 2**TILE by 2**TILE pairs
DENSE = (1 << 2 * TILE) // 8     # pairs from which a tile is counted by address
BITS = 1 << 24                   # of the table of frequent phrases
PARTS = ["a", "b", "c"]          # columns of word codes


def by_rank(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An id for every code, 0 for the most frequent one, and where each id first occurs."""
    _, first, ids, counts = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    ranks = np.empty(len(order), dtype=np.int64)
    ranks[order] = np.arange(len(order))
    return ranks[ids], first[order]


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids and how often each occurs."""
    if not len(left):
        return left, right, left
    across = (int(right.max()) >> TILE) + 1
    tiles = (left >> TILE) * across + (right >> TILE)
    full = np.bincount(tiles) >= DENSE
    in_full = full[tiles]
    width = int(right.max()) + 1
    pairs, counts = np.unique(left[~in_full] * width + right[~in_full], return_counts=True)
    found = [(pairs // width, pairs % width, counts)]
    inner = (1 << TILE) - 1
    order = np.flatnonzero(in_full)
    order = order[np.argsort(tiles[order], kind="stable")]
    cells = ((left[order] & inner) << TILE) | (right[order] & inner)
    numbers, firsts = np.unique(tiles[order], return_index=True)
    for tile, part in zip(numbers.tolist(), np.split(cells, firsts[1:])):
        counts = np.bincount(part, minlength=1 << 2 * TILE)
        cell = np.flatnonzero(counts)
        found.append(((tile // across << TILE) + (cell >> TILE), (tile % across << TILE) + (cell & inner), counts[cell]))
    return tuple(map(np.concatenate, zip(*found)))


def phrase_codes(parts: list[np.ndarray]) -> np.ndarray:
    """One code for phrases given by the codes of their words."""
    code = parts[0]
    for part in parts[1:]:
        code = mixed(code * np.uint64(3) + part)
    return code


def has_bit(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    cells = codes & np.uint64(BITS - 1)
    return (table[cells >> np.uint64(6)] >> (cells & np.uint64(63)) & np.uint64(1)).astype(bool)


def bit_table(phrases: DataFrame, parts: list[str]) -> np.ndarray:
    """Bits of the codes of all ``phrases``; `BITS` bits, whatever their number."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        cells = phrase_codes([np.array(batch[p]).view(np.uint64) for p in parts]) & np.uint64(BITS - 1)
        table = np.zeros(BITS >> 6, np.uint64)
        np.bitwise_or.at(table, cells >> np.uint64(6), np.uint64(1) << (cells & np.uint64(63)))
        place = np.flatnonzero(table)
        return pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(table[place].view(np.int64))],
                                          ["place", "bits"])

    rows = (map_batches(phrases.select(*parts), step, "place int, bits long").groupBy("place")
            .agg(F.bit_or("bits").alias("bits")).toPandas())  # at most BITS / 64 rows
    table = np.zeros(BITS >> 6, np.uint64)
    table[rows["place"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return table


def scan_pieces(batch: pa.RecordBatch) -> Iterator[tuple[list[str], Words, np.ndarray]]:
    """Per chunk of texts: languages, words with codes of their own for every language, and whether a word
    goes on from the one before it in the same piece."""
    separators, breaks = byte_set(SPACES + BREAKS), byte_set(BREAKS)
    for rows, texts in text_chunks(batch):
        languages = batch["lang"][rows.start:rows.stop].to_pylist()
        words = scan_words(texts, separators)
        salts = np.array([xxhash.xxh64_intdigest(lang, 12) for lang in languages], np.uint64)
        words.codes = mixed(words.codes ^ salts[words.texts])
        broken = np.concatenate([[0], np.cumsum(breaks[words.data])])
        goes_on = np.zeros(len(words.codes), dtype=bool)
        goes_on[1:] = broken[words.starts[1:]] == broken[words.ends[:-1]]
        yield languages, words, goes_on


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, a, word, n``: every word of every language with its code and number of occurrences."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for languages, words, _ in scan_pieces(batch):
                codes, first, counts = np.unique(words.codes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(languages, pa.string()).take(pa.array(words.texts[first])), pa.array(codes.view(np.int64)),
                     words.strings(first), pa.array(counts)], ["lang", "a", "word", "n"])

    counts = docs.mapInArrow(run, "lang string, a long, word string, n long")
    return counts.groupBy("lang", "a", "word").agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, shorter: list[np.ndarray]) -> DataFrame:
    """``a, b[, c], n`` of phrases one word longer than those of the last bit table in ``shorter``.

    ``shorter`` holds the bit tables of the frequent phrases of one word, of two, and so on.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(shorter)
    parts = PARTS[:len(shorter) + 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, goes_on in scan_pieces(batch):
                yield counted(words.codes, goes_on)

    def counted(codes: np.ndarray, goes_on: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(has_bit(shared.value[0], codes))  # of phrases that are frequent so far
        for length, table in enumerate(shared.value, 1):
            spans = [codes[starts + i] for i in range(length)]
            starts = starts[has_bit(table, phrase_codes(spans))]
            follows = starts + length
            starts = starts[follows < len(codes)]
            starts = starts[goes_on[starts + length]]
            tail = [codes[starts + 1 + i] for i in range(length)]
            starts = starts[has_bit(table, phrase_codes(tail))]
        heads, head_at = by_rank(phrase_codes([codes[starts + i] for i in range(length)]))
        nexts, next_at = by_rank(codes[starts + length])
        head, following, n = count_pairs(heads, nexts)
        columns = [codes[starts[head_at[head]] + i] for i in range(length)] + [codes[starts[next_at[following]] + length]]
        return pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in columns), pa.array(n)], [*parts, "n"])

    counts = docs.mapInArrow(run, ", ".join(f"{part} long" for part in [*parts, "n"]))
    return counts.groupBy(*parts).agg(F.sum("n").alias("n"))


def cut_score(left: str, right: str) -> Column:
    """The floor of a million times a*a / (l*r), exact beyond 64 bits."""
    return F.expr(f"(cast(n as decimal(16)) * cast(n as decimal(16)) * 1000000bd) "
                  f"div (cast({left} as decimal(19)) * cast({right} as decimal(19)))")


def _named(counts: DataFrame, value: str, *names: str) -> DataFrame:
    """``counts`` with its word columns renamed to ``names`` and its number of occurrences to ``value``."""
    return counts.select(*[F.col(part).alias(name) for part, name in zip(PARTS, names)], F.col("n").alias(value))


def collocations(docs: DataFrame, least: int, share: int, top: int) -> DataFrame:
    """The ``top`` phrases of two and three words of each language by score.

    Returned are ``lang, rank, phrase, a, l, r, n, score``: occurrences of the phrase and of the two parts of its
    weakest cut, words of the language, and how much more often the parts meet than they would by chance.
    Phrases occur ``least`` times or more within pieces between punctuation marks. One that lies inside a
    longer phrase which has ``share`` percent of its occurrences is left out. Null texts are empty, a missing
    language is ``und``; repeated rows count again. Without frequent phrases nothing is returned.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    every = stored(count_words(docs), "words")
    words = every.filter(F.col("n") >= least)
    tables = [bit_table(words, ["a"])]
    pairs = stored(count_phrases(docs, tables).filter(F.col("n") >= least), "pairs")
    tables.append(bit_table(pairs, ["a", "b"]))
    triples = stored(count_phrases(docs, tables).filter(F.col("n") >= least), "triples")

    inside = (triples.select("a", "b", "n").union(triples.select(F.col("b"), F.col("c"), "n"))
              .groupBy("a", "b").agg(F.max("n").alias("longer")))
    first, second, third = (words.select(F.col("a").alias(part), F.col("word").alias(f"word_{part}"),
                                         F.col("n").alias(f"n_{part}")) for part in PARTS)
    language = words.select("a", "lang")
    two = (pairs.join(inside, ["a", "b"], "left").filter(F.expr(f"longer is null or 100 * longer < {share} * n"))
           .join(first, "a").join(second, "b")
           .select("a", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), "n",
                   F.struct(cut_score("n_a", "n_b").alias("score"), F.lit(1).alias("k"), F.col("n_a").alias("l"),
                            F.col("n_b").alias("r")).alias("cut")))
    three = (triples.join(_named(pairs, "n_ab", "a", "b"), ["a", "b"]).join(_named(pairs, "n_bc", "b", "c"), ["b", "c"])
             .join(first, "a").join(second, "b").join(third, "c")
             .select("a", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), "n", F.least(
                 F.struct(cut_score("n_a", "n_bc").alias("score"), F.lit(1).alias("k"), F.col("n_a").alias("l"),
                          F.col("n_bc").alias("r")),
                 F.struct(cut_score("n_ab", "n_c").alias("score"), F.lit(2).alias("k"), F.col("n_ab").alias("l"),
                          F.col("n_c").alias("r"))).alias("cut")))
    found = two.union(three).join(language, "a").select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r",
                                                        "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    slices = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    found = found.withColumn("rank", F.row_number().over(slices)).filter(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    totals = every.groupBy("lang").agg(F.sum("n").alias("n"))
    return found.filter(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return collocations(read_corpus_table(spark, base_dir, "documents"), least=10, share=50, top=2000)
