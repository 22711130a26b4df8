"""A hierarchical Pitman-Yor language model, fitted on a whole corpus and asked for the probability of texts.

The words of a corpus are customers of restaurants, one for each context, and all customers of one table eat the
same word. Who opens a table in a context's restaurant also enters the parent restaurant, which all contexts
share; so a word never met in a context is judged by how many contexts it is met in. The context of a word is
the word before it, whichever that is.

Restaurants are kept as one row for each pair of words that follow each other, and one for each word. A customer
who comes alone always takes one table, so only pairs met more than once are seated anew in each round.

Most pairs are met once, and there are nearly half as many pairs as words in the corpus. So frequent words get
small numbers as codes, and pairs travel between tasks in compressed parcels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.parcels import by_part, opened, sealed
from ingestkit.llm.tables import map_batches, read_corpus_table
from ingestkit.llm.word_scan import Words, byte_set, scan_words, text_chunks
from ingestkit.session import ship_package, stored

SPACES = b" \t\n\x0b\x0c\r"
END = np.uint64(0)          # code of the token that ends every text; it also stands before the first word
NAMED = 1 << 19             # most frequent words, which get small numbers as codes
HEAD = 1 << 19              # most frequent words and pairs, whose parts of a score every task holds
PART = 1 << 20              # pairs counted or looked up at once
ROUNDS, SAMPLES = 2, 4      # rounds over all seats; in each, draws averaged
FEW = 64                    # customers of one word whose seatings are all weighed
STRENGTH = 1.0              # of every restaurant


def tokens_of(words: Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and code of every token, in order: all words and one end for each text."""
    place = np.arange(len(words.codes)) + words.texts
    ends = np.cumsum(np.bincount(words.texts, minlength=texts) + 1) - 1
    text = np.empty(len(place) + texts, dtype=np.int64)
    code = np.full(len(text), END)
    text[place], text[ends] = words.texts, np.arange(texts)
    code[place] = words.codes
    return text, code


def before(tokens: np.ndarray, end: int | np.uint64) -> np.ndarray:
    """The context of every token: the one before it, which for a first word is the end of another text."""
    return np.concatenate([np.array([end], tokens.dtype), tokens[:-1]])


def renamed(codes: np.ndarray, names: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Codes with those of frequent words replaced by small numbers; ``names`` has both, the former in order."""
    frequent, numbers = names
    at = np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)
    return np.where(frequent[at] == codes, numbers[at], codes)


def named_tokens(texts: list[bytes], names: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Text of every token, its place among the different codes, and these in order; `END` is the first."""
    text, tokens = tokens_of(scan_words(texts, byte_set(SPACES)), len(texts))
    codes, places = np.unique(tokens, return_inverse=True)
    codes = renamed(codes, names)
    order = np.argsort(codes)
    return text, np.argsort(order)[places], codes[order]


def pair_codes(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One code for each pair of codes, as in `score_parts`; no two pairs of frequent words share one."""
    return ~word ^ (context << np.uint64(21) | context >> np.uint64(43))


def count_codes(docs: DataFrame) -> DataFrame:
    """``word, n``: code and number of occurrences of every token."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_chunks(batch):
                codes, counts = np.unique(scan_words(texts, byte_set(SPACES)).codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(codes, END).view(np.int64)),
                                                  pa.array(np.append(counts, len(texts)))], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def level_of(count: str) -> Column:
    """Levels of frequency: eight for each doubling."""
    return F.floor(8 * F.log2(count)).cast("int")


def least_level(rows: DataFrame, room: int) -> int:
    """The lowest `level_of` ``n`` from which on there are at most ``room`` rows."""
    for row in rows.groupBy(level_of("n").alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            return row["level"] + 1
    return 0


def name_words(words: DataFrame) -> tuple[DataFrame, Broadcast]:
    """``words`` with small numbers, from 1, as codes of at most `NAMED` frequent ones, and the table for `renamed`."""
    frequent = words.filter(level_of("n") >= least_level(words, NAMED)).toPandas()
    codes, n = frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64)
    codes = codes[np.lexsort((codes, -n))]
    codes = np.append(END, codes[codes != END])
    order = np.argsort(codes)
    names = words.sparkSession.sparkContext.broadcast((codes[order], order.astype(np.uint64)))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes = renamed(np.array(batch["word"]).view(np.uint64), names.value)
        return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), batch["n"]], ["word", "n"])

    return map_batches(words, step, "word long, n long"), names


def count_pairs(docs: DataFrame, names: Broadcast, parts: int) -> DataFrame:
    """``context, word, n``: how often each token follows each other one."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_chunks(batch):
                if not texts:
                    continue
                _, places, codes = named_tokens(texts, names.value)
                pairs, counts = np.unique(before(places, 0) * len(codes) + places, return_counts=True)
                context, word = (codes[place] for place in np.divmod(pairs, len(codes)))
                parcels = by_part(pair_codes(context, word), parts, context, word, counts)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*parcels)],
                                                 ["part", "size", "pairs"])

    def add_up(part: pa.Table) -> pa.Table:
        context, word, n = np.concatenate(
            [opened(parcel.as_py(), size.as_py(), 3) for parcel, size in zip(part["pairs"], part["size"])], axis=1)
        order = np.lexsort((word, context))
        context, word = context[order], word[order]
        first = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (word[1:] != word[:-1])))
        return pa.table([context[first], word[first], np.add.reduceat(n[order], first)], ["context", "word", "n"])

    return (docs.select("text").mapInArrow(run, "part long, size long, pairs binary")
            .groupBy("part").applyInArrow(add_up, "context long, word long, n long"))


def seatings(discount: float) -> np.ndarray:
    """Log of the number of ways, by weight, in which up to `FEW` customers (row) take so many tables (column)."""
    ways = np.full((FEW + 1, FEW + 1), -np.inf)
    ways[1, 1] = 0
    tables = np.arange(1, FEW + 1)
    for present in range(1, FEW):
        joins = np.log(np.maximum(present - discount * tables, 1e-300)) + ways[present, 1:]
        ways[present + 1, 1:] = np.logaddexp(ways[present, :-1], joins)
    return ways


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """How many tables each group of customers takes when all of it is seated anew, given everybody else.

    ``pull`` is the weight of a new table; an old one has its customers less the discount. Groups of up to `FEW`
    draw from all their seatings. A larger group sits at one large table and, besides, at small ones whose number
    is close to a Poisson draw; its mean is where the expected customers of all tables meet their real number.
    """
    tables = np.ones(len(customers))
    ways = seatings(discount)
    numbers = np.arange(FEW + 1)
    several = np.flatnonzero(customers > 1)
    first = np.minimum(customers[several], FEW)
    for size in np.unique(first).tolist():
        group = several[first == size]
        for part in np.split(group, range(10_000, len(group), 10_000)):
            odds = ways[size, 1:size + 1] + np.log(pull[part])[:, None] * numbers[1:size + 1]
            sums = np.cumsum(np.exp(odds - odds.max(axis=1, keepdims=True)), axis=1)
            tables[part] = 1 + (sums < random.random((len(part), 1)) * sums[:, -1:]).sum(axis=1)
    many = np.flatnonzero(customers > FEW)
    low, high = np.full(len(many), -700.0), np.zeros(len(many))  # log of the share of tables still to come
    for _ in range(50 if len(many) else 0):
        middle = (low + high) / 2
        above = np.log(pull[many] / customers[many]) + np.log(-np.expm1(middle)) + (discount - 1) * middle > 0
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    small = random.poisson(pull[many] * -np.expm1(discount * low) / discount)
    tables[many] = 1 + np.minimum(small, customers[many] - 1)
    return tables


def guests(words: DataFrame, repeated: DataFrame) -> DataFrame:
    """``word, n, tables, entered``: tables in the restaurant of each word, and its customers in the parent.

    Both are as many as its occurrences, less those who joined a table. Only ``repeated`` pairs have such.
    """
    joined, none, all_alone = F.col("tables") - F.col("n"), F.lit(0.0), F.col("n").cast("double")
    rows = (words.select("word", "n", all_alone.alias("tables"), all_alone.alias("entered"))
            .union(repeated.select("context", F.lit(0).cast("long"), joined, none))
            .union(repeated.select("word", F.lit(0).cast("long"), none, joined)))
    return rows.groupBy("word").agg(*[F.sum(name).alias(name) for name in ("n", "tables", "entered")])


def discount_of(rows: DataFrame, customers: str) -> float:
    """The discount that follows from how many groups have one and two customers."""
    one, two = rows.agg(F.count_if(F.col(customers) == 1), F.count_if(F.col(customers) == 2)).first()
    return min(max(one / (one + 2 * two), 0.05), 0.95) if one else 0.5


def with_pull(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``pairs`` with ``pull``, the weight of a new table for the word in its context."""

    def joined(pairs: DataFrame, values: DataFrame, key: str) -> DataFrame:
        """Only rows of rarer words are shuffled; the frequent ones of `name_words` are broadcast."""
        frequent = F.col(key).between(0, NAMED)
        return (pairs.filter(frequent).join(F.broadcast(values.filter(frequent)), key)
                .unionByName(pairs.filter(~frequent).join(values.filter(~frequent), key)))

    by_context = joined(pairs, words.select(F.col("word").alias("context"), "new_table"), "context")
    return joined(by_context, words.select("word", "share"), "word").select(
        "context", "word", "n", "tables", (F.col("new_table") * F.col("share")).alias("pull"))


def seat_pairs(pairs: DataFrame, discount: float) -> DataFrame:
    """Seat the customers of every pair anew, given everybody else; ``tables`` is the mean of some draws."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        random = np.random.default_rng(abs(batch["word"][0].as_py()))
        counts, pull = np.array(batch["n"]), np.array(batch["pull"])
        tables = sum(seat(counts, pull, discount, random) for _ in range(SAMPLES)) / SAMPLES
        return pa.RecordBatch.from_arrays([batch["context"], batch["word"], batch["n"], pa.array(tables)],
                                          ["context", "word", "n", "tables"])

    return map_batches(pairs, step, "context long, word long, n long, tables double")


def seat_parent(rooms: DataFrame, pull: float, discount: float) -> DataFrame:
    """``rooms`` with ``parent_tables``, at which the word's customers in the parent sit."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        random = np.random.default_rng(abs(batch["word"][0].as_py()))
        entered = np.array(batch["entered"])
        customers = np.floor(entered + random.random(len(entered))).astype(np.int64)
        tables = sum(seat(customers, np.full(len(entered), pull), discount, random) for _ in range(SAMPLES)) / SAMPLES
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.minimum(tables, entered))],
                                          [*batch.schema.names, "parent_tables"])

    return map_batches(rooms, step, "word long, n long, tables double, entered double, parent_tables double")


@dataclass
class LanguageModel:
    """Rows of all words and pairs, and what is the same for all of them.

    ``words`` has ``word, n, new_table, share``: its occurrences, the weight of a new table in its restaurant and
    its probability in the parent. ``pairs`` has ``context, word, n, tables``. Codes are those of ``names``.
    """

    words: DataFrame
    pairs: DataFrame
    names: Broadcast
    discount: float
    unseen: float  # probability in the parent of a word never met
    tokens: int
    kinds: int


def fit(docs: DataFrame) -> LanguageModel:
    """A model of all texts in ``docs``; null texts are empty, repeated rows count again."""
    words, names = name_words(stored(count_codes(docs), "word-counts"))
    words = stored(words, "words")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    pairs = stored(count_pairs(docs, names, tokens // PART + 1), "pair-counts").withColumn("tables", F.lit(1.0))
    repeated = pairs.filter("n > 1")
    rooms = stored(guests(words, repeated).withColumn("parent_tables", F.lit(1.0)), "rooms")
    discount, parent_discount = discount_of(pairs, "n"), discount_of(rooms, "entered")

    def judged(rooms: DataFrame) -> tuple[DataFrame, float, float]:
        """Rows of `LanguageModel.words`, and weight and probability in the parent of a word never met."""
        entered, tables = rooms.agg(F.sum("entered"), F.sum("parent_tables")).first()
        pull = (STRENGTH + parent_discount * (tables or 0)) / (kinds + 1)  # all words and one for those never met
        everybody = STRENGTH + (entered or 0)
        share = (F.col("entered") - parent_discount * F.col("parent_tables") + pull) / everybody
        return (rooms.select("word", "n", (STRENGTH + discount * F.col("tables")).alias("new_table"),
                             share.alias("share")), pull, pull / everybody)

    state, pull, unseen = judged(rooms)
    for _ in range(ROUNDS):
        repeated = stored(seat_pairs(with_pull(repeated, state), discount), "seats")
        state, pull, unseen = judged(stored(seat_parent(guests(words, repeated), pull, parent_discount), "rooms"))
    return LanguageModel(state, pairs.filter("n = 1").unionByName(repeated), names, discount, unseen, tokens, kinds)


def score_parts(model: LanguageModel) -> DataFrame:
    """``code, n, known, base, score``: what each word and each pair adds to the scores of a text it stands in.

    A word's probability is that of a new table in its context times its share in the parent, and more if the
    pair is known. The first two are factors of single words, so logarithms of all three can be added up
    separately. Parts of words are relative to a word never met.
    """
    alone = F.col("share") / model.unseen * F.col("new_table") / (STRENGTH + F.col("n"))
    words = model.words.select(F.col("word").alias("code"), "n", F.lit(1).alias("known"),
                               F.log10(2 * F.col("n") + 1).alias("base"), F.log10(alone).alias("score"))
    met = (F.col("n") - model.discount * F.col("tables")) / F.col("pull")
    turned = F.shiftleft("context", 21).bitwiseOR(F.shiftrightunsigned("context", 43))
    pairs = with_pull(model.pairs, model.words).select(
        F.bitwise_not("word").bitwiseXOR(turned), "n", F.lit(0), F.lit(0.0), F.log10(1 + met))
    return words.union(pairs)


DOC = pa.struct([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                 ("base_score", pa.float64()), ("score", pa.float64())])


def in_parcels(parts: DataFrame, number: int) -> DataFrame:
    """``part, size, numbers``: `score_parts` as parcels of code, occurrences of a word (a pair: 0) and score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= PART:
                yield packed(held)
                held, size = [], 0
        if size:
            yield packed(held)

    def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        code, n, score = (column.to_numpy() for column in pa.Table.from_batches(batches).columns)
        order = np.argsort(code)
        score = score.astype(np.float32).astype(float)  # takes half the room
        parcels = by_part(code[order].view(np.uint64), number, code[order], n[order], score[order])
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*parcels)], ["part", "size", "numbers"])

    return (parts.select("code", (F.col("n") * F.col("known")).alias("n"), "score")
            .mapInArrow(run, "part long, size long, numbers binary"))


def text_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, base_score, score`` for every row of ``docs``.

    Scores are log10 probabilities of the whole text with its end: by word counts alone, and by the model.
    Parts of frequent words and pairs are added where the text is read. The others are asked for in parcels, which
    meet those of the model part by part; the answers are added up for each chunk of texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    least = least_level(model.words.select("n").union(model.pairs.select("n")), HEAD)
    parts = score_parts(model)
    table = parts.filter(level_of("n") >= least).toPandas()  # at most HEAD rows
    codes = table["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    shared = spark.sparkContext.broadcast(
        (codes[order], *(table[name].to_numpy(float)[order] for name in ("known", "base", "score"))))
    nothing = np.log10([0.5 / (model.tokens + 0.5 * (model.kinds + 1)), model.unseen])  # scores of a word never met
    names, number = model.names, 2 * model.tokens // PART + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, texts in text_chunks(batch):
                if texts:
                    yield scored(batch.slice(chunk.start, len(texts)), texts)

    def scored(batch: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        frequent, *values = shared.value
        n = len(texts)
        text, places, codes = named_tokens(texts, names.value)
        tokens = np.bincount(text, minlength=n)
        sums = [np.zeros(n), tokens * nothing[0], tokens * nothing[1]]
        code = codes[places]
        owners, missing = [], []
        for wanted in (code, pair_codes(before(code, END), code)):
            at = np.minimum(np.searchsorted(frequent, wanted), max(len(frequent) - 1, 0))
            here = frequent[at] == wanted if len(frequent) else np.zeros(len(wanted), bool)
            for total, value in zip(sums, values):
                total += np.bincount(text[here], value[at[here]], n)
            owners.append(text[~here])
            missing.append(wanted[~here])
        columns = [batch["doc_id"], batch["held_out"],
                   *(pa.array(column, field.type, safe=False) for column, field in zip([tokens, *sums], list(DOC)[2:]))]
        rows = pa.StructArray.from_arrays(columns, fields=list(DOC))
        chunk = batch["key"][0].as_py()
        owners, missing = np.concatenate(owners), np.concatenate(missing)
        order = np.argsort(missing)
        parcels = list(by_part(missing[order], number, missing[order], owners[order])) or [(chunk % number, 0, b"")]
        part, size, numbers = zip(*parcels)
        return pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array([chunk] * len(part)), pa.array(size), pa.array(numbers),
             pa.ListArray.from_arrays(pa.array([0] + [n] * len(part), pa.int32()), rows)],
            ["part", "chunk", "size", "numbers", "docs"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The model's parcels of a part come first, then those that ask for it."""
        part, held, codes = None, [], None
        for batch in batches:
            answers = []
            for at, chunk, size, numbers in zip(*(batch[name].to_pylist()
                                                  for name in ("part", "chunk", "size", "numbers"))):
                if at != part:
                    part, held, codes = at, [np.zeros((3, 0), np.int64)], None
                if chunk is None:
                    held.append(opened(numbers, size, 3))
                    continue
                if codes is None:
                    rows = np.concatenate(held, axis=1)
                    codes, n, score = rows[:, np.argsort(rows[0])]
                    values = [n > 0, np.log10(2 * n + 1), score.view(float)]
                    held = []
                wanted, owners = opened(numbers, size, 2) if size else np.zeros((2, 0), np.int64)
                found = np.minimum(np.searchsorted(codes, wanted), max(len(codes) - 1, 0))
                here = codes[found] == wanted if len(codes) else np.zeros(len(wanted), bool)
                rows, row = np.unique(owners[here], return_inverse=True)
                sums = [np.bincount(row, value[found[here]], len(rows)).astype(float) for value in values]
                answers.append((len(rows), sealed(rows, *sums) if len(rows) else b""))
            if answers:
                asked = batch.filter(batch["chunk"].is_valid())
                size, numbers = zip(*answers)
                yield pa.RecordBatch.from_arrays([asked["chunk"], pa.array(size), pa.array(numbers), asked["docs"]],
                                                 ["chunk", "size", "numbers", "docs"])

    def add_up(chunk: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(pa.chunked_array(
            [piece.flatten() for piece in chunk["docs"].chunks], chunk["docs"].type.value_type))
        sums = [rows[name].to_numpy().astype(float) for name in ("n_known", "base_score", "score")]
        for size, numbers in zip(chunk["size"].to_pylist(), chunk["numbers"].to_pylist()):
            if size:
                row, *values = opened(numbers, size, 4)
                for total, value in zip(sums, values):
                    total[row] += value.view(float)
        return pa.table([*rows.columns[:3], pa.array(sums[0], pa.int64(), safe=False), *sums[1:]],
                        names=rows.column_names)

    kind = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    asked = (docs.select(F.monotonically_increasing_id().alias("key"), "doc_id", "held_out", "text")
             .mapInArrow(ask, f"part long, chunk long, size long, numbers binary, docs array<struct<{kind}>>"))
    rare = in_parcels(parts.filter(level_of("n") < least), number)
    return (asked.unionByName(rare, allowMissingColumns=True)
            .repartition("part").sortWithinPartitions("part", F.col("chunk").asc_nulls_first())
            .mapInArrow(answer, f"chunk long, size long, numbers binary, docs array<struct<{kind}>>")
            .groupBy("chunk").applyInArrow(add_up, kind))


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document by a model fitted on four fifths of them, chosen by a hash of the id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = fit(docs.filter(~F.col("held_out")))
    return text_scores(docs, model).select("doc_id", "held_out", "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
