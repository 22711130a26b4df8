"""Entity resolution of raw company names against a canonical seed list.

Plan shape:

* names are made distinct first, so a hot employer is scored once, not once per posting;
* exact matches are an equi-join on a case- and space-free key;
* the remaining names are compared with every seed by token-sort similarity. The seeds travel in
  blocks; each name meets every block once and goes through its whole array inside one higher-order
  expression, so no pair table is built or shuffled and any number of seeds will do;
* where only the best seed is wanted, the letters two texts have in common bound their similarity from above.
  Letters are kept as 128 bits a text, so the bound costs two bit counts; the seed with the highest bound is
  scored first, and after it only those whose bound reaches the best score so far;
* the similarity is ``200 * LCS / (len(a) + len(b))`` with LCS computed by the bit-parallel algorithm
  of Crochemore et al. (2001): one 64-bit word for seeds up to 62 characters, an array of words with
  carry propagation beyond that, both as native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestkit.functions.text import WS_CLASS, clean_company_name, match_key
from ingestkit.session import stored

DEFAULT_THRESHOLD = 82.0
# A name meets a block of seeds at a time. One block's worth of seeds is broadcast; more are joined, with salts
# that spread the names of a block over tasks.
SEEDS_PER_BLOCK = 1000
WORD_BITS = 62

PATH_EMPTY = ""
PATH_UNCLEAN = "unclean"
PATH_EXACT = "exact"
PATH_FUZZY = "fuzzy"
PATH_MISS = "miss"


def token_sort(text: Column) -> Column:
    """Split on white space, sort tokens by code point and join them with one space."""
    tokens = F.filter(F.split(text, f"{WS_CLASS}+"), lambda t: t != "")
    return F.array_join(F.array_sort(tokens), " ")


def _chars(text: str) -> str:
    return f"regexp_extract_all({text}, '(?s).', 0)"


def _letter_bits(text: str, half: int) -> str:
    """Half of the 128 bits of a text's letters: each letter sets one, and its second, third... copy another."""
    return (f"aggregate(transform(array_sort({_chars(text)}), (c, i) -> cast(pmod(xxhash64(c, i - "
            f"array_position(array_sort({_chars(text)}), c)), 128) as int)), 0L, "
            f"(bits, at) -> IF(at div 64 = {half}, bits | shiftleft(1L, at % 64), bits))")


def _bound_sql(p: str) -> str:
    """The most that the ratio of a name and seed form ``p`` can be: a bit that only one text has is a letter
    which the other lacks."""
    lacks = "bit_count({0}_b0 & ~{1}_b0) + bit_count({0}_b1 & ~{1}_b1)"
    common = f"least(name_n - ({lacks.format('name', p)}), {p}_n - ({lacks.format(p, 'name')}))"
    return f"IF(name_n + {p}_n = 0, 0D, 200D * {common} / (name_n + {p}_n))"


def _pattern_fields(prefix: str, sorted_col: str) -> list[Column]:
    """Letter bits of one seed form and its bit masks: per character, the positions where it occurs."""
    chars = _chars(sorted_col)
    n = f"size({chars})"
    single = (
        f"IF({n} BETWEEN 1 AND {WORD_BITS}, map_from_arrays(array_distinct({chars}), "
        f"transform(array_distinct({chars}), c -> aggregate(sequence(0, {n} - 1), 0L, "
        f"(acc, i) -> IF({chars}[i] = c, acc | shiftleft(1L, i), acc)))), NULL)"
    )
    words = f"CAST(ceil({n} / {WORD_BITS}.0) AS INT)"
    multi = (
        f"IF({n} > {WORD_BITS}, map_from_arrays(array_distinct({chars}), "
        f"transform(array_distinct({chars}), c -> transform(sequence(0, {words} - 1), k -> "
        f"aggregate(sequence(0, {n} - 1), 0L, (acc, i) -> "
        f"IF({chars}[i] = c AND CAST(floor(i / {WORD_BITS}) AS INT) = k, acc | shiftleft(1L, i % {WORD_BITS}), acc))))), NULL)"
    )
    ones = (
        f"IF({n} > {WORD_BITS}, transform(sequence(0, {words} - 1), k -> "
        f"shiftleft(1L, least({WORD_BITS}, {n} - k * {WORD_BITS})) - 1L), NULL)"
    )
    return [
        F.expr(sorted_col).alias(f"{prefix}_text"),
        F.expr(n).alias(f"{prefix}_n"),
        F.expr(single).alias(f"{prefix}_m1"),
        F.expr(multi).alias(f"{prefix}_mw"),
        F.expr(ones).alias(f"{prefix}_ones"),
        *[F.expr(_letter_bits(sorted_col, half)).alias(f"{prefix}_b{half}") for half in (0, 1)],
    ]


def _lcs_sql(text_chars: str, p: str) -> str:
    """LCS length of a name (its character array) and one prepared seed form ``p``."""
    m = f"coalesce(try_element_at({p}_m1, c), 0L)"
    ones1 = f"(shiftleft(1L, {p}_n) - 1L)"
    single = (
        f"{p}_n - bit_count(aggregate({text_chars}, {ones1}, "
        f"(v, c) -> ((v + (v & {m})) | (v & ~{m})) & {ones1}))"
    )
    mk = f"coalesce(try_element_at({p}_mw, c), transform({p}_ones, x -> 0L))"
    full = f"(shiftleft(1L, {WORD_BITS}) - 1L)"
    step = (
        f"aggregate(sequence(0, size({p}_ones) - 1), named_struct('carry', 0L, 'out', CAST(array() AS ARRAY<BIGINT>)), "
        f"(st, k) -> named_struct("
        f"'carry', shiftright(v[k] + (v[k] & {mk}[k]) + st.carry, {WORD_BITS}), "
        f"'out', concat(st.out, array((((v[k] + (v[k] & {mk}[k]) + st.carry) & {full}) | (v[k] & ~{mk}[k])) & {p}_ones[k]))), "
        f"st -> st.out)"
    )
    multi = (
        f"{p}_n - aggregate(aggregate({text_chars}, {p}_ones, (v, c) -> {step}), 0, (acc, w) -> acc + bit_count(w))"
    )
    return f"CASE WHEN {p}_n = 0 THEN 0 WHEN {p}_n <= {WORD_BITS} THEN {single} ELSE {multi} END"


def _ratio_sql(name_text: str, name_chars: str, p: str) -> str:
    total = f"(length({name_text}) + {p}_n)"
    return f"IF({total} = 0, 0D, 200D * ({_lcs_sql(name_chars, p)}) / {total})"


def seed_forms(seeds: DataFrame) -> DataFrame:
    """Seeds with their cleaned form, match keys and bit masks of both token-sorted forms."""
    base = seeds.select(
        F.col("seed_rank").cast("int").alias("seed_rank"), "seed_name",
        clean_company_name(F.col("seed_name")).alias("seed_clean"),
    ).select("*", token_sort(F.col("seed_name")).alias("raw_sorted"), token_sort(F.col("seed_clean")).alias("clean_sorted"))
    return base.select(
        "seed_rank", "seed_name", "seed_clean",
        *_pattern_fields("r", "raw_sorted"), *_pattern_fields("c", "clean_sorted"),
    )


def seed_keys(seeds: DataFrame) -> DataFrame:
    """One row per exact-match key: the earliest seed whose raw or cleaned name has that key."""
    forms = seeds.select(F.col("seed_rank").cast("int").alias("seed_rank"), "seed_name",
                         clean_company_name(F.col("seed_name")).alias("seed_clean"))
    keys = forms.select(F.explode(F.array_distinct(F.array(match_key(F.col("seed_name")),
                                                           match_key(F.col("seed_clean"))))).alias("key"),
                        "seed_rank", "seed_name")
    best = keys.groupBy("key").agg(F.min(F.struct("seed_rank", "seed_name")).alias("s"))
    return best.select("key", F.col("s.seed_rank").alias("exact_rank"), F.col("s.seed_name").alias("exact_seed"))


def _seed_blocks(seeds: DataFrame) -> DataFrame:
    """``block, seed_list``: seeds in blocks of neighbouring ranks, each an array by rank."""
    forms = seed_forms(seeds)
    by_rank = F.array_sort(
        F.collect_list(F.struct(*forms.columns)),
        lambda a, b: F.when(a["seed_rank"] < b["seed_rank"], -1).when(a["seed_rank"] > b["seed_rank"], 1)
        .otherwise(0),
    )
    return forms.groupBy(_block_of(F.col("seed_rank")).alias("block")).agg(by_rank.alias("seed_list"))


def _block_of(seed_rank: Column) -> Column:
    return F.floor(seed_rank / SEEDS_PER_BLOCK).cast("int")


def _with_exact(keyed: DataFrame, seeds: DataFrame) -> DataFrame:
    return keyed.join(seed_keys(seeds), "key", "left").drop("key")


def _score_sql(s: str) -> str:
    """A seed's rank, name and similarity to the name."""
    ratios = ", ".join(_ratio_sql("name_text", "name_chars", f"{s}.{form}") for form in "rc")
    return f"named_struct('score', greatest({ratios}), 'seed_rank', {s}.seed_rank, 'seed_name', {s}.seed_name)"


def _best_of_block() -> Column:
    """Highest score among ``seed_list``; of equal scores the lowest seed_rank. ``bounds`` are its seeds' bounds."""
    better = "x.score > b.score OR (x.score = b.score AND x.seed_rank < b.seed_rank)"
    top_first = "concat(array(cast(array_position(bounds, array_max(bounds)) as int) - 1), sequence(0, size(bounds) - 1))"
    return F.expr(
        f"aggregate({top_first}, named_struct('score', -1D, 'seed_rank', cast(null as int), 'seed_name', "
        f"cast(null as string)), (best, i) -> IF(bounds[i] < best.score, best, aggregate(transform("
        f"array(seed_list[i]), s -> {_score_sql('s')}), best, (b, x) -> IF({better}, x, b))))")


def _with_seeds(resolved: DataFrame, seeds: DataFrame) -> DataFrame:
    """Names that have a cleaned form but no exact seed get one row per block of seeds, with its ``seed_list``.

    Other names keep one row without seeds. Names are dealt over as many tasks as a shuffle has partitions.
    """
    spark = resolved.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prepared = resolved.withColumn("name_text", token_sort(F.col("clean_name"))).select(
        "*", F.expr(_chars("name_text")).alias("name_chars"), F.length("name_text").alias("name_n"),
        *[F.expr(_letter_bits("name_text", half)).alias(f"name_b{half}") for half in (0, 1)])
    numbers = [row[0] for row in seeds.select(_block_of(F.col("seed_rank"))).distinct().collect()]
    spread = prepared.withColumn("block", F.explode_outer(F.when(_needs_seed(), F.lit(numbers).cast("array<int>"))))
    blocks = _seed_blocks(seeds)
    if seeds.limit(SEEDS_PER_BLOCK + 1).count() <= SEEDS_PER_BLOCK:
        # Dealt by a hash, as a shuffle by the name itself would be merged with the one before it and made smaller.
        return (spread.repartition(tasks, F.xxhash64("raw_name")).join(F.broadcast(blocks), "block", "left")
                .drop("block"))
    salts = -(-tasks // len(numbers))
    spread = spread.withColumn("salt", F.pmod(F.xxhash64("raw_name"), F.lit(salts)).cast("int"))
    blocks = blocks.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return (spread.repartition(tasks, "block", "salt")
            .join(blocks.repartition(tasks, "block", "salt").hint("merge"), ["block", "salt"], "left")
            .drop("block", "salt"))


def _needs_seed() -> Column:
    return F.col("exact_seed").isNull() & F.col("clean_name").isNotNull() & (F.col("clean_name") != "")


def _with_best(resolved: DataFrame, seeds: DataFrame) -> DataFrame:
    """One row per name with ``b``, the best seed of all blocks; null for names that need none."""
    met = _with_seeds(resolved, seeds)
    bounds = F.expr(f"transform(seed_list, s -> greatest({_bound_sql('s.r')}, {_bound_sql('s.c')}))")
    best = met.withColumn("bounds", bounds).withColumn("b", F.when(F.size("bounds") > 0, _best_of_block()))
    order = F.struct((-F.col("b.score")).alias("below"), F.col("b.seed_rank").alias("rank"))
    first = F.min_by("b", F.when(F.col("b").isNotNull(), order))
    return best.groupBy("raw_name", "clean_name", "exact_rank", "exact_seed").agg(first.alias("b"))


def clean_names(names: DataFrame, name_col: str = "raw_name") -> DataFrame:
    """Distinct non-null raw names with their cleaned form."""
    return (
        names.select(F.col(name_col).alias("raw_name")).filter(F.col("raw_name").isNotNull()).distinct()
        .select("raw_name", clean_company_name(F.col("raw_name")).alias("clean_name"))
    )


def _keyed(names: DataFrame, name_col: str) -> DataFrame:
    distinct = names.select(F.col(name_col).alias("raw_name")).distinct()
    raw = F.col("raw_name")
    cleaned = distinct.select(
        "raw_name", F.when(raw.isNotNull() & (raw != ""), clean_company_name(raw)).alias("clean_name"))
    return cleaned.withColumn("key", F.when(F.col("clean_name") != "", match_key(F.col("clean_name"))))


def match_exact(names: DataFrame, seeds: DataFrame, name_col: str = "raw_name") -> DataFrame:
    """Names whose cleaned key equals a seed key; the earliest seed wins; score 100."""
    return _with_exact(_keyed(names, name_col), seeds).filter(F.col("exact_seed").isNotNull()).select(
        "raw_name", F.col("exact_seed").alias("seed_name"), F.col("exact_rank").alias("seed_rank"),
        F.lit(100.0).alias("score"))


def match_fuzzy(names: DataFrame, seeds: DataFrame, name_col: str = "raw_name") -> DataFrame:
    """Every name with a cleaned form and no exact match, scored against every seed."""
    met = _with_seeds(_with_exact(_keyed(names, name_col), seeds).filter(_needs_seed()), seeds)
    scored = met.select("raw_name", F.expr(f"transform(seed_list, s -> {_score_sql('s')})").alias("scores"))
    # explode_outer: a plain explode lets the optimizer infer a size filter on the scores and push it,
    # with the whole scoring, below the projection, which would score every name twice.
    pairs = scored.select("raw_name", F.explode_outer("scores").alias("s")).filter(F.col("s").isNotNull())
    return pairs.select(
        "raw_name", F.col("s.seed_rank").alias("seed_rank"), F.col("s.seed_name").alias("seed_name"),
        F.col("s.score").alias("score"))


def best_candidate(names: DataFrame, seeds: DataFrame, name_col: str = "raw_name") -> DataFrame:
    best = _with_best(_with_exact(_keyed(names, name_col), seeds).filter(_needs_seed()), seeds)
    return best.filter(F.col("b").isNotNull()).select(
        "raw_name", F.col("b.seed_rank").alias("seed_rank"), F.col("b.seed_name").alias("seed_name"),
        F.col("b.score").alias("score"))


def resolve_names(names: DataFrame, seeds: DataFrame, name_col: str = "raw_name",
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Distinct raw names (null and '' included) to canonical_name, path and score, in one pass."""
    best = _with_best(_with_exact(_keyed(names, name_col), seeds), seeds)
    raw, clean = F.col("raw_name"), F.col("clean_name")
    empty = raw.isNull() | (raw == "")
    exact = F.col("exact_seed").isNotNull()
    fuzzy = F.col("b.score") >= threshold
    path = (F.when(empty, PATH_EMPTY).when(clean == "", PATH_UNCLEAN).when(exact, PATH_EXACT)
            .when(fuzzy, PATH_FUZZY).otherwise(PATH_MISS))
    canonical = (F.when(empty, "").when(clean == "", raw).when(exact, F.col("exact_seed"))
                 .when(fuzzy, F.col("b.seed_name")).otherwise(clean))
    score = F.when(exact, F.lit(100.0)).otherwise(F.col("b.score"))
    return best.select("raw_name", "clean_name", canonical.alias("canonical_name"), path.alias("path"),
                       score.alias("score"))


def attach_resolution(rows: DataFrame, name_col: str, seeds: DataFrame, out_col: str,
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add the canonical name of ``name_col`` to every row; rows are never merged.

    Adds ``<out_col>`` plus ``_path`` and ``_score`` for the mapping log. The rows are stored first, as
    both their distinct names and the join back read them. The mapping holds one row per distinct name,
    so the join back is the only shuffle of the rows; AQE splits a hot name's partition when one employer
    dominates.
    """
    rows = stored(rows, "to-resolve")
    mapping = resolve_names(rows.select(name_col), seeds, name_col, threshold).select(
        F.col("raw_name").alias("_raw"), F.col("canonical_name").alias(out_col),
        F.col("path").alias("_path"), F.col("score").alias("_score"))
    return rows.join(mapping, rows[name_col].eqNullSafe(mapping["_raw"]), "left").drop("_raw")


def log_rows(resolved: DataFrame, table_name: str, name_col: str, out_col: str) -> DataFrame:
    """Mapping-log rows of resolved records: one per exact, fuzzy or miss resolution."""
    logged = resolved.filter(F.col("_path").isin(PATH_EXACT, PATH_FUZZY, PATH_MISS))
    return logged.select(
        F.lit(table_name).alias("table_name"), F.col(name_col).alias("raw_name"),
        F.col(out_col).alias("canonical_name"),
        F.when(F.col("_path") == PATH_EXACT, F.lit(100.0)).otherwise(F.bround(F.col("_score"), 2))
        .alias("similarity_score"),
        F.when(F.col("_path") == PATH_MISS, "NO").otherwise("YES").alias("matched_seed"),
    )
