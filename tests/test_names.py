import random

from pyspark.sql import functions as F

from ingestkit.functions.text import clean_company_name, product_company_name
from ingestkit.operators import resolve as R

SEEDS = [(1, "OpenAI"), (2, "Anthropic"), (3, "Scale AI"), (4, "Cohere"), (5, "Mistral AI"), (6, "Together AI"),
         (7, "Weights & Biases"), (8, "Character.ai")]


def _seeds(spark):
    return spark.createDataFrame(SEEDS, "seed_rank int, seed_name string")


def test_clean_names(spark):
    rows = [("Public Storage", "Storage", "Storage"), ("Co-Pilot Ltd.", "-Pilot", "-Pilot"),
            ("Café.io GmbH", "Caféio", "Café.io"), ("Inc.", "", ""), ("Acme, Inc.", "Acme", "Acme,"),
            ("  Tab\tName  corp ", "Tab Name", "Tab Name")]
    df = spark.createDataFrame([(r[0],) for r in rows], "raw string")
    got = df.select(clean_company_name(F.col("raw")).alias("c"), product_company_name(F.col("raw")).alias("p")).collect()
    assert [(g.c, g.p) for g in got] == [(r[1], r[2]) for r in rows]


def test_resolution_paths(spark):
    cases = {
        "OpenAI": ("OpenAI", "exact"), "OpenAI, Inc.": ("OpenAI", "exact"), "Anthropic Corp": ("Anthropic", "exact"),
        "Open AI": ("OpenAI", "exact"), "ScaleAI": ("Scale AI", "exact"), "CircuitHub, Inc.": ("CircuitHub", "miss"),
        "Coherent": ("Cohere", "fuzzy"), "COHERENT": ("COHERENT", "miss"), "Mistral": ("Mistral AI", "fuzzy"),
        "Scale": ("Scale", "miss"), "AI Together": ("Together AI", "fuzzy"),
        "Weights and Biases": ("Weights & Biases", "fuzzy"), "character ai": ("Character.ai", "exact"),
        "Inc.": ("Inc.", "unclean"), "": ("", ""),
    }
    names = spark.createDataFrame([(k,) for k in cases] + [(None,)], "raw_name string")
    got = {r.raw_name: (r.canonical_name, r.path) for r in R.resolve_names(names, _seeds(spark)).collect()}
    assert got[None] == ("", "")
    for k, v in cases.items():
        assert got[k] == v, k


def test_scores_and_mapping_log(spark):
    names = spark.createDataFrame([("Coherent",), ("Mistral",), ("Scale",), ("Weights and Biases",)], "raw_name string")
    best = {r.raw_name: round(r.score, 2) for r in R.best_candidate(names, _seeds(spark)).collect()}
    assert best == {"Coherent": 85.71, "Mistral": 82.35, "Scale": 76.92, "Weights and Biases": 87.5}
    rows = spark.createDataFrame([("Scale",), ("Scale",), ("OpenAI, Inc.",), ("Inc.",), (None,)], "name string")
    resolved = R.attach_resolution(rows, "name", _seeds(spark), "canonical")
    log = R.log_rows(resolved, "startups", "name", "canonical").collect()
    assert sorted((r.raw_name, r.canonical_name, r.similarity_score, r.matched_seed) for r in log) == [
        ("OpenAI, Inc.", "OpenAI", 100.0, "YES"), ("Scale", "Scale", 76.92, "NO"), ("Scale", "Scale", 76.92, "NO")]


def test_earliest_seed_wins_ties(spark):
    seeds = spark.createDataFrame([(1, "Acme Labs"), (2, "Acme Labs"), (3, "ACME")], "seed_rank int, seed_name string")
    names = spark.createDataFrame([("acme labs",), ("Acme Lab",)], "raw_name string")
    exact = {r.raw_name: r.seed_rank for r in R.match_exact(names, seeds).collect()}
    assert exact == {"acme labs": 1}
    best = {r.raw_name: r.seed_rank for r in R.best_candidate(names, seeds).collect()}
    assert best == {"Acme Lab": 1}


def _lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(cur[-1], prev[j + 1]))
        prev = cur
    return prev[-1]


def _ratio(a, b):
    a2, b2 = " ".join(sorted(a.split())), " ".join(sorted(b.split()))
    total = len(a2) + len(b2)
    return 0.0 if total == 0 else 200.0 * _lcs(a2, b2) / total


def test_fuzzy_score_equals_textbook_lcs(spark):
    rng = random.Random(7)
    alphabet = "abcAB é-_1"
    seeds = [(i + 1, "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 140)))) for i in range(25)]
    names = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 80))) for _ in range(25)]
    seeds_df = spark.createDataFrame(seeds, "seed_rank int, seed_name string")
    names_df = spark.createDataFrame([(n,) for n in names], "raw_name string")
    scored = R.match_fuzzy(names_df, seeds_df).collect()
    clean = {r.raw_name: r.c for r in names_df.select("raw_name", clean_company_name(F.col("raw_name")).alias("c")).collect()}
    seed_clean = {r.seed_rank: r.c for r in seeds_df.select("seed_rank", clean_company_name(F.col("seed_name")).alias("c")).collect()}
    seed_raw = dict(seeds)
    assert scored
    for r in scored:
        want = max(_ratio(clean[r.raw_name], seed_raw[r.seed_rank]), _ratio(clean[r.raw_name], seed_clean[r.seed_rank]))
        assert abs(r.score - want) < 1e-9, (r.raw_name, r.seed_rank)


def test_best_seed_is_found_with_few_full_scores(spark):
    # Company names made up for this test.
    rng = random.Random(3)
    parts = ["dra", "vel", "bri", "nor", "dyn", "ul", "lo", "so", "mi", "thi", "zen", "ash", "kaa", "qu", "é", "ix"]
    made = sorted({"".join(rng.choices(parts, k=rng.randint(2, 5))).title() + rng.choice(["", " AI", " Labs", ".io", " & Co"])
                   for _ in range(2600)})
    rng.shuffle(made)
    names = spark.createDataFrame([(name,) for name in made[:40]], "raw_name string")
    seeds = spark.createDataFrame([(3 * i, name) for i, name in enumerate(made[40:] + made[60:90])],
                                  "seed_rank int, seed_name string")
    best = {}
    for row in R.match_fuzzy(names, seeds).collect():
        best[row.raw_name] = max(best.get(row.raw_name, (-1, 0)), (row.score, -row.seed_rank))
    found = {row.raw_name: (row.score, -row.seed_rank) for row in R.best_candidate(names, seeds).collect()}
    assert len(found) > 20 and found == best

    met = R._with_seeds(R._with_exact(R._keyed(names, "raw_name"), seeds).filter(R._needs_seed()), seeds)
    bounds = F.expr(f"transform(seed_list, s -> greatest({R._bound_sql('s.r')}, {R._bound_sql('s.c')}))")
    scored = [sum(bound >= best[name][0] for bound in bounds) for name, bounds in met.select("raw_name", bounds).collect()]
    assert sum(scored) < 0.02 * len(best) * seeds.count()


def test_names_are_dealt_over_all_shuffle_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        names = spark.createDataFrame([(f"Nameless {i}",) for i in range(2000)], "raw_name string")
        met = R._with_seeds(R._with_exact(R._keyed(names, "raw_name"), _seeds(spark)), _seeds(spark))
        assert met.select(F.spark_partition_id()).distinct().count() == 40
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
