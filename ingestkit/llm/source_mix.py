"""Drawing a training mix whose tokens have wanted shares per source, language and topic.

Iterative proportional fitting: the corpus is summed into cells of equal source, language and topic; the share
of each cell to keep is scaled to meet one set of targets after the other, again and again, never above all of
it. Each document is then kept with its cell's probability, decided by a hash of its id, or of its text if it
has none, so that a repeated task or run draws the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.tables import read_corpus_table
from ingestkit.session import shared_dir

MARGINS = ("source", "lang", "topic")
KEPT_SHARE = 0.7   # of all tokens
FLATTENING = 0.7   # targets are the present shares to this power, so that large groups shrink
ROUNDS = 6
SEED = 5
BYTES_PER_TOKEN = 4

#: Words that assign a topic; a text belongs to the topic most of whose words it has.
TOPICS = {
    "law": ["copyright", "court", "gesetz", "law", "legal", "ley", "license", "licensed", "loi", "vertrag"],
    "money": ["bank", "dinero", "geld", "loan", "market", "money", "price", "prix", "steuer", "tax"],
    "health": ["arzt", "doctor", "health", "hospital", "krankheit", "maladie", "medicine", "salud", "santé", "virus"],
    "technology": ["code", "computer", "data", "internet", "logiciel", "password", "server", "software", "web", "key"],
}


def topic_of(text: Column, topics: dict[str, list[str]]) -> Column:
    """The topic with most different words in the text, the first by name if several; else ``general``."""
    words = F.split(F.lower(text), r"[^\p{L}]+")
    counts = F.array(*[F.struct(F.size(F.array_intersect(words, F.array(*map(F.lit, found)))).alias("words"),
                                F.lit(-i).alias("order"), F.lit(name).alias("topic"))
                       for i, (name, found) in enumerate(sorted(topics.items()))])
    best = F.array_max(counts)
    return F.when(best["words"] > 0, best["topic"]).otherwise("general")


def flattened_targets(cells: DataFrame, margin: str) -> DataFrame:
    """Targets that pull the groups of a margin towards equal shares: ``margin, target`` summing to 1."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), FLATTENING).alias("weight"))
    total = sums.agg(F.sum("weight").alias("total")).first()["total"] or 1.0
    return sums.select(margin, (F.col("weight") / total).alias("target"))


def fit_shares(cells: DataFrame, targets: dict[str, DataFrame], wanted_tokens: float) -> DataFrame:
    """``cells`` with ``share``, the part of each to keep so that the targets are met as well as can be.

    ``cells`` has the columns that ``targets`` names and ``tokens``. A group that has no target keeps its
    tokens; one too small for its target is kept whole.
    """
    shared_dir(cells.sparkSession)
    cells = cells.withColumn("share", F.lit(1.0))
    for _ in range(ROUNDS):
        for margin, target in targets.items():
            now = cells.groupBy(margin).agg(F.sum(F.col("tokens") * F.col("share")).alias("now"))
            scale = now.join(target, margin).select(
                F.col(margin).alias("group"), (F.col("target") * wanted_tokens / F.col("now")).alias("scale"))
            cells = cells.join(scale, cells[margin] == scale["group"], "left").withColumn(
                "share", F.least(F.lit(1.0), F.col("share") * F.coalesce("scale", F.lit(1.0)))).drop("group", "scale")
        cells = cells.checkpoint()
    return cells


def mix(docs: DataFrame, kept_share: float = KEPT_SHARE, topics: dict[str, list[str]] | None = None,
        keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``doc_id, source, lang, topic, tokens, probability`` of the documents drawn for the mix.

    ``docs`` has ``doc_id, text, source, lang``; other columns are unused, but ``keys`` may name some to return
    in place of ``doc_id``. Missing sources and languages form
    groups of their own, named by an empty text. Tokens are estimated from the bytes of a text; null and empty
    texts have none and are not drawn. Repeated rows are drawn or left together.
    """
    draw = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(SEED))).otherwise(
        F.xxhash64("doc_id", F.lit(SEED)))
    weighed = docs.filter(F.length("text") > 0).select(
        *keys, (F.pmod(draw, F.lit(1 << 40)) / float(1 << 40)).alias("draw"), F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
        topic_of(F.col("text"), topics or TOPICS).alias("topic"),
        F.ceil(F.octet_length("text") / BYTES_PER_TOKEN).alias("tokens"))
    shared_dir(docs.sparkSession)
    weighed = weighed.checkpoint()
    cells = weighed.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).checkpoint()
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    fitted = fit_shares(cells, {margin: flattened_targets(cells, margin) for margin in MARGINS}, kept_share * total)
    return (weighed.join(fitted.select(*MARGINS, F.col("share").alias("probability")), list(MARGINS))
            .filter(F.col("draw") < F.col("probability"))
            .select(*keys, *MARGINS, "tokens", "probability"))


def training_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents drawn for a training mix with flattened shares of sources, languages and topics."""
    return mix(read_corpus_table(spark, base_dir, "documents"))
