"""License mentions in texts, found through a positional index of rare license words.

Every template (a license's name or a sentence of its notice) is filed under its rarest words, judged by how
many documents of the corpus have them, and under one place more than may differ, so that no match is missed. A text's own rare license words, rarest first, name the templates
that may be there and where they would begin; only there are the other words compared by relative position.
A name must match word for word. A notice may differ in a few words if its key phrases are all there.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.llm.tables import map_batches, read_corpus_table, utf8_texts


@dataclass(frozen=True)
class Template:
    """Words that stand together in a license text; with key phrases, most of them are enough."""

    label: str
    text: str
    phrases: tuple[str, ...] = ()

    @property
    def words(self) -> list[bytes]:
        return self.text.encode().split()


#: Names of licenses, in the words that a text has them in.
NAMES = [
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
]
#: Opening sentences of common license notices and exact license versions.
NOTICES = [
    Template("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "2 0")),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", ("cc by sa",)),
    Template("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license",
             ("creative commons attribution",)),
    Template("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of "
             "the gnu general public license as published by the free software foundation",
             ("free software", "general public license")),
    Template("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this "
             "software and associated documentation files", ("permission is hereby granted", "free of charge")),
    Template("bsd-notice", "redistribution and use in source and binary forms with or without modification are "
             "permitted provided that the following conditions are met",
             ("redistribution and use", "source and binary forms")),
]
CLOSE = 0.8   # share of a notice's words that must be in place

_separators = {b for b in range(128) if not chr(b).isalnum()}
WORD_BYTES = bytes(32 if b in _separators else ord(chr(b).lower()) if b < 128 else b for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and non-ASCII bytes, with A-Z in lower case."""
    return text.translate(WORD_BYTES).split()


def document_counts(docs: DataFrame, words: list[bytes]) -> Counter:
    """In how many documents each of a few words occurs."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        wanted, found = set(words), Counter()
        for text in utf8_texts(batch["text"]):
            found.update(wanted.intersection(words_of(text)))
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                          ["word", "docs"])

    rows = map_batches(docs.select("text"), step, "word binary, docs long").groupBy("word").agg(F.sum("docs")).collect()
    return Counter({bytes(word): docs for word, docs in rows})


class LicenseIndex:
    """Templates by their rarest words, with the words' places in them."""

    def __init__(self, templates: list[Template], counts: Counter):
        self.counts = counts
        self.templates = [(t, t.words, [p.encode().split() for p in t.phrases]) for t in templates]
        self.filed: dict[bytes, list[tuple[int, int]]] = {}
        for number, (template, words, _) in enumerate(self.templates):
            spare = sum((len(words) - n) / len(words) >= CLOSE for n in range(1, len(words))) if template.phrases else 0
            for key in sorted(set(words), key=lambda word: (counts[word], word)):
                places = [(number, i) for i, word in enumerate(words) if word == key]
                self.filed.setdefault(key, []).extend(places)
                spare -= len(places)
                if spare < 0:
                    break

    def places(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """Template number, first word and share of words in place, for every place that matches."""
        filed = self.filed
        if filed.keys().isdisjoint(words):
            return []
        rare = sorted((self.counts[word], at) for at, word in enumerate(words) if word in filed)
        tried, found = set(), []
        for _, at in rare:
            for number, offset in filed[words[at]]:
                start = at - offset
                if start < 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                template, wanted, phrases = self.templates[number]
                here = words[start:start + len(wanted)]
                share = sum(a == b for a, b in zip(here, wanted)) / len(wanted)
                if share == 1 or template.phrases and share >= CLOSE and all(
                        any(here[i:i + len(p)] == p for i in range(len(here))) for p in phrases):
                    found.append((number, start, share))
        return found


PLACE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("share", pa.float64())])


def license_places(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """``doc_id, n_words, places`` for every row of ``docs`` (``doc_id``, ``text``).

    ``places`` has the label, first word (from 0) and share of matching words of every place where a template
    stands, in text order. Null and empty texts have no words and no places; repeated rows are scanned each.
    """
    counts = document_counts(docs, sorted({word for template in templates for word in template.words}))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        index, sizes, places = LicenseIndex(templates, counts), [], []
        for text in utf8_texts(batch["text"]):
            words = words_of(text)
            sizes.append(len(words))
            places.append([{"label": templates[number].label, "first_word": start, "share": share}
                           for start, number, share in sorted((s, n, x) for n, s, x in index.places(words))])
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(places, pa.list_(PLACE))],
                                          ["doc_id", "n_words", "places"])

    return map_batches(docs.select("doc_id", "text"), step, "doc_id long, n_words long, "
                       "places array<struct<label:string,first_word:bigint,share:double>>")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, where license names stand and which licenses its words point to.

    The score is the best match's share of words in place, 0 without any.
    """
    found = license_places(read_corpus_table(spark, base_dir, "documents"), NAMES + NOTICES)
    named = F.filter("places", lambda place: place["label"].isin([name.label for name in NAMES]))

    def joined(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.first_word").alias("first_word"), F.array_max("named.first_word").alias("last_word"),
        joined(F.col("named")).alias("base_labels"), joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"))
