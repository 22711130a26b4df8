"""Operators on whole texts against plain-Python readings of the same rows, odd ones included."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from ingestkit.llm import byte_bpe, licenses, repeated_text, simhash, source_mix, term_fingerprints
from ingestkit.llm.suffix_array import common_prefixes, suffix_array


def rows_of(docs):
    return [(row.doc_id, row.text or "") for row in docs.collect()]


def test_suffix_array_matches_plain_sorting():
    choose = random.Random(3)
    for _ in range(300):
        text = bytes(choose.randrange(choose.choice([1, 2, 4, 200])) for _ in range(choose.randint(1, 50))) * 3
        order = suffix_array(np.frombuffer(text, np.uint8)).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        previous, common = common_prefixes(np.frombuffer(text, np.uint8), np.array(order))
        for before, at in zip(order, order[1:]):
            same = next((k for k in range(len(text)) if text[before + k:before + k + 1] != text[at + k:at + k + 1]
                         or max(before, at) + k >= len(text)), 0)
            assert (previous[at], common[at]) == (before, same)


def removed_by_hand(texts, length):
    windows = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    left = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if windows[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        left.append(bytes(b for b, out in zip(text, gone) if not out))
    return left


@pytest.mark.parametrize("crowd", [1, 10_000])
def test_repeats_are_removed_byte_for_byte(spark, odd_documents, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    rows = rows_of(odd_documents)
    want = Counter(zip([doc_id for doc_id, _ in rows], removed_by_hand([text.encode() for _, text in rows], 60)))
    got = Counter((row.doc_id, bytes(row.kept)) for row in repeated_text.remove_repeats(odd_documents, 60).collect())
    assert got == want


def test_long_runs_do_not_meet_in_one_suffix_array(spark, monkeypatch):
    compared = []
    compare = repeated_text.compare_pieces
    monkeypatch.setattr(repeated_text, "CROWD_BYTES", 20_000)
    monkeypatch.setattr(repeated_text, "compare_pieces",
                        lambda pieces, length: compared.append(pieces) or compare(pieces, length))
    texts = [f"{i} begins " + "-" * (900 + 7 * i) + f" {i} ends" for i in range(40)]  # made up for this test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row.doc_id: bytes(row.kept) for row in repeated_text.remove_repeats(docs, 60).collect()}
    assert got == dict(enumerate(removed_by_hand([text.encode() for text in texts], 60)))
    largest = compared[0].groupBy("anchor").agg({"size": "sum"}).agg({"sum(size)": "max"}).first()[0]
    assert (largest or 0) <= 20_000


def test_neighbouring_windows_come_back_as_one_run(spark):
    pieces = spark.createDataFrame([(1, 10, 400, [*range(101), *range(900, 1141)]), (1, 11, 140, list(range(20, 101)))],
                                   "anchor long, content long, size int, windows array<long>")
    found = {row.content: list(map(tuple, row.spans)) for row in repeated_text.count_windows(pieces, 60).collect()}
    assert found == {10: [(20, 160)], 11: [(0, 140)]}


def test_removing_repeats_keeps_rows_and_columns(odd_documents):
    left = repeated_text.without_repeats(odd_documents, 60)
    assert left.columns == odd_documents.columns
    assert left.count() == odd_documents.count()


def test_token_ids_match_tiktoken_and_decode_exactly(odd_documents):
    ranks = byte_bpe.read_ranks()
    bpe = byte_bpe.ByteBpe(ranks)
    reference = tiktoken.Encoding("reference", pat_str=byte_bpe.SPLIT_PATTERN.replace(
        r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"),
        mergeable_ranks=bpe.ranks, special_tokens={})
    texts = Counter(rows_of(odd_documents))
    encoded = byte_bpe.decode(byte_bpe.encode(odd_documents, ranks), ranks).collect()
    assert Counter((row.doc_id, bytes(row.decoded).decode()) for row in encoded) == texts
    for row in encoded:
        assert list(row.token_ids) == reference.encode_ordinary(bytes(row.decoded).decode())


def test_near_duplicates_match_all_pairs(odd_documents):
    found = simhash.near_duplicates(odd_documents, shingle_words=3, max_bits=3).collect()
    assert len(found) == odd_documents.count()
    prints = {row.print % (1 << 64): None for row in found}
    for start in prints:
        reached, open_ = {start}, [start]
        while open_:
            one = open_.pop()
            close = {p for p in prints if (p ^ one).bit_count() <= 3} - reached
            reached |= close
            open_ += close
        ids = [row.doc_id for row in found if row.print % (1 << 64) in reached and row.doc_id is not None]
        assert {row.component_id for row in found if row.print % (1 << 64) == start} == {min(ids, default=None)}


def test_crowded_bands_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 4)
    prints = spark.createDataFrame([(1 << i,) for i in range(40)] + [((1 << 60) - 1,)], "print long")
    from ingestkit.llm.components import connected_components
    tied = connected_components(simhash.near_links(prints, 3)).collect()
    assert len(tied) == 39 and {row.root for row in tied} == {1}


def test_license_names_are_counted_where_they_stand(odd_documents):
    found = {row.doc_id: row for row in licenses.license_places(odd_documents, licenses.NAMES).collect()}
    assert [(place.label, place.first_word) for place in found[8].places] == [("mit", 3)]
    assert found[0].n_words == 0 and found[0].places == []


def test_notices_are_found_whichever_words_differ():
    choose = random.Random(5)
    for notice in licenses.NOTICES:
        fixed = {word for phrase in notice.phrases for word in phrase.encode().split()}
        free = [i for i, word in enumerate(notice.words) if word not in fixed]
        for _ in range(50):
            words = notice.words
            for i in choose.sample(free, min(len(free), len(words) // 5)):
                words[i] = b"other"  # altered notices, made up for this test
            changed = {old for old, new in zip(notice.words, words) if old != new}
            counts = Counter({word: 1 if word in changed else 9 for word in notice.words})
            assert [place[:2] for place in licenses.LicenseIndex([notice], counts).places(words)] == [(0, 0)]


def test_fingerprints_follow_edits(odd_documents):
    rows = sorted(((doc_id if doc_id is not None else -1, text) for doc_id, text in rows_of(odd_documents)))
    found = term_fingerprints.fingerprints_and_edits(odd_documents).collect()
    want = Counter()
    for (doc_id, text), (_, other) in zip(rows, rows[-1:] + rows[:-1]):
        half = len(text) // 2
        want[doc_id, text[:len(text) - half] + other[:half]] += 1
    assert Counter((row.doc_id if row.doc_id is not None else -1, row.edited) for row in found) == want
    assert len({row.fingerprint for row in found if row.doc_id in (4, 5)}) == 1


def test_mix_meets_targets_that_can_be_met(spark):
    docs = spark.range(20_000).selectExpr(
        "id as doc_id", "repeat('stone ', 20) as text", "if(id % 3 = 0, 'big', concat('s', id % 7)) as source",
        "if(id % 2 = 0, 'en', 'de') as lang")
    drawn = source_mix.mix(docs).groupBy("lang").sum("tokens").collect()
    shares = [row[1] for row in drawn]
    assert abs(shares[0] / sum(shares) - 0.5) < 0.02
    assert abs(sum(shares) / (20_000 * 30) - source_mix.KEPT_SHARE) < 0.03


def test_empty_tables_give_empty_results(odd_documents):
    none = odd_documents.limit(0)
    assert source_mix.mix(none).count() == 0
    assert simhash.near_duplicates(none, 3, 3).count() == 0
    assert repeated_text.remove_repeats(none, 60).count() == 0
    assert term_fingerprints.fingerprints_and_edits(none).count() == 0
    assert licenses.license_places(none, licenses.NAMES).count() == 0
    assert byte_bpe.encode(none, byte_bpe.read_ranks()).count() == 0
