"""Copies of documents: the quotient filter, and the groups against brute force."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from sonicat.llm.exact_dedup import QuotientFilter, group_copies, merge_counts


def test_filters_return_what_they_hold():
    rng = np.random.default_rng(5)
    for range_bits, size in ((0, 1), (3, 1), (3, 700), (8, 5000)):
        high = np.uint64(5 % (1 << range_bits)) << np.uint64(64 - range_bits) if range_bits else np.uint64(0)
        held = np.unique((rng.integers(0, 2**64, size, np.uint64) >> np.uint64(range_bits)) | high)
        counts = rng.integers(1, 70_000, len(held))
        packed = QuotientFilter.of(held, counts, range_bits).pack()
        back = QuotientFilter.unpack(range_bits, *packed)
        assert (back.fingerprints(5 % (1 << range_bits)) == held).all() and (back.counts == counts).all()


def test_merged_counts_equal_those_of_all_fingerprints():
    rng = np.random.default_rng(6)
    parts = [rng.integers(0, 50, 100).astype(np.uint64) for _ in range(4)]
    split = [np.unique(p, return_counts=True) for p in parts]
    found, counts = merge_counts([s[0] for s in split], [s[1] for s in split])
    expected = np.unique(np.concatenate(parts), return_counts=True)
    assert (found == expected[0]).all() and (counts == expected[1]).all()


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                                               b"abcdefghijklmnopqrstuvwxyz"))].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text).hexdigest()) for i in ids]
    return sorted(out, key=str)


def test_groups_equal_brute_force(spark):
    rng = random.Random(7)
    texts = [None, "", " ", "A b", "a B", "a b ", "É", "é", "Ä", "x" * 300_000, "X" * 300_000, "x" * 299_999 + "y"]
    rows = [(i, rng.choice(texts)) for i in range(300)]
    rows += [(i, f"text {i}") for i in range(300, 500)] + [(None, "a b"), (None, "alone"), (7, "twice"), (7, "twice")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, _digest string, marked int")
    got = group_copies(docs.repartition(5))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == expected_groups(rows)


def test_no_documents_give_no_groups(spark):
    assert group_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
