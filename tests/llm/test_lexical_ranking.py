"""Ranked search against a word-by-word computation of the same scores."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from sonicat.llm import lexical_ranking
from sonicat.llm.lexical_ranking import ItemTile, merge_best, rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_ranks(documents, items, k):
    docs = [(i, Counter(terms(t))) for i, t in documents]
    docs = [d for d in docs if d[1]]
    count, total = len(docs), sum(c.total() for _, c in docs)
    held = Counter(t for _, c in docs for t in c)
    wanted = defaultdict(list)
    for item, text in sorted(set(items), key=str):
        if item is not None and text is not None:
            wanted[item] += terms(text)
    out = []
    for item, words in wanted.items():
        scored = []
        for doc_id, found in docs:
            m = 100 - 25 + 25 * found.total() * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * held[w] + 1)))
                        * (1_000_000_000 * found[w] // (1000 * found[w] + 12 * m)) for w in words if w in found)
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_ranks_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    words = ["a", "B", "b", "été", "Été", "naïve", "x1", "42", "the", "rare", "日本"] + [f"w{k}" for k in range(60)]
    documents = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 40)))) for i in range(400)]
    documents += [(900 + i, "tie tie b") for i in range(30)] + [(1, "w1 again"), (None, "w1 w2"), (950, None), (951, "...")]
    documents += [(952, "the w3 " * 50_000)]
    items = [(i, ", ".join(rng.choices(words, k=9))) for i in range(25)]
    items += [(50, "tie"), (51, None), (52, "?"), (53, "unseen"), (None, "the"), (0, "w7"), (50, "tie"), (54, "tie b tie")]
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score long").repartition(4)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, rank int")
    monkeypatch.setattr(lexical_ranking, "TILE_CELLS", 200)
    for block, k in ((1 << 20, 20), (300, 3)):
        monkeypatch.setattr(lexical_ranking, "BLOCK_BYTES", block)
        got = rank_documents(docs, asked, k)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect())) == expected_ranks(documents, items, k)


def test_sums_beyond_the_exact_range_are_split():
    weight = np.array([27_000, 3, 19_999], np.int64)
    tile = ItemTile([0, 1], [Counter({0: 1_000_001, 2: 7}), Counter({1: 1})], weight)
    assert len(tile.parts) > 1
    impacts = np.array([[999_999, 999_983, 999_979], [1, 1, 0]], np.float64)
    exact = [[27_000 * 1_000_001 * 999_999 + 7 * 19_999 * 999_979, 27_000 * 1_000_001], [3 * 999_983, 3]]
    assert tile.scores(impacts).tolist() == exact


def test_ties_at_the_last_place_go_to_the_smallest_id():
    scores, ids = merge_best(np.array([5, 7, 5, 5, 1]), np.array([9, 8, 3, 4, 1]), 3)
    assert scores.tolist() == [7, 5, 5] and ids.tolist() == [8, 3, 4]


def test_empty_tables_give_no_ranks(spark):
    docs, none = [(1, "a")], "long, text string"
    full, empty = spark.createDataFrame(docs, f"doc_id {none}"), spark.createDataFrame([], f"doc_id {none}")
    items = spark.createDataFrame(docs, f"item_id {none}")
    assert rank_documents(empty, items).count() == 0
    assert rank_documents(full, items.filter("item_id > 1")).count() == 0
