"""The document operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import base64
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from sonicat.llm import line_dedup
from sonicat.llm.byte_pairs import (SPLIT_PATTERN, decode_ids, decoded_text, encode_texts, load_tokenizer, read_ranks,
                                    token_bytes)
from sonicat.llm.contamination import cut_contaminated_spans, drop_contaminated, find_contamination
from sonicat.llm.jaccard_join import similar_documents
from sonicat.llm.licences import find_licences
from sonicat.llm.line_dedup import drop_repeated_lines
from sonicat.llm.quality import fit_ordinal, fit_quality, grades_from_labels, score_quality

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PLAIN = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ODD_TEXTS = [None, "", " \n\t ", "one", "Two words", "É à\u00a0ñ", "x" * 50_000, "a b c d e"]


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 5))) for _ in range(n)]


def frame(spark, texts, extra: bool = True):
    """Documents with a column whose name could clash with one inside an operator."""
    rows = [(k, t, "kept") for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    return df if extra else df.drop("digest")


def shingles(text):
    found = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def components(texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                same = len(sets[a] & sets[b])
                if same and 100 * same >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {k: (len(s), root[k]) for k, s in enumerate(sets)}


def test_similar_documents_match_brute_force(spark):
    base, shared = words(1, 80), words(2, 30)
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    for seed in range(40):  # near copies with a few words changed, some of them too many
        rng, copy = random.Random(seed), list(base)
        for _ in range(seed % 7):
            copy[rng.randrange(len(copy))] = f"new{seed}"
        texts.append(" ".join(copy))
    texts += [" ".join(shared + words(100 + k, k)) for k in range(40)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame(spark, texts)).collect()}
    assert got == components(texts)


def test_no_documents(spark):
    none = frame(spark, ["a"]).limit(0)
    assert similar_documents(none).collect() == []
    assert drop_repeated_lines(none).collect() == []
    assert find_licences(none).collect() == []
    assert find_contamination(none, spark.createDataFrame([], "item_id long, text string")).collect() == []
    assert score_quality(none, None).collect() == []


def test_contamination_matches_brute_force(spark):
    items = [(k, " ".join(words(k, n))) for k, n in enumerate((30, 13, 12, 3, 0, 20))] + [(6, None), (None, "one")]
    texts = [*ODD_TEXTS, *(" ".join([*words(200 + k, 40), (items[k % 6][1] or "").upper(), *words(300 + k, 9)])
                           for k in range(12)), " ".join(words(0, 30)[:12])]
    windows = {}
    for item, text in items:
        found = PLAIN.findall((text or "").translate(LOWER))
        size = min(13, len(found))
        for k in range(len(found) - size + 1 if size and item is not None else 0):
            windows.setdefault(tuple(found[k:k + size]), set()).add(str(item))
    expected = {}
    for k, text in enumerate(texts):
        found, hit, names = PLAIN.findall((text or "").translate(LOWER)), set(), set()
        for start in range(len(found)):
            for size in {len(w) for w in windows}:
                here = windows.get(tuple(found[start:start + size]))
                if here:
                    names |= here
                    hit |= set(range(start, start + size))
        expected[k] = (len(found), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(found))
    documents, benchmark = frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated)
           for r in find_contamination(documents, benchmark).collect()}
    assert got == expected
    kept = {r.doc_id for r in drop_contaminated(documents, benchmark).collect()}
    assert kept == {k for k, v in expected.items() if not v[3]}


def test_contamination_in_blocks_gives_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(k, " ".join(words(k, 20))) for k in range(9)], "item_id long, text string")
    documents = frame(spark, [" ".join(words(k, 20)[3:] + words(k + 1, 20)) for k in range(8)])
    whole = find_contamination(documents, items).orderBy("doc_id").collect()
    monkeypatch.setattr("sonicat.llm.contamination.BLOCK_BYTES", 200)
    assert find_contamination(documents, items).orderBy("doc_id").collect() == whole


def test_cut_spans():
    assert cut_contaminated_spans("A b, c! d é".encode(), [(1, 3)]) == "A ! d é".encode()


def test_licences(spark):
    texts = [*ODD_TEXTS, "The MIT-License; and the GNU General Public License. mit license",
             "Licensed under the Apache License, Version 2.0.", "general public", "license mit"]
    got = {r.doc_id: r for r in find_licences(frame(spark, texts)).collect()}
    first = got[len(ODD_TEXTS)]
    assert (first.n_named, first.first_named, first.last_named, first.named) == (3, 1, 9, ["gpl", "mit"])
    second = got[len(ODD_TEXTS) + 1]
    assert second.found == ["apache", "apache-2.0"] and second.score == 1.0
    for k in [*range(len(ODD_TEXTS)), len(texts) - 2, len(texts) - 1]:
        assert (got[k].n_named, got[k].first_named, got[k].found, got[k].score) == (0, None, [], 0.0)


def repeated(texts, least_words=1):
    """Places of lines that repeat an earlier one, by comparing every pair."""
    lines = [(k, n, x.encode().split()) for k, t in enumerate(texts) if t is not None for n, x in enumerate(t.split("\n"))]
    out = set()
    for at, (doc, number, line) in enumerate(lines):
        for _, _, other in lines[:at]:
            near = min(len(line), len(other)) >= line_dedup.WORDS_PER_EDIT and line_dedup.near_copy(line, other)
            if line and (line == other or near):
                out.add((doc, number))
    for doc in range(len(texts)):  # short lines go only with the rest of their document
        here = {(n, len(x) >= least_words) for k, n, x in lines if k == doc and x}
        long = {(doc, n) for n, is_long in here if is_long}
        if not (long or {(doc, n) for n, _ in here}) <= out:
            out -= {(doc, n) for n, is_long in here if not is_long}
    return out


@pytest.mark.parametrize("least_words", [1, 4])
def test_line_dedup_matches_all_pairs(spark, least_words):
    base, lines = words(7, 14), []
    for k in range(40):  # one word replaced, inserted or left out, at every place
        copy = list(base) if k % 3 else words(k, 12)
        copy[k % 14:k % 14 + k % 2] = [f"w{k % 5}"] * (k % 4 > 1)
        lines.append(" ".join(copy))
    texts = [*ODD_TEXTS, *("\n".join(lines[k:k + 3] + ["short line", "a  b c  d e"]) for k in range(0, 40, 2))]
    texts += ["one\nTwo words", "one\n\nnew", "short line\n" * 3]
    got = repeated(texts, least_words)
    documents = frame(spark, texts).selectExpr("*", "1 AS n_lines", "2 AS found", "3 AS _id", "digest AS short")
    for row in drop_repeated_lines(documents.repartition(3), least_words).collect():
        text = texts[row.doc_id]
        kept = text and "\n".join(x for n, x in enumerate(text.split("\n")) if (row.doc_id, n) not in got)
        assert row.text == kept and (row.digest, row.n_lines, row.found, row["_id"], row.short) == ("kept", 1, 2, 3, "kept")
        assert (row.n_lines_, row.n_dropped) == (0 if text is None else text.count("\n") + 1, sum(d == row.doc_id for d, _ in got))


def test_repeated_ids_with_other_texts(spark):
    rows = [(1, "a b\nc d\ne f"), (1, "a b"), (1, None), (1, "g h\nc d"), (2, "g h\nnew"), (2, "g h\nnew"), (None, "a b"), (3, "A B")]
    got = [tuple(r)[:2] for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert got.count((2, "new")) == 2 and (None, "a b") in got and (1, None) in got and (3, "A B") in got
    kept = [line for doc, text in got if doc == 1 and text for line in text.split("\n")]
    assert sorted(kept) == ["a b", "c d", "e f", "g h"]


def test_many_repeats_in_one_document_take_seconds(spark):
    text = "\n".join(f"the line {k % 50_000} of a long list" for k in range(150_000))
    start = time.monotonic()
    row = drop_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.n_dropped == 100_000 and row.text == "\n".join(text.split("\n")[:50_000])
    assert time.monotonic() - start < 60


def test_nothing_is_left_of_copies_with_short_lines(spark):
    first = "A title\n\nthis line has five words\n\nThe end"
    texts = [first, first, "A title\nthis one is a new line\nThe end", "A title\nNew words\nthis line has five words",
             "The end\nA title", "The end\nOther"]
    docs = frame(spark, texts).withColumn("n_chars", F.char_length("text"))
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.keep_new_lines(spark, docs, "").collect()}
    assert got == {k: (t, len(t)) for k, t in ((0, first), (2, texts[2]), (3, "New words"), (5, texts[5]))}
    assert corpus_pipeline.keep_new_lines(spark, docs.drop("n_chars"), "").columns == ["doc_id", "text", "digest"]


def test_near_copy():
    assert line_dedup.near_copy([1, 2, 3], [1, 9, 3]) and line_dedup.near_copy([1, 2, 3], [1, 3])
    assert line_dedup.near_copy([1], [1]) and line_dedup.near_copy([2, 3], [1, 2, 3])
    assert not line_dedup.near_copy([1, 2, 3], [3, 2, 1]) and not line_dedup.near_copy([1, 2, 3], [2])


def test_quality_on_held_out_documents(spark):
    # Made-up texts: grade 0 shouts, grade 1 insults, grade 2 is plain.
    def text(k):
        found = words(k, 60)
        return " ".join([w.upper() + "!!" for w in found] if k % 3 == 0 else found + ["stupid"] if k % 3 == 1 else found)

    documents = frame(spark, [text(k) for k in range(900)] + ODD_TEXTS)
    labels = spark.createDataFrame([(k, int(k % 3 > 0), int(k % 3 == 1)) for k in range(600)] + [(601, None, 0)],
                                   "doc_id long, quality int, toxic int")
    model = fit_quality(documents, grades_from_labels(labels))
    assert model.thresholds[0] < model.thresholds[1]
    got = {r.doc_id: r for r in score_quality(documents, model).collect()}
    assert len(got) == 900 + len(ODD_TEXTS)
    right = [got[k].selected == (k % 3 == 2) for k in range(600, 900)]
    assert np.mean(right) > 0.97
    assert np.mean([got[k].expected_grade for k in range(600, 900, 3)]) < 0.5
    assert fit_quality(documents, grades_from_labels(labels.limit(0))) is None
    assert all(r.selected for r in score_quality(documents, None).collect())


def test_fitting_quality_needs_little_memory_beside_its_input():
    rng, n, length = np.random.default_rng(1), 4000, 450
    grades = rng.integers(0, 3, n)
    slots = (rng.integers(0, 2000, n * length) + grades.repeat(length) * 2000).astype(np.int32)
    values = np.ones(n * length, np.float32)
    tracemalloc.start()
    fit_ordinal(slots, values, np.arange(n) * length, grades, 3, steps=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3.5 * (slots.nbytes + values.nbytes)


def _own_megabytes():
    with open("/proc/self/smaps_rollup") as sizes:
        return sum(int(line.split()[1]) for line in sizes if line.startswith("Pss_Anon:")) / 1024


def test_fitting_quality_leaves_little_memory_behind(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(400)), lambda k: F.concat(F.pmod(F.xxhash64("id", k), F.lit(20000)), F.lit("w")))
    documents = spark.range(6000).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))
    ratings = documents.select("doc_id", (F.col("doc_id") % 3).alias("grade"))
    fit_quality(documents.limit(10), ratings)
    before = _own_megabytes()
    assert fit_quality(documents, ratings) is not None
    assert _own_megabytes() - before < 40


@pytest.fixture(scope="module")
def reference():
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_match_and_round_trip(spark, reference):
    rng = random.Random(3)
    signs = "aeinst  \n\t'sABC012.,!éñßçêжд漢字ひ한글\u0301\u200b😀👍🏽\u00a0"
    texts = [*ODD_TEXTS, "<|endoftext|> it's WE'LL", *("".join(rng.choices(signs, k=rng.randint(1, 200))) for _ in range(300))]
    tokenizer = load_tokenizer()
    rows = decode_ids(encode_texts(frame(spark, texts), tokenizer), tokenizer).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(bytes(row["ids"]), "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text and row.n_tokens * 4 == len(row["ids"])


def test_offsets_and_split_characters(spark):
    tokenizer = load_tokenizer()
    row = encode_texts(frame(spark, ["ab 漢 😀"]), tokenizer, offsets=True).first()
    ids = np.frombuffer(bytes(row["ids"]), "<u4").tolist()
    assert row.starts[0] == 0 and row.starts == sorted(row.starts) and len(row.starts) == len(ids)
    table = token_bytes(tokenizer)
    assert decoded_text(ids, table) == "ab 漢 😀"
    cut = next(k for k in range(1, len(ids) + 1) if "\ufffd" in decoded_text(ids[:k], table))
    assert cut < len(ids)
