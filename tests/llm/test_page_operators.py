"""The page and vector operators, on small rows made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import random
import re
import time
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from sonicat.llm import vector_search, warc
from sonicat.llm.page_text import Shape, align, extract_text, main_text, outline, parse
from sonicat.llm.url_filter import RuleIndex, judge_urls
from sonicat.llm.vector_search import nearest_vectors
from sonicat.session import StepTables, checkpoint_dir


def test_url_verdicts(spark):
    urls = {None: ("", "", None, "allow"), "no host": ("", "", None, "allow"),
            "http://WWW.Example.com/en/x?y": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
            "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
            "http://a.example.com/EN/": ("a.example.com", "/EN/", "com/", "allow"),
            "http://badexample.com?a/en/": ("badexample.com", "", None, "allow"),
            "x://net/es/://y#z": ("net", "/es/://y", "net/es/", "block"),
            "http://é.net/fr": ("é.net", "/fr", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit(1))
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got == urls
    assert {r.verdict for r in judge_urls(pages, rules=(), otherwise="block").collect()} == {"block"}


def test_rules_with_equal_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr("xxhash.xxh3_64_intdigest", lambda key: len(key))
    RuleIndex.write([("block", "a.b/x"), ("allow", "c.d/x"), ("block", "a/")], str(tmp_path / "rules"))
    index = RuleIndex(str(tmp_path / "rules"))
    assert [k if k < 0 else index.string(k) for k in index.find([b"c.d/x", b"a.b/x", b"e.f/x", b"a/"]).tolist()] == [
        b"c.d/x", b"a.b/x", -1, b"a/"]


def test_archives_round_trip(spark):
    long = "é" * 600
    pages = [(1, "http://a/", long), (2, None, long), (3, "x\r\ny", long), (4, "u", "small"), (5, "u", "small"),
             (6, "u", None), (7, "u", ""), (None, "u", long), (8, "u", "z" * 3_000_000)]
    rows = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(rows) == len(pages)
    texts = {k: (h or "").encode() for k, _, h in pages}
    for r in rows:
        assert r.payload_bytes == len(texts[r.page_id])
        assert r.payload_digest == hashlib.sha1(texts[r.page_id]).hexdigest()
        revisit = r.page_id in (None, 1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert revisit or bytes(r.payload) == texts[r.page_id]


def test_archives_are_plain_zstandard(spark, tmp_path):
    pages = spark.createDataFrame([(k, "u", str(k) * 300_000) for k in range(9)], "page_id long, url string, html string")
    index = StepTables(spark).save(warc.write_archives(pages.coalesce(1), str(tmp_path)), "index")
    assert index.select("frame").distinct().count() > 1
    whole = b""
    for path in sorted(tmp_path.glob("*.zst")):
        whole += zstandard.ZstdDecompressor().stream_reader(path.open("rb"), read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == 9
    assert warc.read_archives(index, str(tmp_path)).count() == 9


def test_reading_back_takes_tasks_by_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 4 << 20)
    pages = spark.range(60).selectExpr("id AS page_id", "'http://h/' AS url", "repeat(concat(id, ' '), 150000) AS html")
    index = StepTables(spark).save(warc.write_archives(pages, str(tmp_path)), "index")
    size = index.agg(F.sum("bytes")).first()[0]
    tasks = warc.read_archives(index, str(tmp_path)).select(F.spark_partition_id()).distinct().count()
    assert size > 24 << 20 and 3 <= tasks <= -(-size // (4 << 20))


def test_archives_are_removed_after_use(spark):
    root = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(root.glob("steps-*"))
    pages = spark.createDataFrame([(1, "http://h/", "x")], "page_id long, url string, html string")
    assert warc.archive_pages(pages).first().payload_bytes == 1
    own = set(root.glob("steps-*")) - before
    assert [p.name for folder in own for p in folder.iterdir()] == ["records"]


PAGE = ("<!doctype html><html><head><title>t{0}</title><style>p{{}}</style></head><body><nav><a>menu {0}</a></nav>"
        "<div class='ad'>buy {0}</div><div id='{2}'><h1>Head {0}</h1><p>One &amp; <b>two</b>\n {0}<p>Three<br>four"
        "<script>var t='</p>';</script><div class='comments'>first! {0}</div>{1}</div><footer>&copy; {0}</footer>")


def texts(spark, pages):
    """The main text of pages of one host."""
    rows = spark.createDataFrame([(k, "http://h/", page) for k, page in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extract_text(rows).sort("page_id").collect()]


def test_template_shows_the_slot(spark):
    pages = [PAGE.format(k, f"<p>{'body ' * (20 + k)}{k}</p>", "main-7") for k in range(5)]
    expected = [f"Head {k}\nOne & two {k}\nThree four\n{'body ' * (20 + k)}{k}" for k in range(5)]
    assert texts(spark, pages) == expected and texts(spark, [pages[0], pages[0]]) == [expected[0]] * 2


def test_names_tell_what_stands_beside_an_article(spark):
    page = ("<html class='no-cookies'><body class='sidebar right-sidebar'><div class='with-ads no-sidebar'><main id='menu'>"
            "<article class='post comments'><p>One<div class='share-price'>Two</div><div class='wide Share'>Three</div>"
            "<div class='comment-list'>First!</div><div class='adSlot'>Buy</div><div class='upload comments-open'>Four</div>"
            "</article></main></div><div id='ad_slot'>Sell</div></body></html>")
    assert texts(spark, [page]) == ["One\nTwo\nFour"]
    assert texts(spark, ["<div class='comment-wrap'><article>An article named so</article></div>"]) == ["An article named so"]


@pytest.mark.parametrize("body", [
    "<article><h1>Head {0}</h1><div class='body'>{1}</div></article>",
    "<div class='first'>Part {0} {1}</div><div class='second'>More {0}</div>",
    "<article><p>Intro</p><ul><li>{1}</li></ul></article>"])
@pytest.mark.parametrize("count", [1, 4])
def test_slot_holds_all_parts_of_an_article(spark, body, count):
    pages = [f"<body><nav>menu</nav>{body.format(k, f'text{k} ' * 30)}</body>" for k in range(count)]
    assert texts(spark, pages)[0].split() == re.sub("<nav>.*</nav>|<[^>]*>", " ", pages[0]).split()


def made_up_tree(rng, keys="abcde", depth=3):
    """Keys and parents of a small tree whose siblings all differ."""
    found, parents, waiting = ["top"], [-1], [(0, depth)]
    for number, left in waiting:
        for key in rng.sample(keys, rng.randrange(5)) if left else ():
            waiting.append((len(found), left - 1))
            found.append(key)
            parents.append(number)
    return Shape(found, parents, [0] * len(found))


def most_pairs(a, b, x=0, y=0):
    """Size of the best alignment, trying every way to pair the children of two parts in order."""
    @functools.cache
    def best(i, j):
        if i == len(a.children[x]) or j == len(b.children[y]):
            return 0
        left, right = a.children[x][i], b.children[y][j]
        paired = most_pairs(a, b, left, right) + best(i + 1, j + 1) if a.keys[left] == b.keys[right] else 0
        return max(best(i + 1, j), best(i, j + 1), paired)
    return 1 + best(0, 0)


def test_alignment_equals_brute_force():
    rng = random.Random(4)
    for _ in range(2000):
        a, b = made_up_tree(rng), made_up_tree(rng)
        pairs = align(a, b)
        assert len(pairs) == most_pairs(a, b)
        for x, y in pairs.items():
            assert a.keys[x] == b.keys[y] and (x == 0 or pairs[a.parents[x]] == b.parents[y])
        for siblings in a.children:
            partners = [b.children[b.parents[pairs[k]]].index(pairs[k]) for k in siblings if k in pairs]
            assert partners == sorted(partners)


@pytest.mark.parametrize("broken", ["<a b ", "<a '", "<b>", "</i><b>", "<div>", "<", "<p>x<", "<!-", "<i title=\"", "<div class=a></div><div class=b>"])
def test_a_megabyte_of_broken_tags_takes_seconds(broken):
    start = time.monotonic()
    page = broken * (1_000_000 // len(broken)) + "'"
    shape, elements = outline(parse(page))
    align(shape, shape)
    main_text(elements[0])
    assert time.monotonic() - start < 20


def test_deep_menus_stay_out(spark):
    assert texts(spark, ["<nav>" + "<div>" * 2000 + "menu" + "</div>" * 2000 + "</nav><p>Text"]) == ["Text"]


def test_every_layout_of_a_host_has_its_wrapper(spark):
    # Made-up pages: many of one kind, a few with the text in a block beside the usual one, and an odd one.
    top = "<body><div class='top'>Our site</div>"
    html = [f"{top}<div class='a'><p>Text {k}</div>" for k in range(40)]
    html += [f"{top}<div class='a'>Our shop</div><div class='b'><p>Ware {k}</div>" for k in range(3)] + ["<p>Odd"]
    pages = spark.createDataFrame([(k, "http://h/", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert [got[k] for k in range(40)] == [f"Text {k}" for k in range(40)]
    assert all(f"Ware {k}" in got[40 + k].split("\n") for k in range(3)) and got[43] == "Odd"


def test_page_text_of_odd_pages(spark):
    html = [None, "", "plain  text", "<article>a<p>b", "<p", "<div>" * 3000 + "deep", "<nav>x</nav>", "<article>x &lt;p&gt;"]
    pages = spark.createDataFrame([(k, None if k % 2 else "http://h/", h, 1) for k, h in enumerate(html)],
                                  "page_id long, url string, html string, host int")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got == {0: "", 1: "", 2: "plain text", 3: "a\nb", 4: "", 5: "deep", 6: "", 7: "x <p>"}


@pytest.mark.parametrize("width", [2, 24])
def test_nearest_vectors_match_brute_force(spark, width):
    rng = np.random.default_rng(width)
    rows = rng.normal(size=(700, width)).round(1)  # rounding gives ties
    rows[100:300] = rows[100]
    rows[5] *= 1e6
    data = [(k, v.tolist()) for k, v in enumerate(rows)]
    odd = [(900, None), (901, [None] * width), (902, [float("nan")] * width), (950, [float("inf")] * width)]
    vectors = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    whole = [[int(np.floor(x * 256)) for x in v] for v in rows]
    expected = set()
    for q in range(0, 700, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in enumerate(whole) if k != q)
        expected |= {(q, rank, k, -s) for rank, (s, k) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in nearest_vectors(vectors, F.col("vec_id") % 50 == 0).collect()} == expected


def test_vectors_in_many_parts_and_no_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(vector_search, "QUERY_VECTORS", 7)
    monkeypatch.setattr(vector_search, "PART_BYTES", 8 * 1000)
    rng = np.random.default_rng(3)
    rows = [rng.integers(-9, 9, size=3 + k % 4) for k in range(600)]  # made-up vectors of several lengths
    vectors = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in enumerate(rows)], "vec_id long, embedding array<double>")
    padded = np.array([np.pad(v, (0, 6 - len(v))) for v in rows])
    expected = set()
    for q in range(0, 600, 20):
        scores = sorted((-int(padded[q] @ v), k) for k, v in enumerate(padded) if k != q)
        expected |= {(q, rank, k, -s) for rank, (s, k) in enumerate(scores[:5], 1)}
    found = nearest_vectors(vectors, F.col("vec_id") % 20 == 0, scale=1)
    assert {tuple(r) for r in found.collect()} == expected
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_few_vectors(spark):
    two = spark.createDataFrame([(0, [1.0]), (3, [2.0, 5.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_vectors(two, F.col("vec_id") == 0).collect()] == [(0, 1, 3, 131072)]
    assert nearest_vectors(two.limit(0), F.col("vec_id") == 0).collect() == []
