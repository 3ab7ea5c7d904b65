"""Names in texts, against a search for every name in every text."""

from __future__ import annotations

import unicodedata

import pytest

from sonicat.operators.mentions import find_mentions
from sonicat.plans.mention_jobs import text_artist_links
from sonicat.sources.tables import Catalogue


def mentioned(name: str, text: str) -> bool:
    at = text.find(name) if name else -1
    while at >= 0:
        around = text[max(0, at - 1):at] + text[at + len(name):at + len(name) + 1]
        if not any(unicodedata.category(c)[0] in "LN" for c in around):
            return True
        at = text.find(name, at + 1)
    return False


NAMES = ["Ann", "Ann Lee", "Lee", "ann", "P!nk", "!!!", "!", "(Band)", "Band", "Ünit 7", "7", "A  B", "A B", "-", "--", "E-",
         "-E", "x.y.", "Ann Lee Band Four Five", "東京", "", " ", "e", "Café", "½", ".", "A"]
TEXTS = ["Ann Lee Band Four Five", "song by Ann Lee", "AnnLee", "(Ann)", "ann-Lee's", "P!nk!!! ", "abc(Band)", "abc (Band)", "(Band)x",
         "(Band) x", "Ünit 7", "Ünit 77", "Ünit 7.", "A  B A", "A-B", "!!!", "x!!!!", "x!!! y", "--", "a--b", "a---b", "E-E", "-E-", "x.y.z",
         "x.y. z", "x.y..z", "東京 live", "東京都", "", "Café", "Cafe", "½ A", "2½", None, "é", "é", "A", "e\nAnn\tLee", " ", "a . b", ".a. b"]


def test_names_equal_brute_force(spark):
    texts = spark.createDataFrame(list(enumerate(TEXTS)) + [(0, TEXTS[1])], "k int, text string")
    names = spark.createDataFrame([(n,) for n in [*NAMES, "Ann", None]], "name string")
    got = sorted(map(tuple, find_mentions(texts, names).collect()))
    rows = [*enumerate(TEXTS), (0, TEXTS[1])]
    assert got == sorted({(k, n) for k, t in rows if t for n in NAMES if mentioned(n, t)})


def test_no_names_or_texts(spark):
    texts = spark.createDataFrame([(1, "a")], "k int, text string")
    names = spark.createDataFrame([("a",)], "name string")
    assert find_mentions(texts, names.filter("name = ''")).count() == 0
    assert find_mentions(texts.filter("k = 2"), names).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_links_equal_brute_force(spark, request, folder):
    cat = Catalogue(spark, request.getfixturevalue(folder))
    cells = [("work", r.work_id, (r.work_name, r.comment)) for r in cat.table("work_dump").collect()]
    cells += [("event", r.event_id, (r.event_name, r.setlist, r.comment)) for r in cat.table("event_dump").collect()]
    artists = [(r.artist_id, r.artist_name.strip(" ")) for r in cat.table("artist_dump").collect() if r.artist_name != "\\N"]
    expected = {(source, key, artist) for source, key, texts in cells for artist, name in artists
                if any(t is not None and t != "\\N" and name in t and mentioned(name, t) for t in texts)}
    rows = [tuple(r) for r in text_artist_links(cat).collect()]
    assert set(rows) == expected and len(rows) == len(expected) > 0
