"""Licence notices: found when altered around their key phrases, not when a phrase differs."""

from __future__ import annotations

import random
import re
import time

import pytest

from sonicat.llm.licence_notices import NAMES, NOTICES
from sonicat.llm.licences import SLACK_WORDS, NoticeIndex, find_licences

EVERY = (*NAMES, *NOTICES)
BY_LABEL = {n.label: n for n in NOTICES}


def split(text: str) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.lower())


def by_trying_all(text: str) -> dict[int, list[int]]:
    """Starts of every notice's first key phrase from which all others follow, by trying each place for each phrase."""
    words, out = split(text), {}
    for k, notice in enumerate(EVERY):
        whole, at, placed = split(notice.text), 0, []
        for phrase in map(split, notice.phrases):
            while whole[at:at + len(phrase)] != phrase:
                at += 1
            placed.append((at, phrase))

        def follows(start: int, p: int) -> bool:
            if words[start:start + len(placed[p][1])] != placed[p][1]:
                return False
            return p + 1 == len(placed) or any(
                abs(later - start - (placed[p + 1][0] - placed[p][0])) <= SLACK_WORDS and follows(later, p + 1)
                for later in range(start + 1, len(words)))

        if starts := [s for s in range(len(words)) if follows(s, 0)]:
            out[k] = starts
    return out


@pytest.mark.parametrize("seed", range(40))
def test_places_match_trying_all(seed):
    """Texts made up of whole and cut notices, key phrases and other words."""
    rng, parts = random.Random(seed), []
    for _ in range(rng.randint(1, 7)):
        notice = rng.choice(EVERY)
        words = split(notice.text)
        cut = rng.randrange(len(words))
        filler = " ".join(rng.choices(["the", "of", "license", "software", "tune", "version"], k=rng.randint(0, 14)))
        grown = [*words[:cut], "tune", *words[cut:]]
        parts += [rng.choice([notice.text, rng.choice(notice.phrases), " ".join(words[:cut]), " ".join(grown)]), filler]
    text = " ".join(parts)
    holders = {w: rng.randint(0, 50) for n in EVERY for w in split(n.text)}
    assert NoticeIndex(EVERY, holders).places([w.encode() for w in split(text)]) == by_trying_all(text)


def test_relatives_are_told_apart(spark):
    labels = ["bsd-2-clause", "bsd-3-clause", "gpl-2.0-only", "gpl-2.0-or-later", "gpl-3.0-or-later", "lgpl-2.1-or-later",
              "lgpl-3.0-or-later", "agpl-3.0-or-later"]
    rows = [(k, "# " + BY_LABEL[label].text.upper().replace(". ", ".\n# ")) for k, label in enumerate(labels)]
    got = {r.doc_id: r for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, label in enumerate(labels):
        assert [x for x in got[k].found if x in labels] == [label]
        assert got[k].score == 1.0


def test_altered_notices_and_near_misses(spark):
    bsd = BY_LABEL["bsd-3-clause"].text
    texts = {
        "renamed holder": bsd.replace("the copyright holder nor", "the Society of Made Up Tunes nor"),
        "changed phrase": bsd.replace("endorse or promote", "endorse or advertise"),
        "phrases apart": bsd.replace("3. Neither", "x " * (SLACK_WORDS + 1) + "3. Neither"),
        "phrases near": bsd.replace("3. Neither", "x " * (SLACK_WORDS - 1) + "Neither"),
    }
    documents = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    got = {r.doc_id: r for r in find_licences(documents).collect()}
    assert ["bsd-3-clause" in got[k].found for k in range(4)] == [True, False, False, True]
    assert 0.9 < got[0].score <= 1


def test_many_repeats_take_linear_time():
    words = [w.encode() for w in split(BY_LABEL["mit-full"].text)] * 5_000
    started = time.monotonic()
    index = NoticeIndex(EVERY, {})
    assert len(index.places(words)[EVERY.index(BY_LABEL["mit-full"])]) == 5_000
    assert time.monotonic() - started < 20
