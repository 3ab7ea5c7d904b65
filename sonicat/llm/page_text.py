"""Main text of web pages, by wrappers induced from the pages of each host.

Pages of a host share a template. The host's most common page shape stands for
it, and every page is aligned with that shape by simple tree matching: equal
elements are paired from the top down, in order, so that as many as possible
find a partner, whatever else a page adds or lacks. An element whose text is the
same on all pages that have it belongs to the template; one whose text varies
is a slot. The main text of a page is what stands in the deepest element that
holds all its slots and articles, except elements that never belong to an
article, such as menus, forms and comments.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonicat.llm.words import text_slices
from sonicat.session import StepTables, ship_package

#: Elements that can be the slot. What is in an article isn't divided further.
HOLDERS = frozenset("html body main article section div center".split())

#: Elements whose content isn't markup or isn't shown.
RAW = frozenset("script style noscript template iframe textarea title svg".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that aren't part of an article's text.
ASIDE = frozenset("nav header footer aside form button select dialog head menu".split()) | RAW
#: Class names, ids and roles of such elements.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header menu modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar "
    "social sponsor sponsored subscribe widget".split())
#: Names that say the same as a part of a longer one, such as comment-list or ad_slot.
ASIDE_PARTS = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments cookie cookies newsletter popup sidebar "
    "sponsor sponsored".split())
#: With one of these such a name tells of the page's layout, as no-sidebar and comments-open do.
LAYOUT_PARTS = frozenset("closed disabled enabled has no open with without".split())
#: Elements that hold the article whatever their names; these often tell what else is on the page.
NEVER_ASIDE = frozenset("html body main article".split())
#: Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
#: Elements that end an open one of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: No closing tag reaches beyond these.
WALLS = frozenset("article aside body div footer header html main nav section table ul ol dl".split())

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_PLAIN = re.compile(r"[^>\"']*")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LONG_NUMBER = re.compile(r"\d\d+")
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False)
class Element:
    tag: str
    names: str = ""
    children: list = field(default_factory=list)
    holds_article: bool = False

    @property
    def key(self) -> str:
        """The tag and names, without what differs from page to page, such as the number of a post."""
        names = "" if self.tag in NEVER_ASIDE else _LONG_NUMBER.sub("#", self.names)
        return f"{self.tag}.{names}" if names else self.tag

    @property
    def beside(self) -> bool:
        """Whether this element is never part of an article. A part of a name doesn't count if an article is inside."""
        if self.tag in ASIDE:
            return True
        if self.tag in NEVER_ASIDE or not self.names:
            return False
        names = self.names.split()
        if not ASIDE_NAMES.isdisjoint(name.lower() for name in names):
            return True
        return not self.holds_article and any(map(_tells_aside, names))


def _tells_aside(name: str) -> bool:
    parts = [part.lower() for part in _PARTS.findall(name)]
    return not LAYOUT_PARTS.intersection(parts) and not ASIDE_PARTS.isdisjoint(parts)


def _tag_end(page: str, at: int, lone: set[str]) -> int:
    """Where the tag that is open at ``at`` ends. A quote without a partner, then in ``lone``, is an ordinary character."""
    while True:
        at = _PLAIN.match(page, at).end()
        if at == len(page) or page[at] == ">":
            return at
        quote = page[at]
        end = -1 if quote in lone else page.find(quote, at + 1)
        if end < 0:
            lone.add(quote)
        at = max(at, end) + 1


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """The page from left to right as ("", "", text), ("/", tag, "") and (" ", tag, attributes); comments are left out."""
    at, start, lone = 0, 0, set()
    while (at := page.find("<", at)) >= 0:
        tag = _TAG.match(page, at)
        if tag is None and page[at + 1:at + 2] not in ("!", "?"):
            at += 1
            continue
        if at > start:
            yield "", "", page[start:at]
        if tag is None:
            mark = "-->" if page.startswith("<!--", at) else ">"
            end = page.find(mark, at + len(mark))
            at = start = len(page) if end < 0 else end + len(mark)
            continue
        end = _tag_end(page, tag.end(), lone)
        name = tag[2].lower()
        yield tag[1] or " ", name, page[tag.end():end]
        at = start = min(end + 1, len(page))
        if name in RAW and not tag[1]:
            close = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = start = close.end() if close else len(page)
    if start < len(page):
        yield "", "", page[start:]


def parse(page: str) -> Element:
    """The element tree of a page, however broken or deep; text stays as written."""
    root = Element("")
    open_, blocks, count = [root], [0], Counter()

    def close(k: int) -> None:
        count.subtract(e.tag for e in open_[k:])
        del open_[k:]
        while blocks[-1] >= k:
            blocks.pop()

    for kind, tag, rest in tokens(page):
        if not kind:
            open_[-1].children.append(rest)
            continue
        if kind == "/":
            if count[tag] > 0:
                for k in range(len(open_) - 1, 0, -1):
                    if open_[k].tag == tag:
                        close(k)
                        break
                    if open_[k].tag in WALLS and tag not in WALLS:
                        break
            continue
        if tag not in INLINE and open_[blocks[-1]].tag == "p":
            close(blocks[-1])
        if open_[-1].tag in CLOSES.get(tag, ()):
            close(len(open_) - 1)
        element = Element(tag, " ".join("".join(m) for m in _NAMES.findall(rest)))
        open_[-1].children.append(element)
        if tag in ("article", "main"):
            for outer in reversed(open_):
                if outer.holds_article:
                    break
                outer.holds_article = True
        if tag not in RAW and tag not in VOID and not rest.endswith("/"):
            if tag not in INLINE:
                blocks.append(len(open_))
            count[tag] += 1
            open_.append(element)
    return root


class Shape:
    """The holders of a page that aren't beside its article, from the top down, each with the text it holds itself.

    Siblings of equal tag and names count as one, however many they are.
    ``parents`` has the number of each one's parent; ``texts`` a digest, or 0.
    """

    def __init__(self, keys: list[str], parents: list[int], texts: list[int]):
        self.keys, self.parents, self.texts = keys, parents, texts
        self.children: list[list[int]] = [[] for _ in keys]
        for k, parent in enumerate(parents[1:], 1):
            self.children[parent].append(k)


def outline(page: Element) -> tuple[Shape, list[list[Element]]]:
    """The shape of a page, and the elements that each of its parts stands for."""
    keys, parents, words, elements = [page.key], [-1], [[]], [[page]]
    waiting = [(0, iter(page.children))]
    part: dict[tuple[int, str], int] = {}
    while waiting:
        number, children = waiting[-1]
        child = next(children, None)
        if child is None:
            waiting.pop()
        elif isinstance(child, str):
            words[number] += child.split()
        elif child.beside:
            continue
        elif child.tag in HOLDERS and keys[number] != "article":
            key = child.key
            own = part.setdefault((number, key), len(keys))
            if own == len(keys):
                keys.append(key)
                parents.append(number)
                words.append([])
                elements.append([])
            elements[own].append(child)
            waiting.append((own, iter(child.children)))
        else:
            waiting.append((number, iter(child.children)))
    return Shape(keys, parents, [_digest("".join(found)) if found else 0 for found in words]), elements


def in_order(pairs: list[tuple[int, int]], sizes: dict[tuple[int, int], int]) -> list[tuple[int, int]]:
    """The pairs of greatest total size whose partners ascend as they do; ``pairs`` ascend by their first number."""
    if all(x[1] < y[1] for x, y in pairwise(pairs)):
        return pairs
    partners, best = [-1], [(0, None)]  # the best chain that ends with each partner, each better than those before it
    for pair in pairs:
        at = bisect_left(partners, pair[1])
        chain = best[at - 1][0] + sizes[pair], (pair, best[at - 1])
        end = at
        while end < len(best) and best[end][0] <= chain[0]:
            end += 1
        if end > at or at == len(best) or best[at][0] > chain[0]:
            partners[at:end], best[at:end] = [pair[1]], [chain]
    chosen, chain = [], best[-1]
    while chain[1]:
        pair, chain = chain[1]
        chosen.append(pair)
    return chosen[::-1]


def align(a: Shape, b: Shape) -> dict[int, int]:
    """Partners of parts of ``a`` in ``b`` by simple tree matching: most pairs, in order, each below a pair.

    Sibling parts all differ, so each has one possible partner at most.
    """
    order, below, sizes = [(0, 0)], {}, {}
    for x, y in order:
        there = {b.keys[k]: k for k in b.children[y]}
        below[x, y] = [(k, there[a.keys[k]]) for k in a.children[x] if a.keys[k] in there]
        order += below[x, y]
    for pair in reversed(order):
        below[pair] = in_order(below[pair], sizes)
        sizes[pair] = 1 + sum(map(sizes.__getitem__, below[pair]))
    pairs = [(0, 0)]
    for pair in pairs:
        pairs += below[pair]
    return dict(pairs)


def slot(shape: Shape, varies: list[bool | None]) -> int:
    """The deepest part that holds all main text, given whether each part's text varies from page to page.

    None stands for text that no other page has a partner for. It counts as
    varying, unless nothing is known to vary; then the page's own article
    is the slot, or its main element, or what holds all text.
    """
    def inside(k: int, tag: str) -> bool:
        while k > 0 and shape.keys[k] != tag:
            k = shape.parents[k]
        return k > 0

    texts = [k for k, text in enumerate(shape.texts) if text]
    if any(varies[k] for k in texts):
        content = [k for k in texts if varies[k] is not False or inside(k, "article")]
    else:
        content = next((c for tag in ("article", "main") if (c := [k for k in texts if inside(k, tag)])), texts)
    ways = []
    for k in content:
        way = [k]
        while way[-1] > 0:
            way.append(shape.parents[way[-1]])
        ways.append(way[::-1])
    shared = 0
    for steps in zip(*ways):
        if len(set(steps)) > 1:
            break
        shared = steps[0]
    return shared


def main_text(elements: Iterable[Element]) -> str:
    """The blocks of the main text, one per line; white space within a block becomes single spaces."""
    blocks: list[list[str]] = [[]]
    for top in elements:
        blocks.append([])
        waiting = [(top, iter(top.children))]
        while waiting:
            element, children = waiting[-1]
            child = next(children, None)
            if child is None:
                waiting.pop()
                if element.tag not in INLINE:
                    blocks.append([])
            elif isinstance(child, str):
                blocks[-1].append(html.unescape(child))
            elif child.tag == "br":
                blocks[-1].append(" ")
            elif not child.beside:
                if child.tag not in INLINE:
                    blocks.append([])
                waiting.append((child, iter(child.children)))
    lines = (" ".join("".join(parts).split()) for parts in blocks)
    return "\n".join(line for line in lines if line)


def _host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"://([^/?#]*)", 1)), F.lit(""))


def _digest(value: object) -> int:
    return xxhash.xxh3_64_intdigest(repr(value).encode("utf-8", "surrogatepass")) - 2**63


_SHAPE = "keys array<string>, parents array<int>, texts array<long>"
_SHAPE_KINDS = [pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.int64())]


def _shapes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        found = [outline(parse(page or ""))[0] for page in batch["html"].to_pylist()]
        columns = [[s.keys for s in found], [s.parents for s in found], [s.texts for s in found]]
        yield pa.RecordBatch.from_arrays([batch["host"], *map(pa.array, columns, _SHAPE_KINDS)], ["host", "keys", "parents", "texts"])


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part of a host's template, whether a page has another text there; nothing from copies of one page."""
    for batch in batches:
        hosts, parts, differ = [], [], []
        for row in batch.to_pylist():
            template, page = Shape(**row["template"]), Shape(row["keys"], row["parents"], row["texts"])
            if template.texts == page.texts:
                continue
            for part, partner in align(template, page).items():
                hosts.append(row["host"])
                parts.append(part)
                differ.append(template.texts[part] != page.texts[partner])
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(parts, pa.int32()), pa.array(differ, pa.bool_())],
                                         ["host", "part", "differs"])


def induce_templates(pages: DataFrame) -> DataFrame:
    """host, template (its most common shape) and varies: the numbers of its parts by whether their text varies."""
    ship_package(pages.sparkSession)
    steps = StepTables(pages.sparkSession)
    shapes = steps.save(pages.select(_host().alias("host"), F.col("html").cast("string").alias("html")).mapInArrow(
        _shapes, f"host string, {_SHAPE}"), "shapes")
    common = shapes.groupBy("host", "keys", "parents").agg(F.count(F.lit(1)).alias("pages"), F.min("texts").alias("texts"))
    templates = steps.save(common.groupBy("host").agg(
        F.max(F.struct("pages", "keys", "parents", "texts")).alias("t")).select(
        "host", F.struct("t.keys", "t.parents", "t.texts").alias("template")), "templates")
    varies = (shapes.join(templates, "host").mapInArrow(_compared, "host string, part int, differs boolean")
              .groupBy("host", "part").agg(F.max("differs").alias("differs"))
              .groupBy("host").agg(F.collect_list(F.struct("part", "differs")).alias("varies")))
    return templates.join(varies, "host", "left")


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html).

    A NULL or empty page has an empty text. Pages without a host count as one
    host. Repeated rows give repeated results. Other columns play no part.
    """
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = []
            for page, template, varies in zip(*(batch[c].to_pylist() for c in ("html", "template", "varies"))):
                shape, elements = outline(parse(page or ""))
                known = {v["part"]: v["differs"] for v in varies or ()}
                found: list[bool | None] = [None] * len(shape.keys)
                for part, partner in align(Shape(**template), shape).items() if known else ():
                    found[partner] = known.get(part)
                texts.append(main_text(elements[slot(shape, found)]))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    templates = StepTables(pages.sparkSession).save(induce_templates(pages), "templates")
    placed = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                          _host().alias("host"))
    return placed.join(templates, "host", "left").select("page_id", "url", "html", "template", "varies").mapInArrow(
        extract, "page_id long, url string, text string")
