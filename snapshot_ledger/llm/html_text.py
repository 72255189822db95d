"""Main text of web pages by block rules in two passes.

A page is cut into blocks at its block-level tags. The first pass decides each block it can:
text inside menus, headers, footers, forms, adverts and the like goes, and text inside the
page's article stays. If there is an article, all other text goes. If not, link density,
length and the density of stop words decide. Short blocks without a clear sign stay open; in
the second pass each takes the verdict of its nearest decided neighbour.

Reading a page takes time in proportion to its length, however broken its tags are.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snapshot_ledger.llm.text_arrays import slices, with_fields, without

# Elements that never hold main text, and those that never have an end tag.
DROPPED = set("head title nav header footer aside form button select textarea noscript template iframe object svg canvas dialog menu".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
ARTICLE = {"article", "main"}
# Names in class, id and role attributes that mark boilerplate: a word, alone or with one of
# the usual additions. Other compounds (share-price, has-sidebar, comments-open) don't count.
ASIDE = r"ads?|advert\w*|breadcrumbs?|comments?|cookies?|disqus|footer|menu|nav\w*|newsletter|notices?|promos?|promotion|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe"
# These mark boilerplate outside an article only.
LAYOUT = r"banner|contentinfo|hidden|masthead|popup|widget"
BEFORE = r"(?:(?:bottom|cookie|footer|global|left|main|page|post|primary|reader|right|secondary|site|social|top|user)[_-])?"
AFTER = r"(?:[_-](?:area|articles|banner|bar|block|box|buttons?|container|content|form|icons|inner|links?|list|menu|notice|posts|section|signup|slot|stories|thread|unit|widget|wrap|wrapper|\d+))?"
ASIDES = re.compile(rf"(?<!\S){BEFORE}(?:{ASIDE}){AFTER}(?!\S)", re.I)
ASIDES_OR_LAYOUT = re.compile(rf"(?<!\S){BEFORE}(?:{ASIDE}|{LAYOUT}){AFTER}(?!\S)", re.I)
TAG_NAME = re.compile(r"<(/?)([a-z][\w:-]*)", re.I)
TAG_REST = re.compile(r"(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>")
CODE_END = {name: re.compile(rf"</{name}\b", re.I) for name in ("script", "style")}
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONCEALED = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none", re.I)
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = set(
    "a and are as at be by for from he in is it of on or that the this to was were with you "
    "auf aus das dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "au avec ce dans de des du elle en est et il la le les pas par pour que qui sur un une "
    "al como con del el es las lo los no para por se su una y".split()
)
LINK_SHARE = 0.4
SHORT = 60
STOP_SHARE = 0.15


class Tag(NamedTuple):
    """A tag and its place; the name is empty for comments and declarations."""

    start: int
    end: int
    closing: bool
    name: str
    attributes: str


def tags(page: str) -> Iterator[Tag]:
    """The page's tags in order; scripts and styles count as part of their tag.

    Quoted attributes may hold a ``>``. From a quote on that never ends, they may not, and a
    tag without any ``>`` behind it is text.
    """
    at, quotes = 0, True
    while (start := page.find("<", at)) >= 0:
        opened = TAG_NAME.match(page, start)
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4) + 3
            at = end if end > 2 else len(page)
        elif not opened and page[start + 1 : start + 2] not in ("!", "?", "/"):
            at = start + 1
            continue
        else:
            begin = opened.end() if opened else start + 1
            rest = TAG_REST.match(page, begin) if opened and quotes else None
            quotes = quotes and (rest is not None or not opened)
            at = rest.end() if rest else page.find(">", begin) + 1
            if not at:
                return
        name = opened[2].lower() if opened else ""
        attributes = page[opened.end() : at - 1] if opened else ""
        if name in CODE_END and not opened[1]:
            end = CODE_END[name].search(page, at)
            at, name = (page.find(">", end.start()) + 1 if end else 0) or len(page), ""
        yield Tag(start, at, bool(opened and opened[1]), name, attributes)


class Elements:
    """The elements open at some place, each with what is known of it."""

    def __init__(self) -> None:
        self.stack: list[tuple] = []
        self.names: Counter[str] = Counter()

    def open(self, name: str, *known) -> None:
        self.stack.append((name, *known))
        self.names[name] += 1

    def close(self, name: str) -> None:
        """End the innermost element of the name and all within; a stray end tag does nothing."""
        while self.names[name]:
            ended = self.stack.pop()[0]
            self.names[ended] -= 1
            if ended == name:
                return


class Block:
    """Text between two block-level tags: its parts, link characters and known verdict."""

    def __init__(self, verdict: bool | None):
        self.parts: list[str] = []
        self.linked = 0
        self.verdict = verdict


def boilerplate_name(attributes: str, within: bool) -> bool:
    """Whether a class, id or role marks the element as boilerplate (``within`` an article)."""
    named = " ".join(filter(None, (x for found in NAMES.findall(attributes) for x in found)))
    return bool((ASIDES if within else ASIDES_OR_LAYOUT).search(named))


def excused(found: list[Tag]) -> set[int]:
    """Where elements start whose boilerplate names don't count, as they hold the article.

    If an article stands outside all elements with such names, they do count: those that
    hold an article then are comments or teasers.
    """
    holders: set[int] = set()
    elements = Elements()
    for tag in found:
        if tag.closing:
            elements.close(tag.name)
        elif tag.name and tag.name not in VOID and tag.name != "p":
            # Nothing counts within an article or an element that is dropped anyway.
            _, inner, over = elements.stack[-1] if elements.stack else ("", None, False)
            hidden = bool(CONCEALED.search(tag.attributes))
            if tag.name in ARTICLE and not over and not hidden:
                if inner is None and not boilerplate_name(tag.attributes, False):
                    return set()
                while inner and inner[0] not in holders:
                    holders.add(inner[0])
                    inner = inner[1]
                holders.add(tag.start)
            if not over and tag.name != "body" and boilerplate_name(tag.attributes, False):
                inner = (tag.start, inner)
            elements.open(tag.name, inner, over or hidden or tag.name in ARTICLE or tag.name in DROPPED)
    return holders


def blocks_of(page: str) -> Iterator[tuple[str, int, bool | None]]:
    """Text, characters within links and structural verdict of each block with text."""
    found = list(tags(page))
    holders = excused(found) if any(tag.name in ARTICLE for tag in found) else set()
    elements = Elements()
    block, at = Block(None), 0

    def closed(done: Block) -> Iterator[tuple[str, int, bool | None]]:
        if text := " ".join(html.unescape("".join(done.parts)).split()):
            yield text, done.linked, done.verdict

    def add(text: str) -> None:
        block.parts.append(text)
        if any(entry[0] == "a" for entry in elements.stack[-3:]):
            block.linked += len(text)

    for tag in found:
        add(page[at : tag.start])
        at, name = tag.end, tag.name
        if not name:
            continue
        verdict = elements.stack[-1][1] if elements.stack else None
        if tag.closing:
            elements.close(name)
        elif name not in VOID:
            if verdict is not False:
                named = name != "body" and tag.start not in holders and boilerplate_name(tag.attributes, bool(verdict))
                if name in DROPPED and not (name == "header" and verdict) or named or CONCEALED.search(tag.attributes):
                    verdict = False
                elif name in ARTICLE:
                    verdict = True
            # A paragraph may lack its end tag, so its verdict holds for one block only.
            if name != "p":
                elements.open(name, verdict)
        now = elements.stack[-1][1] if elements.stack else None
        if name in INLINE and (now in (None, block.verdict) or block.verdict is False):
            if name == "br":
                block.parts.append(" ")
            continue
        yield from closed(block)
        block = Block(verdict if name == "p" and not tag.closing else now)
    add(page[at:])
    yield from closed(block)


def judged(text: str, linked: int) -> bool | None:
    """First pass for a block that its place in the page doesn't decide."""
    if linked > LINK_SHARE * len(text):
        return False
    if len(text) < SHORT:
        return None
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOP_SHARE * len(words) or None


def main_text(page: str | None) -> str:
    """The page's article: one line per block, in page order (empty if there is none)."""
    found = [block for block in blocks_of(page or "") if block[2] is not False]
    if article := [text for text, _, verdict in found if verdict]:
        return "\n".join(article)
    blocks = [(text, judged(text, linked)) for text, linked, _ in found]
    decided = [i for i, (_, verdict) in enumerate(blocks) if verdict is not None]
    kept, near = [], 0
    for i, (text, verdict) in enumerate(blocks):
        if verdict is None and decided:
            while near + 1 < len(decided) and abs(decided[near + 1] - i) < abs(decided[near] - i):
                near += 1
            verdict = blocks[decided[near]][1]
        if verdict or verdict is None and not decided:
            kept.append(text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the column html by the page's main text and its length in characters.

    Other columns stay, but for input columns named text or n_chars. A null or empty page,
    or one without main text, gives an empty text. A page of undecided short blocks only
    is kept whole. Repeated rows are treated one by one.
    """
    pages = without(pages, ["text", "n_chars"])
    names = [c for c in pages.columns if c != "html"]
    schema = with_fields(T.StructType([pages.schema[c] for c in names]), ("text", T.StringType()), ("n_chars", T.LongType()))
    result = schema.names

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(page) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], result)

    return pages.mapInArrow(read, schema)


def html_text_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html"))
