"""Main text of web pages with a site style tree.

The pages of a host are merged into one tree: its nodes are the containers of text (sections, lists, tables and the like),
named by the path of tags and classes that leads to them, and each node remembers how often each presentation (the tags
inside it) and each content (all text of its branch) occurred. A node whose presentation and content hardly vary over the
host's pages has low entropy: it belongs to the site's template, not to the article, and its whole branch is cut from
every page. A paragraph or heading is judged with the container that holds it, so subheadings that many articles share
stay, and so does everything within an element that a page marks as its article, if that varies. The entropy is
normalised, from 0 (the same on every page) to 1 (different on every page), and smoothed, so that a few pages need to
agree more than many. Pages of a host with the same text count once: copies of one page say nothing about the template.

All text of a page is in the tree. Of the text that varies, what a page says of itself removes menus, headers, footers,
sidebars, notices, adverts, forms and reader comments, known by their elements, roles and whole class names, and where
a page marks its article, only text inside it counts. Class names are not trusted where they would leave hardly any of
that text. A page that would lose all its text to the style tree keeps it.

Statistics are sums over small rows, so a host with a third of all pages is no special case. NULL pages give an empty
text; pages without a host are merged as if they had one of their own name.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.rows import stored

LEAST_IMPORTANCE = 0.1
# Each node counts as seen on so many further pages, with an entropy of one half.
PRIOR_PAGES = 0.5
# Class names are not trusted when they leave less than this share of the text.
LEAST_SHARE = 0.1
# Most characters of template nodes that are sent to every task.
BROADCAST_CHARS = 32 << 20

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|math)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*+(?:>|\Z)", re.I | re.S)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?(?=[\s/>]|\Z)", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_OUTSIDE = frozenset("head nav footer aside form button select dialog menu object canvas audio video".split())
_LISTS = frozenset("ul ol dl table select".split())
# Elements that are judged with the container around them.
_PARTS = _INLINE | frozenset("p h1 h2 h3 h4 h5 h6 hgroup li dt dd blockquote pre figure figcaption caption thead tbody tfoot "
                             "tr td th address".split())
# An element of these ends the one before it.
_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
# Classes, ids and roles that mark parts around the article, also with a word before or after them as in site-footer;
# has-sidebar or no-sidebar say something about the part beside them.
_OUTSIDE_WORDS = re.compile(
    r"(?:(?!(?:has|no|with|without|hide|show)[-_])[a-z0-9]+[-_]+)*"
    r"(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|"
    r"replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:[-_]*[0-9]++|[-_]+(?:area|bar|box|container|inner|links?|list|section|wrap|wrapper))*",
    re.I)
# How sure it is that an element is not part of the article.
_NAMED, _CERTAIN = 1, 2


class _Element:
    __slots__ = ("tag", "path", "outside", "article", "dropped")

    def __init__(self, tag: str, path: str, outside: int, article: str, dropped: bool):
        self.tag, self.path, self.outside, self.article, self.dropped = tag, path, outside, article, dropped


class Block(NamedTuple):
    """A block of text with its containers, outermost first, the tags inside, and what the page says of its place.

    ``article`` is the path of the element marked as the page's article, or empty.
    """

    branches: tuple[str, ...]
    tags: str
    text: str
    outside: int
    article: str


def all_blocks(page: str) -> list[Block]:
    """All blocks of text of a page, in page order."""
    stack = [_Element("", "", 0, "", False)]
    blocks: list[Block] = []
    parts: list[str] = []
    inner: list[str] = []
    at = 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            holder = next(e for e in reversed(stack) if e.tag not in _INLINE)
            branches = tuple(e.path for e in stack if e.tag not in _PARTS)
            blocks.append(Block(branches, " ".join(inner), text, holder.outside, holder.article))
        parts.clear()
        inner.clear()

    for token in _TOKEN.finditer(page):
        if token.start() > at and not stack[-1].dropped:
            parts.append(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            if not token["end"]:
                inner.append(tag)
        else:
            close_block()
        if token["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag in _VOID:
            continue
        if tag not in _INLINE:
            ends = _NEXT.get(tag, ()) or ("p",)
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ends:
                    del stack[depth:]
                    break
                if stack[depth].tag in _LISTS:
                    break
        above = stack[-1]
        marks = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(token["attributes"])}
        names = " ".join(marks.get(name, "") for name in ("class", "id", "role")).split()
        marked = tag in ("article", "main") or marks.get("role") == "main"
        outside = above.outside
        if tag in _OUTSIDE or "hidden" in marks or (tag == "header" and not above.article):
            outside = _CERTAIN
        elif tag not in ("html", "body", "article", "main") and any(map(_OUTSIDE_WORDS.fullmatch, names)):
            outside = max(outside, _NAMED)
        # Marked words within a line are no block of their own.
        dropped = above.dropped or tag == "head" or (tag in _INLINE and outside > above.outside)
        style = marks.get("class", "").split()
        path = above.path if tag in _INLINE else f"{above.path}>{tag}{'.' + style[0] if style else ''}"
        stack.append(_Element(tag, path, outside, above.article or (path if marked else ""), dropped))
    if at < len(page) and not stack[-1].dropped:
        parts.append(page[at:])
    close_block()
    return blocks


def _article(blocks: list[Block], trusted: int = _NAMED) -> list[Block]:
    """The blocks that the page's own marks leave, when marks below ``trusted`` do not count."""
    inside = [block for block in blocks if block.outside < trusted]
    marked = any(block.article for block in inside)
    return [block for block in inside if block.article or not marked]


def text_blocks(page: str) -> list[tuple[tuple[str, ...], str, str]]:
    """Blocks of text that the page itself says belong to the article: containers, tags inside, text."""
    return [block[:3] for block in _article(all_blocks(page))]


def main_text(page: str, template: set[str]) -> str:
    """Text of the article of a page whose host has the ``template`` nodes."""
    blocks = all_blocks(page)
    varied = [block for block in blocks
              if block.branches[-1] not in template or (block.article and block.article not in template)]
    for left in (varied, blocks):
        sure, wide = _article(left), _article(left, _CERTAIN)
        if sum(len(b.text) for b in sure) < LEAST_SHARE * sum(len(b.text) for b in wide):
            sure = wide
        if sure:
            return "\n".join(block.text for block in sure)
    return ""


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per page, node and aspect (0 presentation, 1 content), with a hash of the page's text."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            # Sums of hashes: what a branch shows and says, in whatever order.
            nodes: dict[str, list[int]] = {}
            blocks = all_blocks(page or "")
            for block in blocks:
                shown, said = _digest(block.tags), _digest(block.text)
                for path in block.branches:
                    node = nodes.setdefault(path, [0, 0])
                    node[0] += shown
                    node[1] += said
            whole = _digest("\n".join(f"{block.branches[-1]}\n{block.text}" for block in blocks))
            for path, aspects in nodes.items():
                rows.extend((host, whole, path, i, (value + 2**63) % 2**64 - 2**63) for i, value in enumerate(aspects))
        columns = zip(*rows) if rows else [[]] * 5
        types = (pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["host", "page", "path", "aspect", "value"])


def _host() -> Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/?#]*:?//([^/?#]*)", 1), F.lit("")))


def template_nodes(pages: DataFrame) -> DataFrame:
    """The nodes that hardly vary over the pages of their host: host, path."""
    nodes = pages.select(_host().alias("host"), F.col("html").cast("string")).mapInArrow(
        _nodes, "host string, page long, path string, aspect int, value long").distinct()
    n = F.col("n")
    pages_seen = F.sum(n)
    entropy = F.when(pages_seen > 1, 1 - F.sum(n * F.log(n)) / (pages_seen * F.log(pages_seen))).otherwise(0.5)
    importance = (pages_seen * entropy + PRIOR_PAGES / 2) / (pages_seen + PRIOR_PAGES)
    aspects = (nodes.groupBy("host", "path", "aspect", "value").agg(F.count("*").cast("double").alias("n"))
               .groupBy("host", "path", "aspect").agg(importance.alias("importance")))
    return (aspects.groupBy("host", "path").agg(F.max("importance").alias("importance"))
            .where(F.col("importance") < LEAST_IMPORTANCE).select("host", "path"))


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page or "", set(paths or ()))
                 for page, paths in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text (blocks joined by a line feed)."""
    nodes = stored(template_nodes(pages))
    template = nodes.groupBy(F.col("host").alias("_host")).agg(F.collect_list("path").alias("paths"))
    if (nodes.agg(F.sum(F.length("host") + F.length("path"))).first()[0] or 0) <= BROADCAST_CHARS:
        template = F.broadcast(template)
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), _host().alias("_page_host"))
    joined = rows.join(template, F.col("_page_host") == F.col("_host"), "left")
    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.select("page_id", "url", "html", "paths").mapInArrow(
        _main_text, f"page_id {kind}, url string, text string")
