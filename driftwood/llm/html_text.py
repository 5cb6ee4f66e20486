"""The main text of web pages, found by deducing each site's template.

Pages of one host come from templates. A token of a page is a container (an element, told apart
by the names on its way from the root) or a piece of text in a container. Its occurrence vector
says how often it stands on each of the host's pages. Tokens with equal vectors form a class:
they always come together. A class nests in the template if one of its tokens is a container;
its texts are then part of the template, such as a heading that every sidebar has. The other
texts fill the template's slots. Of the slots, those that hold the article are returned: not
those whose names say otherwise (`nav`, `footer`, "comments", "sidebar", ...), nor those that are
mostly links, and inside the `article` or `main` element or the container with most of the text.

Text in an `article` element is never template: copies of an article repeat it on many pages. So
are texts that would leave nothing of a page. Vectors are compared by a hash that is added up
before the shuffle, and only classes on at least half of a host's pages (`SUPPORT`) and at least
`LEAST_PAGES` count, so what is kept of a host's template is bounded by its pages' average size.

Null and empty pages, and pages without text, have an empty text. A null address, or one without
a host, belongs to a host of its own. Repeated rows each have their text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.common import map_slices, stored, text_bytes

SUPPORT = 0.5
LEAST_PAGES = 3
MOSTLY_LINKS = 0.6
# The share of a host's slot text that the container of its articles holds at least.
MAIN_SHARE = 0.7

UNSEEN = {"script", "style", "title", "noscript", "template", "textarea", "iframe", "svg", "math", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Elements that an opening tag of the listed kinds ends, though they have no closing tag.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
ENDED_BY |= {"td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
CLOSED_IN = {"table", "td", "th", "caption", "html"}

SIDE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "search", "datalist", "object", "audio", "video", "canvas"}
# Words in an element's class, id or role that mark it as no part of the article.
SIDE_WORDS = set(
    "ad ads advert advertisement adverts adsense alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer form gdpr hidden login masthead menu modal nav navbar navigation newsletter notice notification notices "
    "overlay pager pagination popup promo promotion recommended related replies reply respond share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription toolbar".split()
)
# A "header" is the page's, unless its name has one of these words.
ARTICLE_WORDS = {"article", "content", "entry", "post", "section", "story", "title"}
ARTICLE, MAIN = 2, 1

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Element:
    """An open element: what it is, and what its ancestors make of it."""

    tag: str
    path: int
    side: bool = False
    rank: int = 0
    linked: bool = False
    in_region: bool = False


@dataclass(slots=True)
class Block:
    """A piece of text without block elements inside."""

    path: int
    text: str
    links: int
    rank: int
    in_region: bool
    heading: bool


@dataclass
class Page:
    """A page's blocks in order, and how often each container stands on it, with its parent."""

    blocks: list[Block] = field(default_factory=list)
    containers: dict[int, list[int]] = field(default_factory=dict)


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace"), seed) - (1 << 63)


@lru_cache(maxsize=100_000)
def element(tag: str, attributes: str, parent: tuple) -> Element:
    """An element from its tag, attributes and its parent's path, side, rank, linked and in_region."""
    path, side, rank, linked, in_region = parent
    names, values = [tag], {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values[name.lower()] = "".join(value)
    for token in f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}".split():
        words = [word.lower() for word in _WORDS.findall(token)]
        names.append("-".join(words))
        if tag in ("html", "body") or not words or words[0] in ("has", "with", "no", "is", "without"):
            continue
        side = side or not SIDE_WORDS.isdisjoint(words)
        side = side or (rank < ARTICLE and "header" in words and ARTICLE_WORDS.isdisjoint(words))
    side = side or tag in SIDE_TAGS or (tag == "header" and rank < ARTICLE) or "hidden" in values
    side = side or "display:none" in values.get("style", "").replace(" ", "").lower() or values.get("aria-hidden") == "true"
    if tag == "article" or values.get("itemprop") == "articleBody":
        rank = ARTICLE
    elif tag == "main" or values.get("role") == "main":
        rank = max(rank, MAIN)
    if tag in BLOCKS and tag != "p" or len(names) > 1:
        path = _hash(" ".join(names), path & ((1 << 64) - 1))
    return Element(tag, path, side, rank, linked or tag == "a", in_region)


def parse(html: str, region: int | None = None) -> Page:
    """Split a page into blocks; those inside the container `region` are marked."""
    page = Page()
    root = Element("", 0)
    stack = [root]
    parts: list[str] = []
    links = at = 0
    tag_at = _TAG.match

    def flush() -> None:
        nonlocal links
        text = " ".join(unescape("".join(parts)).split())
        if text:
            top = stack[-1]
            place = next((e for e in reversed(stack) if e.tag in BLOCKS), root)
            heading = place.tag == "h1"
            page.blocks.append(Block(top.path if top.tag in BLOCKS else place.path, text, links, top.rank, top.in_region, heading))
        parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if not stack[-1].side:
            parts.append(text)
            if stack[-1].linked:
                links += len(text.strip())

    while True:
        start = html.find("<", at)
        if start < 0:
            add(html[at:])
            break
        if start > at:
            add(html[at:start])
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(html)
            continue
        following = html[start + 1 : start + 2]
        if following in "!?" and following:
            end = html.find(">", start)
            at = end + 1 if end >= 0 else len(html)
            continue
        if not (following.isalpha() or following == "/"):
            add("<")
            at = start + 1
            continue
        found = tag_at(html, start)
        if not found:
            # A quote that never ends, or no end of the tag at all: from now on quotes don't count.
            tag_at = _PLAIN_TAG.match
            found = tag_at(html, start)
            if not found:
                end = html.find(">", start)
                at = end + 1 if end >= 0 else len(html)
                continue
        at = found.end()
        closing, tag, attributes = found.groups()
        tag = tag.lower()
        if closing:
            if tag in BLOCKS:
                flush()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if stack[depth].tag in CLOSED_IN or (tag not in BLOCKS and stack[depth].tag in BLOCKS):
                    break
            continue
        if tag in UNSEEN:
            end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in BLOCKS:
            flush()
            for depth in range(len(stack) - 1, 0, -1):
                if tag in ENDED_BY.get(stack[depth].tag, ()):
                    del stack[depth:]
                    break
                if stack[depth].tag in BLOCKS:
                    break
        if tag in VOID:
            if tag == "br":
                add(" ")
            continue
        top = stack[-1]
        new = element(tag, attributes.strip(), (top.path, top.side, top.rank, top.linked, top.in_region))
        if region is not None and new.path == region and not new.in_region:
            new = Element(new.tag, new.path, new.side, new.rank, new.linked, True)
        stack.append(new)
        if new.path != top.path:
            page.containers.setdefault(new.path, [0, top.path])[0] += 1
    flush()
    return page


def tokens(pages: DataFrame) -> DataFrame:
    """Every host's tokens: containers (`text` null) and texts outside `article` elements, with what all its pages add up to."""

    def task():
        def step(batch):
            # One row for each token of a host in this slice: its vector, pages, length and links.
            found: dict[tuple, list[int]] = {}

            def count(key: tuple, parent: int, page: int, times: int, size: int, links: int) -> None:
                row = found.setdefault(key, [parent, 0, 0, 0, 0])
                row[1] ^= xxhash.xxh3_64_intdigest(times.to_bytes(8, "little"), page)
                row[2] += 1
                row[3] += size
                row[4] += links

            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                number = xxhash.xxh3_64_intdigest(html)
                page = parse(html.decode("utf-8", "replace"))
                texts: dict[tuple[int, int], list[int]] = {}
                sizes: dict[int, list[int]] = {}
                for block in page.blocks:
                    size = sizes.setdefault(block.path, [0, 0])
                    size[0] += len(block.text)
                    size[1] += min(block.links, len(block.text))
                    if block.rank < ARTICLE:
                        texts.setdefault((block.path, _hash(block.text)), [0, len(block.text)])[0] += 1
                count((host, None, None), 0, number, 1, 0, 0)
                for path, (times, parent) in page.containers.items():
                    count((host, path, None), parent, number, times, *sizes.get(path, (0, 0)))
                for (path, text), (times, size) in texts.items():
                    count((host, path, text), 0, number, times, times * size, 0)
            columns = {name: [] for name in kinds.names}
            for key, row in found.items():
                row[1] -= (row[1] >> 63) << 64
                for name, value in zip(kinds.names, (*key, *row)):
                    columns[name].append(value)
            return pa.RecordBatch.from_pydict(columns, schema=kinds)

        return step

    numbers = ["path", "text", "parent", "vector", "pages", "size", "links"]
    kinds = pa.schema([("host", pa.string()), *[(name, pa.int64()) for name in numbers]])
    rows = map_slices(pages.select("host", "html"), "html", "host string, " + ", ".join(f"{name} long" for name in numbers), task)
    totals = [F.sum(name).alias(name) for name in ("pages", "size", "links")]
    # Exclusive or adds vectors up in any order.
    return rows.groupBy("host", "path", "text").agg(F.min("parent").alias("parent"), F.bit_xor("vector").alias("vector"), *totals)


def region_of(containers: list[dict]) -> int | None:
    """The innermost container that holds most of a host's slot text."""
    parents = {c["path"]: c["parent"] for c in containers}
    held: dict[int, int] = {}
    for container in containers:
        if container["links"] <= MOSTLY_LINKS * container["size"]:
            path, seen = container["path"], set()
            while path in parents and path not in seen:
                seen.add(path)
                held[path] = held.get(path, 0) + container["size"]
                path = parents[path]
    enough = MAIN_SHARE * max(held.values(), default=0)
    inner = [path for path, size in held.items() if size >= enough > 0]
    outer = {parents[path] for path in inner}
    return next((path for path in inner if path not in outer), None)


def templates(pages: DataFrame) -> DataFrame:
    """`host`, the texts of its template, its containers of links, and the region of its articles."""
    found = stored(tokens(pages), "page-tokens")
    hosts = found.where("path IS NULL").select("host", F.col("pages").alias("all_pages"))
    frequent = found.where("path IS NOT NULL").join(hosts, "host").where(F.col("pages") >= SUPPORT * F.col("all_pages"))
    # All tokens of a class stand on the same pages, so no class is larger than a page.
    classes = frequent.where(F.col("pages") >= LEAST_PAGES).groupBy("host", "vector", "pages")
    nested = classes.agg(F.count_if(F.col("text").isNull()).alias("containers"), F.collect_set("text").alias("texts"))
    texts = nested.where("containers > 0").groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("texts"))
    container = F.struct("path", "parent", "size", "links")
    containers = frequent.where("text IS NULL").groupBy("host").agg(F.collect_list(container).alias("containers"))
    kinds = pa.schema({"host": pa.string(), "texts": pa.list_(pa.int64()), "linked": pa.list_(pa.int64()), "region": pa.int64()})

    def describe(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                linked = [c["path"] for c in row["containers"] if c["links"] > MOSTLY_LINKS * c["size"]]
                rows.append({"host": row["host"], "texts": row["texts"] or [], "linked": linked, "region": region_of(row["containers"])})
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    described = containers.join(texts, "host", "left").mapInArrow(describe, "host string, texts array<long>, linked array<long>, region long")
    return stored(described, "templates")


def main_blocks(html: str, texts: set[int], linked: set[int], region: int | None) -> Iterator[str]:
    """The blocks of a page's main text."""
    blocks = parse(html, region).blocks
    rank = max((block.rank for block in blocks), default=0)
    blocks = [block for block in blocks if block.rank == rank]
    if rank < ARTICLE:
        slots = [b for b in blocks if b.path not in linked and b.links <= MOSTLY_LINKS * len(b.text)]
        varying = [b for b in slots if _hash(b.text) not in texts]
        blocks = varying or slots
        if rank == 0 and any(b.in_region for b in blocks):
            blocks = [b for b in blocks if b.in_region or b.heading]
    return (block.text for block in blocks)


def main_text(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, the main `text` and its length `n_chars` of every row of `page_id`, `url` and `html`."""
    host = F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    pages = pages.select("page_id", "url", F.coalesce(host, F.lit("")).alias("host"), text_bytes("html").alias("html"))
    joined = pages.join(templates(pages), "host", "left").select("page_id", "url", "html", "texts", "linked", "region")

    def task():
        def step(batch):
            found = []
            rows = zip(*(batch[name].to_pylist() for name in ("html", "texts", "linked", "region")))
            for html, texts, linked, region in rows:
                page = html.decode("utf-8", "replace")
                found.append("\n".join(main_blocks(page, set(texts or ()), set(linked or ()), region)))
            return pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

        return step

    return map_slices(joined, "html", "page_id long, url string, text string, n_chars long", task)
