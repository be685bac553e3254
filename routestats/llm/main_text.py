"""The main text of web pages, found by removing the template of each site.

A page is read into blocks of text. Every element that could be part of a
template is hashed with all text in it. Spark counts on how many different pages
of a host each hash stands, and elements that recur are deleted there. Prose
inside an article is never taken for a template, so a paragraph that several
articles quote stays. Elements that a page itself marks as menus, forms,
notices, adverts and the like are left out from the start.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from routestats.llm.hashing import RangeHash, mix, slabs
from routestats.llm.page_tree import BLOCKS, Element, parse
from routestats.llm.tables import as_rows, stored
from routestats.operators.sizing import broadcast_if_bounded
from routestats.session import new_work_dir

#: An element is part of a site's template if it stands on so many different pages of the host.
TEMPLATE_PAGES = 5
#: Where a block of text stands, the part to read first having the lowest number.
ARTICLE, MAIN, BODY, HEADER = range(4)
SLAB_BYTES = 4 << 20
#: Elements that hold no prose of the page.
BESIDE_TAGS = frozenset("head nav footer aside form button select dialog menu audio video canvas object".split())
#: Words in class, id and role attributes that name such parts.
BESIDE_WORDS = frozenset("""ad ads adsense advert advertisement advertising advertorial adverts alert banner breadcrumb breadcrumbs
comment commentlist comments complementary consent contentinfo cookie cookies disqus footer form gdpr login masthead menu modal nav navbar
navigation newsletter notice notices notification pager pagination popup promo promotion related replies search share sharing sidebar
signup skip social sponsor sponsored subscribe subscription toolbar widget""".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_beside(element: Element) -> bool:
    """Whether an element is marked as something other than the page's own text."""
    if element.tag in BESIDE_TAGS:
        return True
    if not element.attributes.strip() or element.tag in ("html", "body", "article", "main") and element.attribute("class") is None:
        return False
    if element.attribute("hidden") is not None or element.attribute("aria-hidden") == "true":
        return True
    named = " ".join(element.attribute(name) or "" for name in ("class", "id", "role"))
    return element.tag not in ("html", "body") and any(word.lower() in BESIDE_WORDS for word in _WORD.findall(named))


@dataclass
class Page:
    """A page's blocks of text in order with the level of each, and the (hash, first block, last block) of elements that may be template."""

    blocks: list[str] = field(default_factory=list)
    levels: list[int] = field(default_factory=list)
    elements: list[tuple[int, int, int]] = field(default_factory=list)


def _level(element: Element, outer: int) -> int:
    if element.tag == "article":
        return ARTICLE
    if element.tag == "main" or element.attribute("role") == "main":
        return min(outer, MAIN)
    return HEADER if element.tag == "header" and outer == BODY else outer


def _may_be_template(element: Element, outer: int) -> bool:
    """Blocks outside articles, and those inside that carry a class or an id."""
    return element.tag not in ("html", "body", "article", "main") and (
        outer > MAIN or element.attribute("class") is not None or element.attribute("id") is not None)


def read_page(source: str) -> Page:
    """The text of a page without the elements that it marks as something beside its own text."""
    page, pieces, level = Page(), [], BODY
    found = []  # hash of tag and attributes, first block and end of elements that may be template

    def close() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            page.blocks.append(text)
            page.levels.append(level)

    # An explicit stack, since pages may be nested deeper than Python's own stack allows.
    todo: list = [parse(source)]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif isinstance(part, tuple):
            close()
            element, first, level = part
            if len(page.blocks) > first and _may_be_template(element, level):
                found.append((xxhash.xxh3_64_intdigest(f"{element.tag} {element.attributes}"), first, len(page.blocks)))
        elif part.tag == "br":
            pieces.append(" ")
        elif part.tag in BLOCKS:
            close()
            if not _is_beside(part):
                todo.append((part, len(page.blocks), level))
                todo.extend(reversed(part.parts))
                level = _level(part, level)
        elif not _is_beside(part):
            todo.extend(reversed(part.parts))
    close()
    if found:
        # The hash of an element covers its tag, its attributes and all text in it.
        texts = RangeHash(np.array([xxhash.xxh3_64_intdigest(block) for block in page.blocks], np.uint64))
        tags, first, end = (np.array(column, kind) for column, kind in zip(zip(*found), (np.uint64, np.int64, np.int64)))
        page.elements = list(zip(mix(texts(first, end) ^ tags).view(np.int64).tolist(), first.tolist(), (end - 1).tolist()))
    return page


def main_text(blocks: list[str], levels: list[int], template: Iterable[tuple[int, int]] = ()) -> str:
    """The blocks of a page's article, one to a line, without the ranges of blocks in ``template``.

    A page without text in an article gives that of its main part, or else all outside its header.
    """
    depth = np.zeros(len(blocks) + 1, np.int64)
    for first, last in template:
        depth[first] += 1
        depth[last + 1] -= 1
    left = [(block, level) for block, level, cut in zip(blocks, levels, np.cumsum(depth)) if not cut and level < HEADER]
    nearest = min((level for _, level in left), default=HEADER)
    return "\n".join(block for block, level in left if level == nearest)


_RANGE = "struct<element:long,first:int,last:int>"
_PAGE = f"page long, blocks array<string>, levels array<int>, elements array<{_RANGE}>"


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for slab in slabs(batches, 1, SLAB_BYTES):
        pages = [read_page(source or "") for source in slab.column(1).to_pylist()]
        # Pages with the same text in the same elements are one page.
        keys = [xxhash.xxh3_64_intdigest(repr((p.blocks, p.levels, p.elements)).encode("utf-8", "surrogatepass")) - 2**63 for p in pages]
        elements = [[{"element": e, "first": first, "last": last} for e, first, last in p.elements] for p in pages]
        kind = pa.list_(pa.struct([("element", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]))
        yield pa.record_batch([
            slab.column(0), slab.column(2), pa.array(keys, pa.int64()), pa.array([p.blocks for p in pages], pa.list_(pa.string())),
            pa.array([p.levels for p in pages], pa.list_(pa.int32())), pa.array(elements, kind),
        ], names=["row", "host", "page", "blocks", "levels", "elements"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(blocks, levels, [(r["first"], r["last"]) for r in template or ()])
                 for blocks, levels, template in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))]
        yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: ``row`` (its other columns) and ``text``, the article with one block to a line.

    Character references are decoded and white space within a block is one
    space. A NULL or empty page has an empty text, and an empty table gives an
    empty one. Pages without a host in their url have no template. Repeated rows
    have a text each, but count as one page. Very long pages take time in
    proportion to their length, also where tags are left open.
    """
    folder = new_work_dir(pages.sparkSession, "main-text")
    rows = as_rows(pages, html_col, host=F.lower(F.regexp_extract(F.col(url_col), r"^(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)))
    schema = StructType([rows.schema["row"], rows.schema["host"], *StructType.fromDDL(_PAGE)])
    parsed = rows.select("row", "text", "host").mapInArrow(_pages, schema)
    # Only the elements are stored: reading the pages again costs less than keeping all their text.
    elements = stored(parsed.where("host <> ''").select("host", "page", F.inline("elements")), f"{folder}/elements")
    recurring = elements.groupBy("host", "element").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= TEMPLATE_PAGES)
    recurring = stored(recurring.select("host", "element"), f"{folder}/recurring")
    templates = (elements.join(broadcast_if_bounded(recurring), ["host", "element"]).groupBy("host", "page")
                 .agg(F.collect_set(F.struct("first", "last")).alias("template")))
    texts = StructType([rows.schema["row"], StructField("text", StringType())])
    return parsed.join(templates, ["host", "page"], "left").select("row", "blocks", "levels", "template").mapInArrow(_texts, texts)
