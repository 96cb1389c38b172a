"""The article text of web pages, by the distribution of text over their lines.

A page becomes lines: one for each block of text, and blank ones where its
markup separates regions.  Text lengths are summed over sliding windows of
lines.  The sums surge where an article begins and dive to zero where it ends.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Lines in a window. So many blank lines in a row end a stretch of text.
WINDOW = 3
# A stretch belongs to the article if its fullest window has at least this share of the page's fullest one.
SURGE_SHARE = 0.25

# Elements whose content is no text of the page.
_RAW = frozenset("script style textarea iframe noembed noframes title".split())
# Elements that are never part of an article.
_APART = frozenset("nav footer aside form head template noscript object svg button select datalist dialog menu audio video canvas".split())
# Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold a region; the others that start a new block only separate text.
_REGIONS = frozenset("body div section article main header table tr td th ul ol dl blockquote figure fieldset details".split()) | _APART
_BLOCKS = _REGIONS | frozenset("address caption center dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup hr html legend li p pre search summary tbody tfoot thead".split())
_ARTICLE = frozenset(("article", "main"))
# Words in the class, id or role of a region that is not part of an article.
_CLUTTER = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer login masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo promoted related search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Words of a region with reader comments: an article inside is one of them.
_REPLIES = frozenset("comment comments disqus replies respond".split())

_TAG = re.compile(r"""</?([A-Za-z][^\s/>]*+)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|</?([A-Za-z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""")
_NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
_WORD = re.compile(r"[a-z]+")


def _pieces(html: str) -> Iterator[tuple[str, str, str]]:
    """``(text, tag, attributes)`` in page order: text, then the tag that ends it (``/name`` for an end tag)."""
    at, size, text = 0, len(html), []
    while at < size:
        opened = html.find("<", at)
        if opened < 0:
            text.append(html[at:])
            break
        text.append(html[at:opened])
        if html.startswith("<!--", opened):
            closed = html.find("-->", opened + 4)
            at = size if closed < 0 else closed + 3
            continue
        if not (html[opened + 1 : opened + 2].isalpha() or html[opened + 1 : opened + 2] in ("/", "!", "?")):
            text.append("<")
            at = opened + 1
            continue
        tag = _TAG.match(html, opened)
        if tag is None:  # the page ends inside a tag
            break
        at = tag.end()
        name = (tag[1] or tag[3] or "").lower()
        if not name:
            continue
        if html[opened + 1] == "/":
            yield "".join(text), "/" + name, ""
        else:
            yield "".join(text), name, tag[2] or tag[4] or ""
            if name in _RAW:
                end = re.compile(rf"(?i)</{name}[^>]*>").search(html, at)
                at = end.end() if end else size
        text = []
    yield "".join(text), "", ""


def _kind(name: str, attributes: str, in_article: bool) -> str:
    """``apart``, ``clutter`` or ``replies`` for a region outside the article, else an empty text."""
    if name in _APART or (name == "header" and not in_article):
        return "apart"
    if "=" in attributes and name != "body":
        words = {w for value in _NAMES.findall(attributes) for w in _WORD.findall(value.lower())}
        if words & _REPLIES:
            return "replies"
        if words & _CLUTTER:
            return "clutter"
    return ""


def page_lines(html: str) -> list[tuple[str, int, bool]]:
    """``(text, weight, in_article)`` of each line; blank lines have no text.

    ``weight`` counts the characters, outside an article without those of links.
    Regions apart from the text (menus, footers, forms, adverts, comments) are
    blank lines, unless they interrupt an article, where they leave no line.
    """
    lines: list[tuple[str, int, bool]] = []
    stack: list[tuple[str, str]] = []
    names: Counter = Counter()
    kinds: Counter = Counter()
    block: list[str] = []
    free = links = 0

    def end_block(blank: int) -> None:
        nonlocal block, free
        inside = bool(names["article"] or names["main"])
        text = " ".join(unescape("".join(block)).split())
        if text:
            lines.append((text, len(text) if inside else free, inside))
        if not inside:
            lines.extend([("", 0, False)] * blank)
        block, free = [], 0

    def close(name: str) -> None:
        while stack:
            last, kind = stack.pop()
            names[last] -= 1
            kinds[kind] -= 1
            if last == name:
                break

    for text, tag, attributes in _pieces(html):
        hidden = kinds["apart"] or kinds["clutter"] or kinds["replies"]
        if text and not hidden:
            block.append(text)
            free += 0 if links else len(text.strip())
        name = tag.lstrip("/")
        if name == "br":
            block.append(" ")
        elif name == "a":
            links = int(tag == "a")
        elif name in _BLOCKS:
            if not hidden:
                end_block(int(name in _REGIONS))
            if name in _REGIONS and tag != name:
                if names[name]:
                    close(name)
            elif name in _REGIONS and not attributes.endswith("/"):
                if name in _ARTICLE and not (kinds["replies"] or names["aside"] or names["footer"]):
                    # A page's article lies in no menu or header: what seemed to hold it was left open or frames the page.
                    stack = [(x, "") for x, _ in stack]
                    kinds.clear()
                kind = _kind(name, attributes, bool(names["article"] or names["main"]))
                stack.append((name, kind))
                names[name] += 1
                kinds[kind] += 1
                if name in _ARTICLE or kind:
                    lines.extend([("", 0, False)] * (0 if names["article"] + names["main"] > (name in _ARTICLE) else WINDOW))
            links = 0
        elif name in _APART and not hidden:
            block.append(" ")
    end_block(0)
    return lines


def article_text(html: str | None) -> str:
    """The article of a page, its blocks joined by line feeds; empty if the page has no text.

    If a page marks an article or main part, only the text in it counts towards the distribution.
    """
    lines = page_lines(html or "")
    if any(inside for _, weight, inside in lines if weight):
        lines = [line if line[2] else ("", 0, False) for line in lines]
    stretches: list[tuple[int, list[str]]] = []
    held: list[str] = []
    recent = [0] * WINDOW
    fullest = blank = 0
    for i, (text, weight, _) in enumerate([*lines, *[("", 0, False)] * WINDOW]):
        recent[i % WINDOW] = weight
        blank = 0 if text else blank + 1
        fullest = max(fullest, sum(recent))
        if text:
            held.append(text)
        elif blank == WINDOW and held:  # the distribution has dived to zero
            stretches.append((fullest, held))
            held, fullest = [], 0
    surge = SURGE_SHARE * max((peak for peak, _ in stretches), default=0)
    return "\n".join(text for peak, texts in stretches if peak and peak >= surge for text in texts)


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points, long) of every row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    A null, empty or textless page gives an empty text.  Cut-off pages, unclosed
    elements and repeated rows are allowed.  Of several articles on a page, all that are not
    much thinner than the fullest are kept.  Character references are decoded and white
    space inside a block, line breaks included, becomes one space.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(html.as_py()) for html in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    read = pages.select("page_id", "url", "html")
    id_type = read.schema["page_id"].dataType.simpleString()
    return read.mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article texts of the whole ``pages`` table."""
    return extract_articles(spark.read.parquet(os.path.join(data_dir, "pages.parquet")))
