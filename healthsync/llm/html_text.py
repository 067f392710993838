"""Main text of web pages by tree scoring.

Paragraphs give points for their length and commas to the elements around
them, less where most of the text is links. The element with most points and
its well-scored siblings hold the article. Menus, notices, forms, comments and
the like inside are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# A quote opens a value only right after the equals sign; elsewhere it is part of a name or value.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select|object)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*))""", re.IGNORECASE)

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th", "time", "tt",
           "u", "var",
           "math", "mfrac", "mi", "mn", "mo", "mrow", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtext", "semantics"}
_PARAGRAPHS = {"p", "pre", "li", "td", "blockquote", "dd"}
_LEFT_OUT = {"aside", "button", "dialog", "footer", "form", "header", "menu", "nav", "head"}
_ROLES = {"banner", "complementary", "contentinfo", "dialog", "alert", "form", "menu", "menubar", "navigation", "search"}
# Words in a class or id that mark parts which aren't the article.
_MARKS = {"ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
          "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "masthead", "menu", "modal",
          "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "promoted", "related",
          "replies", "reply", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
          "widget"}
_WHOLE = {"html", "body", "main", "article"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class _Element:
    __slots__ = ("tag", "parent", "left_out", "marked", "points", "chars", "link_chars", "commas")

    def __init__(self, tag: str, parent: _Element | None, left_out: bool):
        self.tag, self.parent, self.left_out, self.marked = tag, parent, left_out, False
        self.points, self.chars, self.link_chars, self.commas = 0.0, 0, 0, 0


def _is_left_out(tag: str, attributes: str) -> bool:
    if tag in _LEFT_OUT:
        return True
    if not attributes.strip() or tag in _WHOLE:
        return False
    values = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
    return bool(values.get("role") in _ROLES or values.get("aria-hidden") == "true"
                or re.search(r"(^|\s)hidden(\s|=|/|$)", re.sub(r"\"[^\"]*\"|'[^']*'", "", attributes.lower()))
                or re.search(r"display\s*:\s*none", values.get("style", "")))


def _is_marked(tag: str, attributes: str) -> bool:
    """Whether a word of the class or id says that the element isn't part of the article."""
    if not attributes.strip() or tag in _WHOLE:
        return False
    values = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
    return not _MARKS.isdisjoint(re.split(r"[^a-z]+", values.get("class", "") + " " + values.get("id", "")))


def _leave_out_marked(blocks: list[tuple[_Element, str]], elements: list[_Element]) -> list[tuple[_Element, str]]:
    """The blocks outside marked elements. One that holds an article, main or most of the page's text isn't left out."""
    if not any(e.marked for e in elements):
        return blocks
    held = {id(e): [0, e.tag in ("article", "main") and not e.left_out] for e in elements}
    for element, text in blocks:
        held[id(element)][0] += len(text) if element.tag in _PARAGRAPHS else 0
    for element in reversed(elements[1:]):  # parents come first
        chars, whole = held[id(element)]
        around = held[id(element.parent)]
        around[0], around[1] = around[0] + chars, around[1] or whole
    total = held[id(elements[0])][0]
    for element in elements[1:]:
        chars, whole = held[id(element)]
        element.left_out |= element.parent.left_out or element.marked and not whole and 2 * chars <= total
    return [(element, text) for element, text in blocks if not element.left_out]


def _parse(html: str) -> tuple[list[tuple[_Element, str]], list[_Element]]:
    """Blocks of text with the element that holds each, and all elements, in page order."""
    here = root = _Element("", None, False)
    elements, blocks, words, links = [root], [], [], 0
    holder = root  # the block element that the words so far stand in

    def flush() -> None:
        nonlocal words, links
        text = " ".join("".join(words).split())
        if text and not holder.left_out:
            blocks.append((holder, text))
            holder.chars += len(text)
            holder.link_chars += links
            holder.commas += text.count(",")
        words, links = [], 0

    def inside(tag: str, stop: set[str]) -> _Element | None:
        at = here
        while at is not None and at.tag != tag:
            if at.tag in stop:
                return None
            at = at.parent
        return at

    link_depth, at = 0, 0
    for token in [*_TOKEN.finditer(html), None]:
        text = unescape(html[at:token.start() if token else len(html)])
        if text:
            words.append(text)
            links += len(text) if link_depth else 0
        if token is None:
            break
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag or token["raw"]:
            continue
        if tag in _VOID:
            words.append(" ")
            if tag == "hr":
                flush()
            continue
        if tag == "a":
            link_depth = 0 if token["end"] else 1
        if tag in _INLINE:
            # Inline elements don't hold blocks; only those that are left out matter.
            if tag in ("td", "th"):
                words.append(" ")
            if not token["end"] and not here.left_out and (
                    (left_out := _is_left_out(tag, token["attributes"])) or _is_marked(tag, token["attributes"])):
                flush()
                here = holder = _Element(tag, here, left_out)
                here.marked = not left_out
                elements.append(here)
            elif token["end"] and here.tag == tag:
                flush()
                here = holder = here.parent
            continue
        flush()
        if token["end"]:
            closed = inside(tag, set())
            here = closed.parent if closed is not None and closed.parent is not None else here
        else:
            if (opened := inside(tag, {"ul", "ol", "dl", "table", "div", "article", "section"} - {tag})) and tag in ("p", "li"):
                here = opened.parent
            elif opened := inside("p", {"div", "article", "section", "table"}):
                here = opened.parent
            here = _Element(tag, here, here.left_out or _is_left_out(tag, token["attributes"]))
            here.marked = not here.left_out and _is_marked(tag, token["attributes"])
            elements.append(here)
        holder = here
    flush()
    return _leave_out_marked(blocks, elements), elements


def _kept_siblings(best: _Element, elements: list[_Element], beside: bool) -> set[int]:
    """What stays beside ``best`` and the elements around it.

    An article's siblings stay if they are articles too or have many points.
    Without one (``beside``), nothing marks where the text ends, so every
    sibling stays that isn't mostly links. Further out, so do paragraphs that
    are long and hardly links, and headings right before what is kept.
    """
    chars, links = {}, {}
    for element in reversed(elements):  # parents come first
        for sums, own in ((chars, element.chars), (links, element.link_chars)):
            sums[id(element)] = sums.get(id(element), 0) + own
            if element.parent is not None:
                sums[id(element.parent)] = sums.get(id(element.parent), 0) + sums[id(element)]
    children: dict[int, list[_Element]] = {}
    for element in elements[1:]:
        children.setdefault(id(element.parent), []).append(element)

    def stays(e: _Element, level: int) -> bool:
        size, linked = chars[id(e)], links[id(e)]
        if e.left_out or not size:
            return False
        if level == 0 and (beside or e.tag in ("article", "main")) and 2 * linked <= size:
            return True
        return e.points >= max(3, 0.2 * best.points) or e.tag in _PARAGRAPHS and size >= 80 and linked < 0.25 * size

    kept, at, level = {id(best)}, best, 0
    while at.parent is not None:
        siblings = children[id(at.parent)]
        keep = [e is at or stays(e, level) for e in siblings]
        for i in range(len(siblings) - 2, -1, -1):
            keep[i] = keep[i] or siblings[i].tag in _HEADINGS and not siblings[i].left_out and keep[i + 1]
        kept |= {id(e) for e, is_kept in zip(siblings, keep) if is_kept and e is not at}
        # Elements that hold nothing but the text so far are wrappers: what stands beside them stands beside the text.
        level += chars[id(at.parent)] > chars[id(at)]
        if not beside:
            break
        at = at.parent
    return kept


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by empty lines; empty if the page has none."""
    blocks, elements = _parse(html or "")
    if not blocks:
        return ""
    for element, text in blocks:
        if element.tag in _PARAGRAPHS or element.tag in ("div", "section", "article") and len(text) >= 80:
            points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(element.link_chars / max(element.chars, 1), 1))
            around, share = element.parent if element.tag in _PARAGRAPHS else element, 1.0
            while around is not None and share > 0.1:
                around.points += points * share
                around, share = around.parent, share / 2
    best = max(elements, key=lambda e: e.points)  # the outermost first of equals
    at = best
    while at is not None:  # an article is taken as a whole
        best = at if at.tag in ("article", "main") else best
        at = at.parent
    if not best.points:
        best = next((e for e in elements if e.tag in ("article", "main")), elements[0])
    kept = _kept_siblings(best, elements, beside=best.tag not in ("article", "main"))

    def is_kept(element: _Element | None) -> bool:
        while element is not None and id(element) not in kept:
            element = element.parent
        return element is not None

    return "\n\n".join(text for element, text in blocks if is_kept(element))


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with its html replaced by the main text; null html gives an empty text."""
    others = [field for field in pages.schema.fields if field.name not in (html_col, text_col)]
    schema = StructType([*others, StructField(text_col, StringType())])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(html) for html in batch[html_col]]
            yield batch[[field.name for field in others]].assign(**{text_col: text})

    return pages.select(*[field.name for field in others if field.name != html_col], html_col).mapInPandas(extract, schema)
