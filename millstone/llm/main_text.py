"""The main text of web pages, found by scoring the tree of elements.

Paragraphs earn points for their length and their commas and pass them to the
elements around them, half as much at each step.  An element's points are cut
by the share of its text that is links.  The best one is the article, or the
article or main element that it lies in; its neighbours come along if they
score well too.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstone.llm.common import text_slices
from millstone.session import load_table

#: Quoted values are read to their closing quote; one that is never closed is read like plain attributes.
TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^<>])*+)>|<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
#: Elements whose content is no text of the page, up to their end tag, or up to the end of the page.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
#: Controls and graphics within a line, which are passed over if they are closed.
PASSED = {"button", "select", "datalist", "svg", "canvas", "audio", "video", "object"}
#: Elements that begin a block; all others, unknown ones too, run on in a line.
BLOCK = {"html", "body", "address", "article", "aside", "blockquote", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
         "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "legend", "li",
         "main", "menu", "nav", "ol", "optgroup", "option", "p", "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th",
         "thead", "tr", "ul"}
ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu", "search"}
ATTRIBUTE = re.compile(r"""[^\s=/"'<>]+\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""")
HINTS = re.compile(r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|popup|modal|"""
                   r"""comments?|disqus|sidebar|menu|nav\w*|breadcrumbs?|footer|masthead|share|social|related|newsletter|subscribe|complementary)(?![a-z])""", re.I)
HEADING = re.compile("h[1-6]")
UNSEEN = re.compile(r"""hidden(?:\s*=|\Z)|style\s*=.*(?:display\s*:\s*none|visibility\s*:\s*hidden)""", re.I | re.S)
#: Neighbours of the best element are kept from this share of its points.
NEIGHBOUR = 0.2


class Element:
    """A block element; ``blocks`` numbers the text blocks that lie directly in it."""

    __slots__ = ("tag", "parent", "hidden", "hinted", "points", "worth", "chars", "linked", "blocks")

    def __init__(self, tag: str, parent: Element | None, hidden: bool, hinted: bool = False):
        self.tag, self.parent, self.hidden, self.hinted = tag, parent, hidden, hinted
        self.points, self.worth, self.chars, self.linked, self.blocks = 0.0, 0.0, 0, 0, []


def points_of(text: str) -> float:
    return min(len(text) / 100, 3) + text.count(",") + (len(text) >= 25)


def hide_surroundings(elements: list[Element], blocks: list[tuple[Element, str]]) -> None:
    """Hide elements whose names hint at something beside the article, unless they are wrapped around it.

    ``elements``: parents come first.
    """
    for element, text in blocks:
        element.worth += points_of(text)
    for e in reversed(elements):
        if e.parent:
            e.parent.worth += e.worth
    # Comments and teasers can be articles too, so only the largest one and the largest main element count.
    cores = [max(found, key=lambda e: e.worth) for tag in ("article", "main")
             if (found := [e for e in elements if e.tag == tag and not e.hinted and e.worth])]
    around, inside = set(), {id(e) for e in cores}
    for e in cores:
        while e and id(e) not in around:
            around.add(id(e))
            e = e.parent
    for e in elements:
        if e.parent and id(e.parent) in inside:
            inside.add(id(e))
        # Most of the page is no surroundings, unless a real article stands beside it.
        most = e.worth > elements[0].worth / 2 and (id(e) in inside or not cores)
        e.hidden = e.hidden or bool(e.parent and e.parent.hidden) or e.hinted and e.tag not in ("article", "main") and id(e) not in around and not most


def unseen(attributes: str) -> bool:
    """Whether an element's attributes hide it from readers."""
    if not re.search("hidden|none", attributes, re.I):
        return False
    return any(UNSEEN.match(a[0]) for a in ATTRIBUTE.finditer(attributes)) or "hidden" in ATTRIBUTE.sub(" ", attributes).lower().split()


def end_of(page: str, name: str, place: int) -> int | None:
    """Where the element ``name`` that was opened before ``place`` ends, elements of its kind within it included."""
    depth = 1
    for tag in re.compile(rf"<(/?){re.escape(name)}(?![\w:-])[^>]*>", re.I).finditer(page, place):
        depth += -1 if tag[1] else not tag[0].endswith("/>")
        if not depth:
            return tag.end()
    return None


def main_text(page: str) -> str:
    """The article's blocks in page order, one per line; empty if there is none."""
    root = at = Element("", None, False)
    elements, open_tags = [root], {}
    blocks: list[tuple[Element, str]] = []
    parts: list[str] = []
    links = linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        parts.clear()
        if text and not at.hidden:
            at.blocks.append(len(blocks))
            blocks.append((at, text))
            at.chars += len(text)
            at.linked += min(linked, len(text))
        linked = 0

    place = 0
    while place < len(page):
        tag = TAG.search(page, place)
        raw = page[place:tag.start() if tag else len(page)]
        if raw and not at.hidden:
            raw = html.unescape(raw)
            parts.append(raw)
            linked += len(raw) if links else 0
        if not tag:
            break
        place, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW:
            if not tag[1] and not tag[3].endswith("/"):
                end = re.compile(rf"</{name}\s*>", re.I).search(page, place)
                place = end.end() if end else len(page)
            continue
        if name not in BLOCK:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                links = max(0, links + (-1 if tag[1] else 1))
            if not tag[1] and not tag[3].endswith("/") and (name in PASSED or unseen(tag[3])) and (end := end_of(page, name, place)):
                place = end
                links -= name == "a"
            continue
        end_block()
        links = 0
        if tag[1]:
            if open_tags.get(name):
                while at.tag != name:
                    open_tags[at.tag] -= 1
                    at = at.parent
                open_tags[name] -= 1
                at = at.parent
            continue
        if at.tag == "p" or at.tag == name and name in ("li", "td", "th", "tr", "option", "dt", "dd"):
            open_tags[at.tag] -= 1
            at = at.parent
        if name == "hr":
            continue
        hidden = at.hidden or name in ASIDE or name == "header" and not (open_tags.get("article") or open_tags.get("main"))
        hidden = hidden or name not in ("html", "body") and unseen(tag[3])
        at = Element(name, at, hidden, name not in ("html", "body") and any(HINTS.match(a[0]) for a in ATTRIBUTE.finditer(tag[3])))
        elements.append(at)
        open_tags[name] = open_tags.get(name, 0) + 1
    end_block()

    hide_surroundings(elements, blocks)
    blocks = [(e, text) for e, text in blocks if not e.hidden]
    for e in elements:
        if e.hidden:
            e.chars = e.linked = 0
    for element, text in blocks:
        points = points_of(text)
        # Text that stands in a container itself counts there, a paragraph's in the element around it.
        holder = element.parent if element.parent and element.tag not in ("article", "body", "div", "main", "section") else element
        while holder and points > 0.01:
            holder.points += points
            holder, points = holder.parent, points / 2
    for element in reversed(elements):
        if element.parent:
            element.parent.chars += element.chars
            element.parent.linked += element.linked
    score = {id(e): e.points * (1 - e.linked / e.chars) if e.chars else 0.0 for e in elements}
    best = max(elements, key=lambda e: score[id(e)])
    if not score[id(best)]:
        return ""
    whole = best
    while whole and whole.tag not in ("article", "main"):
        whole = whole.parent
    whole = whole or best
    near = {id(e.parent) for e in (best, whole) if e.parent}
    chosen = {id(best)} | {id(e) for e in elements if id(e.parent) in near and e is not whole and score[id(e)] >= NEIGHBOUR * score[id(best)]}
    inside, belongs = {}, {}
    for e in elements:  # parents come first
        inside[id(e)] = id(e) in chosen or bool(e.parent) and inside[id(e.parent)]
        belongs[id(e)] = e is whole or bool(e.parent) and belongs[id(e.parent)]

    def kept(e: Element, text: str) -> bool:
        if inside[id(e)] or belongs[id(e)] and (HEADING.fullmatch(e.tag) or e.linked <= e.chars / 2):
            return True
        # Paragraphs beside the best element belong to it as well.
        return e.tag == "p" and id(e.parent) in near and len(text) >= 80 and e.linked < 0.25 * e.chars

    return "\n".join(text for e, text in blocks if kept(e, text))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: page_id, url and text, from the whole html.

    Character references are decoded and white space inside a block becomes
    one space.  Icons, controls and hidden elements within a paragraph are left
    out without parting it.  Null or empty html, or a page without text, gives an empty text.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("text"))

    def extract(batches):
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(map(main_text, batch.column("text").to_pylist()), pa.string())],
                names=["page_id", "url", "text"])

    return rows.mapInArrow(extract, rows.schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    return extract_main_text(load_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
