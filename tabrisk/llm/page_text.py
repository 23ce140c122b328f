"""The main text of web pages, found by scoring the tree of their elements.

Every paragraph earns points for its length and its commas and passes them to the boxes around it:
all of them to the nearest box, and ever smaller parts to those further out.  A box loses the share of its points that its
links have in its text.  The best box holds the article; neighbours that score well too, and
headings and sentences next to it, are kept with it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.text import small_batches
from tabrisk.sources.tables import read_table

#: Elements beside the article, and those inside its lines whose text isn't the article's.
OUTSIDE = set("aside dialog footer form head menu nav".split())
UNREAD = set("audio button canvas datalist iframe map meter noscript object progress script select style svg template textarea title video".split())
#: Elements that can hold an article.
BOXES = set("article body center div html main section td".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that begin and end a block of text, besides those above.
BLOCKS = BOXES | OUTSIDE | HEADINGS | set("address blockquote caption dd details dir dl dt fieldset figcaption figure header hgroup hr legend li ol p pre search summary table tbody tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: An element ends open ones of the first set, unless one of the second lies between them.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "dir"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr", "td", "th"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"})),
    "body": ({"head"}, set()),
}
#: Words in the class, id or role of elements beside the article: adverts, notices, menus, comments and the like.
BESIDE = set(
    "ad ads adsense advert advertisement advertisements adverts alert alertdialog banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies disqus footer gdpr "
    "login masthead menu menubar modal nav navbar navigation newsletter notice notices notification overlay pager pagination paywall popup promo promoted promotion recommended related reply replies respond "
    "responses search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
#: Names such as "has-sidebar" tell what else is on the page.
ELSEWHERE = {"has", "with", "no", "without", "is", "hide"}
#: The part of its points that a paragraph passes to the nearest box, the next one out, and so on.
SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
COMMAS = re.compile("[,،、，]")
_CUT_OFF = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _is_beside(tag: str, attributes: dict[str, str | None]) -> bool:
    """Whether an element's names or attributes keep it out of the article."""
    if "hidden" in attributes or _HIDDEN.search(attributes.get("style") or ""):
        return True
    # The id of a heading often repeats its text.
    names = " ".join(filter(None, map(attributes.get, ("class", "role") if tag in HEADINGS else ("class", "role", "id")))).split()
    parts = ([w.lower() for w in _WORDS.findall(name)] for name in names)
    return any(words and words[0] not in ELSEWHERE and not BESIDE.isdisjoint(words) for words in parts)


class Element:
    """An element that matters to the text: a block, or a hidden part of one."""

    __slots__ = ("tag", "parent", "box", "beside", "has_blocks", "points", "length", "linked", "links", "kept")

    def __init__(self, tag: str, parent: Element | None, beside: bool = False):
        self.tag, self.parent, self.beside = tag, parent, beside
        self.box = parent if parent is None or parent.tag in BOXES else parent.box  # the nearest one around it
        self.has_blocks = self.kept = False
        self.points, self.length, self.linked, self.links = 0.0, 0, 0, 0

    @property
    def score(self) -> float:
        return self.points * (1 - self.linked / self.length) if self.length else 0.0


class PageTree(HTMLParser):
    """Elements in page order, parents first, and the blocks of text in them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.stack = [Element("html", None)]
        self.elements = list(self.stack)
        self.open = Counter(["html"])
        self.blocks: list[tuple[Element, str, int, int]] = []
        self.text: list[str] = []
        self.linked = self.links = 0
        self.in_link = False
        # As in browsers, a tag that the end of the page cuts off is no text.
        self.feed(_CUT_OFF.sub("", html))
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            block = next(e for e in reversed(self.stack) if e.tag in BLOCKS)
            self.blocks.append((block, text, min(self.linked, len(text)), self.links))
        self.text.clear()
        self.linked = self.links = 0

    def _pop(self, depth: int) -> None:
        """Close all elements from this depth of the stack on."""
        if any(e.tag in BLOCKS for e in self.stack[depth:]):
            self._end_block()
            self.in_link = False
        self.open.subtract(e.tag for e in self.stack[depth:])
        del self.stack[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.in_link = True
            self.links += 1
        if tag in VOID and tag != "hr":
            return
        beside = tag in OUTSIDE or tag in UNREAD or bool(attrs) and tag not in ("html", "body", "main") and _is_beside(tag, dict(attrs))
        if tag not in BLOCKS:
            if beside or self.stack[-1].tag not in BLOCKS:
                self._push(tag, True)
            return
        if self.open["p"]:
            self._pop(next(i for i in range(len(self.stack) - 1, -1, -1) if self.stack[i].tag == "p"))
        self._end_block()
        if tag in ENDS:
            ended, borders = ENDS[tag]
            depth = None
            if any(self.open[t] for t in ended):
                for i in range(len(self.stack) - 1, 0, -1):
                    if self.stack[i].tag in borders:
                        break
                    if self.stack[i].tag in ended:
                        depth = i
            if depth:
                self._pop(depth)
        if tag == "hr" or tag in ("html", "body") and self.open[tag]:
            return
        if tag in ("article", "main"):
            # A form or a page's header around the article itself isn't beside it.
            for element in reversed(self.stack):
                if element.tag == tag:
                    break
                if tag == "main" or element.tag in ("form", "header"):
                    element.beside = False
        elif tag == "header" and not self.open["article"] and not self.open["main"]:
            beside = True
        self._push(tag, beside)

    def _push(self, tag: str, beside: bool) -> None:
        parent = self.stack[-1]
        parent.has_blocks |= tag in BLOCKS
        self.stack.append(Element(tag, parent, beside))
        self.elements.append(self.stack[-1])
        self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag == "html" or not self.open[tag]:
            if tag in BLOCKS:
                self._end_block()
            return
        depth = next(i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i].tag == tag)
        if tag in BLOCKS:
            self._pop(depth)
        elif not any(e.tag in BLOCKS for e in self.stack[depth:]):
            self._pop(depth)

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].beside:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data)


def _article(tree: PageTree) -> list[str]:
    """Blocks of text in the best box and in the neighbours that belong to it."""
    for element in tree.elements[1:]:
        element.beside |= element.parent.beside
    blocks = [b for b in tree.blocks if not b[0].beside]
    for element, text, linked, links in blocks:
        element.length += len(text)
        element.linked += linked
        element.links += links
        points = 1 + len(COMMAS.findall(text)) + min(len(text) / 100, 3)
        # A box without blocks is a paragraph itself.
        box = element if element.tag in BOXES and (element.has_blocks or not element.parent) else element.box
        for share in SHARES:
            if box:
                box.points += share * points
                box = box.box
    for element in reversed(tree.elements[1:]):
        element.parent.length += element.length
        element.parent.linked += element.linked
        element.parent.links += element.links
    best = max(tree.elements, key=lambda e: e.score)
    inner, outer = best, best
    while outer:
        if outer.tag == "article" or outer.tag == "main" and best.tag != "article":
            best = outer
            break
        outer = outer.parent
    best.kept = True
    for element in tree.elements[1:]:
        if element.parent is best.parent and element is not best:
            if element.tag in BOXES:
                same = best.tag not in ("article", "main") or element.tag == best.tag
                element.kept = same and element.score > inner.score / 5
            elif best.tag not in ("article", "main"):
                element.kept = element.tag in HEADINGS or element.tag == "p" and element.length >= 80 and element.linked < element.length / 4
        elif element.parent.kept:
            # Lists and boxes made of links are menus.
            element.kept = element.links < 3 or element.linked <= element.length / 2 or element.tag not in BOXES | {"ul", "ol", "dl", "table"}
    return [text for element, text, _, _ in blocks if element.kept]


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    return "\n".join(_article(PageTree(html or "")))


def extract_text(pages: DataFrame) -> DataFrame:
    """Put ``text`` and its number of code points, ``n_chars``, in the place of each page's ``html``.

    The text holds the article's blocks (headings, paragraphs, list items, table cells) in page order,
    each on its own line with single spaces.  Menus, headers, footers, sidebars, notices, adverts, forms,
    hidden parts and readers' comments are left out.  A page without such text, or with null ``html``, has an empty
    one.  Repeated rows stay, and columns named like the new ones are replaced.
    """
    pages = pages.drop("text", "n_chars")
    kept = [c for c in pages.columns if c != "html"]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(source, ["html"]):
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in kept} | {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.mapInArrow(batches, pages.select(*kept, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
