"""Take the main text out of raw HTML pages.

Every paragraph earns points for its length and commas, less the more of it is
link text. It passes them to the elements around it, fewer the further up. The
element with the most points holds the article; siblings that read like it are
kept too. Menus, notices, adverts, forms, comments and the like never count,
unless what looks like one of them is wrapped around the article itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmith.llm.tables import source_table

# elements that hold no article text
LEFT_OUT = frozenset(
    "head title script style noscript template iframe object svg math canvas audio video nav footer aside button select textarea dialog menu".split())
BLOCKS = frozenset(
    "html body main article section header hgroup div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address details summary fieldset form center hr".split()) | LEFT_OUT
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# an opening tag closes these open elements, unless one of the second set lies between
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
}
# words in class or id that mark something other than the article
NOT_ARTICLE = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|site-?header|page-?header|"
    r"cookies?|consent|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|related|recommended|"
    r"comments?|comment-?list|replies|disqus|widget|pagination|pager|toolbar|skip-?link)($|[\s_-])", re.IGNORECASE)
READERS = re.compile(r"(^|[\s_-])(comments?|comment-?list|replies|disqus)($|[\s_-])", re.IGNORECASE)
# an id made of such words alone names a box; with others among them, it comes from a heading, as in "related-work"
BOX_ID = re.compile(
    r"([\s_-]|\d|ads?|adverts?|sponsor(s|ed)?|promo|banner|nav|menu|sidebar|footer|cookies?|newsletter|subscribe|signup|login|search|share|social|related|"
    r"recommended|comments?|replies|disqus|posts?|articles?|stories|links?|list|box|block|area|section|wrapper|container|form)+", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
ARTICLE = frozenset(["article", "main"])
SIBLING_SHARE = 0.2  # of the best element's points, for a sibling to be kept
SPACE = re.compile(r"\s+")


class Block:
    """Text between two block borders, its letters inside links, and the element around it."""

    def __init__(self, element: int):
        self.element, self.parts, self.linked = element, [], 0


class Page(HTMLParser):
    """Elements of a page as a tree, and its text blocks in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.out = [-1], ["html"], [False]
        self.marks, self.doubtful = [""], [False]  # class and id, and whether they or the tag speak against the element
        self.open, self.link = [0], False
        self.blocks = [Block(0)]
        self.feed(html)
        self.close()

    def _border(self) -> None:
        if self.blocks[-1].parts:
            self.blocks.append(Block(self.open[-1]))
        else:
            self.blocks[-1].element = self.open[-1]

    def _close(self, tags: set[str], within: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[depth]]
            if tag in tags:
                del self.open[depth:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.link = True
        elif tag == "br":
            self.handle_data(" ")
        if tag not in BLOCKS:
            return
        self._close({"p"}, BLOCKS - {"p"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag == "body":
            self._close({"head"}, set())
        if tag not in VOID:
            given = dict(attrs)
            role = (given.get("role") or "").lower()
            marks = "" if tag in HEADINGS else f"{given.get('class') or ''} {self._box_id(tag, given.get('id') or '')}"
            out = tag in LEFT_OUT or "hidden" in given or role in ROLES
            # a header belongs to the page unless it stands inside the article
            out = out or (tag == "header" and not any(self.tag[i] in ARTICLE for i in self.open))
            self.parent.append(self.open[-1])
            self.tag.append(tag)
            self.out.append(out or self.out[self.open[-1]])
            self.marks.append(marks)
            self.doubtful.append("form" in (tag, role) or (tag not in ("html", "body", *ARTICLE) and bool(NOT_ARTICLE.search(marks))))
            self.open.append(len(self.tag) - 1)
        self._border()

    def _box_id(self, tag: str, name: str) -> str:
        """An element's id if it can name a box. Sections of a stated article often have their heading's words as id."""
        if tag == "section" and any(self.tag[i] in ARTICLE for i in self.open) and not BOX_ID.fullmatch(name):
            return ""
        return name

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        elif tag in BLOCKS:
            self._close({tag}, {"article", "body"} - {tag})
            self._border()

    def handle_data(self, data: str) -> None:
        if not self.out[self.open[-1]]:
            self.blocks[-1].parts.append(data)
            self.blocks[-1].linked += len(data.strip()) * self.link


def _own_points(text: str, links: int) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(links / len(text), 1))


def _set_aside(page: Page, blocks: list[tuple[int, str, int]]) -> list[bool]:
    """Which elements are in a form or box that is not the article's.

    A doubtful element counts after all if it is around the main element or the
    only article, or has more points than all that is left without it.
    Readers' comments are often longer than the article, so they need far more.
    """
    elements, kept = range(len(page.tag)), set()

    def aside() -> list[bool]:
        out: list[bool] = []
        for i in elements:
            out.append((page.doubtful[i] and i not in kept) or (i > 0 and out[page.parent[i]]))
        return out

    out = aside()
    if not any(out):
        return out
    points, worth = [(element, _own_points(text, links)) for element, text, links in blocks], [0.0] * len(page.tag)
    for at, own in points:
        while at >= 0:
            worth[at] += own
            at = page.parent[at]
    homes = [i for i in elements if page.tag[i] == "main" and worth[i]]
    if not homes:
        articles = [i for i in elements if page.tag[i] == "article" and worth[i] and not NOT_ARTICLE.search(page.marks[i])]
        homes = [i for i in articles if not out[i]] or (articles if len(articles) == 1 else [])
    within: list[bool] = []
    for i in elements:
        within.append(not homes or i in homes or (i > 0 and within[page.parent[i]]))
    for at in homes:
        while at >= 0:
            kept.add(at)
            at = page.parent[at]
    while True:
        out = aside()
        left = sum(own for element, own in points if within[element] and not out[element])
        wrappers = [
            i for i in elements if page.doubtful[i] and within[i] and i not in kept and not out[page.parent[i]]
            and worth[i] > left * (1 / SIBLING_SHARE if READERS.search(page.marks[i]) else 1)]
        if not wrappers:
            return out
        kept.add(max(wrappers, key=lambda i: worth[i]))


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty if the page has none."""
    page = Page(html or "")
    blocks = [(b.element, text, b.linked) for b in page.blocks if (text := SPACE.sub(" ", "".join(b.parts)).strip())]
    aside = _set_aside(page, blocks)
    blocks = [b for b in blocks if not aside[b[0]]]
    points, length, linked = ([0.0] * len(page.tag) for _ in range(3))
    for element, text, links in blocks:
        own = _own_points(text, links)
        at, share = element if page.tag[element] not in ("p", "pre", "blockquote") else page.parent[element], 1.0
        while at >= 0:
            points[at] += own * share
            at, share = page.parent[at], share / 2
        at = element
        while at >= 0:
            length[at] += len(text)
            linked[at] += links
            at = page.parent[at]
    if not blocks:
        return ""
    best = max(range(len(points)), key=lambda i: (points[i] * (1 - linked[i] / max(length[i], 1)), -i))
    around, at = [], best
    while at > 0:
        around += [at] if page.tag[at] in ARTICLE else []
        at = page.parent[at]
    stated = bool(around)  # the page itself says where the article begins and ends
    if stated:
        # an article may hold others, and a page may tell its text in several
        whole = next((i for i in reversed(around) if page.tag[i] == "article"), around[0])
        kept = {whole} | {
            i for i in range(1, len(points)) if page.parent[i] == page.parent[whole] and page.tag[i] == page.tag[whole] == "article"
            and points[i] >= SIBLING_SHARE * points[whole]}
    else:
        kept = {best} | {
            i for i in range(1, len(points)) if page.parent[i] == page.parent[best] and length[i]
            and (points[i] >= SIBLING_SHARE * points[best] or (page.tag[i][0] in "hp" and linked[i] < 0.5 * length[i]))}

    def inside(element: int) -> bool:
        while element >= 0:
            if element in kept:
                return True
            if not stated and page.tag[element] in ("ul", "ol") and linked[element] > 0.8 * length[element]:
                return False  # a list of links, most likely a menu
            element = page.parent[element]
        return False

    return "\n".join(text for element, text, _ in blocks if inside(element))


def _extract(n_columns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in batch.schema.names[:n_columns]} | {
                "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return run


def extract_main_text(pages: DataFrame) -> DataFrame:
    """pages without html, with text, the article's blocks joined by newlines, and n_chars, its code points.

    A null or empty page, or one without an article, gives an empty text. Every
    row is kept; columns already named text or n_chars are replaced.
    """
    pages = pages.drop("text", "n_chars")
    others = [c for c in pages.columns if c != "html"]
    schema = T.StructType([*pages.select(*others).schema.fields, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return pages.select(*others, "html").mapInArrow(_extract(len(others)), schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(source_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
