"""Main text of web pages by two passes over their text blocks.

A page is cut into blocks at its block-level tags.  The first pass decides
blocks on their own: what lies in navigation, advertising or similar areas and
what consists mostly of links is clutter; long blocks, and blocks of medium
length in which stop words are dense, are text.  Short blocks stay open.  In
the second pass they take the label of the nearest decided block, looking
inside their own area of the page first.  On a page where no block is decided
to be text, short blocks outside the clutter are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Common words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from has have he her his if in is it its no not of on or she so that the
    their they this to was we were what when which who will with would you
    aber als am an auch auf aus bei bin bis das dass dem den der des die ein eine einem einen einer er es für hat ich
    im in ist mit nach nicht noch nur oder sich sie sind so über um und uns unter vom von vor war wenn wie wir zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou où par pas plus
    pour qu que qui sa se ses son sont sur un une vous y
    al como con de del donde el ella en entre era es esta este esto está fue ha la las le lo los más me mi muy no nos o
    para pero por que se ser si sin sobre son su sus también un una uno y ya""".split()
)
#: Elements whose text is never shown or never part of the page's text.
SILENT = frozenset(
    "script style noscript template head title svg math textarea select datalist option button iframe object".split()
)
#: Elements that hold clutter, and words in class, id or role that mark such an area.
CLUTTER = frozenset("nav footer aside form menu dialog".split())
CLUTTER_NAMES = re.compile(
    r"(?:^|(?<=[\s_-]))(ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|complementary|contentinfo|"
    r"consent|cookies?|disqus|dialog|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|"
    r"promo|related|replies|respond|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?=$|[\s_-])"
)
TEXT_AREAS = frozenset(("article", "main"))
#: Part of a name, or being a form, says nothing about an element that holds this share of the page's text, or the smaller
#: share and the main part or heading of the page: wrappers of whole pages are named after what they contain.
ALL_TEXT, MOST_TEXT = 0.9, 0.5
#: Elements that end a block where they begin and end.
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What may stand in a page's head; any other element, and text, ends a head that is still open.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Blocks that do not end an open paragraph where they begin.
IN_PARAGRAPH = frozenset("body caption html legend tbody td tfoot th thead tr".split())
_CELLS, _SECTIONS = frozenset(("caption", "td", "th")), frozenset(("tbody", "tfoot", "thead"))
_TABLE = frozenset(("table", "template"))
_NOT_IN_ITEM = (BLOCKS | SILENT) - {"address", "div", "p"}
#: Start tags that end open elements whose end tags may be left out: those elements, and the areas not left for them.
ENDS = {
    "li": (frozenset(("li",)), _NOT_IN_ITEM - {"li"}),
    **dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd")), _NOT_IN_ITEM - {"dt", "dd"})),
    **dict.fromkeys(("td", "th"), (_CELLS, _TABLE)),
    "tr": (_CELLS | {"tr"}, _TABLE),
    **dict.fromkeys(_SECTIONS, (_CELLS | _SECTIONS | {"tr"}, _TABLE)),
}
LONG, MEDIUM = 200, 60
MOST_LINKS, LEAST_STOP_WORDS = 0.5, 0.2
_SPACE, _WORD = re.compile(r"\s+"), re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """One block of text and what the first pass judges it by."""

    text: str
    linked: int
    area: int
    in_text_area: bool
    in_clutter: bool
    named: tuple[int, ...] = ()  # the elements around it that only part of their name, or being a form, makes clutter

    def label(self) -> bool | None:
        """True for text, False for clutter, None if too short to tell."""
        if self.in_clutter or self.linked > MOST_LINKS * len(self.text):
            return False
        if len(self.text) >= LONG:
            return True
        if len(self.text) >= MEDIUM:
            words = _WORD.findall(self.text.lower())
            if sum(word in STOP_WORDS for word in words) >= LEAST_STOP_WORDS * len(words) > 0:
                return True
        return None


@dataclass
class _Open:
    tag: str
    area: int
    in_text_area: bool
    in_clutter: bool
    silent: bool
    named: tuple[int, ...] = ()


class _Blocks(HTMLParser):
    """Cuts a page into blocks; end tags close the nearest open element of their name.

    Elements whose end tags may be left out also end where HTML implies it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Open("", 0, False, False, False)]
        self._areas = self._links = self._linked = self._named = 0
        self._with_heading: set[int] = set()
        self._parts: list[str] = []

    def end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self._parts)).strip()
        if text:
            top = self._open[-1]
            self.blocks.append(Block(text, self._linked, top.area, top.in_text_area, top.in_clutter, top.named))
        self._parts, self._linked = [], 0

    def judge_names(self) -> None:
        """Mark the blocks inside named elements as clutter, except inside those that hold most of the page."""
        total, sizes = 0, dict.fromkeys(range(1, self._named + 1), 0)
        for block in self.blocks:
            if not block.in_clutter:
                total += len(block.text)
                for element in block.named:
                    sizes[element] += len(block.text)
        least = lambda element: MOST_TEXT if element in self._with_heading else ALL_TEXT
        clutter = {element for element, size in sizes.items() if size < least(element) * total}
        for block in self.blocks:
            block.in_clutter |= not clutter.isdisjoint(block.named)

    def end_implied(self, tag: str) -> None:
        """Close what the start tag ``tag`` ends without an end tag."""
        if self._open[-1].tag == "head" and tag not in IN_HEAD:
            self._open.pop()
        if tag in ENDS:
            ended, areas = ENDS[tag]
            first = len(self._open)
            for i in range(len(self._open) - 1, 0, -1):
                if self._open[i].tag in areas:
                    break
                if self._open[i].tag in ended:
                    first = i
            del self._open[first:]
        if tag in BLOCKS and tag != "div":
            first = next((i for i, element in enumerate(self._open) if element.tag == "button"), len(self._open))
            del self._open[first:]
        if self._open[-1].tag == "p" and tag in BLOCKS and tag not in IN_PARAGRAPH:
            self._open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.end_implied(tag)
        if tag == "br":
            self._parts.append("\n")
        if tag == "a":
            self._links += 1
        if tag in VOID or tag == "a" or (tag not in BLOCKS and tag not in SILENT):
            return
        top = self._open[-1]
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        if tag in ("h1", "main"):
            self._with_heading.update(top.named)
        in_text = top.in_text_area or tag in TEXT_AREAS
        clutter = tag in CLUTTER - {"form"} or (tag == "header" and not in_text)
        if tag not in ("html", "body", *TEXT_AREAS):
            names = set(CLUTTER_NAMES.findall(named)) - ({"header"} if top.in_text_area else set())
            clutter = clutter or not names.isdisjoint(named.split())
        else:
            names = set()
        by_name = not clutter and (tag == "form" or bool(names))  # part of a name, as in "no-sidebar"
        self._named += by_name
        new_area = clutter or by_name or tag in TEXT_AREAS
        self._areas += new_area
        self._open.append(_Open(tag, self._areas if new_area else top.area, in_text, top.in_clutter or clutter,
                                top.silent or tag in SILENT, (*top.named, self._named) if by_name else top.named))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if tag == "a":
            self._links = max(0, self._links - 1)
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag == tag:
                del self._open[i:]
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "head" and data.strip():
            self._open.pop()
        if not self._open[-1].silent:
            self._parts.append(data)
            if self._links:
                self._linked += len(data.strip())


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in page order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    parser.judge_names()
    return parser.blocks


def _nearest(labels: list[bool | None], areas: list[int]) -> list[bool | None]:
    """For each position the label of the nearest decided one of its own area, else of any; text wins ties."""
    by_any, by_area = [[(len(labels) + 1, False)] * len(labels) for _ in range(2)]
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last: dict[int | None, int] = {}
        for i in order:
            if labels[i] is not None:
                last[None] = last[areas[i]] = i
            for found, key in ((by_any, None), (by_area, areas[i])):
                if key in last:
                    near = (abs(i - last[key]), not labels[last[key]])
                    found[i] = min(found[i], near) if found[i][0] <= len(labels) else near
    return [None if a[0] > len(labels) and b[0] > len(labels) else not (a if a[0] <= len(labels) else b)[1]
            for a, b in zip(by_area, by_any)]


def main_text(html: str) -> str:
    """The page's text blocks joined by empty lines."""
    blocks = page_blocks(html)
    labels = [block.label() for block in blocks]
    first_labels = set(labels)
    decided = {block.area for block, label in zip(blocks, labels) if label is not None}
    for i, block in enumerate(blocks):
        if labels[i] is None and (True not in first_labels or block.in_text_area and block.area not in decided):
            labels[i] = True
    near = _nearest(labels, [block.area for block in blocks])
    return "\n\n".join(b.text for b, own, other in zip(blocks, labels, near) if (other if own is None else own))


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with the HTML replaced by ``text``, its main text; empty for NULL, empty and text-free pages.

    A column ``text`` that the pages have already is replaced.
    """
    pages = pages.drop("text") if html_column != "text" else pages
    at = pages.columns.index(html_column)
    schema = T.StructType([f for f in pages.schema if f.name != html_column] + [T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py() or "") for html in batch.column(at)], pa.string())
            others = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*others, texts], names=schema.names)

    return pages.mapInArrow(extract, schema)
