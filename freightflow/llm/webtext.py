"""The main text of web pages.

A page is read as a sequence of blocks: headings, paragraphs, list items and
the like.  They are sorted in two passes.  The first decides what a block shows
by itself: navigation is made of links, and prose is long and full of words
such as *the* and *of*.  Most headings and short paragraphs show neither.  The
second pass gives them the label of the nearest blocks that were decided,
looking first at those in the same part of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Words that hold sentences together, in languages that are common on the web.
STOP_WORDS = frozenset(
    # English
    "a an and are as at be been but by for from had has have he her his i if in is it its not of on or our she "
    "so that the their they this to was we were which will with would you your "
    # German
    "als am auch auf aus bei das dem den der des die durch ein eine einem einen einer er es für hat ich im ist "
    "mit nach nicht noch nur oder sich sie sind und von war wie wird zu zum zur über "
    # French
    "au aux avec ce ces cette dans de des du elle en est et il la le les leur mais ne on ou par pas pour que qui "
    "sa se ses son sont sur un une "
    # Spanish and Portuguese
    "al como con da del do dos el em es esta la las lo los más mas não no nos o os para pero por que se su sus "
    "um uma un una y "
    # Italian and Dutch
    "che di e gli i il nel non per più sono della dat een en het ik met niet te van voor zijn".split()
)

#: Elements that begin and end a block.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre search section summary table tbody "
    "td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
UNSEEN = frozenset(
    "audio button canvas datalist iframe math noscript object script select style svg template textarea title video".split()
)
#: Elements that end when one of the others begins beside them.
BESIDE = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
#: Elements that do not let those inside them be ended from outside.
HOLDERS = frozenset("article aside body div dl footer form header main nav ol section table ul".split())

#: Elements and roles beside the main text.  A header inside an article belongs to it.
ASIDE = frozenset("aside dialog fieldset footer form header nav search".split())
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
#: Class names and ids of parts beside the main text.
ASIDE_NAMES = re.compile(
    r"(?<![a-z])(ads?|banner|footer|header|login|masthead|menu|modal|nav|notice|pager|popup|promo|related|replies"
    r"|respond|share|signup|social|toolbar|widget)(?![a-z])"
    r"|advert|breadcrumb|comment|consent|cookie|disclaimer|disqus|navbar|navigation|newsletter|pagination|sidebar"
    r"|sponsor|subscri"
)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

#: Share of a block's characters in links from which it is navigation, and up to which it can be prose.
LINKS, FEW_LINKS = 0.8, 0.3
#: Characters and share of stop words from which a block is prose.
LONG, PROSE = 80, 0.1


@dataclass
class Block:
    """One block of a page."""

    text: str
    link_chars: int
    #: The element that holds the block, numbered in page order.
    part: int
    #: Whether the block is inside an article or the main part of the page.
    in_article: bool
    #: Whether the block stands beside the main text, by its elements and their names.
    beside: bool
    main: bool | None = None

    def decide(self) -> None:
        """First pass: what the block shows by itself."""
        chars = len(self.text) - self.text.count(" ")
        links = self.link_chars / chars
        if self.beside or links > LINKS:
            self.main = False
        elif len(self.text) >= LONG and links <= FEW_LINKS:
            words = re.findall(r"[^\W\d_]+", self.text.lower())
            if sum(word in STOP_WORDS for word in words) >= PROSE * max(len(words), 1):
                self.main = True


@dataclass
class _Open:
    """An open element with what holds for everything in it."""

    tag: str
    part: int = 0
    link: bool = False
    unseen: bool = False
    in_article: bool = False
    beside: bool = False


@dataclass
class _Reader(HTMLParser):
    """Reads a page into blocks, with open elements ended as browsers do."""

    blocks: list[Block] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._open = [_Open("")]
        self._tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._parts = 0
        self._articles = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._end("p", until=HOLDERS)
            for other in BESIDE.get(tag, ()):
                self._end(other, until=HOLDERS)
        elif tag == "br":
            self._texts.append(" ")
        elif tag == "a":
            self._end("a", until=HOLDERS)
        if tag in VOID:
            return
        outer = self._open[-1]
        new = _Open(tag, outer.part, outer.link or tag == "a", outer.unseen or tag in UNSEEN, outer.in_article, outer.beside)
        if tag in HOLDERS:
            self._parts += 1
            new.part = self._parts
        given = {name: value or "" for name, value in attrs}
        role = given.get("role", "").lower()
        names = f"{given.get('class', '')} {given.get('id', '')}".lower()
        named_aside = role in ASIDE_ROLES or bool(tag not in ("html", "body") and ASIDE_NAMES.search(names))
        if (tag in ("article", "main") or role in ("article", "main")) and not named_aside:
            # Some pages wrap everything in a form or in a part named after its sidebar.
            new.beside = outer.beside and self._articles > 0
            new.in_article = True
            self._articles += 1
        elif named_aside or "hidden" in given or HIDDEN.search(given.get("style", "")):
            new.beside = True
        elif tag in ASIDE:
            new.beside = outer.beside or not (tag == "header" and outer.in_article)
        self._open.append(new)
        self._tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash does not end an element in HTML.
        self.handle_starttag(tag, attrs)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # HTML has no marked sections: they are comments that end with the tag.
        return self.parse_bogus_comment(i)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._end(tag, until=frozenset() if tag in HOLDERS else HOLDERS)

    def _end(self, tag: str, until: frozenset[str]) -> None:
        """End the innermost open ``tag`` and all in it, unless an element of ``until`` comes before it."""
        if not self._tags[tag]:
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag == tag:
                self._tags.subtract(element.tag for element in self._open[i:])
                del self._open[i:]
                return
            if self._open[i].tag in until:
                return

    def handle_data(self, data: str) -> None:
        inner = self._open[-1]
        if inner.unseen:
            return
        self._texts.append(data)
        if inner.link:
            self._link_chars += len("".join(data.split()))
        self._place = inner

    def _end_block(self) -> None:
        text = " ".join("".join(self._texts).split())
        if text:
            place = self._place
            self.blocks.append(Block(text, self._link_chars, place.part, place.in_article, place.beside))
        self._texts, self._link_chars = [], 0

    def close(self) -> None:
        super().close()
        self._end_block()


def page_blocks(html: str | None) -> list[Block]:
    """All blocks of a page in order, with ``main`` telling which belong to the main text."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    blocks = reader.blocks
    # Where a page says what its article is, nothing else is.
    if any(block.in_article and not block.beside for block in blocks):
        for block in blocks:
            block.beside |= not block.in_article
    for block in blocks:
        block.decide()
    _inherit(blocks)
    return blocks


def _inherit(blocks: list[Block]) -> None:
    """Second pass: undecided blocks take the label of their nearest decided neighbours.

    These are the ones before and after in the same part of the page, or else
    in the whole page.  A block between main text and links is main text.
    Blocks that stand beside the text by their elements say nothing about their
    neighbours.  If no block shows that it is
    main text, all that are undecided are.
    """
    found = any(block.main for block in blocks)
    nearest: list[dict[bool, list[bool]]] = [{True: [], False: []} for _ in blocks]
    for step in (1, -1):
        last: dict[int | None, bool] = {}
        for block, neighbours in list(zip(blocks, nearest, strict=True))[::step]:
            if block.main is None:
                for part in (block.part, None):
                    if part in last:
                        neighbours[part is not None].append(last[part])
            elif not block.beside:
                last[block.part] = last[None] = block.main
    for block, neighbours in zip(blocks, nearest, strict=True):
        if block.main is None:
            block.main = not found or any(neighbours[True] or neighbours[False])


def main_text(html: str | None) -> str:
    """The blocks of the main text, separated by empty lines."""
    return "\n\n".join(block.text for block in page_blocks(html) if block.main)


def extract_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every whole page.

    The text is empty if a page has none or is null.  Repeated rows and rows
    without an id are read like any others; other columns are left out.
    """

    @arrow_udf("string")
    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([main_text(html.as_py()) for html in batch], pa.string())

    return pages.select("page_id", "url", extract(F.col("html")).alias("text"))
