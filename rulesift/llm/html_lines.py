"""Parse HTML into lines of visible text, each classified by its surrounding markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


class Zone(IntEnum):
    """Page region of a line. An element inherits its parent's zone unless its own ranks higher."""

    PLAIN = 0
    MAIN = 1
    ARTICLE = 2
    FURNITURE = 3
    INVISIBLE = 4


class Line(NamedTuple):
    text: str
    zone: Zone
    is_prose: bool


# Standard HTML elements, grouped by rendering and purpose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "iframe noscript object script select style svg template title".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav textarea".split()
)
_PROSE_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre td th".split())
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """address article aside body br caption center details dialog div dl fieldset figcaption figure
    footer form header hr main menu nav ol section summary table tr ul""".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe
    widget""".split()
)
_LAYOUT_HINT = re.compile(r"\b(?:has|with|no)[-_]\S+")
_WORD = re.compile(r"[a-z]+")

# Very long numeric references can exceed Python's int conversion limit and are invalid anyway.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{1000,};?")


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: Zone
) -> Zone:
    style = (attributes.get("style") or "").replace(" ", "")
    is_hidden = "hidden" in attributes or "display:none" in style
    if parent_zone == Zone.INVISIBLE or tag in _INVISIBLE_TAGS or is_hidden:
        return Zone.INVISIBLE
    if tag == "main" or attributes.get("role") == "main":
        return Zone.ARTICLE if parent_zone == Zone.ARTICLE else Zone.MAIN
    if tag in _BOILERPLATE_TAGS or (tag == "header" and parent_zone == Zone.PLAIN):
        return Zone.FURNITURE
    if attributes and tag not in ("html", "body"):
        labels = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        if not _BOILERPLATE_KEYWORDS.isdisjoint(
            _WORD.findall(_LAYOUT_HINT.sub("", labels.lower()))
        ):
            return Zone.FURNITURE
    return max(parent_zone, Zone.ARTICLE) if tag == "article" else parent_zone


class _Element(NamedTuple):
    tag: str
    zone: Zone
    is_prose: bool
    is_link: bool


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._open = [_Element("", Zone.PLAIN, False, False)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []

    def end_line(self) -> None:
        text_elements = [element for text, element in self._pieces if text.strip()]
        if text_elements:
            # Drop inline boilerplate, such as a button or ad, but keep the rest of the line.
            primary = next(
                (el for el in text_elements if el.zone != Zone.FURNITURE),
                text_elements[0],
            )
            max_zone = max(primary.zone, Zone.ARTICLE)
            text = "".join(
                text for text, element in self._pieces if element.zone <= max_zone
            )
            is_link = (
                all(element.is_link for element in text_elements)
                and not self._n_open["h1"]
            )
            zone = (
                Zone.FURNITURE
                if is_link and primary.zone < Zone.ARTICLE
                else primary.zone
            )
            self.lines.append(
                Line(" ".join(text.split()), zone, primary.is_prose and not is_link)
            )
        self._pieces.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self._close("p")
            if tag in _PROSE_TAGS and tag == self._open[-1].tag and tag != "blockquote":
                self._close(tag)
        if tag not in _VOID_TAGS:
            parent = self._open[-1]
            zone = _classify_zone(tag, dict(attrs), parent.zone)
            is_prose = parent.is_prose or tag in _PROSE_TAGS
            is_link = parent.is_link or tag == "a"
            self._open.append(_Element(tag, zone, is_prose, is_link))
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        while self._n_open[tag]:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1].zone != Zone.INVISIBLE:
            self._pieces.append((data, self._open[-1]))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may reject it."""
        return self.parse_bogus_comment(i, report)


def extract_visible_lines(html: str) -> list[Line]:
    """Return one line per block or line break, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
    parser.close()
    parser.end_line()
    return parser.lines
