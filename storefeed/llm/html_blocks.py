"""Parse an HTML page into text blocks and hash the element subtrees that contain them.

Malformed markup is tolerated: missing end tags are implied and unmatched ones are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Content zones, ordered by how strongly the markup identifies text as main content.
UNMARKED, MAIN, ARTICLE = range(3)

# Void elements, elements that start a text block, and boilerplate elements with no article text.
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = _HEADINGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre section summary table td th tr ul".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)

# Maps a start tag to the elements it implicitly closes when one of them is the innermost open block.
_SIBLINGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_SIBLINGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys([*_HEADINGS, "p"], _HEADINGS)

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
_QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <[!?][^>]*>?
      | <(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """Text between block-level tags, with its enclosing tag, content zone and whether it is mostly links."""

    text: str
    tag: str
    zone: int
    mostly_links: bool


class Subtree(NamedTuple):
    """An element spanning the block range ``[first, end)``. Its hash covers its tags and text."""

    hash: int
    zone: int
    first: int
    end: int


@dataclass(slots=True)
class _Element:
    tag: str
    zone: int = UNMARKED
    hidden: bool = False
    first: int = 0
    content: list[str] = field(default_factory=list)


class Page:
    """A page parsed into ``blocks`` and ``subtrees``, excluding those marked up as boilerplate."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("")]
        self._containers = self._open.copy()
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

        parts = _MARKUP.split(html)
        for text, closing_slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add(text)
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add(parts[-1])
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _add(self, text: str) -> None:
        in_header = self._depths["header"] and self._containers[-1].tag not in _HEADINGS
        if not (self._open[-1].hidden or in_header):
            self._pieces.append(
                unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            self._linked += len(self._pieces[-1]) if self._depths["a"] else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            while self._containers[-1].tag == "p" or self._containers[
                -1
            ].tag in _SIBLINGS.get(tag, ()):
                self._close()
        if tag == "br":
            self._add(" ")
        if (
            tag in _VOID
            or (attributes == "/" or attributes.endswith((" /", '"/', "'/")))
            and tag not in _BLOCKS
        ):
            return
        parent = self._open[-1]
        zone, is_boilerplate = _classify_start_tag(tag, attributes)
        # Treat a nested article as a user comment, and a header outside any content zone as the site header.
        is_boilerplate |= (
            tag == "article"
            and self._depths[tag] > 0
            or tag == "header"
            and parent.zone == UNMARKED
        )
        element = _Element(
            tag,
            max(zone, parent.zone),
            zone != MAIN and (parent.hidden or is_boilerplate),
            len(self.blocks),
        )
        self._open.append(element)
        self._depths[tag] += 1
        if tag in _BLOCKS:
            self._containers.append(element)

    def _end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            self._close()

    def _close(self) -> None:
        element = self._open.pop()
        self._depths[element.tag] -= 1
        if element is self._containers[-1]:
            self._end_block()
            self._containers.pop()
            if element.content:
                # Keep the hash nonzero and within the signed 64-bit range.
                digest = (
                    xxh3_64_intdigest(
                        "\n".join([element.tag, *element.content]).encode(),
                        element.zone,
                    )
                    >> 1
                    | 1
                )
                self._containers[-1].content.append(f" {digest}")
                self.subtrees.append(
                    Subtree(digest, element.zone, element.first, len(self.blocks))
                )

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                container = self._containers[-1]
                container.content.append(text)
                self.blocks.append(
                    Block(
                        text,
                        container.tag,
                        container.zone,
                        2 * self._linked > len(text),
                    )
                )
            self._pieces, self._linked = [], 0


def _classify_start_tag(tag: str, attributes: str) -> tuple[int, bool]:
    """Return a start tag's content zone and whether it marks its element as boilerplate or hidden."""
    zone = {"main": MAIN, "article": ARTICLE}.get(tag, UNMARKED)
    is_boilerplate = tag in _BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body"):
        for name, raw_value in _ATTRIBUTE.findall(attributes.lower()):
            value = raw_value.strip("\"'")
            if name in ("role", "itemprop"):
                zone = max(
                    zone,
                    {"main": MAIN, "article": ARTICLE, "articlebody": ARTICLE}.get(
                        value, UNMARKED
                    ),
                )
            if name in ("class", "id", "role") and tag not in _HEADINGS:
                is_boilerplate |= any(map(_is_boilerplate_name, value.split()))
            is_boilerplate |= (
                name == "hidden"
                or name == "style"
                and "display:none" in value.replace(" ", "")
            )
    return zone, is_boilerplate


def _is_boilerplate_name(name: str) -> bool:
    words = re.split("[-_]+", name.rstrip("0123456789"))
    return _QUALIFIERS.isdisjoint(words) and (
        words[0] in _BOILERPLATE_WORDS or words[-1] in _BOILERPLATE_WORDS
    )
