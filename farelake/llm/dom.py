"""Parse HTML into a tree of visible elements in linear time, even for malformed or deeply nested markup."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements. All others, including unknown tags, are treated as inline.
BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)

# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Document-level tags are skipped; the root of the tree already represents the body.
_DOCUMENT_TAGS = frozenset("html head body base link meta".split())
# Open elements that each block start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr", "caption"},
    **dict.fromkeys(
        ("tbody", "tfoot"), {"td", "th", "tr", "caption", "thead", "tbody"}
    ),
    **dict.fromkeys(HEADINGS, HEADINGS),
}
_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<unseen>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]) .*? (?:</(?P=unseen)\b[^>]*+>?|\Z)
      | (?P<end>/?) (?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


class Element:
    """An HTML element. ``content`` holds its text nodes and the document-order indices of its child elements."""

    def __init__(self, tag: str, attribute_text: str, index: int, parent_index: int):
        self.tag = tag
        self.attribute_text = attribute_text
        self.number = index
        self.parent = parent_index
        self.content: list[str | int] = []

    def attributes(self) -> dict[str, str]:
        """Return the attributes keyed by lowercase name."""
        return {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(self.attribute_text)
        }


def parse(html: str) -> list[Element]:
    """Return the elements in document order, body first. Comments, scripts, styles and the title are skipped.

    Character references are decoded. Missing end tags are inferred, and unmatched end tags are ignored.
    """
    builder, pos = _TreeBuilder(), 0
    for match in _MARKUP.finditer(html):
        builder.add_text(html[pos : match.start()])
        pos = match.end()
        _, is_end_tag, tag, attribute_text = match.groups()
        if tag and (tag := tag.lower()) not in _DOCUMENT_TAGS:
            if is_end_tag:
                builder.end(tag)
            else:
                builder.start(tag, attribute_text)
    builder.add_text(html[pos:])
    return builder.elements


class _TreeBuilder:
    """Incremental tree builder that tracks the stack of open elements and the depths of open blocks and tags."""

    def __init__(self) -> None:
        self.elements = [Element("body", "", 0, -1)]
        self.path = self.elements[:]
        self.block_depths = [0]
        self.tag_depths: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        if text:
            self.path[-1].content.append(_decode_entities(text))

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCKS and tag != "br":
            while (
                block := self.path[self.block_depths[-1]].tag
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self._cut(self.block_depths[-1])
        elif tag == "a":
            self.end(tag)
        element = Element(tag, attribute_text, len(self.elements), self.path[-1].number)
        self.elements.append(element)
        self.path[-1].content.append(element.number)
        if tag in _VOID_TAGS or (
            tag in ("svg", "math") and attribute_text.endswith("/")
        ):
            return
        if tag in BLOCKS:
            self.block_depths.append(len(self.path))
        self.tag_depths[tag].append(len(self.path))
        self.path.append(element)

    def end(self, tag: str) -> None:
        """Close the innermost open element with this tag. An inline end tag cannot close a block nested inside it."""
        depths = self.tag_depths[tag]
        if depths and (tag in BLOCKS or depths[-1] > self.block_depths[-1]):
            self._cut(depths[-1])

    def _cut(self, depth: int) -> None:
        while len(self.path) > depth:
            self.tag_depths[self.path.pop().tag].pop()
        while self.block_depths[-1] >= depth:
            self.block_depths.pop()


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integer strings with thousands of digits. Such a reference is not a valid code point anyway.
        return unescape(re.sub(r"&#[0-9]{100,};?", "�", text))
