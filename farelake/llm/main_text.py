"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, weighted up if it has fewer links than the page and down if it has more.
The element with the highest sum of child densities is the top candidate for the main text. The minimum density on the
path from it to the body is the threshold that other subtrees must reach to be included.

Density cannot distinguish a long notice or a user comment from an article, so elements whose markup identifies them
as boilerplate are excluded from the density sums and from the output.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from farelake.llm import dom
from farelake.llm.frames import apply_text_udf

# A subtree away from the top candidate needs several dense children and this fraction of the candidate's density sum.
MIN_SUM_SHARE = 0.3
# A block below the threshold is a link list if it has several links that make up more than this fraction of its text.
MAX_LINK_SHARE = 2 / 3
# A form with a heading and at least this fraction of the page's text is treated as a page wrapper.
MIN_WRAPPER_SHARE = 0.9

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice notices pager pagination popup promo related replies reply "
    "respond search share side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Words after these qualifiers describe an element's contents or topic rather than its role, as in "has-sidebar".
QUALIFIERS = frozenset("category has no tag with without".split())
# Paragraph-level blocks, which hold only part of a text and so cannot be its container.
TEXT_BLOCKS = dom.HEADINGS | frozenset(
    "blockquote br dd dl dt figcaption figure hr li ol p pre ul".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text``, without a shuffle.

    Whitespace within a block is collapsed, and blocks are joined with newlines in document order. Null, empty or
    boilerplate-only HTML yields an empty string. Density ties go to the first element. Pages are processed in full
    regardless of length or depth. Duplicate rows and other columns are preserved, including nulls, except that an
    existing ``text`` column is overwritten. Empty input returns no rows.
    """
    return pages.withColumn("text", main_text("html")).drop("html")


def main_text(html: Column | str) -> Column:
    """Return a column with the main text of each complete HTML page."""
    return apply_text_udf(_extract_text_batch, html, "string")


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, times a log factor that grows as links get rarer. Zero divisors are treated as one."""
    if not chars:
        return 0.0
    tags, safe_link_chars = tags or 1, link_chars or 1
    base = math.log(
        chars / (chars - link_chars or 1) * safe_link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(max(chars / safe_link_chars * tags / (links or 1), 1), base)
    )


class Page:
    """A parsed page with per-element statistics, stored in lists by element index."""

    def __init__(self, html: str):
        self.elements = dom.parse(html)
        self._count()
        self._mark_furniture()
        self._sum_densities()

    def text(self) -> str:
        """Return the text of the selected subtrees, one block per line."""
        path = list(self._path_to_body(self._winner()))
        threshold = min(self.density[index] for index in path)
        roots = self._whole_article(self._select(path, threshold))
        blocks = (
            " ".join(block.split())
            for root in roots
            for block in self._blocks(root, threshold)
        )
        return "\n".join(filter(None, blocks))

    def _count(self) -> None:
        """Count characters, tags and links per subtree, and flag subtrees that contain headings or ``main``."""
        elements = self.elements
        self.own_chars = [
            sum(
                [len(item.strip()) for item in element.content if isinstance(item, str)]
            )
            for element in elements
        ]
        self.chars = self.own_chars[:]
        self.tags, self.link_chars, self.links = ([0] * len(elements) for _ in range(3))
        self.has_headline = [element.tag == "h1" for element in elements]
        self.has_heading = [element.tag in dom.HEADINGS for element in elements]
        self.has_main = [element.tag == "main" for element in elements]
        for element in elements[:0:-1]:
            index, parent = element.number, element.parent
            if element.tag == "a" and "href" in element.attribute_text.lower():
                self.link_chars[index] = self.chars[index]
                self.links[index] += 1
            self.chars[parent] += self.chars[index]
            self.tags[parent] += self.tags[index] + 1
            self.link_chars[parent] += self.link_chars[index]
            self.links[parent] += self.links[index]
            self.has_headline[parent] |= self.has_headline[index]
            self.has_heading[parent] |= self.has_heading[index]
            self.has_main[parent] |= self.has_main[index]

    def _mark_furniture(self) -> None:
        """Flag boilerplate, except article headers and page wrappers (a form, or one named like ``sidebar-left``)."""
        self.furniture, in_article = [False], [False]
        for element in self.elements[1:]:
            index, parent = element.number, element.parent
            has_main_headline = self.has_headline[index] and (
                in_article[parent]
                or (element.tag != "header" and 2 * self.chars[index] > self.chars[0])
            )
            is_exempt = (
                self.has_main[index]
                or has_main_headline
                or (element.tag == "form" and self._wraps_page(index))
            )
            self.furniture.append(
                self.furniture[parent]
                or (not is_exempt and self._declares_furniture(element))
            )
            in_article.append(in_article[parent] or element.tag in ("article", "main"))

    def _wraps_page(self, index: int) -> bool:
        return (
            self.has_heading[index]
            and self.chars[index] >= MIN_WRAPPER_SHARE * self.chars[0]
        )

    def _declares_furniture(self, element: dom.Element) -> bool:
        if element.tag in BOILERPLATE_TAGS:
            return True
        if not element.attribute_text or element.tag == "a":
            return False
        attributes = element.attributes()
        if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
            return True
        # Avoid false positives: heading ids repeat the heading text, and classes in code blocks label syntax.
        if element.tag in dom.HEADINGS or self.elements[element.parent].tag in (
            "pre",
            "code",
        ):
            return False
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        return any(map(_is_boilerplate_name, names.split()))

    def _sum_densities(self) -> None:
        """Compute each element's density, its child density sum, and the highest-scoring container in its subtree."""
        link_ratio = self.link_chars[0] / (self.chars[0] or 1)
        element_counts = zip(self.chars, self.tags, self.link_chars, self.links)
        self.density = [
            composite_density(*counts, link_ratio) for counts in element_counts
        ]
        container_mask = [
            element.tag in dom.BLOCKS and element.tag not in TEXT_BLOCKS
            for element in self.elements
        ]
        # Text directly inside a container counts as one additional child.
        self.density_sum = [
            composite_density(chars, 1, 0, 0, link_ratio) if is_container else -math.inf
            for chars, is_container in zip(self.own_chars, container_mask)
        ]
        content_elements = [
            element
            for element in self.elements[:0:-1]
            if not self.furniture[element.number]
        ]
        for element in content_elements:
            self.density_sum[element.parent] += self.density[element.number]
        self.densest = list(range(len(self.elements)))
        for element in content_elements:
            candidate = self.densest[element.number]
            best = self.densest[element.parent]
            if (self.density_sum[candidate], best) > (
                self.density_sum[best],
                candidate,
            ):
                self.densest[element.parent] = candidate

    def _path_to_body(self, index: int) -> Iterator[int]:
        while index >= 0:
            yield index
            index = self.elements[index].parent

    def _winner(self) -> int:
        """Return the top candidate by density sum, descending through wrappers to the container with the headline."""
        best = self.densest[0]
        while (children := self._children(best)) and not any(
            child.tag in TEXT_BLOCKS for child in children
        ):
            descendant = max(
                (self.densest[child.number] for child in children),
                key=self.density_sum.__getitem__,
            )
            if not self.has_headline[descendant] or self.own_chars[best]:
                break
            best = descendant
        return best

    def _select(self, path: list[int], threshold: float) -> list[int]:
        """Return the top candidate and related content subtrees that meet the threshold, in document order."""
        best, ancestors = path[0], set(path[1:])
        roots, stack = [], [0]
        while stack:
            index = stack.pop()
            children = [child.number for child in reversed(self._children(index))]
            is_dense = self.density[index] >= threshold
            meets_min_sum = (
                self.density_sum[self.densest[index]]
                >= MIN_SUM_SHARE * self.density_sum[best]
            )
            adds_headline = self.has_headline[index] and not self.has_headline[best]
            if index in ancestors:
                stack += children
            elif index == best or (is_dense and self._continues(best, index)):
                roots.append(index)
            elif adds_headline or (
                is_dense and meets_min_sum and not self._is_record_list(index)
            ):
                if self.densest[index] != index:
                    stack += children
                elif is_dense and (
                    adds_headline
                    or sum(self.density[child] >= threshold for child in children) > 1
                ):
                    roots.append(index)
        return roots

    def _children(self, index: int) -> list[dom.Element]:
        """Return the child elements that are not boilerplate."""
        content = self.elements[index].content
        return [
            self.elements[item]
            for item in content
            if isinstance(item, int) and not self.furniture[item]
        ]

    def _is_record_list(self, index: int) -> bool:
        """Return whether most of an element's text is in identically structured children, like comments or teasers."""
        sizes_by_signature = defaultdict(list)
        for child in self._children(index):
            if child.tag not in TEXT_BLOCKS:
                signature = (
                    child.tag,
                    *(grandchild.tag for grandchild in self._children(child.number)),
                )
                sizes_by_signature[signature].append(self.chars[child.number])
        return (
            2
            * sum(sum(sizes) for sizes in sizes_by_signature.values() if len(sizes) > 1)
            > self.chars[index]
        )

    def _continues(self, best_index: int, index: int) -> bool:
        """Return whether a sibling continues the top candidate's text, as a heading, paragraph or similar section."""
        best = self.elements[best_index]
        other = self.elements[index]
        if other.parent != best.parent:
            return False
        same_markup = (other.tag, other.attribute_text) == (
            best.tag,
            best.attribute_text,
        ) and bool(best.attribute_text)
        return (
            same_markup
            or other.tag in TEXT_BLOCKS
            or other.tag == best.tag == "section"
        )

    def _whole_article(self, roots: list[int]) -> list[int]:
        """Replace the selection with the longest ``article`` element that it overlaps, if any."""
        articles = [
            element.number
            for element in self.elements
            if element.tag == "article"
            and not self.furniture[element.number]
            and self._falls_on(roots, element.number)
        ]
        return [max(articles, key=self.chars.__getitem__)] if articles else roots

    def _falls_on(self, roots: list[int], article: int) -> bool:
        """Return whether a selected subtree is inside the article, or contains both the article and its headline.

        Relies on the element indexes within a subtree being consecutive.
        """
        position = bisect_right(roots, article + self.tags[article])
        if not position:
            return False
        root = roots[position - 1]
        return root >= article or (
            self.has_headline[article] and article <= root + self.tags[root]
        )

    def _blocks(self, root: int, threshold: float) -> Iterator[str]:
        """Yield a subtree's text by block, skipping boilerplate and link lists. ``None`` marks a block boundary."""
        fragments: list[str] = []
        stack = [None, *reversed(self.elements[root].content)]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                fragments.append(item)
            elif item is None:
                yield "".join(fragments)
                fragments.clear()
            else:
                boundary = [None] if self.elements[item].tag in dom.BLOCKS else []
                is_excluded = self.furniture[item] or (
                    boundary and self._is_link_list(item, threshold)
                )
                stack += (
                    boundary
                    if is_excluded
                    else [*boundary, *reversed(self.elements[item].content), *boundary]
                )

    def _is_link_list(self, index: int, threshold: float) -> bool:
        mostly_links = (
            self.links[index] > 1
            and self.link_chars[index] > MAX_LINK_SHARE * self.chars[index]
        )
        return mostly_links and self.density[index] <= threshold


def _is_boilerplate_name(name: str) -> bool:
    words = map(str.lower, _NAME_WORD.findall(name))
    return not BOILERPLATE_WORDS.isdisjoint(
        takewhile(lambda word: word not in QUALIFIERS, words)
    )


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array([Page(html).text() for html in pages.to_pylist()], pa.string())
