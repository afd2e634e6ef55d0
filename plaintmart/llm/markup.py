"""Parse HTML into text blocks, each with its path of block-level tags from the root."""

from __future__ import annotations

import re
import string
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Element categories, following the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd figure figcaption caption summary".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "div main article section header footer nav aside form fieldset menu dialog details center hgroup hr "
    "table thead tbody tfoot tr th td".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
DOCUMENT_TAGS = frozenset(("html", "head", "body"))
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "th": {"th", "td", "tr", "tbody"},
    "td": {"th", "td", "tr", "tbody"},
    "tr": {"tr", "tbody"},
    "p": BLOCK_TAGS,
}

# Elements and ARIA roles that are always excluded from the main text, regardless of their ratios.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select label svg template object audio video".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z))
       | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1\s*>|\Z)
       | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
       | <[!?/][^>]*+(?:>|\Z)
       | (.[^<]*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class TagPath:
    """A node in the path tree: a tag, its class and id as ``label``, and whether it contains an ``h1``.

    Elements that share these values and a parent path are merged into one node and counted in ``elements``.
    """

    parent: TagPath | None
    tag: str
    label: str = ""
    has_title: bool = False
    elements: int = 1


class Block(NamedTuple):
    """The text between two block-level tags, with the number of characters inside links."""

    path: TagPath
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    path: TagPath
    block_at: int
    is_link: bool
    is_muted: bool


class Page(NamedTuple):
    """A parsed page: its ``paths``, parents first, and its ``blocks`` in document order."""

    paths: list[TagPath]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse a page in one pass, with no depth limit. Missing end tags are inferred and unmatched ones ignored."""
    parser = _PageParser()
    for _, slash, tag, attributes, text in _TOKEN.findall(html):
        if text:
            parser.text(text)
        elif slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.end_block()
    return _merge_equivalent_paths(parser.page)


def _merge_equivalent_paths(page: Page) -> Page:
    """Merge per-element paths that have the same parent, tag, label and title flag."""
    root, *elements = page.paths
    path_by_element, path_by_key = {root: root}, {}
    for element in elements:
        element.parent = path_by_element[element.parent]
        path = path_by_key.setdefault(
            (element.parent, element.tag, element.label, element.has_title), element
        )
        path.elements += path is not element
        path_by_element[element] = path
    return Page(
        [root, *path_by_key.values()],
        [block._replace(path=path_by_element[block.path]) for block in page.blocks],
    )


class _PageParser:
    def __init__(self) -> None:
        self.page = Page([TagPath(None, "body")], [])
        self._stack = [_OpenElement("", self.page.paths[0], 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def text(self, raw: str) -> None:
        if not self._stack[-1].is_muted:
            self._pieces.append(
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._link_chars += self._stack[-1].is_link and len(
                self._pieces[-1].strip()
            )

    def start(self, tag: str, attribute_text: str) -> None:
        while tag in IMPLICITLY_CLOSED_BY.get(self._stack[-1].path.tag, ()):
            self._close_down_to(self._stack[-1].block_at)
        if tag in BLOCK_TAGS:
            self.end_block()
        elif tag == "br":
            self.text(" ")
        if (
            tag in VOID_TAGS
            or tag in DOCUMENT_TAGS
            or (tag == "svg" and attribute_text.endswith("/"))
        ):
            return

        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attribute_text)
        }
        _, path, block_depth, is_link, is_excluded = self._stack[-1]
        if tag in BLOCK_TAGS:
            path = self._enter(path, tag, attributes)
            block_depth = len(self._stack)
        is_excluded = is_excluded or tag in BOILERPLATE_TAGS or _is_hidden(attributes)
        self._stack.append(
            _OpenElement(
                tag, path, block_depth, is_link or "href" in attributes, is_excluded
            )
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close_down_to(
                next(
                    i
                    for i in reversed(range(len(self._stack)))
                    if self._stack[i].tag == tag
                )
            )
        elif tag in HEADING_TAGS and self._stack[-1].path.tag in HEADING_TAGS:
            self._close_down_to(self._stack[-1].block_at)
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.page.blocks.append(
                Block(self._stack[-1].path, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _close_down_to(self, depth: int) -> None:
        if depth <= self._stack[-1].block_at:
            self.end_block()
        while len(self._stack) > depth:
            self._open_tags[self._stack.pop().tag] -= 1

    def _enter(self, parent: TagPath, tag: str, attributes: dict[str, str]) -> TagPath:
        # Numeric id suffixes distinguish layout containers. Strip them elsewhere so sections or paragraphs share a path.
        tag_id = (
            attributes.get("id", "")
            if tag in ("div", "td")
            else attributes.get("id", "").rstrip(string.digits)
        )
        role = attributes.get("role")
        label = f"{attributes.get('class', '')} {tag_id}"
        element = TagPath(parent, role if role in ("main", "article") else tag, label)
        self.page.paths.append(element)
        node = element if tag == "h1" else None
        while node and not node.has_title:
            node.has_title, node = True, node.parent
        return element


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in BOILERPLATE_ROLES
        or _INVISIBLE.search(attributes.get("style", "")) is not None
    )
