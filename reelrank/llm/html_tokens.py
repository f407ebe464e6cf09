"""Parse HTML into a tree of block elements and text nodes, tolerating unclosed tags."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple, TypeVar

TEXT = "#text"

_Node = TypeVar("_Node")

# Block-level HTML elements, grouped by role. All other elements are treated as inline, and only their text is kept.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FLOW_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
LAYOUT_TAGS = frozenset(
    "center details div fieldset hgroup section table tbody td tfoot th thead tr".split()
)
LANDMARK_TAGS = frozenset(
    "article aside dialog footer form header main menu nav".split()
)
_BLOCK_TAGS = FLOW_TAGS | LAYOUT_TAGS | LANDMARK_TAGS
# Elements that are skipped because their content is not prose.
_SKIPPED_TAGS = "audio button canvas iframe noscript object script select style svg template textarea title video".split()
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_END_TAGS = {
    name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in _SKIPPED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Block(NamedTuple):
    """An element with its ``children``, or a text node whose ``text`` has ``link_chars`` characters inside links.

    An element's label is its tag followed by its id, classes and role, separated by dots, with hyphens between the
    words of each name. A stub is a placeholder for the page region whose index is ``region``.
    """

    label: str
    children: list[Block]
    text: str = ""
    link_chars: int = 0
    region: int = 0

    def texts(self) -> Iterator[Block]:
        """Iterate over the text nodes in this subtree, in document order."""
        return (block for _, block in preorder(self) if block.text)

    def outline(self) -> list[tuple[int, str]]:
        """Return the structure of this subtree as ``(depth, label)`` pairs."""
        return [(depth, block.label) for depth, block in preorder(self)]


def preorder(root: _Node) -> Iterator[tuple[int, _Node]]:
    """Yield ``(depth, node)`` pairs in document order. Traverses ``children`` iteratively, so there is no depth limit."""
    yield 0, root
    stack = [iter(root.children)]
    while stack:
        for node in stack[-1]:
            yield len(stack), node
            if node.children:
                stack.append(iter(node.children))
                break
        else:
            stack.pop()


def tag_of(label: str) -> str:
    """Return the tag name at the start of a label."""
    return label.partition(".")[0]


def parse_page(markup: str) -> Block:
    """Parse a page into a block tree, decoding HTML entities, collapsing whitespace and dropping empty elements."""
    stack = [Block("page", [])]
    open_tags = ["page"]
    open_counts = defaultdict(int)
    text_parts, link_chars, in_link = [], 0, False

    def close_element() -> str:
        if (block := stack.pop()).children:
            stack[-1].children.append(block)
        open_counts[open_tags[-1]] -= 1
        return open_tags.pop()

    for text, is_closing, tag, attributes in _tokenize(markup):
        if text:
            text_parts.append(text := html.unescape(text))
            link_chars += len(text) * in_link
        if tag == "a":
            in_link = not is_closing and "href" in attributes.lower()
        elif tag == "br":
            text_parts.append(" ")
        elif tag in _BLOCK_TAGS or tag in ("hr", ""):
            if text_parts and (block_text := " ".join("".join(text_parts).split())):
                stack[-1].children.append(
                    Block(TEXT, [], block_text, min(link_chars, len(block_text)))
                )
                in_link &= not is_closing
            text_parts, link_chars = [], 0
            if is_closing:
                while open_counts[tag] and close_element() != tag:
                    pass
            elif tag in _BLOCK_TAGS:
                while (
                    (open_tag := open_tags[-1]) == "p"
                    or open_tag in HEADING_TAGS
                    or open_tag in _IMPLIED_END_TAGS.get(tag, ())
                ):
                    close_element()
                stack.append(
                    Block(_build_label(tag, attributes) if attributes else tag, [])
                )
                open_tags.append(tag)
                open_counts[tag] += 1
    while len(stack) > 1:
        close_element()
    return stack[0]


def _tokenize(markup: str) -> Iterator[tuple[str, bool, str | None, str]]:
    """Yield ``(preceding_text, is_closing, tag, attributes)``. The tag is None for comments and empty at end of input."""
    pos, unclosed_tags = 0, set()
    while match := _MARKUP.search(markup, pos):
        closing_slash, tag, attributes = match.groups("")
        yield markup[pos : match.start()], bool(closing_slash), (
            tag := tag.lower()
        ) or None, attributes
        pos = match.end()
        if (
            tag in _END_TAGS
            and not closing_slash
            and not attributes.endswith("/")
            and tag not in unclosed_tags
        ):
            if end_match := _END_TAGS[tag].search(markup, pos):
                pos = end_match.end()
            elif tag in ("script", "style"):
                pos = len(markup)
            else:
                unclosed_tags.add(tag)
    yield markup[pos:], False, "", ""


def _build_label(tag: str, attributes: str) -> str:
    """Build an element's label. Words with digits are dropped because they identify a page rather than its template."""
    names = set()
    for attribute, value in _ATTRIBUTE.findall(attributes):
        if (attribute := attribute.lower()) in ("id", "class", "role"):
            for name in re.sub(
                r"\b(?:category|tag|has|with|no)-[\w-]+", "", value
            ).split():
                words = re.findall("[A-Z]+[a-z0-9]*|[a-z0-9]+", name)
                names.add("-".join(word.lower() for word in words if word.isalpha()))
        elif attribute == "hidden" or (
            attribute == "style" and re.search(r"display\s*:\s*none", value)
        ):
            names.add("hidden")
    return ".".join([tag, *sorted(names - {""})])
