"""Extract the main article from a page using the wrappers induced for its host.

A single page is not enough to tell template text from content, or whether a short text is the article. A wrapper
records, for each slot, whether the text varies and how much non-link text it holds across the site. The article is
the element whose slots hold most of that text. Tags, ids, classes and roles identify boilerplate, but an element
that contains the article is never removed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from reelrank.llm.html_tokens import FLOW_TAGS, HEADING_TAGS, TEXT, Block, preorder
from reelrank.llm.wrappers import Pattern, match_patterns, text_hash

# Tags that mark boilerplate. A header only counts as boilerplate outside an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_NON_CONTAINER_TAGS = _BOILERPLATE_TAGS - {"form"}
# An id, class or role marks boilerplate if its last word, ignoring the generic keywords below, is one of these.
_BOILERPLATE_KEYWORDS = _BOILERPLATE_TAGS | frozenset(
    """ad ads adv advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disclaimer foot hidden leaderboard masthead modal navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget widgets""".split()
)
_GENERIC_KEYWORDS = frozenset(
    """area articles author bar block body bottom box button buttons col column container content icons info inner item
    items left links list main message meta module outer overlay panel posts primary right secondary section slot
    stories text thread top unit wrap wrapper""".split()
)
# Tags and id, class or role keywords that mark an article.
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())

# Per-character weights for fixed template text or boilerplate, and for text inside an element marked as an article.
_FIXED_WEIGHT, _ARTICLE_WEIGHT = 0.02, 4.0
# The article search descends into a child that holds at least this fraction of its parent's text weight.
_DOMINANT_TEXT_RATIO = 0.7
# A slot whose link density exceeds this threshold is treated as a menu.
_MENU_LINK_DENSITY = 0.7
# A few articles may share a paragraph, so it only counts as template text if it appears on at least this many pages.
_MIN_BOILERPLATE_PAGES = 5


@dataclass(eq=False, slots=True)
class _MatchedBlock:
    """A page block matched to its wrapper. ``weight`` scores the block's non-link text on an average page.

    Text that does not vary is identical across ``n_pages`` pages.
    """

    tag: str
    parent: _MatchedBlock | None
    text: str = ""
    weight: float = 0.0
    varies: bool = False
    n_pages: int = 1
    is_menu: bool = False
    is_article: bool = False
    surrounds: bool = False
    has_headline: bool = False
    children: list[_MatchedBlock] = field(default_factory=list)

    def with_ancestors(self) -> Iterator[_MatchedBlock]:
        node = self
        while node:
            yield node
            node = node.parent


def extract_article_blocks(
    regions: list[tuple[str, Block]], get_wrapper: Callable[[str], Pattern | None]
) -> list[str]:
    """Return the article's text blocks from a page's regions, in order. If two subtrees tie on weight, keep both."""
    nodes = _match_regions(regions, get_wrapper)
    _compute_weights(nodes)
    if misclassified := [
        node for node in _find_article_core(nodes).with_ancestors() if node.surrounds
    ]:
        for node in misclassified:
            node.surrounds = False
        _compute_weights(nodes)
    for node in nodes:
        if node.children:
            node.children = [child for child in node.children if not child.surrounds]
    root_wrapper = get_wrapper(regions[0][0])
    return _extract_content_texts(
        _find_main_container(nodes[0]), root_wrapper.pages if root_wrapper else 1
    )


def _match_regions(
    regions: list[tuple[str, Block]], get_wrapper: Callable[[str], Pattern | None]
) -> list[_MatchedBlock]:
    """Match the page's blocks against its wrappers and return them in document order."""
    nodes = []
    stack = [(regions[0][1], get_wrapper(regions[0][0]), None, False)]
    while stack:
        block, pattern, parent, in_article = stack.pop()
        if block.region:
            region_key, block = regions[block.region]
            pattern = get_wrapper(region_key)
        if block.text:
            slot = pattern or Pattern(
                TEXT, chars=len(block.text), link_chars=block.link_chars
            )
            varies = (
                slot.pages == 1
                or not slot.constants
                or text_hash(block.text) not in slot.constants
            )
            weight = (
                (slot.chars - slot.link_chars + 1)
                / slot.uses
                * (1 if varies else _FIXED_WEIGHT)
            )
            is_menu = slot.link_chars > _MENU_LINK_DENSITY * slot.chars
            node = _MatchedBlock(
                TEXT, parent, block.text, weight, varies, slot.pages, is_menu
            )
        else:
            node = _classify_element(block.label, parent, in_article)
            pairs = zip(
                block.children[::-1],
                match_patterns(block.children, pattern.children if pattern else [])[
                    ::-1
                ],
            )
            stack += [
                (child, child_pattern, node, in_article or node.is_article)
                for child, child_pattern in pairs
            ]
        nodes.append(node)
        if parent:
            parent.children.append(node)
    return nodes


def _classify_element(
    label: str, parent: _MatchedBlock | None, in_article: bool
) -> _MatchedBlock:
    tag, *names = label.split(".")
    keywords = {
        next(
            (word for word in name.split("-")[::-1] if word not in _GENERIC_KEYWORDS),
            "",
        )
        for name in names
    }
    boilerplate_hits = (keywords | {tag}) & _BOILERPLATE_KEYWORDS - {
        "header" if in_article else ""
    }
    is_article = not _ARTICLE_KEYWORDS.isdisjoint(
        re.split("[.-]", label) if names else [tag]
    )
    return _MatchedBlock(
        tag,
        parent,
        is_article=is_article,
        surrounds=bool(boilerplate_hits) and tag not in HEADING_TAGS,
    )


def _compute_weights(nodes: list[_MatchedBlock]) -> None:
    for node in reversed(nodes):
        if not node.text:
            content_nodes = [child for child in node.children if not child.surrounds]
            node.weight = sum(child.weight for child in content_nodes) * (
                _ARTICLE_WEIGHT if node.is_article else 1
            )
            node.varies = any(child.varies for child in content_nodes)
            node.has_headline = node.varies and (
                node.tag == "h1" or any(child.has_headline for child in content_nodes)
            )


def _find_article_core(nodes: list[_MatchedBlock]) -> _MatchedBlock:
    """Find an element that contains the article, even if it or its ancestors are labeled as boilerplate.

    Prefer the smallest element with both the page-specific headline and other variable text. Otherwise use a ``main``
    element, or the highest-weight ``article`` if there is almost no text outside boilerplate. Default to the root.
    """
    headlines = [node for node in nodes if node.tag in ("h1", "h2") and node.varies]
    if headline := min(headlines, key=lambda node: node.tag, default=None):
        for current in headline.with_ancestors():
            parent = current.parent
            if parent is nodes[0]:
                break
            has_body = any(
                child.varies and not child.surrounds
                for child in parent.children
                if child is not current
            )
            if has_body and not any(
                node.tag in _NON_CONTAINER_TAGS for node in parent.with_ancestors()
            ):
                return parent
    landmarks = [node for node in nodes if node.tag in ("article", "main")]
    candidate = max(
        landmarks, key=lambda node: (node.tag == "main", node.weight), default=nodes[0]
    )
    return (
        candidate
        if candidate.tag == "main" or candidate.weight * _FIXED_WEIGHT > nodes[0].weight
        else nodes[0]
    )


def _find_main_container(node: _MatchedBlock) -> _MatchedBlock:
    """Descend while a single container holds most of the text, without dropping the article's headline."""
    while node.tag != "article" and node.children:
        candidate = max(node.children, key=lambda child: child.weight)
        drops_headline = (
            node.has_headline
            and not candidate.has_headline
            and candidate.tag != "article"
        )
        is_container = not candidate.text and candidate.tag not in FLOW_TAGS
        if (
            drops_headline
            or not is_container
            or candidate.weight < _DOMINANT_TEXT_RATIO * node.weight
        ):
            break
        node = candidate
    return node


def _extract_content_texts(container: _MatchedBlock, n_host_pages: int) -> list[str]:
    """Return a container's texts, excluding menus and template text that repeats on most of the host's pages."""
    text_nodes = [node for _, node in preorder(container) if node.text]
    # Pages with the same heading are versions of one article, so their shared paragraphs are not boilerplate.
    has_unique_heading = next(
        (node.varies for node in text_nodes if node.parent.tag in HEADING_TAGS), True
    )

    def is_content(node: _MatchedBlock) -> bool:
        is_template = (
            container.varies and not node.varies and node.n_pages > n_host_pages / 2
        )
        if node.parent.tag == "p":
            return not (
                is_template
                and has_unique_heading
                and node.n_pages >= _MIN_BOILERPLATE_PAGES
            )
        return node.parent.tag in HEADING_TAGS or not (is_template or node.is_menu)

    return [node.text for node in text_nodes if is_content(node)]
