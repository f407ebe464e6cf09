"""Wrapper induction: infer union-free regular expressions over a site's token streams.

Follows Crescenzi, Mecca and Merialdo (2001). The first page is the initial wrapper. Aligning it with the next page
generalizes it at each mismatch: differing texts become a slot, tokens on only one side become optional, and
recurring tokens become a repeated group. The result is itself a wrapper, so subsets of a site can be aligned
independently and then merged.

Element names would make a single wrapper grow with the size of the site, so every site is split into regions. The
page and each named element get their own wrapper, in which nested named elements are replaced by tag-only stubs.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import takewhile
from operator import attrgetter, eq

import xxhash

from reelrank.llm.html_tokens import LAYOUT_TAGS, TEXT, Block, preorder, tag_of


@dataclass(eq=False)
class Pattern:
    """A wrapper node: an element with ``children``, or a text node. If ``grouped``, it repeats with its previous sibling.

    ``pages``, ``uses``, ``chars`` and ``link_chars`` are totals over its matches. ``constants`` holds the hashes of
    the texts found on every matched page; for any other text the node acts as a slot.
    """

    label: str
    pages: int = 1
    uses: int = 1
    chars: int = 0
    link_chars: int = 0
    constants: list[int] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    grouped: bool = False
    children: list[Pattern] = field(default_factory=list, repr=False)

    @classmethod
    def of_pages(
        cls, outline: list, n_pages: int, text_stats: Iterator[dict]
    ) -> Pattern:
        """Build the wrapper for pages that share an outline, given the totals of each text node in document order."""

        def build_text_pattern(
            chars: int, link_chars: int = 0, constant: int | None = None
        ) -> Pattern:
            return cls(
                TEXT,
                n_pages,
                n_pages,
                chars,
                link_chars,
                [] if constant is None else [constant],
            )

        patterns = _build_tree(
            (
                depth,
                (
                    build_text_pattern(**next(text_stats))
                    if label == TEXT
                    else cls(label, n_pages, n_pages)
                ),
            )
            for depth, label in outline
        )
        for pattern in reversed(patterns):
            if len(pattern.children) > 1:
                pattern.children = _merge_repeated_siblings(
                    pattern.children, pending := deque()
                )
                _merge(pending, same_pages=True)
        return patterns[0]

    @classmethod
    def loads(cls, text: str) -> Pattern:
        """Deserialize a wrapper from the JSON produced by ``dumps``."""
        return _build_tree(
            (depth, cls(*values)) for depth, *values in json.loads(text)
        )[0]

    def dumps(self) -> str:
        """Serialize the wrapper to JSON, listing each pattern's depth and fields (except ``children``) in preorder."""
        rows = [
            [depth, *vars(pattern).values()][:-1] for depth, pattern in preorder(self)
        ]
        return json.dumps(rows, separators=(",", ":"))

    def __str__(self) -> str:
        runs: list[list[Pattern]] = []
        for child in self.children:
            runs.append([*runs.pop(), child] if child.grouped and runs else [child])
        if self.label == TEXT:
            return (
                "#fixed" if self.uses == self.pages * len(self.constants) else "#slot"
            )
        return f"<{self.label}>{''.join(map(_format_group, runs))}</>"

    def absorb(self, other: Pattern) -> None:
        """Generalize this pattern in place to also match the pages of ``other``, which must not be reused afterwards."""
        _merge(deque([(self, other)]), same_pages=False)

    def walk(self) -> Iterator[Pattern]:
        """Iterate over this pattern and its descendants in preorder."""
        return (pattern for _, pattern in preorder(self))


def text_hash(text: str) -> int:
    """Return the 63-bit hash that identifies a text in ``constants``."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def split_regions(page: Block, host: str) -> list[tuple[str, Block]]:
    """Split a page into ``(key, region)`` pairs, root first. Keys are stable across all pages of a host.

    A key consists of the host, a slash, and a hash of the labels and positions on the path to the region.
    """
    regions = [(f"{host}/", Block(page.label, []))]
    pending = [(page, regions[0][1], "")]
    while pending:
        block, block_copy, path = pending.pop()
        positions: dict[str, int] = {}
        for child in block.children:
            if not child.text:
                position = positions[child.label] = positions.get(child.label, 0) + (
                    child.label in LAYOUT_TAGS
                )
                child_path = xxhash.xxh3_128_hexdigest(
                    f"{path} {child.label} {position}".encode()
                )
                child_copy = Block(child.label, [])
                pending.append((child, child_copy, child_path))
                child = child_copy
                if "." in child_copy.label:
                    child = Block(
                        f"{tag_of(child_copy.label)}.", [], region=len(regions)
                    )
                    regions.append((f"{host}/{child_path}", child_copy))
            block_copy.children.append(child)
    return regions


def match_patterns(
    blocks: Sequence[Block], expected: Sequence[Pattern]
) -> list[Pattern | None]:
    """Return the matching ``expected`` pattern for each sibling block, or None where there is no match."""
    by_label = {pattern.label: pattern for pattern in expected}
    if not any(_is_positional(block) for block in blocks):
        return [by_label.get(block.label) for block in blocks]
    repeated_by_key = {
        key: pattern
        for pattern in expected
        if pattern.repeated
        for key in (pattern.label, _shape_key(pattern))
    }
    aligned = ((pattern, block) for pattern, block in align(expected, blocks) if block)
    return [
        pattern
        or repeated_by_key.get(_shape_key(block))
        or (repeated_by_key if _is_positional(block) else by_label).get(block.label)
        for pattern, block in aligned
    ]


def align(left: Sequence[Pattern], right: Sequence[Pattern | Block]) -> list[tuple]:
    """Align two sequences into pairs with equal labels, preserving order and pairing unmatched nodes with None.

    Nodes whose child labels also match are paired first; the gaps between them are then aligned by label alone.
    """
    if [node.label for node in left] == [node.label for node in right]:
        return list(zip(left, right))
    return list(_align_by((_shape_key, attrgetter("label")), left, right))


def _align_by(keys: tuple, left: Sequence, right: Sequence) -> Iterator[tuple]:
    if not (keys and left and right):
        yield from [(node, None) for node in left] + [(None, node) for node in right]
        return
    key, *fallback_keys = keys
    left_keys = list(map(key, left))
    right_keys = list(map(key, right))
    # Pair the common prefix directly, because SequenceMatcher takes quadratic time on long runs of equal keys.
    prefix_len = sum(takewhile(bool, map(eq, left_keys, right_keys)))
    yield from zip(left[:prefix_len], right[:prefix_len])
    matcher = SequenceMatcher(
        None, left_keys[prefix_len:], right_keys[prefix_len:], autojunk=False
    )
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        segments = (
            left[prefix_len + left_start : prefix_len + left_end],
            right[prefix_len + right_start : prefix_len + right_end],
        )
        yield from (
            zip(*segments) if opcode == "equal" else _align_by(fallback_keys, *segments)
        )


def _build_tree(entries: Iterable[tuple[int, Pattern]]) -> list[Pattern]:
    """Link preorder ``(depth, pattern)`` entries into a tree and return the patterns in the same order."""
    patterns, path = [], []
    for depth, pattern in entries:
        path[depth:] = [pattern]
        patterns.append(pattern)
        if depth:
            path[depth - 1].children.append(pattern)
    return patterns


def _merge(pending: deque[tuple[Pattern, Pattern]], same_pages: bool) -> None:
    """Merge each ``(target, source)`` pair in place. Iterates breadth-first to support arbitrarily deep nesting."""
    while pending:
        target, source = pending.popleft()
        target.uses, target.chars = (
            target.uses + source.uses,
            target.chars + source.chars,
        )
        target.link_chars += source.link_chars
        if same_pages:
            target.constants += source.constants
        else:
            target.pages, target.constants = target.pages + source.pages, sorted(
                {*target.constants} & {*source.constants}
            )
        merged, last_indices = [], [0, 0]
        for pair in align(target.children, source.children):
            first, *rest = filter(None, pair)
            group_starts = [
                index
                for index, node in zip(last_indices, pair)
                if node and node.grouped
            ]
            last_indices = [
                len(merged) if node else index
                for index, node in zip(last_indices, pair)
            ]
            merged.append(first)
            first.optional |= not rest
            for node in rest:
                _queue_merge(first, node, pending)
            if group_starts:
                _mark_repeated_group(merged[min(group_starts) :])
        target.children = _merge_repeated_siblings(merged, pending)


def _queue_merge(target: Pattern, source: Pattern, pending: deque) -> None:
    target.optional, target.repeated = (
        target.optional or source.optional,
        target.repeated or source.repeated,
    )
    pending.append((target, source))


def _shape_key(node: Pattern | Block) -> tuple:
    return node.label, frozenset(child.label for child in node.children)


def _is_positional(node: Pattern | Block) -> bool:
    """Return True for unnamed layout elements and stubs, whose same-label siblings may be distinct template parts."""
    return node.label in LAYOUT_TAGS or node.label.endswith(".")


def _merge_repeated_siblings(siblings: list[Pattern], pending: deque) -> list[Pattern]:
    """Merge each recurring sibling into its first occurrence and mark the span from there as a repeated group.

    Positional elements, regardless of their count, are only treated as repeats once a mismatch shows that it varies.
    """
    runs: list[Pattern] = []
    for node in siblings:
        while (
            runs
            and _is_positional(node)
            and _has_optional_or_repeated(runs[-1], node)
            and _shape_key(runs[-1]) == _shape_key(node)
        ):
            _queue_merge(runs[-1], node, pending)
            node = runs.pop()
            node.repeated = True
        runs.append(node)
    merged: list[Pattern] = []
    index_by_key: dict[object, int] = {}
    for node in runs:
        key = (
            node.label
            if not _is_positional(node)
            else _shape_key(node) if node.optional else node
        )
        if key in index_by_key:
            _queue_merge(merged[index_by_key[key]], node, pending)
            _mark_repeated_group(merged[index_by_key[key] :])
        else:
            index_by_key[key] = len(merged)
            merged.append(node)
    return merged


def _has_optional_or_repeated(*nodes: Pattern) -> bool:
    return any(node.optional or node.repeated for node in nodes)


def _mark_repeated_group(members: list[Pattern]) -> None:
    for index, member in enumerate(members):
        member.repeated, member.grouped = True, member.grouped or index > 0


def _format_group(run: list[Pattern]) -> str:
    if len(run) > 1:
        return f"({''.join(f'({member})?' for member in run)})+"
    quantifier = ("", "?", "+", "*")[run[0].optional + 2 * run[0].repeated]
    return f"({run[0]}){quantifier}" if quantifier else str(run[0])
