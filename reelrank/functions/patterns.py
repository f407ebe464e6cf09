"""Required-literal extraction and linear-time matching for Python regular expressions.

Patterns run on Arrow's RE2 engine, which never backtracks. RE2's ``\\w``, ``\\d``, ``\\s`` and ``\\b`` are ASCII-only,
so each pattern is translated from its Python parse tree. Matching is case-insensitive unless the pattern overrides it.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby, islice, product
from re import _constants as sre
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# CPU time limit per array for a pattern that RE2 cannot fully evaluate, such as one with a backreference.
BACKTRACKING_TIMEOUT_SECONDS = 5.0

_CATEGORIES = {
    "DIGIT": r"\d",
    "NOT_DIGIT": r"\D",
    "SPACE": r"\s",
    "NOT_SPACE": r"\S",
    "WORD": r"\w",
    "NOT_WORD": r"\W",
}
# When ignoring case, Python treats all four letters as equivalent, while RE2 only folds the first two.
_I_CASE_VARIANTS = tuple(map(ord, "iIıİ"))
_ANY, _NOTHING = "(?s:.)", r"[^\x00-\x{10ffff}]"
_MAX_RE2_REPEAT = 1_000
# Literal expansion limits: characters per character class, and combinations per three-character window.
_MAX_CLASS_SIZE, _MAX_SPELLINGS = 10, 40


def required_texts(pattern: str) -> list[list[str]] | None:
    """Extract groups of required literals, or return None if the pattern is invalid.

    A matching title must contain at least one literal from each group, ignoring case.
    """
    try:
        re.compile(pattern)
        return list(_required_literals(_parser.parse(pattern)))
    except (re.error, OverflowError, RecursionError, ValueError):
        return None


def _required_literals(nodes: _parser.SubPattern) -> Iterator[list[str]]:
    for is_literal, group in groupby(nodes, lambda node: bool(_literal_chars(*node))):
        if is_literal:
            yield from _literal_alternatives([_literal_chars(*node) for node in group])
            continue
        for op, value in group:
            if op in (sre.SUBPATTERN, sre.ASSERT) or (
                op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[0] > 0
            ):
                yield from _required_literals(value[-1])
            elif op is sre.BRANCH:
                yield [
                    text
                    for branch in value[1]
                    for text in max(
                        _required_literals(branch), key=_min_length, default=[""]
                    )
                ]


def _literal_chars(op: int, value) -> str:
    """Return the characters matched by a literal or small character class, or an empty string for other nodes."""
    members = value if op is sre.IN else [(op, value)]
    if any(member_op not in (sre.LITERAL, sre.RANGE) for member_op, _ in members):
        return ""
    ranges = [
        range(arg, arg + 1) if member_op is sre.LITERAL else range(arg[0], arg[1] + 1)
        for member_op, arg in members
    ]
    if sum(map(len, ranges)) > _MAX_CLASS_SIZE:
        return ""
    return (
        "".join(chr(code) for code_range in ranges for code in code_range)
        .encode(errors="replace")
        .decode()
    )


def _literal_alternatives(char_sets: list[str]) -> Iterator[list[str]]:
    """Yield each fixed substring, then the expansions of each three-character window with few enough combinations."""
    for is_fixed, group in groupby(char_sets, lambda chars: len(chars) == 1):
        if is_fixed:
            yield ["".join(group)]
    for start in range(max(len(char_sets) - 2, 1)):
        expansions = [
            "".join(chars) for chars in product(*char_sets[start : start + 3])
        ]
        if 1 < len(expansions) <= _MAX_SPELLINGS:
            yield expansions


def _min_length(texts: list[str]) -> int:
    return min(map(len, texts))


class TitleSearcher:
    """Reusable regex searcher over a string array. The array must have no nulls, and patterns must be valid."""

    def __init__(self, texts: pa.Array):
        self._texts = texts

    def first_matches(self, pattern: str, limit: int) -> list[int]:
        """Return the indices of the first ``limit`` texts that contain a match.

        If the pattern uses features that RE2 does not support, RE2 acts as a prefilter and a backtracking engine
        verifies the candidates. Raises ``TimeoutError`` if verification exceeds ``BACKTRACKING_TIMEOUT_SECONDS``.
        """
        try:
            translator = _Re2Translator(
                self, padded=bool(re.search(r"\\[bB]", pattern))
            )
            texts = self._padded if translator.padded else self._texts
            indices = np.flatnonzero(
                pc.match_substring_regex(texts, translator.of(pattern))
            ).tolist()
            if translator.is_exact:
                return indices[:limit]
        except (pa.ArrowInvalid, RecursionError):
            indices = range(len(self._texts))
        deadline = time.process_time() + BACKTRACKING_TIMEOUT_SECONDS

        def has_match(index: int) -> bool:
            remaining_seconds = max(deadline - time.process_time(), 0)
            return bool(
                regex.search(
                    pattern,
                    self._texts[index].as_py(),
                    regex.IGNORECASE,
                    timeout=remaining_seconds,
                )
            )

        return list(islice(filter(has_match, indices), limit))

    @cached_property
    def alphabet(self) -> str:
        """The distinct characters across all texts."""
        return "".join(set("".join(self._texts.to_pylist())))

    @cached_property
    def _padded(self) -> pa.Array:
        """The texts with each character wrapped in same-class ASCII padding, so RE2 finds Unicode word boundaries."""
        padding = {
            char: "w" if re.match(r"\w", char) else "\n" if char == "\n" else " "
            for char in self.alphabet
        }
        table = {ord(char): pad + char + pad for char, pad in padding.items()}
        return pa.array(
            [text.translate(table) for text in self._texts.to_pylist()], pa.string()
        )


class _Re2Translator:
    """Translates a Python regex to RE2. If ``is_exact`` becomes false, the result may match false positives."""

    def __init__(self, searcher: TitleSearcher, padded: bool):
        self._titles = searcher
        self.padded = padded
        self.is_exact = True

    def of(self, pattern: str) -> str:
        tree = _parser.parse(pattern, re.IGNORECASE)
        alignment_prefix = rf"\A(?:{self._char(_ANY)})*" if self.padded else ""
        return alignment_prefix + self._sequence(tree, tree.state.flags)

    def _sequence(self, nodes: _parser.SubPattern, flags: int) -> str:
        return (
            "(?:" + "".join(self._node(op, value, flags) for op, value in nodes) + ")"
        )

    def _node(self, op: int, value, flags: int) -> str:
        match op:
            case sre.LITERAL:
                return self._one_of([(op, value)], flags)
            case sre.NOT_LITERAL:
                return self._one_of([(sre.NEGATE, None), (sre.LITERAL, value)], flags)
            case sre.IN:
                return self._one_of(value, flags)
            case sre.ANY:
                return self._char(_ANY if flags & re.DOTALL else ".")
            case sre.BRANCH:
                return (
                    "(?:"
                    + "|".join(self._sequence(branch, flags) for branch in value[1])
                    + ")"
                )
            case sre.SUBPATTERN:
                _, added_flags, removed_flags, nodes = value
                return self._sequence(nodes, (flags | added_flags) & ~removed_flags)
            case sre.MAX_REPEAT | sre.MIN_REPEAT | sre.POSSESSIVE_REPEAT:
                low, high, nodes = value
                within_limit = (
                    max(low, 0 if high is sre.MAXREPEAT else high) <= _MAX_RE2_REPEAT
                )
                self.is_exact &= within_limit and op is not sre.POSSESSIVE_REPEAT
                bounds = f"{min(low, _MAX_RE2_REPEAT)},{high if high <= _MAX_RE2_REPEAT else ''}"
                return self._sequence(nodes, flags) + "{" + bounds + "}"
            case sre.AT:
                return self._anchor(value, flags)
        self.is_exact = False
        return "" if op in (sre.ASSERT, sre.ASSERT_NOT) else f"(?:{self._char(_ANY)})*"

    def _anchor(self, anchor: int, flags: int) -> str:
        match anchor:
            case sre.AT_BEGINNING | sre.AT_END if flags & re.MULTILINE:
                return "(?m:^)" if anchor is sre.AT_BEGINNING else "(?m:$)"
            case sre.AT_BEGINNING | sre.AT_BEGINNING_STRING:
                return r"\A"
            case sre.AT_END:
                # Python's $ also matches before a trailing newline; this translation consumes that newline.
                return "(?:" + self._char(r"\n") + r")?\z"
            case sre.AT_END_STRING:
                return r"\z"
            case sre.AT_BOUNDARY | sre.AT_NON_BOUNDARY if not flags & re.ASCII:
                return r"\b" if anchor is sre.AT_BOUNDARY else r"\B"
        self.is_exact = False
        return ""

    def _one_of(self, members: list[tuple], flags: int) -> str:
        ranges = [(value, value) for op, value in members if op is sre.LITERAL]
        ranges += [value for op, value in members if op is sre.RANGE]
        if flags & re.IGNORECASE and any(
            low <= code <= high for low, high in ranges for code in _I_CASE_VARIANTS
        ):
            ranges += zip(_I_CASE_VARIANTS, _I_CASE_VARIANTS)
        for category in (
            value.name.removeprefix("CATEGORY_")
            for op, value in members
            if op is sre.CATEGORY
        ):
            chars = re.findall(
                _CATEGORIES[category], self._titles.alphabet, flags & re.ASCII
            )
            ranges += [(ord(char), ord(char)) for char in chars]
        is_negated = members[0][0] is sre.NEGATE
        if not ranges:
            return self._char(_ANY if is_negated else _NOTHING)
        class_body = "^" * is_negated + "".join(
            rf"\x{{{low:x}}}-\x{{{high:x}}}" for low, high in ranges
        )
        return self._char(
            f"(?i:[{class_body}])" if flags & re.IGNORECASE else f"[{class_body}]"
        )

    def _char(self, char_pattern: str) -> str:
        return _ANY + char_pattern + _ANY if self.padded else char_pattern
