"""Detect short licence notices with fuzzy matching that tolerates typos, line breaks and OCR errors.

A phrase that allows ``k`` edits is split into ``k + 1`` seeds, at least one of which must match exactly. A single
Aho-Corasick pass finds all seeds, and bounded edit-distance matching then checks only the few characters around each.
Before matching, phrases and texts are normalised to their words, with A-Z lowercased, joined by single spaces.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from reelrank.llm.batches import ByteClass, split_words, with_text_fields

# Word characters are ASCII letters and digits, plus all non-ASCII characters.
_WORD_CHARACTER = r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]"
_WORD_BYTES = ByteClass(_WORD_CHARACTER.encode())
_WORD = re.compile(f"{_WORD_CHARACTER}+")

_FIELDS = """n_words long, notices array<struct<
    start: long, end: long, word: long, label: string, phrase: string, edits: int, score: double>>"""


@dataclass(frozen=True)
class Notice:
    """A ``phrase`` that identifies licence ``label``, allowing up to ``max_edits`` insertions, deletions or substitutions."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self):
        if not 0 <= self.max_edits < len(self.words):
            raise ValueError(
                f"The phrase {self.phrase!r} must have more characters than edits."
            )

    @property
    def words(self) -> str:
        """The normalised phrase used for matching."""
        return " ".join(_WORD.findall(self.phrase)).encode().lower().decode()


# The names of the four most common licence families.
BASE_NOTICES = (
    Notice("gpl", "GNU General Public License", 3),
    Notice("apache", "Apache License", 1),
    Notice("cc-by", "CC BY"),
    Notice("mit", "MIT License", 1),
)
# Extends the base notices with more licence names and the opening phrases of some licences.
DEFAULT_NOTICES = (
    *BASE_NOTICES,
    Notice("agpl", "Affero General Public License", 2),
    Notice("lgpl", "Lesser General Public License", 2),
    Notice("gfdl", "GNU Free Documentation License", 2),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("epl", "Eclipse Public License", 2),
    Notice("bsd", "BSD License", 1),
    Notice("bsd", "Redistribution and use in source and binary forms", 4),
    Notice("mit", "Permission is hereby granted, free of charge", 4),
    Notice(
        "isc", "Permission to use, copy, modify, and/or distribute this software", 4
    ),
    Notice("unlicense", "This is free and unencumbered software", 3),
    Notice("cc-by", "Creative Commons Attribution", 2),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "Attribution-NonCommercial", 2),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Attribution-ShareAlike", 2),
    Notice("cc0", "CC0 1.0"),
    Notice("proprietary", "All rights reserved", 2),
)


def find_notices(
    docs: DataFrame, notices: Sequence[Notice] = DEFAULT_NOTICES
) -> DataFrame:
    """Add ``n_words`` and the ``notices`` found anywhere in ``text``, replacing any existing columns with those names.

    Matches are aligned to word boundaries. Each has its ``start`` and exclusive ``end`` as code point offsets into the
    original text, the index of its first ``word``, the notice's ``label`` and ``phrase``, the number of ``edits``, and
    a ``score`` that is 1 for an exact match. Matches are sorted by these fields. All exact matches are reported; a fuzzy
    match is dropped if it overlaps a match of the same notice that is better, or equally good and earlier. Null or empty
    text has no words and no matches. Every row is returned regardless of its other columns; empty input gives empty output.
    """
    return with_text_fields(docs, _NoticeMatcher(notices).in_texts, _FIELDS)


class _NoticeMatcher:
    def __init__(self, notices: Sequence[Notice]):
        self._notices = list(dict.fromkeys(notices))
        self._phrases = [notice.words for notice in self._notices]
        self._patterns = [
            [
                regex.compile(f" (?=[^ ])(?:{phrase}){{e<={edits}}}(?<=[^ ]) ")
                for edits in range(notice.max_edits + 1)
            ]
            for notice, phrase in zip(self._notices, self._phrases)
        ]
        seed_occurrences = defaultdict(list)
        for notice_idx, (notice, phrase) in enumerate(
            zip(self._notices, self._phrases)
        ):
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed_occurrences[phrase[start:end]].append((notice_idx, end))
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in seed_occurrences.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def in_texts(self, texts: pa.Array) -> dict:
        words = split_words(pc.ascii_lower(texts), _WORD_BYTES)
        word_lists = pa.LargeListArray.from_arrays(words.bounds, words.tokens)
        norm_texts = pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
        results = []
        for text, norm_text in zip(
            texts.cast(pa.large_binary()), norm_texts.to_pylist()
        ):
            norm_text = f" {norm_text.decode(errors='replace')} "
            matches = list(self._verified(norm_text))
            results.append(
                self._located(matches, norm_text, text.as_py().decode(errors="replace"))
                if matches
                else []
            )
        return {"n_words": np.diff(words.bounds), "notices": results}

    def _verified(self, norm_text: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield the best match around each seed as (edits, leading space offset, trailing space offset, notice index)."""
        candidates = {
            (idx, hit_end - end)
            for hit_end, occurrences in self._seeds.iter(norm_text)
            for idx, end in occurrences
        }
        for notice_idx, offset in candidates:
            for edits, pattern in enumerate(self._patterns[notice_idx]):
                match = pattern.search(
                    norm_text,
                    max(0, offset - edits),
                    offset + len(self._phrases[notice_idx]) + edits + 2,
                )
                if match:
                    yield edits, match.start(), match.end() - 1, notice_idx
                    break

    def _located(
        self, matches: list[tuple[int, int, int, int]], norm_text: str, text: str
    ) -> list[tuple]:
        """Drop duplicates and overlapping fuzzy matches, and map the rest to offsets in the original text."""
        offset_to_word_idx = {
            space.start(): word_idx
            for word_idx, space in enumerate(re.finditer(" ", norm_text))
        }
        spans = [word.span() for word in _WORD.finditer(text)]
        covered_words, results = set(), []
        for edits, start, end, notice_idx in sorted(set(matches)):
            first_word, last_word = (
                offset_to_word_idx[start],
                offset_to_word_idx[end] - 1,
            )
            matched_words = {
                (notice_idx, word_idx) for word_idx in range(first_word, last_word + 1)
            }
            if edits == 0 or covered_words.isdisjoint(matched_words):
                covered_words |= matched_words
                notice = self._notices[notice_idx]
                score = 1 - edits / len(self._phrases[notice_idx])
                results.append(
                    (
                        spans[first_word][0],
                        spans[last_word][1],
                        first_word,
                        notice.label,
                        notice.phrase,
                        edits,
                        score,
                    )
                )
        return sorted(results)
