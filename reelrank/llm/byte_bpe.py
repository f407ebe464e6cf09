"""Byte-level BPE with tiktoken: encode text to token ids and decode ids to bytes. Neither step needs a shuffle."""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from reelrank.llm.batches import with_text_fields

# The pre-tokenization pattern for GPT-2-style vocabularies. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match ends regardless of context: before the first and last characters of a
# whitespace run, and where letters are followed by digits or punctuation, or digits by letters or punctuation.
_SAFE_CUT = regex.compile(
    r"(?<=\P{White_Space})(?=\p{White_Space})|(?=\p{White_Space}\P{White_Space})"
    r"|(?P<by_category>(?<=\p{L})(?=[\p{N}\p{P}])|(?<=\p{N})(?=[\p{L}\p{P}]))"
)
_FINAL_SPACE = regex.compile(r"(?r)\p{White_Space}*+")


@dataclass(frozen=True)
class ByteBpe:
    """A BPE tokenizer built from the contents of a rank file, with one base64 token and its rank per line.

    Texts longer than ``piece_chars`` are encoded in chunks to bound tiktoken's memory use. The ids are unaffected.
    """

    rank_file: bytes = field(repr=False)
    piece_chars: int = 20_000

    @classmethod
    def load(cls, path: str, piece_chars: int = 20_000) -> ByteBpe:
        """Load a local rank file. It is serialized with the job, so executors need no file or network access."""
        return cls(Path(path).read_bytes(), piece_chars)

    def with_ids(self, docs: DataFrame) -> DataFrame:
        """Add an ``ids`` column with the token ids of each full text. Special tokens are encoded as ordinary text.

        Null or empty text yields an empty array. All rows, including duplicates, and all columns are preserved,
        except that an existing ``ids`` column is replaced. Empty input gives empty output.
        """
        return with_text_fields(docs, self._encode_texts, "ids array<int>")

    def decoded(self, ids: Column | str) -> Column:
        """Decode an array of token ids to raw bytes, which may start or end in the middle of a character.

        Return null if the array is null or contains a null or out-of-vocabulary id.
        """
        return arrow_udf(lambda id_lists: self._decode_lists(id_lists), "binary")(ids)

    def encode(self, text: str) -> np.ndarray:
        """Encode a single text to token ids."""
        if len(text) <= self.piece_chars:
            return _encode_ordinary(self._by_matches, text)
        ids = []
        for chunk in split_at_safe_boundaries(text, self.piece_chars):
            # Trailing whitespace is a single match, and a very long one would overflow tiktoken's regex stack.
            trailing_whitespace = _FINAL_SPACE.match(chunk).group()
            if len(trailing_whitespace) > self.piece_chars:
                ids.append(
                    _encode_ordinary(
                        self._by_matches, chunk.removesuffix(trailing_whitespace)
                    )
                )
                ids.append(_encode_ordinary(self._as_one_match, trailing_whitespace))
            else:
                ids.append(_encode_ordinary(self._by_matches, chunk))
        return np.concatenate(ids)

    @cached_property
    def _by_matches(self) -> tiktoken.Encoding:
        return _load_encoding(self.rank_file, SPLIT_PATTERN)

    @cached_property
    def _as_one_match(self) -> tiktoken.Encoding:
        return _load_encoding(self.rank_file, "(?s).+")

    def _encode_texts(self, texts: pa.Array) -> dict:
        ids = [
            self.encode(text.decode(errors="replace"))
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        bounds = np.cumsum([0, *map(len, ids)])
        return {
            "ids": pa.ListArray.from_arrays(
                bounds, np.concatenate(ids).astype(np.int32)
            )
        }

    def _decode_lists(self, id_lists: pa.Array) -> pa.Array:
        def decode(ids: pa.Array | None) -> bytes | None:
            if ids is None or ids.null_count:
                return None
            try:
                return self._by_matches.decode_bytes(ids.to_numpy().tolist())
            except (KeyError, OverflowError):
                return None

        return pa.array(
            (decode(ids.values) for ids in id_lists), pa.binary(), size=len(id_lists)
        )


def split_at_safe_boundaries(text: str, piece_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``piece_chars`` characters, keeping pattern matches intact."""
    start = 0
    while start < len(text):
        safe_cuts = filter(
            _is_safe_boundary, _SAFE_CUT.finditer(text, start + piece_chars)
        )
        end = next((cut.start() for cut in safe_cuts), len(text))
        yield text[start:end]
        start = end


def _is_safe_boundary(cut: regex.Match) -> bool:
    """Allow category-based splits only between Unicode 3.2 characters, since tiktoken's Unicode tables may differ."""
    adjacent_chars = cut.string[cut.start() - 1 : cut.start() + 1]
    return cut["by_category"] is None or all(
        unicodedata.ucd_3_2_0.category(char) != "Cn" for char in adjacent_chars
    )


def _encode_ordinary(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    return encoding.encode_to_numpy(text, disallowed_special=())


def _load_encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    lines = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
