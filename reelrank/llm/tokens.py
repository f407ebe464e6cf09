"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode
from tokenizers import Tokenizer, pre_tokenizers

from reelrank.llm.batches import (
    NOT_SPACE,
    ByteClass,
    Words,
    split_bytes,
    flatten_bytes,
    iter_slices,
    with_text_fields,
)

ID_TYPE = np.dtype("<u4")

# Approximate batch size in bytes. Each distinct word is encoded only once per batch.
_SHARED_BYTES = 16 << 20
_LETTER = ByteClass(rb"[A-Za-z]")
_PUNCTUATION = ByteClass(rb"[!-.:;?]")
# Leading bytes that cannot start whitespace (including Unicode whitespace) or an added token.
_STARTS_VISIBLE = ByteClass(rb"[^\x00-\x20<\xc2\xe1-\xe3]")
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Byte-level vocabularies map printable bytes to Latin-1 characters and the rest to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32) for every piece.

    ``eos_id`` is appended to each document's token ids, so null or empty text yields only that id. Documents longer
    than ``max_length`` are split into full-length pieces, except that the first may be shorter. Every row is treated
    as a document, including duplicates and rows with a null id. ``extra_cols`` are copied to each piece and other
    columns are ignored. The tokenizer file is read once on the driver and shipped with the job.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def split_into_pieces(text_ids: np.ndarray) -> list[tuple[int, bytes]]:
        ids = np.append(text_ids, eos_id).astype(ID_TYPE)
        ends = range(len(ids) % max_length or max_length, len(ids) + 1, max_length)
        return [
            (start, ids[start:end].tobytes()) for start, end in pairwise([0, *ends])
        ]

    def tokenize(texts: pa.Array) -> dict:
        return {
            "pieces": [
                split_into_pieces(ids)
                for ids in encode(Tokenizer.from_str(tokenizer_json), texts)
            ]
        }

    schema = "pieces array<struct<start: long, ids: binary>>"
    encoded = with_text_fields(
        docs.select("doc_id", "text", *extra_cols), tokenize, schema, _SHARED_BYTES
    )
    pieces = encoded.select(
        "doc_id", *extra_cols, posexplode("pieces").alias("piece", "cut")
    )
    length = (F.length("cut.ids") / ID_TYPE.itemsize).cast("long")
    return pieces.select(
        "doc_id", "piece", "cut.start", length.alias("length"), "cut.ids", *extra_cols
    )


def encode(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the token ids of each text, without truncating or adding special tokens.

    Tokens of a plain byte-level tokenizer never cross word boundaries, so each distinct word is encoded only
    once, which is several times faster. Other tokenizers fall back to encoding full texts.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _is_plain_byte_level(tokenizer):
        yield from (
            np.array(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts.to_pylist()
        )
        return
    slices = [_pretokenize(text_slice) for text_slice in iter_slices(texts)]
    words = pa.chunked_array(
        [word_slice.tokens for word_slice in slices], pa.large_binary()
    ).dictionary_encode()
    ids_by_word = _encode_words(
        tokenizer,
        words.chunk(0).dictionary if len(words) else pa.array([], pa.large_binary()),
    )
    indices = pa.chunked_array([chunk.indices for chunk in words.chunks], pa.int32())
    for tokens, offsets in slices:
        ids = ids_by_word.take(indices[: len(tokens)].combine_chunks())
        indices = indices[len(tokens) :]
        yield from np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[offsets[1:-1]]
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch(r"<[\w|/]+>", token.content)
            and not (token.lstrip or token.rstrip)
            for token in added
        )
    )


def _pretokenize(texts: pa.Array) -> Words:
    """Split texts losslessly at boundaries where a byte-level tokenizer splits regardless of context.

    Boundaries fall before the last whitespace character preceding a visible one, also after it unless it is a
    space, and between a letter and a punctuation mark.
    """
    data, offsets = flatten_bytes(texts)
    left, right = data[:-1], data[1:]
    is_start = np.zeros(len(data), bool)
    is_start[offsets[offsets < len(data)]] = True
    is_last_whitespace = (
        ~NOT_SPACE.among(left) & _STARTS_VISIBLE.among(right) & ~is_start[1:]
    )
    is_start[:-1] |= is_last_whitespace
    is_start[1:] |= is_last_whitespace & (left != ord(" ")) | _LETTER.among(
        left
    ) & _PUNCTUATION.among(right)
    starts = np.flatnonzero(is_start)
    return Words(split_bytes(data, starts), np.searchsorted(starts, offsets))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.LargeListArray:
    """Return each word's token ids. Words of only Latin letters skip pre-tokenization, as they need no splitting."""
    latin_mask = pc.match_substring_regex(words.view(pa.large_string()), _LATIN_WORD)
    ids = array("I")
    offsets = array("q", [0])
    tokenize = tokenizer.model.tokenize
    for word, is_latin in zip(
        words.to_numpy(zero_copy_only=False),
        latin_mask.to_numpy(zero_copy_only=False).tolist(),
    ):
        if is_latin:
            ids.extend(
                [
                    token.id
                    for token in tokenize(
                        codecs.charmap_decode(word, "strict", _BYTE_SYMBOLS)[0]
                    )
                ]
            )
        else:
            ids.extend(
                tokenizer.encode(
                    word.decode(errors="replace"), add_special_tokens=False
                ).ids
            )
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
