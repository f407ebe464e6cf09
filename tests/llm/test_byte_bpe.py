"""Tests for byte-level BPE, using a pairwise-merge reference, unchunked encoding and round trips."""

from __future__ import annotations

import base64
import hashlib
import os
from dataclasses import replace
from functools import cache
from itertools import pairwise

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, split_at_safe_boundaries
from reelrank.llm.queries import RANK_FILE, encoded_documents
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, table, write_input_tables
from tests.support import to_sorted_rows

# Contractions, whitespace variants, control characters only Python treats as whitespace, and new Unicode letters.
FRAGMENTS = [
    "'",
    "s",
    "ll",
    "a",
    "é",
    "7",
    "½",
    ".",
    "…",
    "$",
    "漢",
    "。",
    "😀",
    "́",
    "\U00010940",
    "\U000323b0",
]
FRAGMENTS += [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "᠎",
    "​",
    " ",
    "　",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\0",
    "it's  we'll\n\n x ",
    "<|endoftext|>",
    "naïve 漢字。😀",
    "".join(FRAGMENTS),
    "a" * 300,
]


@cache
def vocabulary() -> ByteBpe:
    return ByteBpe.load(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


@cache
def ranks() -> dict[bytes, int]:
    lines = map(bytes.split, vocabulary().rank_file.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def merged(match: str) -> list[int]:
    parts = [bytes([byte]) for byte in match.encode()]
    while pairs := [
        (ranks()[a + b], index)
        for index, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks()
    ]:
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks()[part] for part in parts]


def encode_reference(text: str) -> list[int]:
    return [
        token for match in regex.findall(SPLIT_PATTERN, text) for token in merged(match)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None, max_examples=2_000)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
    st.integers(1, 4),
)
def test_splitting_at_safe_boundaries_preserves_token_ids(text, piece_chars):
    assert "".join(split_at_safe_boundaries(text, piece_chars)) == text
    assert list(replace(vocabulary(), piece_chars=piece_chars).encode(text)) == list(
        vocabulary().encode(text)
    )


@pytest.mark.parametrize("unit", ["some words ", "漢字漢字。", "9f3a", "line\n"])
def test_splits_long_texts_with_or_without_spaces(unit):
    assert max(map(len, split_at_safe_boundaries(unit * 1_000, 100))) <= 100 + len(unit)


@pytest.mark.parametrize(
    "text", ["a" + " " * 1_200_000 + "b", "\n" * 1_200_001, "ab" * 300_000], ids=len
)
def test_long_run_of_one_character_class_round_trips(text):
    tokens = list(ranks())
    assert b"".join(tokens[rank] for rank in vocabulary().encode(text)) == text.encode()


@pytest.mark.parametrize("n_texts", [0, 99])
def test_query_matches_reference_encoder(spark, tmp_path, n_texts):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 30) for seed in range(10)),
        generate_text(0, 150_000),
    ][:n_texts]
    input_dir = write_input_tables(
        tmp_path, documents=(enumerate(texts), DOCUMENTS_SCHEMA)
    )
    ids = [encode_reference(text or "") for text in texts]
    assert to_sorted_rows(encoded_documents(spark, input_dir)) == [
        (
            doc_id,
            len(ids[doc_id]),
            sha256(" ".join(map(str, ids[doc_id]))),
            sha256(text or ""),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_preserves_duplicate_rows_null_rows_and_extra_columns(spark):
    docs_df = table(
        spark, [(1, "twice"), (1, "twice"), (None, None)], clashing="row IDs"
    )
    encoded_df = vocabulary().with_ids(docs_df)
    assert encoded_df.columns == ["doc_id", "text", "row", "ids"]
    assert to_sorted_rows(encoded_df) == [
        (None, None, "extra", []),
        *[(1, "twice", "extra", encode_reference("twice"))] * 2,
    ]


def test_decodes_ids_to_raw_bytes_and_unknown_ids_to_null(spark):
    ids = encode_reference("😀")
    id_lists = [ids[:1], ids[1:], [], None, [None], [len(ranks())], [-1]]
    ids_df = table(spark, enumerate(id_lists), "doc_id long, ids array<int>")
    decoded = [
        value
        for _, value in to_sorted_rows(
            ids_df.select("doc_id", vocabulary().decoded("ids").alias("bytes"))
        )
    ]
    assert decoded[0] and decoded[1] and decoded[0] + decoded[1] == "😀".encode()
    assert decoded[2:] == [b"", None, None, None, None]
