"""Tests for tokenization and sequence packing against the reference tokenizer and sequential best-fit decreasing."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm.packing import assemble_sequences, pack_pieces
from reelrank.llm.packing_plan import (
    best_fit_decreasing,
    split_into_phases,
    plan_sequences,
)
from reelrank.llm.queries import TOKENIZER_FILE, packed_documents
from reelrank.llm.tokens import ID_TYPE, encode, tokenize_into_pieces
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, table, write_input_tables
from tests.support import to_sorted_rows

_FRAGMENTS = [
    *"aZ1 .,'!<\n\t\r\x1c\x85\xa0 é×ß中😀\0",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def get_tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def count_bins_sequentially(lengths: list[int], capacity: int) -> int:
    remaining_capacities: list[int] = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if remaining < capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)
    return len(remaining_capacities)


def n_sequences(patterns) -> int:
    return sum(pattern.n_sequences for pattern in patterns)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=5,
    )
)
@example(texts=["\n\n", "a", "\n\n<|endoftext|>"])
def test_distinct_word_encoding_matches_full_text_encoding(tokenizer, texts):
    actual = [
        token_ids.tolist()
        for token_ids in encode(tokenizer, pa.array(texts, pa.string()))
    ]
    assert actual == [encode_text(tokenizer, text) for text in texts]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encodes_multi_slice_texts_with_each_tokenizer(name):
    loaded_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = ["Some Words", generate_text(0, 200_000), "", "and more", ""]
    assert [
        token_ids.tolist() for token_ids in encode(loaded_tokenizer, pa.array(texts))
    ] == [encode_text(loaded_tokenizer, text) for text in texts]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=120))
def test_plans_assign_each_piece_once_within_capacity(lengths):
    assigned_counts = Counter()
    for pieces, count in plan_sequences(Counter(lengths), 40):
        assert count > 0 and 0 < sum(pieces.elements()) <= 40
        assigned_counts.update(list(pieces.elements()) * count)
    assert assigned_counts == Counter(lengths)
    assert n_sequences(
        best_fit_decreasing(Counter(lengths), 40)
    ) == count_bins_sequentially(lengths, 40)


def brute_force_min_sequences(
    lengths: tuple[int, ...], remaining_capacities: tuple[int, ...] = ()
) -> int:
    """Return the minimum number of 40-token sequences needed to pack the pieces, using exhaustive search."""
    if not lengths:
        return len(remaining_capacities)
    first, rest = lengths[0], lengths[1:]
    placements = [
        (*remaining_capacities[:n], remaining - first, *remaining_capacities[n + 1 :])
        for n, remaining in enumerate(remaining_capacities)
        if remaining >= first
    ]
    return min(
        brute_force_min_sequences(rest, capacities)
        for capacities in [*placements, (*remaining_capacities, 40 - first)]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=8))
def test_small_plans_are_within_one_sequence_of_the_optimum(lengths):
    assert (
        0
        <= n_sequences(plan_sequences(Counter(lengths), 40))
        - brute_force_min_sequences(tuple(lengths))
        <= 1
    )


def test_exact_complements_use_fewer_sequences_than_best_fit():
    histogram = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert n_sequences(plan_sequences(histogram, 100)) == 9 * 10**9
    assert n_sequences(best_fit_decreasing(histogram, 100)) == 11 * 10**9


def test_lognormal_lengths_are_packed_near_optimally():
    lengths = (
        np.random.default_rng(0).lognormal(5.5, 0.8, 20_000).astype(int) % 1024 + 1
    )
    assert (
        n_sequences(plan_sequences(Counter(lengths.tolist()), 1024))
        <= lengths.sum() / 1024 + 3
    )


def test_documents_are_split_and_packed_contiguously(spark, tokenizer, tmp_path):
    texts = [
        None,
        "",
        " a" * 1023,
        " a" * 1024,
        " a" * 2047,
        generate_text(0, 30_000),
        *(generate_text(n, 5 * n) for n in range(90)),
    ]
    packed_pdf = packed_documents(
        spark,
        write_input_tables(tmp_path, documents=(enumerate(texts), DOCUMENTS_SCHEMA)),
    ).toPandas()
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array([*encode_text(tokenizer, text), 2], ID_TYPE)
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -1024))):
            start = max(0, end - 1024)
            expected.append(
                [
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                ]
            )
    assert (
        sorted(
            packed_pdf[
                ["doc_id", "piece", "start", "length", "ids_crc32"]
            ].values.tolist()
        )
        == expected
    )
    end_offsets = (
        packed_pdf.sort_values("offset")
        .groupby("sequence_id")
        .length.cumsum()
        .sort_index()
    )
    assert (
        end_offsets.equals(packed_pdf.offset + packed_pdf.length)
        and end_offsets.max() == 1024
    )
    assert (
        packed_pdf.sequence_id.nunique()
        <= count_bins_sequentially(list(packed_pdf.length), 1024) + 1
    )


def test_sequences_preserve_edge_case_tokens_regardless_of_partitioning(
    spark, narrow_spark, tokenizer
):
    rows = [
        (None, "no id"),
        (1, None),
        *[(2, generate_text(0, 12))] * 2,
        *((n, "equal length") for n in range(3, 30)),
    ]

    def build_sequences(session):
        pieces_df = tokenize_into_pieces(
            table(session, rows, clashing="piece pieces ids"),
            get_tokenizer_path(),
            16,
            0,
        )
        return to_sorted_rows(
            assemble_sequences(
                pack_pieces(pieces_df.selectExpr("*", "0 AS key", "'x' AS offset"), 16)
            )
        )

    token_counts = Counter()
    sequences = build_sequences(spark)
    for _, token_ids, pieces in sequences:
        for piece in pieces:
            piece_token_ids = np.frombuffer(token_ids, ID_TYPE)[
                piece.offset : piece.offset + piece.length
            ].tolist()
            token_counts.update(
                (piece.doc_id, *token)
                for token in enumerate(piece_token_ids, piece.start)
            )
    assert token_counts == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*encode_text(tokenizer, text), 0])
    )
    assert sequences == build_sequences(narrow_spark)


def test_empty_input_returns_no_pieces_and_invalid_lengths_raise(spark, tmp_path):
    assert packed_documents(
        spark, write_input_tables(tmp_path, documents=([], DOCUMENTS_SCHEMA))
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces have no length from 1 to 8"):
        pack_pieces(
            table(spark, [(None,), (0,), (9,), (8,)], "length long"), 8, ["length"]
        )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 200)), st.integers(1, 20))
def test_split_into_phases_preserves_sequences(histogram, n_phases):
    def count_by_pattern(patterns) -> Counter:
        return Counter(
            frozenset(pieces.items())
            for pieces, count in patterns
            for _ in range(count)
        )

    plan = plan_sequences(histogram, 40)
    assert count_by_pattern(split_into_phases(plan, n_phases)) == count_by_pattern(plan)
    assert split_into_phases(plan, 1) == plan
