"""Tests for the learned boundary index and fill-in-the-middle against a regex-based reference tokenizer."""

from __future__ import annotations

import re
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sequence, transform

from reelrank.llm.boundary_index import (
    boundary_offset,
    fit_segments,
    unit_boundaries,
    with_boundary_index,
)
from reelrank.llm.expected import INFILLED_DOCUMENTS_SQL
from reelrank.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from reelrank.llm.queries import infilled_documents
from reelrank.sources.scratch import stage
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    has_python_operator,
    generate_text,
    run_sql,
    table,
    write_input_tables,
)
from tests.support import assert_same_rows, to_sorted_rows

# Token lengths vary widely, so no single linear segment can predict their offsets.
UNEVEN_TOKEN_TEXT = (
    "x" * 900 + "!" * 700 + "word " * 200 + "😀é" * 300 + "y" * 5_000 + "."
)
EDGE_CASE_TEXTS = [
    None,
    "",
    "a",
    " ",
    "😀",
    "ée\r\n\0",
    "<P",
    "S><",
    "a<S>b",
    "<<M>>",
    "<p>",
    "ab<",
    UNEVEN_TOKEN_TEXT,
]


def get_token_boundaries(text: str) -> list[int]:
    return [0, *accumulate(map(len, re.findall("[A-Za-z]+|[^A-Za-z]", text)))]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ é😀\n1"), min_size=1))
def test_batch_boundaries_match_per_text_boundaries(texts):
    offsets, bounds = unit_boundaries(pa.array(texts))
    assert [list(offsets[start:end]) for start, end in pairwise(bounds)] == [
        get_token_boundaries(text) for text in texts
    ]


@pytest.mark.parametrize("max_error", [0, 3, 127])
def test_segments_respect_error_bound_and_never_span_two_texts(max_error):
    offsets, bounds = unit_boundaries(
        pa.array([UNEVEN_TOKEN_TEXT, "", generate_text(1, 5_000)])
    )
    starts, _, residuals = fit_segments(offsets, bounds, max_error)
    assert np.abs(residuals).max() <= max_error
    assert set(bounds[:-1]) <= set(starts)
    assert max_error < 127 or len(starts) < len(offsets) / 100


@pytest.mark.parametrize("max_error", [0, 2, 127])
def test_boundary_lookup_returns_exact_offsets(spark, max_error):
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 400)]
    indexed_df = with_boundary_index(table(spark, enumerate(texts)), max_error)
    ranks = sequence(lit(0), "boundaries.n_units")
    offsets = transform(ranks, lambda rank: boundary_offset(col("boundaries"), rank))
    actual = to_sorted_rows(indexed_df.select("doc_id", offsets.alias("offsets")))
    assert actual == [
        (doc_id, get_token_boundaries(text or "")) for doc_id, text in enumerate(texts)
    ]


def test_rejects_error_bound_exceeding_one_byte(spark):
    with pytest.raises(ValueError, match="one byte"):
        with_boundary_index(table(spark, []), 128)


@pytest.mark.parametrize("n_copies", [0, 12])
def test_query_matches_sql(spark, tmp_path, n_copies):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 3 * seed) for seed in range(15)),
    ] * n_copies + [generate_text(0, 150_000)][:n_copies]
    input_dir = write_input_tables(
        tmp_path, documents=(enumerate(texts, -20), DOCUMENTS_SCHEMA)
    )
    expected = run_sql(INFILLED_DOCUMENTS_SQL, input_dir)
    assert not n_copies or set(expected["form"].to_pylist()) == {"plain", "psm", "spm"}
    assert_same_rows(infilled_documents(spark, input_dir), expected)


def test_edge_case_rows_keep_extra_columns_and_round_trip(spark):
    rows = [
        (1, "one two three"),
        (1, "one two three"),
        (None, "no id at all"),
        (2, None),
    ]
    docs_df = table(spark, rows, clashing="row draws boundaries start end Form output")
    result = fill_in_middle(docs_df, InfillingConfig(percent=100))
    passthrough_cols = ["doc_id", "text", "row", "draws", "boundaries", "start", "end"]
    assert result.columns == [
        *passthrough_cols,
        "n_units",
        "form",
        "prefix_chars",
        "middle_chars",
        "output",
    ]
    result = (
        result.withColumn("restored", restore_original_text(col("output"), col("form")))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.restored for row in result] == [
        "no id at all",
        "one two three",
        "one two three",
        "",
    ]
    assert [row.form == "plain" for row in result] == [False, False, False, True]
    assert result[1] == result[2] and {row.boundaries for row in result} == {"extra"}


def test_stored_index_is_reused_across_epochs_without_python_udfs(spark, capsys):
    docs_df = table(spark, [(seed, generate_text(seed, 40)) for seed in range(30)])
    indexed_df = stage(with_boundary_index(docs_df))
    epoch1_df, epoch2_df = (
        fill_in_middle(indexed_df, InfillingConfig(100, 100, seed), index="boundaries")
        for seed in (1, 2)
    )
    assert not has_python_operator(epoch1_df, capsys)
    assert to_sorted_rows(epoch1_df, "doc_id", "output") == to_sorted_rows(
        fill_in_middle(docs_df, InfillingConfig(100, 100)), "doc_id", "output"
    )
    assert to_sorted_rows(epoch1_df, "doc_id", "output") != to_sorted_rows(
        epoch2_df, "doc_id", "output"
    )
    assert all(
        re.fullmatch("<S>.*<P>.*<M>.*", output, re.DOTALL)
        for (output,) in to_sorted_rows(epoch2_df, "output")
    )
