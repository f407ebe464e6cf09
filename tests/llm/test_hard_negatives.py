"""Tests for hard negative mining and its vertical scan against brute-force scoring of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reelrank.llm.hard_negatives import BLOCK_CELLS, MiningConfig, mine_hard_negatives
from reelrank.llm.vertical_scan import ColumnBlock
from tests.llm.corpus import table
from tests.support import to_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label string"


def all_pairs(
    rows: list[tuple], anchor_stride: int, config: MiningConfig
) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(config.scale * x) for x in vector]
        for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triplets = []
    for anchor in (vec_id for vec_id in vectors if vec_id % anchor_stride == 0):
        scores = {
            other: sum(a * b for a, b in zip(vectors[anchor], vectors[other]))
            for other in vectors
        }
        candidates = sorted(
            set(vectors) - {anchor}, key=lambda other: (-scores[other], other)
        )
        for positive in [
            other for other in candidates if labels[other] == labels[anchor]
        ][: config.n_positives]:
            low, high = (
                config.low_percent * scores[positive],
                config.high_percent * scores[positive],
            )
            hard_negatives = [
                other
                for other in candidates
                if labels[other] != labels[anchor]
                and low <= 100 * scores[other] <= high
            ]
            for rank, negative in enumerate(hard_negatives[: config.n_negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def generate_embedding_rows(n_rows: int) -> list[tuple]:
    """Generate coarsely quantized vectors with many tied scores. A third are duplicates, and one label dominates."""
    rng = np.random.default_rng(n_rows)
    vectors = rng.integers(-6, 7, (n_rows, 10)) / 300
    vectors[::3] = vectors[0]
    return [
        (n - 40, vectors[n].tolist(), str(rng.choice(list("aaabcd"))))
        for n in range(n_rows)
    ]


@settings(deadline=None, database=None)
@given(
    st.integers(0, 999),
    st.integers(1, 80),
    st.integers(0, 40),
    st.sampled_from([1, 200, 2**20, 2**28]),
)
def test_scan_returns_top_k_per_score_range(seed, n_rows, n_dims, magnitude):
    rng = np.random.default_rng(seed)
    anchor, *vectors = rng.integers(-magnitude, magnitude + 1, (n_rows + 1, n_dims))
    scores = np.array(vectors) @ anchor
    candidate_mask = rng.random(n_rows) < rng.random()
    score_ranges = np.array(
        [
            [-(2**62), 2**62],
            *np.sort(rng.choice(scores, (3, 2)) + rng.integers(-1, 2, (3, 2))),
        ]
    )
    results = ColumnBlock(np.array(vectors), np.abs(anchor)).search(
        anchor, candidate_mask.copy(), score_ranges, 3
    )
    for (low, high), (rows, row_scores) in zip(score_ranges, results, strict=True):
        rows_in_range = [
            row
            for row in range(n_rows)
            if candidate_mask[row] and low <= scores[row] <= high
        ]
        assert list(rows) == sorted(rows_in_range, key=lambda row: -scores[row])[:3]
        assert list(row_scores) == list(scores[rows])


def test_bounds_prune_most_cells_in_low_magnitude_anchor_dimensions():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-100, 100, (5_000, 64))
    anchor = rng.permutation((200 * 0.92 ** np.arange(64)).astype(int))
    block = ColumnBlock(vectors, anchor)
    ((rows, _),) = block.search(anchor, np.ones(5_000, bool), np.array([[0, 2**62]]), 5)
    assert list(rows) == list(np.argsort(-vectors @ anchor)[:5])
    assert anchor.all() and block.cells_read < 0.55 * vectors.size


@pytest.mark.parametrize("mining", [MiningConfig(), MiningConfig(2, 4, 0, 100, 1_000)])
def test_triplets_match_brute_force(spark, mining):
    rows = generate_embedding_rows(300)
    triplets_df = mine_hard_negatives(
        table(spark, rows, EMBEDDINGS_SCHEMA), col("vec_id") % 10 == 0, mining
    )
    assert to_sorted_rows(triplets_df) == all_pairs(rows, 10, mining) != []


def test_triplets_match_across_multiple_pages_and_block_batches(narrow_spark):
    session = narrow_spark.newSession()
    rows = generate_embedding_rows(250)
    session.conf.set(BLOCK_CELLS.name, 120)
    triplets_df = mine_hard_negatives(
        table(session, rows, EMBEDDINGS_SCHEMA), col("vec_id") % 15 == 0
    )
    assert to_sorted_rows(triplets_df) == all_pairs(rows, 15, MiningConfig())


def test_handles_skewed_label_distribution(spark):
    session = spark.newSession()
    session.conf.set(BLOCK_CELLS.name, 100)
    # The hot label's 200 rows exceed the first batch of blocks. Other labels have one to three rows, or no anchor.
    rows = [
        (n, vector, "hot" if n < 160 else str(n**2 // 1_000))
        for n, vector, _ in generate_embedding_rows(400)
    ]
    triplets_df = mine_hard_negatives(
        table(session, rows, EMBEDDINGS_SCHEMA), col("vec_id") % 7 == 0
    )
    expected = all_pairs(rows, 7, MiningConfig())
    assert {anchor < 160 for anchor, *_ in expected} == {True, False}
    assert to_sorted_rows(triplets_df) == expected


def test_keeps_edge_case_vectors_and_drops_invalid_and_duplicate_rows(spark):
    large_value_rows = [
        (500, [4e6, 4e6], "x"),
        (501, [4e6, 4e6 + 1], "x"),
        (502, [4e6, 1.0], "y"),
    ]
    ragged_rows = [
        (100, [], "a"),
        (110, [0.0] * 10, "b"),
        (120, [0.02] * 700, "c"),
        (130, [1], "z"),
    ]
    valid_rows = [*generate_embedding_rows(60), *large_value_rows, *ragged_rows]
    invalid_vectors = [
        [None, 0.5],
        [math.nan],
        [math.inf],
        [-math.inf],
        [1e300],
        [1e7],
        None,
    ]
    invalid_rows = [
        (None, [0.5], "a"),
        (200, [0.5], None),
        *((300 + 10 * n, vector, "a") for n, vector in enumerate(invalid_vectors)),
    ]
    duplicate_rows = [*valid_rows[:20], (130, [1], "zz")]
    embeddings_df = table(
        spark,
        valid_rows + invalid_rows + duplicate_rows,
        EMBEDDINGS_SCHEMA,
        clashing="vector row is_anchor score rank anchor_id",
    )
    expected = all_pairs(valid_rows, 10, MiningConfig())
    assert {100, 110, 120, 500} <= {anchor for anchor, *_ in expected}
    assert (
        to_sorted_rows(mine_hard_negatives(embeddings_df, col("vec_id") % 10 == 0))
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, [0.5], "a"), (2, [0.5], "a")]])
def test_returns_no_triplets_without_anchors(spark, rows):
    triplets_df = mine_hard_negatives(
        table(spark, rows, EMBEDDINGS_SCHEMA), col("vec_id") > 2
    )
    assert triplets_df.columns == [
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    ]
    assert triplets_df.isEmpty()
