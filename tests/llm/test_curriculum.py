"""Tests for source mixing against hand-computed targets and positions."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.llm.curriculum import (
    MixConfig,
    assign_positions,
    assign_ranks,
    ramp_schedule,
    sort_for_training,
)
from reelrank.llm.queries import mixed_sources
from tests.llm.corpus import has_python_operator, table, write_input_tables
from tests.support import to_sorted_rows

_SIZES_SCHEMA = "doc_id long, source string, size long"
_SCHEDULE_SCHEMA = "source string, weights array<double>"


def test_targets_are_capped_redistributed_and_met(spark, tmp_path):
    sizes = {
        "B": [5] * 4,
        "a": [10] * 15,
        "z": [7] * 90,
        "é": [20] * 50,
        None: [1, 0, 199],
    }
    rows = [
        (source, "w\xa0w\t" * size or None)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    documents = [
        (n, *row) for n, row in enumerate(rows)
    ], "doc_id long, source string, text string"
    mixed_pdf = (
        mixed_sources(spark, write_input_tables(tmp_path, documents=documents))
        .toPandas()
        .fillna({"source": "null"})
    )
    # Of 2,000 words, B is capped at 60. The remaining 1,940 are split by the weights 2, 1, 5 and 2.
    targets = {"B": 60, "a": 388, "z": 194, "é": 970, "null": 388}
    for source, group in mixed_pdf.groupby("source"):
        assert set(group.source_size) == {group["size"].sum()}
        assert list(group.target) == pytest.approx([targets[source]] * len(group))
        assert abs(group.taken.sum() - targets[source]) <= group["size"].max() / 2
        sample_counts = group.positions[group["size"] > 0].map(len)
        assert sample_counts.max() <= min(3, sample_counts.min() + 1)
    assert len(mixed_pdf) == len(rows) and mixed_pdf.taken.equals(
        mixed_pdf.positions.map(len) * mixed_pdf["size"]
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs_df = table(spark, [(1, "a", 10), (2, "b", 190), (3, "c", 800)], _SIZES_SCHEMA)
    schedule_df = ramp_schedule(docs_df, [1])
    assert to_sorted_rows(
        assign_positions(docs_df, schedule_df, MixConfig(max_epochs=2)), "target"
    ) == [(20,), (380,), (600,)]
    assert to_sorted_rows(
        assign_positions(docs_df, schedule_df, MixConfig(budget=9, max_epochs=2)),
        "taken",
    ) == [(20,), (380,), (1600,)]


def test_positions_follow_inverse_cdf_of_weights(spark, narrow_spark, capsys):
    weights = {"rising": [0.0, 2.0], "flat": [1.0], "pausing": [3.0, 0.0, 0.0, 3.0]}
    rows = [(n, list(weights)[n % 3], 10) for n in range(300)]
    docs_df = table(spark, rows, _SIZES_SCHEMA)
    schedule_df = table(spark, weights.items(), _SCHEDULE_SCHEMA)
    position_rows = to_sorted_rows(
        assign_positions(docs_df, schedule_df), "positions", "source", "doc_id"
    )
    times = np.linspace(0, 1, 100_001)
    for source, knots in weights.items():
        cumulative_weight = np.cumsum(
            np.interp(times, np.linspace(0, 1, len(knots)), knots)
        )
        cdf_values = np.interp(
            [
                positions[0]
                for positions, row_source, _ in position_rows
                if row_source == source
            ],
            times,
            cumulative_weight / cumulative_weight[-1],
        )
        np.testing.assert_allclose(cdf_values, (np.arange(100) + 0.5) / 100, atol=1e-4)

    sorted_df = sort_for_training(
        table(narrow_spark, rows[::-1], _SIZES_SCHEMA),
        table(narrow_spark, weights.items(), _SCHEDULE_SCHEMA),
    )
    positions_by_doc = {doc_id: positions for positions, _, doc_id in position_rows}
    assert [positions_by_doc[row.doc_id] for row in sorted_df.collect()] == list(
        positions_by_doc.values()
    )
    assert not has_python_operator(sorted_df, capsys)


def test_ranks_match_training_order(spark):
    docs_df = table(
        spark, [(n, "abbbbccccccc"[n % 12], n % 7) for n in range(120)], _SIZES_SCHEMA
    )
    schedule_df = ramp_schedule(docs_df, [5, 2, 1])
    ranked = to_sorted_rows(assign_ranks(docs_df, schedule_df), "doc_id", "ranks")
    ordered_ids = [
        row.doc_id for row in sort_for_training(docs_df, schedule_df).collect()
    ]
    assert sorted((rank, doc_id) for doc_id, ranks in ranked for rank in ranks) == list(
        enumerate(ordered_ids, 1)
    )
    assert {len(ranks) for _, ranks in ranked} == {0, 1, 2, 3}


def test_long_text_is_counted_and_sampled_in_full(spark, tmp_path):
    documents = [
        (1, "a", "word " * 300_000),
        (2, "a", None),
    ], "doc_id long, source string, text string"
    mixed_df = mixed_sources(spark, write_input_tables(tmp_path, documents=documents))
    assert to_sorted_rows(mixed_df, "doc_id", "size", "taken", "ranks") == [
        (1, 300_000, 300_000, [1]),
        (2, 0, 0, []),
    ]


def test_returns_one_result_per_edge_case_row(spark):
    rows = [
        (None, "a", 4),
        (1, "a", 4),
        (1, "a", 4),
        (2, "a", None),
        (3, "unplanned", 6),
        (4, "unwanted", 6),
    ]
    schedule_df = table(
        spark,
        [("a", [1.0, None]), ("unwanted", [0.0]), ("absent", [])],
        _SCHEDULE_SCHEMA,
    )
    mixed_df = assign_positions(
        table(spark, rows, _SIZES_SCHEMA, "key lot weight TAKEN"), schedule_df
    )
    assert mixed_df.columns[3:] == [
        "key",
        "lot",
        "weight",
        "source_size",
        "target",
        "taken",
        "positions",
    ]
    assert to_sorted_rows(mixed_df, "doc_id", "taken") == [
        (None, 8),
        (1, 8),
        (1, 8),
        (2, 0),
        (3, 0),
        (4, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs_df = table(spark, [], _SIZES_SCHEMA)
    assert sort_for_training(docs_df, ramp_schedule(docs_df, [5, 2, 1])).isEmpty()
