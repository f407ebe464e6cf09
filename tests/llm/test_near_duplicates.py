"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import near_duplicates
from reelrank.llm.components import connected_components
from reelrank.llm.expected import NEAR_DUPLICATE_GROUPS_SQL
from reelrank.llm.minhash import MinHash
from reelrank.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from reelrank.llm.queries import near_duplicate_documents
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_text,
    run_sql,
    table,
    write_input_tables,
)
from tests.support import assert_same_rows, to_sorted_rows


def make_word_sequence(prefix: str, start: int, n_shingles: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, start + n_shingles + 4))


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    base_words = generate_text(0, 160).split()
    cluster = [
        " ".join(f"x{n}" if rng.random() < 0.012 else word for word in base_words)
        for n in range(90)
    ]
    chain = [make_word_sequence("c", 7 * step, 100) for step in range(40)]
    at_threshold, below_threshold = (
        [make_word_sequence(prefix, 0, 100), make_word_sequence(prefix, 0, n)]
        for prefix, n in (("a", 85), ("b", 84))
    )
    short_texts = [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "two one",
        "É",
        "é",
        "a b c d e",
        "a b c d",
    ]
    return [
        *cluster,
        *chain,
        *at_threshold,
        *below_threshold,
        *short_texts,
        generate_text(1, 40_000),
        generate_text(1, 39_000),
        *[generate_text(2, 30)] * 60,
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé \t\n\x0b\xa0", max_size=30), min_size=1, max_size=6))
def test_shingle_sets_have_exact_sizes_and_intersections(texts):
    tokenized_texts = [text.encode().lower().split() for text in texts]
    expected = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}
        for words in tokenized_texts
    ]
    shingle_sets = MinHash().sets(pa.array(texts))
    assert list(np.diff(shingle_sets.bounds)) == list(map(len, expected))
    first, *others = shingle_sets.bitmaps()
    assert [np.bitwise_count(first & other).sum() for other in others] == [
        len(expected[0] & s) for s in expected[1:]
    ]


@pytest.mark.parametrize("similarity", [0.85, 0.95, 1.0])
def test_minhash_estimates_similarity_and_retains_similar_pairs(similarity):
    minhash = MinHash(0.85)
    texts = (
        [make_word_sequence(f"t{n}_", 0, size) for n in range(400)]
        for size in (100, round(100 * similarity))
    )
    left, right = (minhash.samples(minhash.sets(pa.array(side))) for side in texts)
    distances = np.bitwise_count(minhash.sketches(left) ^ minhash.sketches(right)).sum(
        axis=1
    )
    estimates = np.array([minhash.estimate(int(distance)) for distance in distances])
    assert (
        estimates.mean() == pytest.approx(similarity, abs=0.005)
        and estimates.std() < 0.03
    )
    assert (
        distances.max() <= minhash.max_distance()
        and (minhash.bands(left) == minhash.bands(right)).any(axis=1).all()
    )
    assert minhash.estimate(minhash.max_distance()) > 0.7


@pytest.mark.parametrize("session", ["spark", "narrow_spark"])
def test_groups_match_all_pairs_reference(request, session, tmp_path):
    texts = make_edge_case_texts()
    doc_ids = random.Random(1).sample(range(-500, 500), len(texts))
    input_dir = write_input_tables(
        tmp_path, documents=(zip(doc_ids, texts), DOCUMENTS_SCHEMA)
    )
    groups_df = near_duplicate_documents(request.getfixturevalue(session), input_dir)
    assert_same_rows(groups_df, run_sql(NEAR_DUPLICATE_GROUPS_SQL, input_dir))


def test_texts_sharing_only_boilerplate_are_not_replicated_across_blocks(
    narrow_spark, monkeypatch
):
    texts = [
        f"{generate_text(0, 300)} {make_word_sequence(f'own{n}_', 0, 50 + n % 100)}"
        for n in range(300)
    ]
    texts += [f"{text} more" for text in texts[:20]]
    original_label_tiles = near_duplicates._label_tiles
    row_counts = []

    def label_tiles_spy(tiles_df, minhash):
        row_counts.append(tiles_df.count())
        return original_label_tiles(tiles_df, minhash)

    monkeypatch.setattr(near_duplicates, "_label_tiles", label_tiles_spy)
    groups_df = near_duplicate_groups(table(narrow_spark, enumerate(texts)))
    assert to_sorted_rows(groups_df, "doc_id", "component_id") == [
        (n, n % 300) for n in range(320)
    ]
    assert row_counts[0] < 1.2 * len(texts) and row_counts[1] <= 2 * 40


def test_deduplication_keeps_one_row_per_group_and_all_null_ids(spark):
    text = generate_text(3, 200)
    rows = [
        (2, text),
        (2, text),
        (5, text + " more"),
        (None, text),
        (7, None),
        (8, None),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, clashing="id kept row component_id")
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "id",
        "kept",
        "row",
        "component_id",
    ]
    assert to_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (None, "extra"),
        (2, "extra"),
        (7, "extra"),
        (8, "extra"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).isEmpty()


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 120)),
        (50, 50),
        (51, None),
    ]
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 120), 999]),
    ]
    assert (
        to_sorted_rows(connected_components(table(spark, edges, "a long, b long")))
        == expected
    )
