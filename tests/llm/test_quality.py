"""Tests for quality rule statistics against reference SQL, and for the isolation forest on unlabelled documents."""

from __future__ import annotations

import numpy as np
import pytest

from reelrank.llm.expected import RULE_STATISTICS_SQL
from reelrank.llm.isolation_forest import IsolationForest
from reelrank.llm.quality import _calibrate_threshold, evaluate_quality
from reelrank.llm.queries import document_quality
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    generate_text,
    run_sql,
    table,
    write_input_tables,
)
from tests.support import assert_same_rows, to_sorted_rows


def corrupt_text(text: str, variant: int) -> str:
    """Return synthetic low-quality text by applying one of three corruption patterns."""
    return [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
    ][variant % 3]


def test_forest_scores_outliers_highest():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(1_000, 3)), [[9, 9, 0], [0, -9, 9]]]
    )
    scores = IsolationForest.grow(points, 100, 256, 0).anomaly(points)
    assert set(np.argsort(scores)[-2:]) == {1_000, 1_001} and np.median(scores) < 0.5
    for degenerate_sample in (points[:0], points[:1], np.ones((9, 3))):
        np.testing.assert_allclose(
            IsolationForest.grow(degenerate_sample, 5, 256, 0).anomaly(points), 0.5
        )


def test_anomaly_scores_match_reference_tree_traversal():
    points = np.random.default_rng(1).integers(0, 4, (32, 3)).astype(float)
    forest = IsolationForest.grow(points, 20, 32, 0)

    def average_path_length(n: int) -> float:
        return 2 * sum(1 / k for k in range(1, n)) - 2 * (n - 1) / n

    def path_length(
        point: np.ndarray, features: np.ndarray, thresholds: np.ndarray
    ) -> float:
        node, depth, samples = 1, 0, points
        while depth < 5 and (samples != point).any():
            is_right = point[features[node]] > thresholds[node]
            node, depth, samples = (
                2 * node + is_right,
                depth + 1,
                samples[(samples[:, features[node]] > thresholds[node]) == is_right],
            )
        return depth + average_path_length(len(samples))

    mean_path_lengths = [
        np.mean(
            [path_length(point, *tree) for tree in zip(forest.features, forest.cuts)]
        )
        for point in points
    ]
    assert list(forest.anomaly(points)) == pytest.approx(
        [2 ** (-mean / average_path_length(32)) for mean in mean_path_lengths]
    )


def test_calibration_selects_median_of_tied_thresholds(spark):
    labelled_df = table(spark, [(0.25, 1), (0.75, 0)], "anomaly double, quality int")
    assert _calibrate_threshold(labelled_df, 0.9) == pytest.approx(0.5, abs=0.01)


def test_statistics_match_sql_and_unlabelled_corrupt_documents_are_rejected(
    spark, tmp_path
):
    texts = [
        (
            corrupt_text(generate_text(n, 60 + n % 90), n)
            if n % 8 == 0
            else generate_text(n, 60 + n % 90)
        )
        for n in range(1_000)
    ]
    edge_cases = [
        None,
        "",
        " \n\n \n ",
        "a a a",
        "a a a a",
        "x y z\nx y z\nx y z \nX y z",
        "é😀\xa0<\x0b>",
        "a b c " * 20,
    ]
    documents = enumerate(
        [
            *texts,
            *edge_cases,
            "p q",
            "r p q r",
            generate_text(0, 49),
            generate_text(1, 250_000),
        ]
    )
    labels = [(n, int(n % 8 > 0), 0) for n in range(600)]
    input_dir = write_input_tables(
        tmp_path,
        documents=(documents, DOCUMENTS_SCHEMA),
        labels=(labels, LABELS_SCHEMA),
    )
    quality_table = document_quality(spark, input_dir).toArrow()
    assert_same_rows(
        quality_table.drop_columns(["kept", "anomaly"]),
        run_sql(RULE_STATISTICS_SQL, input_dir),
    )
    quality_pdf = quality_table.to_pandas()
    unlabelled_pdf = quality_pdf[quality_pdf.doc_id.between(600, 999)]
    assert (unlabelled_pdf.kept == (unlabelled_pdf.doc_id % 8 > 0)).mean() > 0.97
    assert not quality_pdf.kept[quality_pdf.base_failed].any()


def test_labels_shift_threshold_and_edge_case_rows_are_evaluated(spark):
    text = generate_text(0, 80)
    docs_df = table(
        spark,
        [(None, text), (1, text), (1, text), (2, None)],
        clashing="kept quality n_words",
    )
    for labels, expected_kept in ([], True), (
        [(1, 0, 0), (1, None, 0), (None, 1, 0)],
        False,
    ):
        quality_df = evaluate_quality(docs_df, table(spark, labels, LABELS_SCHEMA))
        assert to_sorted_rows(quality_df, "doc_id", "kept") == [
            (None, expected_kept),
            (1, expected_kept),
            (1, expected_kept),
            (2, False),
        ]


def test_empty_input_returns_no_quality_results(spark):
    assert evaluate_quality(table(spark, []), table(spark, [], LABELS_SCHEMA)).isEmpty()
