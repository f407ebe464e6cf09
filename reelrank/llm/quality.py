"""Document quality filtering by anomaly detection on rule statistics.

Two fixed rules reject texts that are too short or too repetitive. The other statistics have no individual
thresholds: an isolation forest scores them jointly, and the score threshold is calibrated on labelled rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    xxhash64,
)

from reelrank.llm.batches import (
    ByteClass,
    count_per_segment,
    flatten_bytes,
    segment_ids,
    split_words,
    window_hashes,
    with_text_fields,
)
from reelrank.llm.isolation_forest import IsolationForest
from reelrank.sources.scratch import stage

# Character count statistics. Each character is matched by its leading UTF-8 byte.
_COUNTED_BYTE_CLASSES = {
    "word_chars": ByteClass(rb"[^\s\x80-\xbf]"),
    "n_symbols": ByteClass(rb"[#*$%&|<>]"),
    "n_capitals": ByteClass(rb"[A-Z]"),
    "n_exclamations": ByteClass(rb"[!?]"),
    "n_non_letters": ByteClass(rb"[^\sA-Za-z\x80-\xff]"),
}
_FIELDS = ", ".join(
    f"{name} long"
    for name in (
        "n_words",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
        *_COUNTED_BYTE_CLASSES,
    )
)
_REPEAT_WORDS = 3
# Anomaly scores are rounded up into this many bins for threshold calibration.
_SCORE_STEPS = 1_000


@dataclass(frozen=True)
class QualityRules:
    """Settings for the fixed rules and the isolation forest, which trains on at most ``n_trees * tree_rows`` rows.

    ``contamination`` limits the fraction of bad training rows, because a frequent type of low-quality text would no
    longer be easy to isolate. ``default_threshold`` applies if no labelled row passes the fixed rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    n_trees: int = 200
    tree_rows: int = 256
    contamination: float = 0.02
    default_threshold: float = 0.6
    seed: int = 0


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics computed over the full ``text``, replacing columns of the same names. Null texts get all zeros.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words in a trigram that occurs more than once.
    """
    return with_text_fields(docs, _compute_statistics, _FIELDS)


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the rule statistics, ``base_failed``, ``anomaly`` and ``kept`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; other values and unknown ids are ignored.
    The threshold minimizes errors over all labelled rows that pass the fixed rules; ties are broken by taking
    the middle candidate. Null and empty texts fail the fixed rules. Duplicate rows and rows with a null id are
    scored like any other, and extra columns are ignored. Empty input returns no rows.
    """
    too_short = col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    raw_statistics = with_rule_statistics(docs.select("doc_id", "text")).drop("text")
    statistics = stage(
        raw_statistics.withColumn("base_failed", too_short | too_repetitive)
    )
    passed = statistics.where("NOT base_failed")
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )

    anomaly = _anomaly_score(
        _fit_forest(passed.join(valid_labels, "doc_id", "left"), rules)
    )
    threshold = _calibrate_threshold(
        passed.join(valid_labels, "doc_id").withColumn("anomaly", anomaly),
        rules.default_threshold,
    )
    scored = statistics.withColumn("anomaly", anomaly)
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("anomaly") <= threshold)
    )


def _compute_statistics(texts: pa.Array) -> dict:
    data, bounds = flatten_bytes(texts)
    words = split_words(texts)
    text_ids = segment_ids(words.bounds)
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + _REPEAT_WORDS <= words.bounds[1:][text_ids]
    )
    ngram_hashes = (
        window_hashes(words.hashes(), _REPEAT_WORDS) + text_ids.astype(np.uint64)
    )[starts]
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[
        starts[order[np.append(duplicates, duplicates + 1)], None]
        + np.arange(_REPEAT_WORDS)
    ] = True
    lines = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return {
        "n_words": np.diff(words.bounds),
        "n_lines": [len(text_lines) for text_lines in lines],
        "n_dup_lines": [len(text_lines) - len(set(text_lines)) for text_lines in lines],
        "n_repeat_words": count_per_segment(is_repeated, words.bounds),
        **{
            name: count_per_segment(byte_class.among(data), bounds)
            for name, byte_class in _COUNTED_BYTE_CLASSES.items()
        },
    }


def _features() -> Column:
    """Build the feature vector from ratios of the statistics, so that length alone does not make a text anomalous."""
    ratios = [
        ("word_chars", "n_words"),
        ("n_symbols", "n_words"),
        ("n_exclamations", "n_words"),
        ("n_repeat_words", "n_words"),
        ("n_symbols", "word_chars"),
        ("n_capitals", "word_chars"),
        ("n_non_letters", "word_chars"),
        ("n_dup_lines", "n_lines"),
    ]
    return array(*(col(count) / greatest(total, lit(1)) for count, total in ratios))


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return (
        features.flatten().to_numpy().reshape(len(features), -1 if len(features) else 0)
    )


def _fit_forest(rows: DataFrame, rules: QualityRules) -> IsolationForest:
    """Fit the forest on a seeded sample of labelled rows, deduplicated by feature vector.

    Unlabelled rows are used only to pad the sample to ``tree_rows``.
    """
    distinct = rows.groupBy(_features().alias("features")).agg(
        coalesce(F.min("quality"), lit(-1)).alias("label")
    )
    ordered = distinct.orderBy(col("label") < 0, xxhash64("features", lit(rules.seed)))
    sample = ordered.limit(rules.n_trees * rules.tree_rows).toArrow()
    points, labels = (
        _to_feature_matrix(sample["features"].combine_chunks()),
        sample["label"].to_numpy(),
    )
    good, bad, unlabelled = (points[labels == label] for label in (1, 0, -1))
    inliers = np.concatenate([good, unlabelled[: max(0, rules.tree_rows - len(good))]])
    points = np.concatenate(
        [inliers, bad[: math.ceil(rules.contamination * len(inliers))]]
    )
    return IsolationForest.grow(points, rules.n_trees, rules.tree_rows, rules.seed)


def _anomaly_score(forest: IsolationForest) -> Column:
    def score(features: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(_to_feature_matrix(features)))

    return arrow_udf(score, "double")(_features())


def _calibrate_threshold(labelled: DataFrame, default: float) -> float:
    """Return the threshold that minimizes classification errors, using a score histogram of all labelled rows."""
    gain = F.sum(2 * col("quality") - 1)
    histogram = (
        labelled.groupBy(ceil(col("anomaly") * _SCORE_STEPS)).agg(gain).collect()
    )
    if not histogram:
        return default
    gains = np.zeros(_SCORE_STEPS + 1)
    for score_bin, good_minus_bad in histogram:
        gains[score_bin] = good_minus_bad
    cumulative_gain = np.cumsum(gains)
    best_bins = np.flatnonzero(cumulative_gain == cumulative_gain.max())
    return int(best_bins[len(best_bins) // 2]) / _SCORE_STEPS
