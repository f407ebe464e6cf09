"""Score document toxicity with a clause grammar whose insult lexicon and calibration are learned from labels."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    size,
    when,
    xxhash64,
)

from reelrank.llm.batches import (
    ByteClass,
    Words,
    segment_ids,
    iter_slices,
    split_words,
    with_text_fields,
)
from reelrank.llm.columns import unpack_row, pack_row, text_or_empty
from reelrank.llm.minhash import SUMMARY_FIELDS, MinHash
from reelrank.llm.toxicity_grammar import (
    ABUSIVE,
    INSULT,
    OTHER,
    CUE_WINDOW,
    SLIGHT,
    STOP,
    VOCABULARY,
    Grammar,
)
from reelrank.sources.scratch import scratch_scope, stage

_WORD_BYTES = ByteClass(rb"[a-z0-9\x80-\xff]")
_PUNCTUATION_BYTES = ByteClass(rb'[.!?;,:"\n]')
# Before tokenizing, strip apostrophes, convert typographic quotes to ASCII and turn other non-ASCII symbols to spaces.
_NORMALIZATION_RULES = (("['’]", ""), ("[“”„«»]", '"'), (r"[^\x00-\x7f\pL\pM\pN]", " "))
_FIELDS = (
    "n_tokens long, n_clauses long, evidence double, peak double, worst_clause string"
)

# Labelled texts that share any of these few LSH bands are treated as near-duplicates and counted once in training.
_DEDUP_MINHASH = MinHash(n_samples=48, sketch_bits=64, miss_chance=0.01)
# Each word is modelled as either an insult or independent of the label. These set the assumed
# P(toxic | text contains an insult) and the prior of one insult per ``_WORDS_PER_INSULT`` words.
_INSULT_PRECISION = 0.9
_WORDS_PER_INSULT = 2_000
# Strength of the L2 regularization towards the default coefficients.
_PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of ``insults`` and logistic ``coefficients`` for the intercept, peak, evidence and evidence density.

    The defaults work for English without training.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(VOCABULARY[INSULT].split(), 0.9)
    )
    coefficients: tuple[float, ...] = (-4.0, 4.0, 1.0, 0.5)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed only from the full ``text``, and its supporting features.

    ``n_clauses`` counts the clauses that the grammar matches. Each has a strength below 1; ``evidence`` is their
    sum, ``peak`` the maximum, and ``worst_clause`` the first clause of that strength, or null. ``n_tokens`` counts
    words and punctuation. Null or empty text scores the same as text with no matches. Every row is returned, and
    existing columns with these names are overwritten. Empty input returns no rows.
    """
    matched = with_text_fields(docs, _ClauseScorer(model.insults).read, _FIELDS)
    logit = sum(
        coefficient * feature
        for coefficient, feature in zip(model.coefficients, _features())
    )
    return matched.withColumn("score", 1 / (1 + exp(-logit)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with all columns unchanged."""
    scored = score_toxicity(pack_row(docs, text=text_or_empty()), model)
    return unpack_row(scored.where(col("score") < threshold))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> ToxicityModel:
    """Fit the insult lexicon (in any language) and score calibration on at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values and unknown ids are ignored, and conflicting labels
    resolve to 1. Exact and near-duplicates count once. The default model is returned unless both classes are present.
    """
    with scratch_scope(docs.sparkSession):
        examples = _sample_training_examples(docs, labels, max_rows)
        base_rate = examples.agg(avg("toxic")).first()[0]
        if base_rate in (None, 0, 1):
            return ToxicityModel()
        insults = _fit_insult_weights(examples, base_rate)
        scored = score_toxicity(examples, ToxicityModel(insults))
        rows = np.column_stack(scored.select("toxic", *_features()).toArrow().columns)
    rows = rows[np.lexsort(rows.T)]
    return ToxicityModel(
        insults,
        _fit_logistic(rows[:, 1:], rows[:, 0], np.array(ToxicityModel().coefficients)),
    )


def _tokenize(texts: pa.Array) -> Words:
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _NORMALIZATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return split_words(texts, _WORD_BYTES, _PUNCTUATION_BYTES)


class _ClauseScorer:
    """Scores clauses with the grammar, skipping those without an abusive word because they cannot match."""

    def __init__(self, insults: Mapping[str, float]):
        cues = {
            word: (cue, 1.0)
            for cue, words in VOCABULARY.items()
            if cue != INSULT
            for word in words.split()
        }
        lexicon = {"": (OTHER, 1.0), "\n": (STOP, 1.0), **cues}
        for word, weight in insults.items():
            if word not in lexicon or lexicon[word][0] == SLIGHT:
                lexicon[word] = INSULT, weight
        self._words = pa.array([word.encode() for word in lexicon], pa.large_binary())
        self._symbols, self._weights = (
            np.array(column) for column in zip(*lexicon.values())
        )
        self._grammar = Grammar()

    def read(self, texts: pa.Array) -> dict:
        tokens, offsets = _tokenize(texts)
        word_ids = pc.index_in(tokens, self._words).fill_null(0).to_numpy()
        symbols = self._symbols[word_ids]
        breaks = np.sort(np.append(offsets, np.flatnonzero(symbols == STOP) + 1))
        ends = np.unique(
            np.searchsorted(breaks, np.flatnonzero(np.isin(symbols, ABUSIVE)), "right")
        )
        # Skip OTHER tokens outside the last cue's window, as they cannot change the state.
        indices = np.arange(len(symbols))
        in_window = (
            indices
            - np.maximum.accumulate(
                np.where(symbols == OTHER, -CUE_WINDOW - 1, indices)
            )
            <= CUE_WINDOW
        )

        n_clauses = np.zeros(len(texts), np.int64)
        evidence = np.zeros(len(texts))
        peak = np.zeros(len(texts))
        worst_clauses: list[str | None] = [None] * len(texts)
        for start, end, text_idx in zip(
            breaks[ends - 1], breaks[ends], np.searchsorted(offsets, breaks[ends]) - 1
        ):
            clause = word_ids[start:end][in_window[start:end]]
            strength = -math.expm1(
                -self._grammar.score(
                    self._symbols[clause].tolist(), self._weights[clause].tolist()
                )
            )
            n_clauses[text_idx] += strength > 0
            evidence[text_idx] += strength
            if strength > peak[text_idx]:
                peak[text_idx], worst_clauses[text_idx] = (
                    strength,
                    b" ".join(tokens[start:end].to_pylist()).decode(),
                )
        clause_stats = {
            "n_clauses": n_clauses,
            "evidence": evidence,
            "peak": peak,
            "worst_clause": worst_clauses,
        }
        return {"n_tokens": np.diff(offsets), **clause_stats}


def _features() -> list[Column]:
    density = 100 * col("evidence") / greatest("n_tokens", lit(1))
    return [lit(1.0), col("peak"), log1p("evidence"), log1p(density)]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a seeded sample of ``text`` and ``toxic`` without near-duplicates. ``max_rows`` bounds both broadcasts."""
    valid = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("long").alias("toxic"))
    )
    sampled_labels = (
        valid.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(stage(sampled_labels)), "doc_id"
    )
    sample = stage(texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")))
    doc_bands = with_text_fields(
        sample, _DEDUP_MINHASH.summarize, SUMMARY_FIELDS
    ).select(
        "doc_id",
        "toxic",
        size("bands").alias("n_bands"),
        explode("bands").alias("band"),
    )
    bucket_min_ids = doc_bands.groupBy("toxic", "n_bands", "band").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_ids = (
        bucket_min_ids.groupBy("doc_id", "n_bands")
        .count()
        .where("count = n_bands")
        .select("doc_id")
    )
    return sample.join(broadcast(stage(canonical_ids)), "doc_id").select(
        "text", "toxic"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each slice's document frequencies by word and label."""
    for batch in batches:
        for label in (0, 1):
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["toxic"], label))
            ):
                tokens, offsets = _tokenize(texts)
                occurrences = pa.table({"word": tokens, "text": segment_ids(offsets)})
                counts = occurrences.group_by("word", use_threads=False).aggregate(
                    [("text", "count_distinct")]
                )
                words = counts["word"].cast(pa.string())
                n_docs = counts["text_count_distinct"]
                yield from pa.table(
                    {"word": words, "n": n_docs, "n_toxic": pc.multiply(n_docs, label)}
                ).to_batches()


def _fit_insult_weights(examples: DataFrame, base_rate: float) -> dict[str, float]:
    """Return precision-based weights for the default insults and words with an insult posterior above 0.5.

    The result is not capped; the sample bounds its size. ``SLIGHT`` words have a prior of 0.5.
    """
    defaults = ToxicityModel().insults
    counts = examples.mapInArrow(_count_words, "word string, n long, n_toxic long")
    n_docs, n_toxic = F.sum("n"), F.sum("n_toxic")
    prior_precision = max(_INSULT_PRECISION, (1 + base_rate) / 2)
    log_odds = (
        n_toxic * math.log(prior_precision / base_rate)
        + (n_docs - n_toxic) * math.log((1 - prior_precision) / (1 - base_rate))
        - when(col("word").isin(VOCABULARY[SLIGHT].split()), 0).otherwise(
            math.log(_WORDS_PER_INSULT)
        )
    )
    lift = ((n_toxic + 2 * prior_precision) / (n_docs + 2) - base_rate) / (
        1 - base_rate
    )
    word_stats = counts.groupBy("word").agg(
        log_odds.alias("log_odds"), greatest(lift, lit(0.0)).alias("lift")
    )
    posterior = when(col("word").isin(*defaults), 1.0).otherwise(
        1 / (1 + exp(-col("log_odds")))
    )
    return {
        **defaults,
        **dict(
            word_stats.where(posterior > 0.5)
            .select("word", posterior * col("lift"))
            .collect()
        ),
    }


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression with a Gaussian prior around ``prior``, using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + _PRIOR_STRENGTH / 2 * ((weights - prior) ** 2).sum()

    weights = prior
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (weights - prior)
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(weights.tolist())
