"""Linear rating model: feature names, predictions and top coefficients."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from reelrank.operators.movie_features import MOVIE_NUMBERS
from reelrank.operators.movie_rows import with_movie_columns
from reelrank.operators.ranking import top_k_overall
from reelrank.operators.text_features import TextFeatures
from reelrank.operators.vectors import dot_with
from reelrank.sources.scratch import stage

log = logging.getLogger(__name__)

# Feature names in saved models: the prefix for all tokens (including tag tokens), the five numeric features (in
# column order, keyed by design matrix column) and the intercept.
TOKEN_PREFIX = "genre:"
NUMBER_FEATURES = {
    "mean_rating": "num:global_mean_rating",
    "log1p_rating_count": "num:log1p_rating_count",
    "year_norm": "num:year_norm",
    "user_mean_rating": "user_mean_rating",
    "user_movie_sim": "user_movie_sim",
}
INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """Model weights in a vocabulary's column order: one per term, then one per numeric feature."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def from_named(cls, named_weights: DataFrame, vocabulary: DataFrame) -> LinearModel:
        """Build a model by aligning ``feature`` and ``coef`` rows to a vocabulary. Missing weights default to 0."""
        aligned = (
            align_weights(named_weights, vocabulary).toArrow().sort_by("feature_index")
        )
        return cls(aligned["coef"].to_numpy(), aligned[INTERCEPT][0].as_py())

    def coefficients(self, vocabulary: DataFrame) -> DataFrame:
        """Return the weights as rows of ``feature_index``, ``feature`` and ``coef``."""
        coefs = pa.table(
            {
                "feature_index": np.arange(len(self.weights), dtype=np.int32),
                "coef": self.weights,
            }
        )
        return feature_names(vocabulary).join(
            vocabulary.sparkSession.createDataFrame(coefs), "feature_index"
        )

    def weight_of(self, column: str) -> float:
        """Return the weight of a numeric feature."""
        return float(
            self.weights[list(NUMBER_FEATURES).index(column) - len(NUMBER_FEATURES)]
        )

    def text_effect(self) -> Column:
        """Return the text features' contribution to the prediction. Requires the movie's vector columns."""
        return dot_with(self.weights[: -len(NUMBER_FEATURES)])

    def effect_of(self, *columns: str) -> Column:
        """Return the given numeric features' contribution to the prediction, treating nulls as 0."""
        zero = lit(0.0)
        return sum(
            (coalesce(name, zero) * self.weight_of(name) for name in columns), zero
        )

    def movie_effect(self) -> Column:
        """Return the user-independent part of the prediction."""
        return self.text_effect() + self.effect_of(*MOVIE_NUMBERS)

    def prediction(self, text_effect: Column) -> Column:
        """Return the unclipped prediction for design matrix rows, given each movie's ``text_effect``."""
        return self.intercept + text_effect + self.effect_of(*NUMBER_FEATURES)


def with_predictions(
    design_df: DataFrame, text: TextFeatures, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Add one prediction column per model, named by its key in ``models``. All models share a single join."""
    effects = text.vectors.select(
        "movie_id", *(model.text_effect().alias(name) for name, model in models.items())
    )
    return with_movie_columns(design_df, stage(effects)).withColumns(
        {
            name: model.prediction(coalesce(name, lit(0.0)))
            for name, model in models.items()
        }
    )


def token_feature(token: Column | str) -> Column:
    """Return the feature name for a token."""
    return concat(lit(TOKEN_PREFIX), token)


def feature_names(vocabulary: DataFrame) -> DataFrame:
    """Map each ``feature_index`` to its ``feature`` name."""
    token_features = vocabulary.select(
        col("term_id").alias("feature_index"), token_feature("token").alias("feature")
    )
    numeric_features = (
        vocabulary.agg(count("*").cast("int").alias("n_tokens"))
        .select(
            "n_tokens",
            posexplode(lit(list(NUMBER_FEATURES.values()))).alias("place", "feature"),
        )
        .select((col("n_tokens") + col("place")).alias("feature_index"), "feature")
    )
    return token_features.unionByName(numeric_features)


def with_intercept_row(coefficients: DataFrame, intercept: float) -> DataFrame:
    """Select ``feature`` and ``coef`` from ``coefficients`` and append a row for the intercept."""
    intercept_row = coefficients.sparkSession.range(0, 1, 1, 1).select(
        lit(INTERCEPT), lit(float(intercept))
    )
    return coefficients.select("feature", "coef").union(intercept_row)


def align_weights(named_weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per vocabulary feature with its weight (0 if not ``in_model``) and the intercept."""
    intercept = named_weights.where(col("feature") == INTERCEPT).select("coef").scalar()
    return (
        feature_names(vocabulary)
        .join(named_weights, "feature", "left")
        .select(
            "feature_index",
            "feature",
            coalesce("coef", lit(0.0)).alias("coef"),
            isnotnull("coef").alias("in_model"),
            coalesce(intercept, lit(0.0)).alias(INTERCEPT),
        )
    )


def warn_if_misaligned(named_weights: DataFrame, vocabulary: DataFrame) -> None:
    """Log a warning if the model was trained on features that differ from the vocabulary's."""
    joined = feature_names(vocabulary).join(
        named_weights.where(col("feature") != INTERCEPT), "feature", "full"
    )
    n_missing, n_unused = joined.agg(
        count_if(isnull("coef")), count_if(isnull("feature_index"))
    ).first()
    if n_missing or n_unused:
        log.warning(
            "The model's features differ from the store's: %d features have no weight and %d weights no feature.",
            n_missing,
            n_unused,
        )


def get_top_features(
    named_weights: DataFrame, vocabulary: DataFrame, n: int = 15
) -> DataFrame:
    """Return the vocabulary features with the ``n`` most positive and the ``n`` most negative coefficients."""
    matched = named_weights.join(feature_names(vocabulary), "feature", "semi")
    top_positive = top_k_overall(
        matched.where(col("coef") > 0), [desc("coef"), desc("feature")], n
    )
    top_negative = top_k_overall(matched.where(col("coef") < 0), ["coef", "feature"], n)
    direction = when(col("coef") > 0, "positive").otherwise("negative")
    return top_positive.unionByName(top_negative).select(
        direction.alias("direction"), "rank", "feature", "coef"
    )
