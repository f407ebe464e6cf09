"""Promote a newly trained rating model only if it outperforms the current one on new ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelrank.functions.ratings import is_finite
from reelrank.operators.design import FrozenFeatures, Raters
from reelrank.operators.evaluation import errors_by_predictor
from reelrank.operators.interactions import training_votes
from reelrank.operators.joins import lookup_join
from reelrank.operators.linear_model import LinearModel, with_predictions
from reelrank.operators.ridge import DEFAULT_ALPHA, ridge_solver
from reelrank.plans.feature_store import load_store
from reelrank.plans.ingest import validate_records_by_kind
from reelrank.plans.training import load_weights, save_fitted_model, save_weights
from reelrank.runtime import run_concurrently
from reelrank.sources.deliveries import RATINGS
from reelrank.sources.scratch import stage

_RATING_KEY = ["user_id", "movie_id"]


def promote_better_model(
    spark: SparkSession,
    model_dir: str,
    store_dir: str,
    ratings: DataFrame,
    records: DataFrame,
    output_dir: str,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Fit a 'candidate' model on ``ratings`` and promote it over the 'saved' model if its RMSE is lower.

    Both are evaluated on a holdout of delivered ratings for previously unrated user-movie pairs, which is excluded from
    all features to prevent leakage. The selected model is written as the next version in ``output_dir``, which may be
    ``model_dir``, with both models' error metrics in its metadata. Earlier versions are retained. Returns each model's
    metrics and a ``promoted`` flag.
    """
    store = load_store(spark, store_dir)
    weights = load_weights(spark, model_dir)
    user_features = Raters.of(training_votes(ratings, store.movies))
    vocabulary = store.text.vocabulary
    saved_model, candidate_model, holdout_df = run_concurrently(
        spark,
        lambda: LinearModel.from_named(weights, vocabulary),
        lambda: ridge_solver(user_features.design(store), store.text).fit(alpha),
        lambda: stage(
            FrozenFeatures.of(user_features, store).design(
                _filter_new_votes(records, ratings)
            )
        ),
    )
    models = {"saved": saved_model, "candidate": candidate_model}
    metrics_df = stage(
        errors_by_predictor(
            with_predictions(holdout_df, store.text, models),
            {name: name for name in models},
        )
    )
    metrics = {
        row.predictor: {"n_rows": row.n_rows, "mae": row.mae, "rmse": row.rmse}
        for row in metrics_df.collect()
    }
    should_promote = (
        metrics["saved"]["n_rows"] > 0
        and metrics["candidate"]["rmse"] < metrics["saved"]["rmse"]
    )
    selected_name = "candidate" if should_promote else "saved"

    metadata = {
        "features_path": str(store_dir),
        "promoted": selected_name,
        "compared": metrics,
    }
    if should_promote:
        save_fitted_model(
            candidate_model, vocabulary, output_dir, alpha=alpha, **metadata
        )
    else:
        save_weights(weights, output_dir, **metadata)
    model_name = col("predictor")
    return metrics_df.select(
        model_name.alias("model"),
        "n_rows",
        "mae",
        "rmse",
        (model_name == selected_name).alias("promoted"),
    )


def _filter_new_votes(records: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the delivered ratings for user-movie pairs that have no valid rating in ``ratings``."""
    incoming_ratings = stage(
        RATINGS.table_of(validate_records_by_kind(records, RATINGS)).drop("record_id")
    )
    existing_pairs = ratings.where(is_finite("rating")).select(_RATING_KEY)
    matched_pairs = lookup_join(
        existing_pairs,
        stage(incoming_ratings.select(_RATING_KEY).distinct()),
        _RATING_KEY,
        "semi",
    ).distinct()
    return lookup_join(
        incoming_ratings, stage(matched_pairs), _RATING_KEY, "anti", reused=True
    )
