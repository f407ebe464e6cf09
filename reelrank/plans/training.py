"""Train, publish and explain the rating model."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from reelrank.functions.draws import DEFAULT_SEED
from reelrank.functions.ratings import error_metrics
from reelrank.operators.design import Raters
from reelrank.operators.evaluation import prediction_error
from reelrank.operators.interactions import VOTE_COLUMNS, filter_trainable
from reelrank.operators.linear_model import (
    INTERCEPT,
    LinearModel,
    align_weights,
    get_top_features,
    warn_if_misaligned,
    with_intercept_row,
    with_predictions,
)
from reelrank.operators.movie_features import FeatureStore
from reelrank.operators.ridge import DEFAULT_ALPHA, ridge_solver
from reelrank.operators.sampling import sample_exactly, split_exactly
from reelrank.operators.text_features import TextFeatures
from reelrank.plans.feature_store import load_store
from reelrank.runtime import run_concurrently
from reelrank.sources.interaction_files import read_interactions
from reelrank.sources.model_files import SavedModel, load_model, save_model
from reelrank.sources.scratch import stage

log = logging.getLogger(__name__)

_DESCRIPTION = "Predicts a rating from token weights, movie numbers, the user's mean and the user-movie similarity."


@dataclass(frozen=True)
class TrainingSettings:
    """Training options. ``max_samples`` speeds up a run but makes user histories sparser; None or -1 uses all rows."""

    test_share: float = 0.2
    alpha: float = DEFAULT_ALPHA
    max_samples: int | None = 200_000
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class TrainingRun:
    """A fitted ``model``, its ``design`` matrix and ``text`` features, and a one-row ``report`` of test metrics."""

    model: LinearModel
    design: DataFrame
    text: TextFeatures
    report: DataFrame

    @property
    def scored(self) -> DataFrame:
        """The full design matrix with the model's predictions in ``pred_rating``."""
        return with_predictions(self.design, self.text, {"pred_rating": self.model})


def train_model(
    spark: SparkSession,
    interactions_path: str,
    store_folder: str,
    model_folder: str,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainingRun:
    """Sample stored interactions, split them into train and test sets, then fit, evaluate and save the model.

    User means and taste vectors are computed over both sets, so data leakage makes the reported errors optimistic.
    """
    interactions = read_interactions(spark, interactions_path)
    store = load_store(spark, store_folder)
    ratings = interactions.select(
        [name for name in VOTE_COLUMNS if name in interactions.columns]
    )
    sample = filter_trainable(
        sample_exactly(ratings, settings.max_samples, settings.seed),
        store.movies,
        reused=False,
    )
    run = fit_and_evaluate(
        split_exactly(sample, settings.test_share, settings.seed), store, settings.alpha
    )

    report = run.report.first().asDict()
    if not report["n_train"]:
        raise ValueError(
            f"{interactions_path} has too few usable ratings of the store's movies to train on."
        )
    log.info(
        "Trained on %(n_train)d rows; on %(n_test)d test rows, MAE %(mae).4f and RMSE %(rmse).4f",
        report,
    )
    paths = {
        "interactions_path": str(interactions_path),
        "features_path": str(store_folder),
    }
    save_fitted_model(
        run.model,
        store.text.vocabulary,
        model_folder,
        **asdict(settings),
        **paths,
        held_out=report,
    )
    return run


def fit_and_evaluate(
    df: DataFrame, store: FeatureStore, alpha: float = DEFAULT_ALPHA
) -> TrainingRun:
    """Build user features from all of ``df``, fit on rows where ``is_test`` is false, and evaluate on the test rows."""
    user_features, _ = run_concurrently(
        df.sparkSession, lambda: Raters.of(df), lambda: store.text.size
    )
    design_matrix = stage(user_features.design(store))
    solver = ridge_solver(design_matrix.where("NOT is_test"), store.text)
    model = solver.fit(alpha)
    report = with_predictions(
        design_matrix.where("is_test"), store.text, {"pred_rating": model}
    ).agg(
        (count("*") + solver.n_rows).alias("n_rows"),
        lit(solver.n_rows).cast("bigint").alias("n_train"),
        count("*").alias("n_test"),
        lit(len(model.weights)).alias("n_features"),
        *error_metrics(prediction_error(), "mae", "mse", "rmse"),
    )
    return TrainingRun(model, design_matrix, store.text, stage(report))


def save_fitted_model(
    model: LinearModel,
    vocabulary: DataFrame,
    model_folder: str,
    version: int | None = None,
    **extra: object,
) -> None:
    """Save a model's coefficients by feature name, adding ``extra`` training details to its metadata."""
    metadata = {
        INTERCEPT: model.intercept,
        "n_features": len(model.weights),
        "description": _DESCRIPTION,
        **extra,
    }
    save_model(model.coefficients(vocabulary), metadata, model_folder, version)


def publish_weights(
    named_weights: DataFrame,
    vocabulary: DataFrame,
    features_path: str,
    model_folder: str,
) -> SavedModel:
    """Align named weights with the current features, save them as a model and return the reloaded model."""
    aligned = align_weights(named_weights, vocabulary)
    _, (n_features, intercept) = run_concurrently(
        vocabulary.sparkSession,
        lambda: warn_if_misaligned(named_weights, vocabulary),
        aligned.agg(count("*"), F.max(INTERCEPT)).first,
    )
    metadata = {
        INTERCEPT: intercept,
        "n_features": n_features,
        "description": _DESCRIPTION,
    }
    save_model(
        aligned.drop(INTERCEPT),
        {**metadata, "features_path": str(features_path)},
        model_folder,
    )
    return load_model(vocabulary.sparkSession, model_folder)


def save_weights(named_weights: DataFrame, model_folder: str, **extra: object) -> None:
    """Save all named weights as a model, including out-of-vocabulary tokens that a later store may contain."""
    is_intercept = col("feature") == INTERCEPT
    agg_exprs = count_if(~is_intercept), F.max(when(is_intercept, col("coef")))
    n_features, intercept = named_weights.agg(*agg_exprs).first()
    metadata = {
        INTERCEPT: intercept or 0.0,
        "n_features": n_features,
        "description": _DESCRIPTION,
        **extra,
    }
    save_model(named_weights.where(~is_intercept), metadata, model_folder)


def load_weights(spark: SparkSession, model_folder: str) -> DataFrame:
    """Load a saved model's named weights, including the intercept."""
    saved_model = load_model(spark, model_folder)
    return with_intercept_row(saved_model.coefficients, saved_model.intercept)


def explain_weights(
    named_weights: DataFrame, vocabulary: DataFrame, n: int = 15
) -> DataFrame:
    """Return the top positive and negative features by weight. Warn if the model doesn't match the vocabulary."""
    warn_if_misaligned(named_weights, vocabulary)
    return get_top_features(named_weights, vocabulary, n)


def explain_saved_model(
    spark: SparkSession, model_folder: str, store_folder: str, n: int = 15
) -> DataFrame:
    """Run ``explain_weights`` on a saved model and the feature store's vocabulary."""
    return explain_weights(
        load_weights(spark, model_folder),
        load_store(spark, store_folder).text.vocabulary,
        n,
    )
