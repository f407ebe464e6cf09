"""Streaming jobs that monitor and refit the rating model on incoming ratings, using frozen features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from reelrank.functions.ratings import error_sums, metrics_from_sums, utc_date
from reelrank.operators.design import FrozenFeatures, Raters
from reelrank.operators.linear_model import LinearModel, with_intercept_row
from reelrank.operators.movie_features import FeatureStore
from reelrank.operators.ridge import DEFAULT_ALPHA, Ridge, movie_moments
from reelrank.plans.training import save_fitted_model
from reelrank.sources.model_files import load_model
from reelrank.streaming.base import StreamJob
from reelrank.streaming.tables import SnapshotTable


class ModelErrorJob(StreamJob):
    """Scores incoming ratings with a model and accumulates prediction error sums per UTC month."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        user_features: Raters,
        store: FeatureStore,
        model: LinearModel,
    ):
        super().__init__(spark, folder)
        self._model = model
        self._features = FrozenFeatures.of(
            user_features, store, model.text_effect().alias("text_effect")
        )
        self.monthly_errors = SnapshotTable(spark, self.path("monthly_errors"))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        month = trunc(utc_date(col("rated_at")), "month").alias("month_start")
        error = self._model.prediction(col("text_effect")) - col("rating")
        monthly_sums = (
            self._features.design(batch).groupBy(month).agg(*error_sums(error))
        )
        self.monthly_errors.add(monthly_sums, ["month_start"], batch_id)

    def result(self) -> DataFrame:
        return (
            self.monthly_errors.read().groupBy("month_start").agg(*metrics_from_sums())
        )


class ModelRefitJob(StreamJob):
    """Refits an exact ridge regression on all ratings after each batch and saves it to the ``model`` subfolder.

    Only per-movie sufficient statistics are stored, so a refit never rereads earlier ratings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        user_features: Raters,
        store: FeatureStore,
        alpha: float = DEFAULT_ALPHA,
    ):
        super().__init__(spark, folder)
        self._text, self._alpha = store.text, alpha
        self._features = FrozenFeatures.of(user_features, store)
        self.moments = SnapshotTable(spark, self.path("moments"))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        moments = self.moments.add(
            movie_moments(self._features.design(batch)), ["movie_id"], batch_id
        )
        solver = Ridge(moments, self._text)
        metadata = {"alpha": self._alpha, "n_rows": solver.n_rows}
        save_fitted_model(
            solver.fit(self._alpha),
            self._text.vocabulary,
            self.path("model"),
            batch_id,
            **metadata,
        )

    def result(self) -> DataFrame:
        saved_model = load_model(self.spark, self.path("model"))
        weights = with_intercept_row(saved_model.coefficients, saved_model.intercept)
        return weights.withColumn(
            "n_rows", lit(saved_model.metadata["n_rows"]).cast("bigint")
        )
