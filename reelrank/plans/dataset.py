"""A folder of source tables together with what is derived from them under the default settings."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelrank.operators.answers import classify_session_answers
from reelrank.operators.design import Raters
from reelrank.operators.interactions import (
    filter_active_votes,
    latest_ratings,
    training_votes,
)
from reelrank.operators.linear_model import LinearModel
from reelrank.operators.movie_features import FeatureStore, movie_numbers, rating_totals
from reelrank.operators.recommender import Recommender
from reelrank.operators.tastes import Profiles, Tastes
from reelrank.operators.text_features import (
    TextFeatures,
    VocabularySettings,
    build_vocabulary,
    tokenize_tags,
    tfidf_vectors,
    token_counts,
)
from reelrank.plans.feature_store import Tallies, write_store
from reelrank.plans.training import save_weights
from reelrank.runtime import run_concurrently
from reelrank.sources.profile_files import ProfileFolder
from reelrank.sources.scratch import make_scratch_path, stage
from reelrank.sources.tables import SourceTables


def _built_once(build: Callable[[Dataset], Any]) -> property:
    """A property that is built on first use. A second thread that needs it waits for the first."""

    @wraps(build)
    def get(dataset: Dataset) -> Any:
        lock, built = vars(dataset).setdefault(build.__name__, (Lock(), []))
        with lock:
            if not built:
                built.append(build(dataset))
            return built[0]

    return property(get)


class Dataset(SourceTables):
    """Builds each derived table when it is first used, and at most once. Nothing outlives the object."""

    def output(self, name: str = "output") -> str:
        """A new path in the shared folder, for a job whose caller wants the result rather than the files."""
        return make_scratch_path(self.spark, name)

    def written_store(
        self, settings: VocabularySettings = VocabularySettings(), linked: bool = False
    ) -> str:
        """The folder of a newly written feature store."""
        folder = self.output("features")
        write_store(Tallies.of(self, linked), folder, settings, needs_text=False)
        return folder

    def written_model(self) -> str:
        """The folder of a newly written model with the saved weights."""
        folder = self.output("model")
        save_weights(self.model_weights, folder)
        return folder

    def written_profiles(self) -> str:
        """A new profile folder with the profile files, broken ones included."""
        folder = self.output("profiles")
        ProfileFolder(self.spark, folder).add_files(self.profile_files)
        return folder

    def together(self, *steps: Callable[[], Any]) -> list[Any]:
        """Build parts that don't depend on each other side by side."""
        return run_concurrently(self.spark, *steps)

    @_built_once
    def token_counts(self) -> DataFrame:
        """The count of every token in every catalog movie."""
        return stage(
            token_counts(self.movies, tokenize_tags(self.tags), self.stop_words)
        )

    @_built_once
    def vocabulary(self) -> DataFrame:
        """The tokens that are features."""
        return stage(build_vocabulary(self.token_counts, self.movies))

    @_built_once
    def text(self) -> TextFeatures:
        """The vocabulary and the movies' vectors."""
        return TextFeatures(
            self.vocabulary, stage(tfidf_vectors(self.token_counts, self.vocabulary))
        )

    @_built_once
    def movie_numbers(self) -> DataFrame:
        """The catalog with rating statistics and years."""
        return stage(movie_numbers(self.movies, stage(rating_totals(self.ratings))))

    @_built_once
    def store(self) -> FeatureStore:
        """All features of the movies."""
        return FeatureStore(
            *self.together(lambda: self.movie_numbers, lambda: self.text)
        )

    @_built_once
    def interactions(self) -> DataFrame:
        """The votes of active users on active movies."""
        return filter_active_votes(self.ratings)

    @_built_once
    def training_rows(self) -> DataFrame:
        """The interactions with a catalog movie and a usable rating."""
        return training_votes(self.ratings, self.movies)

    @_built_once
    def raters(self) -> Raters:
        """The training rows with their users' statistics."""
        return Raters.of(self.training_rows)

    @_built_once
    def current_ratings(self) -> DataFrame:
        """Each user's latest usable rating of each movie."""
        return stage(latest_ratings(self.ratings).drop("first_rated_at"))

    @_built_once
    def model(self) -> LinearModel:
        """The saved weights, matched to the vocabulary."""
        return LinearModel.from_named(self.model_weights, self.vocabulary)

    @_built_once
    def recommender(self) -> Recommender:
        """Ranks the eligible movies by the saved model."""
        return Recommender(*self.together(lambda: self.store, lambda: self.model))

    @_built_once
    def profiles(self) -> Profiles:
        """The saved profiles."""
        return Profiles.of(self.saved_ratings, self.movies)

    @_built_once
    def tastes(self) -> Tastes:
        """The tastes of the saved profiles."""
        return Tastes.of(*self.together(lambda: self.profiles, lambda: self.text))

    @_built_once
    def answers(self) -> DataFrame:
        """The typed answers with their status."""
        return classify_session_answers(self.session_answers)

    def training_inputs(self) -> tuple[Raters, FeatureStore]:
        """What design rows are made of."""
        return tuple(self.together(lambda: self.raters, lambda: self.store))

    def scored_rows(self) -> DataFrame:
        """The design rows with the saved model's ``pred_rating`` and the ``global_mean`` of all ratings."""
        (raters, store), model = self.together(self.training_inputs, lambda: self.model)
        design = raters.design(
            store, col("global_mean"), model.text_effect().alias("text_effect")
        )
        return design.withColumn("pred_rating", model.prediction(col("text_effect")))

    def serving_inputs(self, reused: bool = False) -> tuple[Recommender, Tastes]:
        """The recommender and the tastes of the saved profiles, which are computed at once if they are ``reused``."""
        return tuple(
            self.together(
                lambda: self.recommender,
                lambda: self.tastes.staged() if reused else self.tastes,
            )
        )
