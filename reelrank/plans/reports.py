"""Reports on a saved feature store and model. They need no raw ratings or tags and rebuild nothing."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelrank.operators.answers import requested_profiles
from reelrank.operators.eligibility import Eligibility
from reelrank.operators.joins import lookup_join
from reelrank.operators.linear_model import LinearModel
from reelrank.operators.list_reports import ranking_agreement
from reelrank.operators.neighbours import neighbours
from reelrank.operators.recommender import Recommender, rank_by_taste_similarity
from reelrank.operators.search import SearchResults, run_searches
from reelrank.operators.tastes import Profiles, Tastes, compare_tastes_to_catalog
from reelrank.plans.feature_store import load_store, load_title_index
from reelrank.plans.training import load_weights
from reelrank.sources.scratch import stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Neighbours:
    """Nearest-neighbour ``lists`` for the requested movies, and the requested ids ``missing`` from the store."""

    lists: DataFrame
    missing: DataFrame


class StoreReports:
    """Reports on the feature store in ``store_folder``. ``eligibility`` filters the candidate movies for profiles."""

    def __init__(
        self,
        spark: SparkSession,
        store_folder: str,
        eligibility: Eligibility = Eligibility(),
    ):
        self._spark = spark
        self._store = load_store(spark, store_folder)
        self._eligibility = eligibility
        self._titles = load_title_index(spark, store_folder)

    def search(self, searches: DataFrame, max_results: int = 20) -> DataFrame:
        """Return the first ``max_results`` movies whose title matches each ``search_text``."""
        return self.answers(searches, max_results).matches

    def answers(self, searches: DataFrame, max_results: int = 20) -> SearchResults:
        """Return the same matches as ``search``, along with the searches that could not be processed."""
        return run_searches(searches, self._titles, max_results)

    def neighbours(
        self, movies: DataFrame, n: int = 15, min_ratings: int | None = 100
    ) -> Neighbours:
        """Return the most similar popular movies for each ``movie_id``. Warn if any ids are missing from the store."""
        requested_ids = stage(movies.select("movie_id").distinct())
        missing_ids = requested_ids.join(self._store.movies, "movie_id", "anti")
        n_missing, example_id = missing_ids.agg(count("*"), F.min("movie_id")).first()
        if n_missing:
            log.warning(
                "The store lacks %d of the requested movies, such as %s.",
                n_missing,
                example_id,
            )
        return Neighbours(
            neighbours(self._store, n, min_ratings, of=requested_ids), missing_ids
        )

    def tastes_of(self, ratings: DataFrame, names: DataFrame) -> Tastes:
        """Build taste vectors for the requested saved profiles, for ``closest``, ``tokens`` and ``comparison``."""
        profile_ratings = stage(
            lookup_join(ratings, stage(requested_profiles(names)), "profile", "semi")
        )
        return Tastes.of(
            Profiles.of(profile_ratings, self._store.movies), self._store.text
        ).staged()

    def closest(self, tastes: Tastes, n: int = 20) -> DataFrame:
        """Return the ``n`` unrated movies most similar to each profile's taste vector."""
        return rank_by_taste_similarity(
            tastes, self._store, n, self._eligibility, detailed=True
        )

    def tokens(self, tastes: Tastes, n: int = 15) -> DataFrame:
        """Compare each profile's top tokens by weight with the catalog's top tokens by document frequency."""
        return compare_tastes_to_catalog(tastes, self._store.text.vocabulary, n)

    def comparison(
        self, model_folder: str, tastes: Tastes, n_compared: int = 200, n: int = 20
    ) -> DataFrame:
        """Return the overlap between each profile's top movies by taste similarity and by a saved model's scores."""
        model = LinearModel.from_named(
            load_weights(self._spark, model_folder), self._store.text.vocabulary
        )
        return ranking_agreement(
            Recommender(self._store, model, self._eligibility), tastes, n_compared, n
        )
