"""Per-profile movie recommendations, ranked by predicted rating or by taste similarity."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from reelrank.functions.sparse import VECTOR_COLUMNS
from reelrank.operators.block_ranking import SIMILARITY_RANK
from reelrank.operators.design import SIMILARITY_SCALE
from reelrank.operators.eligibility import Eligibility, popularity_columns
from reelrank.operators.joins import lookup_join
from reelrank.operators.linear_model import LinearModel
from reelrank.operators.matching import MovieIndex, Queries
from reelrank.operators.movie_features import FeatureStore
from reelrank.operators.posting_cells import ProbeSettings
from reelrank.operators.postings import PostingIndex
from reelrank.operators.tastes import Profiles, Tastes
from reelrank.sources.scratch import stage

LIST_LENGTH = 10

# Metadata columns included in detailed output, if present in the movie table.
_OUTSIDE_DETAILS = ("overview", "release_date", "vote_count", "popularity")
_DETAILS = ("title", "year", "n_ratings", "mean_rating", "tmdb_id", *_OUTSIDE_DETAILS)


class Recommender:
    """Ranks a feature store's eligible movies by predicted rating for a batch of profiles.

    With ``probing``, results are approximate unless the model's similarity weight is zero or negative.
    """

    def __init__(
        self,
        store: FeatureStore,
        model: LinearModel,
        eligibility: Eligibility = Eligibility(),
        probing: ProbeSettings | None = None,
    ):
        self.store = store
        self.model = model
        self.eligibility = eligibility
        self.gain = model.weight_of("user_movie_sim") * SIMILARITY_SCALE
        candidates = candidate_movies(store, eligibility, model.movie_effect())
        self.tie_breakers = popularity_columns(candidates)
        if probing and self.gain > 0:
            self.index = PostingIndex(candidates, self.gain, self.tie_breakers, probing)
        else:
            self.index = MovieIndex(candidates, self.gain, self.tie_breakers)

    @property
    def profits_from_reserves(self) -> bool:
        """Whether reranking reserves is cheaper than a full search: an exact, multi-block index with positive gain."""
        return (
            isinstance(self.index, MovieIndex)
            and self.index.n_blocks > 1
            and self.gain > 0
        )

    def tastes_of(self, ratings: DataFrame) -> Tastes:
        """Build tastes from a DataFrame with one rating per ``profile`` and movie."""
        return Tastes.of(Profiles.of(ratings, self.store.movies), self.store.text)

    def recommend(
        self, tastes: Tastes, n: int = LIST_LENGTH, detailed: bool = False
    ) -> DataFrame:
        """Return each profile's top ``n`` unrated movies by unclipped ``pred_rating``, breaking ties by popularity.

        If ``detailed`` is set, include each movie's title, year and other available metadata.
        """
        detail_cols = detail_columns(self.store) if detailed else []
        ranked = self.index.best(
            _build_queries(tastes, self.profile_effect(), n, detail_cols)
        )
        return ranked.withColumnRenamed("score", "pred_rating")

    def rank_both_ways(
        self,
        tastes: Tastes,
        n: int = LIST_LENGTH,
        detail_cols: Sequence[str] = (),
        trim: Callable[[pa.Table], pa.Table] | None = None,
    ) -> DataFrame:
        """Produce the ``recommend`` and ``rank_by_taste_similarity`` rankings in one pass, computing each cosine once.

        ``rank_model`` or ``rank_profile`` is null for a movie that appears only in the other ranking. For ``trim``, see
        ``Queries``.
        """
        queries = _build_queries(tastes, self.profile_effect(), n, list(detail_cols))
        ranked = self.index.best(replace(queries, both_ways=True, trim=trim))
        rank_aliases = {"rank": "rank_model", SIMILARITY_RANK: "rank_profile"}
        return ranked.withColumnsRenamed(
            {**rank_aliases, "score": "pred_rating", "similarity": "sim_to_profile"}
        )

    def predict(self, tastes: Tastes, pairs: DataFrame) -> DataFrame:
        """Filter to pairs of a servable profile and a catalog movie (eligible or not), and add ``pred_rating``."""
        key = tastes.profiles.key
        movies = self.store.movies
        in_catalog = lookup_join(
            pairs, movies.select("movie_id"), "movie_id", "semi", reused=True
        )
        servable = lookup_join(
            in_catalog,
            tastes.profiles.servable().select(key, "user_mean"),
            key,
            reused=True,
        )
        return self.with_predictions(servable, tastes).select(
            *pairs.columns, "pred_rating"
        )

    def with_predictions(self, pairs: DataFrame, tastes: Tastes) -> DataFrame:
        """Add ``pred_rating`` and tie breakers to pairs that have ``user_mean`` and are filtered as in ``predict``."""
        movies = candidate_movies(
            self.store, Eligibility(None, None), self.model.movie_effect()
        )
        priors = stage(movies.select("movie_id", *self.tie_breakers, "prior"))
        prediction = self.profile_effect() + (
            col("prior") + self.gain * col("similarity")
        )
        return tastes.with_similarity(pairs, priors).withColumn(
            "pred_rating", prediction
        )

    def profile_effect(self) -> Column:
        """Return the movie-independent part of a prediction: the intercept plus the ``user_mean`` term."""
        return self.model.intercept + self.model.weight_of("user_mean_rating") * col(
            "user_mean"
        )


def rank_by_taste_similarity(
    tastes: Tastes,
    store: FeatureStore,
    n: int = 20,
    eligibility: Eligibility = Eligibility(),
    detailed: bool = False,
) -> DataFrame:
    """Return each profile's top ``n`` unrated eligible movies by cosine ``sim_to_profile``, including zero scores."""
    index = MovieIndex(candidate_movies(store, eligibility, lit(0.0)))
    ranked = index.best(
        _build_queries(tastes, lit(0.0), n, detail_columns(store) if detailed else [])
    )
    return ranked.withColumnRenamed("similarity", "sim_to_profile").drop("score")


def detail_columns(store: FeatureStore) -> list[str]:
    """Return the movie metadata columns available in the store for detailed output."""
    return [name for name in _DETAILS if name in store.movies.columns]


def candidate_movies(
    store: FeatureStore, eligibility: Eligibility, prior: Column
) -> DataFrame:
    """Return the eligible movies with their metadata, ``prior`` and vector, ready for indexing."""
    movies = store.text.attach_to(eligibility.select(store.movies))
    return movies.select(
        "movie_id", *detail_columns(store), prior.alias("prior"), *VECTOR_COLUMNS
    )


def _build_queries(
    tastes: Tastes, offset: Column, n: int, detail_cols: list[str]
) -> Queries:
    return Queries(
        tastes.profiles.key,
        tastes.centroids(offset.alias("offset")),
        tastes.profiles.count,
        None,
        n,
        detail_cols,
    )
