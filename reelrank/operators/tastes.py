"""Taste vectors of the profiles to be served: the weighted centroid of each profile's liked movies."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    row_number,
    size,
    when,
)

from reelrank.functions.ratings import EPSILON, RANK_DECIMALS, clamped_mean
from reelrank.functions.sparse import VECTOR_SCHEMA, SparseRows, top_k_per_row
from reelrank.operators.buckets import schema_of, split_table, stacked
from reelrank.operators.joins import lookup_join
from reelrank.operators.movie_rows import MovieLookup, with_movie_columns
from reelrank.operators.text_features import TextFeatures
from reelrank.operators.vectors import (
    Centroids,
    vector_entries,
    with_centroid_similarity,
)
from reelrank.sources.scratch import stage

# Profiles with fewer ratings than this get poor recommendations.
MIN_PROFILE_RATINGS = 10

_TASTES_PER_BATCH = 200


@dataclass(frozen=True)
class Profiles:
    """Profiles to be served: ``ratings`` has one row per ``key`` and movie, and ``stats`` one row per profile.

    ``stats`` has two means: ``user_mean`` over all ratings is a model feature, while ``baseline`` over
    catalog movies is the threshold for a liked movie. A profile with a ``reject_reason`` cannot have a taste vector.
    """

    key: str
    ratings: DataFrame
    stats: DataFrame
    count: int

    @classmethod
    def of(
        cls, ratings: DataFrame, movies: DataFrame, key: str = "profile"
    ) -> Profiles:
        """Build profiles from ``ratings``, flagging the movies found in the ``movies`` catalog."""
        catalog = movies.select("movie_id", lit(True).alias("known"))
        ratings = lookup_join(
            ratings.select(key, "movie_id", "rating"),
            catalog,
            "movie_id",
            "left",
            reused=True,
        )
        return cls.of_marked(ratings, key)

    @classmethod
    def of_marked(cls, ratings: DataFrame, key: str = "profile") -> Profiles:
        """Build profiles from ``ratings`` that already have the ``known`` flag for catalog movies."""
        known_rating = when(col("known"), col("rating"))
        has_favourites = F.max(known_rating) - clamped_mean(known_rating) > EPSILON
        has_bad_weights = ~has_favourites & (F.sum(known_rating) <= 0)
        reason = when(F.count(known_rating) == 0, "no_known_movie").when(
            has_bad_weights, "bad_weights"
        )
        stats = stage(
            ratings.groupBy(key).agg(
                F.count("*").cast("int").alias("n_saved"),
                F.count(known_rating).cast("int").alias("n_known"),
                avg("rating").alias("user_mean"),
                clamped_mean(known_rating).alias("baseline"),
                has_favourites.alias("has_favourites"),
                reason.alias("reject_reason"),
            )
        )
        return cls(key, ratings, stats, stats.count())

    def with_at_least(self, n_ratings: int) -> Profiles:
        """Serve only the profiles that have at least ``n_ratings`` ratings, unknown movies included."""
        return replace(self, stats=self.stats.where(col("n_saved") >= n_ratings))

    def among(self, keys: DataFrame) -> Profiles:
        """Serve only the profiles listed in ``keys``, which has one row per key."""
        return replace(self, stats=self.stats.join(keys, self.key, "semi"))

    def servable(self) -> DataFrame:
        """Return the statistics of the profiles eligible for a taste vector."""
        return self.stats.where(isnull("reject_reason"))

    def rejects(self) -> DataFrame:
        """Return the profiles that cannot be served, with their ``reject_reason``."""
        return self.stats.select(self.key, "reject_reason").dropna(
            subset="reject_reason"
        )

    def liked(self) -> DataFrame:
        """Return the ratings above each servable profile's baseline, with the margin as ``preference``.

        If a profile's known ratings are all equal, return all of them with the rating itself as ``preference``.
        """
        servable = self.servable().select(
            self.key, "user_mean", "baseline", "has_favourites"
        )
        return (
            lookup_join(self.ratings.where("known"), servable, self.key)
            .where(_is_liked())
            .select(self.key, "user_mean", "movie_id", "rating", _preference())
        )


def _is_liked() -> Column:
    return col("known") & (
        ~col("has_favourites") | (col("rating") - col("baseline") > EPSILON)
    )


def _preference() -> Column:
    value = when(col("has_favourites"), col("rating") - col("baseline")).otherwise(
        col("rating")
    )
    return when(_is_liked(), value).otherwise(0.0).alias("preference")


@dataclass(frozen=True)
class Tastes:
    """A unit or zero vector for each servable profile, computed on demand from the vectors of ``movies``."""

    profiles: Profiles
    movies: MovieLookup

    @classmethod
    def of(cls, profiles: Profiles, text: TextFeatures) -> Tastes:
        """Build the tastes of ``profiles`` over the vocabulary of ``text``."""
        return cls(profiles, MovieLookup(text.vectors))

    @property
    def vectors(self) -> DataFrame:
        """One row per servable profile, with its ``user_mean`` and its vector. This is far larger than the ratings."""
        return self.centroids("user_mean").table()

    def centroids(self, *stats_columns: Column | str) -> Centroids:
        """Return the tastes as centroids over all of each profile's ratings, liked or not, with ``stats_columns``."""
        key = self.profiles.key
        sizes = self.profiles.servable().withColumn("n_rows", col("n_saved"))
        columns = key, *stats_columns, "movie_id", _preference()
        return Centroids(
            self.profiles.ratings,
            key,
            self.movies,
            sizes,
            lambda df: df.select(*columns),
        )

    def with_similarity(self, pairs: DataFrame, movies: DataFrame) -> DataFrame:
        """Add the columns of ``movies`` and a ``similarity`` column to (servable profile, movie) pairs."""
        key = self.profiles.key
        counts = pairs.groupBy(self.profiles.key).count()
        n_rows = (col("n_saved") + col("count")).alias("n_rows")
        sizes = stage(
            self.profiles.servable()
            .join(counts, key)
            .select(key, "baseline", "has_favourites", n_rows)
        )
        # The pairs get zero preference, so they are scored against the taste vector without contributing to it.
        flagged_pairs = pairs.withColumn("_is_pair", lit(True))
        preference = (
            when(col("_is_pair"), 0.0).otherwise(_preference()).alias("preference")
        )
        scored = with_centroid_similarity(
            flagged_pairs.unionByName(self.profiles.ratings, allowMissingColumns=True),
            key,
            self.movies,
            sizes,
            lambda df: df.select(*flagged_pairs.columns, preference),
        )
        enriched = with_movie_columns(
            scored.where("_is_pair").drop("_is_pair", "preference"), movies
        )
        return enriched.select(
            *pairs.columns, *movies.drop("movie_id").columns, "similarity"
        )

    def staged(self) -> Tastes:
        """Return the same tastes with the movie vectors eagerly shared for reuse."""
        return Tastes(self.profiles, self.movies.shared())

    def among(self, keys: DataFrame, how: str = "semi") -> Tastes:
        """Filter to the profiles in ``keys``, which has one row per key. Use ``how='anti'`` to exclude them instead."""
        stats = stage(self.profiles.stats.join(keys, self.profiles.key, how))
        return Tastes(
            replace(self.profiles, stats=stats, count=stats.count()), self.movies
        )


def taste_cosines(first: Tastes, second: Tastes) -> DataFrame:
    """Compute the cosine similarity (``taste_cosine``) for each profile whose two vectors share a term."""
    key = first.profiles.key
    matched_vectors = first.vectors.join(second.profiles.stats, key, "semi")
    first_entries = vector_entries(matched_vectors, key).withColumnRenamed(
        "weight", "earlier"
    )
    shared_terms = vector_entries(second.vectors, key).join(
        first_entries, [key, "term_id"]
    )
    return shared_terms.groupBy(key).agg(
        F.sum(col("earlier") * col("weight")).alias("taste_cosine")
    )


def compare_tastes_to_catalog(
    tastes: Tastes, vocabulary: DataFrame, n_tokens: int = 15
) -> DataFrame:
    """Return each profile's top tokens by weight and the catalog's by document frequency, both max-normalized."""
    key = tastes.profiles.key
    importance = col("df") / vocabulary.agg(F.max("df")).scalar()
    tokens = vocabulary.select(
        "term_id", "token", importance.alias("global_importance")
    )
    by_importance = tokens.orderBy(
        desc(F.round("global_importance", RANK_DECIMALS)), "term_id"
    )
    top_catalog_terms = [row.term_id for row in by_importance.take(n_tokens)]

    # Term ids follow token order, so a profile with too few terms is zero-padded from the lowest ids.
    required_terms = sorted({*top_catalog_terms, *range(len(top_catalog_terms))})
    schema = f"{schema_of(tastes.profiles.stats, [key])}, peak double, {VECTOR_SCHEMA}"
    truncate = partial(_top_entries, key, n_tokens, required_terms)
    truncated = tastes.centroids().apply(
        lambda batch: stacked(map(truncate, split_table(batch, _TASTES_PER_BATCH))),
        schema,
        tastes.movies.table.limit(0),
    )
    terms = array_union("terms", lit(required_terms).cast("array<int>"))
    padded = truncated.where(size("terms") > 0).withColumn("terms", terms)
    scaled_weight = coalesce(col("weight") / col("peak"), lit(0.0))
    entries = vector_entries(padded, key, "peak").select(
        key,
        "term_id",
        scaled_weight.alias("user_profile"),
        F.round(scaled_weight, RANK_DECIMALS).alias("rounded"),
    )
    profile_window = Window.partitionBy(key)
    return (
        entries.withColumn(
            "strength",
            row_number().over(profile_window.orderBy(desc("rounded"), "term_id")),
        )
        .where((col("strength") <= n_tokens) | col("term_id").isin(top_catalog_terms))
        .withColumn(
            "list_position",
            row_number().over(profile_window.orderBy("rounded", "term_id")),
        )
        .join(broadcast(tokens), "term_id")
        .select(key, "token", "user_profile", "global_importance", "list_position")
    )


def _top_entries(key: str, n: int, always: list[int], tastes: pa.Table) -> pa.Table:
    """Truncate each taste vector to its top ``n`` terms plus those in ``always``, with its max weight as ``peak``."""
    vectors = SparseRows.from_arrow(tastes)
    peaks = np.full(len(tastes), -np.inf)
    np.maximum.at(peaks, vectors.rows, vectors.weights)
    mask = np.isin(vectors.terms, always)
    mask[
        top_k_per_row(
            vectors.rows,
            (vectors.weights / vectors.per_entry(peaks)).round(RANK_DECIMALS),
            n,
        )[0]
    ] = True
    return vectors.keep(mask).append_to(pa.table({key: tastes[key], "peak": peaks}))
