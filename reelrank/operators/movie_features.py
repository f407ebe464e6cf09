"""Numeric movie features and the feature store that combines them with text features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    lit,
    log1p,
    size,
    struct,
    try_divide,
)

from reelrank.functions.ratings import is_finite
from reelrank.functions.text import title_year
from reelrank.operators.text_features import TextFeatures

MOVIE_NUMBERS = ("mean_rating", "log1p_rating_count", "year_norm")


@dataclass(frozen=True)
class FeatureStore:
    """Numeric features (one ``movie_numbers`` row per catalog movie) and text features."""

    movies: DataFrame
    text: TextFeatures

    def summary(self) -> DataFrame:
        """Return the movie table with the count and sum of each movie's token weights."""
        weights = coalesce("weights", array().cast("array<double>"))
        return self.text.attach_to(self.movies).select(
            *self.movies.columns,
            size(weights).alias("n_terms"),
            aggregate(weights, lit(0.0), lambda acc, weight: acc + weight).alias(
                "weight_sum"
            ),
        )


def rating_totals(ratings: DataFrame) -> DataFrame:
    """Return the count and sum of finite ratings per movie. The totals are additive across batches."""
    return (
        ratings.where(is_finite("rating"))
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum"))
    )


def with_rating_stats(movies: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each movie's rating count and mean. Unrated movies fall back to ``global_mean``, the mean of all ratings."""
    global_mean = totals.agg(F.sum("rating_sum") / F.sum("n_ratings")).scalar()
    n_ratings = coalesce("n_ratings", lit(0))
    return movies.join(totals, "movie_id", "left").select(
        *movies.columns,
        n_ratings.alias("n_ratings"),
        coalesce(col("rating_sum") / col("n_ratings"), global_mean).alias(
            "mean_rating"
        ),
        global_mean.alias("global_mean"),
        log1p(n_ratings).alias("log1p_rating_count"),
    )


def with_years(movies: DataFrame) -> DataFrame:
    """Add ``year``, parsed from the title, and ``year_norm``, min-max scaled over the catalog (0.5 if undefined)."""
    movies_with_year = movies.withColumn("year", title_year("title"))
    year_range = movies_with_year.agg(
        struct(F.min("year").alias("first"), F.max("year").alias("last"))
    ).scalar()
    scaled_year = try_divide(
        col("year") - year_range["first"], year_range["last"] - year_range["first"]
    )
    return movies_with_year.withColumn("year_norm", coalesce(scaled_year, lit(0.5)))


def with_links(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Add each movie's external id ``tmdb_id``; null if it has no link."""
    return movies.join(
        links.select("movie_id", "tmdb_id").dropna(subset="tmdb_id"), "movie_id", "left"
    )


def movie_numbers(movies: DataFrame, totals: DataFrame) -> DataFrame:
    """Add rating statistics and year features to the catalog."""
    return with_rating_stats(with_years(movies), totals)
