"""Recency and popularity filters for the movies used in recommendations and question pools."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, coalesce, col, desc_nulls_last, lit

from reelrank.functions.text import date_year
from reelrank.operators.ranking import with_global_row_number

# Popularity columns in sort priority order. Those from external metadata may be missing from a movie table.
_POPULARITY = ("n_ratings", "vote_count", "popularity")


@dataclass(frozen=True)
class Eligibility:
    """Minimum release year and rating count for a movie. None disables a threshold."""

    min_year: int | None = 1990
    min_ratings: int | None = 50

    def select(self, movies: DataFrame) -> DataFrame:
        """Filter ``movies`` to the rows that meet all enabled thresholds."""
        if self.min_year is not None:
            movies = movies.where(release_year(movies) >= self.min_year)
        if self.min_ratings is not None:
            movies = movies.where(col("n_ratings") >= self.min_ratings)
        return movies


def release_year(movies: DataFrame) -> Column:
    """Return the year of ``release_date`` if that column exists, otherwise the year parsed from the title, or 0."""
    if "release_date" in movies.columns:
        return date_year(col("release_date"))
    return coalesce("year", lit(0))


def popularity_columns(movies: DataFrame) -> list[str]:
    """Return the names of the popularity columns present in ``movies``."""
    return [name for name in _POPULARITY if name in movies.columns]


def popularity_order(movies: DataFrame) -> list[Column]:
    """Return sort expressions for descending popularity, with ties broken by ``movie_id``."""
    return [*map(desc_nulls_last, popularity_columns(movies)), asc("movie_id")]


def with_popularity_rank(movies: DataFrame) -> DataFrame:
    """Add a global, 1-based ``popularity_rank`` column."""
    return with_global_row_number(movies, popularity_order(movies), "popularity_rank")
