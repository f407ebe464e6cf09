"""Enrich movies with external metadata and format them as front-end display cards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    nanvl,
    nullif,
    substring,
    when,
)

from reelrank.functions.text import trim_whitespace
from reelrank.operators.joins import lookup_join


@dataclass(frozen=True)
class CardStyle:
    """Overview truncation length and base URLs for movie cards."""

    overview_length: int = 500
    poster_base: str = "https://img.example/t/p/w342"
    page_base: str = "https://movies.example/movie/"


def with_details(movies: DataFrame, links: DataFrame, details: DataFrame) -> DataFrame:
    """Left-join ``tmdb_id`` and external metadata onto movies, renaming the external title to ``outside_title``."""
    details = details.withColumnRenamed("title", "outside_title").withColumn(
        "popularity", nanvl("popularity", lit(None))
    )
    metadata = lookup_join(
        links.select("movie_id", "tmdb_id").dropna(subset="tmdb_id"),
        details,
        "tmdb_id",
        "left",
    )
    return movies.drop("tmdb_id").join(metadata, "movie_id", "left")


def with_cards(movies: DataFrame, style: CardStyle = CardStyle()) -> DataFrame:
    """Derive display columns from the metadata added by ``with_details``."""
    overview = coalesce(trim_whitespace("overview"), lit(""))
    truncated = concat(substring(overview, 1, style.overview_length), lit("..."))
    card_columns = {
        "display_title": coalesce(
            nullif("outside_title", lit("")), "title", lit("Unknown title")
        ),
        "year_text": when(length("release_date") >= 4, substring("release_date", 1, 4)),
        "overview": when(length(overview) > style.overview_length, truncated).otherwise(
            overview
        ),
        "poster_url": concat(lit(style.poster_base), nullif("poster_path", lit(""))),
        "page_url": concat(lit(style.page_base), col("tmdb_id").cast("string")),
    }
    return movies.withColumns(card_columns).drop("outside_title", "poster_path")
