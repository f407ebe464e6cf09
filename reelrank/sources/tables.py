"""Load the source tables from an input folder.

Each table is read from ``NAME.parquet``. Movies, ratings, tags and links fall back to CSV files with a header row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from reelrank.sources.csv_files import (
    read_csv,
    require_columns,
    require_values,
    strict_cast,
)
from reelrank.sources.files import exists, join_path

SCHEMAS = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movie_tags": "user_id bigint, movie_id bigint, tag string, tagged_at bigint",
    "movie_links": "movie_id bigint, tmdb_id bigint",
    "movie_details": (
        "tmdb_id bigint, title string, overview string, release_date string, poster_path string, "
        "vote_count bigint, popularity double"
    ),
    "saved_ratings": "profile string, movie_id bigint, rating double",
    "profile_files": "file_name string, body string",
    "session_answers": "answer_id bigint, profile string, phase string, movie_id bigint, answer string",
    "csv_records": "record_id bigint, delivery_id bigint, file_name string, raw_text string",
    "model_weights": "feature string, coef double",
    "stop_words": "word string",
    "title_searches": "search_id bigint, search_text string",
}


@dataclass(frozen=True)
class _CsvLayout:
    """Mapping from a CSV file to a table. ``headers`` lists the CSV column names in table schema order."""

    file_name: str
    headers: tuple[str, ...]
    never_null: tuple[str, ...]
    optional_headers: tuple[str, ...] = ()


# Optional external metadata columns in a CSV catalog. If present, they are kept to filter and sort recommendations.
_DETAIL_HEADERS = {
    "overview": "string",
    "release_date": "string",
    "vote_count": "bigint",
    "popularity": "double",
}

_CSV_LAYOUTS = {
    "movies": _CsvLayout("movies.csv", ("movieId", "title", "genres"), ("movie_id",)),
    "ratings": _CsvLayout(
        "ratings.csv",
        ("userId", "movieId", "rating", "timestamp"),
        ("user_id", "movie_id", "rated_at"),
    ),
    "movie_tags": _CsvLayout(
        "tags.csv",
        ("userId", "movieId", "tag", "timestamp"),
        ("movie_id",),
        ("userId", "timestamp"),
    ),
    "movie_links": _CsvLayout("links.csv", ("movieId", "tmdbId"), ("movie_id",)),
}


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )


class SourceTables:
    """Lazily loaded source tables in ``folder``.

    A null in a required ID or timestamp column fails the job reading the CSV. ``strict`` applies this to Parquet too.
    """

    def __init__(self, spark: SparkSession, folder: str, strict: bool = False):
        self.spark = spark
        self.folder = str(folder)
        self._strict = strict

    @cached_property
    def movies(self) -> DataFrame:
        """The catalog: one row per movie."""
        return self.open("movies")

    @cached_property
    def ratings(self) -> DataFrame:
        """One row per rating event, including duplicates and re-ratings."""
        return self.open("ratings")

    @cached_property
    def tags(self) -> DataFrame:
        """One row per tag that a user applied to a movie; empty if the folder has no tags table."""
        tags = self._find("movie_tags")
        return (
            create_empty_table(self.spark, SCHEMAS["movie_tags"])
            if tags is None
            else tags
        )

    @cached_property
    def links(self) -> DataFrame:
        """The mapping from movie ID to TMDB ID, the join key for ``details``."""
        return self.open("movie_links")

    @cached_property
    def details(self) -> DataFrame:
        """External movie metadata, keyed by TMDB ID."""
        return self.open("movie_details")

    @cached_property
    def saved_ratings(self) -> DataFrame:
        """The ratings of named profiles: one row per profile and movie."""
        return self.open("saved_ratings")

    @cached_property
    def profile_files(self) -> DataFrame:
        """Names and contents of JSON profile files pending import."""
        return self.open("profile_files")

    @cached_property
    def session_answers(self) -> DataFrame:
        """Raw user answers to rating prompts."""
        return self.open("session_answers")

    @cached_property
    def csv_records(self) -> DataFrame:
        """The raw records of delivered CSV files."""
        return self.open("csv_records")

    @cached_property
    def model_weights(self) -> DataFrame:
        """The saved rating model's coefficients by feature name."""
        return self.open("model_weights")

    @cached_property
    def title_searches(self) -> DataFrame:
        """Regular expressions to match against titles."""
        return self.open("title_searches")

    @cached_property
    def stop_words(self) -> DataFrame:
        """Stop words to exclude from tokens; defaults to Spark's English list."""
        words = self._find("stop_words")
        if words is not None:
            return words
        default_words = lit(StopWordsRemover.loadDefaultStopWords("english"))
        return self.spark.range(1).select(explode(default_words).alias("word"))

    def parquet_path(self, name: str) -> str:
        """Return the Parquet path for table ``name``."""
        return join_path(self.folder, f"{name}.parquet")

    def open(self, name: str) -> DataFrame:
        """Load table ``name``, raising ``FileNotFoundError`` if it does not exist."""
        table = self._find(name)
        if table is None:
            csv_hint = (
                f" or {_CSV_LAYOUTS[name].file_name}" if name in _CSV_LAYOUTS else ""
            )
            raise FileNotFoundError(f"{self.folder} has no {name}.parquet{csv_hint}.")
        return table

    def _find(self, name: str) -> DataFrame | None:
        layout = _CSV_LAYOUTS.get(name)
        path = self.parquet_path(name)
        if exists(self.spark, path):
            table = self.spark.read.schema(SCHEMAS[name]).parquet(path)
            return (
                require_values(table, layout.never_null, path)
                if layout and self._strict
                else table
            )
        if layout and exists(self.spark, join_path(self.folder, layout.file_name)):
            return self._from_csv(
                layout, create_empty_table(self.spark, SCHEMAS[name]).dtypes
            )
        return None

    def _from_csv(self, layout: _CsvLayout, dtypes: list[tuple[str, str]]) -> DataFrame:
        source = layout.file_name
        has_free_text = any(sql_type == "string" for _, sql_type in dtypes)
        raw_df = read_csv(self.spark, join_path(self.folder, source), has_free_text)
        missing_headers = [
            header for header in layout.optional_headers if header not in raw_df.columns
        ]
        raw_df = raw_df.withColumns(
            {header: lit(None).cast("string") for header in missing_headers}
        )
        require_columns(raw_df, layout.headers, source)
        column_map = dict(zip(layout.headers, dtypes))
        column_map |= {
            name: (name, _DETAIL_HEADERS[name])
            for name in raw_df.columns
            if name in _DETAIL_HEADERS
        }
        columns = [
            strict_cast(header, sql_type, source).alias(name)
            for header, (name, sql_type) in column_map.items()
        ]
        return require_values(raw_df.select(columns), layout.never_null, source)
