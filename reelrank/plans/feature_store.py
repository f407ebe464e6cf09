"""Build, incrementally refresh and load the feature store.

A store persists its features along with the source aggregates they were computed from. The aggregates are additive, so
a refresh reads only the new deliveries and the store, and never rescans historical ratings or tags.
"""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.linear_model import feature_names
from reelrank.operators.merges import merge_counts, merge_latest_records
from reelrank.operators.movie_features import (
    MOVIE_NUMBERS,
    FeatureStore,
    movie_numbers,
    rating_totals,
    with_links,
)
from reelrank.operators.text_features import (
    TextFeatures,
    VocabularySettings,
    build_vocabulary,
    count_tokens,
    tokenize_tags,
    tfidf_vectors,
    token_counts,
)
from reelrank.operators.title_index import TitleIndex
from reelrank.runtime import run_concurrently
from reelrank.sources.deliveries import (
    LINKS,
    MOVIES,
    RATINGS,
    TAGS,
    validate_records,
    get_invalid_records,
)
from reelrank.sources.files import join_path, read_text, write_table, write_text
from reelrank.sources.scratch import stage
from reelrank.sources.tables import SCHEMAS, SourceTables, create_empty_table
from reelrank.sources.versions import VersionedOutput

log = logging.getLogger(__name__)

_TITLE_INDEX = "title_index"
_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class Tallies:
    """The source data of a feature store, pre-aggregated as far as incremental merging allows.

    Links, ratings and tags for unknown movies are retained, since the movie may arrive in a later delivery.
    """

    catalog: DataFrame
    links: DataFrame
    rating_totals: DataFrame
    tag_counts: DataFrame
    stop_words: DataFrame
    applied_records: DataFrame

    @classmethod
    def of(cls, tables: SourceTables, include_links: bool = True) -> Tallies:
        """Aggregate the source tables. Links can be omitted if the store is only used for training."""
        return cls(
            catalog=tables.movies,
            links=(
                tables.links
                if include_links
                else create_empty_table(tables.spark, SCHEMAS["movie_links"])
            ),
            rating_totals=rating_totals(tables.ratings),
            tag_counts=count_tokens(tokenize_tags(tables.tags)),
            stop_words=tables.stop_words,
            applied_records=create_empty_table(tables.spark, "record_id bigint"),
        )

    def plus(self, validated: DataFrame) -> Tallies:
        """Return the aggregates with validated records merged in: upsert movies and links, add ratings and tags."""
        return Tallies(
            merge_latest_records(self.catalog, MOVIES.table_of(validated)),
            merge_latest_records(self.links, LINKS.table_of(validated)),
            merge_counts(
                self.rating_totals,
                rating_totals(RATINGS.table_of(validated)),
                ["movie_id"],
            ),
            merge_counts(
                self.tag_counts,
                tokenize_tags(TAGS.table_of(validated)),
                ["movie_id", "token"],
            ),
            self.stop_words,
            self.applied_records.union(validated.select("record_id")),
        )

    def write(self, path: str) -> Tallies:
        """Write the aggregates to ``path`` and return an instance backed by the written files."""
        writes = [
            partial(write_table, df, join_path(path, name))
            for name, df in vars(self).items()
        ]
        return Tallies(*run_concurrently(self.catalog.sparkSession, *writes))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Tallies:
        """Read the aggregates from ``path``."""
        return cls(*_read_tables(spark, path, [field.name for field in fields(cls)]))


@dataclass(frozen=True)
class StoreReport:
    """Input row counts and output feature counts for a feature store build."""

    n_movies: int
    n_ratings: int
    n_tags: int
    n_text_features: int
    n_numeric_features: int = len(MOVIE_NUMBERS)


def build_store(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    settings: VocabularySettings = VocabularySettings(),
) -> StoreReport:
    """Build a feature store from the movies, ratings, tags and links in ``input_dir``, replacing any existing one."""
    tables = SourceTables(spark, input_dir, strict=True)
    aggregates = Tallies.of(tables)
    ratings_with_ids = tables.ratings.dropna(subset=["user_id", "movie_id"])
    n_movies, n_ratings, n_tags = run_concurrently(
        spark, tables.movies.count, ratings_with_ids.count, tables.tags.count
    )
    report = StoreReport(
        n_movies,
        n_ratings,
        n_tags,
        write_store(aggregates, store_dir, settings).text.size,
    )
    log.info("Built the feature store in %s: %s", store_dir, report)
    return report


def refresh_store(
    spark: SparkSession, store_dir: str, records: DataFrame
) -> FeatureStore:
    """Apply the delivered ``records`` that the store has not yet processed. A delivery may span several batches.

    Applied record IDs are committed with the store version, so the refresh is idempotent even if a run is interrupted.
    Invalid records are written to the new version's ``quarantine`` table.
    """
    path = VersionedOutput(spark, store_dir).latest()
    settings = VocabularySettings(
        **json.loads(read_text(spark, join_path(path, _SETTINGS_FILE)))
    )
    aggregates = Tallies.read(spark, join_path(path, "tallies"))
    validated = stage(
        validate_records(records.join(aggregates.applied_records, "record_id", "anti"))
    )
    n_records = validated.count()
    n_invalid = get_invalid_records(validated).count()
    log.info(
        "Refreshing %s with %d new records, of which %d are invalid",
        store_dir,
        n_records,
        n_invalid,
    )
    if not n_records:
        return load_store(spark, store_dir)
    return write_store(
        aggregates.plus(validated),
        store_dir,
        settings,
        quarantine=get_invalid_records(validated),
    )


def write_store(
    aggregates: Tallies,
    store_dir: str,
    settings: VocabularySettings = VocabularySettings(),
    needs_text: bool = True,
    **extra_tables: DataFrame,
) -> FeatureStore:
    """Compute features from ``aggregates`` and commit a new version. With ``needs_text``, an empty vocabulary fails."""
    spark = aggregates.catalog.sparkSession
    with VersionedOutput(spark, store_dir).create() as path:
        aggregates = aggregates.write(join_path(path, "tallies"))
        catalog = with_links(aggregates.catalog.drop("record_id"), aggregates.links)
        movies, text_features, *_ = run_concurrently(
            spark,
            lambda: write_table(
                movie_numbers(catalog, aggregates.rating_totals),
                join_path(path, "movies"),
            ),
            lambda: _write_text_features(aggregates, settings, path),
            *(
                partial(write_table, df, join_path(path, name))
                for name, df in extra_tables.items()
            ),
        )
        if needs_text and not text_features.size:
            raise ValueError(
                f"The vocabulary is empty: no token occurs in {settings.min_df} movies. Lower min_df."
            )
        write_text(spark, join_path(path, _SETTINGS_FILE), json.dumps(asdict(settings)))
    return FeatureStore(movies, text_features)


def load_store(spark: SparkSession, store_dir: str) -> FeatureStore:
    """Load the latest version of the feature store."""
    path = VersionedOutput(spark, store_dir).latest()
    movies, vocabulary, vectors = _read_tables(
        spark, path, ["movies", "vocabulary", "token_weights"]
    )
    return FeatureStore(movies, TextFeatures(vocabulary, vectors))


def index_titles(spark: SparkSession, store_dir: str) -> TitleIndex:
    """Build a title index for faster searches. It is saved within the current store version, so it is never stale."""
    path = VersionedOutput(spark, store_dir).latest()
    return TitleIndex.of(spark.read.parquet(join_path(path, "movies"))).save(
        join_path(path, _TITLE_INDEX)
    )


def load_title_index(spark: SparkSession, store_dir: str) -> TitleIndex:
    """Load the index saved by ``index_titles`` for the current store version, or compute one on the fly if missing."""
    path = VersionedOutput(spark, store_dir).latest()
    if VersionedOutput(spark, join_path(path, _TITLE_INDEX)).committed():
        return TitleIndex.load(spark, join_path(path, _TITLE_INDEX))
    return TitleIndex.of(spark.read.parquet(join_path(path, "movies")))


def load_aggregates(spark: SparkSession, store_dir: str) -> Tallies:
    """Load the source aggregates from the latest version of the feature store."""
    return Tallies.read(
        spark, join_path(VersionedOutput(spark, store_dir).latest(), "tallies")
    )


def _write_text_features(
    aggregates: Tallies, settings: VocabularySettings, path: str
) -> TextFeatures:
    counts = stage(
        token_counts(aggregates.catalog, aggregates.tag_counts, aggregates.stop_words)
    )
    vocabulary = write_table(
        build_vocabulary(counts, aggregates.catalog, settings),
        join_path(path, "vocabulary"),
    )
    vectors, _ = run_concurrently(
        counts.sparkSession,
        lambda: write_table(
            tfidf_vectors(counts, vocabulary), join_path(path, "token_weights")
        ),
        lambda: write_table(
            feature_names(vocabulary), join_path(path, "feature_names")
        ),
    )
    return TextFeatures(vocabulary, vectors)


def _read_tables(spark: SparkSession, path: str, names: list[str]) -> list[DataFrame]:
    return run_concurrently(
        spark, *(partial(spark.read.parquet, join_path(path, name)) for name in names)
    )
