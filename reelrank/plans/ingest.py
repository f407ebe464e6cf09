"""Ingestion jobs for delivered CSV records and JSON profile files.

Each job writes its tables, plus a ``quarantine`` table of invalid input, under a single output directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelrank.operators.merges import (
    merge_latest_records,
    merge_ratings,
    replace_profiles,
    with_catalog_outcome,
)
from reelrank.operators.movie_features import with_links
from reelrank.runtime import run_concurrently
from reelrank.sources.deliveries import (
    LINKS,
    MOVIES,
    RATINGS,
    RecordFormat,
    validate_records,
    get_invalid_records,
)
from reelrank.sources.files import join_path
from reelrank.sources.profile_files import (
    extract_ratings,
    get_invalid_files,
    parse_profile_files,
)
from reelrank.sources.scratch import stage
from reelrank.sources.versions import load_table, save_table


def validate_records_by_kind(records: DataFrame, *formats: RecordFormat) -> DataFrame:
    """Validate the records that belong to the given formats and stage the result for downstream reuse."""
    return stage(
        validate_records(
            records.where(col("file_name").isin([fmt.file_name for fmt in formats])),
            formats,
        )
    )


def ingest_records(records: DataFrame, fmt: RecordFormat, output_dir: str) -> DataFrame:
    """Write the typed table for one record format. Return all non-header records, with typed values where ``valid``."""
    validated = validate_records_by_kind(records, fmt)
    _save_tables(
        output_dir,
        quarantine=get_invalid_records(validated),
        **{fmt.table: fmt.table_of(validated)},
    )
    return fmt.report_of(validated)


def merge_rating_deliveries(records: DataFrame, output_dir: str) -> DataFrame:
    """Upsert delivered ratings into the ``current_ratings`` table in ``output_dir``, keyed by user and movie."""
    current_ratings = load_table(
        records.sparkSession, join_path(output_dir, "current_ratings")
    )
    validated = validate_records_by_kind(records, RATINGS)
    merged = merge_ratings(current_ratings, RATINGS.table_of(validated))
    return _save_tables(
        output_dir, current_ratings=merged, quarantine=get_invalid_records(validated)
    )[0]


def merge_catalog_deliveries(
    movies: DataFrame, links: DataFrame, records: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``movies`` and ``links`` with the deliveries upserted. Return each movie with its link and ``outcome``."""
    validated = validate_records_by_kind(records, MOVIES, LINKS)
    merged_movies, merged_links, _ = _save_tables(
        output_dir,
        movies=merge_latest_records(movies, MOVIES.table_of(validated)),
        links=merge_latest_records(links, LINKS.table_of(validated)),
        quarantine=get_invalid_records(validated),
    )
    return with_catalog_outcome(
        with_links(merged_movies.drop("record_id"), merged_links),
        with_links(movies, links),
    )


def ingest_profile_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Parse rows of ``file_name`` and ``body``, e.g. from ``ProfileFolder.files``, and write the ``ratings`` table."""
    parsed = stage(parse_profile_files(files))
    return _save_tables(
        output_dir,
        ratings=extract_ratings(parsed),
        quarantine=get_invalid_files(parsed),
    )[0]


def import_profiles(
    saved_ratings: DataFrame, files: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``saved_ratings``, fully overwriting each profile that has a valid file."""
    parsed = stage(parse_profile_files(files))
    merged = replace_profiles(
        saved_ratings, parsed.where("valid"), extract_ratings(parsed)
    )
    return _save_tables(
        output_dir, saved_ratings=merged, quarantine=get_invalid_files(parsed)
    )[0]


def _save_tables(output_dir: str, **tables: DataFrame) -> list[DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        *(
            partial(save_table, df, join_path(output_dir, name))
            for name, df in tables.items()
        ),
    )
