"""Streaming jobs for tags and delivered CSV records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, lit

from reelrank.functions.text import genre_words
from reelrank.operators.joins import lookup_join
from reelrank.operators.text_features import (
    VocabularySettings,
    count_tokens,
    tokenize_tags,
    token_counts,
    token_totals,
    vocabulary_from_totals,
)
from reelrank.runtime import run_concurrently
from reelrank.sources.deliveries import (
    FORMATS,
    validate_records,
    count_records_by_file,
    get_invalid_records,
)
from reelrank.sources.scratch import stage
from reelrank.streaming.base import StreamJob
from reelrank.streaming.tables import AppendTable, SnapshotTable, UpsertTable


class VocabularyJob(StreamJob):
    """Incrementally updates per-movie token counts and the derived vocabulary as tags arrive.

    All tokens are counted, so one that enters the vocabulary later includes its earlier occurrences. The counts are
    a streaming aggregation whose deltas are merged into a table with one row per token. The movies, stop words and
    settings must not change across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: DataFrame,
        stop_words: DataFrame,
        settings: VocabularySettings = VocabularySettings(),
    ):
        super().__init__(spark, folder)
        self._movies = movies
        self._stop_words = stop_words
        self._settings = settings
        self.tag_counts = UpsertTable(
            spark, self.path("tag_counts"), ["movie_id", "token"]
        )
        self.totals = SnapshotTable(spark, self.path("token_totals"))
        self.vocabulary = SnapshotTable(spark, self.path("vocabulary"))

    def transform(self, stream: DataFrame) -> DataFrame:
        tokens = tokenize_tags(stream)
        return count_tokens(tokens).unionByName(
            tokens.withColumnRenamed("tf", "added"), allowMissingColumns=True
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        updates = stage(
            batch.groupBy("movie_id", "token").agg(
                F.max("tf").alias("tf"), F.sum("added").alias("added")
            )
        )
        run_concurrently(
            self.spark,
            partial(self.tag_counts.upsert, updates.drop("added"), batch_id),
            partial(self._update_vocabulary, updates, batch_id),
        )

    def _update_vocabulary(self, updates: DataFrame, batch_id: int) -> None:
        totals = self.totals.add(
            self._growth(updates, with_genres=batch_id == 0), ["token"], batch_id
        )
        self.vocabulary.write(
            vocabulary_from_totals(totals, self._movies, self._settings), batch_id
        )

    def _growth(self, updates: DataFrame, with_genres: bool) -> DataFrame:
        """Compute deltas to the token totals. A token is new to a movie if all its occurrences are in this batch."""
        tokens = updates.join(self._stop_words, col("token") == col("word"), "anti")
        catalog_tokens = lookup_join(
            tokens, self._movies.select("movie_id", "genres"), "movie_id", like=updates
        )
        in_genres = coalesce(
            array_contains(genre_words(col("genres")), col("token")), lit(False)
        )
        is_new = (col("tf") == col("added")) & ~in_genres
        deltas = catalog_tokens.select(
            "token", is_new.cast("long").alias("df"), col("added").alias("total_tf")
        )
        if with_genres:
            empty_tag_counts = updates.drop("added").limit(0)
            deltas = deltas.unionByName(
                token_totals(
                    token_counts(self._movies, empty_tag_counts, self._stop_words)
                )
            )
        return deltas.groupBy("token").agg(
            F.sum("df").alias("df"), F.sum("total_tf").alias("total_tf")
        )

    def token_counts(self) -> DataFrame:
        """Return the current token counts for each catalog movie, including genre tokens."""
        return token_counts(self._movies, self.tag_counts.read(), self._stop_words)

    def result(self) -> DataFrame:
        return self.vocabulary.read()


class CsvIngestJob(StreamJob):
    """Appends CSV records to four typed tables or a quarantine table, and tracks per-file counts in a ledger."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tables = {
            fmt.table: AppendTable(spark, self.path(fmt.table)) for fmt in FORMATS
        }
        self.quarantine = AppendTable(spark, self.path("quarantine"))
        self.ledger = SnapshotTable(spark, self.path("ledger"))

    def transform(self, stream: DataFrame) -> DataFrame:
        return validate_records(stream)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        validated = stage(batch)
        run_concurrently(
            self.spark,
            partial(
                self.ledger.add,
                count_records_by_file(validated),
                ["delivery_id", "file_name"],
                batch_id,
            ),
            partial(self.quarantine.write, get_invalid_records(validated), batch_id),
            *(
                partial(self.tables[fmt.table].write, fmt.table_of(validated), batch_id)
                for fmt in FORMATS
            ),
        )

    def result(self) -> DataFrame:
        return self.ledger.read()
