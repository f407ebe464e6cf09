"""An inverted index from title trigrams to movies, computed on the fly or persisted for repeated searches."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_union,
    col,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    replace,
    upper,
)

from reelrank.operators.joins import lookup_join
from reelrank.sources.files import join_path, write_table
from reelrank.sources.versions import VersionedOutput

# Maximum number of trigrams to push down as a scan filter. A longer list would skip hardly any pages.
_MAX_PUSHDOWN_TRIGRAMS = 1_000
# Characters that are also indexed as unigrams: all except the common set that nearly every title uses.
_RARE_CHAR_PATTERN = "[^A-Z0-9 ()]"


@dataclass(frozen=True)
class TitleIndex:
    """Holds ``titles`` by ``movie_id``, ``postings`` of (``trigram``, ``movie_id``), and per-trigram ``counts``.

    Every title includes the empty trigram, which therefore matches the whole catalog. Null titles are excluded.
    """

    titles: DataFrame
    postings: DataFrame
    counts: DataFrame

    @classmethod
    def of(cls, movies: DataFrame) -> TitleIndex:
        """Build the index for a catalog. Unless it is saved, every lookup recomputes the trigrams of all titles."""
        titles = movies.select("movie_id", "title").dropna(subset="title")
        postings = titles.select(
            explode(extract_trigrams(col("title"))).alias("trigram"), "movie_id"
        )
        return cls(titles, postings, _count_titles(postings))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TitleIndex:
        """Load the latest version of the index saved in ``folder``."""
        path = VersionedOutput(spark, folder).latest()
        return cls(
            *(spark.read.parquet(join_path(path, field.name)) for field in fields(cls))
        )

    def save(self, folder: str) -> TitleIndex:
        """Write the index sorted by trigram, so that lookups can use Parquet statistics for data skipping.

        The secondary sort key, ``movie_id``, spreads a very common trigram across many files to avoid skew.
        """
        with VersionedOutput(self.titles.sparkSession, folder).create() as path:
            postings = write_table(
                self.postings.orderBy("trigram", "movie_id"),
                join_path(path, "postings"),
            )
            counts = write_table(
                _count_titles(postings).orderBy("trigram"), join_path(path, "counts")
            )
            return TitleIndex(
                write_table(self.titles, join_path(path, "titles")), postings, counts
            )

    def counts_of(self, trigrams: DataFrame) -> DataFrame:
        """Return ``n_titles`` for each of the given distinct trigrams, omitting those not found in any title."""
        return _push_down_trigram_filter(self.counts, trigrams).join(
            trigrams, "trigram", "semi"
        )

    def holders_of(self, trigrams: DataFrame) -> DataFrame:
        """Join each of the given distinct trigrams to the ``movie_id`` and ``title`` of every matching movie."""
        return lookup_join(
            _push_down_trigram_filter(self.postings, trigrams), trigrams, "trigram"
        ).join(self.titles, "movie_id")


def extract_trigrams(text: Column) -> Column:
    """Return the distinct case-folded trigrams of ``text``, plus the empty trigram.

    The combining dot produced by lowercasing U+0130 (dotted capital I) is dropped. Uncommon characters are also
    emitted as unigrams, since words in many scripts have only one or two characters.
    """
    folded = upper(replace(lower(text), lit("\N{COMBINING DOT ABOVE}")))
    trigrams = regexp_extract_all(folded, lit("(?s)(?=(...))."), 1)
    return array_union(
        trigrams,
        array_append(regexp_extract_all(folded, lit(_RARE_CHAR_PATTERN), 0), ""),
    )


def _count_titles(postings: DataFrame) -> DataFrame:
    return postings.groupBy("trigram").agg(count("*").alias("n_titles"))


def _push_down_trigram_filter(table: DataFrame, trigrams: DataFrame) -> DataFrame:
    filter_values = [
        trigram
        for (trigram,) in trigrams.select("trigram").take(_MAX_PUSHDOWN_TRIGRAMS + 1)
    ]
    return (
        table.where(col("trigram").isin(filter_values))
        if len(filter_values) <= _MAX_PUSHDOWN_TRIGRAMS
        else table
    )
