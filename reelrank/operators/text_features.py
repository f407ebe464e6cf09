"""TF-IDF vectors of movies, built from their genre and tag tokens."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    isnull,
    lit,
    log,
    ltrim,
    repeat,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from reelrank.functions.text import clean_genres, clean_tag, genre_words, tag_words
from reelrank.operators.vectors import unit_vectors, vector_entries


@dataclass(frozen=True)
class VocabularySettings:
    """A vocabulary has at most ``max_features`` tokens, each found in at least ``min_df`` movies."""

    max_features: int = 5000
    min_df: int = 5


@dataclass(frozen=True)
class TextFeatures:
    """A vocabulary, and the unit vector of every movie that contains at least one of its tokens."""

    vocabulary: DataFrame
    vectors: DataFrame

    @cached_property
    def size(self) -> int:
        """The number of tokens in the vocabulary."""
        return self.vocabulary.count()

    def attach_to(self, movies: DataFrame) -> DataFrame:
        """Left join the vectors to ``movies``. The vector is null for a movie without vocabulary tokens."""
        return movies.join(self.vectors, "movie_id", "left")


def build_movie_corpus(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Concatenate each movie's cleaned genres and sorted, cleaned tags into one string, and count its tags.

    For inspection and export only: features are counted per tag without building this string. Duplicate tags are
    pre-aggregated and shuffled as one row with a count.
    """
    tag_counts = (
        tags.select("movie_id", clean_tag("tag").alias("tag"))
        .where(col("tag") != "")
        .groupBy("movie_id", "tag")
        .agg(count("*").alias("n"))
    )
    repeated_tags = transform(
        sort_array(collect_list(struct("tag", "n"))),
        lambda entry: repeat(concat(lit(" "), entry["tag"]), entry["n"].cast("int")),
    )
    tag_texts = tag_counts.groupBy("movie_id").agg(
        F.sum("n").alias("n_tags"), array_join(repeated_tags, "").alias("tag_text")
    )
    return movies.join(tag_texts, "movie_id", "left").select(
        "movie_id",
        coalesce("n_tags", lit(0)).alias("n_tags"),
        ltrim(concat_ws("", clean_genres(col("genres")), "tag_text")).alias("corpus"),
    )


def tokenize_tags(tags: DataFrame) -> DataFrame:
    """Explode tags into one row per word, with ``movie_id``, ``token`` and a term frequency ``tf`` of 1."""
    return tags.select(
        "movie_id", explode(tag_words("tag")).alias("token"), lit(1).alias("tf")
    )


def count_tokens(tokens: DataFrame) -> DataFrame:
    """Sum term frequencies by movie and token."""
    return tokens.groupBy("movie_id", "token").agg(F.sum("tf").alias("tf"))


def token_counts(
    movies: DataFrame, tag_tokens: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Count each movie's genre and tag tokens, excluding stop words. ``tag_tokens`` may be raw or pre-aggregated."""
    genre_tokens = movies.select(
        "movie_id", explode(genre_words(col("genres"))).alias("token")
    )
    return (
        count_tokens(tag_tokens.unionByName(genre_tokens.withColumn("tf", lit(1))))
        .join(stop_words, col("token") == col("word"), "anti")
        .join(movies.select("movie_id"), "movie_id", "semi")
    )


def token_totals(counts: DataFrame) -> DataFrame:
    """Compute each token's document frequency (``df``) and total count across all movies (``total_tf``)."""
    return counts.groupBy("token").agg(
        count("*").alias("df"), F.sum("tf").alias("total_tf")
    )


def build_vocabulary(
    counts: DataFrame,
    movies: DataFrame,
    settings: VocabularySettings = VocabularySettings(),
) -> DataFrame:
    """Select the most frequent tokens that meet ``min_df``, with ids in code point order and smoothed IDF."""
    return vocabulary_from_totals(token_totals(counts), movies, settings)


def vocabulary_from_totals(
    totals: DataFrame, movies: DataFrame, settings: VocabularySettings
) -> DataFrame:
    """Build the vocabulary from per-token totals with the schema returned by ``token_totals``."""
    n_movies = movies.agg(count("*")).scalar()
    return (
        totals.where(col("df") >= settings.min_df)
        .orderBy(desc("total_tf"), "token")
        .limit(settings.max_features)
        .select(
            "token",
            (row_number().over(Window.orderBy("token")) - 1).alias("term_id"),
            "df",
            "total_tf",
            (log((n_movies + 1) / (col("df") + 1)) + 1).alias("idf"),
        )
    )


def tfidf_vectors(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute each movie's L2-normalized TF-IDF vector. Out-of-vocabulary tokens are dropped."""
    # Safe to broadcast: the vocabulary size is capped by its settings, regardless of data volume.
    in_vocabulary = counts.join(broadcast(vocabulary), "token")
    return unit_vectors(
        in_vocabulary.withColumn("weight", col("tf") * col("idf")), "movie_id"
    )


def token_weights(vectors: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    """Explode vectors into rows of ``key``, ``token``, ``term_id`` and ``weight``."""
    entries = vector_entries(vectors, key).join(broadcast(vocabulary), "term_id")
    return entries.select(key, "token", "term_id", "weight")


def diff_vocabularies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return every token in either vocabulary, with its ``status`` and its old and new id, df and idf."""
    measures = ("term_id", "df", "idf")
    sides = {"old": old, "new": new}
    old, new = (
        vocabulary.select(
            "token", *(col(name).alias(f"{side}_{name}") for name in measures)
        )
        for side, vocabulary in sides.items()
    )
    status = (
        when(isnull("old_df"), "added")
        .when(isnull("new_df"), "dropped")
        .otherwise("kept")
    )
    columns = [f"{side}_{name}" for name in measures for side in sides]
    return old.join(new, "token", "full").select(
        "token", status.alias("status"), *columns
    )
