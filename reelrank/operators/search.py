"""Batch regex search over movie titles using a trigram index.

A pattern with literal text is evaluated only against titles containing that text's rarest trigram, with one trigram per
alternative. Patterns and titles are joined on that trigram, so the cost scales with the number of likely matches. Small
character classes such as ``19[5-7]`` count as alternatives, and a single rare character can serve as a trigram. Only
patterns with none of these require a full scan.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import cache, partial

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    asc_nulls_first,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StringType

from reelrank.functions.patterns import TitleSearcher, required_texts
from reelrank.functions.text import title_year
from reelrank.operators.buckets import apply_to_blocks, count_rows_per_block
from reelrank.operators.joins import lookup_join
from reelrank.operators.ranking import top_k_per_group
from reelrank.operators.title_index import TitleIndex, extract_trigrams
from reelrank.runtime import BLOCK_MOVIES
from reelrank.sources.scratch import stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchResults:
    """Results of a search batch: the ``matches``, and the rejected searches in ``refused``.

    The rejection ``reason`` is 'missing', 'malformed' or 'too slow'. A search in neither DataFrame has no matches.
    """

    matches: DataFrame
    refused: DataFrame


def search_catalog(
    searches: DataFrame, movies: DataFrame, max_results: int = 20
) -> DataFrame:
    """Run ``search_index`` on a catalog that has no persisted index."""
    return search_index(searches, TitleIndex.of(movies), max_results)


def search_index(
    searches: DataFrame, index: TitleIndex, max_results: int = 20
) -> DataFrame:
    """Return only the matches from ``run_searches``."""
    return run_searches(searches, index, max_results).matches


def run_searches(
    searches: DataFrame, index: TitleIndex, max_results: int = 20
) -> SearchResults:
    """Match each search's regex against titles, ignoring case, and keep the ``max_results`` lowest movie IDs.

    Null or malformed patterns are rejected. Matching takes linear time, so no pattern can stall the job. Lookarounds and
    backreferences may need backtracking; patterns that backtrack excessively are also rejected, with a warning.
    """
    lookups = choose_trigrams(searches, index)
    # Salt frequent trigrams to split their titles into shards, then assign the shards of all trigrams to blocks.
    block_size = BLOCK_MOVIES.of(searches.sparkSession)
    trigrams = stage(lookups.drop("search_text").distinct())
    n_blocks = math.ceil((trigrams.agg(F.sum("n_titles")).first()[0] or 1) / block_size)
    n_shards = ceil(col("n_titles") / block_size)

    def assign_block(salt: Column) -> Column:
        return pmod(F.hash("trigram") + salt, n_blocks).cast("int")

    probes = lookups.withColumn(
        "block", explode(transform(sequence(lit(0), n_shards - 1), assign_block))
    )
    title_block = assign_block(pmod(xxhash64("movie_id"), n_shards)).alias("block")
    hits = apply_to_blocks(
        probes,
        "search_text",
        count_rows_per_block(probes),
        index.holders_of(trigrams).select("movie_id", "title", "trigram", title_block),
        partial(_first_matches, max_results=max_results),
        "search_text string, movie_id bigint, title string",
    )
    # An aborted search is marked by a hit with a null movie_id, which sorts first.
    matches = collect_list(struct("rank", "movie_id", "title")).alias("matches")
    top_hits = top_k_per_group(
        hits.distinct(), "search_text", [asc_nulls_first("movie_id")], max_results
    )
    results = stage(
        top_hits.groupBy("search_text").agg(
            matches, bool_or(isnull("movie_id")).alias("given_up")
        )
    )
    for (example,) in results.where("given_up").select("search_text").take(1):
        log.warning(
            "Searches that backtrack too long were given up, such as %r.", example
        )
    completed = lookup_join(searches, results.where("NOT given_up"), "search_text")
    exploded = completed.select("search_id", inline("matches")).withColumn(
        "year", title_year("title")
    )
    return SearchResults(
        exploded,
        _get_rejected_searches(
            searches, results.where("given_up").select("search_text", "given_up")
        ),
    )


def choose_trigrams(searches: DataFrame, index: TitleIndex) -> DataFrame:
    """For each valid ``search_text``, choose the most selective set of trigrams such that every match contains one.

    ``n_titles`` counts the titles containing each ``trigram``; zero counts are dropped. The empty trigram matches all.
    """
    patterns = searches.select("search_text").dropna().distinct()
    choices = array_append(_required_texts("search_text"), array(lit("")))
    candidates = stage(
        patterns.select("search_text", posexplode(choices).alias("choice", "texts"))
        .select(
            "search_text", "choice", posexplode("texts").alias("alternative", "text")
        )
        .select(
            "search_text",
            "choice",
            "alternative",
            explode(extract_trigrams(col("text"))).alias("trigram"),
        )
    )
    title_counts = index.counts_of(candidates.select("trigram").distinct())
    rarest = F.min(struct(zeroifnull("n_titles").alias("n_titles"), "trigram")).alias(
        "rarest"
    )
    cheapest = F.min(struct("n_titles", "lookups"))["lookups"].alias("lookups")
    return stage(
        lookup_join(candidates, stage(title_counts), "trigram", "left")
        .groupBy("search_text", "choice", "alternative")
        .agg(rarest)
        .groupBy("search_text", "choice")
        .agg(
            F.sum("rarest.n_titles").alias("n_titles"),
            sort_array(collect_set("rarest")).alias("lookups"),
        )
        .groupBy("search_text")
        .agg(cheapest)
        .select("search_text", inline("lookups"))
        .where("n_titles > 0")
    )


def _get_rejected_searches(searches: DataFrame, aborted: DataFrame) -> DataFrame:
    text = col("search_text")
    reason = (
        when(isnull(text), "missing")
        .when(isnull(_required_texts(coalesce(text, lit("")))), "malformed")
        .when(col("given_up"), "too slow")
    )
    flagged = searches.select("search_id", text).join(aborted, "search_text", "left")
    return flagged.select("search_id", text, reason.alias("reason")).dropna(
        subset="reason"
    )


@arrow_udf(ArrayType(ArrayType(StringType())))
def _required_texts(patterns: pa.Array) -> pa.Array:
    return pa.array(
        map(required_texts, patterns.to_pylist()), pa.list_(pa.list_(pa.string()))
    )


def _first_matches(
    patterns: pa.Table, postings: pa.Table, max_results: int
) -> pa.Table:
    postings, hits = postings.sort_by("movie_id"), []

    @cache
    def get_candidates(trigram: str) -> tuple[pa.Table, TitleSearcher]:
        movies = postings.filter(pc.equal(postings["trigram"], trigram)).select(
            ["movie_id", "title"]
        )
        return movies, TitleSearcher(movies["title"].combine_chunks())

    for pattern, trigram in zip(
        patterns["search_text"].to_pylist(), patterns["trigram"].to_pylist()
    ):
        movies, searcher = get_candidates(trigram)
        try:
            positions = searcher.first_matches(pattern, max_results)
        except (TimeoutError, RecursionError, regex.error):
            positions = [None]
        search_texts = pa.array([pattern] * len(positions), pa.string())
        hits.append(
            movies.take(pa.array(positions, pa.int64())).add_column(
                0, "search_text", search_texts
            )
        )
    return pa.concat_tables(hits).combine_chunks()
