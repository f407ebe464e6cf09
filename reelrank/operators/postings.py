"""Top-k movie retrieval by a join on posting lists: exact for query vectors with few terms, or approximate for any.

Scoring follows ``matching`` and requires a positive gain and non-negative weights. Each term's postings are bucketed
into cells by weight, and by either prior or *rest*: the residual L2 norm of the movie vector over more frequent terms.
For the rarest term that a query and a movie share, their cosine similarity is at most the product of their weights plus
the product of their residual norms (the prefix and norm filters of Anastasiu and Karypis, "L2AP", ICDE 2014).

A query first probes the cells with the highest estimated scores to get an initial top k, then the cells whose bound
reaches the k-th score. The long posting lists of frequent terms have small residual norms, so they are usually pruned.
Each movie is stored once, in a block with its postings, and the join runs in the task that holds the query.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    floor,
    hypot,
    length,
    lit,
    rint,
    row_number,
    sqrt,
)

from reelrank.operators.joins import lookup_join
from reelrank.operators.matching import QUERY, Queries, ranking_order
from reelrank.operators.posting_cells import (
    NO_TERM,
    CellDirectory,
    CellRanker,
    ProbeSettings,
    with_inverted_cells,
)
from reelrank.operators.ranking import with_global_row_number
from reelrank.operators.vectors import vector_entries
from reelrank.runtime import BLOCK_MOVIES, create_counter_accumulator
from reelrank.sources.scratch import stage
from reelrank.sources.shared_blocks import share_blocks

# Number of quantization levels for weights and residual norms in [0, 1], with finer resolution near 0.
_LEVELS = 12
_CELL = ["term_id", "tier", "weight_level", "rest_level"]


class PostingIndex:
    """Inverted index of candidate movies (see ``MovieIndex``), bucketed into cells. ``probing`` makes it approximate.

    Every posting of every movie is indexed. The cell directory is broadcast: a term has at most 13 x 13 cells or, if
    priors differ, 13 per doubling of the catalog size. ``effort`` accumulates ``visits`` and scored ``pairs``.
    """

    def __init__(
        self,
        movies: DataFrame,
        gain: float = 1.0,
        tie_breakers: Sequence[str] = (),
        probing: ProbeSettings | None = None,
    ):
        if gain <= 0:
            raise ValueError(
                "Postings lead to the best movies only if similarity raises the score."
            )
        spark = movies.sparkSession
        self._gain = gain
        self._tie_breakers = tuple(tie_breakers)
        self.effort = create_counter_accumulator(spark)
        self._movies = stage(movies)
        n_movies, priors_vary = self._movies.agg(
            count("*"), F.min("prior") < F.max("prior")
        ).first()
        self._block_size = min(BLOCK_MOVIES.of(spark), max(n_movies, 1))
        postings = stage(_postings(self._movies, tie_breakers, priors_vary))
        cells = stage(_cells(postings))
        block = (
            floor((col("position") - 1) / self._block_size).cast("int").alias("block")
        )
        assigned = lookup_join(
            postings.select(*_CELL, "movie_id", block),
            cells.select(*_CELL, "cell"),
            _CELL,
        )
        movie_cells = assigned.groupBy("movie_id").agg(
            F.min("block").alias("block"), collect_list("cell").alias("cells")
        )
        self._blocks = share_blocks(
            movie_cells.join(self._movies, "movie_id"),
            max(math.ceil(n_movies / self._block_size), 1),
            partial(with_inverted_cells, tie_breakers=self._tie_breakers),
        )
        self._directory = spark.sparkContext.broadcast(
            CellDirectory(cells.toArrow(), gain, probing)
        )

    def best(self, queries: Queries) -> DataFrame:
        """Return each query's top-k movies, with the same columns as ``MovieIndex`` without ``both_ways``.

        Scores are always exact. Each query over-fetches by its number of exclusions, so they do not shorten its list.
        """
        output_cols = list(
            dict.fromkeys(["movie_id", *queries.shown, *self._tie_breakers])
        )
        index = self._directory, self._blocks, self._block_size
        ranker = CellRanker(
            *index,
            QUERY,
            queries.k,
            self._gain,
            self._tie_breakers,
            output_cols,
            self.effort,
        )
        return stage(queries.answered(ranker, self._movies.select(output_cols)))


def _postings(
    movies: DataFrame, tie_breakers: Sequence[str], priors_vary: bool
) -> DataFrame:
    """Build one posting per vector entry, with its cell key, plus one ``NO_TERM`` posting per movie.

    Tiers are ordered by prior and double in size, so the cells with the highest priors stay small at any catalog size.
    """
    numbered = with_global_row_number(
        movies, ranking_order("prior", tie_breakers), "position"
    )
    tiered = numbered.withColumn("tier", length(F.bin("position")) - 1).repartition(
        "movie_id"
    )
    movie_cols = ["movie_id", "prior", "tier", "position"]
    # Safe to broadcast: there is one row per term, and the vocabulary settings cap the number of terms.
    term_counts = broadcast(vector_entries(movies).groupBy("term_id").count())
    frequency_window = Window.partitionBy("movie_id").orderBy(
        desc("count"), desc("term_id")
    )
    sum_squares = F.sum(col("weight") ** 2).over(
        frequency_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    entries = (
        vector_entries(tiered, *movie_cols)
        .join(term_counts, "term_id")
        .withColumn("rest", sqrt(sum_squares))
    )
    entries = entries if priors_vary else entries.withColumn("tier", lit(0))
    sentinels = tiered.select(*movie_cols, lit(NO_TERM).alias("term_id"))
    postings = (
        entries.drop("count")
        .unionByName(sentinels, allowMissingColumns=True)
        .fillna(0.0, ["weight", "rest"])
    )
    weight_level, rest_level = (
        rint(_LEVELS * sqrt(name)).cast("int") for name in ("weight", "rest")
    )
    return postings.withColumns(
        {
            "weight_level": weight_level,
            "rest_level": lit(0) if priors_vary else rest_level,
        }
    )


def _cells(postings: DataFrame) -> DataFrame:
    """Aggregate postings into one row per cell, with its ID, size and maximum values."""
    cells = postings.groupBy(_CELL).agg(
        count("*").alias("size"),
        *(F.max(name).alias(name) for name in ("prior", "weight", "rest")),
        F.max(hypot("weight", "rest")).alias("length"),
    )
    cell_window = Window.orderBy("tier", "term_id", "weight_level", "rest_level")
    return cells.withColumn("cell", row_number().over(cell_window))
