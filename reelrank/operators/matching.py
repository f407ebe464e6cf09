"""Exact top-k movie retrieval for many query vectors with any number of terms.

A movie's score for a query is ``offset + prior + gain * cosine``, where the offset is per query and the prior is
per movie. This covers both the linear rating model and plain similarity.

The query-movie cross join is never materialized. Candidates are partitioned into blocks by term count, prior and
highest-weighted term. A block's maximum prior, term count and per-term weights give an upper bound on its scores for
a query. Blocks are written once and scanned by each task: a query is scored against its most promising block first,
then only against blocks whose upper bound reaches its current k-th best score. That threshold is also passed to
``block_ranking``, which prunes most movies within the scanned blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    arrays_zip,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    floor,
    greatest,
    least,
    lit,
    log,
)

from reelrank.functions.ratings import RANK_DECIMALS
from reelrank.functions.sparse import VECTOR_COLUMNS, VECTOR_SCHEMA, SparseRows
from reelrank.operators.block_ranking import (
    CHUNK_CELLS,
    SIMILARITY_RANK,
    TIE_MARGIN,
    BlockRanker,
    in_tie_order,
    ranked_again,
)
from reelrank.operators.buckets import (
    apply_in_chunks,
    choose_num_buckets,
    choose_num_tasks,
    schema_of,
    split_table,
    stacked,
)
from reelrank.operators.ranking import top_k_overall, with_running_total
from reelrank.operators.vectors import Centroids, movie_lists, vector_entries
from reelrank.runtime import (
    BLOCK_ENTRIES,
    BLOCK_MOVIES,
    BUCKET_KEYS,
    Limit,
    create_counter_accumulator,
)
from reelrank.sources.scratch import stage
from reelrank.sources.shared_blocks import SharedBlocks, share_blocks

# Column holding the zero-based query index inside a task.
QUERY = "_query"

# Consecutive blocks share bounds in at most this many groups, so the bounds don't grow with the catalog.
_MAX_BLOCK_GROUPS = 256
# Movies are bucketed by floor(log(term count)) in this base.
_LENGTH_BASE = 3.0
# A task batches its queries so that each batch produces at most this many result rows.
_MAX_RESULT_SLOTS = 300_000


@dataclass(frozen=True)
class Queries:
    """A set of top-k queries and their output options.

    ``vectors`` has one row per ``key`` with ``offset`` and a unit or zero vector; ``count`` is the approximate row
    count. ``excluded`` holds the distinct ``key`` and ``movie_id`` pairs to omit from the results. ``Centroids`` do
    not need it, since they exclude the movies in their own rows. Each query returns up to ``k`` movies with the
    columns in ``shown``. ``both_ways`` adds a second ranking by similarity alone. ``trim`` receives the final results
    of a query batch, with ``QUERY`` in place of the key, and returns the rows that the task should emit.
    """

    key: str
    vectors: DataFrame | Centroids
    count: int
    excluded: DataFrame | None
    k: int
    shown: Sequence[str] = ()
    both_ways: bool = False
    trim: Callable[[pa.Table], pa.Table] | None = None

    def answered(
        self, rank_fn: Callable[[pa.Table], pa.Table], candidates: DataFrame
    ) -> DataFrame:
        """Apply ``rank_fn`` to the queries in batches and return the ranked ``candidates`` with their columns.

        ``rank_fn`` receives ``QUERY``, ``offset``, the vector, the ``excluded`` candidates and ``n_excluded``, the
        total number of excluded movies.
        """
        key = self.key
        trim = self.trim
        batch_size = _MAX_RESULT_SLOTS // max(self.k * (1 + self.both_ways), 1)

        def rank_batch(batch: pa.Table) -> pa.Table:
            query_cols = {
                QUERY: np.arange(len(batch)),
                "excluded": batch["movie_ids"],
                "n_excluded": batch["n_movies"],
            }
            top_k = rank_fn(
                pa.table(
                    query_cols
                    | {name: batch[name] for name in ("offset", *VECTOR_COLUMNS)}
                )
            )
            top_k = trim(top_k) if trim and len(top_k) else top_k
            return (
                top_k.set_column(0, key, batch[key].take(top_k[QUERY]))
                if len(top_k)
                else top_k
            )

        def rank_chunk(chunk: pa.Table) -> pa.Table:
            return stacked(map(rank_batch, split_table(chunk, batch_size)))

        rank_ddl = f"rank int, {SIMILARITY_RANK} int" if self.both_ways else "rank int"
        result_ddl = f"{rank_ddl}, {schema_of(candidates, candidates.columns)}, score double, similarity double"
        if isinstance(self.vectors, Centroids):
            return self.vectors.apply(
                rank_chunk,
                f"{schema_of(self.vectors.rows, [key])}, {result_ddl}",
                candidates,
            )
        spark = candidates.sparkSession
        vectors = self.vectors.select(key, "offset", *VECTOR_COLUMNS)
        repartitioned = vectors.repartition(
            max(choose_num_tasks(spark, choose_num_buckets(spark, self.count)), 2), key
        )
        queries = repartitioned.join(
            movie_lists(self.excluded, key, candidates), key, "left"
        ).fillna(0, "n_movies")
        return apply_in_chunks(
            queries,
            BUCKET_KEYS.of(spark),
            rank_chunk,
            f"{schema_of(vectors, [key])}, {result_ddl}",
        )


def ranking_order(metric: str, tie_breakers: Sequence[str] = ()) -> list:
    """Return the sort order for all rankings: rounded ``metric`` and ``tie_breakers`` descending, then movie id."""
    return [
        desc(F.round(metric, RANK_DECIMALS)),
        *map(desc_nulls_last, tie_breakers),
        "movie_id",
    ]


class MovieIndex:
    """An index of candidate movies, stored in ``n_blocks`` blocks and reusable across any number of queries.

    ``movies`` has ``movie_id``, ``prior`` and a vector; its other columns can be included in results. Ties are broken
    by ``tie_breakers`` descending, then by id. ``effort`` accumulates the ``BlockRanker`` counters across all tasks.
    """

    def __init__(
        self,
        movies: DataFrame,
        gain: float = 1.0,
        tie_breakers: Sequence[str] = (),
        block_limit: Limit = BLOCK_MOVIES,
    ):
        self._gain = gain
        self._tie_breakers = tuple(tie_breakers)
        self.effort = create_counter_accumulator(movies.sparkSession)
        movies, block_size = stage(movies), block_limit.of(movies.sparkSession)
        # A movie's load is its entry count, but at least min_load, so one capacity limits both entries and movies.
        min_load = math.ceil(BLOCK_ENTRIES.of(movies.sparkSession) / block_size)
        capacity = min_load * block_size
        load = least(greatest(array_size("terms"), lit(min_load)), lit(capacity))
        total_load, self._has_equal_priors = movies.agg(
            F.sum(load), F.min("prior") == F.max("prior")
        ).first()
        self.n_blocks = math.ceil((total_load or 1) / capacity)
        blocked_df = movies.withColumn("block", lit(0))
        if self.n_blocks > 1:
            top_movies = top_k_overall(
                movies.drop(*VECTOR_COLUMNS),
                ranking_order("prior", tie_breakers),
                block_size,
                "lead",
            )
            ranked = movies.join(
                top_movies.select("movie_id", "lead"), "movie_id", "left"
            )
            length_class = floor(log(_LENGTH_BASE, array_size("terms"))).alias(
                "length_class"
            )
            top_term = array_max(arrays_zip("weights", "terms"))["terms"].alias(
                "strongest_term"
            )
            sort_keys = ranked.select(
                "movie_id", "prior", "lead", length_class, top_term, load.alias("load")
            )
            order = [
                asc_nulls_last("lead"),
                "length_class",
                desc("prior"),
                "strongest_term",
                "movie_id",
            ]
            block_id = floor((col("filled") - 1) / capacity).cast("int").alias("block")
            assignments = with_running_total(sort_keys, order, "load", "filled").select(
                "movie_id", block_id
            )
            blocked_df = movies.join(assignments, "movie_id")
        self._listed = movies.drop(*VECTOR_COLUMNS)
        self._blocks = share_blocks(
            blocked_df,
            self.n_blocks,
            partial(in_tie_order, tie_breakers=self._tie_breakers),
        )

    def best(self, queries: Queries) -> DataFrame:
        """Return the top k per query: key, ``rank``, ``movie_id``, the ``shown`` columns, ``score`` and ``similarity``.

        With ``both_ways``, a movie in either ranking gets one row that also has ``similarity_rank``; one of the two
        ranks may be null.
        """
        output_cols = list(
            dict.fromkeys(["movie_id", *queries.shown, *self._tie_breakers])
        )
        ranker = BlockRanker(
            QUERY,
            queries.k,
            self._gain,
            self._tie_breakers,
            queries.both_ways,
            self.effort,
        )
        scanner = _BlockScanner(
            ranker, self._blocks, output_cols, self._shelves, self._has_equal_priors
        )
        return queries.answered(scanner, self._listed.select(output_cols))

    @cached_property
    def _shelves(self) -> _BlockGroups | None:
        spark = self._listed.sparkSession
        blocks_per_group = math.ceil(self.n_blocks / _MAX_BLOCK_GROUPS)
        return (
            _BlockGroups(spark, self._blocks, blocks_per_group)
            if self.n_blocks > 1
            else None
        )


@dataclass(frozen=True)
class _BlockScanner:
    """Ranks a query batch inside a task, loading one block at a time and skipping blocks that can be pruned."""

    ranker: BlockRanker
    blocks: SharedBlocks
    shown: list[str]
    shelves: _BlockGroups | None
    has_equal_priors: bool

    def __call__(self, queries: pa.Table) -> pa.Table:
        if self.shelves is None:
            return stacked(
                self._visit(queries, block_id) for block_id in self.blocks.numbers
            )
        ranker = self.ranker
        cosine_bounds = self.shelves.highest_cosines(queries)
        top_k = pa.table({})
        # Block 0 has the highest priors and wins ties, so start elsewhere only when all priors are equal.
        first_block = (
            cosine_bounds.argmax(axis=1) * self.shelves.n_blocks * self.has_equal_priors
        )
        rank_cols = (
            {"score": "rank", "similarity": SIMILARITY_RANK}
            if ranker.both_ways
            else {"score": "rank"}
        )
        thresholds = {metric: np.full(len(queries), -np.inf) for metric in rank_cols}
        # With equal priors all movies tie for a zero vector, so its results are final if block 0 yields k movies.
        is_final = (SparseRows.from_arrow(queries).lengths == 0) & (
            self.has_equal_priors and not ranker.both_ways
        )
        for is_first_pass, block_id in product((True, False), self.blocks.numbers):
            mask = first_block == block_id
            if not is_first_pass:
                is_final &= thresholds["score"] > -np.inf
                mask = (
                    ~mask
                    & ~is_final
                    & self._could_enter(
                        queries,
                        cosine_bounds,
                        block_id // self.shelves.n_blocks,
                        thresholds,
                    )
                )
            if not mask.any():
                continue
            batch = pa.table(
                [*queries.columns, *thresholds.values()],
                [*queries.column_names, *thresholds],
            )
            if len(
                matches := self._visit(
                    batch if mask.all() else batch.filter(mask), block_id
                )
            ):
                top_k = ranked_again(
                    stacked([top_k, matches]), QUERY, ranker.k, ranker.tie_breakers
                )
                for metric, rank_col in rank_cols.items():
                    kth_rows = top_k.filter(pc.equal(top_k[rank_col], ranker.k))
                    thresholds[metric][kth_rows[QUERY].to_numpy()] = kth_rows[
                        metric
                    ].to_numpy()
        return top_k

    def _visit(self, queries: pa.Table, block_id: int) -> pa.Table:
        return self.ranker(
            queries,
            self.blocks.read(block_id).select([*self.shown, "prior", *VECTOR_COLUMNS]),
        )

    def _could_enter(
        self,
        queries: pa.Table,
        cosine_bounds: np.ndarray,
        group_id: int,
        thresholds: dict,
    ) -> np.ndarray:
        """Return a mask of the queries whose k-th best ``score`` or ``similarity`` the block group could reach.

        Queries with fewer than k results are always included.
        """
        upper_bound = (
            queries["offset"].to_numpy()
            + self.shelves.priors[group_id]
            + abs(self.ranker.gain) * cosine_bounds[:, group_id]
        )
        can_improve = upper_bound >= thresholds["score"] - TIE_MARGIN
        if self.ranker.both_ways:
            can_improve |= (
                cosine_bounds[:, group_id] >= thresholds["similarity"] - TIE_MARGIN
            )
        return can_improve


class _BlockGroups:
    """Upper bounds per group of ``n_blocks`` consecutive blocks: maximum prior, term count and per-term weight."""

    def __init__(self, spark: SparkSession, blocks: SharedBlocks, n_blocks: int):
        def compute_bounds(groups: pa.Table) -> pa.Table:
            starts = groups["id"].to_pylist()
            return stacked(
                _block_group_bounds(blocks, blocks.numbers[start : start + n_blocks])
                for start in starts
            )

        schema = f"first bigint, prior double, most_terms bigint, {VECTOR_SCHEMA}"
        bounds = apply_in_chunks(
            spark.range(0, len(blocks.numbers), n_blocks), 1, compute_bounds, schema
        )
        bounds = bounds.toArrow().sort_by("first")
        self.n_blocks = n_blocks
        max_weights = SparseRows.from_arrow(bounds)
        self.priors = bounds["prior"].to_numpy()
        self._most_terms = bounds["most_terms"].to_numpy()
        self._peaks = max_weights.dense(max_weights.width, "F").T

    def highest_cosines(self, queries: pa.Table) -> np.ndarray:
        """Return, per query and block group, an upper bound on the absolute cosine with any movie in the group."""
        max_weights, bounds = self._peaks, []
        for vectors in map(
            SparseRows.from_arrow, split_table(queries, CHUNK_CELLS // len(max_weights))
        ):
            weights = np.abs(
                vectors.keep(vectors.terms < len(max_weights)).dense(len(max_weights))
            )
            # The dot product with a unit vector is at most the query's L2 norm over their shared terms. Those
            # terms must occur in the block group, and at best they are the query's highest-weighted ones.
            squares = weights**2
            top_sq_sums = np.cumsum(np.sort(squares)[:, ::-1], axis=1)[
                :, self._most_terms - 1
            ]
            bounds.append(
                np.minimum(
                    weights @ max_weights,
                    np.sqrt(np.minimum(squares @ np.sign(max_weights), top_sq_sums)),
                )
            )
        return np.vstack(bounds)


def _block_group_bounds(blocks: SharedBlocks, block_ids: list[int]) -> pa.Table:
    """Compute one row of bounds for a block group, reading one block at a time.

    The row's vector holds the maximum absolute weight of each term.
    """
    priors = []
    max_terms = 0
    max_weights = np.zeros(0)
    for movies in map(blocks.read, block_ids):
        vectors = SparseRows.from_arrow(movies)
        max_weights = np.pad(max_weights, (0, max(vectors.width - len(max_weights), 0)))
        np.maximum.at(max_weights, vectors.terms, np.abs(vectors.weights))
        priors.append(movies["prior"].drop_null().to_numpy().max(initial=-np.inf))
        max_terms = max(max_terms, int(vectors.lengths.max()))
    bounds = pa.table(
        {"first": block_ids[:1], "prior": [np.max(priors)], "most_terms": [max_terms]}
    )
    return SparseRows.from_dense(max_weights[None]).append_to(bounds)
