"""Executor-side logic of the postings join: selecting the cells to probe for each query and scoring their movies."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator, Broadcast

from reelrank.functions.ratings import RANK_DECIMALS
from reelrank.functions.sparse import (
    SparseRows,
    top_k_per_row,
    concat_ranges,
    split_by_size,
)
from reelrank.operators.block_ranking import (
    CHUNK_CELLS,
    TIE_MARGIN,
    in_tie_order,
    find_list_matches,
    ranked_again,
)
from reelrank.operators.buckets import stacked
from reelrank.sources.shared_blocks import SharedBlocks

# Sentinel term with a posting for every movie, used to pad results with movies that share no real term with the query.
NO_TERM = -1

# Budget for the first pass: the approximate number of postings per requested movie, and the maximum cells per query.
_FIRST_POSTINGS, _FIRST_CELLS = 8, 64


@dataclass(frozen=True)
class ProbeSettings:
    """Approximate search settings. Results depend only on these settings, never on session limits.

    A query probes its ``n_terms`` highest-weighted terms. The cosine similarity of a cell's movies is estimated as at
    most ``optimism`` times the contribution of the cell's term. Every cell whose estimate reaches the top k is probed.
    """

    n_terms: int = 32
    optimism: float = 3.0


class CellDirectory:
    """Per-cell statistics used to select the cells that a query probes. Without ``probing``, the search is exact."""

    def __init__(self, cells: pa.Table, gain: float, probing: ProbeSettings | None):
        cells = cells.sort_by([("term_id", "ascending"), ("cell", "ascending")])
        self._cells = {
            name: cells[name].to_numpy()
            for name in cells.column_names
            if not name.endswith("_level")
        }
        self._gain = gain
        self._is_exact = probing is None
        self._probing = probing or ProbeSettings()
        terms = self._cells["term_id"]
        self._starts = np.searchsorted(terms, np.arange(terms.max(initial=0) + 2))
        self._n_postings = np.diff(
            np.append(0, np.cumsum(self._cells["size"]))[self._starts]
        )
        self._commonness = np.argsort(np.argsort(self._n_postings, kind="stable"))
        self.width = len(self._n_postings)

    def count_cells(self, vectors: SparseRows) -> np.ndarray:
        """Return an upper bound on the number of candidate cells for each query."""
        n_terms = (
            vectors.lengths
            if self._is_exact
            else np.minimum(vectors.lengths, self._probing.n_terms)
        )
        return n_terms * np.diff(self._starts).max()

    def routes(
        self, vectors: SparseRows, depth: np.ndarray
    ) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
        """Return the (query, cell) pairs for the first ``depth`` results, and the other pairs with score bounds."""
        query, cell, upper_bound, estimate = self._prospects(vectors)
        top, ranks = top_k_per_row(
            query[estimate > -np.inf], estimate[estimate > -np.inf], _FIRST_CELLS
        )
        top = np.flatnonzero(estimate > -np.inf)[top]
        offsets = (
            np.cumsum(self._cells["size"][cell[top]]) - self._cells["size"][cell[top]]
        )
        initial = top[
            offsets - offsets[np.arange(len(top)) - ranks]
            < _FIRST_POSTINGS * depth[query[top]]
        ]
        # Among movies that share no term with a query, only the top ``depth`` by prior can appear in its results.
        n_tiers = np.minimum(np.frexp(depth)[1], self._starts[0])
        cell_ids = self._cells["cell"]
        initial_queries = np.append(
            query[initial], np.repeat(np.arange(len(vectors)), n_tiers)
        )
        deferred = query, cell_ids[cell], upper_bound if self._is_exact else estimate
        return (
            (
                initial_queries,
                cell_ids[np.append(cell[initial], concat_ranges(n_tiers))],
            ),
            tuple(np.delete(values, initial) for values in deferred),
        )

    def _prospects(self, vectors: SparseRows) -> tuple[np.ndarray, ...]:
        """Return candidate (query, cell) pairs with score upper bounds and, for top-weighted terms, score estimates."""
        vectors = vectors.keep(
            np.append(self._n_postings, 0).take(vectors.terms, mode="clip") > 0
        )
        is_top_term = np.zeros(len(vectors.terms), bool)
        is_top_term[
            top_k_per_row(
                vectors.rows,
                vectors.weights.round(RANK_DECIMALS),
                self._probing.n_terms,
            )[0]
        ] = True
        residuals = self._rests(vectors)
        if not self._is_exact:
            vectors = vectors.keep(is_top_term)
            residuals = residuals[is_top_term]
            is_top_term = is_top_term[is_top_term]
        n_cells = np.diff(self._starts)[vectors.terms]
        cell = np.repeat(self._starts[vectors.terms], n_cells) + concat_ranges(n_cells)
        factors = {
            "weight": vectors.weights,
            "rest": residuals,
            "length": np.hypot(vectors.weights, residuals),
        }
        term_bound, rest_bound, norm_bound = (
            np.repeat(factors[name], n_cells) * self._cells[name][cell]
            for name in factors
        )
        cosine = np.minimum(term_bound + rest_bound, norm_bound)
        prior = self._cells["prior"][cell]
        estimate = (
            prior + self._gain * np.minimum(cosine, self._probing.optimism * term_bound)
        ).round(RANK_DECIMALS)
        estimate[np.repeat(~is_top_term, n_cells)] = -np.inf
        return (
            np.repeat(vectors.rows, n_cells),
            cell,
            prior + self._gain * cosine,
            estimate,
        )

    def _rests(self, vectors: SparseRows) -> np.ndarray:
        """Return each entry's residual norm: the L2 norm of its vector over the more frequent terms."""
        flat_idx = (
            vectors.rows * (self.width + 1)
            + (self.width - self._commonness)[vectors.terms]
        )
        squares = np.zeros((len(vectors), self.width + 1))
        squares.ravel()[flat_idx] = vectors.weights**2
        return np.sqrt(np.cumsum(squares, axis=1).ravel()[flat_idx - 1])


def with_inverted_cells(movies: pa.Table, tie_breakers: tuple[str, ...]) -> pa.Table:
    """Build a block's inverted index: sort the flattened ``cells`` and store their movie row indices in ``holders``."""
    movies = in_tie_order(movies, tie_breakers)
    cells = movies["cells"].combine_chunks()
    order = pc.sort_indices(cells.flatten())
    offsets = np.append(0, np.cumsum(cells.value_lengths()))
    movies = movies.drop_columns("cells")
    for name, values in {
        "cells": cells.flatten(),
        "holders": cells.value_parent_indices().cast(pa.int32()),
    }.items():
        movies = movies.append_column(
            name, pa.ListArray.from_arrays(offsets, values.take(order))
        )
    return movies


@dataclass(frozen=True)
class CellRanker:
    """Scores the movies in each query's probed cells and keeps the top ``k`` that the query does not exclude."""

    directory: Broadcast
    blocks: SharedBlocks
    block_size: int
    key: str
    k: int
    gain: float
    tie_breakers: tuple[str, ...]
    shown: list[str]
    effort: Accumulator

    def __call__(self, queries: pa.Table) -> pa.Table:
        directory = self.directory.value
        vectors = SparseRows.from_arrow(queries)
        width = max(vectors.width, directory.width)
        costs = np.maximum(
            directory.count_cells(vectors), max(width, self.block_size // 2)
        )
        return stacked(
            self._lists(queries[chunk], width)
            for chunk in split_by_size(costs, CHUNK_CELLS)
        )

    def _lists(self, queries: pa.Table, width: int) -> pa.Table:
        vectors = SparseRows.from_arrow(queries)
        offset = queries["offset"].to_numpy()
        initial, (query, cell, bound) = self.directory.value.routes(
            vectors, self.k + queries["n_excluded"].to_numpy()
        )
        dense = vectors.dense(width)
        cutoffs = np.full(len(queries), np.inf)
        if not len(
            top_k := self._extended(pa.table({}), queries, dense, initial, -cutoffs)
        ):
            return top_k
        # A query with fewer than k results at this point already has every movie that it does not exclude.
        kth_rows = top_k.filter(pc.equal(top_k["rank"], self.k))
        cutoffs[kth_rows[self.key].to_numpy()] = (
            kth_rows["score"].to_numpy() - TIE_MARGIN
        )
        should_probe = bound >= (cutoffs - offset)[query]
        top_k = self._extended(
            top_k, queries, dense, (query[should_probe], cell[should_probe]), cutoffs
        )
        return top_k.set_column(0, self.key, queries[self.key].take(top_k[self.key]))

    def _extended(
        self,
        top_k: pa.Table,
        queries: pa.Table,
        dense: np.ndarray,
        probes: tuple[np.ndarray, ...],
        cutoffs: np.ndarray,
    ) -> pa.Table:
        """Score the (query, cell) pairs in ``probes`` and merge the movies that meet ``cutoffs`` into ``top_k``."""
        results = [top_k]
        offset = queries["offset"].to_numpy()
        for movies in map(self.blocks.read, self.blocks.numbers):
            if (mask := _build_candidate_mask(movies, len(queries), *probes)) is None:
                continue
            mask[find_list_matches(queries["excluded"], movies)] = False
            if len(top_k):
                indices = pc.index_in(top_k["movie_id"], value_set=movies["movie_id"])
                mask[
                    top_k[self.key].filter(indices.is_valid()).to_numpy(),
                    indices.drop_null().to_numpy(),
                ] = False
            query, movie = np.divmod(np.flatnonzero(mask), len(movies))
            cosine = SparseRows.from_arrow(movies).dot_rows(movie, dense, query)
            score = offset[query] + (
                movies["prior"].to_numpy()[movie] + self.gain * cosine
            )
            self.effort.add(
                Counter(visits=int(mask.any(axis=1).sum()), pairs=len(query))
            )

            qualifying = np.flatnonzero(score >= cutoffs[query])
            top, ranks = top_k_per_row(
                query[qualifying], score[qualifying].round(RANK_DECIMALS), self.k
            )
            top = qualifying[top]
            columns = {self.key: query[top], "rank": pa.array(ranks + 1, pa.int32())}
            columns |= {name: movies[name].take(movie[top]) for name in self.shown}
            results.append(
                pa.table(columns | {"score": score[top], "similarity": cosine[top]})
            )
        return ranked_again(stacked(results), self.key, self.k, self.tie_breakers)


def _build_candidate_mask(
    movies: pa.Table, n_queries: int, query: np.ndarray, cell: np.ndarray
) -> np.ndarray | None:
    """Return a query-by-movie mask of the block's movies in each query's cells, or None if there are no candidates."""
    cell_ids, movie_idx = (
        pc.list_flatten(movies[name]).to_numpy() for name in ("cells", "holders")
    )
    starts = np.searchsorted(cell_ids, cell)
    sizes = np.searchsorted(cell_ids, cell, "right") - starts
    if not sizes.any():
        return None
    mask = np.zeros((n_queries, len(movies)), bool)
    for chunk in split_by_size(sizes, CHUNK_CELLS):
        postings = np.repeat(starts[chunk], sizes[chunk]) + concat_ranges(sizes[chunk])
        mask[np.repeat(query[chunk], sizes[chunk]), movie_idx[postings]] = True
    return mask
