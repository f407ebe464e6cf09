"""Task-level exact top-k search: ranks one block of movies for one bucket of queries.

The block is sorted by descending prior and split into slices of increasing size. The first slice fills each query's
top k. For later slices, the k-th best score gives the minimum cosine a movie needs, so low-weight postings are pruned.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator

from reelrank.functions.ratings import RANK_DECIMALS
from reelrank.functions.sparse import (
    VECTOR_COLUMNS,
    SparseRows,
    top_k_per_row,
    concat_ranges,
)
from reelrank.operators.buckets import growing_ranges, stacked

# Scores further apart than this cannot tie after rounding to the ranking precision.
TIE_MARGIN = 2 * 10.0**-RANK_DECIMALS
SIMILARITY_RANK = "similarity_rank"
# Maximum number of cells in a task's matrices. Queries are ranked in chunks to stay within this limit.
CHUNK_CELLS = 1_500_000

# Dense multiplication is cheaper for terms shared by more than this fraction of query-movie pairs.
_COMMON_SHARE = 0.002
_MAX_COMMON_TERMS = 768
# If queries would read more than this fraction of the remaining postings, multiplying full movie vectors is cheaper.
_BROAD_SHARE = 0.08
# Minimum size of the first slice, in total and per top-k slot. Smaller slices are not worth the overhead.
_FIRST_STRIP, _MOVIES_PER_PLACE = 1_500, 64
_SLICE_GROWTH_FACTOR = 4
# Pruned postings can contribute at most this fraction of the minimum required cosine.
_UNREAD_SHARE = 0.7
# A full scan of the slice is faster than reading more than this many postings per movie.
_POSTINGS_PER_MOVIE = 2


class _ScoredPairs(NamedTuple):
    """Parallel arrays of query indices, movie indices and cosine similarities."""

    query: np.ndarray
    movie: np.ndarray
    cosine: np.ndarray


class _Postings(NamedTuple):
    """Inverted index of a slice.

    Per posting: the sort key (``keys``), impact (``reaches``) and movie position (``holders``).
    Per term: the offset of its first posting (``starts``) and its maximum impact (``peaks``).
    """

    keys: np.ndarray
    reaches: np.ndarray
    holders: np.ndarray
    starts: np.ndarray
    peaks: np.ndarray


@dataclass(frozen=True)
class BlockRanker:
    """Ranks a block of movies for a bucket of queries by score and, if ``both_ways`` is set, also by cosine.

    ``effort`` accumulates the number of queries processed (``visits``), ``postings`` read and ``pairs`` scored.
    """

    key: str
    k: int
    gain: float
    tie_breakers: tuple[str, ...] = ()
    both_ways: bool = False
    effort: Accumulator | Counter = field(default_factory=Counter)
    first_strip: int = _FIRST_STRIP

    def __call__(self, queries: pa.Table, movies: pa.Table) -> pa.Table:
        """Return the top-k movies for each query, skipping those in its ``excluded`` list.

        Optional ``score`` and ``similarity`` columns give each query's k-th best values from other blocks.
        """
        movies = in_tie_order(movies, self.tie_breakers)
        offset = queries["offset"].to_numpy()
        prior = movies["prior"].to_numpy()
        query_vectors = SparseRows.from_arrow(queries)
        search = _BlockSearch(self, SparseRows.from_arrow(movies), prior, query_vectors)
        cutoffs = np.stack(
            [
                get_score_thresholds(queries, "score") - offset,
                get_score_thresholds(queries, "similarity"),
            ]
        )[: 1 + self.both_ways]

        (excluded_query, excluded_movie), n_movies = find_list_matches(
            queries["excluded"], movies
        ), len(movies)
        excluded = np.sort(excluded_query * n_movies + excluded_movie)
        metadata = movies.drop_columns(["prior", *VECTOR_COLUMNS])
        chunk_size = max(CHUNK_CELLS // max(search.width, n_movies), 1)
        results = []
        for start in range(0, len(queries), chunk_size):
            chunk = np.arange(start, min(start + chunk_size, len(queries)))
            low, high = np.searchsorted(
                excluded, [start * n_movies, (start + chunk_size) * n_movies]
            )
            is_excluded = np.zeros((len(chunk), n_movies), bool)
            is_excluded.ravel()[excluded[low:high] - start * n_movies] = True
            query, movie, cosine = search.contenders(
                query_vectors.take(chunk), is_excluded, cutoffs[:, chunk]
            )
            score = offset[start + query] + (prior[movie] + self.gain * cosine)
            ranks = {"rank": _rank_candidates(query, score, np.argsort(movie), self.k)}
            if self.both_ways:
                ranks[SIMILARITY_RANK] = _rank_candidates(
                    query,
                    cosine,
                    np.argsort(movies["movie_id"].to_numpy()[movie]),
                    self.k,
                )
            top_k = np.flatnonzero(sum(ranks.values()))
            columns = {self.key: queries[self.key].take(start + query[top_k])}
            columns |= {
                name: pa.array(rank[top_k], mask=rank[top_k] == 0)
                for name, rank in ranks.items()
            }
            columns |= {
                name: metadata[name].take(movie[top_k])
                for name in metadata.column_names
            }
            columns |= {"score": score[top_k], "similarity": cosine[top_k]}
            results.append(pa.table(columns))
        metrics = self.effort
        metrics += search.effort + Counter(visits=len(queries))
        return stacked(results)


def ranked_again(
    results: pa.Table, key: str, k: int, tie_breakers: tuple[str, ...]
) -> pa.Table:
    """Re-rank results from several blocks and keep the top ``k`` per query. ``key`` holds a 0-based query index."""
    if not len(results):
        return results
    query = results[key].to_numpy()
    in_top_k = np.zeros(len(results), bool)
    for name, metric, tie_cols in (
        ("rank", "score", tie_breakers),
        (SIMILARITY_RANK, "similarity", ()),
    ):
        if name in results.column_names:
            ranks = _rank_candidates(
                query,
                results[metric].to_numpy(),
                pc.sort_indices(results, _tie_break_sort_keys(tie_cols)).to_numpy(),
                k,
            )
            results = results.set_column(
                results.column_names.index(name), name, pa.array(ranks, mask=ranks == 0)
            )
            in_top_k |= ranks > 0
    return results.filter(in_top_k)


def _rank_candidates(
    query: np.ndarray, scores: np.ndarray, tie_order: np.ndarray, k: int
) -> np.ndarray:
    """Return each candidate's 1-based rank within its query, or 0 if it is outside the top ``k``."""
    top_k, positions = top_k_per_row(
        query[tie_order], scores[tie_order].round(RANK_DECIMALS), k
    )
    ranks = np.zeros(len(query), np.int32)
    ranks[tie_order[top_k]] = positions + 1
    return ranks


def find_list_matches(
    movie_ids: pa.ChunkedArray, movies: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Match a list column of ids against ``movies`` and return the list index and movie index of each match."""
    indices = pc.index_in(pc.list_flatten(movie_ids), value_set=movies["movie_id"])
    return (
        pc.list_parent_indices(movie_ids).filter(indices.is_valid()).to_numpy(),
        indices.drop_null().to_numpy(),
    )


def in_tie_order(movies: pa.Table, tie_breakers: tuple[str, ...]) -> pa.Table:
    """Sort movies by ``tie_breakers`` descending, then by ``movie_id`` ascending."""
    order = pc.sort_indices(movies, _tie_break_sort_keys(tie_breakers))
    return (
        movies if np.array_equal(order, np.arange(len(movies))) else movies.take(order)
    )


def _tie_break_sort_keys(tie_breakers: tuple[str, ...]) -> list[tuple[str, str]]:
    return [*((name, "descending") for name in tie_breakers), ("movie_id", "ascending")]


def get_score_thresholds(queries: pa.Table, metric: str) -> np.ndarray:
    """Return each query's current k-th best ``metric`` value, or -inf if it has fewer than k results."""
    if metric not in queries.column_names:
        return np.full(len(queries), -np.inf)
    return queries[metric].fill_null(-np.inf).to_numpy()


class _BlockSearch:
    """Searches a block slice by slice. ``cutoffs`` has one row of per-query top-k thresholds per ranking metric."""

    def __init__(
        self,
        ranker: BlockRanker,
        movies: SparseRows,
        prior: np.ndarray,
        queries: SparseRows,
    ):
        self.ranker = ranker
        self.prior = prior
        self.effort = Counter()
        self.width = max(movies.width, queries.width)
        term_shares = np.bincount(queries.terms, minlength=self.width) / max(
            len(queries), 1
        )
        # Vectors with many terms are the hardest to prune, so they sort first among equal priors.
        order = np.lexsort((-movies.lengths, -prior))
        spans = growing_ranges(
            len(movies),
            max(ranker.first_strip, _MOVIES_PER_PLACE * ranker.k),
            _SLICE_GROWTH_FACTOR,
        )
        self.strips = [
            _BlockSlice(movies, order[span.start : span.stop], term_shares)
            for span in spans
        ]

    def contenders(
        self, queries: SparseRows, is_excluded: np.ndarray, cutoffs: np.ndarray
    ) -> _ScoredPairs:
        """Return each query's top-k candidates that meet its cutoffs, including possible ties at rank k."""
        candidates = [
            _ScoredPairs(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        ]
        for block_slice in self.strips:
            if len(candidates) > 1:
                candidates = [self._reaching(candidates, cutoffs)]
                self._raise(cutoffs, candidates[0])
            min_cosine = self._needed(cutoffs, self.prior[block_slice.movies[0]])
            needs_scan = min_cosine <= 0
            if len(
                index_queries := np.flatnonzero(
                    ~needs_scan & (min_cosine <= 1 + TIE_MARGIN)
                )
            ):
                pairs, needs_scan[index_queries] = self._read(
                    block_slice, queries, index_queries, is_excluded, cutoffs
                )
                candidates.append(pairs)
            if needs_scan.any():
                candidates.append(
                    self._scanned(
                        block_slice, queries, np.flatnonzero(needs_scan), is_excluded
                    )
                )
        return self._reaching(candidates, cutoffs)

    def _measures(self, movie: np.ndarray, cosine: np.ndarray) -> list[np.ndarray]:
        return [self.prior[movie] + self.ranker.gain * cosine, cosine][
            : 1 + self.ranker.both_ways
        ]

    def _needed(self, cutoffs: np.ndarray, prior: np.ndarray) -> np.ndarray:
        """Return the minimum absolute cosine needed to enter the top k with this prior. Above 1, no movie qualifies."""
        by_score = (cutoffs[0] - TIE_MARGIN - prior) / max(
            abs(self.ranker.gain), TIE_MARGIN
        )
        return (
            np.minimum(by_score, cutoffs[1] - TIE_MARGIN)
            if self.ranker.both_ways
            else by_score
        )

    def _read(
        self,
        block_slice: _BlockSlice,
        queries: SparseRows,
        selected: np.ndarray,
        is_excluded: np.ndarray,
        cutoffs: np.ndarray,
    ) -> tuple[_ScoredPairs, np.ndarray]:
        """Return scored candidates from the inverted index, and a mask of queries that need a full scan instead."""
        queries = queries.take(selected)
        slack = (
            _UNREAD_SHARE
            * self._needed(cutoffs, self.prior[block_slice.movies[0]])[selected]
        )
        depths = block_slice.depths(queries, slack)
        needs_scan = np.bincount(
            queries.rows, depths, len(queries)
        ) > _POSTINGS_PER_MOVIE * len(block_slice.movies)
        depths[queries.per_entry(needs_scan)] = 0
        local_query, position, upper_bound = block_slice.ceilings(
            queries, depths, slack
        )
        query = selected[local_query]
        movie = block_slice.movies[position]
        is_candidate = (
            upper_bound >= self._needed(cutoffs[:, query], self.prior[movie])
        ) & ~is_excluded[query, movie]
        cosine = block_slice.cosines_at(
            queries, local_query[is_candidate], position[is_candidate]
        )
        self.effort.update(postings=int(depths.sum()), pairs=len(cosine))
        return (
            _ScoredPairs(query[is_candidate], movie[is_candidate], cosine),
            needs_scan,
        )

    def _scanned(
        self,
        block_slice: _BlockSlice,
        queries: SparseRows,
        selected: np.ndarray,
        is_excluded: np.ndarray,
    ) -> _ScoredPairs:
        cosines = block_slice.all_cosines(
            queries if len(selected) == len(queries) else queries.take(selected)
        )
        excluded = is_excluded[selected][:, block_slice.movies]
        kth = max(len(block_slice.movies) - self.ranker.k, 0)
        is_candidate = False
        for scores in self._measures(block_slice.movies, cosines):
            scores[excluded] = -np.inf
            is_candidate |= (
                scores > np.partition(scores, kth, axis=1)[:, [kth]] - TIE_MARGIN
            )
        query, position = np.divmod(
            np.flatnonzero(is_candidate), len(block_slice.movies)
        )
        self.effort.update(pairs=cosines.size)
        return _ScoredPairs(
            selected[query], block_slice.movies[position], cosines[query, position]
        )

    def _reaching(
        self, candidates: list[_ScoredPairs], cutoffs: np.ndarray
    ) -> _ScoredPairs:
        query, movie, cosine = map(np.concatenate, zip(*candidates))
        meets_cutoff = (
            self._measures(movie, cosine) >= cutoffs[:, query] - TIE_MARGIN
        ).any(axis=0)
        return _ScoredPairs(
            query[meets_cutoff], movie[meets_cutoff], cosine[meets_cutoff]
        )

    def _raise(self, cutoffs: np.ndarray, pairs: _ScoredPairs) -> None:
        for cutoff, scores in zip(cutoffs, self._measures(pairs.movie, pairs.cosine)):
            top_k, positions = top_k_per_row(pairs.query, scores, self.ranker.k)
            kth = top_k[positions == self.ranker.k - 1]
            np.maximum.at(cutoff, pairs.query[kth], scores[kth])


class _BlockSlice:
    """The subset of a block at the positions given by ``movies``.

    A posting's impact is its absolute weight times its movie's term count. Posting lists are sorted by descending
    impact. If a query stops reading once its own weight times the impact drops below ``x``, the skipped postings
    contribute less than ``x`` to any one movie's cosine. Vectors are copied and postings are sorted lazily.
    """

    def __init__(self, block: SparseRows, movies: np.ndarray, term_shares: np.ndarray):
        self.movies = movies
        self._block = block
        self._term_shares = term_shares

    @cached_property
    def _vectors(self) -> SparseRows:
        return self._block.take(self.movies)

    @cached_property
    def _postings(self) -> _Postings:
        vectors = self._vectors
        max_impacts = np.zeros(len(self._term_shares))
        impacts = np.abs(vectors.weights) * vectors.per_entry(vectors.lengths)
        np.maximum.at(max_impacts, vectors.terms, impacts)
        keys = _posting_sort_keys(vectors.terms, impacts)
        order = np.argsort(keys)
        keys, impacts = keys[order], impacts[order]
        return _Postings(
            keys,
            impacts,
            vectors.rows[order],
            np.searchsorted(keys, np.arange(len(max_impacts))),
            max_impacts,
        )

    def depths(self, queries: SparseRows, slack: np.ndarray) -> np.ndarray:
        """Return how many postings to read per query term so that the skipped ones contribute less than ``slack``."""
        weights = np.abs(queries.weights)
        limits = queries.per_entry(slack)
        active = np.flatnonzero(weights * self._postings.peaks[queries.terms] >= limits)
        terms = queries.terms[active]
        depths = np.zeros(len(weights), np.int64)
        ends = np.searchsorted(
            self._postings.keys,
            _posting_sort_keys(terms, limits[active] / weights[active]),
            "right",
        )
        depths[active] = ends - self._postings.starts[terms]
        return depths

    def ceilings(
        self, queries: SparseRows, depths: np.ndarray, slack: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, slice position and absolute-cosine upper bound of each pair that survives pruning."""
        entries = np.flatnonzero(depths)
        n_movies = len(self.movies)
        query = queries.rows[entries]
        weights = np.abs(queries.weights[entries])
        depths = depths[entries]
        postings = np.repeat(
            self._postings.starts[queries.terms[entries]], depths
        ) + concat_ranges(depths)
        excess = (
            np.repeat(weights / slack[query], depths) * self._postings.reaches[postings]
            - 1
        )
        cells = np.repeat(query * n_movies, depths) + self._postings.holders[postings]
        sums = np.bincount(cells, excess, len(queries) * n_movies)
        lengths = self._vectors.lengths
        cells = np.flatnonzero(
            sums.reshape(-1, n_movies) > (1 / _UNREAD_SHARE - 1) * lengths
        )
        query, position = np.divmod(cells, n_movies)
        return query, position, slack[query] * (1 + sums[cells] / lengths[position])

    def cosines_at(
        self, queries: SparseRows, query: np.ndarray, position: np.ndarray
    ) -> np.ndarray:
        """Compute the exact cosine for each pair of query index and slice position."""
        unique_queries, query = np.unique(query, return_inverse=True)
        return self._vectors.dot_rows(
            position, queries.take(unique_queries).dense(len(self._term_shares)), query
        )

    def all_cosines(self, queries: SparseRows) -> np.ndarray:
        """Compute the full query-by-movie cosine matrix.

        Common terms, such as genres, use dense matrix multiplication. For the remaining terms, selective queries
        read the posting lists, while broad queries are probed with each movie's terms.
        """
        common, common_postings, rare, is_broad = self._terms_by_kind
        dense = queries.dense(len(self._term_shares))
        cosines = dense[:, common] @ common_postings
        if is_broad:
            cosines += rare.times(dense.T).T
        else:
            cosines += rare.sum_by(
                queries.terms, queries.weights, queries.rows, cosines.shape
            )
        return cosines

    @cached_property
    def _terms_by_kind(self) -> tuple[np.ndarray, np.ndarray, SparseRows, bool]:
        vectors = self._vectors
        width = len(self._term_shares)
        movie_shares = np.bincount(vectors.terms, minlength=width) / len(self.movies)
        pair_shares = self._term_shares * movie_shares
        top_terms = np.argsort(-pair_shares, kind="stable")[:_MAX_COMMON_TERMS]
        common = np.sort(top_terms[pair_shares[top_terms] > _COMMON_SHARE])
        if (
            is_broad := np.delete(pair_shares, common).sum()
            > _BROAD_SHARE * np.delete(movie_shares, common).sum()
        ):
            common = common[movie_shares[common] > _BROAD_SHARE]
        is_common = np.isin(vectors.terms, common)
        postings = np.zeros((len(common), len(self.movies)))
        rare = vectors.keep(~is_common)
        common_entries = vectors.keep(is_common)
        postings[np.searchsorted(common, common_entries.terms), common_entries.rows] = (
            common_entries.weights
        )
        return common, postings, rare if is_broad else rare.transposed(width), is_broad


def _posting_sort_keys(terms: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Build a composite numeric key that sorts by term, then by descending impact."""
    return terms + 1 / (2 + impacts)
