"""A NumPy view of the sparse vectors in an Arrow batch.

Tables store a sparse vector as two array columns: ``terms`` (ascending term IDs) and ``weights``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VECTOR_COLUMNS = ("terms", "weights")
VECTOR_SCHEMA = "terms array<int>, weights array<double>"

# Materialize repeated vectors in chunks of this many entries to bound memory use and improve CPU cache locality.
_CHUNK_ENTRIES = 60_000
# Approximate cost of one cell in a dense matrix product, relative to one sparse vector entry.
_CELL_COST = 0.012
# Maximum number of cells in a dense copy of frequently used vectors.
_MAX_DENSE_CELLS = 2_000_000


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each length in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def split_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split ``sizes`` into contiguous slices that each sum to about ``target_size`` or contain one oversized item."""
    boundaries = np.searchsorted(
        np.cumsum(sizes), np.arange(target_size, sizes.sum(), target_size)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries, len(sizes)])
        if start < stop
    ]


def top_k_per_row(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and zero-based ranks of the top ``k`` scores per row, breaking ties by input order."""
    if not len(rows):
        return rows, rows
    # A two-key sort is slow, so first prune to a few candidates by sorting on a single approximate key.
    coarse_keys = rows - (scores - scores.min()) / (2 * np.ptp(scores) + 1)
    lengths = np.bincount(rows)
    thresholds = np.sort(coarse_keys)[
        np.cumsum(lengths) - lengths + np.minimum(lengths, k) - 1
    ]
    candidates = np.flatnonzero(coarse_keys <= thresholds[rows])
    order = candidates[np.lexsort((-scores[candidates], rows[candidates]))]
    ranks = concat_ranges(np.bincount(rows[candidates]))
    return order[ranks < k], ranks[ranks < k]


class SparseRows:
    """Sparse vectors in CSR layout: vector ``i`` has ``lengths[i]`` entries in ``terms`` and ``weights``."""

    def __init__(self, lengths: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self.lengths = lengths
        self.terms = terms
        self.weights = weights
        self.offsets = np.concatenate([[0], np.cumsum(lengths)])

    def __len__(self) -> int:
        return len(self.lengths)

    @classmethod
    def from_arrow(cls, table: pa.Table | pa.RecordBatch) -> SparseRows:
        """Read one vector per row of ``table``, treating null as the zero vector."""
        lengths = pc.list_value_length(table["terms"]).fill_null(0).to_numpy()
        return cls(
            lengths,
            *(pc.list_flatten(table[name]).to_numpy() for name in VECTOR_COLUMNS),
        )

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> SparseRows:
        """Build sparse vectors from the non-zero entries in each row of ``matrix``."""
        flat_indices = np.flatnonzero(matrix != 0)
        rows, terms = np.divmod(flat_indices, matrix.shape[1])
        return cls(
            np.bincount(rows, minlength=len(matrix)),
            terms,
            matrix.ravel()[flat_indices],
        )

    @cached_property
    def width(self) -> int:
        """The number of columns required for a dense representation."""
        return int(self.terms.max(initial=0)) + 1

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return self.per_entry(np.arange(len(self)))

    def per_entry(self, values: np.ndarray) -> np.ndarray:
        """Repeat each vector's value once for each of its entries."""
        return np.repeat(values, self.lengths)

    def append_to(self, table: pa.Table) -> pa.Table:
        """Return ``table`` with these vectors appended as the ``terms`` and ``weights`` columns."""
        offsets = pa.array(self.offsets, pa.int32())
        table = table.append_column(
            "terms", pa.ListArray.from_arrays(offsets, pa.array(self.terms, pa.int32()))
        )
        return table.append_column(
            "weights",
            pa.ListArray.from_arrays(offsets, pa.array(self.weights, pa.float64())),
        )

    def take(self, indices: np.ndarray) -> SparseRows:
        """Select the vectors at ``indices``, which may contain duplicates."""
        lengths = self.lengths[indices]
        shifts = self.offsets[indices] - (np.cumsum(lengths) - lengths)
        entries = np.arange(lengths.sum()) + np.repeat(shifts, lengths)
        return SparseRows(lengths, self.terms[entries], self.weights[entries])

    def keep(self, selector: np.ndarray) -> SparseRows:
        """Filter entries by ``selector``, a boolean mask or index array."""
        return SparseRows(
            np.bincount(self.rows[selector], minlength=len(self)),
            self.terms[selector],
            self.weights[selector],
        )

    def strongest(self, k: int, priority: np.ndarray) -> SparseRows:
        """Keep the top ``k`` entries of each vector by ``priority``."""
        return self.keep(top_k_per_row(self.rows, priority, k)[0])

    def transposed(self, width: int) -> SparseRows:
        """Return the transpose: one vector per term, whose ``terms`` are the indices of the rows containing it."""
        entries = np.argsort(self.terms, kind="stable")
        return SparseRows(
            np.bincount(self.terms, minlength=width),
            self.rows[entries],
            self.weights[entries],
        )

    def dense(self, width: int, order: str = "C") -> np.ndarray:
        """Convert to a dense matrix with one row per vector."""
        matrix = np.zeros((len(self), width), order=order)
        matrix[self.rows, self.terms] = self.weights
        return matrix

    def sum_by(
        self, indices: np.ndarray, factors: np.ndarray, groups: np.ndarray, shape: tuple
    ) -> np.ndarray:
        """Sum the vectors at ``indices``, weighted by ``factors``, into a matrix with one row per group."""
        hot_indices, is_hot, dense_rows = self._much_used(indices, shape)
        if len(hot_indices):
            coeffs = np.bincount(
                groups[is_hot] * len(hot_indices) + dense_rows,
                factors[is_hot],
                shape[0] * len(hot_indices),
            )
            sums = (
                coeffs.reshape(-1, len(hot_indices))
                @ self.take(hot_indices).dense(shape[1])
            ).ravel()
            indices = indices[~is_hot]
            factors = factors[~is_hot]
            groups = groups[~is_hot]
        else:
            sums = np.zeros(shape[0] * shape[1])
        for span, chunk in self._pieces(indices):
            flat_indices = chunk.per_entry(groups[span] * shape[1]) + chunk.terms
            np.add.at(
                sums, flat_indices, chunk.per_entry(factors[span]) * chunk.weights
            )
        return sums.reshape(shape)

    def products(self, matrix: np.ndarray, matrix_rows: np.ndarray) -> np.ndarray:
        """Multiply each vector ``i`` element-wise by ``matrix[matrix_rows[i]]``, returning one product per entry."""
        return (
            matrix.ravel()[self.per_entry(matrix_rows * matrix.shape[1]) + self.terms]
            * self.weights
        )

    def dot_rows(
        self, indices: np.ndarray, matrix: np.ndarray, matrix_rows: np.ndarray
    ) -> np.ndarray:
        """Compute the dot product of vector ``indices[i]`` and ``matrix[matrix_rows[i]]`` for each ``i``."""
        hot_indices, is_hot, dense_rows = self._much_used(indices, matrix.shape)
        dots = np.zeros(len(indices))
        remaining = np.flatnonzero(~is_hot & (self.lengths[indices] > 0))
        if len(hot_indices):
            dots[is_hot] = (matrix @ self.take(hot_indices).dense(matrix.shape[1]).T)[
                matrix_rows[is_hot], dense_rows
            ]
        for span, chunk in self._pieces(indices[remaining]):
            dots[remaining[span]] = np.add.reduceat(
                chunk.products(matrix, matrix_rows[remaining[span]]), chunk.offsets[:-1]
            )
        return dots

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute the matrix product of these vectors and ``matrix``, which has one row per term."""
        product = np.empty((len(self), matrix.shape[1]))
        matrix = np.ascontiguousarray(matrix)
        for rows, terms, weights in self._by_length:
            chunk_size = max(
                _CHUNK_ENTRIES // max(terms.shape[1] * matrix.shape[1], 1), 1
            )
            for start in range(0, len(rows), chunk_size):
                span = slice(start, start + chunk_size)
                product[rows[span]] = (
                    weights[span] @ matrix.take(terms[span], axis=0)
                )[:, 0]
        return product

    @cached_property
    def _by_length(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        order, groups = np.argsort(self.lengths), []
        lengths, starts = np.unique(self.lengths[order], return_index=True)
        for length, rows in zip(lengths, np.split(order, starts[1:])):
            entries = self.offsets[rows, None] + np.arange(length)
            groups.append((rows, self.terms[entries], self.weights[entries][:, None]))
        return groups

    def _much_used(
        self, indices: np.ndarray, shape: tuple
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select the frequently used (hot) vectors that are cheaper to process as a dense matrix.

        Returns their indices, a mask of the ``indices`` that reference them, and each reference's dense matrix row.
        """
        candidates, counts = np.unique(
            indices[self.lengths[indices] > _CELL_COST * shape[1]], return_counts=True
        )
        savings = (
            (counts - 2) * self.lengths[candidates]
            - _CELL_COST * shape[0] * shape[1]
            - shape[1] / 4
        )
        hot_indices = np.sort(
            candidates[
                np.argsort(-savings)[
                    : min((savings > 0).sum(), _MAX_DENSE_CELLS // max(sum(shape), 1))
                ]
            ]
        )
        is_hot = np.isin(indices, hot_indices)
        return hot_indices, is_hot, np.searchsorted(hot_indices, indices[is_hot])

    def _pieces(self, indices: np.ndarray) -> Iterator[tuple[slice, SparseRows]]:
        for span in split_by_size(self.lengths[indices], _CHUNK_ENTRIES):
            yield span, self.take(indices[span])
