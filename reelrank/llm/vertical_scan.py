"""Exact search by branch and bound on vertically decomposed vectors (BOND; de Vries et al., SIGMOD 2002).

A block stores one column per dimension. Columns are scanned in descending order of the anchor's component magnitudes.
The minimum and maximum contributions of the unread columns bound every score, and rows that cannot reach the top k of
any score window are pruned from the candidate bitmap. Later columns are read for the remaining candidates only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# Above this fraction of candidate rows, scanning a full column is faster than gathering individual cells.
_DENSITY_THRESHOLD = 0.12
_LAST_COLUMNS = 4


class ColumnBlock:
    """Columnar block of integer ``vectors``, one per row, for anchors with components bounded by ``max_abs``."""

    def __init__(self, vectors: np.ndarray, max_abs: np.ndarray):
        self._limit = (
            int(np.abs(vectors).max(axis=0).astype(object) @ max_abs.astype(object)) + 1
        )
        # Float multiplication is fastest, and exact as long as all sums and bounds fit in the mantissa.
        exact_dtypes = (
            dtype
            for dtype in (np.float32, np.float64)
            if 4 * self._limit < 2 ** np.finfo(dtype).nmant
        )
        self._columns = np.ascontiguousarray(vectors.T, next(exact_dtypes, object))
        self._extremes = np.stack(
            [self._columns.min(axis=1), self._columns.max(axis=1)]
        )
        self.cells_read = 0

    def search(
        self, anchor: np.ndarray, candidates: np.ndarray, windows: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and scores of the top ``k`` candidates in each inclusive (low, high) score window.

        ``candidates`` is a bitmap of eligible rows and is pruned in place. Ties are broken by lowest row index.
        """
        dtype = self._columns.dtype
        lows, highs = (
            windows.astype(object).clip(-self._limit, self._limit).astype(dtype).T
        )
        scan_order = np.argsort(-np.abs(anchor), kind="stable")[
            : np.count_nonzero(anchor)
        ]
        weights = anchor[scan_order].astype(dtype)
        lower, upper = np.sort(weights * self._extremes[:, scan_order], axis=0)
        scores = np.zeros(len(candidates), dtype)
        for start, end in pairwise(_pruning_schedule(len(scan_order))):
            rows = np.flatnonzero(candidates)
            self._add_columns(scores, rows, scan_order[start:end], weights[start:end])
            candidates[rows] = _top_k_candidate_mask(
                scores[rows], lower[end:].sum(), upper[end:].sum(), lows, highs, k
            )
        rows = np.flatnonzero(candidates)
        rows = rows[np.argsort(-scores[rows], kind="stable")]
        for low, high in zip(lows, highs):
            top_rows = rows[(scores[rows] >= low) & (scores[rows] <= high)][:k]
            yield top_rows, scores[top_rows].astype(np.int64)

    def _add_columns(
        self,
        scores: np.ndarray,
        rows: np.ndarray,
        dimensions: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        if len(rows) > _DENSITY_THRESHOLD * len(scores):
            rows = slice(None)
            cells = self._columns[dimensions]
        else:
            cells = self._columns[dimensions[:, None], rows]
        scores[rows] += weights @ cells
        self.cells_read += cells.size


def _pruning_schedule(n_columns: int) -> list[int]:
    """Return the column offsets at which to prune. Bounds tighten late, so each step reads half the unread columns."""
    offsets = [0]
    while n_columns - offsets[-1] > _LAST_COLUMNS:
        offsets.append((offsets[-1] + n_columns + 1) // 2)
    return [*offsets, n_columns]


def _top_k_candidate_mask(
    scores: np.ndarray, lower, upper, lows: np.ndarray, highs: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the partial ``scores`` that can still reach the top ``k`` of any window.

    ``lower`` and ``upper`` bound the contribution of the unread columns. If ``k`` rows are guaranteed to finish
    inside a window, their lowest possible score becomes its pruning threshold.
    """
    sorted_scores = np.sort(scores[scores >= lows.min() - lower])
    kth_idx = np.searchsorted(sorted_scores, highs - upper, "right") - k
    thresholds, has_k_rows = lows.copy(), kth_idx >= 0
    thresholds[has_k_rows] = np.maximum(
        lows[has_k_rows], sorted_scores[kth_idx[has_k_rows]] + lower
    )
    return (
        (scores >= (thresholds - upper)[:, None]) & (scores <= (highs - lower)[:, None])
    ).any(axis=0)
