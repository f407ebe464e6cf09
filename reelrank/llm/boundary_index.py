"""A learned index that maps the rank of a unit boundary in a text to its code point offset.

A unit is a run of ASCII letters or any other single code point, so a text with ``n`` units has boundaries 0 to
``n``. Offsets grow almost linearly with rank. A piecewise linear model predicts each offset within a bounded error
and the residual is stored in one byte, so lookups are exact and need neither the text nor a Python UDF.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, element_at, shiftright, substring

from reelrank.functions.sparse import concat_ranges
from reelrank.llm.batches import (
    ByteClass,
    split_bytes,
    flatten_bytes,
    segment_ids,
    with_text_fields,
)
from reelrank.llm.columns import let

MAX_ERROR = 127

_FIELDS = (
    "boundaries struct<n_units: long, segments: array<struct<rank: long, offset: long, slope: long>>,"
    " residuals: binary>"
)
# Slopes are fixed-point so that fitting and lookup round identically.
_SLOPE_BITS = 16
_LETTER = ByteClass(rb"[A-Za-z]")
_FIRST_BYTE = ByteClass(rb"[^\x80-\xbf]")


def with_boundary_index(docs: DataFrame, max_error: int = MAX_ERROR) -> DataFrame:
    """Add a ``boundaries`` struct (``n_units``, ``segments``, ``residuals``) that indexes each full text.

    Prediction error is at most ``max_error`` code points. Null or empty text has a single boundary at 0. All rows
    and columns are preserved, and empty input gives empty output. The index can be persisted and reused for splits.
    """
    if not 0 <= max_error <= MAX_ERROR:
        raise ValueError(
            f"A residual is stored in one byte, so max_error must be from 0 to {MAX_ERROR}."
        )
    return with_text_fields(docs, partial(_index_texts, max_error=max_error), _FIELDS)


def boundary_offset(index: Column, rank: Column) -> Column:
    """Return the number of code points in the first ``rank`` units: the predicted offset plus the stored residual."""

    def predict_offset(segment: Column) -> Column:
        return segment["offset"] + shiftright(
            (rank - segment["rank"]) * segment["slope"], _SLOPE_BITS
        )

    covering_segment = element_at(
        F.filter(index["segments"], lambda segment: segment["rank"] <= rank), -1
    )
    residual_byte = substring(index["residuals"], (rank + 1).cast("int"), 1)
    return (
        let(covering_segment, predict_offset)
        + conv(F.hex(residual_byte), 16, 10).cast("long")
        - MAX_ERROR
    )


def unit_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all boundary offsets and the ``len(texts) + 1`` bounds that split it by text."""
    data, byte_bounds = flatten_bytes(texts)
    char_starts = np.flatnonzero(_FIRST_BYTE.among(data))
    char_bounds = np.searchsorted(char_starts, byte_bounds)
    # Insert a non-letter sentinel after each text to mark its final boundary and separate it from the next text.
    is_letter = np.insert(_LETTER.among(data[char_starts]), char_bounds[1:], False)
    is_start = ~is_letter
    is_start[:1] = True
    is_start[1:] |= ~is_letter[:-1]
    unit_starts = np.flatnonzero(is_start)
    text_starts = char_bounds + np.arange(len(char_bounds))
    bounds = np.searchsorted(unit_starts, text_starts)
    return unit_starts - np.repeat(text_starts[:-1], np.diff(bounds)), bounds


def fit_segments(
    offsets: np.ndarray, bounds: np.ndarray, max_error: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit linear segments to ``offsets`` and return their start indices, their slopes and each offset's residual.

    Each range in ``bounds`` is fitted with a line through its endpoints and bisected until within ``max_error``.
    """
    lo, hi = bounds[:-1], bounds[1:]
    starts = []
    slopes = []
    residuals = np.empty(len(offsets), np.int64)
    while len(lo):
        lengths = hi - lo
        slope = ((offsets[hi - 1] - offsets[lo]) << _SLOPE_BITS) // np.maximum(
            lengths - 1, 1
        )
        steps = concat_ranges(lengths)
        indices = np.repeat(lo, lengths) + steps
        predicted = np.repeat(offsets[lo], lengths) + (
            steps * np.repeat(slope, lengths) >> _SLOPE_BITS
        )
        residuals[indices] = errors = offsets[indices] - predicted
        within_tolerance = (
            np.maximum.reduceat(np.abs(errors), np.cumsum(lengths) - lengths)
            <= max_error
        )
        starts.append(lo[within_tolerance])
        slopes.append(slope[within_tolerance])
        mid = (lo + hi)[~within_tolerance] // 2
        lo = np.append(lo[~within_tolerance], mid)
        hi = np.append(mid, hi[~within_tolerance])
    starts = np.concatenate(starts)
    slopes = np.concatenate(slopes)
    order = np.argsort(starts)
    return starts[order], slopes[order], residuals


def _index_texts(texts: pa.Array, max_error: int) -> dict:
    offsets, bounds = unit_boundaries(texts)
    starts, slopes, residuals = fit_segments(offsets, bounds, max_error)
    segment_bounds = np.searchsorted(starts, bounds)
    ranks = starts - bounds[segment_ids(segment_bounds)]
    segments = pa.StructArray.from_arrays(
        [ranks, offsets[starts], slopes], ["rank", "offset", "slope"]
    )
    index = {
        "n_units": np.diff(bounds) - 1,
        "segments": pa.ListArray.from_arrays(segment_bounds, segments),
        "residuals": split_bytes(
            (residuals + MAX_ERROR).astype(np.uint8), bounds[:-1]
        ).cast(pa.binary()),
    }
    return {"boundaries": pa.StructArray.from_arrays(index.values(), list(index))}
