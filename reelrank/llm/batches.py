"""Vectorized helpers for processing batches of text as flat arrays within a Spark task."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm.columns import ROW, unpack_row, pack_row, text_or_empty

# Process texts in slices of roughly this many bytes to bound the size of a task's intermediate arrays.
_SLICE_BYTES = 1 << 20


class ByteClass:
    """A lookup table of the byte values that match a regex pattern."""

    def __init__(self, pattern: bytes):
        self._table = bytes(
            re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
        )

    def among(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that belong to this class."""
        return np.frombuffer(data.tobytes().translate(self._table), bool)


NOT_SPACE = ByteClass(rb"\S")


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def with_text_fields(
    docs: DataFrame,
    func: Callable[[pa.Array], Mapping[str, Any]],
    schema_ddl: str,
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl``. ``func`` maps an array of non-null texts to one array per column.

    Only the ``text`` column is sent to Python workers. Existing columns with the same names are replaced.
    """
    schema = arrow_schema(schema_ddl)

    def compute_fields(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(func(chunk), schema=schema)
            for chunk in iter_slices(texts, slice_bytes)
        ]
        # Workers are reused across tasks, and Arrow's pool would otherwise hold on to the unused memory.
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    # Expanding the struct with a generator runs the UDF once per row, even if the caller filters on its result.
    output_cols = inline(array(arrow_udf(compute_fields, schema_ddl)("text")))
    result_df = pack_row(docs, text=text_or_empty()).select(ROW, output_cols)
    return unpack_row(result_df, **{name: col(name) for name in schema.names})


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, buffering only about 1 MB each of input and output."""
    schema = arrow_schema(schema_ddl)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            step = max(1, batch.num_rows * _SLICE_BYTES // max(1, batch.nbytes))
            for start in range(0, batch.num_rows, step):
                yield from zip(
                    *(column.to_pylist() for column in batch.slice(start, step).columns)
                )

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            dict(zip(schema.names, zip(*rows))), schema=schema
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in func(iter_rows(batches)):
            rows.append(row)
            n_bytes += sum(map(sys.getsizeof, row))
            if n_bytes >= _SLICE_BYTES:
                yield to_record_batch(rows)
                rows, n_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    return df.toDF(*(f"c{i}" for i in range(len(df.columns)))).mapInArrow(
        map_partition, schema_ddl
    )


def iter_slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of roughly ``slice_bytes``. Texts are never split, so a long one can exceed that."""
    _, bounds = flatten_bytes(texts)
    slice_starts = np.flatnonzero(np.diff(bounds[:-1] // slice_bytes, prepend=-1))
    for start, end in pairwise([*slice_starts, len(texts)]):
        yield texts[start:end]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the ``len(texts) + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``data`` at the given start offsets into a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


class Words(NamedTuple):
    """The flattened words of a batch of texts. The words of text ``i`` are ``tokens[bounds[i]:bounds[i + 1]]``."""

    tokens: pa.Array
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.tokens.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]


def split_words(
    texts: pa.Array,
    word_bytes: ByteClass = NOT_SPACE,
    standalone_bytes: ByteClass | None = None,
) -> Words:
    """Tokenize texts into runs of ``word_bytes``. Each byte in ``standalone_bytes`` becomes its own token."""
    data, bounds = flatten_bytes(texts)
    in_token = word_bytes.among(data)
    is_start = in_token.copy()
    is_start[1:] &= ~in_token[:-1]
    text_starts = bounds[bounds < len(data)]
    is_start[text_starts] = in_token[text_starts]
    if standalone_bytes is not None:
        is_standalone = standalone_bytes.among(data)
        is_start = is_start | is_standalone
        in_token = in_token | is_standalone
    tokens = split_bytes(data[in_token], np.flatnonzero(is_start[in_token]))
    return Words(tokens, np.searchsorted(np.flatnonzero(is_start), bounds))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each position, zero-padding past the end."""
    padded = np.append(hashes, np.zeros(width, np.uint64))
    windows = np.zeros(len(hashes), np.uint64)
    for shift in range(width):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows += padded[shift : shift + len(hashes)]
    return mix64(windows)
