"""Pack document pieces into as few training sequences as possible.

Pieces of equal length are interchangeable, so the plan is computed from the length histogram. Spark then numbers
the pieces of each length and joins them to their slots in the plan. The packing is global, so its efficiency
does not degrade with more partitions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    lit,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelrank.llm.batches import arrow_schema
from reelrank.llm.columns import unpack_row, pack_row
from reelrank.llm.packing_plan import PackingPattern, split_into_phases, plan_sequences
from reelrank.llm.running_totals import RunningTotals
from reelrank.sources.scratch import stage

_RUN_SCHEMA = "key long, first_number long, end_number long, per_sequence long, first_sequence long, first_offset long"


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    id_cols: Sequence[str] = ("doc_id", "piece"),
    position: str | None = None,
    n_phases: int = 16,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, replacing columns of those names.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Raises ``ValueError`` unless
    every ``length`` is between 1 and ``capacity``. Pieces of equal length are assigned in the order of a hash of
    ``id_cols``, which may contain nulls, so the result is deterministic. Duplicate rows each get their own slot,
    and empty input returns no rows.

    ``position`` optionally names a column with each piece's position in training, from 0 to 1. Sequences are then
    numbered in ``n_phases`` phases, where the first holds the earliest pieces of every length, and so on. This does
    not increase the number of sequences. A piece with a null position may be assigned to any phase.
    """
    pieces = stage(pieces)
    sort_key = xxhash64(*id_cols)
    if position is not None:
        sort_key = coalesce(_position_sort_key(col(position), sort_key), sort_key)
    rows = pack_row(pieces, key=col("length").cast("long"), weight=lit(1), lot=sort_key)
    running_totals = RunningTotals(rows)
    valid_length = when(col("key").between(1, capacity), col("key"))
    histogram = dict(
        running_totals.per_key().groupBy(valid_length).agg(F.sum("total")).collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    # The plan has a few patterns per length and phase, so capacity and n_phases bound the broadcast table's size.
    plan = split_into_phases(
        plan_sequences(histogram, capacity), 1 if position is None else n_phases
    )
    runs = pa.Table.from_pylist(
        list(_iter_placement_runs(plan)), arrow_schema(_RUN_SCHEMA)
    )
    assigned = (
        running_totals.per_row()
        .join(broadcast(pieces.sparkSession.createDataFrame(runs)), "key")
        .where("before >= first_number AND before < end_number")
    )
    return unpack_row(
        assigned,
        sequence_id=expr("first_sequence + (before - first_number) div per_sequence"),
        offset=expr("first_offset + (before - first_number) % per_sequence * key"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``sequence_id``, ``ids``, and its ``pieces`` in order."""
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def _position_sort_key(position: Column, row_hash: Column) -> Column:
    """Build a full-range 64-bit sort key with ``position`` in the upper 32 bits and ``row_hash`` as the tiebreaker."""
    quantized = (
        when(position >= 1, 2**32 - 1)
        .when(position < 0, 0)
        .otherwise(floor(position * 2**32))
    )
    return shiftleft(quantized - 2**31, 32) + shiftrightunsigned(row_hash, 32)


def _iter_placement_runs(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield one run per pattern and length, mapping a range of piece numbers to their sequences and offsets."""
    n_assigned, first_sequence = Counter(), 0
    for pieces, n_sequences in patterns:
        offset = 0
        for length, count in pieces.items():
            yield {
                "key": length,
                "first_number": n_assigned[length],
                "end_number": n_assigned[length] + count * n_sequences,
                "per_sequence": count,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            n_assigned[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
