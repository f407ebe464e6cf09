"""Mixing sources by weights that change over the course of training.

A schedule gives each ``source`` its ``weights`` at evenly spaced times from 0, the start of training, to 1, the
end; between them a weight changes linearly. The area under that line decides how much of the source is taken.
The area up to a time is the demand by then, so inverting it gives the time at which each document is due: its
position. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reelrank.llm.columns import ROW, let, unpack_row, pack_row
from reelrank.llm.running_totals import RunningTotals
from reelrank.operators.joins import lookup_join
from reelrank.operators.ranking import with_global_row_number
from reelrank.sources.scratch import stage

_RESULT_COLUMNS = ("source_size", "target", "taken", "positions")
_SORT_COLUMNS = ("position", "lot")


@dataclass(frozen=True)
class MixConfig:
    """The mix takes ``budget`` times the size of the corpus, and no document more than ``max_epochs`` times."""

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def ramp_schedule(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """A schedule in which all sources start alike and then part, so that on average they weigh ``weights``.

    The weights go to the sources of ``docs`` in the order of their names, null last, and repeat as needed.
    """
    sources = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    mean = lit([float(weight) for weight in weights])[
        ((col("number") - 1) % len(weights)).cast("int")
    ]
    start = lit(float(min(weights)))
    return sources.select("source", array(start, 2 * mean - start).alias("weights"))


def assign_positions(
    docs: DataFrame, schedule: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` and ``positions`` to ``docs`` (``doc_id``, ``source``, ``size``).

    Sources share the budget by their mean weights. A target stops at ``max_epochs`` times its source's size, and
    the others share the excess. A source is read in a seeded random order, again and again, and a document is
    taken whole whenever its middle comes before the target, so a source misses by at most half a document.
    ``positions`` has a time from 0 to 1 for each use, and ``taken`` is the size times the uses.

    Null is a source like any other. A source without a schedule, or with no weight above 0, is not taken, and
    neither is a document whose size is null or not above 0. Every row is a document, also a repeated one or one
    without an id. Other columns are kept, unless they are named like a new one. An empty table stays empty.
    """
    return unpack_row(
        _with_positions(docs, schedule, mix),
        **{name: col(name) for name in _RESULT_COLUMNS},
    )


def assign_ranks(
    docs: DataFrame, schedule: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """``assign_positions``, with the ``ranks`` from 1 that each row's uses have in the ``training_order``.

    The uses are range-sorted without their rows, and each range numbers its own.
    """
    placed = _with_positions(docs, schedule, mix)
    rows = stage(
        placed.select(
            ROW, *_RESULT_COLUMNS, "lot", monotonically_increasing_id().alias("number")
        )
    )
    uses = with_global_row_number(
        rows.select(explode("positions").alias("position"), "lot", "number"),
        _SORT_COLUMNS,
        "rank",
    )
    ranks = uses.groupBy("number").agg(sort_array(collect_list("rank")).alias("ranks"))
    ranked = rows.join(ranks, "number", "left")
    return unpack_row(
        ranked,
        **{name: col(name) for name in _RESULT_COLUMNS},
        ranks=coalesce("ranks", array()),
    )


def sort_for_training(
    docs: DataFrame,
    schedule: DataFrame,
    mix: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """The rows of ``docs``, once for each use that ``assign_positions`` gives them, range-sorted by position.

    ``size`` may stand in for the column of that name. Equal positions are ordered by a hash of the documents.
    """
    uses = _with_positions(docs, schedule, mix, size).withColumn(
        "position", explode("positions")
    )
    return unpack_row(uses.orderBy(*_SORT_COLUMNS))


def with_stored_position(docs: DataFrame) -> DataFrame:
    """Add ``position``: the share of rows that precede a row in its Parquet files, taken in the order of their names.

    That recovers a ``training_order`` that was written without its positions. Rows that are not read straight
    from files have no order, so their position is null. A column of that name is replaced.
    """
    try:
        origin = docs.metadataColumn("_metadata")
        rows = pack_row(docs, file=origin["file_path"], index=origin["row_index"])
    except AnalysisException:
        return unpack_row(pack_row(docs), position=lit(None).cast("double"))
    # These windows see one row per file.
    before = F.sum("count").over(Window.orderBy("file")) - col("count")
    n_rows = F.sum("count").over(Window.partitionBy())
    files = stage(
        rows.groupBy("file")
        .count()
        .select("file", before.alias("before"), n_rows.alias("n_rows"))
    )
    return unpack_row(
        lookup_join(rows, files, "file"),
        position=(col("before") + col("index")) / col("n_rows"),
    )


def _with_positions(
    docs: DataFrame, schedule: DataFrame, mix: MixConfig, size: Column | None = None
) -> DataFrame:
    weight = greatest((col("size") if size is None else size).cast("long"), lit(0))
    rows = pack_row(
        docs, key=col("source").cast("string"), weight=weight, id=col("doc_id")
    )
    totals = RunningTotals(
        rows.withColumn("lot", xxhash64(lit(mix.seed), "id", "key", "weight"))
    )
    placed = totals.per_row(_with_targets(totals.per_key(), schedule, mix))

    first_middle = col("before") + col("weight") / 2
    middles = array(
        *(first_middle + epoch * col("source_size") for epoch in range(mix.max_epochs))
    )
    due = F.filter(
        middles, lambda middle: (col("weight") > 0) & (middle < col("target"))
    )
    positions = transform(
        due, lambda middle: _time_at_area(middle / col("target") * col("mean_weight"))
    )
    return placed.withColumn("positions", positions).withColumn(
        "taken", F.size("positions") * col("weight")
    )


def _with_targets(sizes: DataFrame, schedule: DataFrame, mix: MixConfig) -> DataFrame:
    """Per source: its size, its ``weights``, the ``areas`` under them up to each knot, its mean weight and target."""
    given = schedule.groupBy("source").agg(F.max("weights").alias("given"))
    knots = when(F.size("given") > 1, col("given")).otherwise(
        array_repeat(get("given", 0), 2)
    )
    weights = col("weights")

    def with_next_area(areas: Column, knot: Column) -> Column:
        trapezoid = (weights[knot - 1] + weights[knot]) / 2 / (F.size(weights) - 1)
        return array_append(areas, element_at(areas, -1) + trapezoid)

    sources = stage(
        sizes.join(given, col("key").eqNullSafe(col("source")), "left")
        .withColumn(
            "weights",
            transform(knots, lambda weight: greatest(weight.cast("double"), lit(0.0))),
        )
        .withColumn(
            "areas",
            aggregate(
                sequence(lit(1), F.size(weights) - 1), lit([0.0]), with_next_area
            ),
        )
        .withColumn("mean_weight", element_at("areas", -1))
        .select(
            "key", col("total").alias("source_size"), "weights", "areas", "mean_weight"
        )
    )
    ceiling = col("source_size") * float(mix.max_epochs)
    return sources.withColumn(
        "target",
        least(
            ceiling,
            col("mean_weight") * _solve_size_per_weight(sources, ceiling, mix.budget),
        ),
    )


def _solve_size_per_weight(sources: DataFrame, ceiling: Column, budget: float) -> float:
    """The size per unit of weight that uses up the budget, once sources at their ceiling have passed on the excess."""
    level, n_open = 0.0, None
    while True:
        is_open = (col("mean_weight") == 0) | (col("mean_weight") * level < ceiling)
        spare = budget * F.sum("source_size") - F.sum(
            when(is_open, 0).otherwise(ceiling)
        )
        share = try_divide(spare, F.sum(when(is_open, col("mean_weight"))))
        raised, still_open = sources.agg(share, count_if(is_open)).first()
        if raised is None or still_open == n_open:
            return level
        level, n_open = max(level, raised), still_open


def _time_at_area(area: Column) -> Column:
    """The time by which ``area``, which is above 0, has built up under the row's ``weights``."""
    weights = col("weights")
    areas = col("areas")
    n_steps = F.size("weights") - 1

    def within(step: Column) -> Column:
        start = weights[step]
        slope = weights[step + 1] - weights[step]
        rest = (area - areas[step]) * n_steps
        # The root of start * x + slope * x^2 / 2 = rest, in a form that also holds for a slope of 0.
        root = (
            2
            * rest
            / (start + sqrt(greatest(start * start + 2 * slope * rest, lit(0.0))))
        )
        return (step + least(root, lit(1.0))) / n_steps

    return let(F.size(F.filter(areas, lambda reached: reached < area)) - 1, within)
