"""Column helpers that prevent name collisions between an operator's temporary columns and its input columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    transform,
)

ROW = "row"


def pack_row(table: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack the columns of ``table`` into one struct and add ``temp_cols`` alongside it, avoiding name collisions."""
    return table.select(
        struct("*").alias(ROW),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unpack_row(table: DataFrame, **new_cols: Column) -> DataFrame:
    """Restore the packed columns and append ``new_cols``, replacing any columns with the same name."""
    retained = [
        name
        for name in table.schema[ROW].dataType.names
        if name.lower() not in new_cols
    ]
    return table.select(
        *(col(ROW)[name].alias(name) for name in retained),
        *(column.alias(name) for name, column in new_cols.items()),
    )


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row no matter how often ``body`` references it."""
    return transform(array(value), body)[0]
