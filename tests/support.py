"""Helpers for running queries and comparing their results."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelrank.queries.catalogue import all_queries
from reelrank.queries.expected import expected_sql
from reelrank.sources.tables import SCHEMAS


class QueryResults:
    """Spark and DuckDB reference query results for one input directory. Each Spark query runs at most once."""

    def __init__(self, spark: SparkSession, input_dir: str, pool: ThreadPoolExecutor):
        self.spark = spark
        self.folder = input_dir
        self._pool = pool
        self._running: dict[str, Future] = {}
        self._database = duckdb.connect()
        for table_name in SCHEMAS:
            self._database.read_parquet(
                f"{input_dir}/{table_name}.parquet"
            ).create_view(table_name)

    def start(self, query_names: Iterable[str]) -> None:
        """Submit queries to the thread pool. On small tables they mostly wait, so several can share the cores."""
        for query_name in query_names:
            if query_name not in self._running:
                self._running[query_name] = self._pool.submit(self._run, query_name)

    def table(self, query_name: str) -> pa.Table:
        """Return the Spark query result as an Arrow table."""
        self.start([query_name])
        return self._running[query_name].result()

    def frame(self, query_name: str) -> pd.DataFrame:
        """Return the Spark query result as a pandas DataFrame."""
        return self.table(query_name).to_pandas()

    def expected(self, query_name: str, override_ctes: str = "") -> pa.Table:
        """Run the reference SQL in DuckDB, optionally with a ``WITH`` clause that overrides source tables."""
        return self._database.sql(
            f"{override_ctes} SELECT * FROM ({expected_sql(query_name)})"
        ).to_arrow_table()

    def _run(self, query_name: str) -> pa.Table:
        return all_queries()[query_name](self.spark, self.folder).toArrow()


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a tolerance of 1e-9."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (column, "ascending")
        for column in sorted(actual.schema.names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column in actual.schema.names:
        if column in float_columns:
            assert actual[column].is_null().equals(expected[column].is_null()), column
            np.testing.assert_allclose(
                actual[column], expected[column], rtol=1e-9, atol=1e-9, err_msg=column
            )
        else:
            assert actual[column].to_pylist() == expected[column].to_pylist(), column


def to_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples, nulls first."""
    columns = columns or tuple(df.columns)
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def to_dense_matrix(entries: pa.Table, key: str) -> pd.DataFrame:
    """Pivot (key, token, weight) rows into a dense matrix with one column per token, in term ID order."""
    return (
        entries.to_pandas()
        .pivot(index=key, columns="token", values="weight")
        .fillna(0.0)
    )
