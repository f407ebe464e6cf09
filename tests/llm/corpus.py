"""Test helpers for small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.batches import arrow_schema

DOCUMENTS_SCHEMA = "doc_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words, averaging about 12 per line."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 10 + [", ", ".\n"]) for word in words
    ).strip()


def make_arrow_table(rows: Iterable[tuple], schema_ddl: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema string."""
    schema = arrow_schema(schema_ddl)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = DOCUMENTS_SCHEMA,
    clashing: str = "",
) -> DataFrame:
    """Create a DataFrame from rows, adding a column filled with 'extra' for each name in ``clashing``."""
    rows = make_arrow_table(rows, schema_ddl)
    for name in clashing.split():
        rows = rows.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(rows)


def write_input_tables(folder, **tables: tuple[Iterable[tuple], str]) -> str:
    """Write each ``(rows, schema_ddl)`` pair as a Parquet table in ``folder`` and return the folder path."""
    for name, (rows, schema_ddl) in tables.items():
        pq.write_table(make_arrow_table(rows, schema_ddl), f"{folder}/{name}.parquet")
    return str(folder)


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the ``documents`` table in ``folder``."""
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    return connection.sql(query).to_arrow_table()


def has_python_operator(df: DataFrame, capsys) -> bool:
    """Check whether the physical plan contains an operator that runs Python on the executors."""
    df.explain()
    plan = capsys.readouterr().out
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
