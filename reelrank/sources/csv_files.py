"""Read CSV files with a header row, validate required columns and enforce column types."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    inline,
    lit,
    raise_error,
    regexp_replace,
    when,
)

from reelrank.runtime import UNSPLIT_FILE_BYTES
from reelrank.sources.csv_records import read_raw_records
from reelrank.sources.files import has_file_larger_than

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved (RFC 4180).
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Null markers for numeric columns. String columns keep these values as is.
_MISSING_NUMBERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")


def read_csv(
    spark: SparkSession, path: str, free_text: bool, keep_empty: bool = False
) -> DataFrame:
    """Read all columns as strings. An empty field is null unless it is quoted and ``keep_empty`` is set.

    Free text may span lines, and Spark reads each multiline file in a single task. Large files are therefore split
    into records and parsed in parallel. Line endings may differ between files.
    """
    options = {
        **CSV_DIALECT,
        "nullValue": "\0" if keep_empty else "",
        "mode": "FAILFAST",
    }
    native_df = spark.read.options(**options, multiLine=free_text).csv(path)
    max_bytes = UNSPLIT_FILE_BYTES.of(spark)
    if not (free_text and has_file_larger_than(spark, path, max_bytes)):
        return native_df
    is_large = col("_metadata.file_size") > max_bytes
    fields = from_csv("text", native_df.schema.toDDL(), options)
    large_files_df = read_raw_records(spark, path, is_large).select(
        inline(array(fields))
    )
    return native_df.where(~is_large).union(large_files_df)


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")


def require_values(df: DataFrame, columns: Iterable[str], source: str) -> DataFrame:
    """Add not-null checks on ``columns``. A null fails the job when the result is evaluated."""
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"{source} has a row without {name}"))
            for name in columns
        }
    )


def strict_cast(name: str, sql_type: str, source: str) -> Column:
    """Cast string column ``name`` to ``sql_type``, failing the job if a non-missing value cannot be cast."""
    text = col(name)
    if sql_type == "string":
        return text
    value = text.try_cast(sql_type)
    if sql_type == "bigint":
        # Nullable ID columns are often exported as floats, e.g. 862.0.
        value = coalesce(value, regexp_replace(text, r"\.0*\z", "").try_cast(sql_type))
    cast_error = raise_error(
        concat(lit(f"{source}: {name} must be a {sql_type}, not "), text)
    )
    return when(~text.isin(*_MISSING_NUMBERS), coalesce(value, cast_error))
