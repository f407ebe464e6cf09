"""Parse delivered CSV records, one per row, into typed rows. Invalid records are quarantined and never fail a job.

Fields are comma-separated. A double-quoted field may contain commas, line breaks and doubled quotes. Backslashes, and
quotes inside an unquoted field, are literal. Whitespace is preserved and empty fields are null. Spark's CSV parser
silently repairs records with unclosed quotes or extra fields, so records are validated with a regular expression.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from reelrank.functions.text import matches

_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_INTEGER_PATTERN = r"-?[0-9]{1,18}"
_VALUE_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "double": rf"{_INTEGER_PATTERN}(?:\.[0-9]+)?",
}


@dataclass(frozen=True)
class Field:
    """A CSV field and the typed column it maps to.

    ``blanks`` lists the null markers accepted in place of a value. If it is None, any text is accepted and values
    that cannot be parsed as ``sql_type`` become null.
    """

    name: str
    sql_type: str = "string"
    blanks: tuple[str, ...] | None = None

    def value(self, text: Column) -> Column:
        """Parse ``text`` as this field's type, returning null if it is empty or malformed."""
        if self.sql_type == "string":
            return when(text != "", text)
        return when(
            matches(text, _VALUE_PATTERNS[self.sql_type]), text.try_cast(self.sql_type)
        )

    def accepts(self, text: Column) -> Column:
        """Return whether ``text`` passes validation for this field."""
        if self.blanks is None:
            return lit(True)
        return matches(text, "|".join([_VALUE_PATTERNS[self.sql_type], *self.blanks]))


@dataclass(frozen=True)
class RecordFormat:
    """The record schema of one file type. A valid record is loaded only if all ``needed`` columns are non-null."""

    table: str
    header: str
    fields: tuple[Field, ...]
    unused: tuple[str, ...] = ()
    needed: tuple[str, ...] = ("movie_id",)

    @property
    def file_name(self) -> str:
        """The name of the delivered file."""
        return f"{self.table}.csv"

    @property
    def columns(self) -> list[str]:
        """The column names of the typed table."""
        return [field.name for field in self.fields if field.name not in self.unused]

    def report_of(self, validated_df: DataFrame) -> DataFrame:
        """Return this format's non-header records with a ``valid`` flag. Typed columns are null for invalid records."""
        records = validated_df.where(
            (col("file_name") == self.file_name) & (col("verdict") != "header")
        )
        is_valid = col("verdict") == "valid"
        return records.select(
            "record_id", is_valid.alias("valid"), *self._values(is_valid)
        )

    def table_of(self, validated_df: DataFrame) -> DataFrame:
        """Return typed rows with ``record_id`` for valid records that have no nulls in the ``needed`` columns."""
        return (
            self.report_of(validated_df)
            .where("valid")
            .drop("valid")
            .dropna(subset=list(self.needed))
        )

    def is_valid(self) -> Column:
        """Return whether the ``fields`` array column is a valid record in this format."""
        checks = [
            field.accepts(get("fields", index))
            for index, field in enumerate(self.fields)
        ]
        return coalesce(
            reduce(operator.and_, checks, size("fields") == len(self.fields)),
            lit(False),
        )

    def _values(self, condition: Column) -> list[Column]:
        return [
            when(condition, field.value(get("fields", index))).alias(field.name)
            for index, field in enumerate(self.fields)
            if field.name in self.columns
        ]


def _required_integer(name: str) -> Field:
    return Field(name, "bigint", blanks=())


MOVIES = RecordFormat(
    "movies",
    "movieId,title,genres",
    (_required_integer("movie_id"), Field("title"), Field("genres")),
)
LINKS = RecordFormat(
    "links",
    "movieId,imdbId,tmdbId",
    (
        _required_integer("movie_id"),
        Field("imdb_id"),
        Field("tmdb_id", "bigint", blanks=("",)),
    ),
    unused=("imdb_id",),
    needed=("tmdb_id",),
)
RATINGS = RecordFormat(
    "ratings",
    "userId,movieId,rating,timestamp",
    (
        _required_integer("user_id"),
        _required_integer("movie_id"),
        Field("rating", "double", blanks=("", "NaN")),
        _required_integer("rated_at"),
    ),
)
TAGS = RecordFormat(
    "tags",
    "userId,movieId,tag,timestamp",
    (
        Field("user_id", "bigint"),
        _required_integer("movie_id"),
        Field("tag"),
        Field("tagged_at", "bigint"),
    ),
)
FORMATS = (MOVIES, LINKS, RATINGS, TAGS)


def validate_records(
    records: DataFrame, formats: Sequence[RecordFormat] = FORMATS
) -> DataFrame:
    """Add parsed ``fields`` and a ``verdict``: 'header', 'valid' or 'invalid'. Records in unknown files are invalid."""
    status_exprs = [
        when(
            col("file_name") == record_format.file_name,
            when(col("raw_text") == record_format.header, "header").when(
                record_format.is_valid(), "valid"
            ),
        )
        for record_format in formats
    ]
    return _parse_fields(records).withColumn(
        "verdict", coalesce(*status_exprs, lit("invalid"))
    )


def get_invalid_records(validated_df: DataFrame) -> DataFrame:
    """Return the invalid records in their original raw form."""
    return validated_df.where(col("verdict") == "invalid").drop("fields", "verdict")


def count_records_by_file(validated_df: DataFrame) -> DataFrame:
    """Count the records in each delivered file, in total and by validation status."""
    status_by_column = {
        "n_headers": "header",
        "n_valid": "valid",
        "n_invalid": "invalid",
    }
    counts = [
        count_if(col("verdict") == status).alias(name)
        for name, status in status_by_column.items()
    ]
    return validated_df.groupBy("delivery_id", "file_name").agg(
        count("*").alias("n_records"), *counts
    )


def _parse_fields(records: DataFrame) -> DataFrame:
    """Add a ``fields`` array of unquoted values, which is null if the record's quoting is malformed."""
    terminated_text = concat("raw_text", lit(","))
    raw_fields = regexp_extract_all(terminated_text, lit(f"({_FIELD_PATTERN}),"), 1)
    is_well_formed = matches(terminated_text, f"(?:(?:{_FIELD_PATTERN}),)++")
    simple_split = when(~col("raw_text").contains('"'), split("raw_text", ","))
    return records.withColumn(
        "fields", simple_split.when(is_well_formed, transform(raw_fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
