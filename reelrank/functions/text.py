"""Column expressions for titles, genres, tags and dates."""

from __future__ import annotations

import unicodedata
from itertools import filterfalse

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    translate,
    trim,
    when,
    year,
)
from pyspark.sql.types import StringType

# The catalog's placeholder for a missing genre list.
NO_GENRES = "(no genres listed)"

# With (?U), \s matches all Unicode whitespace. The lookbehind keeps trimming linear on long runs of inner whitespace.
_SURROUNDING_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
_TRAILING_YEAR = r"(?U)\(([0-9]{4})\)\s*+\z"
_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_WORD = r"[\p{L}\p{N}_]{2,}"
_ASCII_WORD = r"[a-z0-9]{2,}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Unlike ``trim``, this also handles tabs and non-breaking spaces."""
    return regexp_replace(text, _SURROUNDING_WHITESPACE, "")


def title_year(title: Column | str) -> Column:
    """Extract the parenthesized four-digit year at the end of a title, or null if there is none."""
    return regexp_extract(title, _TRAILING_YEAR, 1).try_cast("int")


def date_year(date: Column) -> Column:
    """Extract the year from a YYYY-MM-DD string, or null if it is not a valid date in that format."""
    return when(matches(date, _ISO_DATE), year(date.try_cast("date")))


def clean_genres(genres: Column) -> Column:
    """Normalize pipe-delimited genres to lowercase, space-separated words, or an empty string if there are none."""
    words = trim_whitespace(lower(translate(genres, "|", " ")))
    return when(genres != NO_GENRES, words).otherwise("")


def genre_names(genres: Column) -> Column:
    """Split a genre list into distinct lowercase names, defaulting to ``[NO_GENRES]`` if there are none."""
    normalized = transform(
        split(genres, r"\|"), lambda genre: lower(trim_whitespace(genre))
    )
    names = array_distinct(array_remove(normalized, ""))
    return when(size(names) > 0, names).otherwise(array(lit(NO_GENRES)))


def clean_tag(tag: Column | str) -> Column:
    """Lowercase a tag, collapse everything except ASCII letters and digits into single spaces, and trim it."""
    return trim(regexp_replace(lower(tag), "[^a-z0-9]+", " "))


def tag_words(tag: Column | str) -> Column:
    """Tokenize a tag into lowercase ASCII alphanumeric words of at least two characters, keeping duplicates."""
    return regexp_extract_all(lower(tag), lit(_ASCII_WORD), 0)


def genre_words(genres: Column) -> Column:
    """Tokenize a genre list into words of at least two characters, stripping accents and expanding ligatures."""
    return regexp_extract_all(_strip_accents(clean_genres(genres)), lit(_WORD), 0)


@arrow_udf(StringType())
def _strip_accents(texts: pa.Array) -> pa.Array:
    """Normalize to NFKD and drop characters with a non-zero combining class. Spark has no built-in for either step."""
    encoded = texts.dictionary_encode()
    decomposed = (
        unicodedata.normalize("NFKD", text) for text in encoded.dictionary.to_pylist()
    )
    stripped = [
        "".join(filterfalse(unicodedata.combining, text)) for text in decomposed
    ]
    return pa.array(stripped, pa.string()).take(encoded.indices)
