"""Fill-in-the-middle training texts: a random middle is moved to the end, so a model learns to write it last.

The two cuts are drawn as ranks of unit boundaries, and the learned index of ``boundary_index`` turns them into
offsets. Nothing is shuffled, and with a stored index a further epoch runs on built-in functions alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    least,
    lit,
    sha2,
    split,
    substr,
    substring,
    when,
)

from reelrank.llm.boundary_index import boundary_offset, with_boundary_index
from reelrank.llm.columns import ROW, let, unpack_row, pack_row, text_or_empty

PLAIN, PSM, SPM = "plain", "psm", "spm"
PREFIX_MARK = "<P>"
SUFFIX_MARK = "<S>"
MIDDLE_MARK = "<M>"

_SENTINEL_PATTERN = "<[PSM]>"
_HASH_DIGITS = 8


@dataclass(frozen=True)
class InfillingConfig:
    """``percent`` of the documents are rearranged, and ``spm_percent`` of those have the suffix first.

    All draws hash ``seed`` with the document's id, so reruns agree and another seed gives another epoch.
    """

    percent: int = 90
    spm_percent: int = 20
    seed: int = 1

    def draws(self, doc_id: Column) -> Column:
        """Four unsigned 32-bit numbers: for both cuts, for whether to rearrange, and for the order."""
        digest = sha2(concat_ws("", lit(f"{self.seed}:"), doc_id.cast("string")), 256)
        groups = (
            substring(digest, 1 + place * _HASH_DIGITS, _HASH_DIGITS)
            for place in range(4)
        )
        return array(*(conv(group, 16, 10).cast("long") for group in groups))


def fill_in_middle(
    docs: DataFrame,
    settings: InfillingConfig = InfillingConfig(),
    index: str | None = None,
) -> DataFrame:
    """Add ``n_units``, the ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged text as ``output``.

    ``index`` names a stored column from ``with_boundary_index``; without it the index is built on the way. Texts of
    any length are used whole. A null text is empty. Empty texts, and texts that hold a mark, stay plain with null
    lengths. Equal cuts give an empty middle. Rows of one id get the same draws, and so do all rows without an id.
    Other columns are kept unless they are named like a result, and an empty table stays empty.
    """
    working = {"text": text_or_empty(), "draws": settings.draws(col("doc_id"))}
    if index is None:
        indexed = with_boundary_index(pack_row(docs, **working))
    else:
        indexed = pack_row(docs, **working, boundaries=col(index))

    text = col("text")
    draws = col("draws")
    n_units = col("boundaries.n_units")
    cuts = [draws[place] % (n_units + 1) for place in (0, 1)]
    is_plain = (
        (text == "")
        | (draws[2] % 100 >= settings.percent)
        | text.rlike(_SENTINEL_PATTERN)
    )
    form = (
        when(is_plain, PLAIN)
        .when(draws[3] % 100 < settings.spm_percent, SPM)
        .otherwise(PSM)
    )
    cut = indexed.select(
        ROW,
        "text",
        n_units,
        form.alias("form"),
        boundary_offset(col("boundaries"), least(*cuts)).cast("int").alias("start"),
        boundary_offset(col("boundaries"), greatest(*cuts)).cast("int").alias("end"),
    )

    form = col("form")
    start = col("start")
    end = col("end")
    prefix = concat(lit(PREFIX_MARK), substring(text, 1, start))
    middle = concat(lit(MIDDLE_MARK), substring(text, start + 1, end - start))
    suffix = concat(lit(SUFFIX_MARK), substr(text, end + 1))
    rearranged = when(form == PSM, concat(prefix, suffix, middle)).otherwise(
        concat(suffix, prefix, middle)
    )
    return unpack_row(
        cut,
        n_units=col("n_units"),
        form=form,
        prefix_chars=when(form != PLAIN, start).cast("long"),
        middle_chars=when(form != PLAIN, end - start).cast("long"),
        output=when(form == PLAIN, text).otherwise(rearranged),
    )


def restore_original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""

    def reordered(parts: Column) -> Column:
        first = parts[1]
        second = parts[2]
        middle = parts[3]
        return when(form == PSM, concat(first, middle, second)).otherwise(
            concat(second, middle, first)
        )

    return when(form == PLAIN, output).otherwise(
        let(split(output, _SENTINEL_PATTERN), reordered)
    )
