"""Split CSV files with multiline quoted fields into records in parallel.

A line's ending quote state depends only on its text and its starting state. Each run of consecutive lines is
therefore evaluated for both starting states, and one summary row per run is enough to resolve the actual state.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    isnull,
    lag,
    last,
    left,
    length,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    shiftright,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import StringType

from reelrank.operators.joins import lookup_join
from reelrank.runtime import shuffle_partitions
from reelrank.sources.files import in_task_store
from reelrank.sources.scratch import stage

# Matches any complete fields followed by an unclosed quoted field. A quote inside an unquoted field is literal.
_OPEN_QUOTE_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
# A run has at most 2**_RUN_BITS lines, even in a compressed file, which is read as a single split.
_RUN_BITS = 18
_RUN_KEY = ["file", "split", "run"]
# State arrays hold one value per starting state of the run, in this order: outside quotes, inside quotes.
_QUOTE_STATES = (False, True)
_LINE_END = r"\r\n?|\n"
_PEEK_BYTES = 1 << 16


def read_raw_records(spark: SparkSession, path: str, file_filter: Column) -> DataFrame:
    """Return the ``text`` of each non-header record in files matching ``file_filter``, a predicate on ``_metadata``.

    Each file's line ending (LF, CRLF or CR) is detected from its first line and normalized to LF inside quotes. As in
    Spark's built-in reader, a bare LF ends a line in every file. Empty lines are skipped.
    """
    lines = stage(_with_quote_state(_read_lines(spark, path, file_filter)))
    start_state = col("case")
    indexed_lines = lines.join(_resolve_run_states(lines), _RUN_KEY).select(
        "file",
        struct("split", "line", "text").alias("part"),
        (col("in_earlier_runs") + col("records_before")[start_state]).alias("record"),
        (col("starts_quoted")[start_state] | col("ends_quoted")[start_state]).alias(
            "is_partial"
        ),
    )
    record_text = array_join(sort_array(collect_list("part"))["text"], "\n")
    fragments = indexed_lines.where("is_partial").repartition(
        shuffle_partitions(spark), "file", "record"
    )
    multiline_records = fragments.groupBy("file", "record").agg(
        record_text.alias("text")
    )
    records = (
        indexed_lines.where("NOT is_partial AND part.text != ''")
        .select("file", "record", "part.text")
        .union(multiline_records)
    )
    return records.where(col("record") > 0).select("text")


def detect_line_endings(
    spark: SparkSession, path: str, file_filter: Column
) -> DataFrame:
    """Return the first ``line_end`` of each ``file`` matching ``file_filter``, omitting files without one.

    For ``.csv`` files, tasks read only the start of the file. Other files may be compressed, so Spark scans them.
    Falls back to scanning all matching files with Spark if PyArrow cannot access their storage.
    """
    is_plain_csv = lower("_metadata.file_name").endswith(".csv")
    files = spark.read.format("binaryFile").load(path).where(file_filter & is_plain_csv)
    line_endings = stage(
        files.select(
            col("_metadata.file_path").alias("file"),
            _peek_line_endings("path").alias("line_end"),
        )
    )
    if not line_endings.where(isnull("line_end")).isEmpty():
        return stage(_scan_line_endings(spark, path, file_filter))
    return stage(
        line_endings.where("line_end != ''").union(
            _scan_line_endings(spark, path, file_filter & ~is_plain_csv)
        )
    )


@arrow_udf(StringType())
def _peek_line_endings(paths: pa.Array) -> pa.Array:
    return pa.array(map(_read_first_line_ending, paths.to_pylist()), pa.string())


def _read_first_line_ending(path: str) -> str | None:
    """Return the file's first line ending, an empty string if it has none, or None if PyArrow cannot read it."""
    try:
        filesystem, file_path = in_task_store(path)
        with filesystem.open_input_file(file_path) as file:
            while chunk := file.read(_PEEK_BYTES):
                if chunk.endswith(b"\r"):
                    chunk += file.read(1)
                if match := re.search(_LINE_END.encode(), chunk):
                    return match[0].decode()
    except (OSError, pa.ArrowException):
        return None
    return ""


def _scan_line_endings(
    spark: SparkSession, path: str, file_filter: Column
) -> DataFrame:
    """Detect line endings with Spark. Split on commas, since a wrong line separator would load a file as one row."""
    text = col("text")
    line_breaks = (
        _pieces(spark, path, file_filter, ",")
        .where("split = 0")
        .where(text.contains("\n") | text.contains("\r"))
    )
    return line_breaks.groupBy("file").agg(
        regexp_extract(min_by(text, "line"), _LINE_END, 0).alias("line_end")
    )


def _read_lines(spark: SparkSession, path: str, file_filter: Column) -> DataFrame:
    """Return the ``file``, ``split``, monotonically increasing ``line`` ID and ``text`` of every line.

    LF and CRLF files share one scan. Only CR files, which are rare, are listed by path and scanned separately.
    """
    line_endings = detect_line_endings(spark, path, file_filter)
    text = col("text")
    cr_files = [
        file
        for (file,) in line_endings.where(col("line_end") == "\r")
        .select("file")
        .collect()
    ]
    is_cr_file = col("_metadata.file_path").isin(cr_files) if cr_files else lit(False)
    has_trailing_cr = (col("line_end") == "\r\n") & text.endswith("\r")
    lf_lines = (
        lookup_join(
            _pieces(spark, path, file_filter & ~is_cr_file, "\n"),
            line_endings,
            "file",
            "left",
        )
        .withColumn(
            "text", when(has_trailing_cr, left(text, length(text) - 1)).otherwise(text)
        )
        .drop("line_end")
    )
    if not cr_files:
        return lf_lines
    cr_lines = _pieces(spark, path, is_cr_file, "\r").withColumn(
        "text", explode(split(text, "\n"))
    )
    return lf_lines.unionByName(
        cr_lines.withColumn("line", monotonically_increasing_id())
    )


def _pieces(
    spark: SparkSession, path: str, file_filter: Column, separator: str
) -> DataFrame:
    return (
        spark.read.text(path, lineSep=separator)
        .where(file_filter)
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line"),
            col("value").alias("text"),
        )
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add each line's start and end quote state and its record offset within the run, for both starting states."""
    line, text = col("line"), col("text")
    ends_quoted = array(
        text.rlike(_OPEN_QUOTE_PATTERN),
        concat(lit('"'), text).rlike(_OPEN_QUOTE_PATTERN),
    )
    run_window = Window.partitionBy(_RUN_KEY).orderBy(line)
    lines = _propagate_quote_state(
        lines.withColumns(
            {"run": shiftright(line, _RUN_BITS), "ends_quoted": ends_quoted}
        ),
        run_window,
    )
    ends_record = [
        (~col("ends_quoted")[int(state)] & (text != "")).cast("long")
        for state in _QUOTE_STATES
    ]
    return lines.withColumns(
        {
            "starts_quoted": coalesce(
                lag("ends_quoted").over(run_window), lit(list(_QUOTE_STATES))
            ),
            "ends_record": array(*ends_record),
            "records_before": array(
                *(_exclusive_cumsum(flag, run_window) for flag in ends_record)
            ),
        }
    )


def _resolve_run_states(lines: DataFrame) -> DataFrame:
    """Return each run's actual starting state (``case``) and its record offset in the file (``in_earlier_runs``)."""
    runs = lines.groupBy(_RUN_KEY).agg(
        array(
            *(max_by(col("ends_quoted")[int(state)], "line") for state in _QUOTE_STATES)
        ).alias("ends_quoted"),
        array(
            *(F.sum(col("ends_record")[int(state)]) for state in _QUOTE_STATES)
        ).alias("n_records"),
    )
    file_window = Window.partitionBy("file").orderBy("split", "run")
    runs = _propagate_quote_state(runs, file_window).withColumn(
        "case", lag(col("ends_quoted")[0].cast("int"), 1, 0).over(file_window)
    )
    record_offset = _exclusive_cumsum(col("n_records")[col("case")], file_window)
    return stage(runs.select(*_RUN_KEY, "case", record_offset.alias("in_earlier_runs")))


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row state transitions so ``ends_quoted`` is indexed by the starting state of the window's first row.

    Each transition preserves, flips or sets the state. Only the last set and the flips after it affect the result.
    """
    from_outside = col("ends_quoted")[0]
    from_inside = col("ends_quoted")[1]
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flipped = col("flipped")
    last_set = last(
        when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    ).over(running_window)
    return (
        transitions.withColumn(
            "flipped",
            count_if(from_outside & ~from_inside).over(running_window) % 2 == 1,
        )
        .withColumn("last_set", last_set)
        .withColumn(
            "ends_quoted",
            array(
                *(
                    coalesce("last_set", lit(state)) != flipped
                    for state in _QUOTE_STATES
                )
            ),
        )
        .drop("flipped", "last_set")
    )


def _exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )
