"""Predefined queries over a directory containing the ``documents``, ``labels`` and ``pages`` tables.

Each query runs one operator on a full table and returns digests of the result. Operator output is written to a
new path in the shared checkpoint directory; call the operator directly to choose the path.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from reelrank.llm.byte_bpe import ByteBpe
from reelrank.llm.columns import text_or_empty, word_count
from reelrank.llm.curriculum import assign_ranks, ramp_schedule
from reelrank.llm.html_extraction import extract_main_text
from reelrank.llm.infilling import fill_in_middle, restore_original_text
from reelrank.llm.licenses import BASE_NOTICES, find_notices
from reelrank.llm.minhash import MinHash
from reelrank.llm.near_duplicates import near_duplicate_groups
from reelrank.llm.packing import pack_pieces
from reelrank.llm.quality import evaluate_quality
from reelrank.llm.secret_scan import BASE_RULES, SecretLedger
from reelrank.llm.tokens import tokenize_into_pieces
from reelrank.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from reelrank.llm.warc_reader import (
    header,
    list_packages,
    locate_records,
    read_records,
    with_originals,
)
from reelrank.llm.warc_writer import PAGE_ID_HEADER, payload_digest, write_packages
from reelrank.sources.files import join_path
from reelrank.sources.scratch import make_scratch_path, stage

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(join_path(input_dir, f"{name}.parquet"))


def document_pieces(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Tokenize documents into pieces with the byte-level tokenizer in ``TOKENIZER_DIR``."""
    return tokenize_into_pieces(
        docs,
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        SEQUENCE_TOKENS,
        END_ID,
        keep_cols,
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` with the labels in ``input_dir``, excluding the holdout split."""
    return fit_toxicity(
        docs, read_table(spark, input_dir, "labels").where(~is_held_out())
    )


def archive_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back, returning each page's record type, payload size and digest.

    For a revisit record, the size and digest come from the original response, whose page id is ``refers_to``.
    """
    archive_dir = make_scratch_path(spark, "archives")
    write_packages(read_table(spark, input_dir, "pages"), archive_dir)
    records = read_records(locate_records(list_packages(spark, archive_dir))).select(
        header(PAGE_ID_HEADER).cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        payload_digest(col("payload")).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = col("record_type") == "revisit"
    return with_originals(records, ["page_id", *payload_cols]).select(
        "page_id",
        *(
            when(is_revisit, col("original")[name]).otherwise(col(name)).alias(name)
            for name in payload_cols
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard threshold of 0.85, and whether it is kept."""
    return near_duplicate_groups(
        read_table(spark, input_dir, "documents"), MinHash(threshold=0.85)
    )


def packed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each piece's placement and a checksum of its token ids."""
    pieces = document_pieces(read_table(spark, input_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def mixed_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's sampled word count and curriculum order, with sources weighted 5, 2, 1 in turn."""
    docs = read_table(spark, input_dir, "documents")
    sizes = stage(
        docs.select("doc_id", word_count(text_or_empty()).alias("size"), "source")
    )
    ranked = assign_ranks(sizes, ramp_schedule(sizes, SOURCE_WEIGHTS))
    return ranked.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "positions",
        "ranks",
    )


def toxic_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, from a model trained without the holdout labels."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, train_toxicity_model(spark, docs, input_dir))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_clauses",
        "worst_clause",
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's rule statistics, its anomaly score, and whether it is kept."""
    scored = evaluate_quality(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "labels"),
    )
    statistic_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *statistic_cols, "base_failed", "kept", "anomaly")


def document_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts per base rule kind, a digest of those spans, and all spans."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    scanned = SecretLedger(spark, make_scratch_path(spark, "ledger")).scan(
        read_table(spark, input_dir, "documents")
    )
    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page and add its length in characters."""
    return extract_main_text(read_table(spark, input_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's exact match positions for four common licences, all licence labels, and the top score."""
    phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        "notices", lambda match: (match["edits"] == 0) & match["phrase"].isin(phrases)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return find_notices(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def infilled_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the output and the restored text."""
    return fill_in_middle(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_original_text(col("output"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def encoded_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    bpe = ByteBpe.load(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return bpe.with_ids(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decoded("ids"), 256).alias("decoded_sha256"),
    )
