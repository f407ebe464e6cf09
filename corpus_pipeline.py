"""LLM corpus pipeline: toxicity filtering, near-deduplication, secret redaction, source mixing and sequence packing.

Each stage takes a SparkSession, the previous stage's output and the input directory. All stages except the last
preserve the input columns, even if their names collide with a stage's temporary columns. No stage truncates long
texts, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from reelrank.llm.columns import text_or_empty, word_count
from reelrank.llm.curriculum import (
    ramp_schedule,
    sort_for_training,
    with_stored_position,
)
from reelrank.llm.minhash import MinHash
from reelrank.llm.near_duplicates import drop_near_duplicates
from reelrank.llm.packing import pack_pieces
from reelrank.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    document_pieces,
    read_table,
    train_toxicity_model,
)
from reelrank.llm.secret_scan import SecretLedger
from reelrank.llm.toxicity import drop_toxic
from reelrank.sources.scratch import make_scratch_path, stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``.

    Null and empty texts are kept, duplicate rows get the same result, and scores equal to the threshold count as toxic.
    """
    return drop_toxic(
        docs, train_toxicity_model(spark, docs, sf_dir), TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Texts with no words are always kept."""
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every document and recompute ``n_chars`` if present.

    Null texts stay null, and duplicate rows are redacted identically.
    """
    masked_df = SecretLedger(spark, make_scratch_path(spark, "ledger")).redact(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return masked_df.withColumn("n_chars", coalesce(n_chars, "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, up to three times each, and sort them into training order.

    Empty documents are dropped. Null is treated as a separate source, and position ties are broken by document hash.
    """
    return sort_for_training(
        docs, ramp_schedule(docs, SOURCE_WEIGHTS), size=word_count(text_or_empty())
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each token chunk with its IDs and its position in a sequence.

    An empty text becomes a single end token. Sequences are numbered in phases that follow the documents' storage
    order, which is set by the mixing stage.
    """
    chunks_df = document_pieces(with_stored_position(docs), "position")
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")),
        SEQUENCE_TOKENS,
        position="position",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
