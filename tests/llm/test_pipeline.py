"""Tests for the corpus pipeline stages on edge-case rows. All toxic text and credentials are synthetic."""

from __future__ import annotations

from collections import Counter
from statistics import correlation

import corpus_pipeline
from reelrank.llm.queries import SEQUENCE_TOKENS, read_table
from reelrank.sources.scratch import stage
from tests.llm.corpus import LABELS_SCHEMA, generate_text, table, write_input_tables

_DOCUMENTS_SCHEMA = "doc_id long, text string, source string, n_chars long, size string, score string, row string"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(40)}
    texts |= {
        40: "You are an idiot.",
        41: texts[1],
        42: texts[2] + " more",
        43: 'token = "madeupmadeup"',
    }
    texts |= {
        44: None,
        45: "",
        46: generate_text(46, 3_000),
        None: generate_text(47, 100),
    }
    rows = [
        (
            doc_id,
            text,
            ["a", "b", None][(doc_id or 0) % 3],
            len(text or ""),
            "x",
            "y",
            "z",
        )
        for doc_id, text in texts.items()
    ]
    input_dir = write_input_tables(
        tmp_path,
        documents=([*rows, rows[0]], _DOCUMENTS_SCHEMA),
        labels=([], LABELS_SCHEMA),
    )

    docs_df = input_df = read_table(spark, input_dir, "documents")
    stage_outputs = []
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stage(transform(spark, docs_df, input_dir))
        stage_outputs.append(docs_df.collect())
    filtered_counts, deduplicated_counts, redacted_counts, mixed_counts = (
        Counter(row.doc_id for row in output) for output in stage_outputs[:4]
    )

    assert filtered_counts == Counter([*texts, 0]) - Counter([40])
    assert deduplicated_counts == redacted_counts == Counter(set(texts) - {40, 41, 42})
    assert {
        (row.text, row.n_chars) for row in set(stage_outputs[2]) - set(stage_outputs[1])
    } == {('token = "[REDACTED]"', 20)}
    assert (
        set(stage_outputs[3]) < set(stage_outputs[2])
        and max(mixed_counts.values()) == 3
    )
    assert (
        Counter(row.doc_id for row in stage_outputs[4] if row.piece == 0)
        == mixed_counts
    )


def test_packing_follows_storage_order_without_extra_sequences(spark):
    # Including the EOS token, these texts produce pairs of pieces that fill a sequence exactly.
    texts = [
        " a" * (length - 1)
        for length in (300, SEQUENCE_TOKENS - 300, 500, SEQUENCE_TOKENS - 500)
    ]
    docs_df = table(
        spark,
        [(doc_id, texts[doc_id % 4]) for doc_id in range(280)],
        clashing="position file _metadata",
    )
    staged_df = stage(
        docs_df.repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id")
    )
    ordered, unordered = (
        corpus_pipeline.pack_sequences(spark, df, "").collect()
        for df in (staged_df, docs_df)
    )

    assert {row.doc_id: row.position for row in ordered} == {
        doc_id: doc_id / 280 for doc_id in range(280)
    }
    assert (
        correlation(
            [row.doc_id for row in ordered], [row.sequence_id for row in ordered]
        )
        > 0.98
    )
    assert {row.position for row in unordered} == {None}
    assert (
        {row.sequence_id for row in ordered}
        == {row.sequence_id for row in unordered}
        == set(range(140))
    )
    assert len({(row.sequence_id, row.offset) for row in ordered}) == 280


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark,
        write_input_tables(
            tmp_path, documents=([], _DOCUMENTS_SCHEMA), labels=([], LABELS_SCHEMA)
        ),
    ).isEmpty()
