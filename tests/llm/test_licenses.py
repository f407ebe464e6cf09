"""Tests for license notice matching against edit distances over all word spans. Misspellings are intentional."""

from __future__ import annotations

import random

from reelrank.llm.licenses import Notice, find_notices
from reelrank.llm.queries import document_licenses
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, table, write_input_tables
from tests.support import to_sorted_rows


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for a in source:
        prev_row, row = row, [row[0] + 1]
        for index, b in enumerate(target):
            row.append(
                min(prev_row[index] + (a != b), prev_row[index + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def test_seed_filter_finds_all_matches_within_error_bound(spark):
    rng = random.Random(0)
    notice = Notice("gpl", "general public license", 3)
    texts = []
    for doc_id in range(300):
        phrase = notice.phrase
        for _ in range(doc_id % 6):
            index = rng.randrange(len(phrase) + 1)
            phrase = (
                phrase[:index]
                + rng.choice(["", "x", "é", " "])
                + phrase[index + rng.randrange(2) :]
            )
        texts.append(f"{'a ' * (doc_id % 2)}{phrase}{' be' * (doc_id % 3)}")
    actual = to_sorted_rows(
        find_notices(table(spark, enumerate(texts)), [notice]), "doc_id", "notices"
    )
    for (_, matches), text in zip(actual, texts):
        words = text.split()
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(edit_distance(notice.phrase, span) for span in spans)
        assert [match.edits for match in matches] == [min_distance] * (
            min_distance <= 3
        ), text
        for match in matches:
            assert (
                edit_distance(
                    notice.phrase, " ".join(text[match.start : match.end].split())
                )
                == min_distance
            )


def test_counts_exact_matches_separately_from_additional_labels(spark, tmp_path):
    cases = {
        None: (0, 0, None, None, "", "", 0.0),
        "": (0, 0, None, None, "", "", 0.0),
        "Under CC BY-NC 4.0; cc_by": (8, 2, 1, 6, "cc-by", "cc-by,cc-by-nc", 1.0),
        "MIT\nLicense mit license, Apache License": (
            6,
            3,
            0,
            4,
            "apache,mit",
            "apache,mit",
            1.0,
        ),
        "the MIT Licence": (3, 0, None, None, "", "mit", 1 - 1 / 11),
        "submit licenses to acc by mail": (6, 0, None, None, "", "", 0.0),
        f"{generate_text(0, 250_000)} GNU General Public License": (
            250_004,
            1,
            250_000,
            250_000,
            "gpl",
            "gpl",
            1.0,
        ),
    }
    result_df = document_licenses(
        spark,
        write_input_tables(tmp_path, documents=(enumerate(cases), DOCUMENTS_SCHEMA)),
    )
    assert to_sorted_rows(result_df) == [
        (doc_id, *expected) for doc_id, expected in enumerate(cases.values())
    ]


def test_spans_use_code_point_offsets_and_edge_case_rows_are_preserved(spark):
    text = "😀 © 2020.  ALL RIGHTS\r\n  RESERVD!"
    actual = find_notices(
        table(spark, [(None, text)] * 2, clashing="notices row")
    ).collect()
    assert [
        text[match.start : match.end] for row in actual for match in row.notices
    ] == ["ALL RIGHTS\r\n  RESERVD"] * 2
    assert actual[0].row == "extra" and find_notices(table(spark, [])).isEmpty()
