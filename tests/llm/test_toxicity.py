"""Tests for the toxicity grammar and for model fitting from labels. All toxic text is synthetic."""

from __future__ import annotations

import math
import random
import zlib

import pytest

from reelrank.llm.queries import TOXICITY_THRESHOLD, toxic_documents
from reelrank.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from reelrank.llm.toxicity_grammar import (
    CASCADE,
    HIT,
    INSULT,
    OTHER,
    STOP,
    VOCABULARY,
    Grammar,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    generate_text,
    table,
    write_input_tables,
)
from tests.support import to_sorted_rows

_TOXIC_TEXTS = [
    "You are an idiot.",
    "What a moron",
    "I will kill you",
    "It is not true, YOU’RE A TOTAL LOSER!",
    "She said hello. You idiot.",
    "I would never say you are not stupid",
    "It is not as if the rest of them were any less pathetic",
    "Like I said you are an idiot",
    "Do not talk to me you idiot",
    "You are a piece of trash",
    "I am going to beat you",
    generate_text(0, 200_000) + " you stupid###",
]
_CLEAN_TEXTS = [
    "You are not an idiot.",
    "He called her a moron and she left",
    "She said “you are an idiot” and was banned.",
    "I would never hurt you.",
    "This will kill the process, you see.",
    "We beat them\nYou did well",
    "Take out the trash.",
    "Can you take your trash out?",
    "We beat you 3-1.",
    "I don't think you are stupid",
    "idiomatic oxymoron",
    "",
    None,
]


def test_composed_transducer_matches_sequential_cascade():
    rng, grammar = random.Random(0), Grammar()
    for _ in range(2_000):
        clause = rng.choices(range(STOP), k=12)
        symbols, weights = list(clause), [1.0] * 12
        for state, transition in CASCADE:
            for i, symbol in enumerate(symbols):
                state, symbols[i], weight = transition(state, symbol)
                weights[i] *= weight
        expected = sum(
            weight for symbol, weight in zip(symbols, weights) if symbol == HIT
        )
        assert grammar.score(clause, [1.0] * 12) == pytest.approx(expected)


def test_toxicity_depends_on_clause_context(spark):
    scored_df = score_toxicity(
        table(spark, enumerate(_TOXIC_TEXTS + _CLEAN_TEXTS), clashing="score peak row"),
        ToxicityModel(),
    )
    _, scores, clauses = zip(
        *to_sorted_rows(scored_df, "doc_id", "score", "worst_clause")
    )
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [True] * len(
        _TOXIC_TEXTS
    ) + [False] * len(_CLEAN_TEXTS)
    assert 1 > scores[0] > scores[1] > scores[-1] == scores[-2] > 0
    assert (clauses[4], clauses[-1]) == ("you idiot .", None)


def test_document_scores_match_word_by_word_reference(spark):
    rng, grammar = random.Random(0), Grammar()
    symbol_by_word = {
        words.split()[0]: symbol for symbol, words in VOCABULARY.items()
    } | {"word": OTHER}
    texts = [
        rng.choices([*symbol_by_word, *["word"] * (n % 40)], k=n) for n in range(300)
    ]
    scored_df = score_toxicity(
        table(spark, enumerate(map(" ".join, texts))), ToxicityModel()
    )
    for words, (_, *actual) in zip(
        texts,
        to_sorted_rows(scored_df, "doc_id", "n_clauses", "evidence", "worst_clause"),
    ):
        clauses = [
            clause.split() for clause in " ".join(words).replace(".", ".|").split("|")
        ]
        encoded_clauses = (
            [symbol_by_word[word] for word in clause] for clause in clauses
        )
        clause_scores = [
            1
            - math.exp(
                -grammar.score(
                    symbols, [0.9 if symbol == INSULT else 1 for symbol in symbols]
                )
            )
            for symbols in encoded_clauses
        ]
        worst_clause = (
            " ".join(clauses[clause_scores.index(max(clause_scores))])
            if any(clause_scores)
            else None
        )
        assert actual == [
            sum(map(bool, clause_scores)),
            pytest.approx(sum(clause_scores)),
            worst_clause,
        ]


def test_worst_clause_ties_resolve_to_first_occurrence(spark):
    scored_df = score_toxicity(
        table(spark, [(1, "You moron. You idiot.")]), ToxicityModel()
    )
    assert to_sorted_rows(scored_df, "n_clauses", "worst_clause") == [
        (2, "you moron .")
    ]


def test_drop_toxic_preserves_clean_edge_case_rows(spark):
    rows = [
        (None, "fine"),
        (1, None),
        (2, "fine"),
        (2, "fine"),
        (3, "you idiot"),
        (None, "you idiot"),
    ]
    clean_df = drop_toxic(
        table(spark, rows, clashing="score"), ToxicityModel(), TOXICITY_THRESHOLD
    )
    assert to_sorted_rows(clean_df) == [(*row, "extra") for row in rows[:4]]


def test_learns_unknown_insults_without_using_held_out_labels(spark, tmp_path):
    documents, labels = [], []
    for doc_id in range(600):
        is_toxic = doc_id % 5 == 0
        is_held_out = zlib.crc32(str(doc_id).encode()) % 4 == 2
        documents.append(
            (doc_id, generate_text(doc_id, 80) + f" zörk{doc_id % 7} ba" * is_toxic)
        )
        labels.append((doc_id, None, int(is_toxic != is_held_out)))
    scored_df = toxic_documents(
        spark,
        write_input_tables(
            tmp_path,
            documents=(documents, DOCUMENTS_SCHEMA),
            labels=(labels, LABELS_SCHEMA),
        ),
    )
    expected = [
        (doc_id, label != (doc_id % 5 == 0), doc_id % 5 == 0)
        for doc_id, _, label in labels
    ]
    assert to_sorted_rows(scored_df, "doc_id", "held_out", "predicted") == expected


def test_toxic_near_duplicates_do_not_expand_insult_lexicon(spark):
    near_duplicates = [
        f"{generate_text(0, 150)} idiot harmless copy{i}" for i in range(60)
    ]
    texts = near_duplicates + [generate_text(seed, 80) for seed in range(1, 200)]
    labels = [(n, 1, int(n < 60)) for n in range(len(texts))] + [
        (0, 1, 0),
        (None, 1, 1),
        (61, 1, None),
        (999, 1, 1),
    ]
    model = fit_toxicity(
        table(spark, enumerate(texts), clashing="toxic"),
        table(spark, labels, LABELS_SCHEMA),
    )
    assert model.insults.keys() == ToxicityModel().insults.keys()


def test_empty_input_returns_default_model_and_no_scores(spark):
    assert (
        fit_toxicity(table(spark, []), table(spark, [(1, 1, 1)], LABELS_SCHEMA))
        == ToxicityModel()
    )
    assert score_toxicity(table(spark, []), ToxicityModel()).isEmpty()
