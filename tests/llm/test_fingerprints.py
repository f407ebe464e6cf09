"""Tests for I-Match fingerprints against reference term sets."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from reelrank.llm.fingerprints import (
    fit_lexicon,
    lexicon_signature,
    fingerprint_similarity,
    with_fingerprints,
)
from reelrank.sources.scratch import stage
from tests.llm.corpus import has_python_operator, generate_text, table
from tests.support import to_sorted_rows

_BASE_WORDS = generate_text(0, 400).split()
_TEXTS = [
    " ".join(_BASE_WORDS),
    " ".join(reversed(_BASE_WORDS)).upper() + " ba ba tpyo",
    " ".join(_BASE_WORDS[:-12]),
    " ".join(_BASE_WORDS[:200]) + " " + generate_text(1, 200),
    *(generate_text(seed, 400) for seed in range(2, 60)),
    generate_text(60, 60_000),
    *(None, "", "?!", "rare words", "other rare words"),
]


def terms(text: str | None) -> frozenset[str]:
    return frozenset(re.findall(r"\w+", (text or "").lower()))


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(table(spark, enumerate(_TEXTS)))


@pytest.fixture(scope="module")
def fingerprints(spark, lexicon):
    docs_df = stage(table(spark, enumerate(_TEXTS)))
    return dict(
        to_sorted_rows(with_fingerprints(docs_df, lexicon), "doc_id", "fingerprint")
    )


def test_lexicon_contains_terms_within_idf_range(lexicon):
    doc_freqs = Counter(term for text in _TEXTS for term in terms(text))
    expected = {
        term: math.log(len(_TEXTS) / n)
        for term, n in doc_freqs.items()
        if 1 < n <= len(_TEXTS) / 10
    }
    assert dict(to_sorted_rows(lexicon)) == pytest.approx(expected)


def test_signatures_match_iff_term_sets_match(spark, lexicon, fingerprints):
    lexicon_terms = {term for term, _ in to_sorted_rows(lexicon)}
    keys_df = table(spark, fingerprints.items()).select(
        "doc_id", lexicon_signature(col("text")).alias("key")
    )
    keys = [key for _, key in to_sorted_rows(keys_df)]
    all_terms = [terms(text) for text in _TEXTS]
    for signatures, term_sets in (
        keys,
        [doc_terms & lexicon_terms for doc_terms in all_terms],
    ), (fingerprints.values(), all_terms):
        assert (
            len(set(term_sets))
            == len(set(signatures))
            == len(set(zip(term_sets, signatures)))
        )
    assert (
        fingerprints[0].split(":")[1:] == fingerprints[1].split(":")[1:]
        and keys[_TEXTS.index("?!")] is None
    )


def test_similarity_is_fraction_of_matching_subsets(spark, lexicon, fingerprints):
    term_fingerprints = to_sorted_rows(
        with_fingerprints(lexicon.select(col("term").alias("text")), lexicon)
    )
    subsets = {
        "all": frozenset().union(*map(terms, _TEXTS)),
        "lexicon": {term for term, _ in term_fingerprints},
    }
    for term, fingerprint in term_fingerprints:
        for signature in fingerprint.split(":")[2:]:
            subsets.setdefault(signature[:-8], set()).add(term)
    pairs = [(n, fingerprints[0], other) for n, other in fingerprints.items()]
    similarity_df = table(spark, pairs, "n int, a string, b string").select(
        "n", fingerprint_similarity(col("a"), col("b")).alias("x")
    )
    for n, similarity in to_sorted_rows(similarity_df):
        base_terms, other_terms = terms(_TEXTS[0]), terms(_TEXTS[n])
        matches = [
            base_terms & subset == other_terms & subset
            for subset in subsets.values()
            if (base_terms | other_terms) & subset
        ]
        assert similarity == pytest.approx(sum(matches) / len(matches))


def test_similarity_decreases_with_edit_size(spark, fingerprints):
    empty = fingerprints[_TEXTS.index("")]
    pairs = [
        *((n, fingerprints[0], fingerprints[n]) for n in range(1, 5)),
        (5, empty, empty),
    ]
    similarity_df = table(spark, pairs, "n int, a string, b string").select(
        "n", fingerprint_similarity(col("a"), col("b")).alias("x")
    )
    reordered, truncated, half_replaced, unrelated, both_empty = (
        similarity for _, similarity in to_sorted_rows(similarity_df)
    )
    assert 1 == both_empty > reordered >= truncated > half_replaced > unrelated == 0


def test_every_lexicon_term_has_large_and_small_subset_signatures(lexicon):
    fingerprints_df = with_fingerprints(
        lexicon.select(col("term").alias("text")), lexicon
    )
    assert {
        fingerprint.count(":")
        for (fingerprint,) in to_sorted_rows(fingerprints_df, "fingerprint")
    } == {3}


def test_short_texts_differing_by_one_term_have_nonzero_similarity(spark, lexicon):
    lexicon_terms = [term for term, _ in to_sorted_rows(lexicon)]
    pairs = [
        (" ".join(lexicon_terms[n : n + 5]), " ".join(lexicon_terms[n + 1 : n + 6]))
        for n in range(200)
    ]
    fingerprints_df = with_fingerprints(
        table(spark, pairs, "text string, edited string"), lexicon, name="a"
    )
    fingerprints_df = with_fingerprints(
        fingerprints_df, lexicon, text="edited", name="b"
    )
    assert fingerprints_df.where(
        fingerprint_similarity(col("a"), col("b")) > 0
    ).count() == len(pairs)


def test_joined_lexicon_gives_same_fingerprints_with_duplicate_and_null_ids(
    narrow_spark, lexicon, fingerprints, capsys
):
    rows = [*enumerate(_TEXTS), (0, _TEXTS[0]), (None, _TEXTS[0])]
    fingerprints_df = with_fingerprints(
        table(narrow_spark, rows, clashing="terms Fingerprint row"), lexicon
    )
    assert fingerprints_df.columns == ["doc_id", "text", "terms", "row", "fingerprint"]
    expected = [(None, fingerprints[0]), (0, fingerprints[0]), *fingerprints.items()]
    assert to_sorted_rows(fingerprints_df, "doc_id", "fingerprint") == expected
    assert not has_python_operator(fingerprints_df, capsys)


def test_empty_input_returns_no_fingerprints(spark):
    docs_df = table(spark, [])
    assert with_fingerprints(docs_df, fit_lexicon(docs_df)).isEmpty()
