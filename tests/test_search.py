"""Tests of title search against Python's ``re`` module, using synthetic titles."""

from __future__ import annotations

import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.cli import build_parser
from reelrank.functions.patterns import TitleSearcher, required_texts
from reelrank.operators.search import run_searches, choose_trigrams, search_index
from reelrank.operators.text_features import VocabularySettings
from reelrank.operators.title_index import TitleIndex
from reelrank.plans.feature_store import (
    build_store,
    index_titles,
    load_title_index,
    refresh_store,
)
from reelrank.plans.reports import StoreReports
from reelrank.sources.versions import load_table
from tests.support import to_sorted_rows

_ATOMS = [
    *"aBéÉж漢٤ .",
    r"\w",
    r"\W",
    r"\d",
    r"\s",
    r"\n",
    "[^a]",
    r"[^\W\d]",
    r"[\Sa-é]",
]
_ATOMS += ["(?-i:B)", "(?s:.)", r"(?a:\w)", "[aÉ]", "[a-c漢]"]
_ANCHORS = ["^", r"\b", r"\B", r"\Z", "(?m:^)", "(?m:$)", "(?=a)", "(?<!é)"]
_PATTERNS = st.recursive(
    st.sampled_from(_ATOMS + _ANCHORS),
    lambda parts: st.one_of(
        st.lists(parts, max_size=4).map("".join),
        st.lists(parts, max_size=3).map(lambda branches: f"({'|'.join(branches)})"),
        st.tuples(parts, st.sampled_from(["*", "+", "?", "+?", "{2}", "{,2}"])).map(
            lambda pair: "(?:%s)%s" % pair
        ),
    ),
    max_leaves=8,
)
_TITLES = [
    *(f"Harbor Lights {i} ({1980 + i})" for i in range(40)),
    *(
        "ΟΔΥΣΣΕΥΣ (1954)",
        "Straße",
        "STRAẞE",
        "İstanbul",
        "ılık",
        "\u212aelvin ſign",
        "ドラネル港",
        "🎬🎬🎬 Night",
        "",
        None,
    ),
    *(
        "The Last Winter",
        "Last Ferry of Summer",
        "Bridge\n",
        "Café Велмора",
        "Bora Bora",
        "ab" * 5_000 + " (1999)",
    ),
]
_SEARCHES = [
    *(
        "harbor",
        "harbor",
        r"lights 1\d",
        "οδυσσευς",
        "ΥΣΣ",
        "straße",
        "strasse",
        "ISTANBUL",
        "ILIK",
        "kelvin SIGN",
    ),
    *(
        "ネル港",
        "港",
        "🎬{3}",
        "🎬🎬🎬",
        "",
        "ferry|bridge$",
        "a|zzz",
        "last.*(winter|summer)",
        "(?:harbor )?ferry",
    ),
    *(
        r"\bвелмора\b",
        r"caf\b",
        r"(\b\w{4}) \1",
        "(?<!the )last",
        r"\(1999\)",
        "(ab){2000}",
        "no such title",
    ),
    *(
        r"\(19[58][0-4]\)",
        "[wv][ai]nter",
        "[k-l]elvin",
        "stra[ßx]e",
        "ẞ",
        "İ",
        "ı",
        "ς",
        "É",
        "[港ж]",
        r"\n",
        "ル港",
    ),
    *("^(?=.*summer)(?=.*last)", "^(?!.*summer).*last", "(?<=the )last", "[^b]ora"),
]


def _make_catalog(spark):
    return spark.createDataFrame(enumerate(_TITLES), "movie_id long, title string")


def _brute_force_search(max_results):
    matches = []
    for search_id, pattern in enumerate(_SEARCHES):
        hits = [
            i
            for i, title in enumerate(_TITLES)
            if title is not None and re.search(pattern, title, re.IGNORECASE)
        ]
        matches += [
            (search_id, rank, movie_id)
            for rank, movie_id in enumerate(hits[:max_results], 1)
        ]
    return matches


@settings(deadline=None, database=None, max_examples=600)
@given(
    _PATTERNS,
    st.sampled_from(["", "$"]),
    st.lists(st.text("aAbBéÉЖ漢٤ \n-", min_size=1, max_size=6), max_size=12),
)
def test_matches_and_required_literals_agree_with_python_re(pattern, suffix, titles):
    expected = [
        i
        for i, title in enumerate(titles)
        if re.search(pattern + suffix, title, re.IGNORECASE)
    ]
    assert (
        TitleSearcher(pa.array(titles, pa.string())).first_matches(pattern + suffix, 99)
        == expected
    )
    for literals in required_texts(pattern + suffix):
        assert all(
            any(literal.lower() in titles[i].lower() for literal in literals)
            for i in expected
        )


@pytest.mark.parametrize(
    "pattern", [r"^(\w+\s?)+$", r"^(\w+\s?)+\(1999\)", r"^(\w+\b\s?|\w)+$", "^(é|é*)*$"]
)
def test_nested_quantifiers_run_in_linear_time(pattern):
    searcher = TitleSearcher(
        pa.array(["é" * 10_000 + "!", "é" * 10_000, "é" * 10_000 + " (1999)"])
    )
    start = time.thread_time()
    assert searcher.first_matches(pattern, 9) == ([2] if "1999" in pattern else [1])
    assert time.thread_time() - start < 2


@pytest.mark.parametrize(
    "pattern",
    ["(19", "[abc", "a{99999999999999999999}", "*", "(" * 5_000 + ")" * 5_000],
    ids=len,
)
def test_required_texts_returns_none_for_malformed_patterns(pattern):
    assert required_texts(pattern) is None


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_batch_search_matches_brute_force(request, session, caplog):
    spark = request.getfixturevalue(session)
    backtracking_pattern = r"^(\w|\w\w|\w\w\w)+\1(?<=z)"
    patterns = [*_SEARCHES, None, "(19", backtracking_pattern]
    searches = spark.createDataFrame(
        enumerate(patterns), "search_id long, search_text string"
    )
    results = run_searches(searches, TitleIndex.of(_make_catalog(spark)), 15)
    assert to_sorted_rows(
        results.matches, "search_id", "rank", "movie_id"
    ) == _brute_force_search(15)
    reasons = enumerate(["missing", "malformed", "too slow"], len(_SEARCHES))
    assert to_sorted_rows(results.refused) == [
        (search_id, patterns[search_id], reason) for search_id, reason in reasons
    ]
    assert "backtrack too long" in caplog.text


def test_candidate_titles_come_only_from_the_rarest_trigrams(spark):
    patterns = ["harbor lights 17", "harbor.*(winter|summer)", "no such title", r"\d\d"]
    searches = spark.createDataFrame(zip(patterns), "search_text string")
    trigrams = choose_trigrams(searches, TitleIndex.of(_make_catalog(spark)))
    n_titles = dict(
        to_sorted_rows(
            trigrams.groupBy("search_text").sum().toDF("search_text", "n_titles")
        )
    )
    assert n_titles == {patterns[0]: 1, patterns[1]: 2, patterns[3]: len(_TITLES) - 1}


def test_small_character_classes_single_rare_characters_and_lookaheads_use_the_index(
    spark,
):
    expected = {
        "[wv][ai][nm]": 2,
        "19[5-7]": 1,
        "港": 1,
        "é|ネ": 2,
        "^(?=.*summer)(?=.*last)": 1,
    }
    searches = spark.createDataFrame(zip(expected), "search_text string")
    trigrams = choose_trigrams(searches, TitleIndex.of(_make_catalog(spark)))
    assert dict(trigrams.groupBy("search_text").sum().collect()) == expected


def test_persisted_index_matches_brute_force_and_uses_predicate_pushdown(
    spark, tmp_path, capsys
):
    TitleIndex.of(_make_catalog(spark)).save(str(tmp_path))
    index = TitleIndex.load(spark, str(tmp_path))
    searches = spark.createDataFrame(
        enumerate(_SEARCHES), "search_id long, search_text string"
    )
    assert to_sorted_rows(
        search_index(searches, index, 15), "search_id", "rank", "movie_id"
    ) == _brute_force_search(15)

    index.holders_of(spark.createDataFrame([("FER",)], "trigram string")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(trigram,FER)" in plan
    assert "Generate" not in plan


def test_persisted_index_of_an_empty_catalog_returns_no_matches(spark, tmp_path):
    TitleIndex.of(_make_catalog(spark).limit(0)).save(str(tmp_path))
    searches = spark.createDataFrame(
        enumerate(["", "harbor"]), "search_id long, search_text string"
    )
    assert search_index(searches, TitleIndex.load(spark, str(tmp_path))).isEmpty()


def test_search_ignores_stale_index_after_store_refresh(spark, odd, tmp_path):
    store = str(tmp_path)
    build_store(spark, odd.folder, store, VocabularySettings(min_df=1))
    persisted_index = index_titles(spark, store)
    assert set(load_title_index(spark, store).postings.inputFiles()) == set(
        persisted_index.postings.inputFiles()
    )

    lines = ["movieId,title,genres", "777777,Quixotic Zeppelin (2024),Drama"]
    records = [
        (record_id, 1, "movies.csv", line) for record_id, line in enumerate(lines)
    ]
    refresh_store(
        spark,
        store,
        spark.createDataFrame(
            records, ["record_id", "delivery_id", "file_name", "raw_text"]
        ),
    )
    searches = spark.createDataFrame(
        [(1, "quixotic zep")], "search_id long, search_text string"
    )
    assert to_sorted_rows(
        StoreReports(spark, store).search(searches), "movie_id", "year"
    ) == [(777777, 2024)]

    args = build_parser().parse_args(
        ["search", "--store", store, "--refused", f"{store}/refused", "quixotic", "(19"]
    )
    assert to_sorted_rows(args.run(spark, args), "search_id", "movie_id") == [
        (1, 777777)
    ]
    assert to_sorted_rows(load_table(spark, f"{store}/refused")) == [
        (2, "(19", "malformed")
    ]
