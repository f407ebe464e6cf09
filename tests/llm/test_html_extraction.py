"""Tests for wrapper induction and main text extraction on small synthetic sites."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.html_extraction import extract_main_text, infer_wrappers
from reelrank.llm.html_tokens import parse_page
from reelrank.llm.queries import page_texts
from reelrank.llm.wrappers import Pattern
from tests.llm.corpus import PAGES_SCHEMA, generate_text, table, write_input_tables
from tests.support import to_sorted_rows

_TERMS_BOILERPLATE = "By reading this site you accept its terms. " * 40
_SITE_TEMPLATES = {
    "semantic": """<title>{title}</title><script>var a="</p>"</script><header><h1>Site</h1></header><nav>{menu}</nav>
        <div class="ad">{noise}</div><article><header><h1>{title}</h1></header>{body}
        <div class="shareButtons">Share</div>
        <form><p>Mail</form><section id="comments"><article><p>{noise}</article></section></article><footer>{noise}""",
    "named": """<form><div id="header">Site</div><div class="wrap with-sidebar"><div class="post post-{n} tag-social">
        <h1>{title}</h1><div class="text">{body}</div></div><div id="sidebar"><p>{noise}</div></div></form>""",
    "bare": f"""<div>{{menu}}</div><div><p>{_TERMS_BOILERPLATE}</p></div>{{extra}}
        <div><h1>{{title}}</h1>{{body}}<div>Thanks for reading</div></div><div>Page {{n}}</div>""",
    "table": f"<table><tr><td>{{menu}}<td><h2>{{title}}</h2>{{body}}<td>{_TERMS_BOILERPLATE}</table>",
    "sticky": '<div class="page sticky-header"><nav>{menu}</nav><article><h1>{title}</h1>{body}</article></div>',
    "headless": '<div class="page sticky-header"><article><p>{title}{body}</article></div><footer>{noise}',
    "columns": '<div class="layout sidebar-right"><article><h2>{title}</h2>{body}</article><aside><h3>More</h3>{noise}',
    "open": '<div class="post comments-open"><h2>{title}</h2>{body}</div><div class="comment-list"><p>{noise}</div>',
    "anchors": '<article><h2 id="side-effects">{title}</h2><section id="related-work">{body}</section></article>',
    "cookies": "<article><h1>{title}</h1>{body}<p>We use cookies.</article>",
    **{
        f"deep{depth}": "<div>" * depth
        + '<nav>{menu}</nav><article><h1>{title}</h1>{body}<div id="comments">{noise}'
        for depth in (5, 5_000)
    },
    **{
        f"wide{n_notices}": f"<div><p>{_TERMS_BOILERPLATE[:40]}</div>" * n_notices
        + "<div><p>{title}{body}</div>"
        for n_notices in (11, 12, 40)
    },
}


def make_article(site: str, n: int) -> tuple[str, str]:
    """Return the HTML and expected main text of a synthetic page."""
    title, *blocks = (
        f"{generate_text(100 * n + k, 40 if k else 4)} <&> é" for k in range(2 + n % 4)
    )
    parts = {
        "title": html.escape(title),
        "body": "".join(f"<p><b>{html.escape(block)}<br>" for block in blocks),
        "menu": "<ul>"
        + "".join(
            f'<li><a href="/">{generate_text(n + k, 9)}</a>' for k in range(3 + n % 3)
        )
        + "</ul>",
        "extra": "<div><h3>Closed today</h3></div>" * (n % 2),
    }
    text = "\n\n".join(" ".join(block.split()) for block in (title, *blocks))
    return _SITE_TEMPLATES[site].format(n=n, noise=generate_text(n, 300), **parts), text


def infer_wrapper(*pages: str) -> Pattern:
    def build_pattern(markup: str) -> Pattern:
        page = parse_page(markup)
        texts = (
            {"chars": len(block.text), "constant": hash(block.text)}
            for block in page.texts()
        )
        return Pattern.of_pages(page.outline(), 1, texts)

    wrapper, *others = map(build_pattern, pages)
    for other in others:
        wrapper.absorb(Pattern.loads(other.dumps()))
    return wrapper


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<h1>Books<p>a", "<h1>Books<p>b"], "<h1>#fixed</><p>#slot</>"),
        (["<h1>a<h2>b<p>c", "<h1>d<p>e"], "<h1>#slot</>(<h2>#fixed</>)?<p>#slot</>"),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "<ul>(<li>#slot</>)+</>"),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"], "((<dt>#slot</>)?(<dd>#slot</>)?)+"),
        (
            ["<div>a</div><div>b</div>", "<div>a</div><div>c</div>"],
            "<div>#fixed</><div>#slot</>",
        ),
        (
            ["<div>a</div><div>b</div>", "<div>c</div><div>d</div><div>e</div>"],
            "(<div>#slot</>)*",
        ),
    ],
)
def test_mismatches_become_slots_optionals_and_repeats(pages, expected):
    assert str(infer_wrapper(*pages)) == f"<page>{expected}</>"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from("<div> </div> <p> <li> <td> <h1> a bb".split())).map(
            "".join
        ),
        min_size=1,
    )
)
def test_wrapper_preserves_total_character_count(pages):
    n_chars = sum(
        len(block.text) for page in pages for block in parse_page(page).texts()
    )
    assert sum(pattern.chars for pattern in infer_wrapper(*pages).walk()) == n_chars


def patterns_to_regex(patterns: list[Pattern]) -> str:
    """Convert sibling patterns to a regular expression over token streams."""
    groups = []
    for pattern in patterns:
        groups.append(
            [*groups.pop(), pattern] if pattern.grouped and groups else [pattern]
        )
    alternations = (
        "|".join(
            f"<{re.escape(member.label)}>{patterns_to_regex(member.children)}</>"
            for member in group
        )
        for group in groups
    )
    quantifiers = (
        (
            "*"
            if len(group) > 1
            else ("", "?", "+", "*")[group[0].optional + 2 * group[0].repeated]
        )
        for group in groups
    )
    return "".join(
        f"(?:{alternation}){quantifier}"
        for alternation, quantifier in zip(alternations, quantifiers)
    )


def token_stream(block) -> str:
    return f"<{block.label}>{''.join(map(token_stream, block.children))}</>"


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from("<div> </div> <p> <li> <td> <h1> a bb".split())).map(
            "".join
        ),
        min_size=1,
    )
)
def test_wrapper_regex_matches_all_input_pages(pages):
    compiled = re.compile(patterns_to_regex([infer_wrapper(*pages)]))
    assert all(compiled.fullmatch(token_stream(parse_page(page))) for page in pages)


def encode_as_letters(n: int) -> str:
    return "q" + "".join(chr(ord("a") + int(digit)) for digit in str(n))


@pytest.mark.parametrize(("n_templates", "n_pages"), [(500, 1_000), (2, 2_200)])
def test_preserves_all_patterns_for_host_with_many_templates_or_element_ids(
    narrow_spark, n_templates, n_pages
):
    def render_page(n: int) -> str:
        body = f'<div><h1>Title {n}</h1><p id="{encode_as_letters(n)}">Text {n}</div>'
        return f'<div class="{encode_as_letters(n % n_templates)}"><div><p class="small">{_TERMS_BOILERPLATE[:129]}</div>{body}</div>'

    rows = [(n, "http://a.test", render_page(n)) for n in range(n_pages)]
    wrappers_df = infer_wrappers(table(narrow_spark, rows, PAGES_SCHEMA))
    extra_rows = [
        rows[0],
        (n_pages, "http://a.test", render_page(n_pages)),
        (-1, "http://a.test", None),
        (-2, None, "alone"),
    ]
    actual = to_sorted_rows(
        extract_main_text(
            table(narrow_spark, rows + extra_rows, PAGES_SCHEMA), wrappers_df
        ),
        "page_id",
        "text",
    )
    assert actual == [
        (-2, "alone"),
        (-1, ""),
        *((n, f"Title {n}\n\nText {n}") for n in (0, *range(n_pages + 1))),
    ]
    patterns_per_wrapper = [
        list(Pattern.loads(wrapper).walk())
        for _, wrapper in to_sorted_rows(wrappers_df)
    ]
    n_chars = sum(
        len(block.text) for *_, page in rows for block in parse_page(page).texts()
    )
    assert (
        sum(
            pattern.chars
            for wrapper_patterns in patterns_per_wrapper
            for pattern in wrapper_patterns
        )
        == n_chars
    )
    assert max(map(len, patterns_per_wrapper)) < 20


@pytest.mark.parametrize("session", ["spark", "narrow_spark"])
def test_extracts_articles_across_site_templates(request, session, tmp_path):
    articles = [
        (f"https://{site}.test/{n}", *make_article(site, n))
        for site in _SITE_TEMPLATES
        for n in range(8)
    ]
    pages = [
        (page_id, url, markup) for page_id, (url, markup, _) in enumerate(articles)
    ]
    actual = to_sorted_rows(
        page_texts(
            request.getfixturevalue(session),
            write_input_tables(tmp_path, pages=(pages, PAGES_SCHEMA)),
        )
    )
    assert actual == [
        (page_id, url, text, len(text))
        for page_id, (url, _, text) in enumerate(articles)
    ]


@pytest.mark.parametrize("n_names", [20, 2_200])
def test_extracted_text_is_independent_of_element_id_cardinality(spark, n_names):
    markup = '<article><h1>Title {0}</h1><div><p id="{1}">Text {0}</div>{2}<div>Thanks for reading</div></article>'
    photos = [
        "<div><figure>Photo {0}</figure></div>".format(n) * (n % 2)
        for n in range(2_200)
    ]
    rows = [
        (n, "http://a.test", markup.format(n, encode_as_letters(n % n_names), photo))
        for n, photo in enumerate(photos)
    ]
    expected = [
        (n, f"Title {n}\n\nText {n}" + f"\n\nPhoto {n}" * (n % 2)) for n in range(2_200)
    ]
    assert (
        to_sorted_rows(
            extract_main_text(table(spark, rows, PAGES_SCHEMA)), "page_id", "text"
        )
        == expected
    )


def test_removing_unmarked_boilerplate_requires_wrapper(spark):
    wrappers_df = infer_wrappers(
        table(
            spark,
            [(n, "http://A.test:80/", make_article("bare", n)[0]) for n in range(4)],
            PAGES_SCHEMA,
        )
    )
    markup, text = make_article("bare", 8)
    new_pages_df = table(
        spark,
        [(1, "https://a.test/new", markup), (2, "https://unknown.test", markup)],
        PAGES_SCHEMA,
    )
    (_, with_wrapper), (_, without_wrapper) = to_sorted_rows(
        extract_main_text(new_pages_df, wrappers_df), "page_id", "text"
    )
    assert with_wrapper == text and "accept its terms" in without_wrapper


def test_text_shared_only_by_duplicate_articles_is_not_boilerplate(spark):
    bodies = ["<p>same<blockquote>quoted"] * 2 + [f"<p>text {n}" for n in range(3)]
    pages_df = table(
        spark,
        [(n, "http://a.test", f"<article>{body}") for n, body in enumerate(bodies)],
        PAGES_SCHEMA,
    )
    assert (
        to_sorted_rows(extract_main_text(pages_df), "text")[:2]
        == [("same\n\nquoted",)] * 2
    )


def test_returns_text_for_every_edge_case_page(spark):
    long_text = " ".join(generate_text(0, 300_000).split())
    cases = [
        (None, None, "<p>no id &amp;&#x41;&nbsp; 1 < 2", "no id &A 1 < 2"),
        (1, "http://a.test", None, ""),
        (
            2,
            "http://a.test",
            "<nav>Home</nav><article></article><footer>Legal</footer><!-- open",
            "",
        ),
        *[
            (
                3,
                "http://b.test",
                "<article><h1>Copy</h1><div>twice</div></article>",
                "Copy\n\ntwice",
            )
        ]
        * 2,
        (4, "no url", "<div>" * 5_000 + "deep" + "</p>" * 9 + "<script>open", "deep"),
        (5, "http://c.test", f'<p title="a > b">{long_text}', long_text),
        (6, "http://d.test", "<div><p>one</div><div><p>two</div>", "one\n\ntwo"),
        (7, "http://e.test", "<blockquote>a" * 5_000, "\n\n".join("a" * 5_000)),
    ]
    result_df = extract_main_text(
        table(spark, [case[:3] for case in cases], PAGES_SCHEMA, "host text wrapper")
    )
    assert to_sorted_rows(result_df, "page_id", "text") == [
        (case[0], case[3]) for case in cases
    ]
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).isEmpty()
