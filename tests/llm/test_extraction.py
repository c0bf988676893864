"""Tests for article extraction, using synthetic pages."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rulesift.llm import extract_main_text, extraction
from rulesift.llm.alignment import aligned_positions
from rulesift.llm.html_lines import extract_visible_lines
from rulesift.sources.tables import create_local_table
from tests.llm.samples import generate_prose, with_clashing_columns
from tests.tables import has_same_rows, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


@cache
def longest_common(a, b):
    if not a or not b:
        return 0
    if a[0] == b[0]:
        return 1 + longest_common(a[1:], b[1:])
    return max(longest_common(a[1:], b), longest_common(a, b[1:]))


@settings(deadline=None, max_examples=300)
@given(st.text("abcd", max_size=12), st.text("abce", max_size=12))
def test_alignment_is_longest_common_subsequence(left, right):
    positions = aligned_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == longest_common(
        left, right
    )
    assert all(left[position] in right_iter for position in positions)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<p>a <b>b</b>c\n d<p>e<br>f", ["a bc d", "e", "f"]),
        ("<p>&amp;lt; &#233;&#x1F600;&nbsp;&copy 1 < 2", ["&lt; é😀 © 1 < 2"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->y',
            ["y"],
        ),
        (
            '<div hidden>x</div><p title="a>b">y <button>z</button>.</div></span>',
            ["y ."],
        ),
        ("<![odd]><p>x&#" + "9" * 5000 + ";", ["x�"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["blocks", "references", "invisible", "inline", "malformed", "nested"],
)
def test_extracts_visible_lines(html, lines):
    assert [line.text for line in extract_visible_lines(html)] == lines


def make_unmarked_page(template, article):
    """Build a page with no semantic markup to distinguish the article from boilerplate."""
    lines = [
        *(f"{template} menu {n}" for n in range(4)),
        *article,
        f"{template} imprint",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def test_diffing_alone_removes_templates_regardless_of_range_boundaries(
    spark, monkeypatch
):
    rng, pages, expected = random.Random(1), [], []
    for page_id in range(240):
        host = "big" if page_id % 3 else f"small{page_id % 4}"
        template = page_id // 12 % 2
        article = [generate_prose(rng, 30) for _ in range(rng.randint(1, 5))]
        url = f"https://{host}.example/{page_id // 80}/{page_id:03d}"
        pages.append((page_id, url, make_unmarked_page(f"{host} {template}", article)))
        expected.append((page_id, "\n".join(article), 5, 0))
    baseline = extract_main_text(
        create_local_table(spark, pages, PAGES_SCHEMA), use_markup=False, reach=4
    )
    assert has_same_rows(
        baseline.select("page_id", "text", "n_shared_lines", "n_marked_lines"), expected
    )
    monkeypatch.setattr(extraction, "_REACHES_PER_RANGE", 3)
    partitioned = extract_main_text(
        create_local_table(spark, pages[::-1], PAGES_SCHEMA), use_markup=False, reach=4
    )
    assert collect_sorted_tuples(partitioned) == collect_sorted_tuples(baseline)


def test_partner_is_nearest_non_duplicate_page_on_same_host(spark):
    article = [generate_prose(random.Random(1), 60)]
    other_article = [generate_prose(random.Random(2), 60)]
    pages = [
        (1, "http://a.example/blog/1", make_unmarked_page("a", ["Far away."])),
        (2, "http://a.example/news/1", make_unmarked_page("a", article)),
        (
            3,
            "https://A.example/news/1?print",
            make_unmarked_page("a", [*article, "Printed."]),
        ),
        (4, "http://a.example/news/2", make_unmarked_page("a", other_article)),
        (5, "http://b.example/news/1", make_unmarked_page("a", other_article)),
    ]
    texts = extract_main_text(create_local_table(spark, pages, PAGES_SCHEMA))
    rows_by_id = {row.page_id: row for row in texts.collect()}
    assert [rows_by_id[page_id].partner_id for page_id in (2, 3, 5)] == [4, 4, None]
    assert (
        rows_by_id[2].text == article[0]
        and rows_by_id[3].text == f"{article[0]}\nPrinted."
    )


@pytest.mark.parametrize(
    "stamp", [[], ["Seen {} times."]], ids=["copies", "near copies"]
)
def test_consecutive_duplicates_are_compared_with_a_distinct_page(
    spark, monkeypatch, stamp
):
    rng, pages, expected = random.Random(3), [], []
    for host, run_lengths in {
        "a": [600, 1],
        "b": [1, 8, 1, 1, 40, 7],
        "c": [1, 300],
    }.items():
        for run_index, run_length in enumerate(run_lengths):
            paragraphs = [generate_prose(rng, 40), generate_prose(rng, 40)]
            for copy_index in range(run_length):
                article = [*paragraphs, *(line.format(len(pages)) for line in stamp)]
                url = f"http://{host}.example/{run_index}?visit={copy_index}"
                expected.append((len(pages), "\n".join(article)))
                pages.append((len(pages), url, make_unmarked_page(host, article)))
    pages_df = create_local_table(spark, pages, PAGES_SCHEMA)
    baseline = extract_main_text(pages_df)
    assert has_same_rows(baseline.select("page_id", "text"), expected)
    monkeypatch.setattr(extraction, "_REACHES_PER_RANGE", 3)
    assert collect_sorted_tuples(
        extract_main_text(pages_df, reach=2)
    ) == collect_sorted_tuples(baseline)


def test_short_articles_in_large_template_are_not_treated_as_duplicates(spark):
    rng = random.Random(4)
    boilerplate = [generate_prose(rng, 60) for _ in range(8)]
    articles = [generate_prose(rng, 30) for _ in range(60)]
    articles[20:50] = [articles[20]] * 30
    pages = [
        (
            page_id,
            f"http://a.example/{page_id:02d}",
            make_unmarked_page("a", [article, *boilerplate]),
        )
        for page_id, article in enumerate(articles)
    ]
    texts = extract_main_text(create_local_table(spark, pages, PAGES_SCHEMA), reach=1)
    assert has_same_rows(texts.select("page_id", "text"), list(enumerate(articles)))


def test_markup_keeps_shared_passages_and_drops_page_specific_boilerplate(spark):
    def make_marked_page(n):
        return f"""<body class="has-sidebar"><header>Site</header><div class="x">Advert {n}</div>
            <article><h1>Title {n}</h1><p>A passage in both.<div>Print this</div>
            <aside>See also {n}</aside><p>Own words {n}.</article>
            <section id="comments"><article><p>Comment {n}</article></section><form>Q {n}</form>"""

    pages = create_local_table(
        spark,
        [(n, f"http://a.example/{n}", make_marked_page(n)) for n in (1, 2)],
        PAGES_SCHEMA,
    )
    assert collect_sorted_tuples(extract_main_text(pages), "text") == [
        (f"Title {n}\nA passage in both.\nOwn words {n}.",) for n in (1, 2)
    ]


def test_extraction_handles_edge_cases(spark):
    long_article = [f"Line {n} 😀" for n in range(50_000)]
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (
            None,
            None,
            "<nav>menu</nav><p><a>Next</a><p>No <a>address</a>.",
            "No address.",
        ),
        (3, "not a url", "Bare text", "Bare text"),
        (4, "http://b.example/", "<p>Twice.", "Twice."),
        (4, "http://b.example/", "<p>Twice.", "Twice."),
        (5, "http://a.example/3", "<p>".join(long_article), "\n".join(long_article)),
    ]
    pages = with_clashing_columns(
        create_local_table(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert has_same_rows(
        extract_main_text(pages).select("page_id", "url", "text", "n_chars"), expected
    )


def test_handles_empty_input(spark):
    assert extract_main_text(create_local_table(spark, [], PAGES_SCHEMA)).isEmpty()
