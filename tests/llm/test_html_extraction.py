"""Tests for block parsing, suffix arrays and text extraction with and without semantic markup."""

from __future__ import annotations

import html
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import prose, read_columns
from tests.rows import collect_sorted_rows
from tillhouse.llm import html_extraction, queries
from tillhouse.llm.html_blocks import parse_text_blocks
from tillhouse.llm.html_extraction import (
    RepetitionThresholds,
    extract_main_text,
    extract_host_texts,
)
from tillhouse.llm.suffix_array import pages_sharing, build_suffix_array
from tillhouse.runtime import create_local_dataframe

NOTICE = "We store crumbs on your device to serve you better"
QUOTE = "A saying that several of the articles happen to quote"


def extract(*pages: str) -> list[str]:
    return extract_host_texts(
        [parse_text_blocks(page) for page in pages], RepetitionThresholds()
    )


def make_non_semantic_page(page_id: int, paragraphs: list[str]) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    return (
        f"<div class=a><div>Home News Sport Weather</div><div>{NOTICE}</div></div>"
        f"<div class=b><p>{'<p>'.join(paragraphs)}</div>"
        f"<div class=c>Offer {page_id % 3} of the week is not to be missed</div>"
        f"<div class=d>Page {page_id} was printed by the Example Gazette and its partners</div>"
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_matches_naive_sort(tokens):
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens, int)).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=12), min_size=1, max_size=5))
def test_substring_is_counted_once_per_page(pages):
    pages = [f"{page}{page_id}" for page_id, page in enumerate(pages)]
    stream = "".join(pages)
    page_ids = np.repeat(range(len(pages)), list(map(len, pages)))
    actual = pages_sharing(np.array(list(map(ord, stream))), page_ids, 3)
    expected = [
        sum(stream[i : i + 3] in page for page in pages) for i in range(len(stream))
    ]
    assert actual.tolist() == [max(count, 1) for count in expected]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<h1> A\n b&nbsp;</h1><p>c<b>d</b> &amp;lt; &#233;<br>e<p><p>f",
            "A b\ncd &lt; é\ne\nf",
        ),
        (
            "<title>t</title><style>p{}</style>a<script>'</p>x'</script>b<!-- c -->",
            "ab",
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><footer>f</footer>",
            "a",
        ),
        (
            "<p>a</p><form>f<button>b</button></form><div hidden>h</div><p class=cookie-note>c",
            "a",
        ),
        (
            "<li><a href=/>Home</a></li><a name=x><p>See <a href=/a>this</a> page",
            "See this page",
        ),
        (
            "x<article><header><h1>a</h1></header><p>b<div class=ad>c</div></article>y",
            "a\nb",
        ),
        ("<article>a</article><div id=comments><article>reply</article></div>", "a"),
        (
            "<form><div class='with-sidebar sidebar-left'><main>a</main></div></form>",
            "a",
        ),
        ("<table><tr><td>a<td>b</table>", "a\nb"),
        ("<div id=header>h</div><noframes>n</noframes><noembed>n</noembed><p>a", "a"),
        ("<div><a href=/><p>Home</a></p><p>a</p><p>b</div>", "a\nb"),
        ("<p>a<!-->b<!-- c --!>d<!-- cut off <p>e", "abd"),
        ("<p>a < b</p><img src='cut off", "a < b"),
        ("<p>a<span hidden>x<p>b", "a\nb"),
        ("<article>a<span hidden>x</article>y", "a"),
        ("<body style='display: none'><p>a<p style='Visibility: hidden'>x", "a"),
        ("<p style='backface-visibility: hidden'>a", "a"),
        (
            "<main><p>a <span class=ad>x</span> b</p><ins class=adsbygoogle>y</ins></main>",
            "a b",
        ),
        ("<main>a <a class=sponsored href=/>b</a></main>", "a b"),
        (
            "<article><p>a</p><article itemprop=comment><p>reply</p></article></article>",
            "a",
        ),
        (
            "<article><h2 id=related-work>a</h2><p id=3ad9>b<p class=css-ad1f>c",
            "a\nb\nc",
        ),
        ("<article><p>a<div id=ad2>x</div><div class=topBanner>y</div></article>", "a"),
    ],
)
def test_single_page_is_extracted_using_markup(page, text):
    assert extract(page) == [text]


@pytest.mark.parametrize("unit", ["<a ", "</", "<!--", "<!-- >", "<?", "<![", "<!x"])
def test_repeated_unterminated_markup_parses_in_linear_time(unit):
    # The malformed pages are synthetic test data.
    start_time = time.monotonic()
    assert extract(f"<p>a{unit * 100_000}") == ["a"]
    assert time.monotonic() - start_time < 20


def test_numeric_character_references_allow_any_number_of_digits():
    zeros = "0" * 10_000
    assert extract(f"&#{zeros}65; &#1{zeros}; &#{zeros};") == ["A \ufffd \ufffd"]


@pytest.mark.parametrize("group_pages", [1000, 30])
def test_detects_template_by_repetition_alone_even_when_host_is_split(
    spark, group_pages
):
    rng = random.Random(0)
    articles = [
        [prose(rng, 30), prose(rng, 40), *[QUOTE][: n % 4 == 0]] for n in range(300)
    ]
    articles[7] = articles[8]
    rows = [
        (n, f"http://a.example/{n}", make_non_semantic_page(n, paragraphs))
        for n, paragraphs in enumerate(articles)
    ]
    rows.append(
        (
            300,
            "http://b.example/",
            f"<div class=a><div>{NOTICE}</div></div><p>Elsewhere",
        )
    )
    pages = create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(4)
    actual = collect_sorted_rows(
        extract_main_text(pages, group_pages=group_pages), "page_id", "text"
    )
    assert actual == list(
        enumerate([*map("\n".join, articles), f"{NOTICE}\nElsewhere"])
    )


def extract_host(spark, pages: list[str], **options) -> list[str]:
    rows = [
        (page_id, f"http://a.example/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    pages_df = create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).repartition(4)
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df, **options), "page_id", "text"
        )
    ]


@pytest.mark.parametrize("group_pages", [1000, 8, 1])
def test_removes_rare_boilerplate_for_any_group_size(spark, group_pages):
    rng = random.Random(3)
    adverts = [prose(rng, 12) for _ in range(40)]
    articles = [[prose(rng, 40), *[QUOTE][: n % 4 == 0]] for n in range(80)]
    pages = [
        f"{make_non_semantic_page(n, paragraphs)}<div class=e>{adverts[n // 2]}</div>"
        for n, paragraphs in enumerate(articles)
    ]
    pages, articles = pages + pages[:1] * 9, articles + articles[:1] * 9
    actual = extract_host(spark, pages, group_pages=group_pages)
    assert actual == extract(*pages) == list(map("\n".join, articles))


def test_large_pages_are_rebatched_by_byte_size():
    batches = [
        pa.record_batch({"size": sizes}) for sizes in ([4, 4], [4, 30], [1, 9, 2, 3])
    ]
    groups = [
        group["size"].to_pylist()
        for group in html_extraction._rebatch_by_bytes(batches, 10)
    ]
    assert groups == [[4, 4, 4], [30], [1, 9, 2], [3]]


@pytest.mark.parametrize("most_bytes", [1, 1500, 1 << 40])
def test_group_byte_limit_does_not_affect_extracted_text(
    spark, monkeypatch, most_bytes
):
    monkeypatch.setattr(html_extraction, "_MOST_GROUP_BYTES", most_bytes)
    rng = random.Random(4)
    articles = [[prose(rng, 40), *[QUOTE][: n % 5]] for n in range(40)]
    pages = [
        f"<article><p>{'<p>'.join(paragraphs)}<p>{NOTICE}</article>"
        for paragraphs in articles
    ]
    assert extract_host(spark, pages) == list(map("\n".join, articles))


def test_large_corpus_is_counted_in_multiple_passes_with_same_output(
    spark, monkeypatch
):
    rng = random.Random(5)
    adverts = [prose(rng, 12) for _ in range(30)]
    articles = [prose(rng, 200) for _ in range(60)]
    pages = [
        f"{make_non_semantic_page(n, [article])}<div class=e>{adverts[n // 2]}</div>"
        for n, article in enumerate(articles)
    ]
    original_map_groups = html_extraction.map_groups
    shuffled_bytes = []

    def map_groups_spy(df, order, *args):
        if order == ["bucket"]:
            shuffled_bytes.append(df.selectExpr("sum(length(hashes))").first()[0])
        return original_map_groups(df, order, *args)

    monkeypatch.setattr(html_extraction, "map_groups", map_groups_spy)
    monkeypatch.setattr(html_extraction, "_LEAST_WAVE_BYTES", 1)
    assert (
        extract_host(spark, pages + pages[:9], group_pages=8) == articles + articles[:9]
    )
    assert max(shuffled_bytes) < sum(shuffled_bytes) / 3


def test_removes_only_host_wide_boilerplate_inside_articles():
    rng = random.Random(1)
    articles = [[prose(rng, 40), *[QUOTE][: n % 2]] for n in range(10)]
    pages = (
        f"<article><p>{'<p>'.join(paragraphs)}<p>{NOTICE}</article>"
        for paragraphs in articles
    )
    assert extract(*pages) == list(map("\n".join, articles))


@pytest.mark.parametrize("tag", ["article", "div"])
def test_duplicate_and_near_duplicate_pages_keep_their_text(tag):
    text = prose(random.Random(2), 200)
    versions = [f"{text} {number // 2}" for number in range(16)]
    assert (
        extract(*(f"<{tag}><p>{version}</{tag}>" for version in versions)) == versions
    )


def test_extracts_article_text_from_sample_pages(spark, medium_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_columns(medium_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(queries.page_texts(spark, medium_dir)) == sorted(
        expected
    )


def test_returns_one_row_per_edge_case_page(spark, odd_corpus, empty_corpus):
    *short_rows, long_row = collect_sorted_rows(
        queries.page_texts(spark, odd_corpus), "page_id", "text"
    )
    assert short_rows == [
        (None, ""),
        (1, ""),
        (2, "No address"),
        (3, "A\nB<"),
        (3, "Same text"),
        (3, "Same text"),
    ]
    assert len(long_row[1].split()) == 60_000
    assert queries.page_texts(spark, empty_corpus).isEmpty()
