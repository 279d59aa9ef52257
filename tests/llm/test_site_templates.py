"""Tests for main-text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwharf.llm.page_text import Page
from feedwharf.llm.site_templates import extract_main_text
from tests.llm.support import generate_words, with_conflicting_columns
from tests.support.builders import create_df
from tests.support.compare import assert_same_rows

SCHEMA = "page_id bigint, url string, html string"

# No tag or class name in this markup distinguishes the boilerplate from the article.
UNMARKED_PAGE_TEMPLATE = (
    '<div class="a1"><a href="/{n}">Home</a> <a>Shop</a></div><div class="a2">Offer number {offer}</div>'
    "<div><p>{text}</p>{shared}<p>Thanks for reading</p></div><div>All rights reserved</div>"
)


def extract_page_texts(spark, pages):
    result_df = extract_main_text(
        create_df(spark, [(n, *page) for n, page in enumerate(pages)], SCHEMA)
    )
    return [row.text for row in result_df.orderBy("page_id").collect()]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F34E; &amp;lt;</p>",
            "a&b <i> é\U0001f34e &lt;",
        ),
        (
            "<P>un<B>brok</B>en<br>line<p>next\n\t block<li>x<li>y",
            "unbroken line next block x y",
        ),
        (
            '<script>a="</p>"</script><style>p{}</style><title>t</title><!-- <p>c --><?x?>kept',
            "kept",
        ),
        (
            '<p title="a>b" data-x=\'>\'>1 < 2 <3</p></div></b><img alt="x"><p>cut <a href="',
            "1 < 2 <3 cut",
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>s</aside><form>f</form><footer>f</footer>",
            "text",
        ),
        (
            '<p class="loaded">a<span hidden>b</span></p><div id="cookieBar">c</div><p style="display: none">d',
            "a",
        ),
        (
            "<p>outside</p><article><header><h1>Title</h1></header><p>a<div class=ad>b</div>c</article>",
            "Title a c",
        ),
        (
            '<div class="has-sidebar"><form><article><p>wrapped</article></form></div>',
            "wrapped",
        ),
        (
            '<article><h1>T</h1><div id="comments"><article>a far longer comment</article></div></article>',
            "T",
        ),
        (
            '<div><h1>T</h1><p>own text</div><div id="comments"><article>a comment</article></div>',
            "T own text",
        ),
        (
            "<div><h1>T</h1><p>its own text</div><aside><article>teaser</article></aside>",
            "T its own text",
        ),
        (
            "<div><a>Home</a> | <a>Shop</a></div><p>See <b><a>one</a> <a>two</a></b>.",
            "See one two.",
        ),
        (
            '<div class="header"><h1>Site</h1></div><div class="post-header"><h1>T</h1></div><p>its text',
            "T its text",
        ),
        ("<div>elsewhere</div><main><p>inside</main>", "inside"),
        (
            "<main><div><h1>T</h1><p>a long lead</p></div><div><p>the rest</div></main>",
            "T a long lead the rest",
        ),
        (
            '<svg/><p>after an icon<script src="a"/><p>and a script',
            "after an icon and a script",
        ),
    ],
)
def test_extracts_article_text_from_single_page(markup, text):
    assert Page(markup).article_text() == text


@settings(database=None, deadline=None, derandomize=True, max_examples=200)
@given(
    paragraphs=st.lists(st.text("ab<>&;\"' \n#é"), max_size=5),
    noise=st.text("<>/!-='\" apb"),
)
def test_parser_round_trips_escaped_text_and_tolerates_malformed_markup(
    paragraphs, noise
):
    markup = "".join(f"<p>{html.escape(paragraph)}" for paragraph in paragraphs)
    assert Page(f"<nav>n</nav><article>{markup}").article_text() == " ".join(
        " ".join(paragraphs).split()
    )
    assert len(Page(noise).article_text()) <= len(noise)


@pytest.mark.parametrize(
    "opening",
    ["<div>x", "<b>x", "<a ", "<!--", "<article><h1>x</h1><div class=ad>y</div>"],
)
def test_deeply_nested_or_unclosed_markup_does_not_overflow_stack_or_hang(opening):
    assert "<" not in Page(opening * 20_000).article_text()


def test_detects_unmarked_boilerplate_by_frequency(
    spark, no_broadcasts, all_partitions
):
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, 30)) for _ in range(24)]
    shared = ["<p>A line that articles share</p>" * (n % 4 == 0) for n in range(24)]
    markup = [
        UNMARKED_PAGE_TEMPLATE.format(n=n, offer=n % 3, text=text, shared=shared[n])
        for n, text in enumerate(texts)
    ]
    actual = extract_page_texts(
        spark,
        [
            *(("https://Site.test/", page) for page in markup),
            ("https://other.test/", markup[1]),
        ],
    )
    assert actual[:24] == [
        text + " A line that articles share" * bool(line)
        for text, line in zip(texts, shared)
    ]
    assert (
        actual[24]
        == f"Offer number 1 {texts[1]} Thanks for reading All rights reserved"
    )


def test_removes_boilerplate_from_small_section_of_large_host(spark):
    section = '<div class="a3">More on gardens</div><p>A line that articles share</p>'
    pages = [
        (
            "https://large.test/",
            f"<p>The own words of article {n}</p>{section * (n < 4)}",
        )
        for n in range(600)
    ]
    expected = [
        f"The own words of article {n}" + " A line that articles share" * (n < 4)
        for n in range(600)
    ]
    assert extract_page_texts(spark, pages) == expected


def test_preserves_text_of_duplicate_and_near_duplicate_articles(spark):
    body = " ".join(generate_words(random.Random(2), 200))
    duplicates = [
        ("http://a.test", f'<div class="ad">{n}</div><div class="x"><p>short</p></div>')
        for n in range(9)
    ]
    near_duplicates = [
        ("http://b.test", f"<article><p>{body}<p>version {n}</article>")
        for n in range(9)
    ]
    unmarked = [
        ("http://c.test", f'<div class="x"><p>{body}</div><p>version {n}')
        for n in range(9)
    ]
    assert extract_page_texts(spark, duplicates + near_duplicates + unmarked) == 9 * [
        "short"
    ] + 2 * [f"{body} version {n}" for n in range(9)]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "u", "<p>\U0001f34e" * 100_000),
        (3, "u", None),
        (None, "u", "x"),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(create_df(spark, rows, SCHEMA))
    )
    long_text = " ".join("\U0001f34e" * 100_000)
    assert_same_rows(
        result_df,
        [(1, None, "", 0, 0), (2, "", "", 0, 0), (3, "u", long_text, 199_999, 0)],
    )
    assert extract_main_text(create_df(spark, [], SCHEMA)).count() == 0
