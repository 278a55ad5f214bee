"""Tests for main-text extraction on synthetic sites, and the suffix array against a naive sort."""

import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm import queries
from tallywatch.llm.html_blocks import FURNITURE, extract_blocks
from tallywatch.llm.html_extraction import extract_main_text
from tallywatch.llm.suffix_array import build_suffix_array
from tests.llm.corpora import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, rows

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, pages, **options):
    values = [(page_id, url, html) for page_id, (url, html) in enumerate(pages)]
    result = extract_main_text(spark.createDataFrame(values, PAGE_SCHEMA), **options)
    return [text for _, text in sorted(rows(result, "page_id", "text"))]


def make_non_semantic_page(paragraphs, header, footer):
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f'<div class="a">{header}</div><div class="b">{body}</div><div class="c">{footer}</div>'


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_sorts_all_suffixes(tokens):
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens, np.uint64)).tolist() == expected


@pytest.mark.parametrize("shard_bytes", [500, 1 << 20])
def test_detects_template_from_repetition_regardless_of_shard_size(spark, shard_bytes):
    articles = [[generate_text((page, k), 30) for k in range(2)] for page in range(12)]
    articles[5].append(articles[0][0])
    site = [
        (
            f"https://Site.test/{page}",
            make_non_semantic_page(
                article, generate_text(0, 9), generate_text(page // 2 + 1, 9)
            ),
        )
        for page, article in enumerate(articles)
    ]
    other_host_page = (
        "http://other.test/",
        make_non_semantic_page([generate_text("other", 30)], generate_text(0, 9), ""),
    )
    expected = [
        "\n".join(article)
        for article in [*articles, [generate_text(0, 9), generate_text("other", 30)]]
    ]
    assert (
        extract_texts(spark, [*site, other_host_page], shard_bytes=shard_bytes)
        == expected
    )


@pytest.mark.parametrize("shard_bytes", [500, 1 << 20])
def test_removes_prose_only_if_present_in_every_distinct_article(spark, shard_bytes):
    promo = generate_text("plug", 8)
    quote = generate_text("quote", 8)
    articles = [[generate_text(page, 30), *[quote][:page]] for page in range(6)]
    site = [
        ("//a.test/", f"<article><p>{'<p>'.join([*article, promo])}</article>")
        for article in articles
    ]
    mirror = [("//b.test/", f"<article><p>{quote}</article>")] * 6
    expected = ["\n".join(article) for article in articles] + [quote] * 6
    assert extract_texts(spark, site + mirror, shard_bytes=shard_bytes) == expected


@pytest.mark.parametrize("shard_bytes", [1500, 1 << 20])
def test_removes_notice_in_nearly_all_articles_counting_duplicates_once(
    spark, shard_bytes
):
    def make_page(host, paragraphs, menu=""):
        return (
            f"//{host}.test/",
            f"<nav>{menu}</nav><main><p>{'<p>'.join(paragraphs)}</main>",
        )

    notice = generate_text("notice", 8)
    quote = generate_text("quote", 8)
    bodies = [generate_text(index, 30) for index in range(40)]
    cases = [(make_page("a", [body, notice]), body) for body in bodies[:6]]
    cases += [
        (make_page("a", ["Not found"], index), "Not found") for index in range(20)
    ]
    for host in range(30):
        notice_count = 34 - host % 2
        for index, body in enumerate(bodies):
            paragraphs = [body, notice] if index < notice_count else [body]
            cases.append(
                (
                    make_page(host, paragraphs),
                    body if notice_count == 34 else "\n".join(paragraphs),
                )
            )
    for index, body in enumerate(bodies[:2] * 30):
        cases.append((make_page("b", [body, quote], index), f"{body}\n{quote}"))
    cases += [(make_page("b", [body]), body) for body in bodies[2:6]]
    pages, expected = zip(*cases)
    assert extract_texts(spark, pages, shard_bytes=shard_bytes) == list(expected)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("a &amp;lt; b&nbsp; \n <b>c</b>d &#233; 1 < 2", ["a &lt; b cd é 1 < 2"]),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p title="a > b">one<p><b>two<br>three</div><script>cut off',
            ["one", "two", "three"],
        ),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>f</footer>",
            ["a"],
        ),
        (
            '<p class="cookie-notice">c<p class="lead">a<div id="comments"><p>c</div>',
            ["a"],
        ),
        (
            "x<article><header><h1>t</h1></header><p>a<div hidden>h</div></article>y",
            ["t", "a"],
        ),
        (
            '<main><p>a</p><div class="comments"><article>c</article></div></main>y',
            ["a"],
        ),
        ('<form><div class="with-sidebar"><h1>t</h1><p>a</div></form>', ["t", "a"]),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div><p>see <a>this</a>",
            ["see this"],
        ),
        ("<div>" * 5000 + "deep&#" + "9" * 5000, ["deep�"]),
    ],
    ids=range(10),
)
def test_detects_boilerplate_from_markup(html, expected):
    assert [
        block.text for block in extract_blocks(html) if block.declared != FURNITURE
    ] == expected


def test_preserves_rows_for_null_empty_long_and_duplicate_pages(spark):
    values = [(1, None, None), (2, "no url", ""), (None, "//a.test", "<p></p>")]
    values += [
        (3, "//b.test", f"<p>{LONG_TEXT}"),
        *[(4, "//c.test", generate_text(4, 20))] * 2,
    ]
    pages = with_conflicting_columns(spark.createDataFrame(values, PAGE_SCHEMA))
    expected = [
        (1, ""),
        (2, ""),
        (None, ""),
        (3, LONG_TEXT),
        *[(4, generate_text(4, 20))] * 2,
    ]
    assert_same_rows(rows(extract_main_text(pages), "page_id", "text"), expected)
    assert extract_texts(spark, []) == []


def test_query_extracts_article_from_every_sample_page(spark, sample_export):
    def extract_article(html):
        inner_html = html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = rows(
        queries.read_corpus(spark, sample_export, "pages"), "page_id", "url", "html"
    )
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    actual = rows(
        queries.html_extraction(spark, sample_export),
        "page_id",
        "url",
        "text",
        "n_chars",
    )
    assert_same_rows(actual, expected)
