"""Tests for main text extraction by page differencing. All pages and URLs are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from techtide.llm import page_differencing, queries
from techtide.llm.common_subsequence import lcs_positions
from techtide.llm.html_lines import Role, read_lines
from techtide.llm.page_differencing import extract_main_text
from tests.comparison import rows
from tests.llm.corpora import (
    add_conflicting_columns,
    random_text,
    read_table_rows,
    table,
)


def pages(spark, records):
    return add_conflicting_columns(
        table(spark, records, "page_id long, url string, html string")
    )


def make_non_semantic_page(section: str, article: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from article text."""
    return f"<div>Welcome to {section}</div><div>{article}</div><div>Imprint of {section}</div>"


@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_finds_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        if left[i] == right[j]:
            return 1 + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1))

    positions = lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[position] in right_iter for position in positions)


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<P>a<b>b</b>\n c<br>d<p>&lt;e&gt; &amp;amp; &#233;",
            ["ab c", "d", "<e> &amp; é"],
        ),
        (
            '<title>t</title><script>"</p>x"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        ('<p title="a > b">1 < 2<img src=x/>!</i></p>', ["1 < 2!"]),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            '<p class="top-ad">buy<p>a<span hidden>h</span><div id=comments><p>c</div>',
            ["a"],
        ),
        ("<p>teaser<article><header><h1>t</h1></header><a>a</a></article>", ["t", "a"]),
        (
            "<div><a>Home</a> | <a>Shop</a></div><div>see <a>this</a></div>",
            ["see this"],
        ),
        ("<form><div>top</div><article><p>a</article></form>", ["a"]),
        (
            '<div class="has-sidebar"><main><p>a<div class=share>s</div></main></div>',
            ["a"],
        ),
        (
            '<div class="main-sidebar-wrap"><article><h1>t</h1><p>a</article>s</div>i',
            ["t", "a"],
        ),
        (
            '<article class="comments-open"><h1>t</h1><div id=comments><p>c</div></article>i',
            ["t"],
        ),
        ("<form><article><p>a<div class=ad><p>buy</div></article></form>", ["a"]),
        (
            "<p>a<div id=comments><article><p>a much longer comment</article></div>",
            ["a"],
        ),
        (
            "<article><p>a</article><aside><article><h1>teaser</h1></article></aside>",
            ["a"],
        ),
        ("<h1>t</h1><p>a<aside><article><h1>teaser</h1></article></aside>", ["t", "a"]),
        ('<pre>a <span class="code-comment"># b</span></pre>', ["a # b"]),
        (f"a&#{'9' * 5000};", ["a\ufffd"]),
        ("a<script>never closed", ["a"]),
        ("a<div " + "<div " * 50_000, ["a"]),
        ("<div>" * 50_000 + "a", ["a"]),
    ],
    ids=range(20),
)
def test_read_lines_separates_candidate_text_from_boilerplate(page, lines):
    assert [
        line.text for line in read_lines(page) if line.role != Role.FURNITURE
    ] == lines


def test_removes_lines_shared_with_nearest_url(spark, monkeypatch):
    monkeypatch.setattr(page_differencing, "BLOCK_PAGES", 5)
    articles = [random_text(n, 12) for n in range(42)]
    records = [
        (
            n,
            f"https://A.example/s{n % 21}/{n}#top",
            make_non_semantic_page(f"s{n % 21}", article),
        )
        for n, article in enumerate(articles)
    ]
    result_df = extract_main_text(pages(spark, records)).drop("url")
    assert rows(result_df) == [
        (n, s, len(s), (n + 21) % 42, 2) for n, s in enumerate(articles)
    ]


def test_preserves_text_for_duplicates_quotations_and_edge_cases(spark):
    long_article_lines = [random_text(n, 10) for n in range(20_000)]
    short_page = make_non_semantic_page("b", "a story")
    long_page = make_non_semantic_page("b", "</div><div>".join(long_article_lines))
    records = [
        (1, "http://b.example/1", short_page),
        (1, "http://b.example/1", short_page),
        (None, "https://b.example:443/1?ref=x", short_page),
        (3, "http://b.example/2", long_page),
        (4, "http://elsewhere.example/1", short_page),
        (
            5,
            "http://c.example/1",
            "<article><p>quote<p>one<div>Print this</div></article>",
        ),
        (
            6,
            "http://c.example/2",
            "<article><p>quote<p>two<div>Print this</div></article>",
        ),
        (7, None, "<p>no address"),
        (8, "http://d.example/", None),
    ]
    assert rows(extract_main_text(pages(spark, records)).select("page_id", "text")) == [
        (None, "a story"),
        (1, "a story"),
        (1, "a story"),
        (3, " ".join(long_article_lines)),
        (4, "Welcome to b a story Imprint of b"),
        (5, "quote one"),
        (6, "quote two"),
        (7, "no address"),
        (8, ""),
    ]


def test_partner_search_skips_duplicate_runs_spanning_blocks(spark):
    count = 2 * page_differencing.BLOCK_PAGES + 7
    article = random_text(1, 80)
    records, expected = [], []
    for n in range(count):
        exact_dup = make_non_semantic_page("b", "a story")
        near_dup = make_non_semantic_page("c", f"{article}<br>visit {n}")
        records.append((3 * n, f"http://b.example/1?ref={n:04}", exact_dup))
        records.append((3 * n + 1, f"http://c.example/1?ref={n:04}", near_dup))
        records.append((3 * n + 2, "http://d.example/1", exact_dup))
        expected.append((3 * n, "a story", -2))
        expected.append((3 * n + 1, f"{article} visit {n}", -1))
        expected.append((3 * n + 2, "Welcome to b a story Imprint of b", None))
    records.append(
        (-2, "http://b.example/2", make_non_semantic_page("b", "other news"))
    )
    records.append(
        (-1, "http://c.example/0", make_non_semantic_page("c", "other news"))
    )
    result_df = extract_main_text(pages(spark, records)).select(
        "page_id", "text", "partner_id"
    )
    assert rows(result_df) == [
        (-2, "other news", 3 * count - 3),
        (-1, "other news", 1),
        *expected,
    ]


def test_partner_search_skips_near_duplicates_with_different_edits(spark, monkeypatch):
    monkeypatch.setattr(page_differencing, "BLOCK_PAGES", 5)
    lines = [random_text(n, 40)[:120].strip() for n in range(14)]

    def make_variant(edited_idx: int) -> str:
        return make_non_semantic_page(
            "b", "<br>".join(s + "!" * (n == edited_idx) for n, s in enumerate(lines))
        )

    records = [
        (n, f"http://b.example/1?v={n:02}", make_variant(n - 1)) for n in range(15)
    ]
    records.append(
        (99, "http://b.example/2", make_non_semantic_page("b", "other news"))
    )
    result_df = extract_main_text(pages(spark, records)).where("page_id = 0")
    assert rows(result_df.select("text", "partner_id")) == [(" ".join(lines), 99)]


def test_distinguishes_short_articles_in_large_template_from_duplicates(spark):
    template = random_text(1, 300)
    long_text = random_text(2, 200)
    short_text, other_text, comment = (random_text(n, 14) for n in (3, 4, 5))
    format_timestamp = (
        "This page was built on 2026-03-{0} at {0}:{0}:{0} in 0.{0} seconds".format
    )
    articles_by_host = {
        "short": [[short_text], [other_text]],
        "tiny": [["a story"], [long_text]],
        "stamped": [
            [short_text, format_timestamp(11)],
            [short_text, format_timestamp(12)],
            [other_text],
        ],
        "edited": [[short_text, comment], [short_text, f"{comment} too"], [other_text]],
        "grown": [[short_text], [short_text, comment], [other_text]],
        "bare": [[short_text], [], [other_text]],
    }
    lines_by_url = {
        f"http://{host}.example/{path}": lines
        for host, articles in articles_by_host.items()
        for path, lines in zip(("1", "20", "21"), articles)
    }
    records = [
        (None, url, make_non_semantic_page(template, "<br>".join(lines_by_url[url])))
        for url in lines_by_url
    ]
    result_df = extract_main_text(pages(spark, records)).select("url", "text")
    assert dict(result_df.collect()) == {
        url: " ".join(lines) for url, lines in lines_by_url.items()
    }


def test_page_texts_query_returns_article_text(spark, small_dir):
    def extract_article(page: str) -> str:
        article_html = page[page.index("<article>") : page.index("</article>")]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = sorted(
        (row["page_id"], extract_article(row["html"]))
        for row in read_table_rows(small_dir, "pages")
    )
    assert (
        rows(queries.page_texts(spark, small_dir).select("page_id", "text")) == expected
    )
