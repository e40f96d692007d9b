"""The sites and user comments in this file are synthetic test data."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest

from sitebeacon.llm.html_tree import parse_page
from sitebeacon.llm.queries import page_main_texts
from sitebeacon.llm.site_templates import extract_main_text, extract_page_text
from tests.llm.corpora import LONG_TEXT, documents
from tests.support import sort_rows, collect_sorted

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_unmarked_page(page_number: int, article: str) -> str:
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    return (
        f"<div class=a{page_number}><p>Welcome to the Daily Example, news since 1901</p></div>"
        f"<div class=b>{article}<div class=c>Buy gadget {page_number % 3} today</div><p>Please tell your friends.</p></div>"
        "<table><tr><td>Imprint<td>All rights reserved</table>"
    )


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("just text", "just text"),
        ("<p>a <b>bo</b>ld\n\t word<br>next<p>last", "a bold word next last"),
        ("<p>one &amp;lt; two &#233;&#x21; &copy</p>", "one &lt; two é! ©"),
        (
            "<title>T</title><script>'</p>'</script><style>p{}</style><!-- <p>x --><p>1 < 2 > 0",
            "1 < 2 > 0",
        ),
        ("<p title='a > b'>kept</p><script>never closed <p>lost", "kept"),
        (
            "<header><h1>Site</h1></header><nav>Menu</nav><p>Body<aside>Side</aside><footer>Foot</footer>",
            "Body",
        ),
        (
            "<p>Teaser</p><article><header><h1>Title</h1></header><p>Body<footer>Tags</footer></article>",
            "Title Body",
        ),
        (
            "<article><p>Short</p></article><div id=comments><article><p>A much longer comment</article></div>",
            "Short",
        ),
        (
            "<main><p>One<div class='adSlot'>Buy</div><p hidden>x</p><form><label>Mail</label></form><p>Two",
            "One Two",
        ),
        (
            "<form><div class='has-sidebar'><h1>Title</h1><p>Body text</p></div></form>",
            "Title Body text",
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><p>See <a href=/b>this</a>.",
            "See this.",
        ),
        (
            "<article><ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table></article>",
            "one two a b c",
        ),
        ("<pre>x = 1 <span class=comment># why</span></pre>", "x = 1 # why"),
        (
            "<div><div><h1>Title</h1></div><div><p>Long body</p></div></div><div class=x>Me</div>",
            "Title Long body",
        ),
        (
            "<section><p>The first and longer part</p></section><section><p>End",
            "The first and longer part End",
        ),
        (
            "<article><p>Story</p><div><h3>2 Comments</h3><p>A much longer remark</div></article>",
            "Story",
        ),
        (
            "<div class=a><h1>A</h1><p>short story</div><div class=b>"
            + "<div><p>Ann<p>Nice!</div>" * 9,
            "A short story",
        ),
        (
            "<article class=comments-open><h1>Title</h1><p>Body</article><p>Much more text outside",
            "Title Body",
        ),
        ("<nav>Only a menu</nav>", ""),
        (
            "<p>one<!--><p>two<!---><p>three<!-- x --!><p>four<!-- y -->",
            "one two three four",
        ),
        ("<script>end = '</scripts>'; run()</script ><p>Body", "Body"),
        (
            "<p>Watch<video>No video in this browser</video><canvas>No canvas</canvas><p>this",
            "Watch this",
        ),
        ("<article><svg/><p>One<span class='share'/> two</p></article>", "One two"),
        (
            "<article><h1>Title</h1><a name=top><div><p>Body</div></article>",
            "Title Body",
        ),
        (
            "<div><a href=/>Home</div><div><h1>Title</h1><div><p>Body</div></div>",
            "Title Body",
        ),
        (
            "<div class='page sidebar-left'><article><p>The body</article><aside>Side</aside></div>",
            "The body",
        ),
        (
            "<form id=page><nav>Menu</nav><article><p>The body</article></form>",
            "The body",
        ),
        (
            "<div><p>A story without markup</div><div class=sidebar><article>Teaser</article>",
            "A story without markup",
        ),
        (
            "<article></article><div class=comments><article><p>First!</article></div>",
            "",
        ),
        pytest.param("<div>" * 5000 + "deep" + "&#" + "9" * 5000, "deep�", id="absurd"),
    ],
)
def test_extracts_single_page_text_using_markup(markup, expected):
    assert extract_page_text(parse_page(markup, 0))[0] == expected


@pytest.mark.parametrize(
    "markup, words",
    [
        pytest.param(
            "<td><table>" + "<div>" * 30_000 + "<td>x</td>" * 30_000,
            30_000,
            id="cells below deep nesting",
        ),
        pytest.param(
            "<p>x<script>" + "</script " * 200_000, 1, id="end tags that never end"
        ),
    ],
)
def test_pathological_pages_are_processed_within_time_limit(markup, words):
    start_time = time.process_time()
    assert extract_page_text(parse_page(markup, 0))[0].split() == ["x"] * words
    assert time.process_time() - start_time < 20


def test_boilerplate_removal_is_scoped_to_each_host(spark, no_broadcasts):
    rows, expected = [], []

    def add_page(url, markup, expected_text):
        rows.append((len(rows), url, markup))
        expected.append((len(expected), expected_text))

    for i in range(12):
        quote = " To be or not to be." * (i < 4)
        article = f"<h1>Story {i}</h1><p>What happened on day {i}.</p><p>{quote}</p>"
        url = f"https://{'Daily' if i % 2 else 'daily'}.example:443/{i}"
        add_page(
            url,
            make_unmarked_page(i, article),
            f"Story {i} What happened on day {i}.{quote}",
        )
    for i in range(30):
        add_page(f"https://daily.example/copy/{i}", rows[11][2], expected[11][1])
    for i in range(8):
        story = "One long story that this mirror holds in many versions."
        add_page(
            f"http://mirror.example/{i}",
            f"<article><p>{story}<p>v{i}</article>",
            f"{story} v{i}",
        )
    add_page(
        "http://other.example/",
        "<div><p>Please tell your friends.</p></div>",
        "Please tell your friends.",
    )

    result_df = extract_main_text(documents(spark, rows, PAGES_SCHEMA))
    assert collect_sorted(result_df, "page_id", "text") == expected
    assert result_df.filter("template_chars > 0").count() == 42


def test_removes_small_section_boilerplate_on_large_host(spark, no_broadcasts):
    rows, expected = [], []
    for i in range(12_000):
        boilerplate = "<div class=c>More from the chess corner</div>" * (i < 110)
        quote = " To be or not to be." * (50 < i < 160)
        url = f"https://large.example/{i}"
        page_id = i % 2 or None
        markup = f"<article><h1>Story {i}</h1><p>What happened on day {i}.{boilerplate}<p>{quote}</article>"
        rows.append((page_id, url, markup))
        expected.append((url, f"Story {i} What happened on day {i}.{quote}"))
    assert collect_sorted(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA)), "url", "text"
    ) == sort_rows(expected)


def test_returns_result_for_every_edge_case_row(spark):
    rows = [
        (None, None, None),
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (2, "% ?", ""),
        (3, "//x", f"<p>{LONG_TEXT}"),
    ]
    expected_texts = ["", "a", "a", "", " ".join(LONG_TEXT.split())]
    result_df = extract_main_text(documents(spark, rows, PAGES_SCHEMA))
    assert collect_sorted(result_df, "page_id", "url", "text") == sort_rows(
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    )
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).count() == 0


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    expected, source = [], str(data_dir / "sf0.1")
    for page in pq.read_table(f"{source}/pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(
        page_main_texts(spark, source).drop("template_chars")
    ) == sorted(expected)
