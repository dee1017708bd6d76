"""Tests that HTML renders as it would in a text browser. The malformed markup is synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import plans
from tablewright.llm.html_text import extract_text, render
from tests.llm.corpus import create_documents_df, select
from tests.support import assert_rows, rows_of

TAGS = "p div b a h1 h2 ul ol li dl dd dt pre br table tbody tr td th caption blockquote option x-y".split()


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<h1>Title</h1><p>One\n  <b>bo</b>ld <i> word</i><p>Two<br>lines",
            "Title\n\nOne bold word\n\nTwo\nlines",
        ),
        ("<div><div>a</div></div><div>b</div>c<hr>d", "a\nb\nc\n\nd"),
        (
            "<head><title>No</title><style>p{}</style><script>'</p><p>no'</SCRIPT >Yes<!-- <p>no --> &lt;3&nbsp;!",
            "Yes <3 !",
        ),
        (
            "<p hidden>no<p>yes<span style='DISPLAY: none !important'>no<b>no</span>!",
            "yes!",
        ),
        (
            "<div style='visibility:hidden'>no<i style='visibility:visible'>yes</i></div><template><p>no</template>",
            "yes",
        ),
        (
            "<details><summary>More</summary>no<p>no</details><details open>yes</details><dialog>no</dialog>",
            "More\nyes",
        ),
        ("<svg><path/><text>no</text></svg><svg/>yes", "yes"),
        (
            "<ul><li>a<ol start=9><li>b<li>c<br>d<li value=3>e</ol><li hidden>no<li>f</ul>g",
            "- a\n  9. b\n  10. c\n      d\n  3. e\n- f\n\ng",
        ),
        ("<ul><li><li><p>a</ul>", "- a"),
        (
            "<dl><dt>Term<dd>Meaning<dt>Next</dl><blockquote>Said</blockquote>",
            "Term\n  Meaning\nNext\n\n  Said",
        ),
        ("a<pre>\n if x:\r\n\n    <b>y</b>  z</pre>", "a\n\n if x:\n\n    y  z"),
        (
            "<table><caption>Stock<tr><th>Item<th>No<tr><td>Pineapple<td>7</table>",
            "Stock\nItem       No\nPineapple  7",
        ),
        (
            "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>d<tr><td>漢字<td><td>e</table>",
            "a     b  c\n      d\n漢字     e",
        ),
        (
            "<table><tr><td>a<br>b<td><table><td>c<td>d<tr><td>ee<td>f</table></tr>loose</table>",
            "loose\na  c   d\nb  ee  f",
        ),
        (
            "<a title='a > b' href=x>link</a> 1 < 2 </nothing> <td>cell <b cut",
            "link 1 < 2 cell",
        ),
        (f"&#{'9' * 5000};x<!-- never closed", "\ufffdx"),
    ],
    ids=lambda value: value[:30],
)
def test_layout(markup, text):
    assert render(markup) == text


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")),
                *[None] * 25,
            ]
        )
    )
)
def test_malformed_html_renders_each_visible_word_exactly_once(fragments):
    markup = "".join(
        fragment or f" w{index} " for index, fragment in enumerate(fragments)
    )
    assert sorted(re.findall(r"w\d+", render(markup))) == sorted(
        re.findall(r"w\d+", markup)
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<table><tr>", "<a "]
)
def test_renders_deeply_nested_markup(opening):
    assert render(opening * 20_000 + ">deep").endswith("deep")


def test_page_texts_preserves_all_body_words_in_order(spark, sample_data):
    def extract_body_words(markup):
        body = markup.partition("<body>")[2].replace("<li>", " - ")
        return html.unescape(re.sub("<[^>]*>", " ", body)).split()

    actual = {
        page_id: text.split()
        for page_id, _, text in rows_of(plans.page_texts(spark, sample_data.path))
    }
    pages = select(sample_data.path, "SELECT page_id, html FROM pages")
    assert actual == {page_id: extract_body_words(markup) for page_id, markup in pages}


def test_edge_case_pages_produce_one_row_each(spark):
    pages = [(1, None), (None, ""), (2, "<p>a"), (2, "<p>a"), (3, "<p>long" * 50_000)]
    schema = "page_id long, html string"
    texts_df = extract_text(
        create_documents_df(spark, pages, schema).withColumnRenamed("json", "text")
    )
    expected = [
        (1, ""),
        (None, ""),
        (2, "a"),
        (2, "a"),
        (3, "\n\n".join(["long"] * 50_000)),
    ]
    assert_rows(texts_df.select("page_id", "text"), expected)
    assert_rows(extract_text(create_documents_df(spark, [], schema)), [])
