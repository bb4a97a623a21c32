"""Tests for HTML text extraction. The malformed pages are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routemark.llm.html_text import extract_text, render
from tests.llm.corpus import sorted_tuples

BLOCK_CASES = {
    "<h1>Title</h1><p>One\n  <b>two</b><i> </i> three<p>Four": "Title\n\nOne two three\n\nFour",
    "one<br>two<br><br>three": "one\ntwo\n\nthree",
    "<div><div>a</div></div><div>b</div>c<hr>d": "a\nb\nc\n\nd",
    "<p><b>open<p>next</b> one</p>a</p>b": "open\n\nnext one\n\na\n\nb",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "a<blockquote>b<p>c</blockquote>d": "a\n\n  b\n\n  c\n\nd",
    "<pre>\n  if x:\r\n\n    <b>y</b></pre>z": "  if x:\n\n    y\n\nz",
    "<span style='display: block'>a</span>b<div style=display:inline>c</div>": "a\nb c",
    "&lt;b&gt; &amp;amp; &copy &#x1F600; a&nbsp;&nbsp;b hy&shy;phen": "<b> &amp; © \U0001f600 a  b hyphen",
    "1 < 2 <a href='x>y' title=\"it's\">link</a> <3": "1 < 2 link <3",
    "<p>cut <a href='": "cut",
}
LIST_CASES = {
    "a<ul><li>b<li>c<ul><li>d<li>e</ul><li>f<br>g</ul>h": "a\n\n* b\n* c\n  * d\n  * e\n* f\n  g\n\nh",
    "<ol start=9><li>a<li hidden>x<li>b<li value=20>c<li>d</ol>": "9. a\n10. b\n20. c\n21. d",
    "<ol reversed><li>a<li>b</ol>": "2. a\n1. b",
    "<ul><li><ol><li>a</ol><li></li></ul>b": "* 1. a\n\nb",
    "<dl><dt>term<dd>meaning<dt>other</dl>": "term\n  meaning\nother",
}
TABLE_CASES = {
    "<table><tr><th>Name<th>Size<tr><td>Elephant<td>7<tr><td><td>0</table>": "Name      Size\nElephant  7\n          0",
    "<table><caption>Cap<td>a<br>bcd<td>e</table>f": "Cap\na    e\nbcd\n\nf",
    "<table><tr><td colspan=2>a wide cell<td>x<tr><td>b<td>c<td>y</table>": "a wide cell  x\nb  c         y",
    "<table><tr><td rowspan=2>tall<td>a<tr><td>b</table>": "tall  a\n      b",
    "<table><tr><td>中文<td>a<tr><td>abc<td>b</table>": "中文  a\nabc   b",
    "<table><tr><td>out<td><table><tr><td>a<td>b<tr><td>cc<td>d</table></table>": "out  a   b\n     cc  d",
    "<table><thead><tr><td>a</div></td></tr>stray<tbody><tr><td>b</table><td>c": "stray\na\nb\n\nc",
}
VISIBILITY_CASES = {
    "<!DOCTYPE html><head><title>t</title><style>p{margin:0}</style><script>x='</p><b>'</SCRIPT >a<!-- b -->c": "ac",
    "<p hidden>a<p>b<div style='color: red; DISPLAY : none'><p>c</div>d": "b\n\nd",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>": "b",
    "<style>.ad, #x {display:none} p.ad{display:block} @media print{i{display:none}}</style><b class='x ad'>a</b>"
    "<u id=x>b</u><i>c</i><p class=ad>d": "c\n\nd",
    "<style>.flex{display:flex} .off{display:none}</style><p class='off flex'>a<p class='flex off'>b<p>c": "c",
    "<style>.off{display:none}</style><style>.on{display:block}</style><p class='on off'>a": "a",
    "<style>#x{display:none} P.on.too{display:block} p{display:none}</style><p id=x class='on too'>a"
    "<p class=on>b<p class='too on'>c": "c",
    "<style>.off{display:none !important} b{display:none}</style><p class=off style=display:block>a</p>"
    "<b style=display:inline>b</b><i style='display:none!important;display:inline'>c</i>": "b",
    "<style>BODY, a:hover, nav a, {display:none}</style><a>a</a>": "a",
    "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>": "a\nc",
    "<template><p>a</template><noscript>b</noscript><svg><title>c</title><desc/><text>d</text></svg>e": "de",
    "a<script>never closed": "a",
}
CASES = BLOCK_CASES | LIST_CASES | TABLE_CASES | VISIBILITY_CASES


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert render(html) == CASES[html]


def test_decodes_numeric_character_references_of_any_length():
    assert render(f"&#{'0' * 5000}65; &#{'9' * 5000};") == "A \ufffd"


_TAGS = "a b body br button caption colgroup dd div dl h1 li ol option p pre select table tbody td tr ul".split()
_MARKUP_FRAGMENTS = [
    template.format(tag)
    for tag in _TAGS
    for template in ("<{}>", "</{}>", "<{} colspan=2 rowspan=3/>")
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(_MARKUP_FRAGMENTS), max_size=25))
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    html = "".join(f"{tag} w{i} " for i, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "part",
    "<div>x <b>x</i> <ul><li>x <p>x <td>x <tr><td>x <table><td>x x<= x<!---->".split(),
)
def test_deeply_nested_and_long_pages_are_not_truncated(part):
    text = render("<table>" + part * 20_000)
    assert text.count("x") == 20_000
    assert len(text) < 100 * 20_000


def test_renders_every_row_and_preserves_other_columns(spark):
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, "<p>a<p>b", "old"),
        (3, "<b>same", ""),
        (3, "<b>same", ""),
    ]
    pages_df = spark.createDataFrame(
        [*rows, (4, "<p>word" * 200_000, "")], "page_id long, html string, text string"
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, "a\n\nb"),
        (3, "same"),
        (3, "same"),
        (4, "\n\n".join(["word"] * 200_000)),
    ]
    assert sorted_tuples(extract_text(pages_df).collect()) == sorted_tuples(expected)
    assert extract_text(pages_df.limit(0)).collect() == []


def test_replaces_invalid_utf8_bytes(spark):
    assert (
        extract_text(spark.sql("SELECT string(X'3C623E61FF') AS html")).first().text
        == "a\ufffd"
    )
