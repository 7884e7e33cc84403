import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftledger.llm import queries
from shiftledger.llm.html_text import extract_text, render
from tests.llm.support import collect_row_counts, pages, read_table_rows

# Synthetic HTML pages, some deliberately malformed, mapped to their expected text.
LAYOUT_CASES = {
    "<h1>Title</h1><p>One\n  two<p>Three<div>Four</div><div>Five</div>": "Title\n\nOne two\n\nThree\n\nFour\nFive",
    "a<b>b</b> <i> c</i><br>d<br><br>e": "ab c\nd\n\ne",
    "<ul><li>a<li>b<ul><li>c<br>d</ul><li>e</ul>f": "- a\n- b\n  - c\n    d\n- e\n\nf",
    "<ol start=9><li>a<li><p>b<p>c<li value=3>d<li hidden>x<li>e</ol>": "9. a\n10. b\n\n    c\n3. d\n4. e",
    "<ol reversed><li>a<li hidden>x<li>b</ol><ol reversed start=1><li>c<li>d": "2. a\n1. b\n\n1. c\n0. d",
    "<ol type=a start=26><li>a<li type=A>b<li value=0>c": "z. a\nAA. b\n0. c",
    "<ol type=I start=4><li>a<ol type=i><li value=1994>b</ol><li value=4000>c": "IV. a\n    mcmxciv. b\n4000. c",
    "<p style=visibility:hidden>x<b style=visibility:inherit>x</b><p>a": "a",
    "<pre><b style=white-space:inherit>a  b</b></pre><p style=white-space:break-spaces>c  d": "a  b\n\nc  d",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n    meaning\nnext",
    "<blockquote><p>a<p>b</blockquote>": "> a\n>\n> b",
    "x<pre>\n  a  b\n\n\tc</pre>y": "x\n\n  a  b\n\n\tc\n\ny",
    "<table><tr><th>Name<th>N<tr><td>Al<td>1000<tr><td><td>7</table>": "Name  N\nAl    1000\n      7",
    "<table><td colspan=2>a wide cell<td>z<tr><td>a<td>b<td>c</table>": "a wide cell  z\na  b         c",
    "<table><tr><td rowspan=2>tall<td>a<tr><td>b</table>": "tall  a\n      b",
    "<table><tr><td>a<br>bb<td>c<tr><td>漢字<td>d</table>": "a     c\nbb\n漢字  d",
    "<table><caption>Cap<tr><td>a</td>stray<td><table><td>b<td>c</table></table>": "Cap\nstray\na  b  c",
    "<table><form><tr><td>a<td hidden>x<td>b<tr style='display:none'><td>x</table>": "a  b",
    "a<script>if (1<2) '<p>x'</script><style>p{}</style><!-- x -->b": "ab",
    "a<template><p>x</template><noscript>x</noscript>b": "ab",
    "a<p hidden>x<p STYLE='color:red; DISPLAY: none !important'>x<p>b": "a\n\nb",
    "<div style='visibility:hidden'>x<span style='visibility:visible'>shown</span></div>": "shown",
    "<style>.a,#b{display:none}@media print{.c{display:none}}</style><p class='z a'>x<p id=b>x<p class=c>c": "c",
    "<details><summary>s</summary>x</details><details open><summary>t</summary>u</details><dialog>x": "s\nt\nu",
    "<b>a<p>b</b>c</p>d</span></div>": "a\n\nbc\n\nd",
    "1 < 2 &amp; 3&nbsp;&gt; &#x32; <a title='>'>link</a> <img src=x alt=y": "1 < 2 & 3 > 2 link",
    "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template><p>a": "a",
    "<style>#a{display:none}b{display:none!important}</style><p id=a style=display:block>a<b style=display:flex>x": "a",
    "<span style='display:table-cell'>a</span><span style='display:list-item'>b</span>": "a\nb",
    "<svg><title>x</title><path/><text>drawn</text></svg>": "drawn",
}
# Stylesheets mapped to whether the paragraph in STYLED_PAGE is visible.
STYLED_PAGE = (
    "<html class=js><body id=top><nav class=open><div><p id=p class='b a'>word"
)
STYLESHEET_CASES = {
    ".a{display:none} .b{display:block}": True,
    ".a{display:block} .b{display:none}": False,
    ".a.b{display:block} .a{display:none}": True,
    "#p{display:block} nav.open p.a.b{display:none}": True,
    "P{display:none !important} #p{display:block}": False,
    "p{display:none; display:block}": True,
    ".a.c, .A, div.a, .closed p, p nav{display:none}": True,
    ".open .a{display:block} .a{display:none}": True,
    "nav p{display:none}": False,
    "nav > p{display:none}": True,
    "nav>* > p{display:none}": False,
    "html.js > #top .a{display:none}": False,
    "html, body{display:none}": True,
    "nav{visibility:hidden}": False,
    "nav{visibility:hidden} nav .a{visibility:visible}": True,
    "p:hover, p::after, p[lang], div + p, :not(.c, .a, .d), > p, p >{display:none}": True,
    "p:is(.c, .d), .a{display:none}": False,
    "@import 'x'; @media print, screen{p{display:none}}": False,
    "@media print{@media screen{p{display:none}}} @media screen and (max-width:1px){p{display:none}}": True,
    "/* p{display:none} */ }} {display:none}": True,
}
TAGS = "a b blockquote br caption dd div dl dt h1 li ol option p pre select span table tbody td th tr ul".split()


@pytest.mark.parametrize(("html", "text"), LAYOUT_CASES.items())
def test_layout(html, text):
    assert render(html)[1] == text


@pytest.mark.parametrize(("sheet", "shown"), STYLESHEET_CASES.items())
def test_css_cascade_determines_visibility(sheet, shown):
    assert render(f"<style>{sheet}</style>{STYLED_PAGE}")[1] == "word" * shown


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"{}(),;:>*.#! p", ".a", "@media", "display", "none"]),
        max_size=30,
    )
)
def test_tolerates_malformed_stylesheets(parts):
    assert render(f"<style>{''.join(parts)}{{display:none}}</style>{STYLED_PAGE}")[
        1
    ] in ("", "word")


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [None] * 15
        ),
        max_size=60,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(parts):
    html = "".join(part or f" w{i}_ " for i, part in enumerate(parts))
    assert Counter(re.findall(r"w\d+_", render(html)[1])) == Counter(
        re.findall(r"w\d+_", html)
    )


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<ul><li>", "<table><td>", "<b><div></b>", "<td colspan=999>", "<a b='"],
)
def test_deeply_nested_and_wide_pages_are_not_truncated(opening):
    text = render("<table>" + f"{opening}'>w " * 3000 + f"&#{'9' * 5000};")[1]
    assert text.count("w") == 3000


def test_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<title> A\nB </title>c"),
        (3, "v", "d"),
        (3, "v", "d"),
    ]
    assert collect_row_counts(extract_text(pages(spark, rows))) == {
        (1, None, None, ""): 1,
        (2, "u", None, ""): 1,
        (None, "u", "A B", "c"): 1,
        (3, "v", None, "d"): 2,
    }
    assert extract_text(pages(spark, [])).count() == 0


def test_sample_pages_preserve_visible_text_in_order(spark, data_dir):
    def strip_separators(text):
        return re.sub(r"[\s-]", "", text)

    sample_dir = data_dir / "sf0.01"
    markup_pattern = re.compile(
        r"<(script|style|title)\b.*?</\1>|<!--.*?-->|<[^>]*>", re.DOTALL
    )
    rows = read_table_rows(sample_dir, "pages", "page_id", "html")
    actual = {
        row.page_id: strip_separators(row.text)
        for row in queries.visible_page_texts(spark, str(sample_dir)).collect()
    }
    assert actual == {
        page_id: strip_separators(unescape(markup_pattern.sub("", html)))
        for page_id, html in rows
    }
