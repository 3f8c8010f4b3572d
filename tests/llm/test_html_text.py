"""Tests for extracting visible text from HTML pages."""

import random
import re

import pytest

from keyloom.llm.html_layout import UNBOUNDED
from keyloom.llm.html_text import extract_text, render_page
from keyloom.llm.reports import page_texts
from keyloom.sources.lookups import create_small_table
from tests.helpers import collect_rows
from tests.llm.helpers import get_physical_plan, sample_dir, with_extra_columns

RENDERINGS = {
    "a \n <b> b </b>  c<i>d</i>": "a b cd",
    "<h1>T</h1><p>a<p>b<div>c</div><div>d</div>": "T\n\na\n\nb\n\nc\nd",
    "a<br>b<br/><br>c</br>d</p>e": "a\nb\n\nc\nd\n\ne",
    "<p><b>a<br><p>b": "a\n\nb",
    "&lt;&amp;&#65;&#x42;&copy &nosuch; a&nbsp;&nbsp;b 1 < 2": "<&AB© &nosuch; a  b 1 < 2",
    "<pre>\n a\n\n  b</pre>c  d": " a\n\n  b\n\nc d",
    '<span style="white-space: pre">a  b</span>': "a  b",
    "<blockquote>a<br>b</blockquote><dl><dt>c<dd>d<dt>e</dl>": "  a\n  b\n\nc\n  d\ne",
    "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li><p>e</ul>": "* a\n  9. b\n     c\n  10. d\n\n* e",
    "<ol type=I><li value=4>a<li hidden>b<li>c</ol><ol type=a reversed><li>d<li>e</ol>": "IV. a\nV. c\n\nb. d\na. e",
    "<table><tr><th>a<th>bbbb<th>c<tr><td>ddd<td align=right>e<td>f</table>": "a    bbbb  c\nddd     e  f",
    "<table><td colspan=2>wide cell<td>c<tr><td>a<td>b<td>d</table>": "wide cell  c\na  b       d",
    "<table><tr><td rowspan=2>aa<td>b<br>c<tr><td>d</table>": "aa  b\n    c\n    d",
    "<table><tr><td>你好<td>a<tr><td>x<td>b</table>": "你好  a\nx     b",
    "<table><caption>T<tfoot><tr><td>z<tbody><tr><td>a</td>stray</table>": "T\nstray\na\nz",
    "<table><tr><td><table><tr><td>a<td>b<tr><td>c</table><td>d</table>": "a  b  d\nc",
    "<table><tr hidden><td>a<tr><td style='display:none'>b<td>c</table>": "c",
    '<script>"</p><p>"</script><style>p{}</style><!-- <p>x --><template><p>y</template><noscript>z</noscript>a': "a",
    "<p hidden>x<p>a<p style='color:red; DISPLAY : none !important'>y</p><dialog>z</dialog>": "a",
    '<div style="visibility:hidden">x<b style="visibility:visible">a</b></div><i aria-hidden=true>b</i>': "a\nb",
    "<style>.x,#y{display:none}@media print{.z{display:none}}</style><p class='w x'>x<p id=y>y<p class=z>a": "a",
    "<style>i{display:none}</style><i>x</i><i style='display:block'>a</i>b": "a\nb",
    "<b><p>a</b>b</p>c": "ab\n\nc",
    "<b hidden><p>x</b>a</p>b": "a\n\nb",
    "<a title='>' href=\"a>b\">a</a><svg><title>x</title><path/><text>b</text></svg><p class=": "ab",
    "<head><meta charset=utf-8><title>x</title>a</body></html>b": "ab",
    "<template><style>p{display:none}</style></template><p>a": "a",
    "<style>.hide{display:none}.show{display:block}</style><p class='show hide'>a": "a",
    "<style>p{display:none!important}#y{display:block}</style><p id=y style='display:block'>x</p>a": "a",
    "<style>.x.y{display:none} .x .y{display:none}</style><p class=y>a<p class='y x'>x": "a",
    "<script src=/js/>var x=1;</script><script src='b'/>x</script>a<svg><style/><text>b</text></svg>": "ab",
    "<details><summary>a</summary>x<p>y</details><details open><summary>b</summary>c</details>": "a\nb\nc",
}


@pytest.mark.parametrize("html", RENDERINGS)
def test_rendering(html):
    assert render_page(html)[1] == RENDERINGS[html]


def test_random_markup_never_drops_or_duplicates_visible_words():
    rng = random.Random(1)
    tags = "a b p div li ul ol table tr td th tbody caption pre h1 dd br select option".split()
    for _ in range(500):
        num_words = rng.randint(1, 60)
        html = "".join(
            f"<{rng.choice(('', '', '/'))}{rng.choice(tags)}> w{i} "
            for i in range(num_words)
        )
        assert sorted(map(int, re.findall(r"w(\d+)", render_page(html)[1]))) == list(
            range(num_words)
        ), html


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b>",
        "<table><tr><td>",
        "<ul><li>",
        "<b id=1><div></b>",
        "<td colspan=999>",
    ],
)
def test_deep_nesting_preserves_all_text(unit):
    assert render_page("<table>" + f"{unit}w " * 1500)[1].count("w") == 1500


@pytest.mark.parametrize("depth", [3, 148, 149, 160, 50_000])
@pytest.mark.parametrize("unit", ["<font>", "<div>"])
def test_output_is_independent_of_nesting_depth(unit, depth):
    content = "<span hidden>x</span><script>y</script><table><tr><td>a<td>b</table><ul><li>c</ul>"
    assert render_page(unit * depth + content)[1] == "a  b\n\n* c"


def random_page(rng):
    """Return a random page with hidden elements and its expected visible words, based on a simple tree traversal."""
    specificity = {
        "*": 0,
        "div": 1,
        "span": 1,
        ".a": 2,
        ".b": 2,
        "div.a": 3,
        ".a.b": 4,
        "#c": 5,
        "attribute": 6,
    }
    declarations = [
        "display:none",
        *["display:block", "visibility:hidden", "visibility:visible"] * 2,
    ]
    rules = [
        (
            rng.choice(list(specificity)[:-1]),
            rng.choice(declarations),
            rng.random() < 0.3,
        )
        for _ in range(5)
    ]
    word_ids, visible_words = iter(range(10**6)), []

    def build_node(depth, displayed, visible):
        if not depth or rng.random() < 0.3:
            word = f"w{next(word_ids)}"
            visible_words.extend([word] * (displayed and visible))
            return f" {word} "
        tag = rng.choice(["div", "span"] * 3 + ["details", "template"])
        classes = rng.sample("ab", rng.randrange(3))
        extra_attr = rng.choice(["", "", "open", "hidden", "id=c"])
        inline = [("attribute", rng.choice(declarations), rng.random() < 0.3)] * (
            rng.random() < 0.3
        )
        selectors = {
            "*",
            "attribute",
            tag,
            "#c" * (extra_attr == "id=c"),
            *(f".{name}" for name in classes),
        }
        matched = [
            rule
            for rule in rules + inline
            if selectors.issuperset(re.findall(r"[.#]?[\w*]+", rule[0]))
        ]
        style = dict(
            rule[1].split(":")
            for rule in sorted(
                matched, key=lambda rule: (rule[2], specificity[rule[0]])
            )
        )
        displayed &= style.get("display", "none" * (extra_attr == "hidden")) != "none"
        displayed &= tag != "template" and (tag != "details" or extra_attr == "open")
        visible = style["visibility"] == "visible" if "visibility" in style else visible
        style_attr = "".join(
            declaration + " !important" * important
            for _, declaration, important in inline
        )
        inner_html = "".join(
            build_node(depth - 1, displayed, visible) for _ in range(3)
        )
        return f"<{tag} class='{' '.join(classes)}' style='{style_attr}' {extra_attr}>{inner_html}</{tag}>"

    css = "".join(
        f"{selector}{{{declaration}{'!important' * important}}}"
        for selector, declaration, important in rules
    )
    return (
        f"<style>{css}</style>{build_node(4, True, True)}{build_node(4, True, True)}",
        visible_words,
    )


def test_random_pages_render_exactly_their_visible_words():
    rng = random.Random(2)
    for html, visible_words in (random_page(rng) for _ in range(400)):
        assert render_page(html)[1].split() == visible_words, html


@pytest.mark.parametrize("width", [79, 81, 1500])
def test_unbounded_layout_aligns_cells_of_any_width(width):
    lines = render_page(f"<table><tr><td>{'x' * width}<td>y<tr><td>a<td>b", UNBOUNDED)[
        1
    ].split("\n")
    assert lines == ["x" * width + "  y", "a".ljust(width) + "  b"]


@pytest.mark.parametrize(
    "unit", ["<", "<!--", '<a b="', "<a ", "&", "&#9", "<style>/*"]
)
def test_unterminated_markup_does_not_take_quadratic_time(unit):
    assert render_page("a " + unit * 100_000 + "9" * 5000)[1].startswith("a")


def test_one_long_cell_does_not_pad_every_row():
    text = render_page(f"<table><tr><td>{'x' * 50_000}<td>y" + "<tr><td>a<td>b" * 1000)[
        1
    ]
    assert text.startswith("x" * 50_000 + "  y") and len(text) < 150_000


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<title> A &amp;\n B </title>x"),
        (4, "<p>word " * 50_000),
        (None, "y"),
        (None, "y"),
    ]
    pages = with_extra_columns(
        create_small_table(spark, rows, "page_id bigint, html string"), "text", "title"
    )
    result_df = extract_text(pages)
    long_text = "\n\n".join(["word"] * 50_000)
    expected = [
        (1, None, ""),
        (2, None, ""),
        (3, "A & B", "x"),
        (4, None, long_text),
        *[(None, None, "y")] * 2,
    ]
    assert collect_rows(result_df, "page_id", "title", "text") == expected
    assert (
        result_df.columns == pages.columns
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert extract_text(pages.limit(0)).count() == 0


def test_sample_pages_keep_menus_and_footers_but_drop_scripts_and_markup(spark):
    pages = page_texts(spark, sample_dir()).collect()
    assert len(pages) == 250
    assert all(
        page.text.startswith("* ")
        and "©" in page.text
        and not re.search(r"track\(|<p|&amp;", page.text)
        for page in pages
    )
