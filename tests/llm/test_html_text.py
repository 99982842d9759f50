"""Pages with unusual markup, made up for these tests."""

from __future__ import annotations

import time

from churnlens.llm.html_text import MAX_INDENTS, extract_text, render

BLOCKS = "<ul><li>one<li>two</ul><img alt=picture><table><tr><td>a<td>b<tr><td>long<td>d</table><p>x<p>y"
LAID_OUT = "- one\n- two\n\npicture\n\na    | b\nlong | d\n\nx\n\ny"


def test_unclosed_tags_cost_neither_text_nor_layout():
    assert render(BLOCKS) == LAID_OUT
    assert render("<font>" * 1000 + BLOCKS) == LAID_OUT


def test_many_open_tags_take_little_time():
    start = time.monotonic()
    assert render("<b>" * 40_000 + "all" + "</i></b>" * 40_000) == "all"
    assert render("<p><b>" + "<b>" * 40_000 + "<h1>x</h1>" * 1000).count("x") == 1000
    assert time.monotonic() - start < 10


def test_deep_lists_keep_every_line():
    lines = render("".join(f"<ul><li>{i}" for i in range(3000))).split("\n")
    assert [line.strip(" -") for line in lines if line] == [str(i) for i in range(3000)]
    assert max(map(len, lines)) <= 2 * MAX_INDENTS + len("- 2999")


def test_cells_over_several_rows_and_columns():
    rows = "<tr><th colspan=2>Name<th>Age<tr><td rowspan=2>A<td>b<td>1<tr><td>c<td>2<tr><td>D<td>e<td>3"
    assert render(f"<table>{rows}</table>").split("\n") == ["Name  | Age", "A | b | 1", "  | c | 2", "D | e | 3"]
    assert render("<table><tr><td colspan=900>wide title<tr><td>a<td>b</table>") == "wide title\na | b"
    parts = "<tbody><tr><td rowspan=0>a<td>b<tr><td>c</tbody><tbody><tr><td>d<td>e</tbody>"
    assert render(f"<table>{parts}</table>") == "a | b\n  | c\nd | e"


def test_stray_end_tags_stay_inside_their_cell():
    assert render("<div><table><tr><td>a</div><td>b<tr><td>c<td>d</table></div>") == "a | b\nc | d"


def test_stray_quotes_hide_no_text():
    assert render("""<a href='x'">first</a> <b title="a>b">second</b> <i title="open>third""") == "first second third"


def test_columns_that_differ_in_case_only(spark):
    pages = spark.createDataFrame([(1, "<p>new", "old")], "page_id long, HTML string, Text string")
    assert [row.asDict() for row in extract_text(pages).collect()] == [{"page_id": 1, "text": "new"}]
