"""Tests for the HTML parsing rules, without Spark. The malformed pages are synthetic."""

import time
from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.functions.markup import Page
from shelfwatch.functions.text import WHITE_SPACE
from shelfwatch.operators.extract import CARD_LAYOUT, read_records
from tests.builders import card_html
from tests.plain_pages import CARD_FIELDS, reference_cards

HTML_FRAGMENTS = [
    *(
        "<div class='box-producto' data-precio=8 data-id_producto>",
        '<DIV CLASS="a\tbox-producto" data-precio="1>2">',
    ),
    *(
        '<div class="Box-Producto">',
        "<div class=box-producto />",
        "<div class=box-producto/>",
        "<div>",
        "</div>",
    ),
    *(
        '<div class="autor metas">',
        '<div class="x" class="descuento&#45;v2">',
        "<h3 class = nombre>",
        "</H3 >",
    ),
    *(
        "<del>",
        "</del>",
        "<del/>",
        "<p>",
        "</p>",
        "<br>",
        "</br>",
        "<img src=a/b>",
        "</span>",
        "<!DOCTYPE html>",
    ),
    *(
        "<!-- <del>no</del> -->",
        "<script>a='</div><del>'</script>",
        "<STYLE>b>c{}</style >",
        "<script/>",
        "<?x?>",
    ),
    *(
        "Sur",
        " ",
        " \n\t",
        "\u00a0",
        "&amp;",
        "&#32;",
        "&nbsp;",
        "&#xD1;",
        "a < b",
        "&zz; ",
    ),
]


def cards(html: str) -> list[tuple]:
    return read_records(Page(html), CARD_LAYOUT.record, CARD_LAYOUT.fields.values())


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p> Mar &amp; <b>Tierra</b>\u00a0</p>", ["Mar & Tierra"]),
        ("<p><b>a</b>  \t<b>b</b> \n <b>c  d</b></p>", ["a b\nc  d"]),
        (
            "<p>a<!-- <p>b</p> -->c<script>'</p>'</script>d<style>p{}</style></p>",
            ["acd"],
        ),
        ("<p>a<p>b</p>c", ["abc", "b"]),
        ("<div><p>a</div>b</p>", ["a"]),
        ("<p>a</b>b<br>c</br>d</p>e", ["abcd"]),
        ("<p/>a<P></p>", ["", ""]),
        (
            "<p>a<!-->b</p><p>c<!--->d</p><p>e<!-- no --!>f</p><p>g<!--!> no -->h</p>",
            ["ab", "cd", "ef", "gh"],
        ),
        ("<p>a<!-- never closed <p>b", ["a"]),
        ("<p>a<script>never closed <p>b", ["a"]),
        ("<p>a<p class='cut", ["a"]),
        pytest.param(
            f"<p>&lt;&#{'9' * 5000};",
            ["<\N{REPLACEMENT CHARACTER}"],
            id="endless number",
        ),
    ],
)
def test_text_extraction_and_nesting(html, texts):
    assert [text for _, text in read_records(Page(html), "p", [""])] == texts


def test_attributes_are_decoded_and_not_trimmed():
    page = Page("""<p A=" x&lt; " b='y"' c=z d e=1 E=2>""")
    assert page.attributes(0) == {"a": " x< ", "b": 'y"', "c": "z", "d": "", "e": "2"}


def test_field_selector_returns_first_match_within_record():
    html = "<li><a href=1>one</a><a href=2>two</a></li><li>none</li><a href=3>outside</a><li><a></a></li>"
    assert read_records(Page(html), "li", ["a", "a@href"]) == [
        (1, "one", "1"),
        (2, None, None),
        (3, "", None),
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_malformed_html_extraction_matches_reference_parser(html):
    assert cards(html) == [
        tuple(card[name] for name in ["ranking", *CARD_FIELDS])
        for card in reference_cards(html)
    ]


@settings(deadline=None, database=None)
@given(st.text(), st.text())
def test_escaped_values_round_trip(product_id, title):
    [card] = cards(card_html(escape(product_id), title=escape(title)))
    assert card[1:3] == (product_id, title.strip(WHITE_SPACE))


@pytest.mark.parametrize(
    "piece", ["<a ", "<a b='", "<!--", "<script>", "<script ", "<b>", "<b></i>", "</"]
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.perf_counter()
    assert cards(piece * 100_000) == []
    assert time.perf_counter() - start_time < 5
