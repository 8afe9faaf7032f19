"""Tests for main-text extraction on synthetic pages with a variety of layouts."""

import sys
import tracemalloc
from html.parser import HTMLParser
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationml.llm import html_extraction, html_tree
from stationml.llm.html_extraction import extract_main_text, main_text
from stationml.runtime import create_small_dataframe
from tests.comparing import get_physical_plan, to_records
from tests.llm.texts import make_prose

ONE, TWO, THREE = (
    f"{make_prose(30, seed)}, {make_prose(20, -seed)}." for seed in (1, 2, 3)
)
OTHER_TEXT = f"{make_prose(150, 4)}, {make_prose(150, 5)}."
LINKS = "".join(
    f'<li><a href="/{word}">{word} {word}</a>' for word in make_prose(12, 6).split()
)
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
ARTICLE = f"Title {ONE} {TWO} {THREE}"

LAYOUTS = {
    "semantic tags": f"""<html><head><title>Tab</title><style>p {{}}</style></head><body>
        <header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><div class="ad">{OTHER_TEXT}</div>
        <article><header><h1>Title</h1></header>{BODY}<footer>Tags</footer></article>
        <aside><p>{OTHER_TEXT}</p></aside><script>var end = "</p>";</script><footer>&copy;</footer>""",
    "named divs": f"""<div id="topMenu">{LINKS}</div><div class="cookie-notice"><p>{OTHER_TEXT}</div>
        <div class="post"><h1>Title</h1>{BODY}<div class="share_bar">Share</div></div>
        <div id="comments"><article><p>{OTHER_TEXT}</p></article><p>{OTHER_TEXT}</p></div>""",
    "nameless divs": f"""<div><ul>{LINKS}</ul></div><div><h1>Title</h1>{BODY}
        <div><ul>{LINKS}</ul></div></div><div>Small print, all rights reserved.</div>""",
    "nameless comments": f"""<div><p>{ONE}</p></div><div class="a7"><h1>Title</h1>{BODY}</div>
        <div class="b3">{f'<div><a href="/ann">Ann</a><p>{TWO}</p></div>' * 8}</div>""",
    "parts": f"""<div class="post"><div class="post-header"><h1>Title</h1></div>
        <div class="lead">{ONE}</div><div class="rest"><p>{TWO}<p>{THREE}</div></div>""",
    "siblings": f"""<div><h1>Title</h1><div class="x1"><p>{ONE}<p>{TWO}</div><div>{LINKS}</div>
        <div class="advert">Buy</div><div class="x1"><p>{THREE}</div></div>""",
    "sections": f"""<article><h1>Title</h1><section><div><p>{ONE}<p>{TWO}</div></section>
        <form><p>Sign up</p><input></form><section><p>{THREE}</section></article><p>Elsewhere.""",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{ONE}<br><br>{TWO}<br>{THREE}<tr><td>Foot",
    "wrapped": f"""<body class="has-sidebar"><form><div class="with-comments"><h1>Title</h1>{BODY}
        <p hidden>No</p><p style="display: none">No</p><button>No</button></div></form>""",
    "unclosed": f"<div class=story><h1>Title<p><b>{ONE}<br><p>{TWO}</b></span><!-- x --><p>{THREE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_preserves_short_blocks_links_and_entities_in_article():
    page = f"""<article><p>{ONE}</p><h2>Next</h2><p>Of.</p><p><a href="/">A link</a></p>
        <ul><li>x</li><li>y</li></ul><pre> a\n\t b </pre><p>un<b>bro</b>ken &amp;amp; &#233;&lt;"""
    assert main_text(page) == f"{ONE} Next Of. A link x y a b unbroken &amp; é<"


def test_prefers_short_article_over_longer_boilerplate():
    page = f'<div class="ad">{OTHER_TEXT}</div><article><h1>A</h1><p>B.</article><footer>{OTHER_TEXT}'
    assert main_text(page) == "A B."


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> </a> <b> </b> <div> </div> <li> <td> <h1> <nav> </html> <article> <svg> "
            "<br/> <p/> <!-- <![x <? < &# & x , <script> </script> </>".split()
        )
    ).map("".join)
)
def test_malformed_html_does_not_raise(page):
    text = main_text(page)
    assert text == " ".join(text.split())


def parse_page_structure(page):
    elements, blocks = html_tree.parse_page(page)
    tree = [
        (element.tag, element.attributes, element.parent.number, element.unread)
        for element in elements[1:]
    ]
    return tree, [
        [(element.number, text) for element, text in block] for block in blocks
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        # Synthetic markup fragments that concatenate into both valid and malformed tags.
        st.sampled_from(
            [
                *"<p <A <br <x-y <Script <title </p </a </script <p> </p> <b> <!-- --> < >".split(),
                *"""> /> / = " ' ="" ="a>b" ='&lt;' =c/ &amp; &am x""".split(),
                *[" class", " HREF", " hidden", " ", "\n", "\x0b", "\xa0", "\x00"],
            ]
        ),
        min_size=10,
    ).map("".join)
)
def test_tag_parsing_matches_stdlib_parser(page):
    with patch.object(
        html_tree._PageParser, "parse_starttag", HTMLParser.parse_starttag
    ):
        expected = parse_page_structure(page)
    assert parse_page_structure(page) == expected


def test_only_unusual_tags_fall_back_to_stdlib_parser():
    page = f"""<DIV class='post' id=x><h1 lang = "en">Title</h1><img alt="a > b" ismap/>{BODY}"""
    original_parse = HTMLParser.parse_starttag
    with patch.object(
        HTMLParser, "parse_starttag", autospec=True, side_effect=original_parse
    ) as mock_parse:
        assert main_text(page) == ARTICLE
    assert [call.args[1] for call in mock_parse.call_args_list] == [page.index("<h1")]


@pytest.mark.parametrize(("layout", "n_sums"), [("named divs", 2), ("wrapped", 3)])
def test_extra_totals_pass_runs_only_when_title_is_inside_boilerplate(layout, n_sums):
    with patch.object(
        html_extraction, "_totals", wraps=html_extraction._totals
    ) as mock_totals:
        assert main_text(LAYOUTS[layout]) == ARTICLE
    assert mock_totals.call_count == n_sums


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<form><div><main>kept</main></div></form><form>dropped</form>", "kept"),
        (
            '<pre>a <b><span class="comment">b</span></b></pre><nav><pre>c</pre></nav>',
            "a b",
        ),
        ("<aside><h1>Small</h1></aside><p>A longer text.", "A longer text."),
    ],
)
def test_boilerplate_removal_preserves_main_element_and_code(page, text):
    assert main_text(page) == text


def test_collapses_unicode_whitespace_to_single_space():
    for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        assert (
            main_text(f"<p>{space}a{space}b{space}<p>{space}<p>c{space * 2}d")
            == "a b c d"
        )


def test_peak_memory_is_bounded_for_already_normalized_paragraph():
    page = f"<p>{'word ' * 100_000}</p>"
    tracemalloc.start()
    try:
        text = main_text(page)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert text == page[3:-5] and peak_bytes < 4 * len(page)


def test_handles_edge_case_pages_duplicate_rows_and_column_collisions(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        *[("just  text", "just text")] * 2,
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p><b>{ONE}" * 5_000, " ".join([ONE] * 5_000)),
    ]
    pages_df = create_small_dataframe(
        spark, [(html, 1) for html, _ in cases], "html string, text int"
    )
    extracted_df = extract_main_text(pages_df)
    assert [(row["html"], row["text"]) for row in to_records(extracted_df)] == cases
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert to_records(extract_main_text(pages_df.limit(0))) == []
