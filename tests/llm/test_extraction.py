"""Tests for the min-cut solver and main text extraction from synthetic pages."""

import html
import re
from functools import partial
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geoloom.llm import extraction, queries
from geoloom.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    main_text,
)
from geoloom.llm.min_cut import find_source_side
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import prose, write_table

PAGES_SCHEMA = "page_id bigint, html string"
FIRST, SECOND, OTHER = (" ".join(prose(seed, 60).split()) for seed in range(3))
BODY = f"<h1>A title</h1><p>{FIRST}</p><h2>Part two</h2><p>Yes.</p><p>{SECOND}</p>"
CONTENT = f"A title {FIRST} Part two Yes. {SECOND}"
LINKS = "<ul>" + "<li><a href='/x'>Some other page</a>" * 4 + "</ul>"
BODY_WITHOUT_H1 = BODY.replace("h1>", "h2>")
ANCHORS = (
    "discussion related-work side-effects search-strategy social-life market-share"
)
ANCHORS += " closed-form"
AMBIGUOUS_HTML = (
    f"<div><p>{FIRST}</p><p><a href=x>See this</a></p><p>{SECOND}</p></div>"
)

LAYOUTS = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}"
        f"<footer>Filed under news</footer></article><aside><article><p>{OTHER}</p></article>"
        f"</aside></main><form><label>Your mail</label><input></form><footer>{OTHER}</footer>"
    ),
    "class names": (
        f"<div class='page has-sidebar'><div id=topNav>{LINKS}</div><div class=post-body>{BODY}"
        f"</div><div class=cookie-notice><p>{OTHER}</p></div><div class=sidebar>{OTHER}</div></div>"
    ),
    "long reader comments": (
        f"<article>{BODY}<section id=comments><h2>Replies</h2>"
        + f"<article><div class=content><p>{OTHER}</p></div></article>" * 9
    ),
    "an advert inside": f"<article>{BODY.replace('<h2>', f'<div class=ad>{OTHER}</div><h2>')}",
    "a form around the page": f"<form><nav>{LINKS}</nav><article>{BODY}</article></form>",
    "a title before the article": (
        f"<div>{LINKS}</div>{BODY.replace('</h1>', '</h1><div class=story>')}</div><p>{OTHER}"
    ),
    "a title in a header of its own": (
        f"<main>{BODY.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}</main>"
    ),
    "a marked title only": f"<div>{BODY.replace('<h1>', '<h1 class=post-title>')}</div>{LINKS}",
    "a vague wrapper": f"<div id=content><div>{LINKS}</div><div>{BODY}</div></div><p>Imprint</p>",
    "no hints": f"<div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div><div>© Example 2024</div>",
    "a table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>All rights reserved.</table>",
    "nothing but the body": f"<div>{LINKS}</div>{BODY}<div><a href=/a>Imprint</a></div>",
    "unmarked comments": f"<div>{BODY}</div><div>"
    + f"<div><b>ann</b><p>{OTHER}</div>" * 12,
    "a long unmarked column": f"<div>{BODY}</div><div>" + f"<p>{OTHER}" * 12,
    "announced comments": f"<main><div>{BODY}</div><div><h3>Kommentare (1)</h3><p>{OTHER}",
    "announced links": f"<article>{BODY}<div><h3>Read next</h3>{LINKS}</div></article>",
    "a labelled advert": f"<article>{BODY}<div aria-label=Advertisement>{OTHER}</div></article>",
    "teasers as articles": f"<article>{BODY}</article><div><article><p>{OTHER}</article></div>",
    "comments as inner articles": f"<article>{BODY}"
    + f"<article><p>{OTHER}</article>" * 9,
    "comments named like the post": f"<div class=post>{BODY}</div><div><div class=post>{OTHER}",
    "a state in the article's class": (
        f"<article class='post comments-open'>{BODY}</article><div id=comments>{OTHER * 6}"
    ),
    "line breaks for paragraphs": (
        f"<div><h1>A title</h1>{FIRST}<br>Part two<br>Yes.<br>{SECOND}</div><div>{OTHER}</div>"
    ),
    "an article in two halves": (
        f"<div class=post>{BODY.replace('<h2>', '</div><p class=ad>Buy</p><div class=post><h2>')}"
    ),
    "an article inside its title's": f"<article>{BODY.replace('</h1>', '</h1><article>')}",
    "a wrapper named after its columns": (
        "<div><h1>Site</h1><p>The news</p><p>Since 1999</p></div><div class=content-sidebar-wrap>"
        f"<article>{BODY_WITHOUT_H1}</article><div class=sidebar><h3>About</h3><p>{OTHER}</div></div>"
    ),
    "a form around an unmarked page": f"<form><div>{LINKS}</div><div>{BODY}</div><input></form>",
    "comments named as furniture": (
        f"<article>{BODY_WITHOUT_H1}</article>"
        + f"<article class=comment><p>{OTHER}</article>" * 9
    ),
    "a sidebar by id in the main region": (
        f"<main>{BODY}<div id=sidebar><h3>About us</h3><p>{OTHER}</div></main>"
    ),
}
FRAGMENTS = sorted(set(re.findall("<[^>]*>|[^<]+", "".join(LAYOUTS.values()))))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 7)), max_size=16
    ),
)
def test_min_cut_matches_brute_force(terminals, edges):
    def cut_cost(sides) -> int:
        unary_cost = sum(abs(t) for t, side in zip(terminals, sides) if (t > 0) != side)
        return unary_cost + sum(
            capacity for a, b, capacity in edges if sides[a] != sides[b]
        )

    min_cost = min(map(cut_cost, product((False, True), repeat=7)))
    min_cuts = (
        sides
        for sides in product((False, True), repeat=7)
        if cut_cost(sides) == min_cost
    )
    assert tuple(find_source_side(terminals, edges)) == min(min_cuts, key=sum)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        main_text(f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}")
        == CONTENT
    )


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize("name", ANCHORS.split())
def test_keeps_section_with_boilerplate_keyword_in_id(wrapper, name):
    heading = name.replace("-", " ").capitalize()
    for section, text in (
        (f"<section id={name}><p>{OTHER}</p></section>", OTHER),
        (f"<section id={name}><h2>More</h2><p>{OTHER}</p></section>", f"More {OTHER}"),
        (
            f"<div id={name}><h2>{heading}</h2><p>{OTHER}</p></div>",
            f"{heading} {OTHER}",
        ),
        (f"<h2 id={name}>{heading}</h2><p>{OTHER}</p>", f"{heading} {OTHER}"),
        (
            f"<h2><span id={name}>{heading}</span></h2><p>{OTHER}</p>",
            f"{heading} {OTHER}",
        ),
    ):
        assert (
            main_text(f"<{wrapper}>{BODY}{section}</{wrapper}>") == f"{CONTENT} {text}"
        )


def test_keeps_table_header_row():
    table = "<table><tr class=header><th>Name<th>Size<tr><td>a<td>1</table>"
    assert (
        main_text(f"<div class=content>{BODY}{table}</div>")
        == f"{CONTENT} Name Size a 1"
    )


@pytest.mark.parametrize("words", [2, 10, 40, 70, 80, 90, 130, 400, 20_000])
def test_extraction_is_independent_of_article_length_and_comment_count(words):
    text = " ".join(prose(words, words).split())
    for heading, count in product(("h1", "h2"), (0, 1, 2, 5, 6, 7, 30, 400)):
        article = f"<{heading}>Title</{heading}><p>{text}</p><p>{text}</p>"
        for comment in (f"<p>{OTHER}</p>", f"<div><b>ann</b><p>{OTHER}</p></div>"):
            pages = [f"<article>{article}</article><div>{comment * count}</div>"]
            pages += [f"<form>{pages[0]}</form>", f"<main>{pages[0]}</main>"]
            pages += [pages[0].replace("article>", "div>")] * (heading == "h1")
            assert {main_text(page) for page in pages} == {f"Title {text} {text}"}
    assert main_text(f"<form><article><p>{text}</p></article></form>") == text
    assert (
        main_text(f"<form><div><h1>Title</h1><p>{text}</p></div></form>")
        == f"Title {text}"
    )
    assert (
        main_text(f"<form><h2>Consent</h2><p>{text}</p><button>Agree</button></form>")
        == ""
    )


def test_page_title_identifies_main_heading():
    unrelated = "<div><h1>Letters</h1>" + f"<p>{OTHER}</p>" * 9 + "</div>"
    assert (
        main_text(f"<title> A title | Site</title>{unrelated}<div>{BODY}</div>")
        == CONTENT
    )


def test_heading_within_article_is_not_a_boilerplate_marker():
    for heading in ("<h2>Comments</h2>", "<section><h2>Comments in code</h2>"):
        assert main_text(f"<article>{BODY}{heading}<p>{OTHER}").endswith(OTHER)


def test_smoothing_keeps_ambiguous_block_between_content_blocks():
    page = f"<div><p>{FIRST}</p><p>See <a href=x>this</a></p><p>{SECOND}</p></div>"
    assert main_text(page) == f"{FIRST} See this {SECOND}"
    assert main_text(page, smoothness=0) == f"{FIRST} {SECOND}"


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("<p>a &amp; b&nbsp;&#233;&lt;p&gt;\n\t c", "a & b é<p> c"),
        ("<p>un<b>bro</b>ken<br>line<p><b>open<p>next", "unbroken line open next"),
        ("a<script>var t='</p>';</script>b<style>p{}</style><!-- <p>no -->c", "abc"),
        ("<p>a</p><p hidden>no</p><div style='display: none'><p>no</div>b", "a b"),
        (
            "<header><h1>Title</h1></header><p><a href=x>All link</a></p>",
            "Title All link",
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        ("</div></b>a <![odd[ b ]]> c < d", "a c < d"),
        ("""<p>a <a href='x>b</a></p><p>c <i title="y>d</i></p><p>e""", "a b c d e"),
    ],
)
def test_parses_markup_within_article(inside, text):
    assert main_text(f"<article>{inside}</article>") == text


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_subsequence_of_visible_text(parts):
    visible_chars = iter(
        "".join(part for part in parts if part[0] != "<").replace(" ", "")
    )
    assert all(
        char in visible_chars for char in main_text("".join(parts)).replace(" ", "")
    )


@pytest.mark.parametrize("start", ["<a ", "<!--", "</", "<?", '<a b="', "<!-- >"])
def test_drops_unterminated_markup(start):
    assert main_text("<article><p>kept" + start * 50_000) == "kept"


def test_handles_overlong_character_references():
    zeros, ones = "0" * 5000, "1" * 5000
    assert main_text(f"<article>&#{zeros}65; &#{ones}; &#{zeros};") == "A \ufffd \ufffd"


def test_handles_long_and_deeply_nested_pages():
    for fragment in ("<p>x</p><nav>no</nav>", "<div>x"):
        assert main_text("<article>" + fragment * 20_000) == " ".join("x" * 20_000)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "<nav>only</nav>"),
        *[(3, LAYOUTS["no hints"])] * 2,
    ]
    pages_df = make_df(spark, rows, PAGES_SCHEMA).selectExpr("*", "0 AS text")
    extracted_df = extract_main_text(pages_df, fit_block_weights(pages_df))
    expected = [(None, ""), (1, ""), (2, ""), (3, CONTENT), (3, CONTENT)]
    assert collect_sorted_tuples(extracted_df, "page_id", "text") == expected
    assert fit_block_weights(pages_df.limit(0)) == PRIOR_WEIGHTS
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_fitted_weights_generalize_to_all_layouts(spark, tables_dir):
    weights = fit_block_weights(queries.read_table(spark, tables_dir, "pages"))
    assert weights != PRIOR_WEIGHTS
    assert {main_text(page, weights) for page in LAYOUTS.values()} == {CONTENT}


def test_extracts_article_text_from_sample_pages(spark, tables_dir):
    expected = []
    for page_id, url, page in collect_sorted_tuples(
        queries.read_table(spark, tables_dir, "pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_tuples(queries.page_texts(spark, tables_dir)) == expected


def test_page_texts_requires_both_classifier_and_smoothing(
    spark, tmp_path, monkeypatch
):
    expected = {AMBIGUOUS_HTML: f"{FIRST} See this {SECOND}"} | dict.fromkeys(
        LAYOUTS.values(), CONTENT
    )
    pages_df = make_df(spark, list(enumerate(expected)), PAGES_SCHEMA).selectExpr(
        "*", "'' AS url"
    )
    input_dir = write_table(pages_df, tmp_path, "pages")

    def count_correct_pages() -> int:
        actual = collect_sorted_tuples(
            queries.page_texts(spark, input_dir), "page_id", "text"
        )
        return len(set(actual) & set(enumerate(expected.values())))

    assert count_correct_pages() == len(expected)
    with monkeypatch.context() as patch:
        patch.setattr(
            extraction, "extract_main_text", partial(extract_main_text, smoothness=0)
        )
        assert 0 < count_correct_pages() < len(expected)
    monkeypatch.setattr(
        extraction, "fit_block_weights", lambda _: dict.fromkeys(PRIOR_WEIGHTS, 0)
    )
    assert count_correct_pages() == 0
