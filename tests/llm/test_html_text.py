"""Tests for main-text extraction from HTML. All pages here are synthetic."""

import html
import re

import pytest

from duebook.llm.html_text import (
    BAD,
    GOOD,
    LIKELY,
    SHORT,
    extract_main_text,
    reclassify_by_context,
    extract_page_text,
)
from tests.llm.support import collect_multiset, pages, read_rows

PROSE = " ".join(
    ["The boat was tied to the pier and it had been there for all of the winter."] * 4
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'


def test_extracts_exact_article_text_from_sample_pages(medium_dir):
    for (page,) in read_rows(medium_dir, "pages", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            re.sub("</?b>", "", block) for block in re.split("</?(?:p|h1|br)>", article)
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert extract_page_text(page) == "\n".join(filter(None, lines))


def test_pages_without_semantic_tags_use_block_classification():
    page = (
        f"<div>Sign in</div>{MENU}<h2>Boats</h2><div>{PROSE}</div><p>Later<p>{PROSE}<p>The end."
        f"<p>Print</p>{MENU}<div>&copy; Harbour Press</div>"
    )
    assert extract_page_text(page) == f"Boats\n{PROSE}\nLater\n{PROSE}\nThe end."
    assert (
        extract_page_text("<p>Closed today</p>") == "Closed today"
        and extract_page_text(MENU) == ""
    )


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_removes_boilerplate_containing_prose(wrapper):
    boilerplate = "".join(
        f"<{tag} {attributes}><p>{PROSE} No.</p></{tag}>"
        for tag, attributes in [
            ("aside", ""),
            ("form", ""),
            ("footer", ""),
            ("div", 'class="cookieNotice"'),
            ("section", "id=reader-comments"),
            ("article", "class=comment"),
            ("div", 'style="display: none"'),
        ]
    )
    page = f"<body class=sidebar><{wrapper} class=has-ads><p>{PROSE}</p>{boilerplate}</{wrapper}>"
    assert extract_page_text(page) == PROSE


@pytest.mark.parametrize(
    ("inside", "expected"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x1F600;</p>", "a&b <i> é\U0001f600"),
        ("<p>un<b>bro</b>ken \n\t text<br>on<br> <br>next", "unbroken text on\nnext"),
        ('<script>var p = "</p>";</script><!-- <p>no --><style>p{}</style>yes', "yes"),
        ("<header><h1><a href=/x>Title</a></h1></header><p>Body", "Title\nBody"),
        (f"<p>One{MENU}<p>Two <span class=ad>buy</span>three", "One\nTwo three"),
        (f"<![if x]><![bad[ ]]></i></div>&#{'9' * 5000};text <", "\ufffdtext <"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=["references", "spaces", "unseen", "heading", "links", "broken", "deep"],
)
def test_handles_markup_within_article(inside, expected):
    assert extract_page_text(f"{MENU}<article>{inside}</article>") == expected


@pytest.mark.parametrize(
    "layout",
    [
        "<form>{menu}<article>{story}</article>{box}</form>",
        "<form>{menu}{story}{box}</form>",
        '{menu}<article class="post comments-open">{story}{box}</article>',
        '<div class="content-sidebar-wrap"><div>{story}</div>{box}</div>{menu}',
    ],
)
def test_keeps_article_inside_boilerplate_like_wrapper(layout):
    widget = f"<div class=widget><p>{PROSE} No.</p></div>"
    page = layout.format(menu=MENU, story=f"<h1>Boats</h1><p>{PROSE}</p>", box=widget)
    assert extract_page_text(page) == f"Boats\n{PROSE}"


def test_heading_alone_does_not_prevent_boilerplate_removal():
    assert extract_page_text(f"<header><h1>Site</h1><p>{PROSE}</header>") == ""
    assert (
        extract_page_text(
            f"<div id=banner><h1>Site</h1></div><div id=cookies>{PROSE}</div>"
        )
        == ""
    )


@pytest.mark.parametrize("wrapper", ["main", "div"])
def test_teasers_in_article_tags_do_not_replace_main_content(wrapper):
    teaser = "<article><h3><a href=/next>Next</a></h3><p>Read on.</p></article>"
    page = f"<{wrapper}><h1>Boats</h1><p>{PROSE}</p>{teaser * 3}</{wrapper}>"
    assert extract_page_text(page) == f"Boats\n{PROSE}"
    assert (
        extract_page_text(
            f"<{wrapper}><h1>Site</h1><article>Brief.</article></{wrapper}>"
        )
        == "Brief."
    )


def test_reclassifies_ambiguous_blocks_by_nearest_classified_neighbours():
    labels = [SHORT, LIKELY, SHORT, GOOD, SHORT, BAD, LIKELY]
    assert reclassify_by_context(labels, edge=BAD) == [
        BAD,
        GOOD,
        GOOD,
        GOOD,
        BAD,
        BAD,
        BAD,
    ]


def test_handles_edge_case_rows_and_empty_table(spark):
    long_page = f"<p>{PROSE}" * 9000
    emoji_page = "<main>\U0001f600</main>"
    rows = [
        (1, "u", None),
        (None, None, ""),
        (2, "v", emoji_page),
        (2, "v", emoji_page),
        (3, "w", long_page),
    ]
    assert collect_multiset(extract_main_text(pages(spark, rows))) == {
        (1, "u", "", 0): 1,
        (None, None, "", 0): 1,
        (2, "v", "\U0001f600", 1): 2,
        (3, "w", "\n".join([PROSE] * 9000), (len(PROSE) + 1) * 9000 - 1): 1,
    }
    assert extract_main_text(pages(spark, [])).isEmpty()
