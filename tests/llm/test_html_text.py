import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallywheel.llm import jobs
from tallywheel.llm.html_text import LineBlockExtractor, with_main_text
from tallywheel.operators.frames import create_small_df
from tests.llm.corpus import with_conflicting_columns

# All pages are synthetic; some contain intentionally malformed markup.
LONG = "Long enough to be prose. " * 8 + "End."
OTHER = "Another part of the story. " * 6 + "Done."
MENU = (
    "<div><ul>" + "<li><a href='/x?a>b'>A section of this site</a>" * 12 + "</ul></div>"
)
LINKS = {
    "a menu": MENU,
    "a menu in one line": "<div><a href=/a>Home</a> | <a href=/b>News</a></div>",
    "listed teasers": "<ul>"
    + f"<li><h3><a href=/a>Another story</a></h3><p><a href=/a>{OTHER}</a></li>" * 2
    + "</ul>",
    "boxed teasers": "<div><h3><a href=/a>Another story</a></h3></div>" * 3,
}

PAGES = {
    "no hints but density": (
        f"{MENU}<div><div>Site name</div></div><div><div><h1>Title</h1><p>{LONG}<p>Ok.<p>{OTHER}</div></div>"
        f"<div><div>All rights reserved</div></div>{MENU}",
        f"Title\n{LONG}\nOk.\n{OTHER}",
    ),
    "two surges": (
        f"<div><p>{LONG}</div>{MENU}<div><p>{OTHER}</div>",
        f"{LONG}\n{OTHER}",
    ),
    "furniture longer than the article": (
        f"<header>{LONG}</header><div id=cookie-notice>{LONG}</div><article><header><h1>Hi</h1></header>"
        f"<p>One.<div class='ad slot'><div>{LONG}</div></div><form>{LONG}</form><p hidden>No<p>Two."
        f"<section class=comments><article>{LONG}</article></section></article><div>{LONG}</div><aside>{LONG}",
        "Hi\nOne.\nTwo.",
    ),
    "entities and spacing": (
        "<p> a&amp;b &lt;p&gt;\n\t in<b>line</b>&nbsp;&#233;&#x1F600; 1 < 2 &amp;amp;<br>next</p>",
        "a&b <p> inline é😀 1 < 2 &amp;\nnext",
    ),
    "code and comments": (
        '<TITLE>t</TITLE><script>a="</p><!--"</script><style>p{}</style><p>Te<!-- <p>no -->xt</p><script>cut off',
        "Text",
    ),
    "a table": ("<main><table><tr><td>a<td>b<tr><td>c</table></main>", "a b\nc"),
    "wrappers": (
        "<body class=sidebar><form><div class=has-sidebar><article>Text</article></div></form>",
        "Text",
    ),
    "stray and cut-off tags": ("</div></b><svg/><p>Text<a href='x", "Text"),
    "only furniture": (f"<nav>{LONG}</nav>{MENU}", ""),
    "deep nesting": ("<div><b>" * 20_000 + "Text" + "</i>" * 20_000, "Text"),
    "an endless number": ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(name):
    page, expected = PAGES[name]
    assert LineBlockExtractor().main_text(page) == expected


def test_content_ranges_span_from_density_rise_to_drop():
    lengths = np.array([9, 0, 0, 0, 5, 200, 0, 0, 7, 0, 0, 0, 30, 0, 0, 0, 50, 50])
    assert list(LineBlockExtractor().stretches(lengths)) == [(4, 9), (16, 18)]


@pytest.mark.parametrize("length", [80, 600])
def test_long_paragraph_does_not_suppress_rest_of_split_article(length):
    first, second = "a" * 5000, "b" * length
    page = f"<div><p>{first}</p></div><div class=ad>Buy now</div><div><p>{second}</p></div>"
    assert LineBlockExtractor().main_text(page) == f"{first}\n{second}"


@pytest.mark.parametrize("tag", ["main", "article"])
@pytest.mark.parametrize("name", LINKS)
def test_drops_link_blocks_but_keeps_short_text_inside_article(tag, name):
    links = LINKS[name]
    page = f"<{tag}>{links}<h1>Title</h1><div><div><div><p>{LONG}</div></div></div>{links}<p>Ok.{links}</{tag}>"
    assert LineBlockExtractor().main_text(page) == f"Title\n{LONG}\nOk."


def test_keeps_links_in_article_content():
    page = (
        f"<article><h1><a href=/a>Title</a></h1><section><p>{LONG}</section><section><h2><a href=#b>Part</a></h2>"
        "<ul><li>See <a href=/c>the whole report</a></ul></section><p><a href=/d>Source</a></article>"
    )
    assert (
        LineBlockExtractor().main_text(page)
        == f"Title\n{LONG}\nPart\nSee the whole report\nSource"
    )


@given(
    st.lists(
        st.sampled_from(
            "< > <p> </p> <li> <nav> <article> </article> <!-- <script & = ' a \n".split(
                " "
            )
        )
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    text = LineBlockExtractor().main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_null_empty_duplicate_and_very_long_pages(spark):
    html_values = [None, "", "<p>a", "<p>a", f"<p>{LONG}" * 5000]
    pages_df = with_conflicting_columns(
        create_small_df(spark, [(value,) for value in html_values], "html string"),
        "text",
    )
    assert [row.text for row in with_main_text(pages_df).collect()] == [
        "",
        "",
        "a",
        "a",
        "\n".join([LONG] * 5000),
    ]
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_full_article_from_each_page(spark, medium_dir):
    def extract_article_text(page):
        blocks = re.split(
            r"<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in jobs.read_table(spark, medium_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text
        for row in jobs.extract_main_text(spark, medium_dir).collect()
    } == expected
