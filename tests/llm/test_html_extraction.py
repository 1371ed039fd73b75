"""Tests for HTML main text extraction. The pages, ads and reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm import queries
from shelfrank.llm.html_extraction import extract_article_text
from tests.llm.corpus import generate_prose, read_stored_rows

TITLE = "A headline"
PARAGRAPHS = [
    generate_prose(1, 60),
    "Short.",
    generate_prose(2, 40),
    generate_prose(3, 25),
]
ARTICLE = "\n".join([TITLE, *PARAGRAPHS])
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS = "".join(f'<li><a href="/{n}">{generate_prose(n, 4)}</a>' for n in range(12))


def comments(css_class: str) -> str:
    return "".join(
        f'<div class="{css_class}"><p>Reader {n}</p><p>{generate_prose(20 + n, 70)}</p></div>'
        for n in range(6)
    )


LAYOUTS = {
    "semantic tags": f"""<header><h1>The site</h1><p>{generate_prose(9, 12)}</p></header><nav><ul>{LINKS}</ul></nav>
        <main><article><header><h1>{TITLE}</h1></header>{BODY}<aside>{generate_prose(10, 40)}</aside></article>
        <section>{comments("x")}</section></main>
        <form><p>{generate_prose(11, 30)}</p></form><footer>{generate_prose(12, 200)}</footer>""",
    "named parts": f"""<div class="page has-sidebar"><div id="cookie-notice">{generate_prose(9, 50)}</div>
        <div class="post"><h1>{TITLE}</h1><div class="entry">{BODY}
        <div class="ad-slot">{generate_prose(10, 30)}</div></div></div>
        <div class="sidebar"><p>{generate_prose(11, 300)}</p></div><div id="comments">{comments("comment")}</div></div>""",
    "meaningless names": f"""<div class="q"><ul>{LINKS}</ul></div><div class="w">{generate_prose(9, 30)}</div>
        <div class="e"><h1>{TITLE}</h1>{BODY}</div><div class="r"><h3>More</h3><p>{generate_prose(10, 50)}</p></div>
        <div class="t">{comments("z")}</div><div class="u">{generate_prose(11, 20)}</div>""",
    "headline apart from the text": f"""<div class="w">{generate_prose(9, 30)}</div><div class="e"><h1>{TITLE}</h1>
        <div class="i">{BODY}</div></div><div class="t">{comments("z")}</div>""",
    "no names": f"""<div><ul>{LINKS}</ul></div><div><h2>{TITLE}</h2>{BODY}</div>
        <div><p>{generate_prose(9, 20)}<p>{generate_prose(8, 9)}</div>""",
    "table": f"""<table><tr><td colspan=2>{generate_prose(9, 8)}<tr><td><ul>{LINKS}</ul><td><h1>{TITLE}</h1>
        {"<br><br>".join(PARAGRAPHS)}<tr><td>{generate_prose(10, 15)}</table>""",
    "wrapped paragraphs": f"""<div>{generate_prose(9, 9)}</div><div><h1>{TITLE}</h1>
        {"".join(f"<div><p>{text}</p></div>" for text in PARAGRAPHS)}</div>""",
    "comments and an advert inside": f"""<article><h1>{TITLE}</h1><div class="k">{generate_prose(9, 20)}</div>{BODY}
        <h3>Readers</h3><div class="t">{comments("z")}</div></article>""",
    "more comments than text": f"""<div><h2>{TITLE}</h2><div class="i">{BODY}</div>
        <div class="t">{"".join(f"<div>{generate_prose(n, 40)}</div>" for n in range(9))}</div></div>""",
    "advert with a link inside": f"""<div><h1>{TITLE}</h1>{BODY}
        <div class="k"><p>{generate_prose(9, 15)}</p><p><a href="/buy">Order now</a></p></div></div>""",
    "flat": f"<div>{generate_prose(9, 30)}</div><h1>{TITLE}</h1>{BODY}<div>{generate_prose(10, 20)}</div>",
    "paragraphs of many classes": f"""<div><h1>{TITLE}</h1>
        {"".join(f"<div class={css_class}>{text}</div>" for css_class, text in zip("abcd", PARAGRAPHS))}</div><div>End</div>""",
    "site name above the headline": f"<div><h1>Site</h1><p>{generate_prose(9, 25)}</div><div><h2>{TITLE}</h2>{BODY}</div>",
    "page in a form": f"<form><div class=menu>{generate_prose(9, 9)}</div><div><h1>{TITLE}</h1>{BODY}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_article_text(
            f"<html><head><title>{TITLE} | Site</title></head><body>{LAYOUTS[layout]}</body>"
        )
        == ARTICLE
    )


def test_prefers_short_article_over_unlabelled_comments():
    page = f"<div><h1>{TITLE}</h1><p>{generate_prose(1, 12)}</p></div><div><h3>Readers</h3>{comments('z')}</div>"
    assert extract_article_text(page) == f"{TITLE}\n{generate_prose(1, 12)}"


def test_numbered_steps_are_not_misclassified_as_comments():
    steps = [(f"Step {n}", generate_prose(n, 80)) for n in range(4)]
    markup = "".join(
        f'<div class="s"><p>{name}</p><p>{text}</p></div>' for name, text in steps
    )
    text = extract_article_text(
        f"<div><h1>{TITLE}</h1><p>{generate_prose(9, 12)}</p>{markup}</div>"
    )
    assert text.splitlines() == [
        TITLE,
        generate_prose(9, 12),
        *(line for step in steps for line in step),
    ]


def test_keeps_short_blocks_inside_article():
    short_blocks = "<h2>Sub</h2><ul><li>one<li>two</ul><blockquote>quoted</blockquote><table><tr><td>1<td>2</table>"
    sections = f"<section>{BODY}</section><section>{short_blocks}</section>"
    page = f"<div><h1>{TITLE}</h1>{sections}<ul>{LINKS}</ul></div><div>End</div>"
    assert extract_article_text(page) == ARTICLE + "\nSub\none\ntwo\nquoted\n1\n2"


def test_strips_markup_and_decodes_entities_once():
    page = """<article><p title="a > b">  Fish &amp;amp;\n\t chips,<b> 1 < 2</b>&#8364;<!-- <p>no</p> -->
        <script>var end = "</p>";</script><button>Buy</button>to<i>go</i> <a href=x>here</a>.<p hidden>no<P>&lt;p&gt;"""
    assert extract_article_text(page) == "Fish &amp; chips, 1 < 2€ togo here.\n<p>"


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_article_text(
            f"<nav>Home</nav><ul>{LINKS}</ul><article></article><footer>{generate_prose(1)}</footer>"
        )
        == ""
    )


@pytest.mark.parametrize(
    "piece", ["<div>a", "<svg>", "<a b='", "</p>", "<!--", "&#9", "9", "<p class=x "]
)
def test_handles_large_malformed_pages_in_linear_time(piece):
    assert isinstance(extract_article_text("&#" + piece * 50_000), str)


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &;a",
                "<p>",
                "</div>",
                "<div>",
                "<h1>",
                "<td>",
                "<script>",
                "<a href>",
            ]
        )
    )
)
def test_output_lines_are_non_empty_and_whitespace_normalized(fragments):
    text = extract_article_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_extracts_articles_from_sample_pages(spark, shop_dir):
    rows_by_id = {
        row.page_id: row for row in queries.page_main_text(spark, shop_dir).collect()
    }
    for page_id, url, markup in read_stored_rows(
        shop_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", markup, re.S)[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert rows_by_id.pop(page_id) == (page_id, url, text, len(text))
    assert not rows_by_id
