"""Tests for main text extraction, using synthetic HTML pages."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_sorted,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)
from tripmill.llm.extraction import extract_main_text, main_text
from tripmill.llm.queries import page_texts

FIRST_PARAGRAPH = "The river rose overnight, and by morning, the lower town was under a foot of water."
SECOND_PARAGRAPH = "Boats were brought in, pumps ran all day, and nobody was hurt."
STORY = f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = (
    "<li><a href='/x'>Another story, with commas, many, many, commas, in its title</a>"
    * 9
)
COMMENTS_HTML = (
    "<p>I think, on the whole, and with respect, that this is, as ever, quite wrong.</p>"
    * 9
)


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{LINKS_HTML}</ul></div><div>{BODY}</div><div>Made in 2020</div>",
        f"<header><h1>Site</h1></header><main>{BODY}</main><aside>{COMMENTS_HTML}</aside><footer>x",
        f"<div class='post'>{BODY}</div><div id='readerComments'><article>{COMMENTS_HTML}</article>",
        f"<p>We use cookies, sorry.</p><article>{BODY}<ul>{LINKS_HTML}</ul></article><div>Buy!</div>",
        f"<article><p>{FIRST_PARAGRAPH}<div class='ad-slot'>Buy</div><form>Mail</form><p>{SECOND_PARAGRAPH}</article>",
        f"<div><div><p>{FIRST_PARAGRAPH}</p></div><div>{LINKS_HTML}</div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
        f"<article><section><div><p>{FIRST_PARAGRAPH}</div></section><section>{SECOND_PARAGRAPH}</section></article>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{BODY}</table>",
        f"<title>T</title><style>p{{}}</style><script>a='</p>'</script><!-- x -->{BODY}<p hidden>x",
        f"<div class='page with-sidebar'><div class='tag-social'>{BODY}</div><aside>{COMMENTS_HTML}",
        f"<div>{BODY}</div><div><div><h3>12 Comments</h3></div>{COMMENTS_HTML}</div>",
        f"<article>{BODY}<section><h2>Kommentare (3)</h2>{COMMENTS_HTML}</section></article>",
        f"{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}",
    ],
)
def test_removes_boilerplate(page):
    assert main_text(page) == STORY


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a&amp;b &lt;i&gt;\n\t&#233;&#x1F600; c<b>d</b><br>e &am</p>",
            "a&b <i> é😀 cd e &am",
        ),
        (
            "<article><header><h1>T</h1></header><p><b>a<br><p>b<ul><li>c<li>d</ul>e",
            "T|a|b|c|d|e",
        ),
        (
            f"<div><p>{FIRST_PARAGRAPH}<p><a href=x>Source</a></div>",
            f"{FIRST_PARAGRAPH}|Source",
        ),
        (f"<form><div class='has-sidebar'><h1>T</h1>{BODY}</div></form>", f"T|{STORY}"),
        (
            f"<article class=sponsored><h1>T</h1>{BODY}</article><aside>{COMMENTS_HTML}",
            f"T|{STORY}",
        ),
        (
            f"<article><p>{FIRST_PARAGRAPH}<h2>Comments</h2><p>{SECOND_PARAGRAPH}",
            f"{FIRST_PARAGRAPH}|Comments|{SECOND_PARAGRAPH}",
        ),
        (
            "<div><p>a <span class=ad>Buy</span><button>Go</button>b<p>a b</div>",
            "a b|a b",
        ),
        ("<div><i>x</i><div><p>one</div></div><nav>y</nav><![odd]>", "x|one"),
        (f"<nav>Home</nav><ul>{LINKS_HTML}</ul>", ""),
    ],
)
def test_decodes_and_normalizes_text_blocks(page, text):
    assert main_text(page) == text.replace("|", "\n\n")


TAGS = "p div li td tr h1 a b article nav form svg script br".split()
HTML_FRAGMENTS = [
    *(f"<{t}>" for t in TAGS),
    *(f"</{t}>" for t in TAGS),
    *"<![ <!-- <? &# < > x".split(),
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_malformed_html_returns_trimmed_text(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()


@pytest.mark.parametrize("scrap", ["<a ", "<!--", '<a b="', "<b><div></b>"])
def test_repeated_malformed_markup_parses_within_time_limit(scrap):
    start_time = time.process_time()
    assert main_text(f"<article>{BODY}</article>{scrap * 30_000}") == STORY
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    pages = [
        None,
        "",
        BODY,
        BODY,
        "<div>" * 20_000 + "deep 😀",
        f"<article>{BODY * 10_000}",
    ]
    pages_df = table(spark, enumerate(pages), "page_id bigint, html string")
    rows = collect_sorted(
        extract_main_text(with_conflicting_columns(pages_df, "text", "n_chars")),
        "page_id",
    )

    expected_texts = ["", "", STORY, STORY, "deep 😀", "\n\n".join([STORY] * 10_000)]
    assert [(row["text"], row["n_chars"]) for row in rows] == [
        (t, len(t)) for t in expected_texts
    ]
    assert preserves_conflicting_columns(rows)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_returns_full_articles(spark, typical_dir):
    pages = (
        pq.read_table(f"{typical_dir}/pages.parquet")
        .sort_by("page_id")["html"]
        .to_pylist()
    )
    for page, row in zip(
        pages, collect_sorted(page_texts(spark, typical_dir), "page_id"), strict=True
    ):
        blocks = re.split(
            "<h1>|<p>", page.partition("<article>")[2].partition("</article>")[0]
        )
        words = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in blocks
        )
        assert row["text"] == "\n\n".join(" ".join(block) for block in words if block)
