"""Test main-text extraction against hand-written expected output. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.samples import read_table_rows
from tunemill.llm import queries
from tunemill.llm.html_extraction import extract_main_text

LONG_PARAGRAPH = " ".join(
    ["The river rises in the hills and runs to the sea by way of the old town."] * 4
)
SECOND_LONG_PARAGRAPH = " ".join(
    ["It was a wet year, and the mill at the ford had to close for a month."] * 4
)
MEDIUM_PARAGRAPH = (
    "This is one of the notes that a reader of the story may be glad to have at hand."
)
KEYWORD_SPAM = " ".join(["cheap flights hotels deals tickets rooms"] * 7)
NON_ENGLISH_PARAGRAPH = " ".join(
    ["Река берёт начало среди холмов, затем течёт через старый город."] * 5
)
NAV_LINKS_HTML = '<div><a href="/">Home</a> | <a href="/news">News</a></div>'

CASES = {
    "null": (None, []),
    "empty": ("", []),
    "bare text": ("1 < 2 &amp; 3 &gt; 2", ["1 < 2 & 3 > 2"]),
    "only furniture": (
        f"<nav>{NAV_LINKS_HTML}</nav><footer>{LONG_PARAGRAPH}</footer>",
        [],
    ),
    "references and white space": (
        "<article><p> a\n\t b&nbsp;c &#233;&#xE9;&eacute; &amp;lt; x<b>y</b>z<br>w<br> <br>v</p>",
        ["a b c ééé &lt; xyz w", "v"],
    ),
    "unread elements": (
        """<title>T</title><article><script>s = "</p><p>code"</script><style>p{}</style>
        <!-- <p>remark</p> --><p title="a > b">Seen.</p><p hidden>No.</p><svg/>
        <div style="display: none"><p>No.</p></div><button>Go</button><P>Also seen.""",
        ["Seen.", "Also seen."],
    ),
    "declared article": (
        f"""<body class="has-sidebar"><header><h1>Site</h1></header><div>{LONG_PARAGRAPH}</div>
        <main><article><header><h1>Title</h1></header><p>Yes.</p><div class="ad-slot">{SECOND_LONG_PARAGRAPH}</div>
        <p>{KEYWORD_SPAM}</p><form>{MEDIUM_PARAGRAPH}</form><ul><li>One<li>Two</ul><p>{LONG_PARAGRAPH}</p>
        <h3>Elsewhere</h3>{NAV_LINKS_HTML}</article>
        <section id="userComments"><article>{SECOND_LONG_PARAGRAPH}</article></section></main>
        <aside>{SECOND_LONG_PARAGRAPH}</aside>""",
        ["Title", "Yes.", KEYWORD_SPAM, "One", "Two", LONG_PARAGRAPH],
    ),
    "title outside its article": (
        f'<div><h1>Title</h1><div class="entry-content"><p>{LONG_PARAGRAPH}</p></div></div><p>{MEDIUM_PARAGRAPH}</p>',
        ["Title", LONG_PARAGRAPH],
    ),
    "article known only by its title": (
        f"""<div class="k1"><p>{LONG_PARAGRAPH}</p></div><div class="k2"><h1>Title</h1><p>{SECOND_LONG_PARAGRAPH}</p>
        <p>Yes.</p></div><div><div><p>{LONG_PARAGRAPH}</p></div><div><p>{MEDIUM_PARAGRAPH}</p></div></div>""",
        ["Title", SECOND_LONG_PARAGRAPH, "Yes."],
    ),
    "comments known only by their heading": (
        f"<div><p>{LONG_PARAGRAPH}</p><h3>2 Comments</h3><div><p>{SECOND_LONG_PARAGRAPH}</p></div><p>{SECOND_LONG_PARAGRAPH}</p></div>",
        [LONG_PARAGRAPH],
    ),
    "wrapping form": (
        f"<form><h1>Title</h1><p>{LONG_PARAGRAPH}</p></form>",
        ["Title", LONG_PARAGRAPH],
    ),
    "short blocks inherit": (
        f"""{NAV_LINKS_HTML}<div>Between menus</div>{NAV_LINKS_HTML}<div><h2>Heading</h2><p>{LONG_PARAGRAPH}</p><p>Between.</p>
        <p>{SECOND_LONG_PARAGRAPH}</p><p>Last.</p><h2>Dangling</h2></div><div>Elsewhere</div>{NAV_LINKS_HTML}""",
        ["Heading", LONG_PARAGRAPH, "Between.", SECOND_LONG_PARAGRAPH, "Last."],
    ),
    "nearly good blocks need one good neighbour": (
        f"<div><p>{MEDIUM_PARAGRAPH}</p></div>{NAV_LINKS_HTML}<div><p>{MEDIUM_PARAGRAPH} Too.</p></div><p>{LONG_PARAGRAPH}</p>",
        [f"{MEDIUM_PARAGRAPH} Too.", LONG_PARAGRAPH],
    ),
    "no stop words": (
        f"<p>{LONG_PARAGRAPH}</p><p>{KEYWORD_SPAM}</p><p>{SECOND_LONG_PARAGRAPH}</p>",
        [LONG_PARAGRAPH, SECOND_LONG_PARAGRAPH],
    ),
    "unlisted language": (
        f"{NAV_LINKS_HTML}<div><p>{NON_ENGLISH_PARAGRAPH}</p></div><div>2024</div>",
        [NON_ENGLISH_PARAGRAPH],
    ),
    "links inside prose": (
        f'<p>{LONG_PARAGRAPH} <a href="/x">See here</a>.</p>',
        [f"{LONG_PARAGRAPH} See here."],
    ),
    "deep and long": ("<article>" + "<div>Line." * 30_000, ["Line."] * 30_000),
    "unfinished markup": (
        "<p>Kept &#" + "9" * 5000 + ";</b></div><a " * 9000,
        ["Kept �"],
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(None, name, markup, 0) for name, (markup, _) in CASES.items()] * 2
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text int"
    )
    return collect_rows(extract_main_text(pages_df), "url", "text")


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert [text for url, text in extracted if url == name] == [
        "\n".join(CASES[name][1])
    ] * 2


def test_extracts_exact_article_text_from_sample_pages(spark, small_dir):
    expected = []
    for page_id, url, markup in read_table_rows(
        small_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", markup, re.S)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(collect_rows(queries.page_main_texts(spark, small_dir)), expected)
