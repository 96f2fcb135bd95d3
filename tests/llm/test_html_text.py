"""Tests for main text extraction and site template removal. All pages and sites are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storefeed.llm.corpus import read_table
from storefeed.llm.html_text import extract_text, learn_templates, main_text
from storefeed.llm.queries import main_texts
from storefeed.operators import joins
from tests.comparing import values
from tests.llm.texts import LONG_TEXT, with_clashing_columns


@pytest.fixture
def extract(spark):
    def run_extraction(rows):
        pages = with_clashing_columns(
            spark.createDataFrame(
                rows, "page_id long, url string, html string"
            ).coalesce(2)
        )
        return values(extract_text(pages, learn_templates(pages)), "page_id", "text")

    return run_extraction


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a &amp;lt; b&#233;&nbsp; c\n d<br>e<P>f<b>g</b></p>h",
            ["a &lt; bé c d e", "fg", "h"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c --><p>1 < 2',
            ["1 < 2"],
        ),
        (
            '<p title="a > b" hidden>no<p data-x=\'>\'>yes<span class="ad-slot">no</span>!',
            ["yes!"],
        ),
        (
            "<header><h1>site</h1></header><nav>n</nav><p>a<aside>s</aside><form>f</form><footer>c",
            ["a"],
        ),
        (
            "x<main>y<article><header><h1>t</h1>by me</header><p>a<article>reply</article></article></main>",
            ["t", "a"],
        ),
        (
            '<div class="has-sidebar"><p>a</p><div id="comments"><article>c</article></div></div>',
            ["a"],
        ),
        (
            "<form><main><ul><li>a<li class=share>s<li>b</ul><table><tr><td>c<td>d</main></form>",
            list("abcd"),
        ),
        (
            '<div><a href="/">Home</a> | <a href=/x/>More</a></div><p>See <a>this</a> page',
            ["See this page"],
        ),
        (
            "<p>ad<div><div><h1>t</h1>me</div><div>a long story</div></div><p>wow",
            ["t", "me", "a long story"],
        ),
        (
            "<article><div><h1>t</h1>the story</div>end</article><article>teaser</article>",
            ["t", "the story", "end"],
        ),
        ("</div></p><svg/>a<div><p><b>b</div>c<a href=", ["a", "b", "c"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000 + "&#" + "9" * 5000, ["deep�"]),
    ],
    ids=range(12),
)
def test_extracts_text_blocks_from_html(html, blocks):
    assert main_text(html) == "\n\n".join(blocks)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ p div li tr td h1 a main nav script <!-- = " x &'.split() + [" "]
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(fragments)).split("\n\n")
    )


def test_extracts_exact_article_text_from_sample(spark, sample):
    expected = []
    for page_id, url, html in values(read_table(spark, sample, "pages")):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (
            unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(" ".join(block) for block in blocks if block)
        expected.append((page_id, url, text, len(text)))
    assert values(main_texts(spark, sample)) == expected


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_removes_boilerplate_per_host(extract, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    page = '<div class="q{0}"><p>Welcome!</p></div><div><p>Story {0}<p>{1}</div><div>Page {0}<p>All ours.</div>'
    rows = [
        (n, f"https://me@A.example:80{n}/", page.format(n, "Twice" * (n < 2)))
        for n in range(6)
    ]
    rows += [(6 + n, f"//b.example/{n}", page.format(0, "")) for n in range(4)]
    texts = [text for _, text in extract(rows)]
    assert texts[:6] == [
        "Story %d%s\n\nPage %d" % (n, "\n\nTwice" * (n < 2), n) for n in range(6)
    ]
    assert texts[6:] == ["Welcome!\n\nStory 0\n\nPage 0\n\nAll ours."] * 4


def test_removes_article_blocks_only_if_on_nearly_all_pages(extract):
    rows = [
        (
            n,
            "http://a.example",
            f"<article><p>{n}<p>{'Quote' * (n % 2)}<p>Tell a friend",
        )
        for n in range(20)
    ]
    assert extract(rows) == [
        (n, f"{n}\n\nQuote" if n % 2 else str(n)) for n in range(20)
    ]


def test_handles_edge_case_rows(extract):
    long_page = LONG_TEXT.replace("\n", "<p>")
    rows = [(None, None, "<p>a")] * 3 + [
        (1, "no url", None),
        (2, "http://a.example", ""),
        (3, "", long_page),
    ]
    assert extract(rows) == [(None, "a")] * 3 + [
        (1, ""),
        (2, ""),
        (3, LONG_TEXT.replace("\n", "\n\n")),
    ]


def test_handles_empty_table(extract):
    assert extract([]) == []
