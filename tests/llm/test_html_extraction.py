"""Tests for single-page text extraction and per-host consensus, using synthetic HTML."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fadeout.llm import queries, skew
from fadeout.llm.html_extraction import extract_main_text
from fadeout.llm.page_outline import OutlineParser
from fadeout.session import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    collect_by_id,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"
ASIDE_TEXT = generate_text(200, 0)
FRAGMENTS = "<p> </p> <div> </div> <nav> <b> </b> <td> <br/> < <! &# x".split()


def extract_page_text(page: str) -> str:
    outline = OutlineParser(page)
    return outline.text([outline.best()])


def make_two_column_page(
    page_id: int, article: str, teaser: str, article_class: str = "left"
) -> str:
    return f"""<div class="page-{page_id}"><div class="{article_class} item-{page_id}"><p>{article}</div>
        <div class="right"><p>{teaser}</div></div>"""


def test_query_extracts_article_text_blocks(spark, small_data):
    expected = []
    for page in read_parquet_rows(small_data, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        queries.page_texts(spark, small_data).drop("path", "by_consensus"), expected
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just  text", "just text"),
        (
            "<p>a&amp;b &#x1D4B3;&nbsp;\n c<p>un<b>bro</b>ken <a>link</a>",
            "a&b 𝒳 c\nunbroken link",
        ),
        (
            "<title>t</title><script>'<p>x'</script><style>p{}</style><!-- c --><p>a",
            "a",
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><th>c<th>d</table><pre> e\n f</pre>",
            "a\nb\nc\nd\ne f",
        ),
        ("<header>site</header><article><header><h1>T</h1></header>a<footer>f", "T\na"),
        (
            f"<article>a<div class='ad'>{ASIDE_TEXT}</div>b<form><p>{ASIDE_TEXT}</form></article>",
            "a\nb",
        ),
        (
            f"<main><p>{ASIDE_TEXT}<section id=comments><article>{ASIDE_TEXT * 9}</article></main>",
            ASIDE_TEXT,
        ),
        (
            f"<div class=cookie-notice><div>{ASIDE_TEXT}</div></div><aside>{ASIDE_TEXT}</aside><p>a",
            "a",
        ),
        ("<form><nav>n</nav><div class='content has-sidebar'>a</div></form>", "a"),
        (
            "<p>a<span hidden>b</span><span style='display: none'>c</span><![if x]>d",
            "ad",
        ),
        (
            f"<article><h1>T</h1><div class=content>{ASIDE_TEXT}</div></article>",
            f"T\n{ASIDE_TEXT}",
        ),
        (
            "<h2 id=related-work>a</h2><pre>b <span class=comment>c</span></pre>",
            "a\nb c",
        ),
        ("<b><article>a</b> b</article>", "a b"),
        ("<nav>n</nav><footer><div>f</div></footer>", ""),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "\ufffd A"),
        ("<p>cut off <a href='x" + "<a " * 50_000, "cut off"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(17),
)
def test_extracts_text_from_single_page(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "wrapper",
    [
        "<FORM id=page action='/post'>{}</FORM>",
        "<div class='page fixed-header'>{}</div>",
        "<div class=hasSidebar>{}</div>",
        "<article class='post comments-open'>{}</article>",
    ],
)
def test_keeps_article_inside_boilerplate_like_wrapper(wrapper):
    article = wrapper.format(f"<div class=text><h1>T</h1><p>{ASIDE_TEXT}</div>")
    assert (
        extract_page_text(
            f"<form><p>{ASIDE_TEXT * 2}</form>{article}<div>small print</div>"
        )
        == f"T\n{ASIDE_TEXT}"
    )


@pytest.mark.parametrize(
    ("attribute", "text"),
    [
        ("class=commentList", "a"),
        ("id=CookieBanner", "a"),
        ("class=ad1", "a"),
        ("id=sidebar2", "a"),
        ("role=dialog", "a"),
        ("class=css-1ad2f", "a\nb"),
        ("id=p-7c1e-ad42", "a\nb"),
        ("class=leadText", "a\nb"),
    ],
)
def test_detects_boilerplate_across_naming_styles_but_not_in_hashes(attribute, text):
    assert extract_page_text(f"<article><p>a<div {attribute}>b</div></article>") == text


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_blocks(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(block == block.strip() != "" for block in text.split("\n"))


@pytest.mark.parametrize("broadcast_rows", [0, 100], ids=["salted", "broadcast"])
def test_host_consensus_overrides_outlier_pages(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    articles = {n: generate_text(80, n) for n in range(10)}
    rows = [
        (
            n,
            f"https://news.example/{n}",
            make_two_column_page(n, article, "more", "left" if n % 3 else "wide"),
        )
        for n, article in articles.items()
    ]
    rows += [
        (
            10,
            "http://user@NEWS.example:80/?x",
            make_two_column_page(10, "brief", ASIDE_TEXT),
        ),
        (
            11,
            "https://news.example/11",
            make_two_column_page(11, "brief", ASIDE_TEXT, "wide"),
        ),
        (12, "https://news.example/12", make_two_column_page(12, "", ASIDE_TEXT)),
        (13, "https://news.example/13", "<section>own layout</section>"),
        (14, "https://other.example/", make_two_column_page(14, "brief", ASIDE_TEXT)),
        (15, None, make_two_column_page(15, "brief", ASIDE_TEXT)),
    ]
    actual = collect_by_id(
        extract_main_text(create_local_df(spark, rows, PAGE_SCHEMA)), "text"
    )
    outlier_texts = ["brief", "brief", "", "own layout", ASIDE_TEXT, ASIDE_TEXT]
    assert actual == articles | dict(enumerate(outlier_texts, 10))


def test_excludes_sidebars_sharing_the_consensus_path(spark):
    named_layouts = [
        '<div class=row><div class="col-md-4">{side}</div><div class="col-md-8">{story}</div>',
        "<div class=css-1a2b3c>{story}</div><div class=css-9z8y7x>{side}</div>",
        "<div id=left>{side}</div><div id=middle>{story}</div>",
    ]
    unnamed_layouts = [
        "<table><tr><td>Site<tr><td><a>Home</a><td>{story}<td>{side}<tr><td>Imprint</table>",
        "<div><a>Home</a></div><div>{story}</div><div>{side}</div>",
        "<div class=box><a>Home</a></div><div class=box>{story}</div>",
        "<div class=page-{n}><div class=c1>{side}</div><div class=c2>{story}</div></div>",
    ]
    cases = [
        (layout, generate_text(80, n), "more")
        for layout in named_layouts + unnamed_layouts
        for n in range(4)
    ]
    cases += [(layout, "brief", ASIDE_TEXT) for layout in named_layouts]
    hosts = {
        layout: f"//host{n}.example"
        for n, layout in enumerate(named_layouts + unnamed_layouts)
    }
    rows = [
        (n, hosts[layout], layout.format(n=n, story=article, side=sidebar))
        for n, (layout, article, sidebar) in enumerate(cases)
    ]
    result_df = extract_main_text(create_local_df(spark, rows, PAGE_SCHEMA))
    expected = [(n, article, True) for n, (_, article, _) in enumerate(cases)]
    assert_same_rows(result_df.select("page_id", "text", "by_consensus"), expected)


@pytest.mark.parametrize(
    "part",
    [
        "<div class=text id=part{n}>{text}</div>",
        "<section id=part{n}>{text}</section>",
        "<div class=text><div>{text}</div></div>",
    ],
)
def test_extracts_all_parts_of_split_article(part):
    parts = (
        part.format(n=n, text=text)
        for n, text in enumerate(["first", ASIDE_TEXT, "last"])
    )
    outline = OutlineParser("<div class=break>pause</div>".join(parts))
    assert (
        outline.text(outline.article_at(outline.best().path))
        == f"first\n{ASIDE_TEXT}\nlast"
    )
    assert outline.article_at(-1) == []


def test_handles_edge_case_rows(spark):
    cases = [
        (1, "https://a.example", None, ""),
        (2, "not a url", "", ""),
        (None, None, "<p>x", "x"),
        *[(3, "https://a.example", "<article>twice</article>", "twice")] * 2,
        (4, "https://a.example", f"<article>{LONG_TEXT}<p>end", f"{LONG_TEXT}\nend"),
        (5, "//b", "<div><div><main>one</main></div></div><div><div><main>two", "one"),
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    )
    expected = [(i, url, text, len(text)) for i, url, _, text in cases]
    assert_same_rows(extract_main_text(pages_df).drop("path", "by_consensus"), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []
