"""Check that HTML extraction returns the full article text without boilerplate. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.html_blocks import parse_blocks
from factorloom.llm.html_extraction import extract_main_text
from factorloom.llm.path_ratios import (
    select_content_blocks,
    compute_path_totals,
    smooth_scores,
)
from tests.llm import brute_force
from tests.llm.made_up import make_documents_df, random_text


def random_paragraph(n_words, seed):
    return " ".join(random_text(n_words, seed).split())


TITLE = "A title"
FIRST = random_paragraph(90, 1)
LAST = random_paragraph(60, 2)
OTHER = random_paragraph(25, 3)
BODY_HTML = f"<p>{FIRST}</p><h2>More</h2><ul><li>one<li>two</ul><p>Short.<blockquote><p>{LAST}</p></blockquote>"
ARTICLE_TEXT = f"{TITLE} {FIRST} More one two Short. {LAST}"
HTML_FRAGMENTS = "<p> </p> <td> <tr> <li> </ul> <div> </div> <b> <svg> </svg> <hr> <h1> <header> < <! x &#".split()
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(12)
)


def main_text(page):
    return " ".join(
        block.text
        for block in select_content_blocks(*parse_blocks(page), threshold=0.5)
    )


@pytest.mark.parametrize(
    "page",
    [
        f"""<html><head><title>x</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
        <header><h1>Site</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><div class="ad">{OTHER}</div><!-- {OTHER} -->
        <main><article><header><h1>{TITLE}</h1></header><div class="text">{BODY_HTML}</div><aside>{OTHER}</aside>
        <form><p>{OTHER}</p><button>Go</button></form><p hidden>{OTHER}</p></article>
        <section id="comments">{8 * f"<article><p>{FIRST}</p></article>"}</section></main><footer>{OTHER}</footer>""",
        f"""<body><div><ul>{NAV_LINKS_HTML}</ul></div><div>{OTHER}</div><div><div><h1>{TITLE}</h1>{BODY_HTML}</div>
        <div><h3>Also</h3><p>{OTHER}</p><ul>{NAV_LINKS_HTML}</ul></div></div><div><p>{OTHER}</p></div></body>""",
        f"""<div class="page has-sidebar"><div class="c1"><h1>{TITLE}</h1><div class="c2">{BODY_HTML}</div></div>
        <div class="c3">{9 * f'<div class="c4"><p class="c5">Someone</p><p>{OTHER}</p></div>'}</div></div>""",
        f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td><h1>{TITLE}</h1>{BODY_HTML}<td><p>{OTHER}</table>",
        f"<h1>{TITLE}</h1>{BODY_HTML}",
        f"""<body><div><h1>{TITLE}</h1><section><p>{FIRST}</p></section><section><h2>More</h2><p>one two<p>Short.
        </section><section><p>{LAST}</p></section></div><div><p>{OTHER}</p></div></body>""",
    ],
    ids=[
        "semantic",
        "bare divs",
        "opaque classes",
        "table layout",
        "fragment",
        "sections",
    ],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("inner", ["<article>{}</article>", "<div>{}</div>"])
@pytest.mark.parametrize(
    "outer",
    [
        '<form id="page">{}</form>',
        '<div class="content-sidebar-wrap">{}</div>',
        '<div class="post comments-open">{}</div>',
        '<div class="page sidebar-left">{}</div>',
        '<header><a href="/">Site</a>{}',
    ],
)
def test_ignores_boilerplate_markers_on_page_wrapper(outer, inner):
    page = f"<nav><ul>{NAV_LINKS_HTML}</ul></nav>{inner.format(f'<h1>{TITLE}</h1>{BODY_HTML}')}<aside><p>{LAST}</p></aside>"
    assert (
        main_text(f"<body>{outer.format(page)}<div>{OTHER}</div></body>")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "article",
    [
        f'<article class="post comments-open"><h1>{TITLE}</h1><p>{FIRST}</p></article>',
        f'<article><p>{FIRST}</p><section id="related-work"><h2>Related work</h2><p>Little.</p></section></article>',
        f'<article><header class="header"><h1>{TITLE}</h1><p>The lead.</p></header><p>{FIRST}</p></article>',
        '<article><p>See <a class="related-link" href="/r">the full report</a> for more.</p></article>',
        f"<article><p>{FIRST}</p>{2 * '<div><pre>some code</pre></div>'}<ul><li>one</li><li>two</li></ul></article>",
        f"<article><p>{FIRST}</p>{2 * '<div><h2>A chapter</h2><p>Short.</p></div>'}</article>",
        f"<article><p>{FIRST}</p>{2 * '<div><p>Note</p><p>Mind this.</p></div>'}<p>The end.</p></article>",
        f"<article><h1>{TITLE}</h1><p>By Someone, in May.</p><div>{OTHER}</div><div>{LAST}</div></article>",
        f"<article><p>{LAST}</p><div>{3 * f'<div><p>{LAST}</p><p>{OTHER}</p></div>'}</div></article>",
        f"<article><p>{LAST}</p><div>{2 * f'<div><p>{LAST}</p></div>'}</div></article>",
        f"<article><p>{FIRST}</p><p>{LAST}</p>{2 * '<div><p>A footnote.</p></div>'}</article>",
        f'<article><div class="header"><h1>{TITLE}</h1></div><p>{FIRST}</p></article>',
    ],
    ids="state id lead link listings chapters notes divs columns wrapped footnotes title".split(),
)
def test_preserves_all_article_text(article):
    page = f"<header><p>{OTHER}</p></header>{article}<footer>{LAST}</footer>"
    assert main_text(page) == " ".join(re.sub("<[^>]*>", " ", article).split())


@pytest.mark.parametrize(
    "comments",
    [
        f"""<div class="c3">{4 * f'<div class="c4"><p class="c5">Someone</p><p>{OTHER}</p></div>'}</div>""",
        3 * f"<div><h4>Someone</h4><p>{FIRST}</p></div>",
        f"<div>{3 * '<div><p>Thanks, I liked it!</p></div>'}</div>",
        f"<h2>3 Responses</h2><ol>{3 * f'<li><p>Someone</p><p>{OTHER}</p></li>'}</ol>",
        f"<section>{2 * f'<article><p>{OTHER}</p></article>'}</section>",
        f"<div><h3>Reader comments</h3><p>{OTHER}</p></div>",
        f"<div><h3>Comments (9)</h3>{9 * f'<p>{FIRST}</p>'}</div>",
    ],
    ids=[
        "opaque classes",
        "long ones",
        "one-liners",
        "list",
        "nested articles",
        "headed",
        "headed and long",
    ],
)
def test_removes_unmarked_comments_inside_article_element(comments):
    assert (
        main_text(f"<article><h1>{TITLE}</h1>{BODY_HTML}{comments}</article>")
        == ARTICLE_TEXT
    )


@settings(deadline=None)
@given(
    st.recursive(
        st.lists(st.sampled_from([TITLE, OTHER, LAST]), min_size=1),
        st.lists,
        max_leaves=12,
    )
)
def test_scores_match_recursive_reference(tree):
    def to_html(node):
        return (
            f"<p>{node}</p>"
            if isinstance(node, str)
            else f"<div>{''.join(map(to_html, node))}</div>"
        )

    blocks, paths = parse_blocks(to_html(tree))
    scores = smooth_scores(blocks, paths, compute_path_totals(blocks))
    expected = brute_force.paragraph_scores(tree)
    assert [scores[block.path] for block in blocks] == pytest.approx(
        [score for _, score in expected]
    )
    min_score = 0.49 * max((score for _, score in expected), default=0)
    assert [block.text for block in select_content_blocks(blocks, paths, 0.49)] == [
        t for t, s in expected if s >= min_score
    ]


def test_unweighted_path_ratios_extract_most_sample_articles(small_dir):
    def extract_unweighted(page):
        blocks, paths = parse_blocks(page)
        for path in paths:
            path.weight = 1.0
        return " ".join(
            block.text for block in select_content_blocks(blocks, paths, threshold=0.5)
        )

    pages = pq.read_table(f"{small_dir}/pages.parquet")["html"].to_pylist()
    assert sum(
        extract_unweighted(page) == main_text(page) for page in pages
    ) > 0.95 * len(pages)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p> a&amp;b &lt;i&gt; &#233;&eacute;\n\t<b>bo</b>ld<br>next </p>",
            "a&b <i> éé bold next",
        ),
        (
            '<p>See <a href="/x">this page</a> for more.<p><b>Unclosed<p>End',
            "See this page for more. Unclosed End",
        ),
        (
            f'<div class="ad">{FIRST}</div><article><h1>Hi</h1><p>Hi</p></article><footer>{LAST}',
            "Hi Hi",
        ),
        (f"<nav>{FIRST}</nav><ul>{NAV_LINKS_HTML}</ul>", ""),
        ("<![unknown[ x ]]>plain text", "plain text"),
        (5000 * "<div>" + "Deep.", "Deep."),
    ],
    ids=[
        "references",
        "inline tags",
        "short article",
        "all furniture",
        "no markup",
        "deep",
    ],
)
def test_text_is_decoded_and_normalized(page, expected):
    assert main_text(page) == expected


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_returns_one_row_per_page(spark):
    long_text = random_paragraph(200_000, 4)
    rows = [
        (1, "u", f"<p>{html.escape(long_text)}"),
        (2, None, None),
        (None, "u", ""),
        *2 * [(3, "u", "<p>Twice.")],
    ]
    columns = ("page_id", "url", "html")
    pages_df = make_documents_df(spark, rows, columns).selectExpr("*", "1 AS text")
    result_df = extract_main_text(pages_df).select("page_id", "url", "text")
    expected = [
        (1, "u", long_text),
        (2, None, ""),
        (None, "u", ""),
        *2 * [(3, "u", "Twice.")],
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)
    assert extract_main_text(make_documents_df(spark, [], columns)).isEmpty()
