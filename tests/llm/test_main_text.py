"""Tests for main text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import queries
from scorebook.llm.main_text import (
    ANCESTOR_WEIGHTS,
    _ElementScores,
    main_text,
    with_main_text,
)
from scorebook.llm.page_tree import parse_page
from tests.llm.support import generate_prose, table, with_conflicting_columns
from tests.support import assert_same_rows, read_stored_rows, to_tuples

A, B, C = (" ".join(generate_prose(seed, 60).split()) for seed in range(3))
OTHER_TEXT = generate_prose(9, 400)
LINKS = "".join(f'<a href="/{n}">Link, number {n}</a> ' for n in range(60))


LAYOUTS = {
    "semantic frame": (
        f"<nav>{OTHER_TEXT}</nav><article><h1>T</h1><p>{A}<p>Hi.</article><footer>{OTHER_TEXT}",
        f"T {A} Hi.",
    ),
    "no names at all": (
        f"<div><div>{LINKS}</div><div><p>{A}</p><p>{B}</p></div><div>Buy now</div></div>",
        f"{A} {B}",
    ),
    "nameless box beside a titled article": (
        f"<div class=x1><h1>T</h1><p>{A}<p>{B}</div><div class=x2><p>{C}</div>",
        f"T {A} {B}",
    ),
    "long comments": (
        f'<div id="post"><p>{A}</p></div><div id="userComments"><article><p>{OTHER_TEXT}</article>',
        A,
    ),
    "comments known by their heading": (
        f"<div><p>{A}</div><div><h3>3 Comments</h3><p>{OTHER_TEXT}</div>",
        A,
    ),
    "split article": (
        f"<div><div class=c><p>{A}<p>{B}</div><div class=ad>x</div><div class=c><p>End.</div>",
        f"{A} {B} End.",
    ),
    "headline beside body": (
        f"<div><h1>T</h1><p>Lead.</p><div><p>{A}<p>{B}</div><div>Tiny box</div></div>",
        f"T Lead. {A} {B}",
    ),
    "site header and post header": (
        f"<header><h1>Site</h1></header><div><div class=post-header><h1>T</h1>By Jo</div><p>{A}",
        f"T {A}",
    ),
    "sections": (
        f"<article><header><h1>T</h1><nav>x</nav></header><section><p>{A}</section><section>z",
        f"T {A} z",
    ),
    "frame inside article": (
        f"<article><p>{A}<aside>x</aside><ul><li>1<li>2</ul><div>{LINKS}</div><form>y</form><p>{B}",
        f"{A} 1 2 {B}",
    ),
    "table layout": (
        f"<table><tr><td>{LINKS}<td>{A}<br><br>{B}<td>Small print",
        f"{A} {B}",
    ),
    "wrapped main": (
        f'<form><div class="sidebar-layout"><main><p>{A}</p></main></div></form>',
        A,
    ),
    "page in a form": (
        f"<form><div id=menu>x</div><div><h1>T</h1><p>{A}</div></form>",
        f"T {A}",
    ),
    "hidden parts": (
        f'<div class="post has-sidebar tag-ads"><p>{A}</p><p hidden>x<p style="display: none">y',
        A,
    ),
    "long quote": (
        f"<div><p>{A}</p><blockquote><p>{B}<p>{C}<p>{B}",
        f"{A} {B} {C} {B}",
    ),
    "inline markup": (
        "<p>a<b>b</b> <a href=x>c</a>&amp;&#233;&lt;p&gt;\n\t d<!-- <p>x --></p><p>e &amp",
        "ab c&é<p> d e &",
    ),
    "raw text and cut tag": (
        '<title>t</title><script>s="</p><p>"</script><style>p{}</style><P CLASS=">">x</P><a hre',
        "x",
    ),
    "code": ('<pre><span class="comment"># kept</span>\ncode</pre>', "# kept code"),
    "no article": (
        "<nav>Only</nav><div class=cookie-notice>a</div><footer>frame</footer>",
        "",
    ),
    "chapters named like the frame": (
        f"<article><h1>T</h1><p>{A}<section id=discussion><p>{B}</section>"
        f"<section id=side-effects><p>{C}</section><div id=cookie-recipes><h2>Cookie recipes</h2>x",
        f"T {A} {B} {C} Cookie recipes x",
    ),
    "such chapters without an article element": (
        f"<div><h1>T</h1><div id=side-effects><p>{A}</div><section id=discussion><p>{B}",
        f"T {A} {B}",
    ),
    "words named like the frame": (
        f"<article><h2 id=market-share>M</h2><p>At <span class=share-price>9 p</span> {A}"
        f"<h2><span id=Cookies>C</span></h2><p>{B}<span class=ad>Buy</span></article>",
        f"M At 9 p {A} C {B}",
    ),
    "frame with telling names inside article": (
        f"<article><p>{A}<div class=share-buttons>Share</div><div id=top-ad-slot7>Buy</div>"
        f"<section class=newsletter-cta><p>Join.</section><section id=comments><p>{C}</section>"
        f"<div class=social-follow>See <a href=x>our page</a></div><p>{B}</article>",
        f"{A} {B}",
    ),
    "long discussion beside the article": (
        f"<div><h1>T</h1><p>{A}</div><section id=discussion><p>{OTHER_TEXT}</section>",
        f"T {A}",
    ),
    "related links between paragraphs": (
        f"<article><p>{A}<h3>Related articles</h3><ul><li><a href=x>One</a></ul><p>{B}"
        f"<div><h3>Related posts</h3><p>A teaser.</div><p>{C}</article>",
        f"{A} {B} {C}",
    ),
    "a chapter of comments": (
        f"<article><p>{A}<h2>Comments</h2> <p>{B}<h2>2 comments</h2><p>Nice.<h2>End</h2><p>{C}",
        f"{A} Comments {B} End {C}",
    ),
    "comments in boxes": (
        f"<article><p>{A}<h2>Comments</h2><div><p>{B}</div><div><p>{C}</div></article>",
        A,
    ),
    "lead in the header": (
        f"<article><header><h1>T</h1><p>By Jo</p><p>{A}</p><div class=lede>L</div></header><p>{B}",
        f"T {A} L {B}",
    ),
    "table of linked names": (
        f"<article><p>{A}<div><table><tr><td><a href=a>Ayr United</a><td><a href=b>Bray Town</a>"
        f"<td>3-1</table></div><table><tr><td><a href=p>Back</a><td><a href=n>Next</a></table>",
        f"{A} Ayr United Bray Town 3-1",
    ),
    "no markup": ("just text < 3", "just text < 3"),
}


@pytest.mark.parametrize(("page", "expected"), LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_main_text_from_layout(page, expected):
    assert main_text(page) == expected


def test_parses_deeply_nested_and_long_pages_without_truncation():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<article>" + "<p><b>w, x." * 20_000) == " ".join(
        ["w, x."] * 20_000
    )
    assert main_text(f"<p>a&#{'9' * 5000};<![bad]>b") == "a\ufffdb"


TAGS = "p /p div /div /a li td tr article header h1 /h1 main form".split()
HTML_FRAGMENTS = [*(f"<{tag}>" for tag in TAGS), "<a href=x>", "<!--", "<", "Comments"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, "<h2 class=header>", "word, ", "&"]),
        max_size=25,
    )
)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = main_text(" ".join(fragments))
    assert text == " ".join(text.split())


# A tree is either a list of subtrees or a (plain text, link text) tuple for one paragraph.
TREE_STRATEGY = st.recursive(
    st.tuples(st.text("ab,", max_size=60), st.text("ab,", max_size=9)),
    lambda children: st.lists(children, max_size=3),
)


def markup_of(tree):
    if isinstance(tree, tuple):
        return "<p>{}<a href=x>{}</a></p>".format(*tree)
    return f"<div>{''.join(map(markup_of, tree))}</div>"


def collect_paragraphs(tree, depth=-1):
    if isinstance(tree, tuple):
        return [(depth, *tree)]
    return [
        paragraph
        for child in tree
        for paragraph in collect_paragraphs(child, depth + 1)
    ]


def reference_scores(tree):
    """Yield each div's score in document order, recomputed from its descendant paragraphs."""
    if isinstance(tree, list):
        total_score = non_link_chars = total_chars = 0
        for depth, plain_text, link_text in collect_paragraphs(tree):
            text = plain_text + link_text
            weight = sum(ANCESTOR_WEIGHTS[depth : depth + 1])
            paragraph_score = min(len(text) / 25, 1) + len(text) / 100 + text.count(",")
            total_score += (
                weight * paragraph_score * len(plain_text) / max(len(text), 1)
            )
            non_link_chars = non_link_chars + len(plain_text)
            total_chars = total_chars + len(text)
        yield total_score * non_link_chars / max(total_chars, 1)
        for child in tree:
            yield from reference_scores(child)


@settings(deadline=None, max_examples=200)
@given(st.lists(TREE_STRATEGY, max_size=4))
def test_scores_match_reference_implementation(tree):
    scores = _ElementScores(parse_page(markup_of(tree)), wrappers=set())
    actual = [
        scores.score(element) for element in scores.elements if element.tag == "div"
    ]
    assert actual == pytest.approx(list(reference_scores(tree)))


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_stored_rows(sample_dir, "pages"):
        article = re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_articles(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None), (1, "u", ""), *[(2, "u", "x")] * 2]]
)
def test_handles_empty_input_and_edge_case_rows(spark, rows):
    pages_df = with_conflicting_columns(table(spark, "pages", rows), "text")
    assert to_tuples(with_main_text(pages_df)) == [(*row, row[2] or "") for row in rows]
