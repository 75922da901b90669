"""Test main text extraction on synthetic HTML layouts and the test dataset."""

import html
import math
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm import queries
from logloom.llm.html_text import SubtreeCounts, extract_main_text, html_to_main_text
from logloom.sources.tables import create_literal_df
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, table_rows

ONE = generate_text(1, 60)
TWO = generate_text(2, 45)
THREE = generate_text(3, 50)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Title\n{ONE}\nShort.\n{TWO}"
LINKS_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(n, 3)}</a>" for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader {n}</b><p>{generate_text(20 + n, 90)}</p></div>" for n in range(6)
)

LAYOUTS = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
        f"<aside><p>{THREE}</p></aside></main><footer>{THREE}</footer>"
    ),
    "unlabelled boxes": (
        f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}<p>About us</p></div></div>"
        "<div>We use biscuits. <a href='/'>Fine</a></div>"
    ),
    "layout table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved</table>",
    "longer comments": f"<div class='post'>{ARTICLE_HTML}</div><div id='userComments'>{COMMENTS_HTML}</div>",
    "unlabelled comments": f"<main><div>{ARTICLE_HTML}</div><div><h2>Views</h2>{COMMENTS_HTML}</div></main>",
    "furniture within": (
        f"<article><header><h1>Title</h1></header><p>{ONE}<div class='ad-slot'>{THREE}</div>"
        f"<script>let end = '</p>'</script><p>Short.<form><label>{THREE}</label></form>{LINKS_HTML}"
        f"<p hidden>x<p style='display: none'>y<p>{TWO}<!-- remark --></article>"
    ),
    "misleading wrappers": f"<form><div class='has-sidebar'><div>{ARTICLE_HTML}</div>{LINKS_HTML}</div></form>",
    "sections": (
        f"<div>{LINKS_HTML}</div><div><h1>Title</h1><section><p>{ONE}<p>Short.</section>"
        f"<section><p>{TWO}</section></div>"
    ),
    "parts under a headline": (
        f"<div>{LINKS_HTML}</div><div><h1>Title</h1><div class='a'><p>{ONE}<p>Short.</div>"
        f"<div class='b'><a href='/'>Offer</a></div><div class='c'><p>{TWO}</div></div>"
    ),
    "boxes as paragraphs": f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div>",
    "boxed headline": (
        f"<div><div><h1>Title</h1></div><div><p>{ONE}<p>Short.<p>{TWO}</div></div>"
        f"<div>{f'<p>{THREE}' * 6}</div>"
    ),
    "unclosed tags": f"<title>Tab</title><div><h1>Title</h2><p><b>{ONE}<br><p>Short.</i><p>{TWO}",
    "line breaks": f"<div>{LINKS_HTML}</div><div>Title<br>{ONE}<br><br>Short.<br/>{TWO}</div>",
    "section with a sidebar": f"<section class='with-sidebar'><article>{ARTICLE_HTML}</article></section>",
    "wrapper named like a sidebar": f"<div class='sidebar-left'><div>{ARTICLE_HTML}</div>{LINKS_HTML}</div>",
    "category as a class": (
        f"{LINKS_HTML}<article class='post category-social'>{ARTICLE_HTML.replace('h1', 'h2')}</article>"
    ),
    "page in a form": f"<form>{LINKS_HTML}<div>{ARTICLE_HTML.replace('h1', 'h2')}</div></form>",
    "headline above the wrapper": (
        f"<h1>Title</h1><div class='content has-sidebar'><article><p>{ONE}<p>Short.<p>{TWO}"
        f"</article><div class='sidebar'><p>{THREE}</div></div>"
    ),
    "names that only sound like furniture": (
        f"<article><h1>Title</h1><p>{ONE}<p>Sh<span class='share-price'>ort</span>."
        f"<section id='related-work'><p>{TWO}</section></article>"
    ),
    "comments within": f"<article>{ARTICLE_HTML}<div id='disqus_thread'>{COMMENTS_HTML}</div></article>",
    "comments as articles": (
        f"<div>{ARTICLE_HTML}</div><div class='comments'>{COMMENTS_HTML.replace('div', 'article')}</div>"
    ),
    "an offer within": f"<article>{ARTICLE_HTML}<div class='summer-promo'>{THREE}</div></article>",
    "boxes in an article": (
        f"<article><h2>Title</h2><div><p>{ONE}<p>Short.</div><div>{LINKS_HTML}</div><div>{TWO}</div>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        html_to_main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}")
        == ARTICLE_TEXT
    )


def test_handles_inline_markup_entities_and_whitespace():
    page = "<p> Fish\n &amp;\tch<b>ips</b>&#33; <a href='/'>See</a> &lt;p&gt;</p><ol><li>a<li>b"
    assert html_to_main_text(page) == "Fish & chips! See <p>\na\nb"


def generate_random_node(rng: random.Random, depth: int) -> tuple:
    """Generate a random DOM node as ``(tag, children)`` or ``(tag, text)``."""
    if depth and rng.random() < 0.6:
        return "div", [
            generate_random_node(rng, depth - 1) for _ in range(rng.randint(1, 4))
        ]
    text = generate_text(rng.random(), rng.choice([1, 3, 40]))
    return "p", [("a", text)] if rng.random() < 0.4 else text


def markup_of(node: tuple) -> str:
    tag, content = node
    return f"<{tag}>{content if isinstance(content, str) else ''.join(map(markup_of, content))}</{tag}>"


def counts_of(node: tuple) -> SubtreeCounts:
    tag, content = node
    if isinstance(content, str):
        return SubtreeCounts(len(content), len(content) * (tag == "a"))
    child_counts = list(map(counts_of, content))
    return SubtreeCounts(
        sum(counts.characters for counts in child_counts),
        sum(counts.link_characters for counts in child_counts),
        sum(counts.tags + 1 for counts in child_counts),
        sum(
            counts.link_tags + (child[0] == "a")
            for counts, child in zip(child_counts, content)
        ),
    )


def extract_text_recursively(body: tuple) -> str:
    def density(node: tuple) -> float:
        return counts_of(node).density(counts_of(body))

    def list_paths(node: tuple) -> list[list]:
        divs = (child for child in node[1] if child[0] == "div")
        return [[node], *([node, *path] for div in divs for path in list_paths(div))]

    best_path = max(
        reversed(list_paths(body)), key=lambda path: sum(map(density, path[-1][1]))
    )
    threshold = min(map(density, best_path))

    def extract_lines(node: tuple) -> list[str]:
        counts, (tag, content) = counts_of(node), node
        if isinstance(content, str):
            return [content]
        is_link_heavy = tag != "p" and 2 * counts.link_characters > counts.characters
        if is_link_heavy and not (0 < density(node) >= threshold):
            return []
        return [line for child in content for line in extract_lines(child)]

    def extract_along_path(node: tuple, *subpath: tuple) -> list[str]:
        if not subpath:
            return extract_lines(node)
        has_dense_paragraph = any(
            child[0] == "p" and density(child) >= threshold > 0 for child in node[1]
        )
        selected = (
            child
            for child in node[1]
            if child is subpath[0] or (has_dense_paragraph and child[0] == "p")
        )
        return sum(
            (
                (
                    extract_along_path(*subpath)
                    if child is subpath[0]
                    else extract_lines(child)
                )
                for child in selected
            ),
            [],
        )

    return "\n".join(extract_along_path(*best_path))


def test_non_semantic_pages_match_recursive_reference():
    rng = random.Random(3)
    for _ in range(300):
        body = "body", [generate_random_node(rng, 3) for _ in range(3)]
        assert html_to_main_text(markup_of(body)) == extract_text_recursively(body)


def test_density_tie_selects_last_container():
    first, second = (f"<div>{f'<p>{text}' * 4}</div>" for text in (ONE, ONE[::-1]))
    assert html_to_main_text(first + second) == "\n".join([ONE[::-1]] * 4)


def test_density_matches_formula():
    base = math.log(200 / 150 * 50 + 400 / 1000 * 200 + math.e)
    density = SubtreeCounts(200, 50, 8, 2).density(SubtreeCounts(1000, 400, 50, 20))
    assert density == pytest.approx(200 / 8 * math.log(200 / 50 * 8 / 2, base))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from("< > </ <![ <!-- & &#x ; p a li td table div script é".split())
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert isinstance(html_to_main_text("".join(fragments)), str)


@pytest.mark.parametrize("opening", ["<p><object>", "<ul><li><table>"])
def test_deep_nesting_runtime_is_comparable_to_flat_markup(opening):
    def measure_cpu_time(markup):
        start_time = time.process_time()
        html_to_main_text(opening + markup * 20_000)
        return time.process_time() - start_time

    assert measure_cpu_time("<div><li>x</li>") < 10 * measure_cpu_time(
        "<div><li>x</li></div>"
    )


def test_extracts_edge_case_pages_without_shuffle(spark):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, LINKS_HTML, ""),
        (None, ARTICLE_HTML, ARTICLE_TEXT),
        (None, ARTICLE_HTML, ARTICLE_TEXT),
        (4, "<div>" * 20_000 + "deep", "deep"),
        (5, f"<p>{ONE}" * 5000, "\n".join([ONE] * 5000)),
    ]
    pages = create_literal_df(
        spark, [(*c[:2], "old") for c in cases], "n int, html string, text string"
    )
    extracted = extract_main_text(with_conflicting_columns(pages))
    assert_same_rows(extracted.select("n", "text"), [(n, text) for n, _, text in cases])
    assert "Exchange" not in get_physical_plan(extracted)
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_articles_from_dataset_pages(spark, data_dir):
    expected = []
    for page in table_rows(data_dir, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir), expected)
