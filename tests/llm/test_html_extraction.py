"""Tests that the min cut finds the minimum-cost labelling and extracts only the article text.

All pages are synthetic.
"""

from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from kerbflow.llm.html_extraction import BlockClassifier, fit_block_classifier
from kerbflow.llm.min_cut import find_source_side
from tests.llm.page_layouts import RandomPage
from tests.llm.support import create_df, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, html string"
FIRST, SECOND, CHATTER = (generate_text(Random(seed), 40) + "." for seed in range(3))
BODY_HTML = f"<h1>The headline</h1><p>{FIRST}</p><h2>Then</h2><p>No.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"The headline {FIRST} Then No. {SECOND}"
LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
TEASER_HTML = f"<article><h3>Elsewhere</h3><p>{CHATTER[:150]}</p></article>"

LAYOUTS = {
    "semantic": f"""<title>Site</title><style>p {{}}</style><script>x = "</p>"</script>
        <header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><p>{CHATTER}</p><main><article>{BODY_HTML}
        </article><section id="comments"><article><p>{CHATTER * 5}</article></section></main>
        <aside>{CHATTER}</aside><footer>{CHATTER}</footer>""",
    "class names": f"""<div class="siteHeader">Site</div><div class="cookie-notice">{CHATTER}</div>
        <div class="page has-sidebar"><div class="post">{BODY_HTML}</div><div id="sidebar">{CHATTER}
        </div><div class="comment-list"><div class="content">{CHATTER * 5}</div></div></div>""",
    "no names": f"""<div>{LINKS_HTML}</div><div><div>{BODY_HTML}</div></div>
        <div>{LINKS_HTML}<div>All rights reserved.</div></div>""",
    "long comments": f"<div>{BODY_HTML}</div><div>{f'<div><p>{CHATTER}</p></div>' * 9}</div>",
    "line breaks": f"""<div>{LINKS_HTML}</div><div><b>The headline</b><br>{FIRST}<br>Then<br>No.<br>
        {SECOND}</div><div><div>All rights reserved.</div></div>""",
    "tables": f"<table><tr><td>{LINKS_HTML}<td>{BODY_HTML}<tr><td>Imprint</table>",
    "inside a form": f'<form id="all"><nav>{LINKS_HTML}</nav><div>{BODY_HTML}</div></form>',
    "with inserts": f"""<article><header><h1>The headline</h1></header><p>{FIRST}
        <div class="ad">{CHATTER}</div><!-- note --><h2>Then</h2><p hidden>{CHATTER}</p><p>No.
        <form><p>{CHATTER}<button>Send</button></form><p>{SECOND}</p>{LINKS_HTML}
        <footer>Filed today</footer></article>""",
    "nested comments": f"<article>{BODY_HTML}<div>{f'<article><p>{CHATTER * 9}</article>' * 2}</div>",
    "teasers": f"<main><article>{BODY_HTML}</article><div>{TEASER_HTML}</div></main>",
    "teasers in main": f"<main>{BODY_HTML}<div>{TEASER_HTML * 3}</div></main>",
    "only teasers are articles": f"<div>{BODY_HTML}</div><div>{TEASER_HTML}</div>",
    "more in main": f"""<main><div><p>{CHATTER}</div><article>{BODY_HTML}</article>
        <div><p>{CHATTER * 20}</div></main>""",
    "headline before the article": "<main>"
    + BODY_HTML.replace("</h1>", "</h1><article>"),
    "lead before the article": "<main>" + BODY_HTML.replace("<h2>", "<article><h2>"),
    "inline adverts": f"""<article>{BODY_HTML}<span class="ad">Buy</span>
        <ins class="adsbygoogle">Buy</ins></article>""",
    "joined names": f"""<div>{BODY_HTML}<div id="commentlist"><p>{CHATTER}</div>
        <div class="cookiebar"><p>{CHATTER}</div><div class="adslot"><p>{CHATTER}</div></div>""",
    "announced comments": f"<div>{BODY_HTML}<div><h3>2 Comments</h3><h4>Ann</h4><p>{CHATTER}</div>",
    "announced insert": "<article>"
    + BODY_HTML.replace("<h2>", f"<h2>Related stories</h2><p>{CHATTER}</p><h2>"),
    "sections": "<div><div>"
    + BODY_HTML.replace("<h2>", "</div><div><h2>")
    + f"</div></div>{LINKS_HTML}",
    "wrapped paragraphs": '<div class="story"><div>'
    + BODY_HTML.replace("<p>", "<div><p>")
    .replace("</p>", "</div>")
    .replace("</h1>", "</h1><div>"),
    "state in a class": f'<article class="comments-open">{BODY_HTML}</article><aside>{CHATTER * 9}',
}


def test_min_cut_minimizes_cost_then_source_side_size():
    rng = Random(3)
    for _ in range(200):
        terminals = [rng.randint(-6, 6) for _ in range(7)]
        edges = [
            (*pair, rng.randint(1, 4))
            for pair in rng.sample([*combinations(range(7), 2)], 9)
        ]

        def compute_cost(labels, terminals=terminals, edges=edges):
            unary_cost = sum(
                abs(weight)
                for weight, label in zip(terminals, labels)
                if (weight > 0) != label
            )
            return unary_cost + sum(
                c for a, b, c in edges if labels[a] != labels[b]
            ), sum(labels)

        expected = min(product([False, True], repeat=7), key=compute_cost)
        assert find_source_side(terminals, edges) == list(expected)


@pytest.fixture(scope="module")
def classifiers(spark, sample_dir):
    """Return a classifier with the prior weights and two fitted on different corpora."""
    layouts_df = with_conflicting_columns(
        create_df(spark, enumerate([*LAYOUTS.values()] * 20), PAGES_SCHEMA), "block"
    )
    corpora = [layouts_df, spark.read.parquet(f"{sample_dir}/pages.parquet")]
    return [BlockClassifier(), *map(fit_block_classifier, corpora)]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(classifiers, layout):
    assert len(set(classifiers)) == 3
    assert [classifier.extract(LAYOUTS[layout]) for classifier in classifiers] == [
        ARTICLE_TEXT
    ] * 3


@pytest.mark.parametrize(
    ("markup", "least_share"), [("tags", 1), ("names", 1), ("silent", 0.95)]
)
def test_extracts_exact_article_text_from_random_layouts(
    classifiers, markup, least_share
):
    pages = [RandomPage(seed, markup) for seed in range(5000, 5200)]
    for classifier in classifiers:
        exact_matches = [classifier.extract(page.html) == page.text for page in pages]
        assert sum(exact_matches) >= least_share * len(pages)


def test_prefers_short_article_over_comments_with_bylines_in_non_semantic_markup():
    comments = f"<div><div>A reader</div><p>{CHATTER}</p></div>" * 6
    assert (
        BlockClassifier().extract(f"<div><p>{FIRST}</p></div><div>{comments}</div>")
        == FIRST
    )


@pytest.mark.parametrize(
    "page",
    [
        '<article><h2 id="binary-search">Binary search</h2><p>{}</article>',
        '<article><section id="binary-search"><h2>Binary search</h2><p>{}</section></article>',
        '<form><div class="menu">Home</div><div class="content"><h2>Binary search</h2><p>{}</form>',
        "<div><h1>Site</h1></div><article><h2>Binary search</h2><p>{}</article>",
        '<div class="commentary"><p>Binary <span class="comment">search</span><p>{}</div>',
    ],
)
def test_extracts_article_without_headline_despite_misleading_markup(page):
    assert BlockClassifier().extract(page.format(FIRST)) == f"Binary search {FIRST}"


def test_ambiguous_block_is_classified_by_its_neighbours():
    link = '<p><a href="/x">the report</a></p>'
    assert "the report" in BlockClassifier().extract(
        f"<div><p>{FIRST}</p>{link}<p>{SECOND}</div>"
    )
    assert "the report" not in BlockClassifier().extract(
        f"<div><p>{FIRST}</p>{LINKS_HTML}{link}</div>"
    )


def test_handles_html_entities_whitespace_and_malformed_markup():
    html = "<article><p><b>A &amp;&#32;b&eacute;\n\t c<br>d<i>e</i></span><p>f &lt;p&gt; 1 < 2 &am"
    assert BlockClassifier().extract(html) == "A & bé c de f <p> 1 < 2 &am"


def test_handles_null_empty_duplicate_long_and_deeply_nested_pages(spark):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{LINKS_HTML}</nav><![odd[ <!": "",
        "<article>" + "<p>A line." * 20_000: " ".join(["A line."] * 20_000),
        "<main>" + "<div>" * 20_000 + FIRST: FIRST,
        "<article>" * 20_000 + FIRST: FIRST,
        "<article><h1>Alone</h1></article>": "Alone",
    }
    pages_df = create_df(
        spark, [(None, html) for html in [*expected_by_html, ""]], PAGES_SCHEMA
    )
    extracted = pages_df.select(
        "html", fit_block_classifier(pages_df).main_text(F.col("html"))
    ).collect()
    assert len(extracted) == len(expected_by_html) + 1
    assert dict(extracted) == expected_by_html


def test_empty_input_returns_no_rows_and_keeps_prior_weights(spark):
    empty_df = create_df(spark, [], PAGES_SCHEMA)
    assert fit_block_classifier(empty_df) == BlockClassifier()
    assert empty_df.select(BlockClassifier().main_text(F.col("html"))).collect() == []
