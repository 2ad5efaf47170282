"""Tests for main-text extraction: exact message passing, handwritten pages, held-out layouts and malformed HTML."""

import html
import itertools
import re

import numpy as np
import pytest

from tapeloom.llm.corpus import read_corpus_table
from tapeloom.llm.dom import parse_pages
from tapeloom.llm.extraction import (
    extract_main_text,
    fit_extractor,
    predict_main_texts,
    generate_training_pages,
)
from tapeloom.llm.page_layouts import generate_labelled_layouts
from tapeloom.llm.queries import main_text_query
from tapeloom.llm.tree_model import FRAME, sum_product
from tapeloom.schemas import LONG, TEXT, build_schema
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import make_df, collect_rows

PAGE_SCHEMA = build_schema(page_id=LONG, url=TEXT, html=TEXT, text=TEXT)

# The article, the reader comment and all pages below are synthetic test data.
TITLE = "Ferries return to the northern route"
FIRST_PARAGRAPH = "After a winter of repairs, the harbour reopened on Monday, and the first ferry left at dawn with forty people."
SECOND_PARAGRAPH = "The operator expects three crossings a day by June, weather permitting, and promises to keep the old fares."
COMMENT = (
    "I took this ferry for twenty years and cannot believe how long the repairs took, honestly. "
    * 3
)
BODY = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>'
        for name in ("Home", "News", "Sport", "Contact")
    )
    + "</ul>"
)

PAGE_LAYOUTS = {
    "semantic": f"<header><h1>The Daily Tide</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>"
    f'<section id="comments"><article><p>{COMMENT}</p></article></section></main>'
    f"<aside><p>{COMMENT}</p></aside><footer>All rights reserved.</footer>",
    "named boxes": f'<div id="cookieBar"><p>We use cookies.</p></div><div class="page has-sidebar">'
    f'<div class=menu>{LINKS}</div><div class="post">{BODY}</div>'
    f'<div class="commentList"><div><b>Ann</b><p>{COMMENT}</p></div></div>'
    f'<div class="sidebar"><p>{COMMENT}</p></div></div><div class="footer">Imprint</div>',
    "anonymous boxes": f'<div class="x1">{LINKS}</div><div class="x2"><div class="x3">{BODY}</div><div class="x4">'
    f'<h3>About</h3><p>We have covered the coast since 1952.</p>{LINKS}</div></div><div class="x5">Imprint</div>',
    "anonymous comments": f"<div>{LINKS}</div><div>{BODY}</div><div><h3>2 replies</h3>"
    + f"<div><div>Ann</div><p>{COMMENT}</p></div>" * 2
    + "</div>",
    "noise inside the article": f'<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><div class="advert">Buy boots now</div>'
    f'<p>Yes.</p><p hidden>Secret</p><span class="sponsor">By Boots</span><aside>{COMMENT}</aside><p>{SECOND_PARAGRAPH}</p>'
    f'<form><p>Get our letter</p><button>Go</button></form><div id="comments"><p>{COMMENT}</p></div></article>',
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td><a href=/ad>Buy boots now</a></table><div>Imprint</div>",
    "wrapped in a form": f'<form id="whole"><div class="nav">{LINKS}</div><div id="content">{BODY}</div></form>',
    "line breaks": f'<div id="nav">{LINKS}</div><div id="main"><h1>{TITLE}</h1>'
    f"{FIRST_PARAGRAPH}<br><br>Yes.<br/> <br/>{SECOND_PARAGRAPH}</div>",
    "no container": f"<body><nav>{LINKS}</nav>{BODY}<footer>Imprint</footer></body>",
    "title outside": f'<nav>{LINKS}</nav><main><h1>{TITLE}</h1><div class="entry-content"><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}'
    "</div></main><footer>Imprint</footer>",
    "cut off": f"<nav>{LINKS}</nav></div></span><ARTICLE><H1>{TITLE}</H2>"
    f"<p><b>{FIRST_PARAGRAPH}<br><p>Yes.<p>{SECOND_PARAGRAPH}<a href='/x",
}


@pytest.fixture(scope="module")
def weights(spark):
    return fit_extractor(generate_training_pages(spark))


def test_sum_product_matches_brute_force_enumeration():
    forest = parse_pages(["<div><p>a</p>b</div>c", None])
    nodes = np.arange(len(forest.parent))
    potentials = np.random.default_rng(7).normal(size=(3, 3, len(nodes)))
    expected = np.zeros_like(potentials)
    for assignment in itertools.product(range(3), repeat=len(nodes)):
        states = np.array([*assignment, FRAME])
        edges = states[forest.parent], states[:-1], nodes
        expected[edges] += np.exp(potentials[edges].sum())
    marginals, log_partition = sum_product(forest, potentials)
    assert np.exp(log_partition) == pytest.approx(expected[:, :, 0].sum())
    assert marginals == pytest.approx(expected / np.exp(log_partition))


@pytest.mark.parametrize("name", PAGE_LAYOUTS)
def test_extracts_article_from_handwritten_pages(weights, name):
    assert predict_main_texts([PAGE_LAYOUTS[name]], weights) == [
        f"{TITLE}\n\n{FIRST_PARAGRAPH}\n\nYes.\n\n{SECOND_PARAGRAPH}"
    ]


def test_exact_match_rate_on_held_out_layouts(weights):
    pages, texts = zip(*generate_labelled_layouts(400, seed=8))
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(
                    predict_main_texts(list(pages), weights), texts
                )
            ]
        )
        >= 0.9
    )


def test_strips_markup_decodes_entities_and_normalizes_whitespace(weights):
    page = (
        '<title>No</title><script>if (a < b) x = "</p><p>no";</script><article><!-- <p>no</p> --><style>p {}</style>'
        '<p title="a > b"> 1 &lt; 2 &amp;amp;\n\t un<em>break</em>able&nbsp;caf&eacute;<br>&#x1F600;'
        " a < b </p></article>"
    )
    assert predict_main_texts([page], weights) == [
        "1 < 2 &amp; unbreakable café \U0001f600 a < b"
    ]


def test_handles_edge_case_pages_and_preserves_columns(spark, weights):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 20_000
    nested_page = "<div>" * 3000 + f"<article><p>{FIRST_PARAGRAPH}"
    no_content_pages = [
        None,
        "",
        "<script>never closed",
        "<a" * 50_000,
        "<!--" * 50_000,
        f"<nav>&#{'9' * 5000};{LINKS}</nav>",
    ]
    pages_df = with_conflicting_columns(
        make_df(
            spark,
            [
                {"html": page}
                for page in [*no_content_pages, long_page, nested_page, nested_page]
            ],
            PAGE_SCHEMA,
        )
    )
    extracted_df = extract_main_text(pages_df, weights)
    assert extracted_df.columns == pages_df.columns
    assert [row["text"] for row in collect_rows(extracted_df)] == [""] * 6 + [
        "\n\n".join([FIRST_PARAGRAPH] * 20_000),
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
    ]
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA), weights).isEmpty()


def test_extractor_learns_from_training_labels(spark):
    def make_page(number: int) -> dict:
        return {
            "html": f"<article><p>{FIRST_PARAGRAPH}</p></article><footer>note {number}</footer>",
            "text": f"note {number}",
        }

    footer_weights = fit_extractor(
        make_df(
            spark,
            [*map(make_page, range(20)), {"html": None, "text": "x"}],
            PAGE_SCHEMA,
        )
    )
    assert predict_main_texts([make_page(77)["html"]], footer_weights) == ["note 77"]
    with pytest.raises(ValueError, match="labelled page"):
        fit_extractor(make_df(spark, [], PAGE_SCHEMA))


def test_extracted_text_matches_article_element_on_sample_data(spark, sample_dir):
    results_by_id = collect_by_id(main_text_query(spark, sample_dir), "page_id")
    for page in collect_rows(read_corpus_table(spark, sample_dir, "pages")):
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        assert results_by_id[page["page_id"]] == dict(
            page_id=page["page_id"], url=page["url"], text=text, n_chars=len(text)
        )
