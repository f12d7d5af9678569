"""Tests for HTML main-text extraction and its LSTM model. The pages are synthetic."""

import html
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from curbside.llm import lstm
from curbside.llm.arrays import SparseRows
from curbside.llm.html_blocks import Blocks, parse_blocks
from curbside.llm.html_examples import generate_example_pages
from curbside.llm.html_extraction import (
    default_extractor,
    extract_main_text,
    train_extractor,
)
from curbside.llm.queries import page_texts
from curbside.schemas import TEXT, record
from curbside.sources.snapshots import load_with_inferred_schema
from tests.comparison import assert_same_rows
from tests.llm.corpus import VERY_LONG_TEXT, generate_text, with_conflicting_columns
from tests.rows import make_df

ARTICLE = [
    "Harbour reopens",
    "The old harbour opened again on Monday after three years of repairs & delays.",
    "What comes next",
    "Ferries will run twice a day from spring, and the fish market returns in the summer.",
]
BODY = "<h1>{}</h1><p>{}</p>@<h2>{}</h2><p>{}</p>".format(*map(html.escape, ARTICLE))
LINKS = '<ul><li><a href="/a">World</a><li><a href="/b">Sport</a></ul>'
READER_COMMENT = (
    "<p>I walked past it last week and it looked splendid, well done to all.</p>"
)
LAYOUTS = [
    f"<header><h1>The Gazette</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>"
    f'<section id="comments"><h3>2 comments</h3>{READER_COMMENT * 2}</section></main>'
    f"<aside>{READER_COMMENT}</aside><footer><p>Printed by the Gazette since 1901.</p></footer>",
    '<div class="cookie-banner">This site uses cookies.<button>OK</button></div>'
    f'<div id="mainMenu">{LINKS}</div><div class="entry-content">{BODY}</div>'
    f'<div class="comment-body">{READER_COMMENT}</div><form><label>Name</label><input></form>'
    '<div class="footer">Imprint</div>',
    f'<form id="pageForm"><table><tr><td>{LINKS}<td>{BODY}<tr><td>&copy; All rights reserved',
]
WRAPPERS = [
    '<form id="aspnetForm">',
    '<div class="layout with-sidebar">',
    '<div class="sticky-header">',
    '<div class="menu-closed">',
    '<div class="comments-open has-ads">',
    '<div class="footer-fixed">',
]


def make_pages_df(spark, pages):
    return make_df(
        spark, record(html=TEXT, text=TEXT), [{"html": page} for page in pages]
    )


def test_extracts_exact_article_text_from_sample_pages(spark, medium):
    def parse_article(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (html.unescape(re.sub("<br?>", "", part)).split() for part in parts)
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        return text, len(text)

    rows = load_with_inferred_schema(spark, medium, "pages").collect()
    assert_same_rows(
        page_texts(spark, medium),
        [(*row[:2], *parse_article(row.html)) for row in rows],
    )


@pytest.mark.parametrize("layout", LAYOUTS, ids=["semantic", "classes", "table"])
def test_removes_boilerplate(layout):
    page = layout.replace(
        "@", '<div class="ad-slot">Warm boots at half the price.</div>'
    )
    assert default_extractor().main_text(pa.array([page])).to_pylist() == [
        "\n\n".join(ARTICLE)
    ]


@pytest.mark.parametrize("layout", LAYOUTS, ids=["semantic", "classes", "table"])
def test_extracts_article_inside_wrappers_with_boilerplate_names(layout):
    page = layout.replace(
        "@", '<div class="ad-slot">Warm boots at half the price.</div>'
    )
    wrapped = [
        "".join(outer) + page for n in (1, 2, 3) for outer in combinations(WRAPPERS, n)
    ]
    extracted = default_extractor().main_text(pa.array(wrapped))
    assert extracted.unique().to_pylist() == ["\n\n".join(ARTICLE)]


@pytest.mark.parametrize("between", [" ", '"><div class="'], ids=["listed", "nested"])
@pytest.mark.parametrize("count", [300, 3_000])
def test_many_outer_classes_do_not_mask_nearest_classes(count, between):
    class_names = ["".join(letters) for letters in product("jkqxz", repeat=5)][:count]
    advert = '<div class="ad-slot">Warm boots at half the price.</div>'
    outer = f'<div class="{between.join(class_names)}">'
    wrapped = [outer + layout.replace("@", advert) for layout in LAYOUTS]
    extracted = default_extractor().main_text(pa.array(wrapped))
    assert extracted.unique().to_pylist() == ["\n\n".join(ARTICLE)]


def test_many_inner_classes_do_not_mask_outer_elements():
    class_names = ["".join(letters) for letters in product("jkqxz", repeat=4)][:300]
    nested = "".join(f'<div class="{name}">' for name in class_names)
    page = (
        LAYOUTS[0]
        .replace("@", "")
        .replace(READER_COMMENT * 2, nested + READER_COMMENT * 2)
    )
    assert default_extractor().main_text(pa.array([page])).to_pylist() == [
        "\n\n".join(ARTICLE)
    ]


def test_counts_path_words_once_per_descendant_block_at_any_depth():
    class_names = ["".join(letters) for letters in product("jkqxz", repeat=5)]
    page = "".join(f'<div class="{name}">text' for name in class_names)
    word_counts = Blocks(
        [page, page, f'<p class="{class_names[0]}">text']
    ).path_word_uses()
    expected = {
        f".{name}": 2 * (len(class_names) - n) + (n == 0)
        for n, name in enumerate(class_names)
    }
    assert +word_counts == expected | {
        "div": 2 * len(class_names),
        "<div>": 2 * len(class_names),
        "p": 1,
        "<p>": 1,
    }


def test_removes_comment_section_longer_than_article():
    page = LAYOUTS[0].replace("@", "").replace(READER_COMMENT * 2, READER_COMMENT * 300)
    assert default_extractor().main_text(pa.array([page])).to_pylist() == [
        "\n\n".join(ARTICLE)
    ]


def test_block_precision_and_recall_on_held_out_pages():
    pages, expected_texts = zip(*generate_example_pages(300, seed=1))
    extracted = default_extractor().main_text(pa.array(pages)).to_pylist()
    actual, expected = (
        {(n, block) for n, text in enumerate(texts) for block in text.split("\n\n")}
        for texts in (extracted, expected_texts)
    )
    assert len(actual & expected) >= 0.98 * max(len(actual), len(expected))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P title='a>b'> x&amp;lt;\n <b>y</B>z&#33;<br>w", ["x&lt; yz! w"]),
        ('<script>t="</p><p>no"</script>a<!-- <p>no --> < b<style>no', ["a < b"]),
        (
            "<p>a<span hidden><span>no</span>no</span>b<svg/>c<p>d</div></p>e<a",
            ["abc", "d", "e"],
        ),
        ("&am<i></i>p;<hr>" + "&#" + "9" * 5_000 + ";", ["&amp;", "\ufffd"]),
    ],
    ids=["references", "unseen", "broken", "split"],
)
def test_decodes_entities_and_splits_at_block_tags(page, blocks):
    assert [text for text, *_ in parse_blocks(page)] == blocks


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(n, 9) + "." for n in range(5_000)]
    text_by_page = dict.fromkeys(
        [None, "", "<div>" * 50_000, "<a " * 50_000, "<!--" * 50_000], ""
    )
    text_by_page[f"<article><p>{VERY_LONG_TEXT}"] = VERY_LONG_TEXT
    text_by_page["<article><p>" + "<p>".join(paragraphs)] = "\n\n".join(paragraphs)
    input_df = with_conflicting_columns(
        make_pages_df(spark, [*text_by_page, *text_by_page])
    )
    extracted_df = extract_main_text(input_df, default_extractor())
    assert extracted_df.columns == input_df.columns
    assert_same_rows(extracted_df.select("html", "text"), [*text_by_page.items()] * 2)
    assert extract_main_text(make_pages_df(spark, []), default_extractor()).isEmpty()
    assert default_extractor().main_text(pa.array([""])).to_pylist() == [""]


def test_model_learns_labels_from_surrounding_blocks(spark):
    def make_page(seed):
        before, inside, after = (
            [generate_text(seed + n, 5) for n in offsets]
            for offsets in ([0], [1, 2], [3])
        )
        blocks = [*before * (seed % 3), "BEGIN", *inside, "END", *after * (seed % 4)]
        return {"html": "<p>" + "<p>".join(blocks), "text": "\n\n".join(inside)}

    model = train_extractor(
        make_df(spark, record(html=TEXT, text=TEXT), map(make_page, range(0, 500, 5)))
    )
    assert (
        model.main_text(pa.array([make_page(1001)["html"]]))[0].as_py()
        == make_page(1001)["text"]
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    bag = SparseRows(np.arange(8), rng.integers(3, size=7), rng.random(7))
    batch = lstm.Sequences(np.array([0, 2, 2, 7]), {"bag": bag}, rng.random((7, 2)))
    labels = rng.integers(2, size=7)
    weights = {
        k: 5 * v.astype(float) for k, v in lstm.init_weights({"bag": 3}, 2, 3).items()
    }

    def compute_loss(overrides):
        logits = lstm.predict_logits(weights | overrides, batch)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in lstm.compute_gradients(weights, batch, labels).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + perturbation}) - compute_loss(
            {name: weights[name] - perturbation}
        )
        assert loss_delta / 2 == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-4
        )
