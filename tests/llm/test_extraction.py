"""Tests for HTML main text extraction and minimum cuts. The pages are synthetic."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.extraction import extract_main_text, fit_block_classifier
from panelspark.llm.jobs import extract_page_texts
from panelspark.llm.min_cut import min_cut_source_side
from panelspark.llm.tables import load
from panelspark.runtime import create_local_df
from tests.llm.corpus import (
    collect_by_id,
    get_executed_plan,
    prose,
    read_parquet_rows,
    add_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, html string"
FIRST = prose(0, 50)
SECOND = prose(1, 40)
CHATTER = prose(2, 45)
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
TEXT = f"Title\n{FIRST}\n{SECOND}"
LINKS = "<ul>" + "<li><a href='/x'>Another page</a>" * 5 + "</ul>"
COMMENTS = f"<div><b>Reader</b><p>{CHATTER}</p></div>" * 6

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1>{LINKS}</header><main><article>{STORY}</article>"
        f"<aside><p>{CHATTER}</aside></main><footer>{CHATTER}</footer>",
        TEXT,
    ),
    "named": (
        f"<div id=cookieNotice>{CHATTER}</div><div class='page has-sidebar'><div>{STORY}</div>"
        f"<div class=side_bar>{LINKS}</div></div>",
        TEXT,
    ),
    "wrapped with long comments": (
        f"<div class=with-sidebar><div>{STORY}</div><div class=comments>{COMMENTS}</div></div>",
        TEXT,
    ),
    "unnamed": (
        f"<div>{LINKS}</div><div><div>{STORY}</div><div>{LINKS}<p>Buy now.</div></div><div>©</div>",
        TEXT,
    ),
    "unnamed comments": (f"<div>{STORY}</div><div>{COMMENTS}</div>", TEXT),
    "unnamed comments in main": (
        f"<main><div>{STORY}</div><div>{COMMENTS}</div></main>",
        TEXT,
    ),
    "comments as articles": (
        f"<article>{STORY}<section id=comments><article><p>{CHATTER * 9}</article></section>",
        TEXT,
    ),
    "article named by its topic": (
        f"<article class=topic-social>{STORY}</article><aside>{COMMENTS}</aside>",
        TEXT,
    ),
    "teasers as articles": (
        f"<div>{STORY}</div><div><article><p>A teaser.</article></div>",
        TEXT,
    ),
    "table": (f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>Imprint</table>", TEXT),
    "line breaks": (
        f"<div>{LINKS}</div><div>Title<br>{FIRST}<br>{SECOND}</div><div>By us.",
        TEXT,
    ),
    "divisions": (
        f"{LINKS}<div><h1>Title</h1><div>{FIRST}</div><div>{SECOND}</div></div>",
        TEXT,
    ),
    "sections": (
        f"{LINKS}<div><h1>Title</h1><div><p>{FIRST}</p></div><div><p>{SECOND}</p></div></div>",
        TEXT,
    ),
    "page in a form": (
        f"<body class=nav-open><form><nav>{LINKS}</nav>{STORY}</form>",
        TEXT,
    ),
    "interrupted": (
        f"<article><header><h1>Title</h1></header><p>{FIRST}<div class=ad>{CHATTER}</div>"
        f"<form><label>Mail</label><button>Go</button></form><p>{SECOND}</p>{LINKS}</article>",
        TEXT,
    ),
    "short blocks and a link amid prose": (
        f"<article><p>{FIRST}<p><a href=x>Source</a><p>{SECOND}<ul><li>one<li>two</ul>"
        "<table><tr><td>1<td>2</table></article>",
        f"{FIRST}\nSource\n{SECOND}\none\ntwo\n1\n2",
    ),
    "hidden": (
        "<title>T</title><style>p{}</style><article><p> A&amp;B\n &lt;i&gt; <b>bo</b>ld&#33;"
        "<script>'</p>'</script><!-- x --><span hidden>y</span><![odd[ z ]]></article>",
        "A&B <i> bold!",
    ),
    "cut off in a tag": (f"<article>{STORY}" + "<a href " * 50_000, TEXT),
    "cut off in a comment": (f"<article>{STORY}<!-- <p>{CHATTER}", TEXT),
    "odd references": (
        f"<p>A &#{'9' * 5000}; &#xD800; 1 < 2 &amp",
        "A \ufffd \ufffd 1 < 2 &",
    ),
    "plain text": ("Just a sentence.", "Just a sentence."),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{CHATTER}</footer>", ""),
    "deep": ("<div>" * 20_000 + FIRST + "</span>" * 20_000, FIRST),
    "long": (
        f"<article>{f'<p>{FIRST}<div class=ad>Ad</div>' * 9000}",
        "\n".join([FIRST] * 9000),
    ),
    "empty": ("", ""),
    "null": (None, ""),
    "null again": (None, ""),
}


@pytest.fixture(scope="module", params=[0, 100], ids=["prior", "fitted"])
def extracted(spark, sample_dir, request):
    classifier = fit_block_classifier(load(spark, sample_dir, "pages"), request.param)
    rows = [(name, page) for name, (page, _) in LAYOUTS.items()]
    pages_df = add_conflicting_columns(
        create_local_df(spark, rows, "name string, html string"), "text", "_blocks"
    )
    return collect_by_id(extract_main_text(pages_df, classifier), "name")


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(extracted, name):
    _, text = LAYOUTS[name]

    assert extracted[name] == {
        "name": name,
        "_blocks": "own",
        "text": text,
        "n_chars": len(text),
    }


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_matches_brute_force(terminals, edges):
    def cost(labels):
        unary_cost = sum(
            abs(score)
            for score, label in zip(terminals, labels)
            if label != (score > 0)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(min_cut_source_side(terminals, edges)) == min(
        product([False, True], repeat=7), key=cost
    )


def test_extraction_handles_empty_input_and_does_not_shuffle(spark):
    pages_df = create_local_df(spark, [(1, "<p>Text.")], PAGES_SCHEMA)
    classifier = fit_block_classifier(pages_df.limit(0))

    assert extract_main_text(pages_df.limit(0), classifier).count() == 0
    assert "Exchange" not in get_executed_plan(extract_main_text(pages_df, classifier))


def test_extracts_article_text_with_and_without_semantic_markup(spark, sample_dir):
    articles, stripped_pages = {}, []
    for page in read_parquet_rows(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        texts = [" ".join(html.unescape(block).split()) for block in blocks]
        articles[page["page_id"]] = "\n".join(filter(None, texts))
        stripped_html = re.sub(
            r"(</?)(article|nav|footer|div class=\S*?)>", r"\1div>", page["html"]
        )
        stripped_pages.append((page["page_id"], stripped_html))
    classifier = fit_block_classifier(
        load(spark, sample_dir, "pages").filter("page_id % 2 = 0")
    )
    holdout_df = create_local_df(spark, stripped_pages, PAGES_SCHEMA).filter(
        "page_id % 2 = 1"
    )
    actual = extract_main_text(holdout_df, classifier).collect()
    is_correct = [row.text == articles[row.page_id] for row in actual]

    assert (
        dict(extract_page_texts(spark, sample_dir).select("page_id", "text").collect())
        == articles
    )
    assert sum(is_correct) > 0.9 * len(is_correct)
