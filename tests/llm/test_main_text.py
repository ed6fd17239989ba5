"""Tests for main text extraction. All pages, including the malformed ones, are synthetic test data."""

from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hiremart.llm import queries
from hiremart.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    label_pages_from_markup,
    learn_weights,
)
from hiremart.llm.markup import to_plain_text, tokens
from tests.comparison import assert_same_rows
from tests.llm.samples import generate_words, read_table_rows

ARTICLE_TEXT = " ".join(generate_words(random.Random(1), 40))
FILLER_TEXT = " ".join(generate_words(random.Random(2), 60))

# Pairs of (page HTML, expected main text).
CASES = [
    (None, ""),
    ("", ""),
    ("just  words", "just words"),
    ("<nav><a href=/>Home</a></nav><footer>Imprint</footer>", ""),
    (
        "<P>Caf&eacute; <B>op</B>en&#33;<br>1 &lt; 2 &amp;amp; 2 < 3",
        "Café open! 1 < 2 &amp; 2 < 3",
    ),
    (
        '<head><title>Tab</title><script>x = "</p><p>no"</script><p title="a>b">Yes<!-- <p>no -->',
        "Yes",
    ),
    (f"<p>{ARTICLE_TEXT}</p><p>cut off <a href='x", f"{ARTICLE_TEXT} cut off"),
    (
        f"<body class='has-sidebar'><header>{FILLER_TEXT}</header><div id=cookieNotice>{FILLER_TEXT}</div><main><article>"
        f"<header><h1>Title</h1></header><p>{ARTICLE_TEXT}<div class='box ad-slot'><div>{FILLER_TEXT}</div></div>"
        f"<ul><li>one<li>two</ul><p>{ARTICLE_TEXT}</p><form>{FILLER_TEXT}</form></article>"
        f"<section class=comments><article>{FILLER_TEXT}</article></section></main>"
        f"<aside>{FILLER_TEXT}</aside><p hidden>{FILLER_TEXT}",
        f"Title {ARTICLE_TEXT} one two {ARTICLE_TEXT}",
    ),
    (
        f"<div><a>Home</a></div><div><a>News</a></div><div><p>{ARTICLE_TEXT}</p></div><div>Imprint</div>",
        ARTICLE_TEXT,
    ),
    (
        f"<div><ul>{'<li><a href=/>More news</a>' * 9}</ul></div><div><h1>Hi</h1><p>{ARTICLE_TEXT}<p>Bye",
        f"Hi {ARTICLE_TEXT} Bye",
    ),
    (
        f"<form><div><p>{FILLER_TEXT}</p></div><main><p>{ARTICLE_TEXT} <a href=/>more</a></main></form>",
        f"{ARTICLE_TEXT} more",
    ),
    (
        f"<div class=content-sidebar-wrap><article><p>{ARTICLE_TEXT}</article><div class=sidebar>{FILLER_TEXT}</div></div>",
        ARTICLE_TEXT,
    ),
    (
        f"<article class='post comments-open'><p>{ARTICLE_TEXT}</article><article class=user-comment>{FILLER_TEXT}</article>",
        ARTICLE_TEXT,
    ),
    (
        f"<article><div class=elementor-widget-container><p>{ARTICLE_TEXT}</div></article><div class=widget>{FILLER_TEXT}",
        ARTICLE_TEXT,
    ),
    (f"<form><article><p>{ARTICLE_TEXT}</p></article></form>", ARTICLE_TEXT),
    (
        f"<article><p>{ARTICLE_TEXT}</p><section id=related-work><p>{ARTICLE_TEXT}</p></section></article>",
        f"{ARTICLE_TEXT} {ARTICLE_TEXT}",
    ),
    (
        f"<article><p>{ARTICLE_TEXT}<div class=related-reading>See {'<a href=/>more news</a>' * 20}</div></article>",
        ARTICLE_TEXT,
    ),
    (f"<form><nav>Home</nav><div><p>{ARTICLE_TEXT}</p></div></form>", ARTICLE_TEXT),
    (
        f"<div><p>{ARTICLE_TEXT}</p></div><div id=comments><article>{FILLER_TEXT}</article></div><aside><article>{FILLER_TEXT}",
        ARTICLE_TEXT,
    ),
    (
        f"<article>{f'<p>{ARTICLE_TEXT}</p>' * 5000}</article>",
        " ".join([ARTICLE_TEXT] * 5000),
    ),
]


def pages(spark, html_pages):
    rows = [
        (page_id, f"https://example.com/{page_id}", page)
        for page_id, page in enumerate(html_pages)
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(
        2
    )
    return df.withColumns(
        dict.fromkeys(["text", "n_chars", "start", "region"], F.lit("extra"))
    )


def collect_texts(extracted_df):
    return [row.text for row in sorted(extracted_df.collect())]


@given(st.lists(st.integers(-5, 5)))
def test_max_subarray_matches_brute_force(scores):
    subarrays = [
        scores[start:end] for end in range(len(scores) + 1) for start in range(end + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(map(sum, subarrays))


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([-1, 2, -5, 2]) == slice(1, 2)


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;'\"= a9",
                *"<p </p> <div> <nav> </nav> <!-- <script <head>".split(),
            ]
        )
    )
)
def test_parses_arbitrary_markup(parts):
    assert "  " not in to_plain_text(tokens("".join(parts)))


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<div>", "</b>", "<!--", "<a b='", "<script ", "&#9", "9"]
)
def test_parses_long_malformed_markup_in_linear_time(unit):
    assert len(to_plain_text(tokens("&#" + unit * 100_000))) <= 400_000


@pytest.mark.parametrize("learn", [False, True], ids=["priors", "learnt"])
def test_extracts_article_and_removes_boilerplate(spark, learn):
    pages_df = pages(spark, [page for page, _ in CASES])
    weights = learn_weights(label_pages_from_markup(pages_df)) if learn else {}
    assert collect_texts(extract_main_text(pages_df, weights)) == [
        text for _, text in CASES
    ]


def test_learned_weights_identify_content_with_opaque_class_names(spark):
    prefix = f"<div class=x1><p>{FILLER_TEXT}</p></div><div class=y2>"
    suffix = f"</div><div class=z3>{FILLER_TEXT}</div>"
    articles = [" ".join(generate_words(random.Random(seed), 30)) for seed in range(40)]
    labelled_rows = [
        (prefix + article + suffix, len(prefix), len(prefix + article))
        for article in articles[:30]
    ]
    weights = learn_weights(
        spark.createDataFrame(
            [*labelled_rows, (None, 0, 0)], "html string, start long, end long"
        )
    )
    held_out_df = pages(spark, [prefix + article + suffix for article in articles[30:]])
    assert (
        collect_texts(extract_main_text(held_out_df, weights))
        == articles[30:]
        != collect_texts(extract_main_text(held_out_df, {}))
    )


@pytest.mark.parametrize("most_features", [0, 1000])
def test_learned_weights_override_boilerplate_keywords_and_distinguish_long_class_names(
    spark, most_features
):
    long_name = "x" * 64
    prefixes = [f"<div class=menu>{FILLER_TEXT}</div><div class=notice>"]
    prefixes.append(
        f"<div class={long_name}a>{FILLER_TEXT}</div><div class={long_name}b>"
    )
    rows = [
        (f"{prefix}{ARTICLE_TEXT}</div>", len(prefix), len(prefix + ARTICLE_TEXT))
        for prefix in prefixes
    ]
    weights = learn_weights(
        spark.createDataFrame(rows * 10, "html string, start long, end long"),
        most_features,
    )
    pages_df = pages(spark, [row[0] for row in rows])
    assert collect_texts(extract_main_text(pages_df, {})) == [
        "",
        f"{FILLER_TEXT} {ARTICLE_TEXT}",
    ]
    assert collect_texts(extract_main_text(pages_df, weights)) == [
        ARTICLE_TEXT,
        ARTICLE_TEXT,
    ]


@pytest.mark.parametrize("most_features", [0, 3])
def test_features_over_in_memory_limit_keep_their_weights(spark, most_features):
    wrappers = [
        (f"<div class=x{name}><p>{FILLER_TEXT}</p></div><div class=y{name}>", "</div>")
        for name in "abc"
    ]
    rows = [
        (prefix + ARTICLE_TEXT + suffix, len(prefix), len(prefix + ARTICLE_TEXT))
        for prefix, suffix in wrappers
    ]
    labelled_df = spark.createDataFrame(rows * 10, "html string, start long, end long")
    pages_df = pages(
        spark, [row[0] for row in rows] * 2 + [page for page, _ in CASES[:-1]]
    )
    actual = collect_texts(
        extract_main_text(pages_df, learn_weights(labelled_df, most_features))
    )
    assert actual[:6] == [ARTICLE_TEXT] * 6
    assert actual == collect_texts(
        extract_main_text(pages_df, learn_weights(labelled_df))
    )


def test_untagged_article_is_extracted_when_it_resembles_learned_boilerplate(spark):
    tagged_page = (
        f"<div><p>{FILLER_TEXT}</p></div><article><p>{ARTICLE_TEXT}</p></article>"
    )
    pages_df = pages(
        spark, [tagged_page] * 20 + [f"<div><p>{ARTICLE_TEXT}</p><p>The end</p></div>"]
    )
    weights = learn_weights(label_pages_from_markup(pages_df))
    assert collect_texts(extract_main_text(pages_df, weights)) == [
        ARTICLE_TEXT
    ] * 20 + [f"{ARTICLE_TEXT} The end"]


def test_handles_duplicate_rows_null_ids_and_empty_inputs(spark):
    duplicates_df = pages(spark, ["<p>🚂 a"] * 2).selectExpr(
        "bigint(NULL) AS page_id", "string(NULL) AS url", "html"
    )
    assert (
        extract_main_text(duplicates_df, {}).collect() == [(None, None, "🚂 a", 3)] * 2
    )
    assert learn_weights(label_pages_from_markup(pages(spark, []))) == {}
    assert extract_main_text(pages(spark, []), {}).collect() == []


def test_page_texts_query_returns_sample_articles(spark, data_dir):
    expected = []
    for page_id, url, page in read_table_rows(f"{data_dir}/sf0.1", "pages"):
        article = page[page.index("<article>") : page.index("</article>")].replace(
            "<b>", ""
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, f"{data_dir}/sf0.1").collect(), expected)
