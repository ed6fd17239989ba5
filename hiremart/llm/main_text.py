"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones. The magnitudes are learned from labelled pages, as the log-odds
that a token of a given kind and container is in the main text. A single scan then finds the highest-scoring token span.

Each suspected boilerplate element is scored as a single tag, unless the labelled pages show that elements with its
name contain main text.
"""

from __future__ import annotations

import math
from collections import ChainMap, Counter
from collections.abc import Iterable, Iterator, MutableMapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.llm.corpus import sanitize_text
from hiremart.llm.markup import (
    FURNITURE,
    INLINE_TAGS,
    LINK_TEXT,
    PROSE_TAGS,
    TEXT,
    Token,
    to_plain_text,
    tokens,
)
from hiremart.llm.scratch import ScratchDir, stored
from hiremart.llm.spreading import salted_join

MAX_FEATURES = 100_000
ANY_CONTAINER = "*"
# Feature kind for words inside boilerplate, counted by the name of the enclosing boilerplate element.
BOILERPLATE_TEXT = "#furniture-text"

# Log-odds keyed by (token kind, container).
Weights = MutableMapping[tuple[str, str], float]
_FEATURE_COLUMNS = ["kind", "container"]

# Prior log-odds, and the number of observations they count as when combined with labelled data.
_PRIORS = {
    TEXT: 1.0,
    LINK_TEXT: 0.1,
    BOILERPLATE_TEXT: -3.0,
    **dict.fromkeys(INLINE_TAGS | PROSE_TAGS, -0.02),
    **dict.fromkeys(("article", "main", "body"), -10.0),
}
_LAYOUT_PRIOR = -2.0
_PRIOR_PSEUDOCOUNT = 10
# Weights are clamped so that none is zero or outweighs a sentence, and inline and prose tags never outweigh adjacent words.
_LEAST_WEIGHT = 0.005
_MOST_WORD_WEIGHT = 1.0
_MOST_TAG_WEIGHT = 10.0
_PROSE_TAGS_PER_WORD = 50
_CONTENT_TAGS = ("article", "main")


class SplitWeights(dict):
    """In-memory weights for the most frequent features, plus a DataFrame of counts for the remaining `rare` ones."""

    def __init__(self, frequent: Weights, rare: DataFrame) -> None:
        super().__init__(frequent)
        self.rare = rare


def label_pages_from_markup(pages: DataFrame) -> DataFrame:
    """Derive labels for pages with exactly one `article` element or, if they have none, exactly one `main`.

    Returns `html` with the `start` and `end` offsets of that element's content, in code points. The labels are
    flagged `by_markup`, so ads and forms inside the element are not treated as evidence of main text.
    """

    @F.arrow_udf("array<struct<start: long, end: long>>")
    def find_regions(htmls: pa.Array) -> pa.Array:
        region_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        return pa.array(
            [_find_marked_regions(page.as_py()) for page in htmls],
            pa.list_(region_type),
        )

    labelled_pages = pages.select(sanitize_text("html").alias("html")).select(
        "html", F.inline(find_regions("html"))
    )
    return labelled_pages.withColumn("by_markup", F.lit(True))


def learn_weights(
    labelled_pages: DataFrame, max_features: int = MAX_FEATURES
) -> Weights:
    """Learn feature weights from labelled pages (`html`, `start`, `end`), ignoring rows with a null in those columns.

    The `max_features` most frequent features are held in memory. The rest are looked up by a join, with the same result.
    A tag in an unseen container falls back to the weight of its kind, and any other unseen feature to a prior, so
    extraction also works without labelled pages.
    """

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_counts: Counter[tuple[str, str, bool]] = Counter()
            for page, label in zip(
                batch["html"], batch.drop_columns("html").to_pylist()
            ):
                page_tokens = tokens(page.as_py())
                content_range = range(label["start"], label["end"])
                for token in _collapse_boilerplate(page_tokens, {}):
                    feature_counts[
                        token.kind, token.container, token.offset in content_range
                    ] += token.size
                for token in () if label["by_markup"] else page_tokens:
                    if token.text and token.region.furniture:
                        feature_counts[
                            BOILERPLATE_TEXT,
                            token.region.furniture,
                            token.offset in content_range,
                        ] += token.size
            if feature_counts:
                yield pa.record_batch(
                    [*zip(*feature_counts), list(feature_counts.values())],
                    ["kind", "container", "inside", "count"],
                )

    by_markup = (
        "by_markup"
        if "by_markup" in labelled_pages.columns
        else F.lit(False).alias("by_markup")
    )
    valid_pages = labelled_pages.dropna(subset=["html", "start", "end"])
    valid_pages = valid_pages.select(
        sanitize_text("html").alias("html"), "start", "end", by_markup
    )
    partial_counts = valid_pages.mapInArrow(
        count_features, "kind string, container string, inside boolean, count long"
    )
    counts = (
        partial_counts.withColumn(
            "container", F.explode(F.array("container", F.lit(ANY_CONTAINER)))
        )
        .groupBy("kind", "container")
        .agg(
            F.sum(F.expr("IF(inside, count, 0)")).alias("inside"),
            F.sum("count").alias("total"),
        )
    )
    with ScratchDir(labelled_pages.sparkSession) as scratch:
        counts = scratch.store(counts)
        # Sort each kind's `ANY_CONTAINER` row before its per-container rows, whose weights depend on it.
        frequent = counts.orderBy(
            F.desc("total"), F.col("container") != ANY_CONTAINER, *_FEATURE_COLUMNS
        ).limit(max_features)
        weights = _add_learned_weights({}, frequent.collect())
        if len(weights) == counts.count():
            return weights
        return SplitWeights(
            weights,
            stored(
                counts.join(frequent, _FEATURE_COLUMNS, "left_anti"), "rare-features"
            ),
        )


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Return `page_id`, `url`, the single-line main `text` and `n_chars` for every row, including null or duplicate ids.

    Character references are decoded and whitespace is collapsed. Ties go to the first span. Pages are never truncated.
    A null page, or one with no words outside boilerplate, yields empty text. Extra columns are ignored regardless
    of name. Empty input returns no rows. There is no limit on model size.
    """

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_page_text(page.as_py(), weights) for page in htmls], pa.string()
        )

    pages = pages.select("page_id", "url", sanitize_text("html").alias("html"))
    if isinstance(weights, SplitWeights):
        extracted = _extract_with_join(pages, weights)
    else:
        extracted = pages.select("page_id", "url", extract_text("html").alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice using Kadane's algorithm, or an empty slice if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, position + 1)
            best_sum = running_sum
    return best_slice


def _add_learned_weights(weights: Weights, counts: Iterable) -> Weights:
    """Add smoothed log-odds to `weights` for each row's `kind` and `container`, from its `inside` and `total` counts."""
    for row in sorted(counts, key=lambda row: row["container"] != ANY_CONTAINER):
        feature = (row["kind"], row["container"])
        inside_count = row["inside"]
        prior_odds = math.exp(_log_odds(weights, *feature))
        outside_pseudocount = _PRIOR_PSEUDOCOUNT / (1 + prior_odds)
        weights[feature] = math.log(
            (inside_count + outside_pseudocount * prior_odds)
            / (row["total"] - inside_count + outside_pseudocount)
        )
    return weights


def _extract_with_join(pages: DataFrame, weights: SplitWeights) -> DataFrame:
    """Extract text after joining each page to its rare features. Ids may be null or duplicated, so the join key is an HTML hash."""
    frequent_weights = dict(weights)

    def find_rare_features(page: str) -> list[tuple[str, str]]:
        page_tokens = tokens(page)
        features = {
            (kind, token.container)
            for token in page_tokens
            for kind in (token.kind, TEXT, FURNITURE)
        }
        features |= {
            (BOILERPLATE_TEXT, token.region.furniture) for token in page_tokens
        }
        return sorted(
            feature
            for feature in features | {(kind, ANY_CONTAINER) for kind, _ in features}
            if feature not in frequent_weights
        )

    @F.arrow_udf("array<struct<kind: string, container: string>>")
    def list_rare_features(htmls: pa.Array) -> pa.Array:
        feature_type = pa.struct(dict.fromkeys(_FEATURE_COLUMNS, pa.string()))
        return pa.array(
            [find_rare_features(page.as_py()) for page in htmls], pa.list_(feature_type)
        )

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array, counts: pa.Array) -> pa.Array:
        weights_per_page = (
            _add_learned_weights(
                ChainMap({}, frequent_weights), rare_counts.as_py() or ()
            )
            for rare_counts in counts
        )
        return pa.array(
            [
                _extract_page_text(page.as_py(), page_weights)
                for page, page_weights in zip(htmls, weights_per_page)
            ],
            pa.string(),
        )

    pages = pages.withColumn("digest", F.unhex(F.sha2("html", 256)))
    with ScratchDir(pages.sparkSession) as scratch:
        page_features = scratch.store(
            pages.select("digest", F.inline(list_rare_features("html")))
        )
        counts = F.collect_set(F.struct(*weights.rare.columns)).alias("counts")
        counts_by_page = stored(
            salted_join(page_features, weights.rare, _FEATURE_COLUMNS)
            .groupBy("digest")
            .agg(counts),
            "page-features",
        )
    return salted_join(pages, counts_by_page, ["digest"], "left").select(
        "page_id", "url", extract_text("html", "counts").alias("text")
    )


def _collapse_boilerplate(
    page_tokens: Iterable[Token], weights: Weights
) -> Iterator[Token]:
    """Replace each run of boilerplate tokens with a single token, unless the weights classify its words as main text."""
    for name, group in groupby(page_tokens, lambda token: token.region.furniture):
        if name and _log_odds(weights, BOILERPLATE_TEXT, name) <= 0:
            yield Token(FURNITURE, *next(group)[1:4])
        else:
            yield from group


def _extract_page_text(page: str, weights: Weights) -> str:
    page_tokens = list(_collapse_boilerplate(tokens(page), weights))
    # On pages with `article` or `main`, unnamed containers hold only boilerplate. On others they may hold the article.
    if not any(token.kind in _CONTENT_TAGS for token in page_tokens):
        page_tokens = [
            token if "." in token.container else token._replace(container=ANY_CONTAINER)
            for token in page_tokens
        ]
    return to_plain_text(
        page_tokens[
            find_max_subarray(_score_token(token, weights) for token in page_tokens)
        ]
    )


def _score_token(token: Token, weights: Weights) -> float:
    def clamp_weight(kind: str, sign: int, max_weight: float) -> float:
        return min(
            max(sign * _log_odds(weights, kind, token.container), _LEAST_WEIGHT),
            max_weight,
        )

    if token.kind in (TEXT, LINK_TEXT):
        return token.size * clamp_weight(token.kind, 1, _MOST_WORD_WEIGHT)
    if (tag := token.kind.lstrip("/")) in INLINE_TAGS or tag in PROSE_TAGS:
        return -clamp_weight(
            token.kind,
            -1,
            clamp_weight(TEXT, 1, _MOST_WORD_WEIGHT) / _PROSE_TAGS_PER_WORD,
        )
    return -clamp_weight(token.kind, -1, _MOST_TAG_WEIGHT)


def _log_odds(weights: Weights, kind: str, container: str) -> float:
    """Return a feature's log-odds, falling back to its kind's weight and then to the prior.

    Non-link text falls back directly to the prior: its overall rate reflects how much boilerplate the labelled
    pages have, and says nothing about an unseen container.
    """
    prior = _PRIORS.get(kind.lstrip("/"), _LAYOUT_PRIOR)
    fallback = (
        prior
        if kind in (TEXT, BOILERPLATE_TEXT)
        else weights.get((kind, ANY_CONTAINER), prior)
    )
    if kind == LINK_TEXT:
        # Cap at the prior so that links inside labelled articles don't boost link lists on other pages.
        fallback = min(fallback, prior)
    return (
        fallback
        if container == ANY_CONTAINER
        else weights.get((kind, container), fallback)
    )


def _find_marked_regions(page: str) -> list[tuple[int, int]]:
    """Return a list with the offsets of the page's only `article` (or else `main`), empty if it is missing or ambiguous."""
    page_tokens = [token for token in tokens(page) if not token.region.furniture]
    for tag in _CONTENT_TAGS:
        starts = [token.offset for token in page_tokens if token.kind == tag]
        if starts:
            ends = (
                token.offset
                for token in page_tokens
                if token.kind == f"/{tag}" and token.offset > starts[0]
            )
            return [(starts[0] + 1, next(ends, len(page)))] if len(starts) == 1 else []
    return []
