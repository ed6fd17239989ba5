"""Mine hard negatives for contrastive training using a secondary sort.

Each (anchor, row) pair is packed into a composite key: anchor, descending score, id. The shuffle partitions by anchor
and sorts by the full key, so a single pass sees each anchor's rows in descending score order. Each positive opens a
score window below its own score, and subsequent negatives fill the open windows. Those windows are the only state.

Pairs are scored in tiles of bounded size. Positives are computed first, so each tile can prune negatives that are
outranked in every window by enough others in the same tile. Those could never be selected.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.llm.corpus import deduplicate_by_id
from hiremart.llm.scratch import ScratchDir, stored
from hiremart.llm.spreading import assign_tiles
from hiremart.llm.vectors import to_matrix, inner_products
from hiremart.operators.ranking import top

_PAIRS_SCHEMA = "anchor_id long, vec_id long, score long"
_TRIPLETS_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_ANCHORS_PER_BATCH = 128
# Fields are unsigned and big-endian so that keys sort bytewise. Signed values are offset by half their range.
_KEY_LAYOUT = ">QQ?Q"
_ANCHOR_BYTES = 8
_HALF_RANGE = 2**63


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of `positives` per anchor and of `negatives` per positive.

    A negative must score between `least_percent` and `most_percent` of its positive's score: lower scores give no
    training signal, and higher ones are likely mislabelled positives. `rows_per_tile` affects only performance.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    rows_per_tile: int = 4096

    def __post_init__(self) -> None:
        if not 0 <= self.least_percent < self.most_percent <= 100:
            raise ValueError(
                "The window must be a range of percentages between 0 and 100."
            )
        if min(self.positives, self.negatives) < 1:
            raise ValueError("Ask for at least one positive and one negative.")

    def window(self, score: int | np.ndarray) -> tuple:
        """Return the inclusive score bounds for a positive's negatives. Dividing by 100 first avoids overflow."""
        quotient, remainder = divmod(score, 100)
        return (
            quotient * self.least_percent
            + (remainder * self.least_percent + 99) // 100,
            quotient * self.most_percent + remainder * self.most_percent // 100,
        )


def mine_hard_negatives(
    anchors: DataFrame, data: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return training triplets: `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`.

    Both inputs need `vec_id`, an integer `vector` and a `label`; other columns are ignored regardless of their names.
    An anchor's positives are the other rows with the same label and the highest inner products. Each positive is
    paired with the top-scoring rows with a different label in its score window, ranked from 1. Ties are broken by the
    smaller id, and a positive that scores below zero gets no negatives.

    Rows with a null id, label, vector or vector element are dropped, and ids are deduplicated. Vectors are never
    truncated; shorter ones are zero-padded. Scores are clamped to the 64-bit range.
    If either input is empty, the result is empty.
    """
    spark = data.sparkSession
    with ScratchDir(spark) as scratch:
        anchors, data = scratch.store(_clean_labelled_vectors(anchors)), scratch.store(
            _clean_labelled_vectors(data)
        )
        positives = scratch.store(_find_positives(anchors, data, config, scratch))
        candidates = _find_negative_candidates(
            anchors, data, positives, config, scratch
        )
        pairs = positives.withColumn("negative", F.lit(False)).union(
            candidates.withColumn("negative", F.lit(True))
        )
        sorted_rdd = pairs.rdd.map(
            lambda row: (_ScoredPair(*row).packed(), None)
        ).repartitionAndSortWithinPartitions(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            lambda key: zlib.crc32(key[:_ANCHOR_BYTES]),
        )
        triplets = sorted_rdd.keys().mapPartitions(
            lambda keys: _fill_score_windows(map(_ScoredPair.unpacked, keys), config)
        )
        return stored(
            spark.createDataFrame(triplets, _TRIPLETS_SCHEMA), "hard-negatives"
        )


class _ScoredPair(NamedTuple):
    anchor_id: int
    vec_id: int
    score: int
    negative: bool

    def packed(self) -> bytes:
        """Serialize to a sort key. Positives sort first on ties, since a window can include its positive's score."""
        fields = (
            self.anchor_id + _HALF_RANGE,
            ~self.score + _HALF_RANGE,
            self.negative,
            self.vec_id + _HALF_RANGE,
        )
        return struct.pack(_KEY_LAYOUT, *fields)

    @classmethod
    def unpacked(cls, key: bytes) -> _ScoredPair:
        anchor_id, score, negative, vec_id = struct.unpack(_KEY_LAYOUT, key)
        return cls(
            anchor_id - _HALF_RANGE,
            vec_id - _HALF_RANGE,
            ~(score - _HALF_RANGE),
            negative,
        )


def _fill_score_windows(
    sorted_pairs: Iterable[_ScoredPair], config: MiningConfig
) -> Iterator[tuple]:
    """Yield triplets from sorted pairs. A positive's window closes once it is full or the scores drop below it."""
    for anchor_id, pairs in groupby(sorted_pairs, lambda pair: pair.anchor_id):
        negative_counts: dict[_ScoredPair, int] = {}
        for pair in pairs:
            if not pair.negative:
                negative_counts[pair] = 0
                continue
            for positive in list(negative_counts):
                min_score, max_score = config.window(positive.score)
                if min_score <= pair.score <= max_score:
                    negative_counts[positive] += 1
                    yield anchor_id, positive.vec_id, negative_counts[
                        positive
                    ], pair.vec_id, positive.score, pair.score
                if (
                    pair.score < min_score
                    or negative_counts[positive] == config.negatives
                ):
                    del negative_counts[positive]


def _clean_labelled_vectors(df: DataFrame) -> DataFrame:
    column_types = {"vec_id": "long", "vector": "array<long>", "label": "string"}
    typed_df = df.select(
        *(F.col(name).cast(data_type) for name, data_type in column_types.items())
    )
    return deduplicate_by_id(
        typed_df.where(F.isnotnull("label") & F.forall("vector", F.isnotnull)), "vec_id"
    )


def _find_positives(
    anchors: DataFrame, data: DataFrame, config: MiningConfig, scratch: ScratchDir
) -> DataFrame:
    def select_positives(
        queries: pa.Table, rows: pa.Table, scores: np.ndarray
    ) -> np.ndarray:
        return _top_k_mask(
            scores,
            queries["vec_id"].to_numpy()[:, None] != rows["vec_id"].to_numpy(),
            config.positives,
        )

    scored_df = _score_and_select_pairs(
        anchors, data, "label", select_positives, config, scratch
    )
    return top(
        scored_df, config.positives, ["anchor_id"], [F.desc("score"), F.col("vec_id")]
    ).drop("position")


def _find_negative_candidates(
    anchors: DataFrame,
    data: DataFrame,
    positives: DataFrame,
    config: MiningConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Return rows with a different label that rank in their tile's top k for one of the anchor's score windows."""

    def select_negatives(
        queries: pa.Table, rows: pa.Table, scores: np.ndarray
    ) -> np.ndarray:
        labels = queries["label"].unique()
        query_codes, row_codes = (
            pc.index_in(side["label"], labels).fill_null(-1).to_numpy()
            for side in (queries, rows)
        )
        is_negative = query_codes[:, None] != row_codes
        selected = np.zeros(scores.shape, bool)
        for positive_scores in to_matrix(
            queries["positive_scores"].combine_chunks(), config.positives
        ).T:
            min_score, max_score = config.window(positive_scores[:, None])
            selected |= _top_k_mask(
                scores,
                is_negative & (min_score <= scores) & (scores <= max_score),
                config.negatives,
            )
        return selected

    by_anchor = positives.where("score >= 0").groupBy(
        F.col("anchor_id").alias("vec_id")
    )
    queries = anchors.join(
        by_anchor.agg(F.sort_array(F.collect_list("score")).alias("positive_scores")),
        "vec_id",
    )
    sides = (side.withColumn("any_label", F.lit(True)) for side in (queries, data))
    return _score_and_select_pairs(
        *sides, "any_label", select_negatives, config, scratch
    )


def _score_and_select_pairs(
    anchors: DataFrame,
    data: DataFrame,
    join_key: str,
    select_fn: Callable[[pa.Table, pa.Table, np.ndarray], np.ndarray],
    config: MiningConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Score anchors against rows with the same `join_key`, tile by tile, and keep the pairs chosen by `select_fn`."""

    def score_tile(queries: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        results = [np.zeros((3, 0), np.int64)]
        dim = pc.max(pc.list_value_length(rows["vector"])).as_py() or 0
        vectors = to_matrix(rows["vector"].combine_chunks(), dim)
        ids = rows["vec_id"].to_numpy()
        for start in range(0, len(queries) if len(rows) else 0, _ANCHORS_PER_BATCH):
            batch = queries.slice(start, _ANCHORS_PER_BATCH)
            scores = inner_products(
                to_matrix(batch["vector"].combine_chunks(), dim), vectors
            )
            query_idx, row_idx = np.nonzero(select_fn(batch, rows, scores))
            results.append(
                np.stack(
                    (
                        batch["vec_id"].to_numpy()[query_idx],
                        ids[row_idx],
                        scores[query_idx, row_idx],
                    )
                )
            )
        return pa.table(list(np.hstack(results)), ["anchor_id", "vec_id", "score"])

    left, right = assign_tiles(anchors, data, join_key, config.rows_per_tile, scratch)
    return (
        left.groupBy(join_key, "tile")
        .cogroup(right.groupBy(join_key, "tile"))
        .applyInArrow(score_tile, _PAIRS_SCHEMA)
    )


def _top_k_mask(scores: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` highest eligible scores in each row, breaking ties by lowest column index."""
    kth_index = max(scores.shape[1] - k, 0)
    threshold = np.partition(
        np.where(eligible, scores, -_HALF_RANGE), kth_index, axis=1
    )[:, [kth_index]]
    above = eligible & (scores > threshold)
    tied = eligible & (scores == threshold)
    return above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
