"""Quality filters with statistically guaranteed cutoffs, calibrated by Learn then Test (Angelopoulos et al., 2021).

Fixed base rules reject very short and very repetitive texts. For the rest, a training split of the labelled documents
is used to propose threshold levels, from lenient to strict. The levels are then tested in that order on the held-out
split, per stratum, with an exact binomial bound on the false rejection rate, stopping at the first failure.
Fixed-sequence testing needs no correction across levels, and a Bonferroni correction covers the strata.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremart.llm.binomial import clopper_pearson_upper_bound
from hiremart.llm.corpus import packed, deduplicate_by_id, sanitize_text
from hiremart.llm.scratch import ScratchDir, stored
from hiremart.llm.signals import signal_ratios, text_counts
from hiremart.llm.spreading import broadcast_if_small

# Cutoffs lie on a grid of this many steps from 0 to 1.
GRID_STEPS = 1000
# Cost ratio per level: the number of bad documents that must be rejected to offset rejecting one good document.
THRESHOLD_LEVELS = (1000, 100, 30, 10, 3, 1)


@dataclass(frozen=True)
class QualityPolicy:
    """Calibration target: with probability `confidence`, no stratum's false rejection rate exceeds `false_rejection`.

    The guarantee covers documents that pass the base rules: at least `least_words` words, with at most
    `most_repeated_percent` of them in repeated runs. It assumes that each stratum's labelled documents are a random
    sample of that stratum.
    """

    stratum: str = "lang"
    false_rejection: float = 0.05
    confidence: float = 0.95
    held_out_percent: int = 70
    least_words: int = 50
    most_repeated_percent: int = 50

    def base_failed(self, counts: Column) -> Column:
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > self.most_repeated_percent * counts["n_words"]
        )
        return (counts["n_words"] < self.least_words) | is_repetitive


class Calibration(NamedTuple):
    """Each signal's cutoff per threshold level, in grid steps, and the level (`rung`) selected for each stratum.

    `strata` omits strata where no level passed. It also holds the test statistics: the number of held-out `good`
    documents, how many of them the level rejects, and the `risk_bound`.
    """

    policy: QualityPolicy
    cutoffs: dict[str, list[int]]
    strata: DataFrame


def calibrate(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> Calibration:
    """Calibrate cutoffs using all `labels` (`doc_id`, and `quality` of 1 for good or 0 for bad).

    Null and conflicting labels are ignored, and documents are deduplicated by id. Null is treated as its own stratum.
    A stratum with too few labels to pass the test gets no cutoffs, so only the base rules apply to it.
    """
    doc_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    with ScratchDir(docs.sparkSession) as scratch:
        doc_labels = scratch.store(
            doc_labels.where("quality IN (0, 1)").selectExpr(
                "doc_id", "quality = 1 AS good"
            )
        )
        candidates = deduplicate_by_id(docs).select(
            "doc_id", _stratum_column(policy), sanitize_text().alias("text")
        )
        labelled = candidates.join(broadcast_if_small(doc_labels), "doc_id")
        labelled = scratch.store(
            labelled.withColumn("counts", text_counts(F.col("text"))).drop("text")
        )
        labelled = labelled.where(~policy.base_failed(F.col("counts")))
        is_held_out = (
            F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(100))
            < policy.held_out_percent
        )
        cutoffs = _propose_cutoffs(labelled.where(~is_held_out))
        return Calibration(
            policy,
            cutoffs,
            stored(
                _select_threshold_levels(labelled.where(is_held_out), cutoffs, policy),
                "cutoffs",
            ),
        )


def assess_quality(docs: DataFrame, calibration: Calibration) -> DataFrame:
    """Return `doc_id`, the text counts, `base_failed`, the calibrated `failed_rules` and `kept` for every row.

    A null or empty text has no words and fails the base rules. A signal equal to its cutoff passes. Texts are never
    truncated. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    return _with_quality_assessment(docs, calibration).select(
        "doc_id", "counts.*", "base_failed", "failed_rules", "kept"
    )


def drop_low_quality(docs: DataFrame, calibration: Calibration) -> DataFrame:
    """Return the rows that `assess_quality` keeps, preserving all input columns regardless of name."""
    return _with_quality_assessment(docs, calibration).where("kept").select("row.*")


def _with_quality_assessment(docs: DataFrame, calibration: Calibration) -> DataFrame:
    policy = calibration.policy
    counts = F.col("counts")
    stratum_levels = broadcast_if_small(
        calibration.strata.select(F.xxhash64("stratum").alias("key"), "rung")
    )
    rows = packed(
        docs,
        "doc_id",
        F.xxhash64(_stratum_column(policy)).alias("key"),
        sanitize_text().alias("text"),
    )
    failed_rules = _failed_rules(counts, calibration.cutoffs, F.col("rung"))
    return (
        rows.join(stratum_levels, "key", "left")
        .withColumn("counts", text_counts(F.col("text")))
        .withColumns(
            {"base_failed": policy.base_failed(counts), "failed_rules": failed_rules}
        )
        .withColumn(
            "kept",
            F.when(F.col("base_failed"), False).otherwise(F.size("failed_rules") == 0),
        )
    )


def _stratum_column(policy: QualityPolicy) -> Column:
    return F.col(policy.stratum).cast("string").alias("stratum")


def _quantise_signals(counts: Column) -> dict[str, Column]:
    return {
        name: F.ceil(ratio * GRID_STEPS)
        for name, ratio in signal_ratios(counts).items()
    }


def _failed_rules(
    counts: Column, cutoffs: dict[str, list[int]], level: Column
) -> Column:
    """Return the names of the signals above their cutoff at `level`, or an empty array if `level` is null."""
    failures = (
        F.when(step > F.lit(cutoffs[name])[level], name)
        for name, step in _quantise_signals(counts).items()
    )
    return F.array_compact(F.array(*failures))


def _propose_cutoffs(labelled: DataFrame) -> dict[str, list[int]]:
    """Propose cutoffs from histograms, whose size is bounded by the grid. In a tie, the middle cutoff is safest."""
    signal_steps = _quantise_signals(F.col("counts"))
    binned = labelled.select("good", F.posexplode(F.array(*signal_steps.values())))
    histograms = np.zeros((len(signal_steps), 2, GRID_STEPS + 1), np.int64)
    for is_good, signal_idx, step, count in (
        binned.groupBy(*binned.columns).count().collect()
    ):
        histograms[signal_idx, int(is_good), step] = count

    def compute_cutoffs(histogram: np.ndarray) -> list[int]:
        bad_above, good_above = histogram.sum(axis=1, keepdims=True) - histogram.cumsum(
            axis=1
        )
        cutoffs = []
        for cost_ratio in THRESHOLD_LEVELS:
            gain = bad_above - cost_ratio * good_above
            best_steps = np.flatnonzero(gain == gain.max())
            cutoffs.append(
                best_steps[len(best_steps) // 2] if gain.max() > 0 else GRID_STEPS
            )
        return np.minimum.accumulate(cutoffs).tolist()

    return dict(zip(signal_steps, map(compute_cutoffs, histograms)))


def _select_threshold_levels(
    held_out: DataFrame, cutoffs: dict[str, list[int]], policy: QualityPolicy
) -> DataFrame:
    """Select each stratum's passing level with the fewest held-out errors, preferring the most lenient in a tie."""
    significance = (1 - policy.confidence) / max(
        held_out.select("stratum").distinct().count(), 1
    )
    risk_bound_udf = F.udf(
        lambda n_rejected, n_good: clopper_pearson_upper_bound(
            n_rejected, n_good, significance
        ),
        "double",
    )
    is_good = F.col("good")
    is_rejected = F.size(_failed_rules(F.col("counts"), cutoffs, F.col("rung"))) > 0
    level_stats = (
        held_out.withColumn(
            "rung", F.explode(F.lit(list(range(len(THRESHOLD_LEVELS)))))
        )
        .groupBy("stratum", "rung")
        .agg(
            F.count_if(is_good).alias("good"),
            F.count_if(is_good & is_rejected).alias("good_rejected"),
            F.count_if(is_good == is_rejected).alias("errors"),
        )
        .withColumn("risk_bound", risk_bound_udf("good_rejected", "good"))
    )
    stratum_window = Window.partitionBy("stratum")
    passed = level_stats.withColumn(
        "worst", F.max("risk_bound").over(stratum_window.orderBy("rung"))
    )
    passed = passed.where(F.col("worst") <= policy.false_rejection)
    ranked = passed.withColumn(
        "place", F.row_number().over(stratum_window.orderBy("errors", "rung"))
    )
    return ranked.where("place = 1").drop("worst", "place")
