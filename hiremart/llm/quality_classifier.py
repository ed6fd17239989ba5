"""An interpretable quality classifier: an additive model over features derived only from the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.llm.additive import (
    AdditiveModel,
    BoostingParams,
    sample_by_hash,
    fit_additive_model,
)
from hiremart.llm.corpus import select_texts, deduplicate_by_id, sanitize_text
from hiremart.llm.scratch import ScratchDir
from hiremart.llm.signals import signal_ratios, text_counts

GOOD_SCORE_THRESHOLD = 0.7


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Train on at most `params.most_rows` of the `labels` (`doc_id`, and `quality` of 1 for good or 0 for bad).

    Null and conflicting labels are ignored, as are labels with no matching document. Duplicate labels and documents
    count once. If no examples remain, or either input is empty, the model scores every text 0.5.
    """
    labels_by_doc = labels.where("quality IN (0, 1)").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    consistent_labels = labels_by_doc.agg(F.avg("quality").alias("quality")).where(
        "quality IN (0, 1)"
    )
    with ScratchDir(docs.sparkSession) as scratch:
        sampled_labels = scratch.store(
            sample_by_hash(consistent_labels, "doc_id", params.most_rows)
        )
        labelled = (
            select_texts(docs)
            .join(F.broadcast(sampled_labels), "doc_id")
            .withColumn("counts", text_counts(F.col("text")))
        )
        examples = labelled.select(
            F.col("doc_id").alias("id"),
            _build_features(),
            (F.col("quality") == 1).alias("label"),
        )
        return fit_additive_model(
            deduplicate_by_id(scratch.store(examples), "id"), params
        )


def classify_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = GOOD_SCORE_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and `predicted` for every row, including duplicate and null ids.

    `predicted` is 1 if the score is at least `threshold`, and 0 otherwise. The score depends only on the full,
    untruncated text; other columns are ignored regardless of name. A null text is scored as an empty one. Empty
    input returns no rows.
    """
    doc_counts = docs.select("doc_id", text_counts(sanitize_text()).alias("counts"))
    scored = doc_counts.select(
        "doc_id", model.probability(_build_features()).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def explain_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Explain each row's score, returning `doc_id`, the per-term `contributions` and `main_fault`.

    The contributions and the model's intercept sum to the log-odds of the score. `main_fault` is the term with the
    most negative contribution, with ties broken alphabetically, or null if none is negative. Edge cases are handled
    as in `classify_quality`.
    """
    doc_counts = docs.select("doc_id", text_counts(sanitize_text()).alias("counts"))
    explained = doc_counts.select(
        "doc_id", model.contributions(_build_features()).alias("contributions")
    )
    min_contribution = F.expr(
        "array_min(transform(map_entries(contributions), term -> struct(term.value, term.key)))"
    )
    return explained.withColumn(
        "main_fault", F.when(min_contribution["value"] < 0, min_contribution["key"])
    )


def _build_features() -> Column:
    counts = F.col("counts")
    length_features = {
        "words": counts["n_words"],
        "words_per_line": F.try_divide(counts["n_words"], counts["n_lines"]),
    }
    return F.struct(
        *(
            value.alias(name)
            for name, value in {**length_features, **signal_ratios(counts)}.items()
        )
    ).alias("features")
