"""Train a probability model on historical data and evaluate it on a later holdout period."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremart.functions.dates import date_to_key
from hiremart.functions.money import safe_divide
from hiremart.session import checkpoint_to_shared_dir

TRAIN, TEST, RECENT = "train", "test", "recent"

# Feature hashing keeps the model size fixed regardless of the number of clients and consultants.
NUM_HASH_FEATURES = 2**15
# Expected effect of one feature value on the log odds. Coefficients of rare values stay near zero.
PRIOR_EFFECT_SIZE = 0.2
# To be selected, a feature's chi-squared statistic must exceed its expected value by this many standard deviations.
FEATURE_SELECTION_THRESHOLD = 2
MAX_ITERATIONS = 30
# Number of score histogram bins used to compute ROC AUC.
SCORE_BINS = 10_000


@dataclass(frozen=True)
class Periods:
    """Time-based split. Rows before `test_from` are training data; rows after `test_until` are too recent to have an outcome."""

    test_from: date = date(2025, 7, 1)
    test_until: date = date(2026, 5, 30)

    def split(self, date_key: str) -> Column:
        key_col = F.col(date_key)
        return (
            F.when(key_col < date_to_key(self.test_from), TRAIN)
            .when(key_col <= date_to_key(self.test_until), TEST)
            .otherwise(RECENT)
        )


DEFAULT_PERIODS = Periods()


def fit_and_score(
    df: DataFrame, keys: Sequence[str], features: Mapping[str, Column]
) -> DataFrame:
    """Fit a logistic regression on the rows whose `split` is 'train' and return a `score` for every row.

    All features are categorical. Null is its own category, and categories unseen in training have no effect.
    If no feature passes selection, every row gets the smoothed base rate.
    """
    hashed_features = [
        F.xxhash64(value).alias(name) for name, value in features.items()
    ]
    examples = checkpoint_to_shared_dir(
        df.select(*keys, "split", "label", *hashed_features)
    )
    train_df = examples.where(F.col("split") == TRAIN)
    num_rows, num_positives, selected_features = _select_features(
        train_df, list(features)
    )
    if not selected_features:
        return examples.select(
            *keys,
            "split",
            "label",
            F.lit((num_positives + 1) / (num_rows + 2)).alias("score"),
        )

    hasher = FeatureHasher(
        inputCols=selected_features,
        categoricalCols=selected_features,
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    # A fixed summation order keeps the fit reproducible across runs.
    sorted_train_df = train_df.repartition(*keys).sortWithinPartitions(*keys)
    estimator = LogisticRegression(
        regParam=1 / (num_rows * PRIOR_EFFECT_SIZE**2),
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    lr_model = estimator.fit(hasher.transform(sorted_train_df))
    return hasher.transform(examples).select(
        *keys, "split", "label", _probability_column(lr_model).alias("score")
    )


def _select_features(
    train_df: DataFrame, features: Sequence[str]
) -> tuple[int, int, list[str]]:
    """Return the row count, the positive count and the features that pass a chi-squared test against the label."""
    feature_stats = (
        train_df.unpivot("label", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("rows"), F.sum("label").alias("hits"))
        .groupBy("feature")
        .agg(
            F.count("*") - 1,
            F.sum("rows"),
            F.sum("hits"),
            F.sum(F.col("hits") ** 2 / F.col("rows")),
        )
        .collect()
    )
    num_rows = 0
    num_positives = 0
    selected_features = []
    for (
        feature,
        degrees_of_freedom,
        num_rows,
        num_positives,
        weighted_sum_squares,
    ) in sorted(feature_stats):
        base_rate = num_positives / num_rows
        threshold = (
            (
                degrees_of_freedom
                + FEATURE_SELECTION_THRESHOLD * math.sqrt(2 * degrees_of_freedom)
            )
            * base_rate
            * (1 - base_rate)
        )
        if 0 < threshold < weighted_sum_squares - num_positives * base_rate:
            selected_features.append(feature)
    return num_rows, num_positives, selected_features


def _probability_column(lr_model: LogisticRegressionModel) -> Column:
    """Return the predicted probability as a column expression over the hashed features.

    `lr_model.transform` would serialise the model's training summary and with it the Spark session, which
    fails in Spark 4.1 once any job in that session has used an `Observation`.
    """
    weights = F.from_json(
        F.lit(json.dumps(lr_model.coefficients.toArray().tolist())), "array<double>"
    )
    sparse_vector = F.unwrap_udt("features")
    logit_terms = F.zip_with(
        sparse_vector["indices"],
        sparse_vector["values"],
        lambda index, value: weights[index] * value,
    )
    return 1 / (
        1
        + F.exp(
            -F.aggregate(logit_terms, F.lit(lr_model.intercept), lambda acc, x: acc + x)
        )
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Compute the positive label rate, mean score, Brier score and ROC AUC for each split.

    AUC is computed from a histogram of the scores, so no single task has to sort an entire split.
    """
    bins = scores.groupBy(
        "split", F.floor(F.col("score") * SCORE_BINS).alias("bin")
    ).agg(
        F.sum("label").alias("hits"),
        F.sum(1 - F.col("label")).alias("misses"),
        F.sum("score").alias("scores"),
        F.sum((F.col("score") - F.col("label")) ** 2).alias("squared_errors"),
    )
    negatives_ranked_below = (
        F.sum("misses").over(Window.partitionBy("split").orderBy("bin"))
        - F.col("misses") / 2
    )
    row_count = F.sum("hits") + F.sum("misses")
    return (
        bins.withColumn("wins", F.col("hits") * negatives_ranked_below)
        .groupBy("split")
        .agg(
            row_count.alias("row_count"),
            safe_divide(F.sum("hits"), row_count).alias("label_rate"),
            safe_divide(F.sum("scores"), row_count).alias("mean_score"),
            safe_divide(F.sum("squared_errors"), row_count).alias("brier_score"),
            safe_divide(
                safe_divide(F.sum("wins"), F.sum("hits")), F.sum("misses")
            ).alias("roc_auc"),
        )
    )
