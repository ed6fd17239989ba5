"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of table lookups: one table per feature and one per selected feature pair. Cyclic boosting
adds a tree of four leaves to each table in turn. Pairs are selected by how well a split on both features
explains the residuals of the main effects. Several bags are fitted in parallel, each with early stopping on its
out-of-bag rows, and their tables are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Feature indices: one for a main effect, two for an interaction.
Term = tuple[int, ...]

# L2 regularisation added to each leaf's Hessian, so that leaves with few rows stay near zero.
_DAMPING = 1.0
# Early stopping tolerance: smaller decreases in the mean validation loss do not count as improvement.
_MIN_IMPROVEMENT = 1e-5


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Training uses at most `most_rows` labelled rows, held by the driver and every task.

    Each of the `bags` holds out a different validation fold. It stops after `patience` cycles without improvement on
    that fold, or after `most_cycles`, and may add up to `pairs` interactions.
    """

    most_rows: int = 100_000
    bins: int = 128
    pairs: int = 4
    bags: int = 6
    learning_rate: float = 0.1
    most_cycles: int = 300
    patience: int = 10

    def __post_init__(self) -> None:
        if self.bags < 2:
            raise ValueError(
                "A bag is judged on the rows that it leaves to the others, so there must be two or more."
            )


@dataclass(frozen=True, eq=False)
class AdditiveModel:
    """A fitted model: upper bin `edges` per feature and a log-odds table per term. An extra bin holds nulls and NaN."""

    features: tuple[str, ...]
    edges: tuple[np.ndarray, ...]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probability(self, features: Column) -> Column:
        """Predict the probability of label 1 from a struct column with the model's features as fields."""

        @F.arrow_udf("double")
        def predict_probability(structs: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    sum(self._lookups(structs), np.full(len(structs), self.intercept))
                )
            )

        return predict_probability(features)

    def contributions(self, features: Column) -> Column:
        """Return a map from each term to the log-odds it adds to the intercept. Pairs are named `first & second`."""

        @F.arrow_udf("array<double>")
        def compute_contributions(structs: pa.Array) -> pa.Array:
            offsets = np.arange(len(structs) + 1, dtype=np.int32) * len(self.tables)
            return pa.ListArray.from_arrays(
                offsets, np.column_stack(list(self._lookups(structs))).ravel()
            )

        term_names = [
            " & ".join(self.features[index] for index in term) for term in self.tables
        ]
        return F.map_from_arrays(F.lit(term_names), compute_contributions(features))

    def shapes(self, spark: SparkSession) -> DataFrame:
        """Return the main-effect `log_odds` per `feature` and bin. `up_to` is the upper edge, null for missing values."""
        rows = [
            (name, edge, log_odds)
            for index, (name, edges) in enumerate(zip(self.features, self.edges))
            for edge, log_odds in zip(
                [*edges.tolist(), None], self.tables[index,].tolist()
            )
        ]
        return spark.createDataFrame(
            rows, "feature string, up_to double, log_odds double"
        )

    def interactions(self) -> list[tuple[str, str]]:
        """Return the interacting feature pairs, sorted by descending log-odds range."""
        pairs = sorted(
            (term for term in self.tables if len(term) == 2),
            key=lambda term: -np.ptp(self.tables[term]),
        )
        return [
            (self.features[first], self.features[second]) for first, second in pairs
        ]

    def _lookups(self, structs: pa.Array) -> Iterator[np.ndarray]:
        bins = _assign_bins(_values(structs, self.features), self.edges)
        return (table[tuple(bins[list(term)])] for term, table in self.tables.items())


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample: the `max_rows` rows with the lowest key hashes."""
    return df.orderBy(F.xxhash64(key), key).limit(max_rows)


def fit_additive_model(
    examples_df: DataFrame, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model on rows with a unique `id`, a struct of numeric `features` and a boolean `label`.

    Rows with a null label are ignored. With no training rows, every predicted probability is 0.5.
    """
    feature_names = tuple(examples_df.schema["features"].dataType.names)
    labelled_df = examples_df.select("id", "features", "label").dropna(subset="label")
    sample = sample_by_hash(labelled_df, "id", params.most_rows).toArrow()
    values = _values(sample["features"].combine_chunks(), feature_names)
    labels = sample["label"].to_numpy().astype(float)
    edges = tuple(_quantile_edges(column, params.bins) for column in values)
    sizes = [len(feature_edges) + 1 for feature_edges in edges]
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))

    sc = examples_df.sparkSession.sparkContext
    broadcast_data = sc.broadcast((_assign_bins(values, edges), labels))

    def fit_bag(bag: int) -> Iterator[tuple[Term, np.ndarray]]:
        booster = _Booster(*broadcast_data.value, sizes, intercept, bag, params)
        yield from booster.boosted(
            [(feature,) for feature in range(len(sizes))]
        ).items()
        pair_tables = booster.boosted(booster.strongest_pairs())
        yield from ((term, table) for term, table in pair_tables.items() if table.any())

    tables: dict[Term, np.ndarray] = {}
    for term, table in (
        sc.range(params.bags, numSlices=params.bags).flatMap(fit_bag).collect()
    ):
        tables[term] = tables.get(term, 0) + table / params.bags
    broadcast_data.destroy()
    return AdditiveModel(feature_names, edges, intercept, tables)


class _Booster:
    """Boosting state for one bag. Tracks the log-odds of all rows, but trains only on the in-bag rows."""

    def __init__(
        self,
        bins: np.ndarray,
        labels: np.ndarray,
        sizes: Sequence[int],
        intercept: float,
        bag: int,
        params: BoostingParams,
    ) -> None:
        is_validation = np.arange(len(labels)) % params.bags == bag
        order = np.argsort(is_validation, kind="stable")
        train_count = len(labels) - is_validation.sum()
        self._bins = bins[:, order]
        self._labels = labels[order]
        self._inside = slice(train_count)
        self._outside = slice(train_count, None)
        self._sizes, self._boosting = sizes, params
        self._log_odds = np.full(len(labels), intercept)

    def boosted(self, terms: Sequence[Term]) -> dict[Term, np.ndarray]:
        """Run cyclic boosting over the terms and return their tables from the cycle with the best validation loss."""
        cells = {term: self._cells(term) for term in terms}
        tables = {term: np.zeros(self._shape(term)) for term in terms}
        best_cycle = 0
        best_loss = self._left_out_loss()
        best_state = (dict(tables), self._log_odds)
        for cycle in range(1, self._boosting.most_cycles + 1):
            for term in terms:
                step = self._boosting.learning_rate * _fit_tree(
                    self._sums(term, cells[term]), levels=2 // len(term)
                )
                tables[term], self._log_odds = tables[
                    term
                ] + step, self._log_odds + step.take(cells[term])
            if (loss := self._left_out_loss()) < best_loss - _MIN_IMPROVEMENT:
                best_cycle = cycle
                best_loss = loss
                best_state = (dict(tables), self._log_odds)
            elif cycle - best_cycle >= self._boosting.patience:
                break
        tables, self._log_odds = best_state
        return tables

    def strongest_pairs(self) -> list[Term]:
        pairs = combinations(range(len(self._sizes)), 2)
        gains = {
            pair: _find_best_split(self._sums(pair, self._cells(pair)))[0]
            for pair in pairs
        }
        return sorted(gains, key=gains.get, reverse=True)[: self._boosting.pairs]

    def _shape(self, term: Term) -> list[int]:
        return [self._sizes[feature] for feature in term]

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(self._bins[list(term)], self._shape(term))

    def _sums(self, term: Term, cells: np.ndarray) -> np.ndarray:
        """Return histograms of the residuals and Hessians over the cells of a term's table."""
        probs = _sigmoid(self._log_odds[self._inside])
        shape = self._shape(term)
        weights = (self._labels[self._inside] - probs, probs * (1 - probs))
        return np.reshape(
            [
                np.bincount(cells[self._inside], weight, np.prod(shape))
                for weight in weights
            ],
            (2, *shape),
        )

    def _left_out_loss(self) -> float:
        log_odds = self._log_odds[self._outside]
        labels = self._labels[self._outside]
        return (np.logaddexp(0, log_odds) - labels * log_odds).sum() / max(
            len(labels), 1
        )


def _find_best_split(histograms: np.ndarray) -> tuple[float, tuple[int, ...]]:
    """Find the best way to split a table once along every axis. Return the gain and the last bin before each split."""
    regions = [histograms]
    for axis in range(1, histograms.ndim):
        left_sums = [region.cumsum(axis) for region in regions]
        regions = [
            *left_sums,
            *(region.take([-1], axis) - region for region in left_sums),
        ]
    gains = sum(residual**2 / (hessian + _DAMPING) for residual, hessian in regions)
    return gains.max() - gains.flat[-1], np.unravel_index(gains.argmax(), gains.shape)


def _fit_tree(histograms: np.ndarray, levels: int) -> np.ndarray:
    """Fit a tree up to `levels` deep and return a table in which each cell holds the Newton step of its leaf."""
    step = np.full(
        histograms.shape[1:], histograms[0].sum() / (histograms[1].sum() + _DAMPING)
    )
    if levels and step.size > 1:
        for leaf in product(
            *(
                (slice(split + 1), slice(split + 1, None))
                for split in _find_best_split(histograms)[1]
            )
        ):
            step[leaf] = _fit_tree(histograms[:, *leaf], levels - 1)
    return step


def _quantile_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return quantile bin edges midway between adjacent distinct values, so a frequent value takes only one bin."""
    distinct = np.unique(values[np.isfinite(values)])
    upper_indices = np.unique(np.arange(num_bins) * len(distinct) // num_bins)[1:]
    return np.append(
        (distinct[upper_indices - 1] + distinct[upper_indices]) / 2, np.inf
    )


def _values(structs: pa.Array, feature_names: Sequence[str]) -> np.ndarray:
    """Convert a struct array to a matrix with one row per feature. Nulls become NaN."""
    fields = dict(zip((field.name for field in structs.type), structs.flatten()))
    return np.array(
        [fields[name].to_numpy(zero_copy_only=False) for name in feature_names], float
    )


def _assign_bins(values: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            feature_edges.searchsorted(column)
            for feature_edges, column in zip(edges, values)
        ],
        np.int32,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
