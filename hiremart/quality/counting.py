"""Summary metrics for each check type, reported to data owners as DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.operators.rows import literal_rows, union_by_name
from hiremart.quality.checks import (
    AcceptedValues,
    ColumnCheck,
    NotNull,
    References,
    Unique,
)
from hiremart.quality.tallies import Probe, ProbeMetrics, compute_probe_metrics
from hiremart.tables import Tables


def count_nulls(tables: Tables, checks: Sequence[NotNull]) -> DataFrame:
    """Return `checked_rows` and `failures` (rows with a null) for each check."""
    metrics = compute_probe_metrics(
        tables,
        (
            probe
            for check in checks
            for probe in (check.rows_where("true"), *check.probes)
        ),
    )
    row_counts = [metrics[check.rows_where("true")].rows for check in checks]
    return _build_results_df(
        tables,
        checks,
        checked_rows=row_counts,
        failures=[check.failures(metrics) for check in checks],
    )


def count_duplicates(tables: Tables, checks: Sequence[Unique]) -> DataFrame:
    """Return `checked_rows`, `distinct_values` and `failures` (duplicated values) for each check."""
    metrics = _collect_by_metric(tables, [check.probes[0] for check in checks])
    return _build_results_df(
        tables,
        checks,
        checked_rows=metrics.rows,
        distinct_values=metrics.values,
        failures=metrics.failures,
    )


def count_orphans(tables: Tables, checks: Sequence[References]) -> DataFrame:
    """Return `checked_rows`, `failures` (orphan rows) and `missing_values` (unmatched keys) for each check."""
    row_counts, _, failures, missing_values, _ = _collect_by_metric(
        tables, [check.probes[0] for check in checks]
    )
    return _build_results_df(
        tables,
        checks,
        checked_rows=row_counts,
        failures=failures,
        missing_values=missing_values,
    )


def count_values(tables: Tables, checks: Sequence[AcceptedValues]) -> DataFrame:
    """Return `row_count` per check and `found_value`. Rows with an unaccepted value count as `failures`."""

    def count_by_value(check: AcceptedValues) -> DataFrame:
        df = tables.get(check.table, *check.columns, *check.where_on).where(
            f"({check.where}) AND {check.has_value}"
        )
        return (
            df.groupBy(*check.columns)
            .count()
            .select(
                F.lit(check.name).alias("check_name"),
                F.col(check.columns[0]).cast("string").alias("found_value"),
                F.lit(check.severity).alias("severity"),
                F.col("count").alias("row_count"),
                F.expr(f"IF({check.is_unaccepted}, count, 0L) AS failures"),
            )
        )

    return union_by_name(map(count_by_value, checks))


def _collect_by_metric(tables: Tables, probes: Sequence[Probe]) -> ProbeMetrics:
    """Compute and transpose the metrics so that each field holds one value per probe, in probe order."""
    metrics = compute_probe_metrics(tables, probes)
    return ProbeMetrics(*zip(*(metrics[probe] for probe in probes)))


def _build_results_df(
    tables: Tables, checks: Sequence[ColumnCheck], **metrics: Iterable[int]
) -> DataFrame:
    rows = (
        {
            "check_name": check.name,
            "severity": check.severity,
            **dict(zip(metrics, values)),
        }
        for check, *values in zip(checks, *metrics.values())
    )
    schema = ", ".join(
        [
            "check_name string",
            "severity string",
            *(f"{name} bigint" for name in metrics),
        ]
    )
    return literal_rows(tables.spark, rows, schema)
