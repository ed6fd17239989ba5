"""Aggregate over multiple grouping sets in one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.operators.rows import append_row

Groupings = Mapping[int | str, Sequence[str]]


def levels(*steps: str | Sequence[str], total: bool = True) -> dict[int, list[str]]:
    """Build the grouping sets of a drill-down path: level 0 is the grand total, and each step adds its columns."""
    groupings = {0: []}
    for level, step in enumerate(steps, start=1):
        groupings[level] = groupings[level - 1] + (
            [step] if isinstance(step, str) else list(step)
        )
    return {level: columns for level, columns in groupings.items() if level or total}


def get_grouping_columns(groupings: Groupings) -> list[str]:
    """Return the distinct columns of all grouping sets, in order of first use."""
    return list(
        dict.fromkeys(column for grouping in groupings.values() for column in grouping)
    )


def aggregate_grouping_sets(
    df: DataFrame,
    groupings: Groupings,
    label: str,
    *aggregates: Column,
    always_total: bool = False,
) -> DataFrame:
    """Aggregate by each grouping set and record the set's name in column `label`.

    Columns outside a row's grouping set are null; the label distinguishes these from nulls in the data. With
    `always_total`, the empty grouping set produces a grand total row even for empty input.
    This appends one all-null padding row, so count a column rather than `*`.
    """
    columns = get_grouping_columns(groupings)

    def get_grouping_id(grouping: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in grouping
        )

    when_clauses = " ".join(
        f"WHEN {get_grouping_id(grouping)} THEN {name!r}"
        for name, grouping in groupings.items()
    )
    aggregates = (
        F.expr(f"CASE grouping_id() {when_clauses} END AS {label}"),
        *aggregates,
    )
    if always_total:
        df = append_row(df, _padding=True)
        aggregates += (
            F.expr(
                f"grouping_id() = {get_grouping_id([])} OR count(*) > count(_padding) AS _wanted"
            ),
        )
    grouped_df = df.groupingSets(
        [list(grouping) for grouping in groupings.values()], *columns
    ).agg(*aggregates)
    if always_total:
        grouped_df = grouped_df.where("_wanted")
    return grouped_df.selectExpr(
        label, *(name for name in grouped_df.columns if name not in (label, "_wanted"))
    )
