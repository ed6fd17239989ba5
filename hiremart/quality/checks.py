"""Data quality check types. Checks are read-only and pass when they find no violations.

An error means that a build assumption is violated, and blocks publication. A warning is a known
source data issue, which is reported to the data owner and left uncorrected.

Each check exposes a standalone `violations` query. For counts only, it declares the `probes`
it needs and computes `failures` from their metrics.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import KW_ONLY, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.quality.tallies import Probe, ProbeMetrics
from hiremart.tables import Tables

WARN = "warn"
ERROR = "error"

MetricsByProbe = Mapping[Probe, ProbeMetrics]


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return duplicate keys and their `occurrences`, ignoring rows with a null in any key column."""
    key_counts = (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
    )
    return key_counts.where("occurrences > 1")


@dataclass(frozen=True)
class ColumnCheck:
    """Base class for column-level checks. `where` is a SQL filter and `where_on` lists the columns it reads."""

    name: str
    table: str
    columns: tuple[str, ...]
    _: KW_ONLY
    severity: str = ERROR
    where: str = "true"
    where_on: tuple[str, ...] = ()

    def covered_rows(self, tables: Tables) -> DataFrame:
        return tables.get(self.table).where(self.where)

    @property
    def has_value(self) -> str:
        """SQL predicate that is true when all checked columns are non-null."""
        return " AND ".join(f"{column} IS NOT NULL" for column in self.columns)

    def rows_where(self, condition: str) -> Probe:
        return Probe(
            self.table,
            reads=(*self.columns, *self.where_on),
            where=f"({self.where}) AND {condition}",
        )

    @property
    def by_value(self) -> Probe:
        return replace(self.rows_where(self.has_value), key=self.columns)


@dataclass(frozen=True)
class NotNull(ColumnCheck):
    @property
    def probes(self) -> tuple[Probe]:
        return (self.rows_where(f"NOT ({self.has_value})"),)

    def failures(self, metrics: MetricsByProbe) -> int:
        return metrics[self.probes[0]].rows

    def violations(self, tables: Tables) -> DataFrame:
        return self.covered_rows(tables).where(f"NOT ({self.has_value})")


@dataclass(frozen=True)
class Unique(ColumnCheck):
    @property
    def probes(self) -> tuple[Probe]:
        return (self.by_value,)

    def failures(self, metrics: MetricsByProbe) -> int:
        return metrics[self.by_value].failures

    def violations(self, tables: Tables) -> DataFrame:
        return find_duplicate_keys(self.covered_rows(tables), *self.columns)


@dataclass(frozen=True)
class AcceptedValues(ColumnCheck):
    values: tuple[str, ...]

    @property
    def is_unaccepted(self) -> str:
        return f"{self.columns[0]} NOT IN ({', '.join(map(repr, self.values))})"

    @property
    def probes(self) -> tuple[Probe]:
        return (self.rows_where(self.is_unaccepted),)

    def failures(self, metrics: MetricsByProbe) -> int:
        return metrics[self.probes[0]].rows

    def violations(self, tables: Tables) -> DataFrame:
        return self.covered_rows(tables).where(self.is_unaccepted)


@dataclass(frozen=True)
class References(ColumnCheck):
    parent: str
    parent_columns: tuple[str, ...]

    @property
    def probes(self) -> tuple[Probe]:
        return (
            replace(
                self.by_value,
                parent=ColumnCheck(
                    self.name, self.parent, self.parent_columns
                ).by_value,
            ),
        )

    def failures(self, metrics: MetricsByProbe) -> int:
        return metrics[self.probes[0]].failures

    def violations(self, tables: Tables) -> DataFrame:
        parent_keys = tables.get(self.parent, *self.parent_columns).toDF(*self.columns)
        return (
            self.covered_rows(tables)
            .where(self.has_value)
            .join(parent_keys, list(self.columns), "left_anti")
        )


@dataclass(frozen=True)
class Rule:
    """A check defined by a custom query. `count` derives the number of violations from the metrics of its `probes`."""

    name: str
    violations: Callable[[Tables], DataFrame]
    probes: tuple[Probe, ...]
    count: Callable[..., int]
    severity: str = ERROR

    def failures(self, metrics: MetricsByProbe) -> int:
        return self.count(*(metrics[probe] for probe in self.probes))


Check = NotNull | Unique | AcceptedValues | References | Rule
