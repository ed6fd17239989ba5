"""Entry points for data quality checks. `folder` contains Parquet extracts or a built warehouse.

Use `hiremart.quality.gate.violations` to retrieve the rows behind a failure count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiremart.plans.layers import materialise_layers, materialise_facts
from hiremart.quality import catalogue, causes, counting, reconciliation, rules
from hiremart.star.definitions import (
    FACT_APPLICATION,
    FACT_APPLICATION_LINE,
    FACT_PLACEMENT,
    FACT_TARGET,
)
from hiremart.warehouse import open_tables


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in required columns. Known source issues are warnings; violated build assumptions are errors."""
    return counting.count_nulls(open_tables(spark, folder), catalogue.REQUIRED_VALUES)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates in each unique key. A duplicate key would cause join fan-out."""
    return counting.count_duplicates(open_tables(spark, folder), catalogue.UNIQUE_KEYS)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per value in categorical columns and flag values outside the accepted lists."""
    return counting.count_values(open_tables(spark, folder), catalogue.ACCEPTED_VALUES)


def check_source_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphan records whose parent is missing from its source system or reference table."""
    return counting.count_orphans(
        open_tables(spark, folder), catalogue.SOURCE_REFERENCES
    )


def check_star_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count unmatched dimension keys, lines and placements without an application, and orphan access grants."""
    return counting.count_orphans(
        open_tables(spark, folder), catalogue.STAR_REFERENCES
    ).drop("missing_values")


def check_business_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return offers without an interview, placements without an offer, and non-positive fees."""
    return rules.business_rule_violations(open_tables(spark, folder))


def check_fx_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the ledger by month and currency, flagging groups with no GBP exchange rate."""
    return rules.fx_coverage(open_tables(spark, folder))


def check_access_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's viewer count and whether the chief executive has access."""
    return rules.access_coverage(open_tables(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate business keys in the source systems for data owners to resolve."""
    return rules.duplicate_keys(open_tables(spark, folder))


def unknown_member_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null or unmatched source values that map fact rows to an Unknown member, with the affected amounts."""
    return causes.unknown_member_causes(open_tables(spark, folder))


def application_ids(
    spark: SparkSession, folder: str, radix: int = rules.SHORT_ID_RADIX
) -> DataFrame:
    """Return each application's short packed ID, flagging overflows and collisions."""
    return rules.application_ids(open_tables(spark, folder), radix)


def reconcile_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts and amounts of the application, line, placement and target facts with their sources."""
    tables = materialise_facts(
        open_tables(spark, folder),
        FACT_APPLICATION,
        FACT_APPLICATION_LINE,
        FACT_PLACEMENT,
        FACT_TARGET,
    )
    return reconciliation.reconcile_facts(tables)


def reconcile_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the fee fact with the finance ledger, requiring an exact match in each currency."""
    return reconciliation.reconcile_fees(open_tables(spark, folder))


def reconcile_crm_finance(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile placed applications in the CRM with placements booked by finance."""
    return reconciliation.reconcile_crm_finance(open_tables(spark, folder))
