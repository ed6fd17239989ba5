"""Entry points for the star schema tables. `folder` holds Parquet extracts or a built warehouse.

Facts are returned with their natural keys. The stored facts also include a packed `application_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiremart.star.dimensions import list_lookup_members
from hiremart.star.rates import EXACT_RATE_COLUMNS
from hiremart.warehouse import open_tables


def fx_monthly_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean exchange rate per month and currency, as used for all GBP conversions."""
    return open_tables(spark, folder).get("fx_monthly_rates").drop(*EXACT_RATE_COLUMNS)


def access_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the team access grants for each user."""
    return open_tables(spark, folder).get("access_list")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension, with ISO weeks, fiscal years and weeks, holidays and working days."""
    return open_tables(spark, folder).get("dim_date")


def lookup_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the members of the office, industry, discipline and stage dimensions, including Unknown."""
    return list_lookup_members(open_tables(spark, folder))


def dim_consultant(spark: SparkSession, folder: str) -> DataFrame:
    """Return consultants with their current team, manager and employment dates."""
    return open_tables(spark, folder).get("dim_consultant")


def dim_client(spark: SparkSession, folder: str) -> DataFrame:
    """Return all client companies, including those without vacancies."""
    return open_tables(spark, folder).get("dim_client")


def dim_vacancy(spark: SparkSession, folder: str) -> DataFrame:
    """Return vacancies with their salary range and currency."""
    return open_tables(spark, folder).get("dim_vacancy")


def vacancy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the six dimension keys that facts inherit from each vacancy, with -1 for unmatched keys."""
    return open_tables(spark, folder).get("vacancy_keys")


def fact_application(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status log aggregated to one row per application."""
    return open_tables(spark, folder).get("fact_application").drop("application_id")


def fact_application_line(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status log with dimension keys and stage durations, for activity analysis."""
    return (
        open_tables(spark, folder)
        .get("fact_application_line")
        .drop("application_id", "status_to")
    )


def fact_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per placement, with its booked fee, fall-off flag and time to fill."""
    return open_tables(spark, folder).get("fact_placement").drop("application_id")


def fact_fee_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fee ledger in GBP, with each document's placement keys and original invoice date."""
    return open_tables(spark, folder).get("fact_fee_transaction").drop("application_id")


def fact_target(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly income targets per consultant."""
    return open_tables(spark, folder).get("fact_target")
