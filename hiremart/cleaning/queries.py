"""Entry points for the cleaned tables. `folder` holds Parquet extracts or a built warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiremart.cleaning.profile import profile_dates
from hiremart.warehouse import open_tables


def source_date_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the range and unparseable value count of each date column, for review before a strict build."""
    return profile_dates(open_tables(spark, folder))


def clean_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed, deduplicated status log with candidate merges resolved."""
    return open_tables(spark, folder).get("clean_status_history")


def clean_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed record per candidate, excluding records that were merged into another."""
    return open_tables(spark, folder).get("clean_candidates")


def clean_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mapping from duplicate (`new`) to surviving (`old`) candidate ids, with merge timestamps."""
    return open_tables(spark, folder).get("clean_merges")


def clean_job_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed vacancies, with a salary range parsed from the free-text salary field."""
    return open_tables(spark, folder).get("clean_job_orders")


def clean_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed client companies, with industry and sub-sector as recorded in the CRM."""
    return open_tables(spark, folder).get("clean_companies")


def clean_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed consultants and managers, with lowercase emails and hire and leave timestamps."""
    return open_tables(spark, folder).get("clean_users")


def clean_placements(spark: SparkSession, folder: str) -> DataFrame:
    """Return finance placements with parsed day-first dates, decimal amounts and the surviving candidate id."""
    return open_tables(spark, folder).get("clean_placements")


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per invoice or credit note, with signed amounts that sum to net fee income."""
    return open_tables(spark, folder).get("clean_transactions")


def clean_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed monthly income targets, dated on the first day of the month."""
    return open_tables(spark, folder).get("clean_targets")


def fx_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exchange-rate JSON flattened to one row per date and currency."""
    return open_tables(spark, folder).get("fx_daily_rates")


def bank_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bank holiday JSON flattened to one row per division and holiday."""
    return open_tables(spark, folder).get("bank_holidays")
