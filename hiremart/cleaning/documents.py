"""Flatten the downloaded JSON documents. Objects with dynamic keys are parsed as maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.functions.parsing import ISO_DATE, read, parse_json_strict

RATES_JSON_SCHEMA = "struct<rates: map<string, map<string, double>>>"
HOLIDAYS_JSON_SCHEMA = (
    "map<string, struct<events: array<struct<title: string, date: string>>>>"
)


def flatten_rates(documents: DataFrame) -> DataFrame:
    """Return one row per quoted date and currency, in units per GBP. Missing dates are not filled."""
    daily_rates = documents.select(
        F.explode(
            parse_json_strict("content", RATES_JSON_SCHEMA, "api_fx_rates")["rates"]
        )
    )
    return daily_rates.select(
        read("key", ISO_DATE, "api_fx_rates").alias("rate_date"),
        F.explode("value").alias("currency", "rate_per_gbp"),
    )


def flatten_holidays(documents: DataFrame) -> DataFrame:
    """Return one row per division and holiday."""
    divisions = documents.select(
        F.explode(
            parse_json_strict("content", HOLIDAYS_JSON_SCHEMA, "api_bank_holidays")
        )
    )
    return divisions.select(
        F.col("key").alias("division"), F.inline("value.events")
    ).select(
        "division",
        read("date", ISO_DATE, "api_bank_holidays").alias("holiday_date"),
        F.col("title").alias("holiday_name"),
    )
