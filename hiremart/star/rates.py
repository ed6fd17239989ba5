"""Monthly exchange rates, and conversion to the base currency."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.functions.money import convert_at_mean_rate

# The mean rate as an exact fraction. Conversions use these; `rate_per_gbp` is for display.
EXACT_RATE_COLUMNS = ("quote_total", "quote_count")
_QUOTE_TOTAL_EXPR = "sum(CAST(quote AS decimal(38,20)))"


def fx_monthly_rates(daily_rates: DataFrame, base_currency: str) -> DataFrame:
    """Compute the unweighted mean rate per month and currency, with the base currency fixed at 1.

    A month without quotes has no rows, so its documents are reported as unconverted instead of
    falling back to another month's rate. Quotes are summed as decimals, which makes the mean
    independent of task completion order.
    """
    quotes = daily_rates.selectExpr(
        "trunc(rate_date, 'month') AS month_start",
        f"stack(2, currency, rate_per_gbp, 1, '{base_currency}', 1D, NULL) AS (currency, quote, days)",
    )
    return quotes.groupBy("month_start", "currency").agg(
        F.expr("year(month_start) * 100 + month(month_start) AS year_month_key"),
        F.expr(
            f"double(try_divide({_QUOTE_TOTAL_EXPR}, count(quote))) AS rate_per_gbp"
        ),
        F.expr("int(sum(days)) AS days_used"),
        F.expr(f"{_QUOTE_TOTAL_EXPR} AS quote_total"),
        F.expr("int(count(quote)) AS quote_count"),
    )


def convert_currency(
    df: DataFrame,
    rates: DataFrame,
    date_col: Column | str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount converted from the row's `currency` at the monthly rate for `date_col`, or null if there is no rate."""
    monthly_rates = rates.selectExpr(
        "month_start AS _month", "currency", *EXACT_RATE_COLUMNS
    )
    quote_total, quote_count = map(F.col, EXACT_RATE_COLUMNS)
    return (
        df.withColumn("_month", F.trunc(date_col, "month"))
        .join(monthly_rates, ["_month", "currency"], "left")
        .withColumns(
            {
                name: convert_at_mean_rate(amount, quote_total, quote_count)
                for name, amount in amounts.items()
            }
        )
        .drop("_month", *EXACT_RATE_COLUMNS)
    )
