"""Exact decimal arithmetic for money. Amounts are never represented as binary floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremart.functions.dates import integer_divide

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Document type codes used by the finance system.
INVOICE = "INV"
CREDIT_NOTE = "CRN"


def signed_amount(doc_type: Column, amount: Column) -> Column:
    """Negate the amount for credit notes; all other document types keep their sign."""
    return F.when(doc_type == CREDIT_NOTE, -amount).otherwise(amount)


def percent_of(amount: Column, percentage_points: Column) -> Column:
    """Return the given percentage of an amount, unrounded."""
    return amount * percentage_points * F.lit(Decimal("0.01"))


def round_money(amount: Column, data_type: str = AMOUNT_TYPE) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2).cast(data_type)


def convert_at_mean_rate(
    amount: Column, quote_total: Column, quote_count: Column
) -> Column:
    """Divide `amount` by the mean exchange rate, exact to the penny. Return null if there are no quotes.

    Decimal division rounds to a fixed scale, so rounding again can be off by a penny.
    Integer division into half-pennies avoids double rounding and is precise enough for the final step.
    """
    half_pennies = integer_divide(
        amount * (quote_count * 200), F.nullifzero(quote_total)
    )
    return round_money(half_pennies * F.lit(Decimal("0.005")))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or null if either operand is null or the denominator is zero."""
    numerator, denominator = (
        F.col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
