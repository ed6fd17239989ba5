"""The date dimension."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.functions.dates import FiscalCalendar, date_key, key_to_date
from hiremart.operators.rows import single_row_df, append_row
from hiremart.settings import UNKNOWN, UNKNOWN_KEY, Settings

HOLIDAY_ATTRIBUTES = ("is_bank_holiday", "bank_holiday_name", "is_working_day")

# Attributes that are constant within a month, so facts can be aggregated by month before adding them.
MONTH_ATTRIBUTES = frozenset(
    "calendar_year calendar_quarter_number calendar_quarter month_number month_name month_name_short "
    "year_month year_month_key month_start_date fiscal_year_number fiscal_year fiscal_quarter_number "
    "fiscal_quarter fiscal_period_number fiscal_period fiscal_year_period_key fiscal_year_start_date".split()
)

# Labels for the Unknown date member. Its other attributes are null.
UNKNOWN_LABELS = {
    **dict.fromkeys(("day_name_short", "month_name_short"), "Unk"),
    **dict.fromkeys(
        "day_name calendar_quarter month_name year_month iso_year_week iso_week_name fiscal_year "
        "fiscal_quarter fiscal_period fiscal_week_name".split(),
        UNKNOWN,
    ),
}


def with_date_attributes(
    df: DataFrame, attributes: Iterable[str], settings: Settings
) -> DataFrame:
    """Add calendar attributes derived from the `date_key` column.

    Computing them directly avoids a join and also covers dates outside the calendar range.
    """
    builders = FiscalCalendar(settings.fiscal_start_month).attributes()
    day = F.col("_day")
    is_unknown = F.col("date_key") == UNKNOWN_KEY
    columns = {name: builders[name](day) for name in attributes}
    for name in columns.keys() & UNKNOWN_LABELS.keys():
        columns[name] = F.when(is_unknown, UNKNOWN_LABELS[name]).otherwise(
            columns[name]
        )
    return (
        df.withColumn("_day", key_to_date("date_key")).withColumns(columns).drop("_day")
    )


def dim_date(holidays: DataFrame, settings: Settings) -> DataFrame:
    """Build one row per day with calendar, ISO and fiscal attributes, plus holiday and working-day flags."""
    date_range = F.explode(
        F.sequence(F.lit(settings.calendar_start), F.lit(settings.calendar_end))
    ).alias("day")
    date_keys = (
        single_row_df(holidays.sparkSession)
        .select(date_range)
        .select(date_key("day").alias("date_key"))
    )
    attributes = list(FiscalCalendar(settings.fiscal_start_month).attributes())
    days = with_date_attributes(
        append_row(date_keys, date_key=UNKNOWN_KEY), attributes, settings
    )

    division_holidays = (
        holidays.where(F.col("division") == settings.holiday_division)
        .groupBy("holiday_date")
        .agg(F.min("holiday_name").alias("bank_holiday_name"))
    )
    insert_index = attributes.index("is_weekend") + 1
    return (
        days.join(
            division_holidays, F.col("calendar_date") == F.col("holiday_date"), "left"
        )
        .withColumn(
            "is_bank_holiday",
            F.when(F.isnotnull("calendar_date"), F.isnotnull("holiday_date")),
        )
        .withColumn("is_working_day", ~(F.col("is_weekend") | F.col("is_bank_holiday")))
        .select(
            "date_key",
            *attributes[:insert_index],
            *HOLIDAY_ATTRIBUTES,
            *attributes[insert_index:],
        )
    )
