"""Date key and fiscal calendar expressions, valid for any date."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def date_key(day: Column | str) -> Column:
    """Convert a date or timestamp to a yyyymmdd integer key."""
    return month_key(day) * 100 + F.dayofmonth(day)


def month_key(day: Column | str) -> Column:
    """Convert a date or timestamp to a yyyymm integer key."""
    return F.year(day) * 100 + F.month(day)


def date_to_key(day: date) -> int:
    """Convert a Python date to a yyyymmdd integer key."""
    return day.year * 10000 + day.month * 100 + day.day


def key_to_date(key: str) -> Column:
    """Convert a date key column to a date, or null for the Unknown key."""
    return F.expr(
        f"CASE WHEN {key} > 0 THEN make_date({key} DIV 10000, {key} DIV 100 % 100, {key} % 100) END"
    )


def first_of_month_key(key: str) -> Column:
    """Truncate a date key column to the first day of its month. The Unknown key is left unchanged."""
    return F.expr(f"CASE WHEN {key} > 0 THEN {key} - {key} % 100 + 1 ELSE {key} END")


def weeks_worked(start_date: Column | str, leave_date: Column | str) -> Column:
    """Return the week of employment that contains `leave_date`. Days 0 to 6 are week 1."""
    return (integer_divide(F.datediff(leave_date, start_date), 7) + 1).cast("int")


def tenure_months(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the calendar months between two dates, counting each remaining day as 1/30 of a month."""
    month_diff = (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )
    return month_diff + (F.dayofmonth(end_date) - F.dayofmonth(start_date)) / 30


def _format_period_label(prefix: str, number: Column, digits: int = 1) -> Column:
    return F.concat(F.lit(prefix), F.lpad(number.cast("string"), digits, "0"))


def _week_number_since(first_day: Column, day: Column) -> Column:
    """Return the Monday-to-Sunday week number of `day`, where week 1 contains `first_day`."""
    return weeks_worked(F.trunc(first_day, "week"), day)


def _iso_year(day: Column) -> Column:
    return F.date_part(F.lit("YEAROFWEEK"), day)


class FiscalCalendar:
    """A fiscal calendar whose years begin on the first of `start_month` and are numbered by their starting year."""

    def __init__(self, start_month: int) -> None:
        self.start_month = start_month

    def first_day(self, year: int) -> date:
        return date(year, self.start_month, 1)

    def last_day(self, year: int) -> date:
        return self.first_day(year + 1) - timedelta(days=1)

    def year_containing(self, day: date) -> int:
        return day.year - (day.month < self.start_month)

    def whole_years(self, start_date: date, end_date: date) -> list[int]:
        """Return the fiscal years that fall entirely within an inclusive date range."""
        years = range(start_date.year, end_date.year + 1)
        return [
            year
            for year in years
            if start_date <= self.first_day(year) and self.last_day(year) <= end_date
        ]

    def year(self, day: Column | str) -> Column:
        return F.year(self._as_calendar_year(day))

    def year_label(self, day: Column | str) -> Column:
        year = self.year(day)
        return F.concat(
            _format_period_label("FY", year % 100, 2),
            _format_period_label("/", (year + 1) % 100, 2),
        )

    def year_start(self, year: Column | str) -> Column:
        return F.make_date(year, F.lit(self.start_month), F.lit(1))

    def quarter(self, day: Column) -> Column:
        return F.quarter(self._as_calendar_year(day))

    def period(self, day: Column) -> Column:
        return F.month(self._as_calendar_year(day))

    def start_of(self, unit: str, day: Column) -> Column:
        """Return the first day of the fiscal 'year', 'quarter' or 'month' that contains `day`."""
        return F.add_months(
            F.trunc(self._as_calendar_year(day), unit), self.start_month - 1
        )

    def week_of(self, unit: str, day: Column) -> Column:
        return _week_number_since(self.start_of(unit, day), day)

    def _as_calendar_year(self, day: Column | str) -> Column:
        """Shift a date back so that its fiscal year starts in January."""
        return F.add_months(day, 1 - self.start_month)

    def attributes(self) -> dict[str, Callable[[Column], Column]]:
        """Return an expression builder for each calendar attribute derived from the date alone, keyed by name."""
        return {
            "calendar_date": lambda day: day,
            "day_of_week_number": lambda day: F.weekday(day) + 1,
            "day_name": lambda day: F.date_format(day, "EEEE"),
            "day_name_short": lambda day: F.date_format(day, "EEE"),
            "is_weekend": lambda day: F.weekday(day) >= 5,
            "calendar_year": F.year,
            "calendar_quarter_number": F.quarter,
            "calendar_quarter": lambda day: _format_period_label("Q", F.quarter(day)),
            "month_number": F.month,
            "month_name": lambda day: F.date_format(day, "MMMM"),
            "month_name_short": lambda day: F.date_format(day, "MMM"),
            "year_month": lambda day: F.date_format(day, "MMM yyyy"),
            "year_month_key": month_key,
            "month_start_date": lambda day: F.trunc(day, "month"),
            "iso_year": _iso_year,
            "iso_week_number": F.weekofyear,
            "iso_year_week": lambda day: F.concat(
                _iso_year(day), _format_period_label("-W", F.weekofyear(day), 2)
            ),
            "iso_week_name": lambda day: _format_period_label(
                "W", F.weekofyear(day), 2
            ),
            "week_start_date": lambda day: F.trunc(day, "week"),
            "fiscal_year_number": self.year,
            "fiscal_year": self.year_label,
            "fiscal_quarter_number": self.quarter,
            "fiscal_quarter": lambda day: _format_period_label("FQ", self.quarter(day)),
            "fiscal_period_number": self.period,
            "fiscal_period": lambda day: _format_period_label("P", self.period(day), 2),
            "fiscal_year_period_key": lambda day: self.year(day) * 100
            + self.period(day),
            "fiscal_week_number": lambda day: self.week_of("year", day),
            "fiscal_week_name": lambda day: _format_period_label(
                "FW", self.week_of("year", day), 2
            ),
            "fiscal_week_of_quarter": lambda day: self.week_of("quarter", day),
            "fiscal_week_of_period": lambda day: self.week_of("month", day),
            "fiscal_year_start_date": lambda day: self.start_of("year", day),
        }
