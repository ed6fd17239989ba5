"""Business settings shared by all jobs. Dates come from here, never from the system clock."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

# A key of -1 means an expected value is missing. A null key means the event has not occurred.
UNKNOWN_KEY = -1
UNKNOWN = "Unknown"


class FunnelCodes(NamedTuple):
    """CRM status codes that advance an application through the funnel. Any other code is an exit."""

    submitted: int = 400
    interview: int = 500
    offer: int = 600
    placed: int = 800


@dataclass(frozen=True)
class Settings:
    """Calendar, currency and reporting settings.

    `records_start` is the first date with activity in the source systems, `reporting_start` is the first
    date with targets, and `as_of` is the reporting date used to calculate ages and tenures.
    """

    fiscal_start_month: int = 4
    calendar_start: date = date(2022, 4, 1)
    calendar_end: date = date(2028, 3, 31)
    holiday_division: str = "england-and-wales"
    base_currency: str = "GBP"
    records_start: date = date(2022, 10, 1)
    reporting_start: date = date(2023, 4, 1)
    as_of: date = date(2026, 9, 12)
    executive_email: str = "ceo@example.com"
    codes: FunnelCodes = FunnelCodes()

    @classmethod
    def of(cls, spark: SparkSession) -> Settings:
        """The defaults, overridden by Spark settings such as `spark.hiremart.as_of=2026-10-31`."""
        overrides = {
            field: spark.conf.get(f"spark.hiremart.{field.name}", None)
            for field in fields(cls)
        }
        return cls(
            **{
                field.name: _PARSERS_BY_TYPE[type(field.default)](text)
                for field, text in overrides.items()
                if text
            }
        )


_PARSERS_BY_TYPE = {
    str: str,
    int: int,
    date: date.fromisoformat,
    FunnelCodes: lambda text: FunnelCodes(*map(int, text.split(","))),
}

DEFAULT_SETTINGS = Settings()
