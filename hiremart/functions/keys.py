"""Key and flag expressions for the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremart.settings import UNKNOWN, UNKNOWN_KEY

# Composite key: an application is identified by its candidate and vacancy.
APPLICATION_KEY = ["candidate_id", "joborder_id"]

# Greater than any 64-bit id, so ids packed with it cannot collide.
SAFE_RADIX = 10**19


def application_id(radix: int = SAFE_RADIX) -> Column:
    """Pack the candidate and vacancy ids into a surrogate key that is stable across rebuilds."""
    return F.expr(
        f"CAST(CAST(candidate_id AS decimal(19,0)) * {radix}BD + joborder_id AS decimal(38,0))"
    )


def coalesce_unknown_key(key: Column | str) -> Column:
    return F.coalesce(key, F.lit(UNKNOWN_KEY))


def coalesce_unknown_label(label: Column | str) -> Column:
    return F.coalesce(label, F.lit(UNKNOWN))


def indicator(condition: Column) -> Column:
    """Cast a boolean condition to 1 or 0 so that it can be summed."""
    return condition.cast("int")
