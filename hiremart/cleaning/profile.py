"""Profile the exports' date columns. Unlike the build, profiling does not fail on unparseable values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.cleaning.schemas import get_field
from hiremart.functions.parsing import try_parse
from hiremart.operators.rows import union_by_name
from hiremart.tables import Tables

PROFILED_FIELDS = {
    "crm_status_history": ("event_at", "modified_at"),
    "crm_joborder": ("expected_start_at", "created_at"),
    "crm_user": ("hired_at", "left_at"),
    "fin_placements": ("placed_date", "start_date", "leave_date", "modified_at"),
    "fin_transactions": ("document_date", "modified_at"),
    "fin_targets": ("month_start",),
}


def profile_dates(
    tables: Tables, fields: Mapping[str, Sequence[str]] = PROFILED_FIELDS
) -> DataFrame:
    """Return the null, parseable and unparseable counts and the range of parsed values for each date column."""
    return union_by_name(
        _profile_source(tables.get(source), source, names)
        for source, names in fields.items()
    )


def _profile_source(
    raw: DataFrame, source: str, field_names: Sequence[str]
) -> DataFrame:
    fields = [get_field(source, name) for name in field_names]
    formats = {field.header_in(source, raw.columns): field.style for field in fields}
    parsed_columns = {
        f"read_{header}": try_parse(header, fmt).cast("timestamp_ntz")
        for header, fmt in formats.items()
    }
    summaries = [F.expr(f"""struct(
                '{source}.{header}' AS column_name,
                count(*) - count({header}) AS null_values,
                count(read_{header}) AS readable_values,
                count({header}) - count(read_{header}) AS unreadable_values,
                min(read_{header}) AS earliest,
                max(read_{header}) AS latest)""") for header in formats]
    return (
        raw.withColumns(parsed_columns)
        .agg(F.array(*summaries).alias("columns"))
        .select(F.inline("columns"))
    )
