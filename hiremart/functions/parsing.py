"""Parse typed values from exported text.

Every format is normalised to ISO form before casting, so results do not depend on the session's
time zone, ANSI mode or parser settings.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremart.errors import UNREADABLE_VALUE_MESSAGE


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _identity(text: str) -> str:
    return text


def _make_guard(condition: str) -> Callable[[str], str]:
    return lambda text: f"CASE WHEN {condition.format(text)} THEN {text} END"


def _make_regex_rewriter(pattern: str, replacement: str) -> Callable[[str], str]:
    anchored = rf"r'^{pattern}\z'"
    return (
        lambda text: f"CASE WHEN {text} RLIKE {anchored} THEN regexp_replace({text}, {anchored}, '{replacement}') END"
    )


@dataclass(frozen=True)
class ValueFormat:
    """A value's text format. `standard_form` builds SQL that normalises matching text and is null otherwise."""

    data_type: str
    standard_form: Callable[[str], str] = _identity

    def lenient_sql(self, text: str) -> str:
        """Return SQL that parses `text`, yielding null if it is malformed."""
        return f"try_cast({self.standard_form(text)} AS {self.data_type})"

    def strict_sql(self, text: str, label: str) -> str:
        """Return SQL that parses `text`, raising an error with `label` and the value if it is malformed."""
        error_sql = (
            f"raise_error(concat('{UNREADABLE_VALUE_MESSAGE} in {label}: ', {text}))"
        )
        return f"coalesce({self.lenient_sql(text)}, CASE WHEN {text} IS NOT NULL THEN {error_sql} END)"


TEXT = ValueFormat("string")
ID = ValueFormat("bigint")
NUMBER = ValueFormat("int")
MONEY = ValueFormat("decimal(18,2)")
PERCENT = ValueFormat("decimal(5,2)")
FLAG = ValueFormat("boolean", _make_guard("{0} IN ('0', '1')"))
ISO_DATE = ValueFormat("date", _make_guard("{0} LIKE '____-__-__'"))
# Validate by character position: on the status log, a regex costs as much as the cast itself.
ISO_TIME = ValueFormat(
    "timestamp_ntz",
    _make_guard(
        "octet_length({0}) = 19 AND substr({0}, 11, 1) = ' ' AND substr({0}, 17, 1) = ':'"
    ),
)
YEAR_MONTH = ValueFormat("date", _make_regex_rewriter(r"(\d{4}-\d\d)", "$1-01"))
DAY_FIRST_DATE = ValueFormat(
    "date", _make_regex_rewriter(r"(\d\d?)/(\d\d?)/(\d{4})", "$3-$2-$1")
)
DAY_FIRST_TIME = ValueFormat(
    "timestamp_ntz",
    _make_regex_rewriter(r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?:\d\d)", "$3-$2-$1 $4"),
)


def read(column: str, value_format: ValueFormat, label: str | None = None) -> Column:
    """Parse a string column. Nulls are preserved; malformed values fail the job."""
    return F.expr(value_format.strict_sql(column, label or column))


def try_parse(column: str, value_format: ValueFormat) -> Column:
    """Parse a string column, returning null for malformed values."""
    return F.expr(value_format.lenient_sql(column))


def extract_amounts(column: str) -> Column:
    """Extract all numbers from free text as amounts. Commas are ignored and a trailing `k` means thousands."""
    matches_sql = f"regexp_extract_all(replace({column}, ',', ''), '[0-9]+k?', 0)"
    amount_sql = MONEY.strict_sql("replace(number, 'k', '000')", column)
    return F.expr(f"transform({matches_sql}, number -> {amount_sql})")


def parse_json_strict(column: str, data_type: str, label: str) -> Column:
    """Parse a single JSON document as `data_type`. Malformed, empty or multi-document input fails the job."""
    # The parser stops after the first value, so wrap the input in an array to force all of it to be parsed.
    parsed = F.from_json(
        F.concat(F.lit("["), column, F.lit("]")),
        f"array<{data_type}>",
        {
            "mode": "FAILFAST",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    error = F.raise_error(
        f"{UNREADABLE_VALUE_MESSAGE} in {label}: not one JSON document"
    )
    return F.when(F.size(parsed) == 1, parsed[0]).otherwise(error)
