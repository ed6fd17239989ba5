from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hiremart.functions import parsing
from hiremart.functions.dates import (
    FiscalCalendar,
    date_key,
    key_to_date,
    tenure_months,
    weeks_worked,
)
from hiremart.functions.keys import application_id
from hiremart.functions.money import convert_at_mean_rate
from hiremart.operators.rows import literal_rows
from hiremart.settings import DEFAULT_SETTINGS, FunnelCodes, Settings


def evaluate(spark, schema, rows, *expressions):
    column_names = [field.split()[0] for field in schema.split(", ")]
    df = literal_rows(spark, [dict(zip(column_names, row)) for row in rows], schema)
    return [
        tuple(row) if len(row) > 1 else row[0]
        for row in df.select(*expressions).collect()
    ]


# The unparseable strings are synthetic.
@pytest.mark.parametrize(
    ("style", "readable", "unreadable"),
    [
        (
            parsing.ISO_TIME,
            {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
            [
                "2025-03-14",
                "2025-03-14T09:12:44",
                "2025-02-30 09:12:44",
                "2025-03-14 25:00:00",
                "",
            ],
        ),
        (
            parsing.ISO_DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025", "2025-03-14 junk"],
        ),
        (
            parsing.DAY_FIRST_DATE,
            {"3/4/2025": date(2025, 4, 3), "03/04/2025": date(2025, 4, 3)},
            ["31/02/2025", "2025-04-03", "3/4/25", "3/4/2025\n", "4/13/2025"],
        ),
        (
            parsing.DAY_FIRST_TIME,
            {"9/3/2025 2:30": datetime(2025, 3, 9, 2, 30)},
            ["9/3/2025", "9/3/2025 02:61"],
        ),
        (parsing.YEAR_MONTH, {"2025-03": date(2025, 3, 1)}, ["2025-13", "2025-03-01"]),
        (parsing.NUMBER, {"12": 12}, ["1.5", "twelve", "99999999999"]),
        (parsing.MONEY, {"18.5": Decimal("18.50")}, ["£18", "1" * 17]),
        (parsing.FLAG, {"1": True, "0": False}, ["2", "yes"]),
    ],
)
def test_try_parse_accepts_only_matching_format(spark, style, readable, unreadable):
    input_rows = [(text,) for text in (*readable, None, *unreadable)]
    actual = evaluate(
        spark, "text string", input_rows, parsing.try_parse("text", style)
    )
    assert actual == [*readable.values(), None, *[None] * len(unreadable)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_error_includes_column_and_value(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    parse_expr = parsing.read("text", parsing.DAY_FIRST_DATE, "ledger.day")
    assert evaluate(spark, "text string", [(None,)], parse_expr) == [None]
    with pytest.raises(
        PySparkException, match="Unreadable value in ledger.day: 31/02/2025"
    ):
        evaluate(spark, "text string", [("31/02/2025",)], parse_expr)


def test_extracts_min_and_max_amounts_from_salary_text(spark):
    ranges = {
        "£70k - £85k": (70000, 85000),
        "154,000": (154000, 154000),
        "CHF 120k": (120000, 120000),
        "Competitive": (None, None),
        None: (None, None),
        "70-85k": (70, 85000),
        "72.5k": (72, 5000),
        "70K": (70, 70),
        "x" * 10_000 + " 9k + 10% bonus": (10, 9000),
    }
    amounts = parsing.extract_amounts("text")
    actual = evaluate(
        spark,
        "text string",
        [(text,) for text in ranges],
        F.array_min(amounts),
        F.array_max(amounts),
    )
    assert actual == list(ranges.values())


def test_calendar_attributes_at_year_boundaries(spark):
    cases = {
        "2023-03-31": (5, "2023-W13", "FY22/23", "P12", 53, 14, 5),
        "2023-04-01": (6, "2023-W13", "FY23/24", "P01", 1, 1, 1),
        "2023-04-03": (1, "2023-W14", "FY23/24", "P01", 2, 2, 2),
        "2024-12-30": (1, "2025-W01", "FY24/25", "P09", 40, 14, 6),
        "2027-01-01": (5, "2026-W53", "FY26/27", "P10", 40, 1, 1),
        "2100-01-01": (5, "2099-W53", "FY99/00", "P10", 40, 1, 1),
    }
    names = (
        "day_of_week_number",
        "iso_year_week",
        "fiscal_year",
        "fiscal_period",
        "fiscal_week_number",
    )
    attributes = FiscalCalendar(4).attributes()
    columns = [
        attributes[name](F.col("day"))
        for name in (*names, "fiscal_week_of_quarter", "fiscal_week_of_period")
    ]
    assert evaluate(spark, "day date", [(day,) for day in cases], *columns) == list(
        cases.values()
    )


def test_fiscal_year_start_month_is_configurable(spark):
    fiscal, day = FiscalCalendar(2), F.col("day")
    columns = (
        fiscal.year(day),
        fiscal.quarter(day),
        fiscal.period(day),
        fiscal.start_of("quarter", day),
    )
    assert evaluate(
        spark, "day date", [("2025-01-31",), ("2025-05-31",)], *columns
    ) == [
        (2024, 4, 12, date(2024, 11, 1)),
        (2025, 2, 4, date(2025, 5, 1)),
    ]
    assert fiscal.whole_years(date(2022, 2, 1), date(2025, 1, 30)) == [2022, 2023]


def test_converts_to_and_from_date_keys(spark):
    timestamps = [("2025-03-09 02:30:00",), ("2024-12-31 23:59:59",), (None,)]
    assert evaluate(spark, "at timestamp_ntz", timestamps, date_key("at")) == [
        20250309,
        20241231,
        None,
    ]
    assert evaluate(
        spark, "key int", [(20240229,), (-1,), (None,)], key_to_date("key")
    ) == [date(2024, 2, 29), None, None]


def test_weeks_worked_and_tenure_months_at_boundaries(spark):
    date_ranges = [
        ("2025-01-31", end)
        for end in (
            "2025-01-31",
            "2025-02-27",
            "2025-02-28",
            "2025-01-25",
            "2025-08-01",
        )
    ]
    assert evaluate(spark, "a date, b date", date_ranges, weeks_worked("a", "b")) == [
        1,
        4,
        5,
        1,
        27,
    ]
    assert (
        evaluate(spark, "a date, b date", date_ranges, tenure_months("a", "b"))[-1] == 6
    )


def test_currency_conversion_rounds_half_up_to_two_decimals(spark):
    rng = random.Random(1)
    ties = [
        ("0.01", "2", 1),
        ("-0.01", "2", 1),
        ("0.03", "3.6", 3),
        ("1000000.05", "10", 1),
    ]
    precision_cases = [("0.01", "2.0000000001", 1), ("9999999999999999.99", "7", 3)]
    random_cases = [
        (
            str(Decimal(rng.randint(-(10**9), 10**9)) / 100),
            str(Decimal(rng.randint(9000, 10**6)) / 10**4),
            quote_count,
        )
        for quote_count in rng.choices(range(1, 24), k=2000)
    ]
    cases = ties + precision_cases + random_cases

    def compute_expected(amount: str, rate_sum: str, quote_count: int) -> Decimal:
        pennies = Fraction(amount) * quote_count / Fraction(rate_sum) * 100
        return (
            Decimal(int(abs(pennies) + Fraction(1, 2)) * (1 if pennies > 0 else -1))
            / 100
        )

    schema = "amount decimal(18,2), total decimal(38,20), quotes int"
    converted = convert_at_mean_rate(F.col("amount"), F.col("total"), F.col("quotes"))
    assert evaluate(spark, schema, cases, converted) == [
        compute_expected(*case) for case in cases
    ]
    assert evaluate(spark, schema, [("1", None, 0), ("1", "0", 1)], converted) == [
        None,
        None,
    ]


def test_application_ids_cannot_collide(spark):
    max_bigint = 2**63 - 1
    pairs = [(1, 100_010), (2, 10), (max_bigint, max_bigint), (1, max_bigint)]
    ids = evaluate(
        spark, "candidate_id bigint, joborder_id bigint", pairs, application_id()
    )
    assert [divmod(int(packed), 10**19) for packed in ids] == pairs


def test_settings_load_from_session_conf(spark):
    session = spark.newSession()
    assert Settings.of(session) == DEFAULT_SETTINGS
    for name, value in {
        "as_of": "2027-01-31",
        "fiscal_start_month": "1",
        "codes": "1,2,3,4",
    }.items():
        session.conf.set(f"spark.hiremart.{name}", value)
    expected = Settings(
        as_of=date(2027, 1, 31), fiscal_start_month=1, codes=FunnelCodes(1, 2, 3, 4)
    )
    assert Settings.of(session) == expected
