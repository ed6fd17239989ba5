"""Forecast net fee income from the current recruitment pipeline.

On any date, each application belongs to one segment, defined by its stage and weeks in that stage. The
forecast takes a snapshot on the same day of each earlier month, measures how much each segment billed and
refunded in the following months, and applies those yields to the current segments. No data dated after
the as-of date is used, so the forecast can be backtested.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.cleaning.schemas import parse_audit_time
from hiremart.functions.dates import key_to_date
from hiremart.functions.keys import APPLICATION_KEY
from hiremart.functions.money import (
    CREDIT_NOTE,
    INVOICE,
    TOTAL_TYPE,
    safe_divide,
    round_money,
)
from hiremart.model import Model, summarise
from hiremart.operators.rows import single_row_df, union_by_name
from hiremart.session import checkpoint_to_shared_dir
from hiremart.sources.layout import SOURCES
from hiremart.star.funnel import MILESTONE_DATES, MILESTONE_KEYS
from hiremart.tables import Tables
from hiremart.warehouse import tables_from_readers

# Rows in these sources are never updated, so the audit timestamp is when they were first recorded.
APPEND_ONLY_SOURCES = (
    "crm_status_history",
    "crm_candidate_duplicates",
    "fin_transactions",
)

OPEN_STAGES = ("placed", "offer", "interview", "submitted")
BOOKED, BILLED = "booked", "billed"
# Everything outside the pipeline on the snapshot date, modelled as one item that yields the average monthly amount.
NEW_BUSINESS = "new"
SEGMENT_COLUMNS = ["stage", "weeks"]


@dataclass(frozen=True)
class ForecastAssumptions:
    """Parameters for segmenting the pipeline and selecting the training history.

    Refunds and further invoices are attributed to an application for `billing_tail_days` after its first invoice,
    then count as new business. Weeks in a stage are capped at `longest_wait_weeks`. Snapshots skip the first
    `warm_up_months` of data, which have no long-running applications yet and would understate the yields.
    """

    billing_tail_days: int = 182
    longest_wait_weeks: int = 16
    warm_up_months: int = 6


DEFAULT_ASSUMPTIONS = ForecastAssumptions()


@dataclass(frozen=True)
class _ForecastWindow:
    """The as-of date, with the forecast horizon and training history in months."""

    as_of: date
    horizon: int
    history: int
    assumed: ForecastAssumptions

    def months_before(self, date_col: Column | str) -> Column:
        return (
            (self.as_of.year - F.year(date_col)) * 12
            + self.as_of.month
            - F.month(date_col)
        )

    def each_day(self, condition: str) -> Column:
        """Generate a row (months `back`, snapshot `day`) per snapshot matching `condition`, a SQL predicate on `past`."""
        month_offsets = range(self.history + 1)
        snapshots_sql = ", ".join(
            f"struct({offset} AS back, add_months('{self.as_of}', -{offset}) AS day)"
            for offset in month_offsets
        )
        return F.expr(f"inline(filter(array({snapshots_sql}), past -> {condition}))")


def income_forecast(
    model: Model,
    as_of: date | None = None,
    horizon: int = 6,
    assumed: ForecastAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Forecast income for `horizon` months starting with the as-of month, using yields from earlier months.

    `pipeline_gbp` is the expected income from open applications and unbilled placements, net of expected
    refunds. `forecast_gbp` adds month-to-date income and average new business.
    """
    as_of = as_of or model.settings.as_of
    records_start = model.settings.records_start
    recorded_months = (
        (as_of.year - records_start.year) * 12 + as_of.month - records_start.month
    )
    window = _ForecastWindow(
        as_of, horizon, max(0, recorded_months - assumed.warm_up_months), assumed
    )
    transactions = checkpoint_to_shared_dir(
        model.between(last=as_of)
        .fact(
            "fact_fee_transaction",
            *APPLICATION_KEY,
            "doc_type",
            "document_date_key",
            "net_amount_gbp",
        )
        .withColumn("document_date", key_to_date("document_date_key"))
    )
    timelines = checkpoint_to_shared_dir(_build_timelines(model, transactions))

    scale = safe_divide("in_hand", "held_before")
    expected = _aggregate_pipeline_weights(timelines, window).join(
        _aggregate_billing(transactions, timelines, window),
        [*SEGMENT_COLUMNS, "ahead"],
        "left",
    )
    month_to_date = transactions.where(
        window.months_before("document_date") == 0
    ).selectExpr("0 AS ahead", "net_amount_gbp")
    stage = F.col("stage")
    billed = F.col("billed") * scale
    refunded = F.col("refunded") * scale
    components = {
        "earned_to_date_gbp": F.col("net_amount_gbp"),
        "open_applications_gbp": F.when(stage.isin(*OPEN_STAGES), billed),
        "unbilled_placements_gbp": F.when(stage.isin(BOOKED, BILLED), billed),
        "expected_refunds_gbp": F.when(stage != NEW_BUSINESS, refunded),
        "new_business_gbp": F.when(stage == NEW_BUSINESS, billed + refunded),
    }
    pipeline_sql = (
        "open_applications_gbp + unbilled_placements_gbp + expected_refunds_gbp"
    )
    return (
        union_by_name([expected, month_to_date])
        .groupBy(
            F.add_months(F.lit(as_of.replace(day=1)), "ahead").alias("month_start")
        )
        .agg(
            *(
                F.zeroifnull(F.sum(round_money(amount))).alias(name)
                for name, amount in components.items()
            )
        )
        .selectExpr(
            "*",
            f"CAST({pipeline_sql} AS {TOTAL_TYPE}) AS pipeline_gbp",
            f"CAST(earned_to_date_gbp + {pipeline_sql} + new_business_gbp AS {TOTAL_TYPE}) AS forecast_gbp",
        )
    )


def get_tables_as_of(tables: Tables, as_of: date) -> Tables:
    """Rebuild the tables from source, excluding status events, candidate merges and transactions recorded after `as_of`.

    A placement's audit timestamp is its last update, so placements can only be filtered by their business date.
    """

    def read_source_as_of(source: str) -> DataFrame:
        raw_df = tables.get(source)
        return (
            raw_df.where(F.to_date(parse_audit_time(raw_df, source)) <= F.lit(as_of))
            if source in APPEND_ONLY_SOURCES
            else raw_df
        )

    return tables_from_readers(
        tables.spark,
        {source: partial(read_source_as_of, source) for source in SOURCES},
        tables.settings,
    )


def backtest(
    model: Model,
    as_of: date,
    horizon: int = 6,
    assumed: ForecastAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Forecast from the data available on a past date and compare the result with actual monthly income."""
    historical_model = replace(model, tables=get_tables_as_of(model.tables, as_of))
    actual = summarise(model, ["income_gbp"], ["month_start_date"]).toDF(
        "month_start", "actual_gbp"
    )
    return (
        income_forecast(historical_model, as_of, horizon, assumed)
        .select("month_start", "pipeline_gbp", "forecast_gbp")
        .join(actual, "month_start", "left")
        .withColumn(
            "relative_error",
            safe_divide(F.col("forecast_gbp") - F.col("actual_gbp"), "actual_gbp"),
        )
    )


def _build_timelines(model: Model, transactions: DataFrame) -> DataFrame:
    """Return one row per application with its milestone dates up to the first invoice, and its `bookings`."""
    funnel = model.fact("fact_application", *APPLICATION_KEY, *MILESTONE_KEYS).select(
        *APPLICATION_KEY,
        *(
            key_to_date(key).alias(name)
            for key, name in zip(MILESTONE_KEYS, MILESTONE_DATES)
        ),
    )
    placements = model.fact(
        "fact_placement",
        *APPLICATION_KEY,
        "placed_date_key",
        "start_date_key",
        "booked_fee_gbp",
    )
    daily_bookings = placements.groupBy(
        *APPLICATION_KEY, key_to_date("placed_date_key").alias("booked_date")
    ).agg(
        F.min(key_to_date("start_date_key")).alias("start_date"),
        F.sum("booked_fee_gbp").alias("fee"),
    )
    bookings = daily_bookings.groupBy(*APPLICATION_KEY).agg(
        F.min("booked_date").alias("booked_date"),
        F.min_by("start_date", "booked_date").alias("start_date"),
        F.collect_list(F.struct("booked_date", "fee")).alias("bookings"),
    )
    invoices = transactions.where(F.col("doc_type") == INVOICE).selectExpr(
        *APPLICATION_KEY, "document_date AS billed_date"
    )
    earliest_dates = [
        F.min(name).alias(name) for name in (*MILESTONE_DATES, "billed_date")
    ]
    return (
        union_by_name([funnel, invoices.dropna()])
        .groupBy(*APPLICATION_KEY)
        .agg(*earliest_dates)
        .join(bookings, APPLICATION_KEY, "full")
    )


def _with_segment(timelines: DataFrame, assumed: ForecastAssumptions) -> DataFrame:
    """Add each application's segment and `weight` as of the snapshot date in `day`.

    Billing follows the start date, so booked applications are aged from that date and weighted by fees booked to date.
    """
    snapshot_date = F.col("day")
    add_fee_sql = f"CAST(total + IF(booking.booked_date <= day, zeroifnull(booking.fee), 0) AS {TOTAL_TYPE})"
    booked_fees_sql = f"aggregate(bookings, CAST(0 AS {TOTAL_TYPE}), (total, booking) -> {add_fee_sql})"

    def build_segment(stage: str, since: str = "day", weight: str = "NULL") -> Column:
        return F.expr(
            f"struct('{stage}' AS stage, {since} AS since, CAST({weight} AS {TOTAL_TYPE}) AS weight)"
        )

    cases = (
        F.when(
            F.datediff(snapshot_date, "billed_date") > assumed.billing_tail_days,
            build_segment(NEW_BUSINESS),
        )
        .when(
            F.col("billed_date") <= snapshot_date,
            build_segment(BILLED, "start_date", booked_fees_sql),
        )
        .when(
            F.col("booked_date") <= snapshot_date,
            build_segment(BOOKED, "start_date", booked_fees_sql),
        )
        .when(F.col("exit_date") <= snapshot_date, build_segment(NEW_BUSINESS))
    )
    for stage in OPEN_STAGES:
        cases = cases.when(
            F.col(f"{stage}_date") <= snapshot_date,
            build_segment(stage, f"{stage}_date", "1"),
        )
    weeks = F.least(
        F.floor(F.datediff(snapshot_date, "since") / 7),
        F.lit(assumed.longest_wait_weeks),
    )
    segmented_df = timelines.withColumn(
        "standing", cases.otherwise(build_segment(NEW_BUSINESS))
    )
    return segmented_df.select("*", "standing.*").withColumn("weeks", weeks)


def _aggregate_pipeline_weights(
    timelines: DataFrame, window: _ForecastWindow
) -> DataFrame:
    """Sum weights per segment and month ahead: current (`in_hand`) and past snapshots with known outcomes (`held_before`)."""
    entry_date = F.least(*(f"{stage}_date" for stage in (*OPEN_STAGES, BOOKED, BILLED)))
    billing_tail_end = F.date_add("billed_date", window.assumed.billing_tail_days)
    end_date = F.coalesce(
        billing_tail_end, F.when(F.isnull("booked_date"), F.col("exit_date"))
    )
    intervals = timelines.withColumns(
        {"entered": entry_date, "until": F.coalesce(end_date, F.lit(window.as_of))}
    )
    snapshots = _with_segment(
        intervals.select(
            "*", window.each_day("entered <= past.day AND past.day <= until")
        ),
        window.assumed,
    )
    new_business = single_row_df(timelines.sparkSession).selectExpr(
        f"'{NEW_BUSINESS}' AS stage",
        "0L AS weeks",
        f"explode(sequence(0, {window.history})) AS back",
        "1 AS weight",
    )
    agg_exprs = (
        "sum(IF(back = 0, weight, 0)) AS in_hand",
        "sum(IF(back > ahead, weight, 0)) AS held_before",
    )
    return (
        union_by_name(
            [
                snapshots.groupBy(*SEGMENT_COLUMNS, "back").agg(
                    F.sum("weight").alias("weight")
                ),
                new_business,
            ]
        )
        .withColumn("ahead", F.expr(f"explode(sequence(0, {window.horizon - 1}))"))
        .groupBy(*SEGMENT_COLUMNS, "ahead")
        .agg(*map(F.expr, agg_exprs))
    )


def _aggregate_billing(
    transactions: DataFrame, timelines: DataFrame, window: _ForecastWindow
) -> DataFrame:
    """Sum historical `billed` and `refunded` amounts by the application's segment at each snapshot and by month ahead."""
    snapshot_transactions = (
        transactions.withColumn("age", window.months_before("document_date"))
        .where("age >= 1")
        .join(timelines, APPLICATION_KEY, "left")
        .select(
            "*",
            window.each_day(
                f"past.day < document_date AND past.back < age + {window.horizon}"
            ),
        )
    )
    is_refund = F.col("doc_type") == CREDIT_NOTE
    amount = F.col("net_amount_gbp")
    return (
        _with_segment(snapshot_transactions, window.assumed)
        .groupBy(*SEGMENT_COLUMNS, F.expr("back - age AS ahead"))
        .agg(
            F.sum(F.when(is_refund, 0).otherwise(amount)).alias("billed"),
            F.sum(F.when(is_refund, amount).otherwise(0)).alias("refunded"),
        )
    )
