"""Breakdowns and rankings of net fee income."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremart.functions.dates import FiscalCalendar
from hiremart.functions.money import TOTAL_TYPE, safe_divide
from hiremart.model import HIERARCHIES, Model, drill, summarise
from hiremart.operators.ranking import top, with_group_rank
from hiremart.reports.performance import TARGET_MEASURES, per_year_and_overall

# Maps each rankable dimension to its key and name columns.
RANKINGS = {
    "office": ("office_key", "office_name"),
    "industry": ("industry_key", "sub_sector"),
    "consultant": ("consultant_key", "consultant_name"),
}


def ledger_vs_attributed(model: Model) -> DataFrame:
    """Compare income with refunds in the month issued against income with refunds in the original invoice month.

    Both views have the same total, so `shift_gbp` sums to zero.
    """
    df = summarise(
        model, ["income_gbp", "attributed_gbp"], ["fiscal_year", "fiscal_period"]
    )
    shift = F.zeroifnull("attributed_gbp") - F.zeroifnull("ledger_gbp")
    return df.withColumnRenamed("income_gbp", "ledger_gbp").withColumn(
        "shift_gbp", shift.cast(TOTAL_TYPE)
    )


def booked_invoiced_net(model: Model) -> DataFrame:
    """Return three fee measures per team: booked, invoiced and net of refunds."""
    booking_measures = [
        "placements",
        "salary_gbp",
        "booked_fee_gbp",
        "weighted_fee_rate",
    ]
    return summarise(
        model,
        [*booking_measures, "invoiced_gbp", "credited_gbp", "income_gbp"],
        ["team"],
    )


def top_clients(model: Model, count: int = 10) -> DataFrame:
    """Return the top clients by income, per fiscal year and overall. Ties are broken by ascending key."""
    clients = per_year_and_overall(
        model, ("income_gbp", "placements"), "client_key"
    ).where("income_gbp IS NOT NULL")
    ranked = top(
        clients, count, ["fiscal_year"], [F.desc("income_gbp"), F.asc("client_key")]
    )
    labelled = model.label(ranked, ["client_name"])
    return labelled.select(
        "fiscal_year",
        "position",
        "client_key",
        "client_name",
        "income_gbp",
        "placements",
    )


def income_ranking(model: Model) -> DataFrame:
    """Rank every office, sub-sector and consultant by income. Ties are broken by ascending key."""
    keys, names = zip(*RANKINGS.values())
    members = drill(model, ["income_gbp"], RANKINGS, "ranking").select(
        "ranking",
        F.coalesce(*keys).alias("member_key"),
        F.coalesce(*names).alias("member_name"),
        "income_gbp",
    )
    order_by = [F.desc_nulls_last("income_gbp"), F.asc("member_key")]
    return with_group_rank(members, ["ranking"], order_by).drop("group_size")


def year_on_year(
    model: Model, measure: str = "income_gbp", by: str = "office_key"
) -> DataFrame:
    """Compare a monetary measure with the previous fiscal year, flagging years that the data only partly covers."""
    settings = model.settings
    complete_years = FiscalCalendar(settings.fiscal_start_month).whole_years(
        settings.records_start, settings.as_of
    )
    year = F.col("fiscal_year_number")
    previous_year_window = Window.partitionBy(by).orderBy(year).rangeBetween(-1, -1)
    change = F.col(measure) - F.col("previous_gbp")
    return (
        summarise(model, [measure], [by, "fiscal_year_number"])
        .withColumn("previous_gbp", F.max(measure).over(previous_year_window))
        .withColumns(
            {
                "change_gbp": change.cast(TOTAL_TYPE),
                "change_ratio": safe_divide(change, "previous_gbp"),
                "is_partial": ~year.isin(complete_years),
                "previous_is_partial": ~(year - 1).isin(complete_years),
            }
        )
    )


def income_by_calendar(model: Model) -> DataFrame:
    """Roll up income by year, quarter, month and day. `position` is the chronological order within each parent."""
    levels = ("calendar_year", "calendar_quarter", "month_number", "calendar_date")
    parent_keys = [
        F.when(F.col("level") > depth, F.col(column))
        for depth, column in enumerate(levels, start=1)
    ]
    position = F.row_number().over(
        Window.partitionBy("level", *parent_keys).orderBy(*levels)
    )
    df = drill(model, ["documents", "income_gbp"], HIERARCHIES["calendar"])
    return df.withColumn("position", position).drop("month_number")


def income_by_office(model: Model) -> DataFrame:
    """Roll up by region, office and city. Income uses the booking office; targets use the consultant's office."""
    df = drill(model, [*TARGET_MEASURES, "placements"], HIERARCHIES["office"])
    return df.withColumnRenamed("office_city", "city")


def income_by_client(model: Model) -> DataFrame:
    """Roll up CVs, placements and income by the client's own industry, sub-sector and name."""
    return drill(model, ["cvs_sent", "placements", "income_gbp"], HIERARCHIES["client"])
