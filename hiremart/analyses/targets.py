"""Income target planning and attainment analysis."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.analyses.workforce import (
    RAMP_UP_SCHEDULE,
    ramp_factor,
    get_consultant_tenures,
)
from hiremart.functions.dates import FiscalCalendar, tenure_months
from hiremart.functions.money import AMOUNT_TYPE, safe_divide
from hiremart.model import Model, summarise
from hiremart.operators.ranking import with_group_rank
from hiremart.operators.rows import literal_rows, union_by_name
from hiremart.tables import Tables

PERCENTILES = {"p10": 10, "median": 50, "p90": 90}
# Attainment in this range counts as on target.
ON_TARGET_RANGE = (Decimal("0.85"), Decimal("1.10"))


@dataclass(frozen=True)
class PlanningAssumptions:
    """Expected billing for an established consultant, and the factors that adjust it.

    Fees are billed `billing_lag_months` after the work, so the target ramp-up lags output by that many months.
    `seasonality` holds the relative weight of each month, starting with January.
    """

    placements_per_year: float = 10
    stretch: float = 1.02
    manager_output: float = 0.7
    salary_gbp: float = 70_000
    fee_rate: float = 0.194
    kept_after_refunds: float = 0.94
    yearly_growth: float = 0.05
    seasonality: tuple[float, ...] = (
        1.25,
        1.15,
        1.10,
        1.0,
        1.0,
        1.05,
        0.95,
        0.75,
        1.20,
        1.10,
        1.0,
        0.70,
    )
    ramp: tuple[tuple[int, float], ...] = RAMP_UP_SCHEDULE
    billing_lag_months: int = 3
    step_gbp: int = 50


DEFAULT_ASSUMPTIONS = PlanningAssumptions()


def plan_targets(
    tables: Tables,
    plan: PlanningAssumptions = DEFAULT_ASSUMPTIONS,
    salaries: DataFrame | None = None,
) -> DataFrame:
    """Compute a target for each month in which a consultant was employed, measuring tenure on the 15th.

    `salaries` optionally overrides the planning salary per market. It holds `salary_gbp` plus any consultant
    attributes to join on, such as `team` or `consultant_office`. Unmatched consultants use `plan.salary_gbp`.
    """
    settings = tables.settings
    fiscal = FiscalCalendar(settings.fiscal_start_month)
    salary = F.lit(float(plan.salary_gbp))
    if salaries is None:
        consultants = get_consultant_tenures(tables, "is_manager")
    else:
        join_keys = [name for name in salaries.columns if name != "salary_gbp"]
        consultants = get_consultant_tenures(tables, "is_manager", *join_keys).join(
            salaries, join_keys, "left"
        )
        salary = F.coalesce("salary_gbp", salary)

    first_day = F.greatest("start_date", F.lit(settings.reporting_start))
    consultant_months = (
        consultants.withColumn("first_month", F.trunc(first_day, "month"))
        .where("first_month <= last_day")
        .withColumn(
            "month_start",
            F.expr("explode(sequence(first_month, last_day, INTERVAL 1 MONTH))"),
        )
    )
    tenure = tenure_months("start_date", F.date_add("month_start", 14))
    year_offset = fiscal.year("month_start") - fiscal.year_containing(
        settings.reporting_start
    )
    monthly_shares = F.lit(
        [weight / sum(plan.seasonality) for weight in plan.seasonality]
    )
    target = (
        salary
        * (
            plan.placements_per_year
            * plan.stretch
            * plan.fee_rate
            * plan.kept_after_refunds
        )
        * F.col("ramp_factor")
        * F.when(F.col("is_manager"), plan.manager_output).otherwise(1.0)
        * F.pow(1 + plan.yearly_growth, year_offset)
        * monthly_shares[F.month("month_start") - 1]
    )
    return consultant_months.withColumn(
        "ramp_factor", ramp_factor(tenure - plan.billing_lag_months, plan.ramp)
    ).select(
        "consultant_key",
        "month_start",
        "ramp_factor",
        (F.rint(target / plan.step_gbp) * plan.step_gbp)
        .cast(AMOUNT_TYPE)
        .alias("target_gbp"),
    )


def attainment_distribution(
    model: Model, least_target: int = 20_000, settled_after_days: int = 450
) -> DataFrame:
    """Return the distribution of target attainment over complete fiscal years, for all staff and established staff.

    Refunds are attributed to the year of the original invoice. Percentiles are exact and not interpolated.
    """
    settings = model.settings
    fiscal = FiscalCalendar(settings.fiscal_start_month)
    first_year = (
        fiscal.year_containing(settings.reporting_start - timedelta(days=1)) + 1
    )
    last_year = fiscal.year_containing(settings.as_of + timedelta(days=1)) - 1
    full_years_model = model.between(
        fiscal.first_day(first_year), fiscal.last_day(last_year)
    )
    annual_totals = summarise(
        full_years_model,
        ["attributed_gbp", "target_gbp"],
        ["consultant_key", "fiscal_year_number"],
    )

    income = F.zeroifnull("attributed_gbp")
    target = F.col("target_gbp")
    year = F.col("fiscal_year_number")
    is_established = (
        F.datediff(fiscal.year_start(year), "start_date") >= settled_after_days
    ) & (F.isnull("leave_date") | (F.col("leave_date") >= fiscal.year_start(year + 1)))
    attainments = (
        annual_totals.where(target > least_target)
        .join(get_consultant_tenures(model.tables), "consultant_key")
        .select(
            F.explode(
                F.when(is_established, F.lit(["all", "settled"])).otherwise(
                    F.lit(["all"])
                )
            ).alias("population"),
            safe_divide(income, target).alias("attainment"),
            income.between(*(target * F.lit(bound) for bound in ON_TARGET_RANGE))
            .cast("int")
            .alias("on_target"),
            "consultant_key",
            "fiscal_year_number",
        )
    )
    sort_order = [
        F.asc(name) for name in ("attainment", "consultant_key", "fiscal_year_number")
    ]
    populations = literal_rows(
        annual_totals.sparkSession,
        [{"population": "all"}, {"population": "settled"}],
        "population string",
    )
    percentiles = [
        F.expr(
            f"max(IF(position - 1 = (group_size - 1) * {percent} DIV 100, attainment, NULL)) AS {name}"
        )
        for name, percent in PERCENTILES.items()
    ]
    return (
        union_by_name(
            [with_group_rank(attainments, ["population"], sort_order), populations]
        )
        .groupBy("population")
        .agg(
            F.count("position").alias("consultant_years"),
            *percentiles,
            F.avg("on_target").alias("share_on_target"),
        )
    )
