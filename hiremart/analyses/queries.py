"""Entry points for the analyses. `data_dir` contains Parquet extracts or a built warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiremart.analyses import (
    activity,
    billing,
    conversion,
    exits,
    merges,
    refunds,
    targets,
    vacancies,
    workforce,
)
from hiremart.analyses.targets import DEFAULT_ASSUMPTIONS, PlanningAssumptions
from hiremart.model import open_model
from hiremart.warehouse import open_tables


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion from CV to interview, offer and placement for each fiscal year's cohort."""
    return conversion.cohort_conversion(open_model(spark, data_dir))


def client_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's interview-to-offer rate alongside the firm-wide rate."""
    return conversion.client_conversion(open_model(spark, data_dir))


def relocation_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare offer rates by willingness to relocate, for hard-to-fill jobs and all other jobs."""
    return conversion.relocation_conversion(open_model(spark, data_dir))


def exit_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly funnel exits by stage and by who ended the application (agency, client or candidate)."""
    return exits.exit_reasons(open_tables(spark, data_dir))


def fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of vacancies with a placement, excluding recent ones that would understate the rate."""
    return vacancies.fill_rate(open_tables(spark, data_dir))


def vacancy_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each vacancy's status from its placements and age, and compare it with the CRM status."""
    return vacancies.vacancy_status(open_tables(spark, data_dir))


def time_to_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average time from opening a vacancy to the offer that fills it, by type of vacancy."""
    return vacancies.time_to_offer(open_model(spark, data_dir))


def working_days_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each placement's time to fill in calendar days and working days."""
    return vacancies.working_days_to_fill(open_tables(spark, data_dir))


def rebate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile refunds due under the guarantee with the credit notes issued."""
    return refunds.rebate_audit(open_tables(spark, data_dir))


def billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag placements that were never invoiced, invoiced late, or invoiced for an amount other than the booked fee."""
    return billing.billing_audit(open_tables(spark, data_dir))


def refund_fx_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credit note's FX gain or loss from exchange rate movement since the original invoice."""
    return refunds.refund_fx_residue(open_tables(spark, data_dir))


def matured_fall_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fall-off rates for hires who started long enough ago for the outcome to be known."""
    return refunds.matured_fall_off(open_model(spark, data_dir))


def headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly headcount and cumulative leavers per office."""
    return workforce.headcount(open_tables(spark, data_dir))


def tenure_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consultant's grade and ramp-up factor."""
    return workforce.tenure_bands(open_tables(spark, data_dir))


def settled_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's annual placements per established consultant. New hires would distort the comparison."""
    return workforce.settled_productivity(open_tables(spark, data_dir))


def ramp_up_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consultant output by month of service, relative to established staff."""
    return workforce.ramp_up_curve(open_tables(spark, data_dir))


def reporting_line_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up income through all levels of the management hierarchy."""
    return workforce.reporting_line_income(open_model(spark, data_dir))


def attainment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of attainment (income / target) across consultant-years, to check that targets are fair."""
    return targets.attainment_distribution(open_model(spark, data_dir))


def plan_targets(
    spark: SparkSession, data_dir: str, plan: PlanningAssumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return proposed targets per consultant and month for the given planning assumptions."""
    return targets.plan_targets(open_tables(spark, data_dir), plan)


def last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and idle days for candidates, vacancies and clients, to identify inactive ones."""
    return activity.last_activity(open_tables(spark, data_dir))


def application_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly open application counts and wait times by team and stage."""
    return activity.application_backlog(open_tables(spark, data_dir))


def approx_candidate_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct candidates by fiscal year and discipline, deduplicated within each subtotal."""
    return activity.candidate_reach(open_tables(spark, data_dir))


def approx_stage_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, 90th and 99th percentile dwell time per stage and fiscal year."""
    return activity.stage_dwell(open_model(spark, data_dir))


def merge_chain_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve candidate merge chains to the final surviving record and flag cycles."""
    return merges.merge_chain_closure(open_tables(spark, data_dir).get("clean_merges"))
