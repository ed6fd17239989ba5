"""Placement fall-offs and the refunds due under the guarantee."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.functions.dates import key_to_date, weeks_worked
from hiremart.functions.money import (
    AMOUNT_TYPE,
    CREDIT_NOTE,
    INVOICE,
    TOTAL_TYPE,
    percent_of,
    round_money,
)
from hiremart.model import Model, drill
from hiremart.settings import UNKNOWN_KEY
from hiremart.star.rates import convert_currency
from hiremart.tables import Tables


@dataclass(frozen=True)
class RefundPolicy:
    """Tiered refund schedule: (percent, last week) tiers, plus a percentage for the rest of the guarantee period.

    After `settled_after_weeks`, the guarantee has expired and any fall-off has been recorded.
    """

    percent_up_to_week: tuple[tuple[int, int], ...] = ((100, 4), (50, 8))
    percent_after: int = 25
    settled_after_weeks: int = 15

    def percent(self, week: Column) -> Column:
        """Return the refund percentage for a hire who leaves in `week`, or null if `week` is null."""
        tiers = [
            F.when(week <= last_week, percent)
            for percent, last_week in self.percent_up_to_week
        ]
        return F.coalesce(*tiers, F.when(week.isNotNull(), self.percent_after))


DEFAULT_REFUND_POLICY = RefundPolicy()


def rebate_audit(
    tables: Tables, guarantee: RefundPolicy = DEFAULT_REFUND_POLICY
) -> DataFrame:
    """Reconcile the refund due with the credit notes issued, for every placement that has either."""
    amount = F.col("net_amount_local")
    doc_type = F.col("doc_type")
    billing_totals = (
        tables.get(
            "clean_transactions", "placement_ref", "doc_type", "net_amount_local"
        )
        .groupBy("placement_ref")
        .agg(
            F.sum(F.when(doc_type == INVOICE, amount)).alias("invoiced"),
            F.sum(F.when(doc_type == CREDIT_NOTE, -amount)).alias("credited"),
        )
    )
    refund_pct = F.when(F.isnull("leave_date"), 0).otherwise(
        guarantee.percent(F.col("weeks_worked"))
    )
    expected_refund = round_money(
        percent_of(F.zeroifnull("invoiced"), F.col("refund_pct")), TOTAL_TYPE
    )
    verdict_sql = """CASE
        WHEN expected_local IS NULL THEN 'unknown'
        WHEN difference_local = 0 THEN 'ok'
        WHEN credited_local = 0 THEN 'missing'
        WHEN difference_local < 0 THEN 'under'
        ELSE 'over' END"""
    return (
        tables.get("clean_placements", "placement_ref", "start_date", "leave_date")
        .join(billing_totals, "placement_ref", "left")
        .where("leave_date IS NOT NULL OR credited IS NOT NULL")
        .withColumn("weeks_worked", weeks_worked("start_date", "leave_date"))
        .withColumn("refund_pct", refund_pct)
        .select(
            "placement_ref",
            "weeks_worked",
            "refund_pct",
            F.zeroifnull("invoiced").alias("invoiced_local"),
            expected_refund.alias("expected_local"),
            F.zeroifnull("credited").alias("credited_local"),
            (F.zeroifnull("credited") - expected_refund)
            .cast(TOTAL_TYPE)
            .alias("difference_local"),
        )
        .withColumn("verdict", F.expr(verdict_sql))
    )


def refund_fx_residue(tables: Tables) -> DataFrame:
    """Return the FX gain or loss from converting each credit note at its own month's rate instead of the invoice's."""
    output_cols = ("doc_no", "currency", "net_amount_local", "net_amount_gbp")
    credit_notes = tables.get(
        "fact_fee_transaction", *output_cols, "doc_type", "original_invoice_date_key"
    ).where(
        (F.col("doc_type") == CREDIT_NOTE)
        & (F.col("original_invoice_date_key") != UNKNOWN_KEY)
    )
    restated = convert_currency(
        credit_notes,
        tables.get("fx_monthly_rates"),
        key_to_date("original_invoice_date_key"),
        {"at_invoice_rate_gbp": F.col("net_amount_local")},
    )
    fx_difference = F.col("net_amount_gbp") - F.col("at_invoice_rate_gbp")
    return restated.select(
        *output_cols,
        "at_invoice_rate_gbp",
        fx_difference.cast(AMOUNT_TYPE).alias("residue_gbp"),
    )


def matured_fall_off(
    model: Model, guarantee: RefundPolicy = DEFAULT_REFUND_POLICY
) -> DataFrame:
    """Return fall-off rates, excluding recent starters who have not had time to leave and would understate them."""
    start_cutoff = model.settings.as_of - timedelta(weeks=guarantee.settled_after_weeks)
    matured_model = model.using("start_date_key").between(last=start_cutoff)
    grouping_sets = {
        "team": ["team"],
        "work_arrangement": ["work_arrangement"],
        "all": [],
    }
    counts = ["placements", "fall_offs"]
    return (
        drill(
            matured_model,
            [*counts, "fall_off_rate"],
            grouping_sets,
            "breakdown",
            always_total=True,
        )
        .select(
            "breakdown",
            F.coalesce("team", "work_arrangement").alias("label"),
            *counts,
            "fall_off_rate",
        )
        .fillna(0, counts)
    )
