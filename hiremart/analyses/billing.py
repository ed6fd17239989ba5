"""Reconciliation of booked fees against invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.functions.dates import key_to_date
from hiremart.functions.money import INVOICE, TOTAL_TYPE
from hiremart.tables import Tables


def billing_audit(tables: Tables, due_within_days: int = 7) -> DataFrame:
    """Reconcile each placement's invoices with its booked fee and start date, ignoring refunds and fall-offs."""
    invoice_totals = (
        tables.get(
            "clean_transactions",
            "placement_ref",
            "doc_type",
            "document_date",
            "net_amount_local",
        )
        .where(F.col("doc_type") == INVOICE)
        .groupBy("placement_ref")
        .agg(
            F.count("*").alias("invoices"),
            F.sum("net_amount_local").alias("invoiced"),
            F.min("document_date").alias("first_invoiced"),
        )
    )
    start_date = key_to_date("start_date_key")
    difference = F.zeroifnull("invoiced") - F.col("booked_fee_local")
    days_to_invoice = F.datediff("first_invoiced", start_date)
    uninvoiced_verdict = (
        F.when(start_date.isNull(), "no_start")
        .when(
            F.datediff(F.lit(tables.settings.as_of), start_date) <= due_within_days,
            "not_due",
        )
        .otherwise("unbilled")
    )
    verdict = (
        F.when(F.isnull("invoices"), uninvoiced_verdict)
        .when(difference.isNull(), "unknown")
        .when(difference < 0, "under")
        .when(difference > 0, "over")
        .when(days_to_invoice > due_within_days, "late")
        .otherwise("ok")
    )
    placement_cols = ("placement_ref", "currency", "booked_fee_local")
    return (
        tables.get("fact_placement", *placement_cols, "start_date_key")
        .join(invoice_totals, "placement_ref", "left")
        .select(
            *placement_cols,
            F.zeroifnull("invoices").alias("invoices"),
            F.zeroifnull("invoiced").alias("invoiced_local"),
            difference.cast(TOTAL_TYPE).alias("difference_local"),
            days_to_invoice.alias("days_to_invoice"),
            verdict.alias("verdict"),
        )
    )
