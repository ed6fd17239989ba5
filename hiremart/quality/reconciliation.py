"""Reconcile star schema row counts and amounts with the sources. Each side is aggregated independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.functions.keys import APPLICATION_KEY
from hiremart.operators.rows import union_by_name
from hiremart.quality.checks import find_duplicate_keys
from hiremart.sizing import materialise_if_large
from hiremart.star.definitions import (
    FACT_APPLICATION,
    FACT_FEE_TRANSACTION,
    FACT_APPLICATION_LINE,
    FACT_PLACEMENT,
    FACT_TARGET,
)
from hiremart.star.keys import STAFF_KEYS
from hiremart.tables import Tables


def reconcile_facts(tables: Tables) -> DataFrame:
    """Reconcile the row counts of four fact tables, and the target amount total, with their cleaned sources.

    `defects` counts lines without an application and consultant-months with more than one target.
    """

    def compute_metrics(
        fact: str, side: str, df: DataFrame, *extra_exprs: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{fact}' AS fact_name", f"count(*) AS {side}_rows", *extra_exprs
        )

    targets = tables.get(FACT_TARGET)
    crm_rows = union_by_name(
        tables.get(fact).selectExpr(*APPLICATION_KEY, f"1 AS {fact}")
        for fact in (FACT_APPLICATION, FACT_APPLICATION_LINE)
    )
    counts_by_application = crm_rows.groupBy(*APPLICATION_KEY).agg(
        F.count(FACT_APPLICATION).alias("heads"),
        F.count(FACT_APPLICATION_LINE).alias("lines"),
    )
    logged_applications = tables.get("logged_applications")
    metric_dfs = [
        counts_by_application.selectExpr(
            f"""stack(2,
                '{FACT_APPLICATION}', zeroifnull(sum(heads)), 0L,
                '{FACT_APPLICATION_LINE}', zeroifnull(sum(lines)), sum(IF(heads = 0, lines, 0))) AS (fact_name, fact_rows, defects)"""
        ),
        logged_applications.selectExpr(
            f"stack(2, '{FACT_APPLICATION}', count(*), '{FACT_APPLICATION_LINE}', zeroifnull(sum(events))) AS (fact_name, source_rows)"
        ),
        compute_metrics(FACT_PLACEMENT, "source", tables.get("clean_placements")),
        compute_metrics(FACT_PLACEMENT, "fact", tables.get(FACT_PLACEMENT)),
        compute_metrics(
            FACT_TARGET,
            "source",
            tables.get("clean_targets"),
            "sum(target_gbp) AS source_amount",
        ),
        compute_metrics(FACT_TARGET, "fact", targets, "sum(target_gbp) AS fact_amount"),
        compute_metrics(
            FACT_TARGET,
            "repeated",
            find_duplicate_keys(targets, "consultant_key", "date_key"),
            "count(*) AS defects",
        ),
    ]
    metric_columns = ("source_rows", "fact_rows", "source_amount", "fact_amount")
    reconciled = (
        union_by_name(metric_dfs)
        .groupBy("fact_name")
        .agg(
            *(F.max(name).alias(name) for name in metric_columns),
            F.zeroifnull(F.max("defects")).alias("defects"),
        )
        .withColumn(
            "matches",
            F.expr(
                "source_rows = fact_rows AND source_amount <=> fact_amount AND defects = 0"
            ),
        )
    )
    return materialise_if_large(reconciled, "reconciliation")


def reconcile_fees(tables: Tables) -> DataFrame:
    """Reconcile the fee fact with the ledger in each local currency, avoiding FX rounding differences."""
    ledger = tables.get(
        "clean_transactions", "currency", "net_amount_local"
    ).withColumn("in_fact", F.lit(False))
    fee_fact = tables.get(FACT_FEE_TRANSACTION).selectExpr(
        "currency", "net_amount_local", "true AS in_fact", "joborder_id"
    )
    is_orphan = "in_fact AND joborder_id IS NULL"
    metric_exprs = (
        "nullifzero(count_if(NOT in_fact)) AS source_documents",
        "nullifzero(count_if(in_fact)) AS fact_documents",
        "sum(net_amount_local) FILTER (WHERE NOT in_fact) AS source_amount",
        "sum(net_amount_local) FILTER (WHERE in_fact) AS fact_amount",
        f"count_if({is_orphan}) AS orphan_documents",
        f"zeroifnull(sum(net_amount_local) FILTER (WHERE {is_orphan})) AS orphan_amount",
    )
    matches = F.expr(
        "source_documents <=> fact_documents AND source_amount <=> fact_amount"
    )
    return (
        union_by_name([ledger, fee_fact])
        .groupBy("currency")
        .agg(*map(F.expr, metric_exprs))
        .withColumn("matches", matches)
    )


def reconcile_crm_finance(tables: Tables) -> DataFrame:
    """Reconcile placed applications in the CRM with finance bookings and classify any mismatches."""
    crm = tables.get(
        FACT_APPLICATION, *APPLICATION_KEY, "is_placed", "placed_date_key", *STAFF_KEYS
    )
    finance = (
        tables.get(FACT_PLACEMENT, *APPLICATION_KEY, "placed_date_key", *STAFF_KEYS)
        .groupBy(*APPLICATION_KEY)
        .agg(
            F.count("*").alias("bookings"),
            F.min("placed_date_key").alias("finance_date_key"),
            *(F.min(key).alias(f"booked_{key}") for key in STAFF_KEYS),
        )
    )
    outcome_expr = """CASE
        WHEN bookings IS NULL THEN 'crm_only'
        WHEN is_placed IS NULL THEN 'no_application'
        WHEN is_placed = 0 THEN 'finance_only'
        WHEN bookings > 1 THEN 'booked_twice'
        WHEN booked_consultant_key <> consultant_key THEN 'consultant_differs'
        WHEN booked_office_key <> office_key THEN 'office_differs'
        ELSE 'matched' END"""
    return (
        crm.join(finance, APPLICATION_KEY, "full")
        .where("is_placed = 1 OR bookings IS NOT NULL")
        .selectExpr(
            *APPLICATION_KEY,
            "zeroifnull(bookings) AS finance_placements",
            "placed_date_key AS crm_date_key",
            "finance_date_key",
            f"{outcome_expr} AS outcome",
        )
    )
