"""Business rules, coverage checks and diagnostic reports for data owners."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.cleaning.schemas import conform
from hiremart.functions.keys import APPLICATION_KEY, application_id
from hiremart.functions.money import INVOICE
from hiremart.operators.lookups import aggregate_per_key
from hiremart.operators.rows import union_by_name
from hiremart.quality.checks import find_duplicate_keys
from hiremart.tables import Tables

# Detect funnel stages skipped in the CRM. Only the presence of a stage is checked, not the order.
FUNNEL_RULES = {
    "offer_without_interview": "reached_offer = 1 AND reached_interview = 0",
    "placed_without_offer": "is_placed = 1 AND reached_offer = 0",
}
FUNNEL_FLAGS = ("reached_interview", "reached_offer", "is_placed")
FEE_RULE = "fee_not_positive"
FEE_NOT_POSITIVE = "fee_pct <= 0"

# Keeps packed IDs short and readable, but only supports vacancy IDs of up to five digits.
SHORT_ID_RADIX = 100_000


def _get_funnel_flags(tables: Tables) -> DataFrame:
    return tables.get("fact_application", *APPLICATION_KEY, *FUNNEL_FLAGS)


def skipped_stage_violations(rule: str) -> Callable[[Tables], DataFrame]:
    """Return a function that selects the applications violating the given funnel rule."""
    return lambda tables: _get_funnel_flags(tables).where(FUNNEL_RULES[rule])


def fees_not_positive(tables: Tables) -> DataFrame:
    return tables.get(
        "clean_placements", *APPLICATION_KEY, "placement_ref", "fee_pct"
    ).where(FEE_NOT_POSITIVE)


def business_rule_violations(tables: Tables) -> DataFrame:
    """Return one row per record and violated rule."""
    rule_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in FUNNEL_RULES.items()
    )
    applications = _get_funnel_flags(tables).selectExpr(
        f"explode(array({rule_exprs})) AS rule_name", *APPLICATION_KEY
    )
    fee_violations = fees_not_positive(tables).withColumn("rule_name", F.lit(FEE_RULE))
    return union_by_name([applications.where("rule_name IS NOT NULL"), fee_violations])


def _documents_with_month(tables: Tables) -> DataFrame:
    documents = tables.get(
        "clean_transactions", "doc_no", "document_date", "currency", "net_amount_local"
    )
    return documents.withColumn("month_start", F.trunc("document_date", "month"))


def fx_coverage(tables: Tables) -> DataFrame:
    """Report whether each ledger month and currency has an FX rate. Documents without one are omitted from income."""
    join_keys = ["month_start", "currency"]
    return (
        _documents_with_month(tables)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("documents"),
            F.sum("net_amount_local").alias("amount_local"),
        )
        .join(
            tables.get("fx_monthly_rates", *join_keys, "rate_per_gbp"),
            join_keys,
            "left",
        )
        .withColumn("covered", F.isnotnull("rate_per_gbp"))
    )


def documents_without_rate(tables: Tables) -> DataFrame:
    rates = tables.get("fx_monthly_rates").where("rate_per_gbp IS NOT NULL")
    return _documents_with_month(tables).join(
        rates, ["month_start", "currency"], "left_anti"
    )


def access_coverage(tables: Tables) -> DataFrame:
    """Summarise access by team. If the chief executive cannot see a team, company totals are silently understated."""
    teams = (
        tables.get("dim_consultant", "team")
        .dropna()
        .groupBy("team")
        .agg(F.count("*").alias("consultants"))
    )
    is_executive = F.col("email") == tables.settings.executive_email.lower()
    viewers = (
        tables.get("access_list")
        .groupBy("team")
        .agg(
            F.count_distinct("email").alias("viewers"),
            F.bool_or(is_executive).alias("ceo_can_see"),
        )
    )
    return teams.join(viewers, "team", "left").fillna(
        {"viewers": 0, "ceo_can_see": False}
    )


def duplicate_keys(tables: Tables) -> DataFrame:
    """Return duplicate business keys, including redelivered records that cleaning would deduplicate."""

    def read_source(source: str) -> DataFrame:
        return conform(tables.get(source), source)

    def format_duplicates(kind: str, df: DataFrame) -> DataFrame:
        first_key, second_key = (*df.columns[:-1], "NULL")[:2]
        key_exprs = (f"string({first_key}) AS key_1", f"string({second_key}) AS key_2")
        return df.selectExpr(f"'{kind}' AS kind", *key_exprs, "occurrences")

    invoices = tables.get("clean_transactions", "doc_type", "placement_ref").where(
        F.col("doc_type") == INVOICE
    )
    duplicate_targets = find_duplicate_keys(
        read_source("fin_targets"), "user_id", "month_start"
    )
    duplicates_by_kind = {
        "history_id": find_duplicate_keys(
            read_source("crm_status_history"), "history_id"
        ),
        "doc_no": find_duplicate_keys(read_source("fin_transactions"), "doc_no"),
        "target_month": duplicate_targets.withColumn(
            "month_start", F.date_format("month_start", "yyyy-MM")
        ),
        "grant": find_duplicate_keys(tables.get("access_list"), "email", "team"),
        "placement": find_duplicate_keys(
            tables.get("clean_placements"), *APPLICATION_KEY
        ),
        "invoice": find_duplicate_keys(invoices, "placement_ref"),
    }
    return union_by_name(
        format_duplicates(kind, df) for kind, df in duplicates_by_kind.items()
    )


def application_ids(tables: Tables, radix: int = SHORT_ID_RADIX) -> DataFrame:
    """Return each application's ID packed with `radix`, flagging overflows and collisions."""
    applications = tables.get("fact_application", *APPLICATION_KEY).withColumn(
        "application_id", application_id(radix)
    )
    collisions = aggregate_per_key(
        applications, ["application_id"], F.count("*").alias("shared_by")
    ).where("shared_by > 1")
    return applications.join(collisions, "application_id", "left").select(
        *APPLICATION_KEY,
        "application_id",
        F.col("joborder_id").between(0, radix - 1).alias("in_range"),
        F.coalesce("shared_by", F.lit(1)).alias("shared_by"),
    )
