"""Trace Unknown dimension keys to their root cause: the first null or unmatched value between source and dimension.

Facts store only the key -1, so they are recomputed from the cleaned tables to recover the source values. Rows are
aggregated and filtered to Unknown keys before joining to the source tables, so a hot key (a long-running vacancy or a
placement with many refunds) is reduced to one row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.functions.money import TOTAL_TYPE
from hiremart.operators.rows import union_by_name
from hiremart.session import run_concurrently
from hiremart.settings import UNKNOWN_KEY
from hiremart.star.definitions import (
    FACT_APPLICATION,
    CONTROL_TOTAL_COLUMNS,
    FACT_FEE_TRANSACTION,
    FACT_APPLICATION_LINE,
    FACT_PLACEMENT,
    FACT_TARGET,
)
from hiremart.star.keys import DIMENSION_KEYS, STAFF_KEYS, with_vacancy_keys
from hiremart.tables import Tables


class LineageStep(NamedTuple):
    """One step in a key lookup: `value` names the column holding `source_column`; `broken` is its SQL failure condition."""

    source_column: str
    value: str
    broken: str = "true"


KeyLineage = Mapping[str, Sequence[LineageStep]]


def _vacancy_lineage(source: str) -> KeyLineage:
    job_step = LineageStep(
        f"{source}.joborder_id", "joborder_id", f"vacancy_key = {UNKNOWN_KEY}"
    )
    company_step = LineageStep(
        "crm_joborder.company_id", "company_id", "company_is_listed IS NULL"
    )
    return {
        "vacancy_key": [job_step],
        "client_key": [job_step, company_step],
        "industry_key": [
            job_step,
            company_step,
            LineageStep("crm_company.sub_sector", "sub_sector"),
        ],
        "discipline_key": [
            job_step,
            LineageStep("crm_joborder.discipline", "discipline"),
        ],
        "consultant_key": [
            job_step,
            LineageStep("crm_joborder.recruiter", "recruiter_id"),
        ],
        "office_key": [
            job_step,
            LineageStep("crm_joborder.owning_office", "owning_office"),
        ],
    }


_PLACEMENT_LINEAGE = {
    **_vacancy_lineage("fin_placements"),
    "consultant_key": [
        LineageStep("fin_placements.consultant_user_id", "consultant_user_id")
    ],
    "office_key": [LineageStep("fin_placements.booking_office", "booking_office")],
}
_PLACEMENT_STEP = LineageStep(
    "fin_transactions.placement_ref", "placement_ref", "joborder_id IS NULL"
)
_USER_STEP = LineageStep(
    "fin_targets.user_id", "user_id", f"consultant_key = {UNKNOWN_KEY}"
)

# Lookup steps from source row to dimension member, by fact table and foreign key.
LINEAGE_BY_FACT: dict[str, KeyLineage] = {
    FACT_APPLICATION: {
        **_vacancy_lineage("crm_status_history"),
        "current_stage_key": [
            LineageStep("crm_status_history.status_to", "current_status")
        ],
    },
    FACT_APPLICATION_LINE: {
        **_vacancy_lineage("crm_status_history"),
        **{
            f"{column}_key": [LineageStep(f"crm_status_history.{column}", column)]
            for column in ("status_to", "status_from")
        },
    },
    FACT_PLACEMENT: _PLACEMENT_LINEAGE,
    FACT_FEE_TRANSACTION: {
        key: [_PLACEMENT_STEP, *steps] for key, steps in _PLACEMENT_LINEAGE.items()
    },
    FACT_TARGET: {
        "consultant_key": [_USER_STEP],
        "office_key": [_USER_STEP, LineageStep("crm_user.office", "office")],
    },
}


def unknown_member_causes(tables: Tables) -> DataFrame:
    """Return row counts and amounts mapped to Unknown, by fact, `key_column`, `source_column` and `source_value`.

    A row is counted once per Unknown key, excluding date keys. Null source values form one group.
    """
    tables = tables.without_stored(FACT_APPLICATION, FACT_APPLICATION_LINE, FACT_TARGET)
    causes_by_fact = run_concurrently(
        tables.spark,
        lambda fact: _attribute_causes(fact, _trace_unknown_keys(tables, fact)),
        LINEAGE_BY_FACT,
    )
    return (
        union_by_name(causes_by_fact.values())
        .groupBy("table_name", "key_column", "source_column", "source_value")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("amount_gbp").cast(TOTAL_TYPE).alias("amount_gbp"),
        )
    )


def _trace_unknown_keys(tables: Tables, fact: str) -> DataFrame:
    """Aggregate fact rows that have an Unknown key and attach the source values in their lineage."""

    def aggregate_by(*columns: str) -> DataFrame:
        amount_columns = (
            [CONTROL_TOTAL_COLUMNS[fact]] if fact in CONTROL_TOTAL_COLUMNS else []
        )
        total_amount = (
            (F.sum(*amount_columns) if amount_columns else F.lit(None))
            .cast(TOTAL_TYPE)
            .alias("amount_gbp")
        )
        return (
            tables.get(fact, *columns, *amount_columns)
            .groupBy(*columns)
            .agg(F.count("*").alias("fact_rows"), total_amount)
        )

    has_unknown_key = f"{UNKNOWN_KEY} IN ({', '.join(LINEAGE_BY_FACT[fact])})"
    if fact == FACT_TARGET:
        return aggregate_by("user_id", "office", *STAFF_KEYS).where(has_unknown_key)
    if fact in (FACT_PLACEMENT, FACT_FEE_TRANSACTION):
        placements = tables.get(
            "clean_placements",
            "placement_ref",
            "joborder_id",
            "consultant_user_id",
            "booking_office",
        )
        unknown_totals = (
            aggregate_by("placement_ref", *DIMENSION_KEYS)
            .where(has_unknown_key)
            .join(placements, "placement_ref", "left")
        )
    else:
        stage_columns = {
            key: steps[0].value
            for key, steps in LINEAGE_BY_FACT[fact].items()
            if key not in DIMENSION_KEYS
        }
        vacancy_totals = aggregate_by(
            "joborder_id", *stage_columns, *stage_columns.values()
        )
        unknown_totals = with_vacancy_keys(
            vacancy_totals, DIMENSION_KEYS, tables
        ).where(has_unknown_key)
    jobs = tables.get(
        "clean_job_orders",
        "joborder_id",
        "company_id",
        "discipline",
        "recruiter_id",
        "owning_office",
    )
    companies = tables.get("clean_companies", "company_id", "sub_sector").withColumn(
        "company_is_listed", F.lit(True)
    )
    return unknown_totals.join(
        jobs.join(companies, "company_id", "left"), "joborder_id", "left"
    )


def _attribute_causes(fact: str, traced_df: DataFrame) -> DataFrame:
    def first_failure_expr(steps: Sequence[LineageStep], result_template: str) -> str:
        return f"CASE {' '.join(f'WHEN {step.broken} THEN {result_template.format(step=step)}' for step in steps)} END"

    stack_args = ", ".join(
        f"'{key}', {key} = {UNKNOWN_KEY}, "
        f"{first_failure_expr(steps, '{step.source_column!r}')}, {first_failure_expr(steps, 'string({step.value})')}"
        for key, steps in LINEAGE_BY_FACT[fact].items()
    )
    unpivot_expr = f"stack({len(LINEAGE_BY_FACT[fact])}, {stack_args}) AS (key_column, is_unknown, source_column, source_value)"
    return traced_df.selectExpr(
        f"'{fact}' AS table_name", unpivot_expr, "fact_rows", "amount_gbp"
    ).where("is_unknown")
