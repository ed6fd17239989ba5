"""Cleaning rules for the CRM, finance and access records that need more than type casting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.cleaning.schemas import conform
from hiremart.functions.money import signed_amount
from hiremart.functions.parsing import extract_amounts
from hiremart.operators.bloom import sparse_lookup
from hiremart.operators.skew import salted_lookup

HISTORY_COLUMNS = (
    "history_id candidate_id source_candidate_id joborder_id event_at status_from status_to modified_at"
).split()
PLACEMENT_COLUMNS = (
    "placement_ref joborder_id candidate_id source_candidate_id consultant_user_id booking_office "
    "placed_date start_date leave_date salary fee_pct currency modified_at"
).split()
JOB_COLUMNS = (
    "joborder_id company_id recruiter_id owner_id title job_status discipline work_arrangement "
    "owning_office city country openings salary_text salary_min salary_max expected_start_date "
    "created_at modified_at"
).split()

# Spark does not split hot keys in a stateful stream, so each candidate id is salted across this many tasks.
STREAM_SPREAD_FACTOR = 8


def resolve_candidate_merges(
    df: DataFrame, merges: DataFrame, row_id_column: str
) -> DataFrame:
    """Adds `candidate_id`: the record that `source_candidate_id` was merged into, or that id itself.

    One link is followed, as the CRM does. `analyses.merges` shows where that is not enough. Few candidates
    are merged, so most rows are not shuffled even where the merge list is too long to broadcast.
    """
    id_mapping = merges.selectExpr(
        "new_candidate_id AS source_candidate_id", "old_candidate_id AS candidate_id"
    )
    if df.isStreaming:
        joined_df = salted_lookup(
            df, id_mapping, "source_candidate_id", row_id_column, STREAM_SPREAD_FACTOR
        )
    else:
        joined_df = sparse_lookup(df, id_mapping, "source_candidate_id", row_id_column)
    return joined_df.withColumn(
        "candidate_id", F.coalesce("candidate_id", "source_candidate_id")
    )


def status_events(raw: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the typed status log with candidate merges resolved. Duplicates are not removed."""
    typed_df = conform(raw, "crm_status_history")
    return resolve_candidate_merges(typed_df, merges, "history_id").selectExpr(
        *HISTORY_COLUMNS
    )


def drop_merged_candidates(candidates: DataFrame, merges: DataFrame) -> DataFrame:
    """Drop candidate records that were merged into another, leaving one record per person."""
    return candidates.join(
        merges.selectExpr("new_candidate_id AS candidate_id"),
        "candidate_id",
        "left_anti",
    )


def clean_job_orders(raw: DataFrame) -> DataFrame:
    """Return typed vacancies, using the minimum and maximum amounts in the salary text as the salary range."""
    derived_exprs = {
        "salary_min": "array_min(amounts)",
        "salary_max": "array_max(amounts)",
        "expected_start_date": "date(expected_start_at)",
    }
    typed_df = conform(raw, "crm_joborder").withColumn(
        "amounts", extract_amounts("salary_text")
    )
    return typed_df.selectExpr(
        *(f"{derived_exprs.get(name, name)} AS {name}" for name in JOB_COLUMNS)
    )


def clean_placements(raw: DataFrame, merges: DataFrame) -> DataFrame:
    """Return typed finance placements with candidate merges resolved."""
    typed_df = conform(raw, "fin_placements")
    return resolve_candidate_merges(typed_df, merges, "placement_ref").selectExpr(
        *PLACEMENT_COLUMNS
    )


def clean_finance_documents(raw: DataFrame) -> DataFrame:
    """Return invoices and credit notes with signed amounts that sum to income. Duplicates are not removed."""
    net_amount = signed_amount(F.col("doc_type"), F.col("net_amount_local"))
    return conform(raw, "fin_transactions").withColumn("net_amount_local", net_amount)


def clean_users(raw: DataFrame) -> DataFrame:
    return _lowercase_email(conform(raw, "crm_user"))


def clean_grants(raw: DataFrame) -> DataFrame:
    return _lowercase_email(conform(raw, "sec_user_team"))


def _lowercase_email(df: DataFrame) -> DataFrame:
    """Lowercase `email`. Whitespace is kept so that the quality checks flag it for the data owner to fix."""
    return df.withColumn("email", F.lower("email"))
