"""Lookups that resolve names and ids to dimension keys.

Keys are resolved once per vacancy, so a fact table gets all six with a single join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hiremart.cleaning.crowds import get_skewed_keys
from hiremart.cleaning.lanes import with_candidate_column
from hiremart.functions.keys import coalesce_unknown_key
from hiremart.operators.lookups import resolve_key
from hiremart.operators.skew import (
    PreJoinTransform,
    skew_aware_lookup,
    crowded_keys,
    fits_in_broadcast,
)
from hiremart.settings import UNKNOWN_KEY
from hiremart.star.dimensions import assign_office_keys
from hiremart.tables import RequiredColumns, Tables

# Dimension keys for the job and for the staff who handled it.
JOB_KEYS = ("vacancy_key", "client_key", "industry_key", "discipline_key")
STAFF_KEYS = ("consultant_key", "office_key")
DIMENSION_KEYS = (*JOB_KEYS, *STAFF_KEYS)


def with_consultant_key(
    df: DataFrame, user_id_col: str, tables: Tables, source: str, spread_by: str
) -> DataFrame:
    """Add `consultant_key` to rows of the cleaned table `source`, handling skew from house accounts or null user ids."""
    users = tables.get("clean_users").selectExpr(
        f"user_id AS {user_id_col}", "user_id AS consultant_key"
    )
    joined_df = skew_aware_lookup(
        df,
        users,
        [user_id_col],
        spread_by,
        get_skewed_keys(tables, source, user_id_col),
    )
    return joined_df.withColumn(
        "consultant_key", coalesce_unknown_key("consultant_key")
    )


def with_office_key(df: DataFrame, office_name_col: str, tables: Tables) -> DataFrame:
    offices = assign_office_keys(tables.get("clean_offices", "office_name"))
    return resolve_key(
        df, office_name_col, offices, "office_name", "office_key", "office_key"
    )


def with_stage_key(
    df: DataFrame, status_col: str, tables: Tables, output_col: str
) -> DataFrame:
    return resolve_key(
        df, status_col, tables.get("dim_stage"), "stage_key", "stage_key", output_col
    )


def vacancy_keys(tables: Tables, needs: RequiredColumns) -> DataFrame:
    """Resolve the dimension keys of each vacancy. Lookups use exact name matches and include retired members.

    The client key is the job's company id even if that company is missing; data quality checks report it.
    """
    jobs = tables.get("clean_job_orders").selectExpr(
        "joborder_id AS vacancy_key",
        f"coalesce(company_id, {UNKNOWN_KEY}) AS client_key",
        "company_id",
        "discipline",
        "recruiter_id",
        "owning_office",
    )
    if needs("industry_key"):
        companies = tables.get("clean_companies", "company_id", "sub_sector")
        skewed_keys = get_skewed_keys(tables, "clean_job_orders", "company_id")
        jobs = skew_aware_lookup(
            jobs, companies, ["company_id"], "vacancy_key", skewed_keys
        )
        industries = tables.get("clean_industries")
        jobs = resolve_key(
            jobs,
            "sub_sector",
            industries,
            "sub_sector",
            "sub_sector_id",
            "industry_key",
        )
    if needs("discipline_key"):
        disciplines = tables.get("clean_disciplines")
        jobs = resolve_key(
            jobs,
            "discipline",
            disciplines,
            "discipline",
            "discipline_id",
            "discipline_key",
        )
    if needs("consultant_key"):
        jobs = with_consultant_key(
            jobs, "recruiter_id", tables, "clean_job_orders", "vacancy_key"
        )
    if needs("office_key"):
        jobs = with_office_key(jobs, "owning_office", tables)
    return needs.finish(jobs, DIMENSION_KEYS)


def get_keys_by_job(tables: Tables, keys: Sequence[str]) -> DataFrame:
    """Return the given dimension keys for each `joborder_id`."""
    return tables.get("vacancy_keys", "vacancy_key", *keys).selectExpr(
        "vacancy_key AS joborder_id", *keys
    )


def with_vacancy_keys(
    df: DataFrame, keys: Sequence[str], tables: Tables, spread_by: str | None = None
) -> DataFrame:
    """Add the given dimension keys by `joborder_id`, defaulting to -1 for jobs missing from the CRM.

    Pass a `spread_by` salt column for status log rows, which an evergreen vacancy can heavily skew.
    The keys are then broadcast if their row count is small enough; otherwise the skewed vacancies
    are salted.
    """
    if not keys:
        return df
    lookup_df = get_keys_by_job(tables, keys)
    if spread_by is None:
        joined_df = df.join(lookup_df, "joborder_id", "left")
    elif can_broadcast_vacancy_keys(tables, keys):
        joined_df = df.join(F.broadcast(lookup_df), "joborder_id", "left")
    else:
        joined_df = salted_join_by_vacancy(df, lookup_df, tables, spread_by)
    return joined_df.withColumns({key: coalesce_unknown_key(key) for key in keys})


def can_broadcast_vacancy_keys(tables: Tables, keys: Sequence[str]) -> bool:
    """Return whether the vacancy lookup for `keys` is small enough to broadcast, which avoids shuffling the log."""
    return fits_in_broadcast(
        get_keys_by_job(tables, keys), tables.measured(_count_vacancies)
    )


def shuffle_join_vacancy_keys(
    events: DataFrame,
    keys: Sequence[str],
    tables: Tables,
    pre_join_transform: PreJoinTransform,
) -> DataFrame:
    """Add keys like `with_vacancy_keys`, via a shuffle that co-locates each application's events for `pre_join_transform`."""
    lookup_df = get_keys_by_job(tables, keys)
    skewed_keys = tables.measured(_find_skewed_vacancies)
    joined_df = skew_aware_lookup(
        events,
        lookup_df,
        ["joborder_id"],
        "candidate_id",
        skewed_keys,
        pre_join_transform,
    )
    return joined_df.withColumns({key: coalesce_unknown_key(key) for key in keys})


def salted_join_by_vacancy(
    events: DataFrame, jobs: DataFrame, tables: Tables, spread_by: str
) -> DataFrame:
    """Left join status log rows to one row per `joborder_id`, salting the skewed vacancies."""
    return skew_aware_lookup(
        events,
        jobs,
        ["joborder_id"],
        spread_by,
        tables.measured(_find_skewed_vacancies),
    )


def _count_vacancies(tables: Tables) -> int:
    return tables.get("vacancy_keys", "vacancy_key").count()


def _find_skewed_vacancies(tables: Tables) -> list[Row]:
    return crowded_keys(tables.get("status_events", "joborder_id"), ["joborder_id"])


def get_relocation_flags(tables: Tables) -> DataFrame:
    return tables.get("clean_candidates", "candidate_id", "can_relocate")


def with_relocation_flag(df: DataFrame, tables: Tables) -> DataFrame:
    """Denormalize `can_relocate` onto a fact. The schema excludes personal data, so it has no candidate dimension."""
    return with_candidate_column(df, get_relocation_flags(tables), "can_relocate")
