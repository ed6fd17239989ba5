"""Dimension tables. Each has exactly one Unknown member and retains members that no fact references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.operators.rows import union_by_name, append_row
from hiremart.settings import UNKNOWN, UNKNOWN_KEY
from hiremart.tables import RequiredColumns, Tables

# The Unknown member sorts after every real region and industry.
LAST_SORT_ORDER = 99
# Unmapped status codes are treated as funnel exits.
UNKNOWN_STAGE = {
    "status_name": "Unknown status",
    "funnel_stage": "Unknown exit",
    "funnel_stage_order": 7,
    "stage_type": "Exit",
}

CONSULTANT_COLUMNS = (
    "consultant_key consultant_name first_name last_name email title team consultant_office manager_key "
    "manager_name is_manager start_date leave_date is_active"
).split()
VACANCY_COLUMNS = (
    "vacancy_key job_title job_status discipline work_arrangement owning_office city country openings "
    "salary_text salary_min salary_max salary_currency created_date expected_start_date"
).split()


def with_unknown_member(
    members: DataFrame, key: str, *label_columns: str, **values: object
) -> DataFrame:
    """Append the Unknown member (key -1) with 'Unknown' in `label_columns`, the given values, and null elsewhere."""
    return append_row(
        members, **{key: UNKNOWN_KEY}, **dict.fromkeys(label_columns, UNKNOWN), **values
    )


def assign_office_keys(offices: DataFrame) -> DataFrame:
    """Assign surrogate keys from 1 in name order. The office list is maintained manually and has no ids."""
    attributes = [
        name for name in offices.columns if name not in ("office_name", "modified_at")
    ]
    sorted_offices = F.sort_array(F.collect_list(F.struct("office_name", *attributes)))
    return offices.select(F.posexplode(sorted_offices)).selectExpr(
        "pos + 1 AS office_key", "col.*"
    )


def dim_office(offices: DataFrame) -> DataFrame:
    members = assign_office_keys(offices).withColumnsRenamed(
        {
            "city": "office_city",
            "country_code": "office_country",
            "currency_code": "office_currency",
        }
    )
    label_columns = ("office_name", "office_city", "country_name", "region")
    return with_unknown_member(
        members, "office_key", *label_columns, region_sort_order=LAST_SORT_ORDER
    )


def dim_industry(industries: DataFrame) -> DataFrame:
    """Build one member per sub-sector. Validity dates are included but never used in lookups."""
    members = industries.selectExpr(
        "sub_sector_id AS industry_key",
        "sub_sector",
        "industry",
        "industry_id AS industry_sort_order",
        "valid_from",
        "valid_to",
    )
    return with_unknown_member(
        members,
        "industry_key",
        "sub_sector",
        "industry",
        industry_sort_order=LAST_SORT_ORDER,
    )


def dim_discipline(disciplines: DataFrame) -> DataFrame:
    members = disciplines.selectExpr(
        "discipline_id AS discipline_key", "discipline", "valid_from", "valid_to"
    )
    return with_unknown_member(members, "discipline_key", "discipline")


def dim_stage(statuses: DataFrame, funnel_stages: DataFrame) -> DataFrame:
    """Build one member per CRM status code that is mapped to a funnel stage."""
    members = statuses.join(funnel_stages, "status_code").selectExpr(
        "status_code AS stage_key", *UNKNOWN_STAGE
    )
    return with_unknown_member(members, "stage_key", **UNKNOWN_STAGE)


def dim_client(companies: DataFrame) -> DataFrame:
    members = companies.selectExpr(
        "company_id AS client_key",
        "company_name AS client_name",
        "city AS client_city",
        "country AS client_country",
        "industry AS client_industry",
        "sub_sector AS client_sub_sector",
        "to_date(created_at) AS client_since_date",
    )
    label_columns = (
        "client_name",
        "client_city",
        "client_industry",
        "client_sub_sector",
    )
    return with_unknown_member(members, "client_key", *label_columns)


def dim_consultant(tables: Tables, needs: RequiredColumns) -> DataFrame:
    """Build one member per current or former employee, with their current team.

    The Unknown member has its own team, so that access to unattributed rows can be granted.
    """
    consultants = tables.get("clean_users").selectExpr(
        "user_id AS consultant_key",
        "concat(first_name, ' ', last_name) AS consultant_name",
        "first_name",
        "last_name",
        "email",
        "title",
        "team",
        "office AS consultant_office",
        "manager_user_id AS manager_key",
        "to_date(hired_at) AS start_date",
        "to_date(left_at) AS leave_date",
        "left_at IS NULL AS is_active",
    )
    members = consultants
    if needs("manager_name"):
        manager_names = consultants.selectExpr(
            "consultant_key AS manager_key", "consultant_name AS manager_name"
        )
        members = members.join(manager_names, "manager_key", "left")
    if needs("is_manager"):
        managers = consultants.selectExpr(
            "manager_key AS consultant_key", "true AS is_manager"
        ).distinct()
        members = members.join(managers, "consultant_key", "left").fillna(
            {"is_manager": False}
        )
    label_columns = (
        "consultant_name",
        "first_name",
        "last_name",
        "title",
        "team",
        "consultant_office",
    )
    members = with_unknown_member(
        members, "consultant_key", *label_columns, is_manager=False, is_active=False
    )
    return needs.finish(members, CONSULTANT_COLUMNS)


def dim_vacancy(tables: Tables, needs: RequiredColumns) -> DataFrame:
    """Build the vacancy dimension. Salaries use the owning office's currency, regardless of the salary text."""
    members = tables.get("clean_job_orders").selectExpr(
        "* EXCEPT (discipline)",
        "joborder_id AS vacancy_key",
        "title AS job_title",
        f"coalesce(discipline, '{UNKNOWN}') AS discipline",
        "to_date(created_at) AS created_date",
    )
    if needs("salary_currency"):
        offices = tables.get("clean_offices")
        currencies = offices.selectExpr(
            "office_name AS owning_office", "currency_code AS salary_currency"
        )
        members = members.join(currencies, "owning_office", "left")
    label_columns = (
        "job_title",
        "job_status",
        "discipline",
        "work_arrangement",
        "owning_office",
        "city",
    )
    return needs.finish(
        with_unknown_member(members, "vacancy_key", *label_columns), VACANCY_COLUMNS
    )


def list_lookup_members(tables: Tables) -> DataFrame:
    """Union the members of the four lookup dimensions into one DataFrame."""
    projections = {
        "dim_office": (
            "office_key AS member_key",
            "office_name AS member_name",
            "region AS group_name",
            "region_sort_order AS sort_order",
            "office_city AS city",
            "office_currency AS currency_code",
        ),
        "dim_industry": (
            "industry_key AS member_key",
            "sub_sector AS member_name",
            "industry AS group_name",
            "industry_sort_order AS sort_order",
            "valid_from",
            "valid_to",
        ),
        "dim_discipline": (
            "discipline_key AS member_key",
            "discipline AS member_name",
            "valid_from",
            "valid_to",
        ),
        "dim_stage": (
            "stage_key AS member_key",
            "status_name AS member_name",
            "funnel_stage AS group_name",
            "funnel_stage_order AS sort_order",
            "stage_type",
        ),
    }
    return union_by_name(
        tables.get(name).selectExpr(f"'{name}' AS dimension", *projection)
        for name, projection in projections.items()
    )
