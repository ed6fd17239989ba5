"""Data quality checks run on every build, grouped by family."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import attrgetter

from pyspark.sql import DataFrame

from hiremart.functions.keys import APPLICATION_KEY
from hiremart.functions.money import CREDIT_NOTE, INVOICE
from hiremart.quality import reconciliation, rules
from hiremart.quality.checks import (
    WARN,
    AcceptedValues,
    Check,
    NotNull,
    References,
    Rule,
    Unique,
)
from hiremart.quality.tallies import Probe, ProbeMetrics
from hiremart.star.definitions import (
    FACT_APPLICATION,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_FEE_TRANSACTION,
    FACT_APPLICATION_LINE,
    FACT_PLACEMENT,
    FACT_TARGET,
    get_dimension_for_key,
)
from hiremart.tables import Tables

# Accepted values for categorical columns.
CURRENCIES = ("GBP", "EUR", "USD", "CHF", "HKD", "SGD", "MYR")
STAGE_TYPES = ("Progress", "Exit", "Start", "Pre-funnel")
FUNNEL_STAGES = (
    "CV Sent",
    "Interview",
    "Offer",
    "Placed",
    "Rejected",
    "Withdrawn",
    "Not started",
    "Pre-funnel",
    "Unknown exit",
)

_APPLICATION_KEY = tuple(APPLICATION_KEY)


def _parse_column_path(path: str) -> tuple[str, tuple[str, ...]]:
    """Parse 'table.column' into (table, (column,))."""
    table, column = path.split(".")
    return table, (column,)


def _check_args(path: str, name: str | None = None) -> tuple[str, str, tuple[str, ...]]:
    """Return (name, table, columns). `name` defaults to `path`, but can point to the source column to fix."""
    return name or path, *_parse_column_path(path)


REQUIRED_VALUES = (
    NotNull(*_check_args("clean_job_orders.discipline"), severity=WARN),
    NotNull(*_check_args("clean_job_orders.salary_min"), severity=WARN),
    NotNull(*_check_args("clean_placements.fee_pct"), severity=WARN),
    NotNull(*_check_args("clean_users.email", "crm_user.email")),
    NotNull(*_check_args("clean_users.team", "crm_user.team")),
    NotNull(*_check_args("clean_companies.industry", "crm_company.industry")),
    NotNull(*_check_args("clean_companies.sub_sector", "crm_company.sub_sector")),
    NotNull(*_check_args("clean_offices.currency_code", "ref_office.currency_code")),
    NotNull(*_check_args("clean_industries.industry", "ref_industry.industry")),
    NotNull(*_check_args("access_list.email")),
    NotNull(*_check_args("access_list.team")),
    NotNull(*_check_args("access_list.role_description")),
    NotNull(*_check_args("fx_daily_rates.rate_per_gbp")),
    NotNull(*_check_args("fx_monthly_rates.rate_per_gbp")),
    NotNull(*_check_args("bank_holidays.holiday_date")),
    NotNull(*_check_args("dim_stage.funnel_stage")),
    NotNull(
        *_check_args("dim_vacancy.salary_currency"),
        where="vacancy_key <> -1",
        where_on=("vacancy_key",),
    ),
    NotNull(*_check_args("fact_placement.salary_gbp")),
    NotNull(*_check_args("fact_fee_transaction.net_amount_gbp")),
    NotNull(*_check_args("fact_target.target_gbp")),
)

UNIQUE_KEYS = (
    Unique(*_check_args("dim_date.date_key")),
    # A real office named 'Unknown' would be grouped with the Unknown member in reports.
    Unique(*_check_args("dim_office.office_name")),
    Unique(*_check_args("dim_consultant.consultant_key")),
    Unique(*_check_args("dim_consultant.email")),
    Unique(*_check_args("dim_client.client_key")),
    Unique(*_check_args("dim_vacancy.vacancy_key")),
    Unique(*_check_args("clean_industries.sub_sector_id", "ref_industry.entry_id")),
    Unique(*_check_args("clean_disciplines.discipline_id", "ref_discipline.entry_id")),
    Unique(*_check_args("clean_candidates.candidate_id")),
    Unique(
        *_check_args(
            "clean_merges.new_candidate_id", "crm_candidate_duplicates.new_candidate_id"
        )
    ),
    Unique(*_check_args("fact_application_line.history_id")),
    Unique(*_check_args("fact_placement.placement_ref")),
    Unique(*_check_args("fact_fee_transaction.doc_no")),
    Unique("fact_application.pair", FACT_APPLICATION, _APPLICATION_KEY),
    Unique("fx_monthly_rates.pair", "fx_monthly_rates", ("month_start", "currency")),
)

ACCEPTED_VALUES = (
    AcceptedValues(
        *_check_args("clean_transactions.doc_type", "doc_type"), (INVOICE, CREDIT_NOTE)
    ),
    AcceptedValues(
        *_check_args("clean_offices.currency_code", "office_currency"), CURRENCIES
    ),
    AcceptedValues(
        *_check_args("clean_funnel_stages.stage_type", "stage_type"), STAGE_TYPES
    ),
    AcceptedValues(
        *_check_args("dim_stage.funnel_stage", "funnel_stage"), FUNNEL_STAGES
    ),
)

SOURCE_REFERENCES = (
    References(
        "user_office",
        *_parse_column_path("clean_users.office"),
        *_parse_column_path("clean_offices.office_name"),
    ),
    References(
        "company_sub_sector",
        *_parse_column_path("clean_companies.sub_sector"),
        *_parse_column_path("clean_industries.sub_sector"),
    ),
    References(
        "job_discipline",
        *_parse_column_path("clean_job_orders.discipline"),
        *_parse_column_path("clean_disciplines.discipline"),
    ),
    References(
        "status_funnel",
        *_parse_column_path("clean_statuses.status_code"),
        *_parse_column_path("clean_funnel_stages.status_code"),
    ),
    References(
        "history_status",
        *_parse_column_path("clean_status_history.status_to"),
        *_parse_column_path("clean_statuses.status_code"),
        severity=WARN,
    ),
    References(
        "job_company",
        *_parse_column_path("clean_job_orders.company_id"),
        *_parse_column_path("clean_companies.company_id"),
    ),
    References(
        "history_candidate",
        *_parse_column_path("clean_status_history.candidate_id"),
        *_parse_column_path("clean_candidates.candidate_id"),
    ),
    References(
        "history_job",
        *_parse_column_path("clean_status_history.joborder_id"),
        *_parse_column_path("clean_job_orders.joborder_id"),
    ),
    References(
        "placement_job",
        *_parse_column_path("clean_placements.joborder_id"),
        *_parse_column_path("clean_job_orders.joborder_id"),
    ),
    References(
        "document_placement",
        *_parse_column_path("clean_transactions.placement_ref"),
        *_parse_column_path("clean_placements.placement_ref"),
        severity=WARN,
    ),
    References(
        "target_user",
        *_parse_column_path("clean_targets.user_id"),
        *_parse_column_path("clean_users.user_id"),
    ),
)

_APPLICATION_REFERENCES = {
    fact: References(
        f"{fact}.application",
        fact,
        _APPLICATION_KEY,
        FACT_APPLICATION,
        _APPLICATION_KEY,
    )
    for fact in (FACT_APPLICATION_LINE, FACT_PLACEMENT)
}
STAR_REFERENCES = (
    *(
        References(
            *_check_args(f"{fact}.{key}"),
            *_parse_column_path(
                f"dim_{get_dimension_for_key(key)}.{get_dimension_for_key(key)}_key"
            ),
        )
        for fact, columns in FACT_COLUMNS.items()
        for key in columns
        if key.endswith("_key")
    ),
    *_APPLICATION_REFERENCES.values(),
    References(
        *_check_args("access_list.team"), *_parse_column_path("dim_consultant.team")
    ),
    References(
        *_check_args("access_list.email"),
        *_parse_column_path("dim_consultant.email"),
        where="role_description LIKE 'Team Manager%'",
        where_on=("role_description",),
    ),
)

# Primary key columns must be both non-null and unique.
PRIMARY_KEYS = (
    "clean_candidates.candidate_id",
    "clean_merges.new_candidate_id",
    "clean_job_orders.joborder_id",
    "clean_companies.company_id",
    "clean_users.user_id",
    "clean_placements.placement_ref",
    "clean_transactions.doc_no",
    "clean_offices.office_name",
    "clean_industries.sub_sector_id",
    "clean_industries.sub_sector",
    "clean_disciplines.discipline_id",
    "clean_disciplines.discipline",
    "clean_statuses.status_code",
    "clean_funnel_stages.status_code",
    *(f"dim_{name}.{name}_key" for name in DIMENSIONS),
    f"{FACT_APPLICATION_LINE}.history_id",
    f"{FACT_PLACEMENT}.placement_ref",
    f"{FACT_FEE_TRANSACTION}.doc_no",
)
# Columns that must be non-null for a row to appear in any report. Status history IDs are checked for
# duplicates on the line fact, which is reconciled row for row with the status history.
ANCHOR_COLUMNS = (
    "clean_status_history.history_id",
    "dim_date.fiscal_year",
    "fact_application.candidate_id",
    "fact_application.joborder_id",
    "fact_application_line.candidate_id",
    "fact_application_line.joborder_id",
    "fact_application_line.status_to_key",
    "fact_application_line.status_from_key",
    "fact_application_line.event_date_key",
    "fact_placement.placed_date_key",
    "fact_fee_transaction.document_date_key",
    "fact_fee_transaction.original_invoice_date_key",
    "fact_target.date_key",
)


def _build_missing_checks(
    checks: Sequence[Check], check_cls: type[NotNull | Unique], paths: Sequence[str]
) -> tuple[Check, ...]:
    """Build a `check_cls` check for each path not already covered by `checks`."""
    covered = {(check.table, check.columns) for check in checks}
    return tuple(
        check_cls(*_check_args(path))
        for path in paths
        if _parse_column_path(path) not in covered
    )


def _rows_failing(
    flag_column: str, build_report: Callable[[Tables], DataFrame]
) -> Callable[[Tables], DataFrame]:
    return lambda tables: build_report(tables).where(f"NOT {flag_column}")


def _reconciliation_probe(
    source: str, fact: str, *keys: str, money: str | None = None
) -> Probe:
    """Build a probe that compares a fact's row count and optional amount total with its source."""
    probe_kwargs = {"reads": (*keys, money) if money else keys, "money": money}
    return Probe(fact, keys, **probe_kwargs, parent=Probe(source, keys, **probe_kwargs))


def _count_unreconciled_facts(
    applications: ProbeMetrics,
    lines: ProbeMetrics,
    stray_lines: ProbeMetrics,
    placements: ProbeMetrics,
    targets: ProbeMetrics,
    target_months: ProbeMetrics,
) -> int:
    line_failures = lines.differing + stray_lines.failures
    target_failures = targets.differing + target_months.failures
    return sum(
        map(
            bool,
            (
                applications.differing,
                line_failures,
                placements.differing,
                target_failures,
            ),
        )
    )


FACTS_MATCH_SOURCES = Rule(
    "facts_match_sources",
    _rows_failing("matches", reconciliation.reconcile_facts),
    (
        _reconciliation_probe("logged_applications", FACT_APPLICATION),
        _reconciliation_probe("clean_status_history", FACT_APPLICATION_LINE),
        *_APPLICATION_REFERENCES[FACT_APPLICATION_LINE].probes,
        _reconciliation_probe("clean_placements", FACT_PLACEMENT),
        _reconciliation_probe("clean_targets", FACT_TARGET, money="target_gbp"),
        *Unique(
            "one_target_a_month", FACT_TARGET, ("date_key", "consultant_key")
        ).probes,
    ),
    _count_unreconciled_facts,
)
FEES_MATCH_LEDGER = Rule(
    "fees_match_ledger",
    _rows_failing("matches", reconciliation.reconcile_fees),
    (
        _reconciliation_probe(
            "clean_transactions",
            FACT_FEE_TRANSACTION,
            "currency",
            money="net_amount_local",
        ),
    ),
    attrgetter("differing"),
)

_SKIPPED_STAGE_PROBES = {
    name: Probe(FACT_APPLICATION, reads=rules.FUNNEL_FLAGS, where=condition)
    for name, condition in rules.FUNNEL_RULES.items()
}
_NON_POSITIVE_FEE_PROBE = Probe(
    "clean_placements", reads=("fee_pct",), where=rules.FEE_NOT_POSITIVE
)
BUSINESS_RULES = (
    *(
        Rule(
            name,
            rules.skipped_stage_violations(name),
            (probe,),
            attrgetter("rows"),
            WARN,
        )
        for name, probe in _SKIPPED_STAGE_PROBES.items()
    ),
    Rule(
        rules.FEE_RULE,
        rules.fees_not_positive,
        (_NON_POSITIVE_FEE_PROBE,),
        attrgetter("rows"),
        WARN,
    ),
)

_FX_RATES_PROBE = Probe(
    "fx_monthly_rates",
    ("month_start", "currency"),
    reads=("month_start", "currency", "rate_per_gbp"),
    where="rate_per_gbp IS NOT NULL",
)
_DOCUMENT_RATE_KEY = ("trunc(document_date, 'month')", "currency")
EVERY_DOCUMENT_HAS_A_RATE = Rule(
    "every_document_has_a_rate",
    rules.documents_without_rate,
    (
        Probe(
            "clean_transactions",
            _DOCUMENT_RATE_KEY,
            reads=("document_date", "currency"),
            parent=_FX_RATES_PROBE,
        ),
    ),
    attrgetter("failures"),
)

_EXECUTIVE_GRANTS_PROBE = Probe(
    "access_list",
    ("team",),
    reads=("team", "email"),
    where="email = lower({settings.executive_email!r})",
)
EXECUTIVE_SEES_EVERY_TEAM = Rule(
    "executive_sees_every_team",
    _rows_failing("ceo_can_see", rules.access_coverage),
    (
        Probe(
            "dim_consultant",
            ("team",),
            reads=("team",),
            where="team IS NOT NULL",
            parent=_EXECUTIVE_GRANTS_PROBE,
        ),
    ),
    attrgetter("missing_values"),
)

CHECK_FAMILIES: dict[str, Sequence[Check]] = {
    "check_star_references": STAR_REFERENCES,
    "check_unique": UNIQUE_KEYS,
    "check_source_references": SOURCE_REFERENCES,
    "check_not_null": REQUIRED_VALUES,
    "reconcile_facts": (FACTS_MATCH_SOURCES,),
    "reconcile_fees": (FEES_MATCH_LEDGER,),
    "check_accepted_values": ACCEPTED_VALUES,
    "check_business_rules": BUSINESS_RULES,
    "check_fx_coverage": (EVERY_DOCUMENT_HAS_A_RATE,),
    "check_access_coverage": (EXECUTIVE_SEES_EVERY_TEAM,),
    "check_keys_filled": _build_missing_checks(
        REQUIRED_VALUES, NotNull, PRIMARY_KEYS + ANCHOR_COLUMNS
    ),
    "check_keys_unique": _build_missing_checks(UNIQUE_KEYS, Unique, PRIMARY_KEYS),
}

# These families re-check key constraints that the source systems enforce. Their failures usually appear in another
# family too, so they can block a build but are excluded from its totals.
SAFEGUARD_FAMILIES = ("check_keys_filled", "check_keys_unique")
