"""Offer propensity and fall-off risk models. Both use only features known at prediction time, to avoid leakage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremart.functions.dates import key_to_date
from hiremart.functions.keys import APPLICATION_KEY
from hiremart.model import Model
from hiremart.prediction.scoring import DEFAULT_PERIODS, Periods, fit_and_score
from hiremart.star.keys import DIMENSION_KEYS

_CONTEXT_FEATURES = (
    "client_key",
    "industry_key",
    "discipline_key",
    "office_key",
    "team",
    "work_arrangement",
    "can_relocate",
)


def _log_bucket(value: Column | str, per_doubling: int = 1) -> Column:
    """Bucket a value on a logarithmic scale, returning null for negative values."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value >= 0, F.floor(F.log2(value + 1) * per_doubling))


def _cross_with_relocation(column: str) -> Column:
    return F.struct(column, "can_relocate")


def predict_offer_propensity(
    model: Model, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Predict the probability of an offer for each interviewed application, as of its first interview."""
    input_cols = ("interview_date_key", "days_to_interview", "can_relocate")
    applications = model.fact(
        "fact_application",
        *APPLICATION_KEY,
        *DIMENSION_KEYS,
        *input_cols,
        "reached_offer",
    )
    enriched_df = model.label(
        applications.where("interview_date_key IS NOT NULL"),
        ["work_arrangement", "openings", "team"],
    )
    features = {
        **{name: F.col(name) for name in _CONTEXT_FEATURES},
        "openings": _log_bucket("openings"),
        "days_to_interview": _log_bucket("days_to_interview"),
        "relocation_in_discipline": _cross_with_relocation("discipline_key"),
        "relocation_in_office": _cross_with_relocation("office_key"),
    }
    labelled_df = enriched_df.withColumns(
        {"split": periods.split("interview_date_key"), "label": F.col("reached_offer")}
    )
    return fit_and_score(labelled_df, APPLICATION_KEY, features)


def predict_fall_off_risk(
    model: Model, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Predict the probability that each hire leaves within the guarantee period, as of their start date."""
    input_cols = ("placed_date_key", "start_date_key", "salary_gbp", "can_relocate")
    placements = model.fact(
        "fact_placement", "placement_ref", *DIMENSION_KEYS, *input_cols, "is_fall_off"
    )
    enriched_df = model.label(placements, ["work_arrangement", "team"])
    features = {
        **{name: F.col(name) for name in _CONTEXT_FEATURES},
        "salary": _log_bucket("salary_gbp"),
        "wait_for_start": _log_bucket(
            F.datediff(key_to_date("start_date_key"), key_to_date("placed_date_key")),
            per_doubling=2,
        ),
        "relocation_in_arrangement": _cross_with_relocation("work_arrangement"),
    }
    labelled_df = enriched_df.withColumns(
        {"split": periods.split("start_date_key"), "label": F.col("is_fall_off")}
    )
    return fit_and_score(labelled_df, ["placement_ref"], features)
