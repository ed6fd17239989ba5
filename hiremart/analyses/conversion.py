"""Funnel conversion rates from CV to interview, offer and placement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.functions.money import safe_divide
from hiremart.model import Model, summarise
from hiremart.operators.lookups import with_scalar_columns
from hiremart.session import checkpoint_to_shared_dir

# Disciplines and offices where candidates are hardest to source.
SCARCE_DISCIPLINES = ("Marine Engineering", "Rail Signalling")
HARD_TO_FILL_OFFICES = ("Zürnhalden", "Port Callowen", "Kaishun Bay", "Temasara")

_COUNT_ALIASES = {"reached_interview": "interviews", "reached_offer": "offers"}


def cohort_conversion(model: Model) -> DataFrame:
    """Return the three funnel conversion rates by fiscal year of submission. Recent cohorts are incomplete."""
    counts = ["cvs_sent", "reached_interview", "reached_offer", "placed"]
    rates = ["cv_to_interview", "interview_to_offer", "offer_to_placed"]
    return summarise(model, counts + rates, ["fiscal_year"]).withColumnsRenamed(
        _COUNT_ALIASES
    )


def client_conversion(model: Model) -> DataFrame:
    """Compare each client's interview-to-offer rate with the firm-wide rate to identify low-converting clients."""
    measures = ["cvs_sent", "reached_interview", "reached_offer", "interview_to_offer"]
    clients = checkpoint_to_shared_dir(summarise(model, measures, ["client_key"]))
    firm_rate = clients.agg(
        safe_divide(F.sum("reached_offer"), F.sum("reached_interview")).alias(
            "firm_interview_to_offer"
        )
    )
    with_names = model.label(clients, ["client_name"]).select(
        "client_key", "client_name", *measures
    )
    return with_scalar_columns(with_names, firm_rate).withColumnsRenamed(_COUNT_ALIASES)


def relocation_conversion(
    model: Model,
    disciplines: Sequence[str] = SCARCE_DISCIPLINES,
    offices: Sequence[str] = HARD_TO_FILL_OFFICES,
) -> DataFrame:
    """Return the interview-to-offer rate by willingness to relocate, for hard-to-fill jobs and all other jobs."""
    group_cols = ["vacancy_discipline", "owning_office", "can_relocate"]
    is_hard_to_fill = F.col("vacancy_discipline").isin(*disciplines) | F.col(
        "owning_office"
    ).isin(*offices)
    return (
        summarise(model, ["reached_interview", "interviewed_and_offered"], group_cols)
        .groupBy(is_hard_to_fill.eqNullSafe(True).alias("hard_to_fill"), "can_relocate")
        .agg(
            F.sum("reached_interview").alias("interviews"),
            F.sum("interviewed_and_offered").alias("offers"),
        )
        .where("interviews > 0")
        .withColumn("interview_to_offer", safe_divide("offers", "interviews"))
    )
