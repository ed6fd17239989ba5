"""Reports with row-level security by team."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.model import Model, summarise
from hiremart.model.measures import merge_partial_sums
from hiremart.operators.rows import union_by_name
from hiremart.reports.performance import consultant_scorecard


def secured_totals(model: Model) -> DataFrame:
    """Return the fact totals visible to each user on the access list.

    Facts are pre-aggregated by team before the join to grants, so extra viewers of a team do not fan out fact rows.
    """
    count_measures = ["cvs_sent", "status_changes", "placements", "documents"]
    measures = [*count_measures, "income_gbp", "target_gbp"]
    team_sizes = (
        model.members("consultant", "team")
        .groupBy("team")
        .agg(F.count("*").alias("consultants"))
    )
    grants = (
        model.tables.get("access_list", "email", "team")
        .where("email IS NOT NULL")
        .distinct()
    )
    return (
        grants.join(
            union_by_name([team_sizes, summarise(model, measures, ["team"])]),
            "team",
            "left",
        )
        .groupBy("email")
        .agg(
            F.count("consultants").alias("teams"),
            F.sum("consultants").alias("consultants"),
            *merge_partial_sums(measures),
        )
        .fillna(0, ["consultants", *count_measures])
        .withColumnRenamed("cvs_sent", "applications")
    )


def secured_scorecard(model: Model, emails: Sequence[str]) -> DataFrame:
    """Return the consultant scorecard rows visible to each given user, computing the scorecard only once."""
    scorecard = consultant_scorecard(model.for_viewer(*emails))
    grants = model.grants([email.lower() for email in emails])
    return scorecard.join(grants, "team").select(
        F.col("email").alias("viewer"), *scorecard.columns
    )
