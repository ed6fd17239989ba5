"""Filter options for report slicers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.functions.keys import coalesce_unknown_label
from hiremart.model import Model, drill, summarise
from hiremart.operators.ranking import with_group_rank
from hiremart.operators.rows import union_by_name

DATE_SLICERS = {
    "fiscal_year": ["fiscal_year"],
    "fiscal_quarter": ["fiscal_quarter"],
    "fiscal_period": ["fiscal_period"],
    "date": ["calendar_date"],
}


def filter_options(model: Model, team_search: str) -> DataFrame:
    """Return each slicer's options, ranked in display order. Dates and teams with no CVs sent are excluded."""
    date_label = F.coalesce(
        "fiscal_year",
        "fiscal_quarter",
        "fiscal_period",
        F.col("calendar_date").cast("string"),
    )
    date_options_df = drill(model, ["cvs_sent"], DATE_SLICERS, "slicer")
    date_options_df = date_options_df.select(
        "slicer", coalesce_unknown_label(date_label).alias("choice"), "cvs_sent"
    )

    active_team = F.when(F.col("cvs_sent") > 0, F.col("team"))
    team_cols = {
        "team": active_team,
        "team_search": F.when(
            F.lower("team").contains(team_search.lower()), active_team
        ),
    }
    consultant_options_df = (
        model.members("consultant", "consultant_key", "team", "consultant_office")
        .join(
            summarise(model, ["cvs_sent"], ["consultant_key"]), "consultant_key", "left"
        )
        .withColumns(team_cols)
        .unpivot("cvs_sent", [*team_cols, "consultant_office"], "slicer", "choice")
        .where("choice IS NOT NULL")
        .groupBy("slicer", "choice")
        .agg(F.zeroifnull(F.sum("cvs_sent")).alias("cvs_sent"))
    )
    return with_group_rank(
        union_by_name([date_options_df, consultant_options_df]),
        ["slicer"],
        [F.asc("choice")],
    ).drop("group_size")
