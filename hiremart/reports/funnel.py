"""Reports on application progress through the recruitment funnel."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremart.functions.keys import coalesce_unknown_key
from hiremart.functions.money import safe_divide
from hiremart.model import FUNNEL_METRICS, HIERARCHIES, Model, drill, summarise
from hiremart.model.measures import resolve_metric
from hiremart.operators.grouping import Groupings, get_grouping_columns
from hiremart.operators.lookups import join_null_safe

MetricChoice = str | Iterable[str] | None

# Maps each funnel step to its measure. The last step is counted from finance data, not the CRM.
FUNNEL_STEPS = {
    "Applications": "cvs_sent",
    "Reached Interview": "reached_interview",
    "Reached Offer": "reached_offer",
    "Placements": "placements",
}

# Maps each output column of the monthly comparison to its measure.
DATE_ROLE_COUNTS = {
    "cvs_sent": "cvs_sent",
    "cohort_interviews": "reached_interview",
    "cohort_offers": "reached_offer",
    "cohort_placed": "placed",
    "first_interviews": "first_interviews",
    "first_offers": "first_offers",
    "first_placed": "first_placed",
    "first_exits": "first_exits",
    "interview_events": "interview_events",
    "placements": "placements",
    "starts": "starts",
    "fall_offs": "early_leavers",
}


def all_metrics(model: Model, groupings: Groupings, label_column: str) -> DataFrame:
    """Unpivot to one row per group and funnel metric. Shares are relative to the group's CVs, not the grand total."""
    df = drill(model, list(FUNNEL_METRICS.values()), groupings, label_column)
    metric_structs = ", ".join(
        f"struct('{metric}' AS metric, {order} AS metric_order, {measure} AS metric_value)"
        for order, (metric, measure) in enumerate(FUNNEL_METRICS.items())
    )
    return (
        df.selectExpr(
            label_column,
            *get_grouping_columns(groupings),
            "cvs_sent",
            f"inline(array({metric_structs}))",
        )
        .withColumn("share_of_cvs", safe_divide("metric_value", "cvs_sent"))
        .drop("cvs_sent")
    )


def metric_trend(model: Model) -> DataFrame:
    """Return the six funnel metrics by fiscal year, quarter and period of submission."""
    return all_metrics(
        model,
        {level: columns for level, columns in HIERARCHIES["fiscal"].items() if level},
        "level",
    )


def metric_by_hierarchy(
    model: Model, hierarchy: str, metric: MetricChoice = None
) -> DataFrame:
    """Return the chosen metric and its share of CVs sent at every level of a hierarchy."""
    measure = FUNNEL_METRICS[resolve_metric(metric)]
    groupings = HIERARCHIES[hierarchy]
    return drill(model, ["cvs_sent", measure], groupings).select(
        "level",
        *get_grouping_columns(groupings),
        "cvs_sent",
        F.col(measure).alias("metric_value"),
        safe_divide(measure, "cvs_sent").alias("share_of_cvs"),
    )


def metric_by_vacancy_attribute(model: Model) -> DataFrame:
    """Rank disciplines and work arrangements by each metric. Both attributes have low cardinality."""
    attributes = ("discipline", "work_arrangement")
    df = all_metrics(model, {name: [name] for name in attributes}, "attribute")
    rank_window = Window.partitionBy("attribute", "metric").orderBy(
        F.desc("metric_value"), F.asc_nulls_last("label")
    )
    return df.withColumn("label", F.coalesce(*attributes)).select(
        "attribute",
        "metric",
        "label",
        "metric_value",
        "share_of_cvs",
        F.row_number().over(rank_window).alias("position"),
    )


def stage_bottleneck(model: Model) -> DataFrame:
    """Return the average days in each funnel stage, counting only applications that have left it."""
    durations = summarise(
        model, ["count_days_in_stage", "avg_days_in_stage"], ["funnel_stage"]
    )
    durations = durations.withColumnRenamed("count_days_in_stage", "transitions").where(
        "transitions > 0"
    )
    stages = model.members("stage", "funnel_stage", "funnel_stage_order")
    stage_order = stages.groupBy("funnel_stage").agg(
        F.min("funnel_stage_order").alias("funnel_stage_order")
    )
    return join_null_safe(stage_order, durations, ["funnel_stage"])


def funnel_steps(model: Model) -> DataFrame:
    """Return the four funnel steps in order. Each is counted independently, so skipped stages can push a rate above 1."""
    measures = list(FUNNEL_STEPS.values())
    step_structs = ", ".join(
        f"struct({order} AS step_order, '{name}' AS step_name, {measure} AS total, "
        f"try_divide({measure}, {previous}) AS rate_from_previous, "
        f"try_divide({measure}, {measures[0]}) AS share_of_applications)"
        for order, (name, measure, previous) in enumerate(
            zip(FUNNEL_STEPS, measures, ["NULL", *measures]), start=1
        )
    )
    return (
        summarise(model, measures)
        .fillna(0)
        .selectExpr(f"inline(array({step_structs}))")
    )


def cohort_vs_activity(model: Model) -> DataFrame:
    """Return monthly funnel counts for every date role, to explain why "placed" and "placements" differ."""
    columns = list(DATE_ROLE_COUNTS)
    return (
        summarise(model, list(DATE_ROLE_COUNTS.values()), ["year_month_key"])
        .toDF("year_month_key", *columns)
        .where(F.greatest(*columns) > 0)
        .withColumn("year_month_key", coalesce_unknown_key("year_month_key"))
        .fillna(0, columns)
    )
