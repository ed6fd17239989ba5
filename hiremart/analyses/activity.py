"""Activity metrics from the status history: last activity, backlog, candidate reach and stage dwell time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremart.analyses.workforce import monthly_report_dates
from hiremart.functions.dates import FiscalCalendar, first_of_month_key
from hiremart.functions.keys import APPLICATION_KEY, coalesce_unknown_label
from hiremart.model import Model
from hiremart.operators.grouping import aggregate_grouping_sets
from hiremart.operators.rows import union_by_name
from hiremart.sizing import materialise_if_large
from hiremart.star.funnel import latest_event_agg
from hiremart.star.keys import salted_join_by_vacancy, with_vacancy_keys
from hiremart.tables import Tables

# HLL sketches with 2^14 registers have a 0.8% standard error, so a 5% tolerance is six standard errors.
HLL_LG_CONFIG_K = 14
REACH_BREAKDOWNS = {
    "year_discipline": ["fiscal_year", "discipline"],
    "year": ["fiscal_year"],
    "discipline": ["discipline"],
    "all": [],
}
DWELL_PERCENTILES = (50, 90, 99)


def last_activity(tables: Tables) -> DataFrame:
    """Return the last activity time of each candidate, vacancy and client, falling back to its creation time.

    The status history is scanned once. Events are aggregated by candidate and job, then jobs are rolled up to clients.
    """

    def load_entities(entity: str, table: str, key: str, *extra_cols: str) -> DataFrame:
        return tables.get(table, key, "created_at", *extra_cols).selectExpr(
            f"'{entity}' AS entity",
            f"{key} AS entity_id",
            "true AS listed",
            "created_at",
            *extra_cols,
        )

    def aggregate_known_entities(*dfs: DataFrame) -> DataFrame:
        df = union_by_name(dfs)
        max_aggs = [
            F.max(name).alias(name)
            for name in df.columns
            if name not in ("entity", "entity_id", "events")
        ]
        return (
            df.groupBy("entity", "entity_id")
            .agg(F.sum("events").alias("events"), *max_aggs)
            .where("listed")
        )

    events = tables.get(
        "clean_status_history", "candidate_id", "joborder_id", "event_at"
    ).selectExpr(
        "stack(2, 'candidate', candidate_id, 'job', joborder_id) AS (entity, entity_id)",
        "1 AS events",
        "event_at",
    )
    jobs = load_entities(
        "job", "clean_job_orders", "joborder_id", "company_id"
    ).withColumn("event_at", F.col("created_at"))
    event_stats = aggregate_known_entities(
        events, jobs, load_entities("candidate", "clean_candidates", "candidate_id")
    )
    with_client_rows = event_stats.selectExpr(
        """stack(2, entity, entity_id, listed, created_at, 'client', company_id, false, NULL)
            AS (entity, entity_id, listed, created_at)""",
        "events",
        "event_at",
    ).where("listed OR entity_id IS NOT NULL")
    activity = aggregate_known_entities(
        with_client_rows, load_entities("client", "clean_companies", "company_id")
    ).selectExpr(
        "entity",
        "entity_id",
        "zeroifnull(events) AS event_count",
        "coalesce(event_at, created_at) AS last_active_at",
    )
    idle_days = F.datediff(F.lit(tables.settings.as_of), "last_active_at")
    return materialise_if_large(
        activity.withColumn("idle_days", idle_days), "last-activity"
    )


def application_backlog(tables: Tables) -> DataFrame:
    """Return open application counts and wait times for each report date, by team and status.

    Each application is reduced to one state per report date on which it had changed. Identical intervals are
    pre-aggregated before being exploded into dates, so the cost does not multiply with the number of dates.
    """
    settings = tables.settings
    codes = tables.settings.codes
    dates = monthly_report_dates(settings.records_start, settings.as_of)
    month_offset = (
        (F.year("event_at") - dates[0].year) * 12 + F.month("event_at") - dates[0].month
    )
    next_report_index = F.greatest(
        month_offset + (F.dayofmonth("event_at") > 1).cast("int"), F.lit(0)
    )
    is_open_status = F.col("status_to").isin(
        codes.submitted, codes.interview, codes.offer
    )
    application_window = Window.partitionBy(*APPLICATION_KEY).orderBy("since")
    intervals = (
        tables.get(
            "status_events", *APPLICATION_KEY, "history_id", "event_at", "status_to"
        )
        .where(F.to_date("event_at") <= F.lit(settings.as_of))
        .groupBy(
            *APPLICATION_KEY,
            F.least(next_report_index, F.lit(len(dates) - 1)).alias("since"),
        )
        .agg(latest_event_agg(), F.bool_and(is_open_status).alias("is_open"))
        .select(
            "joborder_id",
            F.col("latest.status_to").alias("current_status"),
            "since",
            (F.lead("since", default=len(dates)).over(application_window) - 1).alias(
                "until"
            ),
            F.unix_date(F.to_date("latest.event_at")).alias("day"),
            F.bool_and("is_open").over(application_window).alias("is_open"),
        )
        .where("is_open")
    )
    interval_cols = ["current_status", "since", "until"]
    aggs = (
        F.sum("waiting").alias("waiting"),
        F.sum("days").alias("days"),
        F.min("oldest").alias("oldest"),
    )
    with_metrics = intervals.withColumns(
        {"waiting": F.lit(1), "days": F.col("day"), "oldest": F.col("day")}
    )
    by_job = with_vacancy_keys(
        with_metrics.groupBy("joborder_id", *interval_cols).agg(*aggs),
        ["consultant_key"],
        tables,
    )
    with_team = by_job.join(
        tables.get("dim_consultant", "consultant_key", "team"), "consultant_key", "left"
    )
    report_date = F.explode(
        F.slice(F.lit(dates), F.col("since") + 1, F.col("until") - F.col("since") + 1)
    )
    snapshots = (
        with_team.groupBy("team", *interval_cols)
        .agg(*aggs)
        .withColumn("report_date", report_date)
    )
    report_epoch_day = F.unix_date("report_date")
    return (
        snapshots.groupBy("report_date", "team", "current_status")
        .agg(*aggs)
        .select(
            "report_date",
            "team",
            "current_status",
            F.col("waiting").alias("open_applications"),
            (
                (report_epoch_day * F.col("waiting") - F.col("days")) / F.col("waiting")
            ).alias("avg_wait_days"),
            (report_epoch_day - F.col("oldest")).alias("max_wait_days"),
        )
    )


def candidate_reach(tables: Tables) -> DataFrame:
    """Return the approximate distinct candidate count by fiscal year and discipline.

    Distinct counts are not additive, but HyperLogLog sketches can be merged. Sketches are built once at the
    finest grain and then merged to produce the subtotals.
    """
    fiscal = FiscalCalendar(tables.settings.fiscal_start_month)
    events = tables.get(
        "clean_status_history", "history_id", "candidate_id", "joborder_id", "event_at"
    )
    sketches = (
        salted_join_by_vacancy(
            events,
            tables.get("clean_job_orders", "joborder_id", "discipline"),
            tables,
            "history_id",
        )
        .groupBy(
            fiscal.year("event_at").alias("year"),
            coalesce_unknown_label("discipline").alias("discipline"),
        )
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("candidate_id", HLL_LG_CONFIG_K).alias("people"),
        )
        .withColumn("fiscal_year", fiscal.year_label(fiscal.year_start("year")))
    )
    approx_count = F.hll_sketch_estimate(F.hll_union_agg("people")).alias("candidates")
    return aggregate_grouping_sets(
        sketches,
        REACH_BREAKDOWNS,
        "breakdown",
        F.sum("events").alias("event_count"),
        approx_count,
    )


def stage_dwell(model: Model) -> DataFrame:
    """Return dwell time percentiles and the maximum for each stage and fiscal year.

    Dwell times are whole days, so a histogram is as compact as a quantile sketch and gives exact percentiles.
    """
    group_cols = ["status_from_key", "fiscal_year"]
    monthly_counts = (
        model.using("status_from_key")
        .fact(
            "fact_application_line",
            "status_from_key",
            "event_date_key",
            "days_in_previous_stage",
        )
        .withColumnRenamed("days_in_previous_stage", "days")
        .where("days IS NOT NULL")
        .groupBy(
            "status_from_key",
            first_of_month_key("event_date_key").alias("date_key"),
            "days",
        )
        .count()
    )
    histogram = model.label(monthly_counts, ["fiscal_year"]).withColumns(
        {
            "up_to": F.sum("count").over(
                Window.partitionBy(*group_cols).orderBy("days")
            ),
            "transitions": F.sum("count").over(Window.partitionBy(*group_cols)),
        }
    )
    percentiles = [
        F.expr(
            f"min(IF(up_to * 100 >= transitions * {percent}, days, NULL)) AS p{percent}_days"
        )
        for percent in DWELL_PERCENTILES
    ]
    return histogram.groupBy(*group_cols, "transitions").agg(
        F.max("days").alias("max_days"), *percentiles
    )
