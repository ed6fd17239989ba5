SELECT funnel_stage, first_order AS funnel_stage_order, count(*) AS transitions,
       avg(days_in_previous_stage) AS avg_days_in_stage
FROM fact_application_line
JOIN (SELECT *, min(funnel_stage_order) OVER (PARTITION BY funnel_stage) AS first_order FROM dim_stage)
    ON stage_key = status_from_key
WHERE days_in_previous_stage IS NOT NULL
GROUP BY funnel_stage, first_order
