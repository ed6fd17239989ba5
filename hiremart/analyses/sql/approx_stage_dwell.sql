WITH waits AS (
    SELECT status_from_key, fiscal_year, count(*) AS n, list_sort(list(days_in_previous_stage)) AS sorted
    FROM fact_application_line JOIN fiscal_days ON day_key = event_date_key
    WHERE days_in_previous_stage IS NOT NULL
    GROUP BY ALL
)
SELECT status_from_key, fiscal_year, n AS transitions, sorted[n] AS max_days, sorted[(50 * n + 99) // 100] AS p50_days,
       sorted[(90 * n + 99) // 100] AS p90_days, sorted[(99 * n + 99) // 100] AS p99_days
FROM waits
