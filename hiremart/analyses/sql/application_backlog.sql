WITH report_dates AS (
    SELECT unnest(range(DATE '2022-10-01', DATE '2026-09-02', INTERVAL 1 MONTH)::DATE[] || [DATE '2026-09-12'])
               AS report_date
),
standing AS (
    SELECT report_date, joborder_id, last(status_to ORDER BY event_at, history_id) AS current_status,
           report_date - max(event_at)::DATE AS wait
    FROM report_dates
    JOIN clean_status_history ON event_at::DATE <= report_date
    GROUP BY report_date, candidate_id, joborder_id
    HAVING bool_and(status_to IN (400, 500, 600))
)
SELECT report_date, team, current_status, count(*) AS open_applications, avg(wait) AS avg_wait_days,
       max(wait)::INTEGER AS max_wait_days
FROM standing
LEFT JOIN vacancy_keys k ON vacancy_key = joborder_id
JOIN dim_consultant c ON c.consultant_key = ifnull(k.consultant_key, -1)
GROUP BY ALL
