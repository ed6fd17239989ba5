SELECT history_id, candidate_id, joborder_id, ifnull(COLUMNS(k.*), -1),
       if(status_to IN (SELECT stage_key FROM dim_stage), status_to, -1) AS status_to_key,
       if(status_from IN (SELECT stage_key FROM dim_stage), status_from, -1) AS status_from_key,
       strftime(event_at, '%Y%m%d')::INTEGER AS event_date_key, event_at,
       (event_at::DATE - max(event_at::DATE) OVER earlier)::INTEGER AS days_in_previous_stage
FROM clean_status_history
LEFT JOIN vacancy_keys k ON k.vacancy_key = joborder_id
WINDOW earlier AS (
    PARTITION BY candidate_id, joborder_id ORDER BY event_at, history_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
