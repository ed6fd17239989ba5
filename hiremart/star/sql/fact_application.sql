WITH folded AS (
    SELECT candidate_id, joborder_id,
           min(event_at::DATE) FILTER (status_to = 400) AS sent,
           min(event_at::DATE) FILTER (status_to = 500) AS met,
           min(event_at::DATE) FILTER (status_to = 600) AS offered,
           min(event_at::DATE) FILTER (status_to = 800) AS hired,
           min(event_at::DATE) FILTER (status_to NOT IN (400, 500, 600, 800)) AS gone,
           last(status_to ORDER BY event_at, history_id) AS code
    FROM clean_status_history
    GROUP BY ALL
)
SELECT candidate_id, joborder_id, ifnull(COLUMNS(k.*), -1),
       if(code IN (SELECT stage_key FROM dim_stage), code, -1) AS current_stage_key,
       ifnull(strftime(sent, '%Y%m%d')::INTEGER, -1) AS submitted_date_key,
       strftime(met, '%Y%m%d')::INTEGER AS interview_date_key,
       strftime(offered, '%Y%m%d')::INTEGER AS offer_date_key,
       strftime(hired, '%Y%m%d')::INTEGER AS placed_date_key,
       strftime(gone, '%Y%m%d')::INTEGER AS exit_date_key,
       if(met IS NULL, 0, 1) AS reached_interview, if(offered IS NULL, 0, 1) AS reached_offer,
       if(hired IS NULL, 0, 1) AS is_placed, if(gone IS NULL, 0, 1) AS is_exited,
       (1 - is_placed) * (1 - is_exited) AS is_open,
       (met - sent)::INTEGER AS days_to_interview, (offered - sent)::INTEGER AS days_to_offer,
       (hired - sent)::INTEGER AS days_to_placed, can_relocate
FROM folded
LEFT JOIN vacancy_keys k ON k.vacancy_key = joborder_id
LEFT JOIN clean_candidates USING (candidate_id)
