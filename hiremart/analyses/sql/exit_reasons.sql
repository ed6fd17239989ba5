WITH exits AS (
    SELECT l.candidate_id, l.joborder_id, status_from_key, status_to_key, l.event_at::DATE AS exit_date
    FROM fact_application_line l
    JOIN clean_status_history USING (history_id)
    WHERE status_to NOT IN (400, 500, 600, 800)
    QUALIFY row_number() OVER (PARTITION BY l.candidate_id, l.joborder_id ORDER BY l.event_at, history_id) = 1
),
cohorts AS (
    SELECT candidate_id, joborder_id, fiscal_year, count(*) OVER (PARTITION BY fiscal_year) AS cvs,
           try_strptime(submitted_date_key::VARCHAR, '%Y%m%d')::DATE AS submitted
    FROM fact_application
    JOIN fiscal_days ON day_key = submitted_date_key
),
stages AS (SELECT member_key, member_name, group_name FROM lookup_dimensions WHERE dimension = 'dim_stage')
SELECT fiscal_year, status_from_key, status_to_key, f.group_name AS stage_left, t.member_name AS exit_status,
       count(*) AS applications,
       count(*) / sum(count(*)) OVER (PARTITION BY fiscal_year, status_from_key) AS share_of_stage,
       count(*) / cvs AS share_of_cvs, avg(exit_date - submitted) AS avg_days_to_exit
FROM exits
JOIN cohorts USING (candidate_id, joborder_id)
JOIN stages f ON f.member_key = status_from_key
JOIN stages t ON t.member_key = status_to_key
GROUP BY fiscal_year, status_from_key, status_to_key, f.group_name, t.member_name, cvs
