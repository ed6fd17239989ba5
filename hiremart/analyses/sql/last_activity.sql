WITH jobs AS (
    SELECT joborder_id, company_id, count(history_id) AS events, greatest(created_at, max(event_at)) AS active
    FROM clean_job_orders LEFT JOIN clean_status_history USING (joborder_id)
    GROUP BY joborder_id, company_id, created_at
), entities(entity, entity_id, event_count, last_active_at) AS (
    SELECT 'candidate', candidate_id, count(history_id), ifnull(max(event_at), created_at)
    FROM clean_candidates LEFT JOIN clean_status_history USING (candidate_id)
    GROUP BY candidate_id, created_at
    UNION ALL
    SELECT 'job', joborder_id, events, active FROM jobs
    UNION ALL
    SELECT 'client', company_id, ifnull(sum(events), 0)::BIGINT, ifnull(max(active), created_at)
    FROM clean_companies LEFT JOIN jobs USING (company_id)
    GROUP BY company_id, created_at
)
SELECT *, (DATE '2026-09-12' - last_active_at::DATE)::INTEGER AS idle_days
FROM entities
