SELECT joborder_id, openings, count(placement_ref) AS placements,
       CASE WHEN placements >= openings THEN 'Full'
            WHEN created_at >= TIMESTAMP '2026-06-30' THEN 'Active'
            ELSE 'Closed'
       END AS derived_status,
       job_status AS recorded_status,
       ifnull(job_status = derived_status OR (job_status = 'OnHold' AND derived_status = 'Closed'), false) AS agrees
FROM clean_job_orders
LEFT JOIN fin_placements USING (joborder_id)
GROUP BY joborder_id, openings, created_at, job_status
