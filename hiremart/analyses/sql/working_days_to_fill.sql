WITH spans AS (
    SELECT placement_ref, created_at::DATE AS created_date,
           (min(event_at) FILTER (status_to = 600))::DATE AS offer_date
    FROM clean_placements
    LEFT JOIN clean_job_orders USING (joborder_id)
    LEFT JOIN clean_status_history USING (candidate_id, joborder_id)
    GROUP BY 1, 2
)
SELECT placement_ref, created_date, offer_date, (offer_date - created_date)::INTEGER AS calendar_days,
       CASE WHEN created_date BETWEEN DATE '2022-04-01' AND DATE '2028-03-31'
             AND offer_date BETWEEN DATE '2022-04-01' AND DATE '2028-03-31'
            THEN count(calendar_date)::INTEGER
       END AS working_days
FROM spans
LEFT JOIN (SELECT calendar_date FROM dim_date WHERE is_working_day)
    ON calendar_date > created_date AND calendar_date <= offer_date
GROUP BY placement_ref, created_date, offer_date
