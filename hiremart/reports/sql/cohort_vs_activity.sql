WITH counted(kind, day_key) AS (
    SELECT 'cv', submitted_date_key FROM fact_application
    UNION ALL SELECT 'cohort interview', submitted_date_key FROM fact_application WHERE reached_interview = 1
    UNION ALL SELECT 'cohort offer', submitted_date_key FROM fact_application WHERE reached_offer = 1
    UNION ALL SELECT 'cohort placed', submitted_date_key FROM fact_application WHERE is_placed = 1
    UNION ALL SELECT 'interview', interview_date_key FROM fact_application
    UNION ALL SELECT 'offer', offer_date_key FROM fact_application
    UNION ALL SELECT 'placed', placed_date_key FROM fact_application
    UNION ALL SELECT 'exit', exit_date_key FROM fact_application
    UNION ALL SELECT 'event', strftime(event_at, '%Y%m%d')::INTEGER FROM clean_status_history WHERE status_to = 500
    UNION ALL SELECT 'booked', placed_date_key FROM fact_placement
    UNION ALL SELECT 'start', start_date_key FROM fact_placement
    UNION ALL SELECT 'leave', leave_date_key FROM fact_placement
)
SELECT if(day_key = -1, -1, day_key // 100) AS year_month_key,
       count(*) FILTER (kind = 'cv') AS cvs_sent,
       count(*) FILTER (kind = 'cohort interview') AS cohort_interviews,
       count(*) FILTER (kind = 'cohort offer') AS cohort_offers,
       count(*) FILTER (kind = 'cohort placed') AS cohort_placed,
       count(*) FILTER (kind = 'interview') AS first_interviews,
       count(*) FILTER (kind = 'offer') AS first_offers,
       count(*) FILTER (kind = 'placed') AS first_placed,
       count(*) FILTER (kind = 'exit') AS first_exits,
       count(*) FILTER (kind = 'event') AS interview_events,
       count(*) FILTER (kind = 'booked') AS placements,
       count(*) FILTER (kind = 'start') AS starts,
       count(*) FILTER (kind = 'leave') AS fall_offs
FROM counted
WHERE day_key IS NOT NULL
GROUP BY 1
