WITH steps(step_order, step_name, total) AS (
    SELECT 1, 'Applications', count(*) FROM fact_application
    UNION ALL SELECT 2, 'Reached Interview', count(*) FROM fact_application WHERE reached_interview = 1
    UNION ALL SELECT 3, 'Reached Offer', count(*) FROM fact_application WHERE reached_offer = 1
    UNION ALL SELECT 4, 'Placements', count(*) FROM fact_placement
)
SELECT *, total / nullif(lag(total) OVER (ORDER BY step_order), 0) AS rate_from_previous,
       total / nullif(first_value(total) OVER (ORDER BY step_order), 0) AS share_of_applications
FROM steps
