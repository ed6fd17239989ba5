WITH mature AS (
    SELECT ifnull(discipline, 'Unknown') AS discipline,
           joborder_id IN (SELECT joborder_id FROM fin_placements) AS filled
    FROM clean_job_orders
    WHERE created_at::DATE <= DATE '2026-05-15'
)
SELECT (1 - grouping(discipline))::INTEGER AS level, discipline, count(*) AS mature_jobs,
       count(*) FILTER (filled) AS filled_jobs, avg(filled::INTEGER) AS fill_rate
FROM mature
GROUP BY ROLLUP (discipline)
