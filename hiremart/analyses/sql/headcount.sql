WITH readings AS (
    SELECT ifnull(office, 'Unknown') AS office, hired_at::DATE AS hired, left_at::DATE AS gone,
           unnest(range(DATE '2022-10-01', DATE '2026-09-02', INTERVAL 1 MONTH)::DATE[] || [DATE '2026-09-12'])
               AS report_date
    FROM clean_users
)
SELECT report_date, office,
       count(*) FILTER (hired <= report_date AND (gone IS NULL OR gone > report_date)) AS headcount,
       count(*) FILTER (gone <= report_date) AS leavers_to_date
FROM readings
GROUP BY ALL
