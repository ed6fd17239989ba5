WITH served AS (
    SELECT consultant_key, start_date,
           unnest(generate_series(greatest(start_date, DATE '2023-04-01'), least(leave_date, DATE '2026-09-12'),
                                  INTERVAL 1 DAY))::DATE AS worked
    FROM dim_consultant
    WHERE NOT is_manager AND consultant_key <> -1
),
output AS (
    SELECT consultant_key, day_key, count(cv) AS cvs, count(placement) AS placed, sum(net_amount_gbp) AS earned
    FROM fact_rows
    GROUP BY ALL
),
months AS (
    SELECT floor(datediff('month', start_date, worked) + (day(worked) - day(start_date)) / 30)::INTEGER AS service_month,
           count(DISTINCT s.consultant_key) AS consultants, count(*) AS consultant_days,
           ifnull(sum(cvs), 0)::BIGINT AS cvs_sent, ifnull(sum(placed), 0)::BIGINT AS placements,
           ifnull(sum(earned), 0)::DECIMAL(28, 2) AS income_gbp
    FROM served s
    LEFT JOIN output o ON o.consultant_key = s.consultant_key AND day_key = strftime(worked, '%Y%m%d')::INTEGER
    GROUP BY ALL
)
SELECT *, placements * 365 / consultant_days AS placements_per_year,
       placements_per_year
           / (SELECT nullif(sum(placements), 0) * 365 / sum(consultant_days) FROM months WHERE service_month >= 12)
           AS share_of_settled
FROM months
