WITH spans AS (
    SELECT consultant_key, team, greatest(start_date + 365, DATE '2023-04-01') AS begins,
           least(leave_date, DATE '2026-09-12') AS ends
    FROM dim_consultant
    WHERE NOT is_manager AND consultant_key <> -1
), output AS (
    SELECT team, ends - begins AS days,
           (SELECT count(*) FROM clean_placements
            WHERE consultant_user_id = consultant_key AND placed_date BETWEEN begins AND ends) AS made
    FROM spans
    WHERE ends > begins
)
SELECT (1 - grouping(team))::INTEGER AS level, team, count(*) AS consultants,
       ifnull(sum(days), 0)::BIGINT AS settled_days, ifnull(sum(made), 0)::BIGINT AS placements,
       sum(made) * 365 / sum(days) AS placements_per_year
FROM output
GROUP BY ROLLUP (team)
