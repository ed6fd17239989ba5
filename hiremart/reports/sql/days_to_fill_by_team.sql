SELECT team, count(*) AS placements, avg(days_to_fill) AS avg_days_to_fill
FROM fact_placement
JOIN dim_consultant USING (consultant_key)
GROUP BY team
