SELECT ['team', 'work_arrangement', 'all'][grouping(team, work_arrangement)] AS breakdown,
       coalesce(team, work_arrangement) AS label, count(*) AS placements, count(leave_date_key) AS fall_offs,
       avg(is_fall_off) AS fall_off_rate
FROM fact_placement
JOIN dim_consultant USING (consultant_key)
JOIN dim_vacancy USING (vacancy_key)
WHERE start_date_key <= 20260530
GROUP BY GROUPING SETS (team, work_arrangement, ())
